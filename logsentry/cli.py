"""Command-line interface: one subcommand per job, with options derived from the job's signature."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime
from zoneinfo import ZoneInfoNotFoundError

from logsentry.catalog import jobs
from logsentry.functions.times import TimeRange
from logsentry.session import get_spark
from logsentry.streaming.runner import TriggerConfig

_ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int},
    int | None: {"type": int},
    str: {},
    str | None: {},
    bool: {"action": "store_true"},
    Sequence[str]: {"nargs": "+"},
    datetime: {
        "type": lambda text: TimeRange.parse(text, None).start,
        "metavar": "TIME",
    },
}
_MODEL_HELP = "a trained model, or the tables of a linear one (default: data_dir)"
_OPTION_HELP = {
    "model_dir": _MODEL_HELP,
    "web_model_dir": _MODEL_HELP,
    "db_model_dir": _MODEL_HELP,
    "response_dir": "JSON files to read instead of the search_pages table",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job, then write its result as Parquet or show the first rows."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result_dir", None)
    start = options.pop("start", None)
    end = options.pop("end", None)
    zone = options.pop("zone", "UTC")
    if start or end:
        try:
            options["period"] = TimeRange.parse(start, end, zone)
        except (ValueError, ZoneInfoNotFoundError) as exc:
            parser.error(f"bad --start, --end or --zone: {exc}")
    if "pace" in inspect.signature(job).parameters:
        trigger_keys = ("poll_seconds", "batch_files", "batch_bytes")
        options["pace"] = TriggerConfig(
            *(options.pop(name, None) for name in trigger_keys)
        )

    result_df = job(get_spark(options.pop("master", None)), **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="logsentry", description="Attack detection over logs."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        _add_options(subparser, job)
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.set_defaults(job=job)
    parser.add_argument("data_dir", help="the folder of the input tables")
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--result-dir", help="a new folder for the whole result as plain Parquet"
    )
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        if parameter.name == "output_dir":
            parser.add_argument(
                "--output-dir", required=True, help="for all that the job stores"
            )
        elif parameter.annotation in (TimeRange, TimeRange | None):
            parser.add_argument("--start", metavar="TIME", help="ISO 8601, included")
            parser.add_argument("--end", metavar="TIME", help="ISO 8601, excluded")
            parser.add_argument(
                "--zone", help="for times without one: a region, or --zone=-04:00"
            )
        elif parameter.annotation is TriggerConfig:
            parser.add_argument(
                "--poll-seconds", type=float, help="keep running at this delay"
            )
            parser.add_argument(
                "--batch-files", type=int, help="the most files in one batch"
            )
            parser.add_argument(
                "--batch-bytes", type=int, help="the most bytes in one batch"
            )
        elif parameter.annotation in _ARGPARSE_KWARGS_BY_TYPE:
            option = parameter.name.replace("_", "-")
            kwargs = _ARGPARSE_KWARGS_BY_TYPE[parameter.annotation]
            help_text = _OPTION_HELP.get(
                parameter.name, f"default: {parameter.default}"
            )
            parser.add_argument(f"--{option}", help=help_text, **kwargs)
