"""Parse IIS events into typed requests and extract their model features.

`legacy` selects the first-generation features, for models that were trained on them: the status
and term flags are derived from the HTTP method, and gaps are taken modulo one day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    greatest,
    input_file_name,
    lit,
    overlay,
    row_number,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
)

from logsentry.functions import http
from logsentry.functions.numbers import parse_count
from logsentry.functions.text import (
    flag_string,
    null_to_empty,
    string_array_literal,
    tokens,
)
from logsentry.functions.times import (
    ALL_TIME,
    DAY,
    TimeRange,
    add_seconds,
    parse_date_and_time,
)
from logsentry.operators.ordered import ChunkedWindow, lag_in_group, time_chunk
from logsentry.sources.scratch import collect_bounded

# Sentinel gap for a client's first request. Stored models depend on this exact value.
FIRST_REQUEST_GAP = -999.0
VOCABULARY_SIZE = 100
MAX_PORTS = 65_536

# Maps each request column to its source IIS field.
_TEXT_FIELDS = {
    "client_ip": "c-ip",
    "request_bytes": "cs-bytes",
    "response_bytes": "sc-bytes",
    "server_ip": "s-ip",
    "method": "cs-method",
    "uri_query": "cs-uri-query",
    "uri_stem": "cs-uri-stem",
    "cookie": "csCookie",
    "referer": "csReferer",
    "user_agent_raw": "csUser-Agent",
    "server_port": "s-port",
    "status": "sc-status",
}
REQUEST_COLUMNS = ("event_key", "ts", "server_time", "request_gap", *_TEXT_FIELDS)
NUMERIC_FEATURES = ("request_gap", "request_bytes", "response_bytes", "unknown_agent")
# All web model input columns except the request gap.
ROW_FEATURES = ("server_port", "status_text", "terms", *NUMERIC_FEATURES[1:])


def parse_requests(events: DataFrame) -> DataFrame:
    """Add a column per IIS field. Missing and unparseable values are null."""
    payload = col("event_data")
    raw_requests = events.withColumns(
        {name: payload[key] for name, key in _TEXT_FIELDS.items()}
    )
    return raw_requests.withColumns(
        {
            "server_time": parse_date_and_time(payload["date"], payload["time"]),
            "request_bytes": parse_count(col("request_bytes")),
            "response_bytes": parse_count(col("response_bytes")),
        }
    )


def gap_since(previous_time: Column) -> Column:
    """Return the seconds from `previous_time` to the request, or FIRST_REQUEST_GAP if it is null.

    The result is null if the request has no client IP or server time, or precedes `previous_time`.
    """
    seconds = (unix_seconds("server_time") - unix_seconds(previous_time)).cast("double")
    gap = when(previous_time.isNull(), FIRST_REQUEST_GAP).when(seconds >= 0, seconds)
    return when(col("client_ip").isNotNull() & col("server_time").isNotNull(), gap)


def with_request_gap(
    requests: DataFrame, within: Sequence[str] = (), legacy: bool = False
) -> DataFrame:
    """Add `request_gap`, the seconds since the same client's previous request on any server.

    `within` lists additional partition columns, which must be non-null.
    """
    client_window = ChunkedWindow(
        [*within, "client_ip"], ["server_time", "event_key"], time_chunk("server_time")
    )
    gap = gap_since(col("_previous"))
    return (
        client_window.previous(requests, "_previous")
        .withColumn("request_gap", to_legacy_gap(gap) if legacy else gap)
        .drop("_previous")
    )


def with_source_file_hash(events: DataFrame) -> DataFrame:
    """Add `origin`, a hash of each event's input file name. Call this directly after reading."""
    return events.withColumn("origin", xxhash64(input_file_name()))


def with_full_log_gap(
    requests: DataFrame,
    full_log: DataFrame,
    period: TimeRange = ALL_TIME,
    legacy: bool = False,
) -> DataFrame:
    """Add `request_gap` to a period's requests, computed against the full request log.

    Both inputs need `origin`. The log is reduced to one narrow row per client and second, and to
    one row per client for everything before the period's first request. The wide request rows are
    therefore shuffled only once, by event key and origin, which avoids skew from both bursts and
    duplicates.
    """
    time_bucket = col("server_time")
    valid_log = full_log.dropna(subset=["client_ip", "server_time"])
    if period != ALL_TIME:
        bounds = valid_log.filter(period.contains(col("ts"))).agg(
            F.min(time_bucket), F.max(time_bucket)
        )
        epoch_bounds = bounds.select(*map(unix_seconds, bounds)).first()
        min_time, max_time = (
            timestamp_seconds(lit(bound).cast("long")) for bound in epoch_bounds
        )
        valid_log = valid_log.filter(time_bucket <= max_time)
        time_bucket = greatest(time_bucket, add_seconds(min_time, -1))
    request_ref = struct(
        "event_key", "origin", period.contains(col("ts")).alias("_leads")
    )
    per_second = valid_log.groupBy("client_ip", time_bucket.alias("_second")).agg(
        F.max("server_time").alias("server_time"), F.min(request_ref).alias("leader")
    )
    client_window = ChunkedWindow(
        ["client_ip"], ["server_time"], time_chunk("server_time")
    )
    lagged = client_window.previous(per_second, "_previous", may_tie=False)
    first_per_second = lagged.select("leader.*", "_previous")

    join_keys = ["event_key", "origin"]
    is_first_in_second = col("_leads") & (
        row_number().over(Window.partitionBy(*join_keys).orderBy(*join_keys)) == 1
    )
    gap = gap_since(
        when(is_first_in_second, col("_previous")).otherwise(col("server_time"))
    )
    return (
        requests.join(first_per_second.filter("_leads"), join_keys, "left")
        .withColumn("request_gap", to_legacy_gap(gap) if legacy else gap)
        .select(*requests.drop("origin").columns, "request_gap")
    )


def with_window_gap(
    requests: DataFrame, output_col: str, window: Column, *tiebreakers: str
) -> DataFrame:
    """Add the legacy gap computed within each short time window; null where `window` is null."""
    keys = ["client_ip", "_window"]
    order = ["server_time", "event_key", *tiebreakers]
    lagged = lag_in_group(
        requests.withColumn("_window", window), "_previous", keys, order
    )
    gap = when(col("_window").isNotNull(), to_legacy_gap(gap_since(col("_previous"))))
    return lagged.withColumn(output_col, gap).drop("_window", "_previous")


def to_legacy_gap(gap: Column) -> Column:
    """Return the gap modulo one day. The remainder keeps its sign, preserving FIRST_REQUEST_GAP."""
    return gap % DAY


def with_agent_flag(requests: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Add the normalised `user_agent`, and `unknown_agent`: 0 if it is allowlisted, else 1."""
    normalised = requests.withColumn(
        "user_agent", http.normalize_user_agent(col("user_agent_raw"))
    )
    allowed_agents = allowlist.select(
        "user_agent", lit(0).alias("unknown_agent")
    ).distinct()
    return normalised.join(allowed_agents, "user_agent", "left").fillna(
        {"unknown_agent": 1}
    )


def with_text_features(
    requests: DataFrame, vocabulary: Sequence[str], legacy: bool = False
) -> DataFrame:
    """Add `status_text` and `terms`, the inputs to the status and term flags.

    `terms` holds the query string's in-vocabulary tokens, each surrounded by spaces. This string is
    cheap to shuffle, and searching it takes far less generated code than searching an array.
    """
    status_col, query_col = ("method", "method") if legacy else ("status", "uri_query")
    matched_terms = array_distinct(
        F.filter(tokens(query_col), lambda token: token.isin(*vocabulary))
    )
    terms = concat_ws(" ", lit(""), matched_terms, lit(""))
    return requests.withColumns(
        {"status_text": null_to_empty(status_col), "terms": terms}
    )


def extract_request_features(
    events: DataFrame,
    allowlist: DataFrame,
    vocabulary: Sequence[str],
    legacy: bool = False,
) -> DataFrame:
    """Parse the events and add all features that depend only on a single request.

    Add the gap afterwards, so that its shuffle carries these compact columns instead of raw text.
    """
    requests = with_agent_flag(parse_requests(events), allowlist)
    return with_text_features(requests, vocabulary, legacy).withColumn(
        "unusual_method", http.unusual_method(col("method"))
    )


def port_flags(ports: Sequence[str]) -> Column:
    """One-hot encode the server port as a bit string; all '0' for a port not seen in fitting."""
    zeros = lit("0" * len(ports))
    position = array_position(string_array_literal(ports), col("server_port"))
    return when(position > 0, overlay(zeros, lit("1"), position.cast("int"))).otherwise(
        zeros
    )


def term_flags(vocabulary: Sequence[str]) -> Column:
    """Encode term presence as a bit string with one '0' or '1' per vocabulary term."""
    return flag_string(map(_has_term, vocabulary))


def web_model_inputs(
    ports: Sequence[str], vocabulary: Sequence[str]
) -> dict[str, Column]:
    """Return the web model's input expressions by name, in order. Null numeric features become 0.

    They are not DataFrame columns because terms are case-sensitive and column names are not.
    """
    server_port = col("server_port")
    status = col("status_text")
    flags = {
        **{f"port_{port}": server_port.eqNullSafe(port) for port in ports},
        **{f"status_{code}": status.contains(code) for code in http.STATUS_CODES},
        **{f"term_{term}": _has_term(term) for term in vocabulary},
    }
    numeric_features = {name: coalesce(name, lit(0)) for name in NUMERIC_FEATURES}
    return {
        name: value.cast("double") for name, value in (flags | numeric_features).items()
    }


def fit_ports(requests: DataFrame) -> DataFrame:
    """Return the distinct server ports, to be stored with the features derived from them."""
    return requests.select("server_port").dropna().distinct()


def collect_ports(ports: DataFrame) -> list[str]:
    """Collect the fitted ports in flag order."""
    return sorted(
        row.server_port for row in collect_bounded(ports, MAX_PORTS, "server ports")
    )


def fit_vocabulary(requests: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Return the top `size` query tokens by request count, as `term_no`, `term`, `n_requests`."""
    queries = requests.select("event_key", "uri_query").distinct()
    frequency_order = [desc("n_requests"), "term"]
    top_terms = (
        queries.select(explode(array_distinct(tokens("uri_query"))).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("n_requests"))
        .orderBy(*frequency_order)
        .limit(size)
    )
    term_index = row_number().over(Window.orderBy(*frequency_order)).cast("long") - 1
    return top_terms.select(term_index.alias("term_no"), "term", "n_requests")


def _has_term(term: str) -> Column:
    return lit(False) if " " in term else col("terms").contains(f" {term} ")
