"""Entry point for `python -m logsentry` and `spark-submit`."""

from logsentry.cli import main

main()
