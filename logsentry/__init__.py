"""Attack detection and investigation over web, database and Windows logs, on Spark."""

__version__ = "0.1.0"
