"""Log channel definitions and the predicates that select them from a shipper's documents."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

from logsentry.functions.text import matches_wildcard
from logsentry.sources.schemas import FILEBEAT, WINLOGBEAT


@dataclass(frozen=True)
class Channel:
    """A shipper's events whose `field` matches a wildcard pattern, or equals it if `exact`."""

    name: str
    shipper: str
    field: str
    pattern: str
    exact: bool = False

    def matches(self, source: Column | None = None) -> Column:
        """Return the channel's filter predicate for events, or for a raw hit's `_source` struct.

        Prefix, suffix and substring patterns are pushed down to the Parquet scan.
        """
        value = col(self.field) if source is None else source[self.field]
        return (
            value == self.pattern
            if self.exact
            else matches_wildcard(value, self.pattern)
        )


WEB = Channel("IIS", WINLOGBEAT, "log_name", "*IIS-Logging*")
DATABASE = Channel("DB", FILEBEAT, "source", "*general.log")
SYSTEM = Channel("System", WINLOGBEAT, "log_name", "*System")
SECURITY = Channel("Security", WINLOGBEAT, "log_name", "*Security")
APPLICATION = Channel("Application", WINLOGBEAT, "log_name", "Application", exact=True)

# Channels that have a detector. Their names are the values of `log_type`.
MONITORED_CHANNELS = (WEB, DATABASE)
WINDOWS_CHANNELS = (SYSTEM, SECURITY, APPLICATION)


def channel_name(*channels: Channel) -> Column:
    """Return the name of the first channel that matches the event, or null if none does."""
    return coalesce(*(when(channel.matches(), channel.name) for channel in channels))
