"""Numeric aggregation and parsing helpers. Unparseable values become null and never fail a job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, regexp_extract, when

_HEX_DIGITS_PATTERN = "[0-9A-Fa-f]{1,16}"


def sum_if(condition: Column, value_col: str) -> Column:
    """Sum a column over the rows that match a condition, returning 0 if none match."""
    return F.sum(when(condition, col(value_col)).otherwise(0))


def parse_count(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a long."""
    return when(text.rlike(r"^[0-9]{1,18}\z"), text.try_cast("long"))


def decode_hex(text: Column) -> Column:
    """Convert up to 16 hex digits, with an optional 0x prefix, to a decimal string.

    The result is a string because Windows ids are unsigned and may overflow a long.
    """
    digits = regexp_extract(text, rf"^(?:0[xX])?({_HEX_DIGITS_PATTERN})\z", 1)
    return conv(digits, 16, 10)


def is_prefixed_hex(text: Column) -> Column:
    """Check whether the text is a hex number with a 0x prefix, which distinguishes it from decimal."""
    return text.rlike(rf"^0[xX]{_HEX_DIGITS_PATTERN}\z")
