"""Tokenization, flag and pattern-matching helpers for string columns."""

import json
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    arrays_overlap,
    btrim,
    coalesce,
    concat,
    from_json,
    lit,
    regexp_extract_all,
    when,
)

# Tokens consist of Unicode letters, numbers and underscores. Java's \w is ASCII-only; it is
# listed first as a fast path for the most common characters.
WORD_CHAR = r"[\w\p{L}\p{N}]"
NON_WORD_CHAR = r"[^\w\p{L}\p{N}]"

# The characters with the Unicode property White_Space.
_WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_WILDCARD_TO_LIKE = str.maketrans(
    {"*": "%", "?": "_", "%": r"\%", "_": r"\_", "\\": r"\\"}
)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def to_flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map from a single literal; `lit` would create an expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a constant array of strings."""
    return collection_literal(list(values), "array<string>")


def tokens(text: Column | str) -> Column:
    """Split the text into maximal runs of word characters, in order. Null yields an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(f"{WORD_CHAR}+"), 0)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(operator.or_, conditions, lit(False))


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the substrings."""
    return any_of(text.contains(substring) for substring in substrings)


def has_token(text: Column, *words: str) -> Column:
    """Check whether any word occurs as a whole token. Only substring matches are tokenized."""
    return contains_any(text, words) & arrays_overlap(
        tokens(text), string_array_literal(words)
    )


def flag_string(conditions: Iterable[Column]) -> Column:
    """Build a bit string with one character per condition: '1' if true, '0' if false or null."""
    return concat(*(when(condition, "1").otherwise("0") for condition in conditions))


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(_WHITESPACE))


def has_value(text: Column) -> Column:
    """Return false for null, '' and '-', which all represent a missing value in the logs."""
    return ~null_to_empty(text).isin("", "-")


def matches_wildcard(text: Column, pattern: str) -> Column:
    """Match the whole text: `*` matches any sequence, `?` one character, and the rest is literal."""
    return text.like(pattern.translate(_WILDCARD_TO_LIKE))
