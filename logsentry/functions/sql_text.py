"""Column expressions for extracting components and injection indicators from logged SQL.

Functions with a `legacy` flag can reproduce the quirks of the first-generation features, for
compatibility with models trained on them.
"""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    translate,
    trim,
    when,
)

from logsentry.functions.text import (
    NON_WORD_CHAR,
    WORD_CHAR,
    contains_any,
    to_flag,
    null_to_empty,
)

# These keyword lists define the model features. Saved models depend on these exact values.
COMMANDS = ("select", "update", "create", "delete", "insert", "alter", "drop")
DELAY_KEYWORDS = ("SLEEP", "WAITFOR", "DELAY", "sleep")
COMMENT_MARKERS = ("--", "/*", "*/")
COMPLEXITY_KEYWORDS = (
    "FROM",
    "SELECT",
    "INSERT",
    "UPDATE",
    "MERGE",
    "JOIN",
    "WHERE",
    "GROUP BY",
    "ORDER BY",
    "WHEN",
    "UNION",
)
# Overrides used by the legacy features.
LEGACY_COMMAND_SPELLINGS = {"delete": "selete"}
LEGACY_DELAY_KEYWORDS = ("SLEEP",)
LEGACY_COMMENT_MARKERS = ("--",)

# Both patterns match the character before a token, so the input must be prefixed with a space.
_HEX_TOKEN_PATTERN = rf"{NON_WORD_CHAR}(?:0[xX][0-9A-Fa-f]|[0-9]++[A-Fa-f]|[A-Fa-f]++[0-9])[0-9A-Fa-f]*+(?!{WORD_CHAR})"
_REPEATED_TOKEN_PATTERN = (
    rf"{NON_WORD_CHAR}({WORD_CHAR}++)(?={NON_WORD_CHAR}++\1(?!{WORD_CHAR}))"
)


def entry_type(field: Column, legacy: bool = False) -> Column:
    """Extract the entry type from a general-log field such as '   12 Query'.

    Legacy mode returns everything from the first space on, or the last character if there is no
    space.
    """
    if legacy:
        return regexp_extract(null_to_empty(field), r"(?s) .*|.\z", 0)
    return regexp_extract(field, r"(?s)^ *[0-9]* *(.*)", 1)


def extract_command(query: Column, legacy: bool = False) -> Column:
    """Extract the first word of the statement.

    Legacy mode stops at the first space, or before the last character if there is no space.
    """
    if legacy:
        return regexp_extract(null_to_empty(query), r"(?s)^[^ ]*?(?= |.\z)", 0)
    return regexp_extract(query, r"\S+", 0)


def extract_where_clause(query: Column) -> Column:
    """Extract the text after the first 'WHERE', skipping one character; '' if there is no match."""
    return regexp_extract(query, r"(?s)WHERE.?(.*)", 1)


def command_flags(command: Column, legacy: bool = False) -> dict[str, Column]:
    """Return the flags `is_select`, `is_update`, etc., using a case-insensitive substring match."""
    spellings = LEGACY_COMMAND_SPELLINGS if legacy else {}
    lowercased = lower(command)
    return {
        f"is_{word}": to_flag(lowercased.contains(spellings.get(word, word)))
        for word in COMMANDS
    }


def remove_punctuation(query: Column) -> Column:
    """Remove the 32 ASCII punctuation characters from the statement."""
    return regexp_replace(query, r"\p{Punct}", "")


def cleaned_length(query: Column) -> Column:
    """Count the characters that are not ASCII punctuation."""
    return length(remove_punctuation(query))


def has_sleep(query: Column, legacy: bool = False) -> Column:
    """Return 1 if the statement contains a delay keyword, as used in time-based blind injection."""
    return to_flag(
        contains_any(query, LEGACY_DELAY_KEYWORDS if legacy else DELAY_KEYWORDS)
    )


def has_comment(query: Column, legacy: bool = False) -> Column:
    """Return 1 if the statement contains a comment marker, which injections use to truncate it."""
    return to_flag(
        contains_any(query, LEGACY_COMMENT_MARKERS if legacy else COMMENT_MARKERS)
    )


def complexity_score(query: Column) -> Column:
    """Count occurrences of COMPLEXITY_KEYWORDS, matching each independently as a substring."""
    # Removing one byte per occurrence and comparing lengths is about twice as fast as a regex.
    n_bytes = octet_length(query)
    return sum(
        n_bytes - octet_length(replace(query, lit(keyword), lit(keyword[1:])))
        for keyword in COMPLEXITY_KEYWORDS
    )


def has_hex(query: Column) -> Column:
    """Return 1 if any token is a hex number with both a digit and a letter (the x in 0x counts)."""
    return to_flag(concat(lit(" "), query).rlike(_HEX_TOKEN_PATTERN))


def count_adjacent_repeats(query: Column) -> Column:
    """Return the highest number of adjacent repeats of any token plus one, or 0 if there are none.

    For example, `NULL,NULL,NULL`, typical padding in a UNION injection, returns 3.
    """
    repeated_tokens = regexp_extract_all(
        concat(lit(" "), query), lit(_REPEATED_TOKEN_PATTERN), 1
    )

    def build_state(
        token: Column, run_length: Column, max_run_length: Column
    ) -> Column:
        return struct(
            token.alias("token"),
            run_length.alias("run"),
            max_run_length.alias("longest"),
        )

    def update_state(acc: Column, token: Column) -> Column:
        run_length = when(token == acc["token"], acc["run"] + 1).otherwise(2)
        return build_state(token, run_length, greatest(run_length, acc["longest"]))

    initial_state = build_state(lit(""), lit(0), lit(0))
    return aggregate(sort_array(repeated_tokens), initial_state, update_state)[
        "longest"
    ]


def normalize_statement(query: Column) -> Column:
    """Replace each literal or list of literals with '?', collapse spaces and lowercase ASCII."""
    normalized = regexp_replace(query, r"'[^']*'|(?<!\w)[0-9]\w*", "?")
    normalized = regexp_replace(normalized, r"\?[?,. ]*\?", "?")
    normalized = trim(regexp_replace(normalized, " {2,}", " "))
    return translate(normalized, string.ascii_uppercase, string.ascii_lowercase)
