"""Column expressions for parsing HTTP request fields and extracting per-request features."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    floor,
    get_json_object,
    length,
    lit,
    regexp_replace,
    replace,
    sequence,
    split_part,
    struct,
    substring,
    to_json,
    when,
)

from logsentry.functions.text import (
    to_flag,
    flag_string,
    has_token,
    null_to_empty,
    strip,
)

# These values define the model features. Saved models depend on these exact lists.
STANDARD_METHODS = ("GET", "POST", "PUT", "PATCH", "DELETE")
STATUS_CODES = ("200", "206", "302", "304", "404", "500")

# Query-string tokens that mark a request as suspicious, independently of any model.
SUSPICIOUS_TOKENS = ("UNION", "script", "passwd")

_ESCAPE_PATTERN = r"%(?:\p{XDigit}{2}|[uU]\p{XDigit}{4})"


def unusual_method(method: Column) -> Column:
    """Return 1 if the method is null or not an exact match in STANDARD_METHODS, otherwise 0."""
    return to_flag(~null_to_empty(method).isin(*STANDARD_METHODS))


def normalize_user_agent(raw: Column) -> Column:
    """Trim the user agent and restore its spaces, which IIS logs as '+'."""
    return replace(strip(raw), lit("+"), lit(" "))


def status_flags(status: Column) -> Column:
    """Return one '0' or '1' per entry of STATUS_CODES. A sub-status such as 404.2 matches 404."""
    return flag_string(status.contains(code) for code in STATUS_CODES)


def is_error(status: Column) -> Column:
    """Check whether the status is a client (4xx) or server (5xx) error."""
    return substring(status, 1, 1).isin("4", "5")


def is_not_found(status: Column) -> Column:
    """Check whether the status is 404, the typical response to scanner traffic."""
    return status.contains("404")


def is_suspicious_query(uri_query: Column) -> Column:
    """Check whether the query string contains any of SUSPICIOUS_TOKENS."""
    return has_token(uri_query, *SUSPICIOUS_TOKENS)


def url_decode(text: Column) -> Column:
    """Decode `%XX` and IIS `%uXXXX` escapes, nested to any depth.

    Only a '+' in the original text decodes to a space. An invalid '%', which attackers add to
    break decoders, is preserved.
    """

    def build_state(current: Column, is_done: Column) -> Column:
        return struct(current.alias("text"), is_done.alias("is_done"))

    def decode_step(acc: Column, _: Column) -> Column:
        next_state = build_state(
            _url_decode_once(acc["text"]), ~acc["text"].rlike(_ESCAPE_PATTERN)
        )
        return when(acc["is_done"], acc).otherwise(next_state)

    # Each decoding pass removes at least two characters, which bounds the number of passes.
    passes = sequence(lit(0), floor(length(text) / 2))
    with_spaces = replace(text, lit("+"), lit(" "))
    return aggregate(
        passes,
        build_state(with_spaces, lit(False)),
        decode_step,
        lambda acc: acc["text"],
    )


def extract_custom_referer(custom_fields: Column) -> Column:
    """Return the trimmed text after the first 'referer', up to any second one; '' if absent."""
    return strip(split_part(null_to_empty(custom_fields), lit("referer"), lit(2)))


def _url_decode_once(text: Column) -> Column:
    sanitized = regexp_replace(text, r"%(?!\p{XDigit}{2})", "%25")
    percent_decoded = F.url_decode(replace(sanitized, lit("+"), lit("%2B")))
    # Rewrite %uXXXX as the equivalent JSON escape so the JSON parser decodes the UTF-16 code units.
    json_text = regexp_replace(
        to_json(array(percent_decoded)), r"%[uU](\p{XDigit}{4})", r"\\u$1"
    )
    return get_json_object(json_text, "$[0]")
