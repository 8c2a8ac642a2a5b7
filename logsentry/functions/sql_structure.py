"""Structural features of a SQL statement: counts of tables, columns, joins, predicates and so on.

Injected SQL is often invalid, so this module avoids a full parse. It scans the keywords,
parentheses and commas in one pass, tracking the clause context of each open parenthesis on a stack.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    create_map,
    greatest,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substr,
    upper,
    when,
)

# Single-character codes for the counted item types.
_TABLE, _COLUMN, _JOIN, _PREDICATE, _GROUP, _BRANCH, _FUNCTION, _UNION = "tcjpgbfu"
COUNT_ITEM_CODES = {
    "n_tables": _TABLE,
    "n_columns": _COLUMN,
    "n_joins": _JOIN,
    "n_predicates": _PREDICATE,
    "n_group_columns": _GROUP,
    "n_case_branches": _BRANCH,
    "n_functions": _FUNCTION,
    "n_unions": _UNION,
}
# Additional parser contexts: after an INSERT or CREATE target, in a join condition, in a BETWEEN
# before its AND, and anywhere with no countable items.
_TARGET, _CONDITION, _RANGE, _OTHER = "ior-"

# Maps each keyword to the context it starts, if any, and the item codes it emits.
_KEYWORDS = {
    "SELECT": (_COLUMN, _COLUMN),
    "SET": (_COLUMN, _COLUMN),
    "FROM": (_TABLE, _TABLE),
    "UPDATE": (_TABLE, _TABLE),
    "TABLE": (_TABLE, _TABLE),
    "INTO": (_TARGET, _TABLE),
    "JOIN": (_TABLE, _TABLE + _JOIN),
    "STRAIGHT_JOIN": (_TABLE, _TABLE + _JOIN),
    "ON": (_CONDITION, _PREDICATE),
    "WHERE": (_PREDICATE, _PREDICATE),
    "HAVING": (_PREDICATE, _PREDICATE),
    "GROUP": (_GROUP, _GROUP),
    "ORDER": (_OTHER, ""),
    "LIMIT": (_OTHER, ""),
    "UNION": (_OTHER, _UNION),
    "WHEN": (None, _BRANCH),
}
# Keywords that can precede a parenthesis but are not function names.
_NON_FUNCTION_KEYWORDS = (
    "ALL|ANY|AS|BETWEEN|BY|CASE|DISTINCT|ELSE|EXISTS|IN|INDEX|KEY|LIKE|NOT|OVER|THEN|USING|VALUES?"
    "|CHECK|UNIQUE|BIT|DECIMAL|DOUBLE|ENUM|FLOAT|NUMERIC|VARBINARY|VARCHAR|DATETIME"
    "|(?:TINY|SMALL|MEDIUM|BIG)?INT"
)
# Normalize alternative syntax and remove phrases that the parser would miscount.
_REWRITES = {
    r"\|\||&&|\bXOR\b": " OR ",
    r"\b(?:ON\s++DUPLICATE\s++KEY\s++UPDATE|UPDATE\s++SET)\b": "SET",
    r"\bIF\s++(?:NOT\s++)?EXISTS\b": "",
    r"\bCREATE\s++(?:TEMPORARY\s++)?TABLE\b": "INTO",
    r"\b(SELECT|DISTINCT)\s++STRAIGHT_JOIN\b": "$1",
    r"\bAS\s++(?:CHAR|BINARY)\b": "AS",
}

# Matches quoted text and comments. MySQL executes the body of /*! ... */, so it is not a comment,
# and two dashes start a comment only before whitespace: 1--1 is arithmetic.
# Escapes also match outside quotes; otherwise each one in an unclosed string would cause a rescan.
_QUOTED_OR_COMMENT_PATTERN = (
    r"(?s)'(?:[^'\\]++|\\.)*+'|\"(?:[^\"\\]++|\\.)*+\"|`[^`]*+`"
    r"|/\*(?!!).*?(?:\*/|\z)|(?:--(?![^\x00-\x20])|#)[^\n]*+|/\*![0-9]*|\\."
)
# Group 1 captures the token. Phrases to skip also match, but leave the group empty.
_TOKEN_PATTERN = (
    r"\bFOR\s++UPDATE\b|\.\w++(?!\s*+\()"
    rf"|([(),;]|\b(?:(?:{'|'.join(_KEYWORDS)}|AND|OR|BETWEEN)\b"
    rf"|(?!(?:{_NON_FUNCTION_KEYWORDS})\b)\w++\s*+\())"
    r"(?:(?<=INTO|TABLE)\s++[\w.]++)?"
)


def parse_statement_structure(sql: Column) -> Column:
    """Return a struct of `items` (one code per item) and `nesting` (maximum function call depth)."""
    text = upper(regexp_replace(sql, _QUOTED_OR_COMMENT_PATTERN, " ? "))
    for pattern, replacement in _REWRITES.items():
        text = regexp_replace(text, pattern, replacement)
    tokens = array_remove(regexp_extract_all(text, lit(_TOKEN_PATTERN), 1), "")
    initial_state = _build_parser_state(
        lists=lit(_OTHER), open_calls=lit(0), items=lit(""), nesting=lit(0)
    )
    return aggregate(
        tokens,
        initial_state,
        _advance_parser,
        lambda state: state.dropFields("lists", "open_calls"),
    )


def structure_columns(structure: Column) -> dict[str, Column]:
    """Return the counts in COUNT_ITEM_CODES, plus `function_depth` and `structure_score`.

    The score is the sum of the counts plus one for each level of function nesting beyond the first.
    """
    counts = {
        name: _count_occurrences(structure["items"], code)
        for name, code in COUNT_ITEM_CODES.items()
    }
    depth = structure["nesting"]
    score = sum(counts.values(), greatest(depth - 1, lit(0)))
    return {**counts, "function_depth": depth, "structure_score": score}


def _build_parser_state(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _advance_parser(state: Column, token: Column) -> Column:
    """Consume one token and return the next parser state.

    `lists` is the context stack: one code per open parenthesis, innermost first, followed by one
    for the statement.
    """
    stack = state["lists"]
    current = left(stack, lit(1))
    outer = substr(stack, lit(2))
    keyword_context, keyword_items = (_keyword_map(index)[token] for index in (0, 1))
    is_call = token.endswith("(") & (token != "(")
    # In a call such as TRIM(x FROM y), a keyword is part of the call unless it starts a subquery.
    is_argument = (current == _FUNCTION) & ~token.isin("SELECT", "WHEN")
    in_predicates = current.isin(_PREDICATE, _CONDITION)

    stack_after_paren = (
        when(current == _TARGET, concat(lit(_COLUMN + _OTHER), outer))
        .when(in_predicates, concat(lit(_PREDICATE), stack))
        .otherwise(concat(lit(_OTHER), stack))
    )
    next_stack = (
        when((token == ",") & (current == _CONDITION), concat(lit(_TABLE), outer))
        .when((token == "BETWEEN") & in_predicates, concat(lit(_RANGE), stack))
        .when((token == "AND") & (current == _RANGE), outer)
        .when(token == ",", stack)
        .when(token == "(", stack_after_paren)
        .when(token == ")", when(outer != "", outer).otherwise(stack))
        .when(token == ";", _OTHER)
        .when(is_call, concat(lit(_FUNCTION), stack))
        .when(is_argument, stack)
        .otherwise(concat(coalesce(keyword_context, current), outer))
    )
    new_items = (
        when((token == ",") & (current == _CONDITION), _TABLE)
        .when(token == ",", when(current.isin(_TABLE, _COLUMN, _GROUP), current))
        .when(token.isin("AND", "OR"), when(in_predicates, _PREDICATE))
        .when(token == "(", when(current == _TARGET, _COLUMN))
        .when(is_call, _FUNCTION)
        .when(~is_argument, keyword_items)
    )
    ends_call = (current == _FUNCTION) & token.isin(")", "SELECT")
    depth_delta = is_call.cast("int") - ends_call.cast("int")
    open_calls = when(token == ";", 0).otherwise(state["open_calls"] + depth_delta)
    return _build_parser_state(
        lists=next_stack,
        open_calls=open_calls,
        items=concat_ws("", state["items"], new_items),
        nesting=greatest(state["nesting"], when(is_call, state["open_calls"] + 1)),
    )


def _keyword_map(index: int) -> Column:
    entries = ((keyword, codes[index]) for keyword, codes in _KEYWORDS.items())
    return create_map(*(lit(text) for entry in entries for text in entry))


def _count_occurrences(codes: Column, code: str) -> Column:
    return length(codes) - length(replace(codes, lit(code)))
