"""Tests for SQL statement parsing and feature extraction, using synthetic statements and attacks."""

import re
import string
import unicodedata
from collections import Counter
from itertools import groupby, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array

from logsentry.functions import sql_text
from logsentry.functions.sql_structure import (
    parse_statement_structure,
    structure_columns,
)
from logsentry.operators.statements import parse_statements, with_sql_features
from tests.support.results import collect_by_key, evaluate_column_function

FEATURE_COLUMNS = (
    "cleaned_length",
    "has_sleep",
    "complexity",
    "has_comment",
    "has_hex",
    "repeats",
)


def compute_sql_features(spark, queries, legacy=False):
    statements_df = spark.createDataFrame(
        [(q, "") for q in queries], "query string, command string"
    )
    return collect_by_key(
        with_sql_features(statements_df, legacy), "query", *FEATURE_COLUMNS
    )


def test_features_of_known_statements(spark):
    expected = {
        "SELECT a FROM t WHERE x=1": (24, 0, 3, 0, 0, 0),
        "SELECT SLEEP(5)-- x": (15, 1, 1, 1, 0, 0),
        "select pg_sleep(5) /* x */": (19, 1, 0, 1, 0, 0),
        "SELECT 1 UNION SELECT NULL,NULL,NULL": (34, 0, 3, 0, 0, 3),
        "INSERT INTO t VALUES(0x41)": (24, 0, 1, 0, 1, 0),
        "FROMERGE": (8, 0, 2, 0, 0, 0),
        "": (0, 0, 0, 0, 0, 0),
        None: (0, 0, 0, 0, 0, 0),
    }
    assert compute_sql_features(spark, expected) == expected
    expected["select pg_sleep(5) /* x */"] = (19, 0, 0, 0, 0, 0)
    assert compute_sql_features(spark, expected, legacy=True) == expected


def test_has_hex_requires_whole_token_with_digit_and_letter(spark):
    expected = dict.fromkeys(["0x12", "1e5", "db1", "😀a1"], 1)
    expected |= dict.fromkeys(
        ["deadbeef", "123", "0x", "éa1", "x_a1", "𝒜a1", "a1𝒜", "a1٣"], 0
    )
    assert evaluate_column_function(spark, sql_text.has_hex, expected) == expected


def test_adjacent_repeats_accumulate_across_runs_of_same_token(spark):
    expected = {
        "a a b a a": 3,
        "a a b b": 2,
        "1=1": 2,
        "a A": 0,
        "ab b": 0,
        "a ab": 0,
        "𝒜a a": 0,
    }
    assert (
        evaluate_column_function(spark, sql_text.count_adjacent_repeats, expected)
        == expected
    )


def test_feature_extraction_does_not_truncate_long_statements(spark):
    query = "SELECT " + "NULL," * 100_000 + " 0x1f SLEEP --"
    assert compute_sql_features(spark, [query])[query] == (400_019, 1, 1, 1, 1, 100_000)


def compute_reference_features(query):
    def is_word_char(character):
        return character == "_" or unicodedata.category(character)[0] in "LN"

    def is_hex(word):
        digits = word[2:] if word[:2] in ("0x", "0X") else word
        has_digit_and_letter = set(word) & set(string.digits) and set(word) & set(
            string.ascii_letters
        )
        return bool(
            digits and has_digit_and_letter and set(digits) <= set(string.hexdigits)
        )

    words = [
        "".join(chars) for is_word, chars in groupby(query, is_word_char) if is_word
    ]
    repeat_counts = Counter(a for a, b in pairwise(words) if a == b)
    return (
        sum(character not in string.punctuation for character in query),
        int(bool(re.search("SLEEP|WAITFOR|DELAY|sleep", query))),
        sum(
            query.startswith(sql_text.COMPLEXITY_KEYWORDS, i) for i in range(len(query))
        ),
        int(bool(re.search(r"--|/\*|\*/", query))),
        int(any(map(is_hex, words))),
        max((count + 1 for count in repeat_counts.values()), default=0),
    )


SQL_FRAGMENTS = [
    *sql_text.COMPLEXITY_KEYWORDS,
    "sleep",
    "0x",
    *"aaF01x_ \t\n,-/*'é٣²𝒜😀",
]


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(SQL_FRAGMENTS)).map("".join),
        min_size=100,
        max_size=200,
    )
)
def test_features_match_python_reference(spark, queries):
    assert compute_sql_features(spark, set(queries)) == {
        query: compute_reference_features(query) for query in queries
    }


def test_parse_statements_splits_only_three_field_lines(spark):
    expected = {
        "T\t   12 Query\tSELECT 1": ("Query", "SELECT 1"),
        "T\t   12 Init DB\t": ("Init DB", ""),
        "a\tb\tc\td": ("", "a b c d"),
        "\t\tAND x=1": ("", "AND x=1"),
        None: (None, None),
    }
    lines_df = spark.createDataFrame(
        [(message,) for message in expected], "message string"
    )
    assert (
        collect_by_key(parse_statements(lines_df), "message", "entry_type", "query")
        == expected
    )


@pytest.mark.parametrize(
    ("function", "text", "current", "legacy"),
    [
        (sql_text.entry_type, "   12 Query", "Query", "   12 Query"),
        (sql_text.entry_type, "12345 Query", "Query", " Query"),
        (sql_text.entry_type, "Query", "Query", "y"),
        (sql_text.extract_command, "COMMIT", "COMMIT", "COMMI"),
        (sql_text.extract_command, " DROP t", "DROP", ""),
        (sql_text.extract_command, "x😀", "x😀", "x"),
    ],
)
def test_legacy_parsing_preserves_known_quirks(spark, function, text, current, legacy):
    actual = evaluate_column_function(
        spark, lambda col: array(function(col), function(col, legacy=True)), [text]
    )
    assert actual == {text: [current, legacy]}


def test_where_clause_extends_to_end_of_statement(spark):
    expected = {
        "SELECT a FROM t WHERE x=1 ORDER BY a": "x=1 ORDER BY a",
        "DELETE FROM t WHERE(x=1)": "x=1)",
        "select a from t where x=1": "",
    }
    assert (
        evaluate_column_function(spark, sql_text.extract_where_clause, expected)
        == expected
    )


def test_normalize_statement_replaces_literals_with_placeholders(spark):
    expected = {
        "SELECT  a1 FROM É WHERE x IN (1, 2.5,'b') ": "select a1 from É where x in (?)",
        "SET a='it''s', b=0x1F, c='open": "set a=?, b=?, c='open",
        "IN (" + "1, " * 50_000 + "2)": "in (?)",
    }
    assert (
        evaluate_column_function(spark, sql_text.normalize_statement, expected)
        == expected
    )


def test_statement_structure_metrics(spark):
    # Metric order: tables, columns, joins, predicates, grouping columns, CASE branches, function calls, unions, depth, score.
    expected = {
        "COMMIT": (0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
        "select a, b from t, u where x in (1, 2) and (y=1 or z=2)": (
            2,
            2,
            0,
            3,
            0,
            0,
            0,
            0,
            0,
            7,
        ),
        "SELECT a, COUNT(*) FROM t JOIN u ON i=j GROUP BY a, b": (
            2,
            2,
            1,
            1,
            2,
            0,
            1,
            0,
            1,
            9,
        ),
        "SELECT f(g(a, h(b)), c) ORDER BY a, b LIMIT 1, 2": (
            0,
            1,
            0,
            0,
            0,
            0,
            3,
            0,
            3,
            6,
        ),
        "SELECT CASE WHEN a THEN 1 WHEN b THEN (2) END, c": (
            0,
            2,
            0,
            0,
            0,
            2,
            0,
            0,
            0,
            4,
        ),
        "SELECT 'a, FROM b' /* JOIN c */ FROM `d, e` -- WHERE f": (
            1,
            1,
            0,
            0,
            0,
            0,
            0,
            0,
            0,
            2,
        ),
        "SELECT a /*!50000UNION*/ SeLeCt/**/NULL,NULL#, x": (
            0,
            3,
            0,
            0,
            0,
            0,
            0,
            1,
            0,
            4,
        ),
        "SELECT (SELECT a FROM t), TRIM(b FROM c), u.from FROM u": (
            2,
            4,
            0,
            0,
            0,
            0,
            1,
            0,
            1,
            7,
        ),
        "SELECT a FROM t WHERE b BETWEEN 1 AND 2 FOR UPDATE": (
            1,
            1,
            0,
            1,
            0,
            0,
            0,
            0,
            0,
            3,
        ),
        "INSERT INTO t(a, b) VALUES(1, NOW()), (2, 3)": (1, 2, 0, 0, 0, 0, 1, 0, 1, 4),
        "INSERT INTO t VALUES(1, 'x,y', 3)": (1, 3, 0, 0, 0, 0, 0, 0, 0, 4),
        "UPDATE t SET a=1,\nb=2 WHERE c=3; DROP TABLE u": (
            2,
            2,
            0,
            1,
            0,
            0,
            0,
            0,
            0,
            5,
        ),
        "SELECT a FROM t WHERE b=1)) OR c='open": (1, 1, 0, 2, 0, 0, 0, 0, 0, 4),
        "SELECT a FROM t WHERE id=1--1 UNION SELECT pw FROM users": (
            2,
            2,
            0,
            1,
            0,
            0,
            0,
            1,
            0,
            6,
        ),
        "SELECT a FROM t WHERE id=1 || 1=1 && 2=2 --": (1, 1, 0, 3, 0, 0, 0, 0, 0, 5),
        "SELECT a FROM t WHERE x BETWEEN 1 + 1 AND 5": (1, 1, 0, 1, 0, 0, 0, 0, 0, 3),
        "SELECT a FROM t WHERE x BETWEEN f(1, 2) AND (5) AND y": (
            1,
            1,
            0,
            2,
            0,
            0,
            1,
            0,
            1,
            5,
        ),
        "CREATE TABLE IF NOT EXISTS t (a VARCHAR(20), b INT)": (
            1,
            2,
            0,
            0,
            0,
            0,
            0,
            0,
            0,
            3,
        ),
        "SELECT STRAIGHT_JOIN a FROM t STRAIGHT_JOIN u": (2, 1, 1, 0, 0, 0, 0, 0, 0, 4),
        "SELECT a FROM t JOIN u ON t.x=u.x, v": (3, 1, 1, 1, 0, 0, 0, 0, 0, 6),
        "SELECT a FROM t JOIN u ON x IN (1, 2) AND y, v, w": (
            4,
            1,
            1,
            2,
            0,
            0,
            0,
            0,
            0,
            8,
        ),
    }

    def extract_metrics(query_col):
        return array(*structure_columns(parse_statement_structure(query_col)).values())

    assert evaluate_column_function(spark, extract_metrics, expected) == {
        sql: list(metrics) for sql, metrics in expected.items()
    }


def test_pathological_statements_are_parsed_without_truncation(spark):
    unclosed_quote_sql = "SELECT '" + "\\'" * 300_000 + " UNION SELECT f(1), g(2)"
    deeply_nested_sql = "SELECT " + "f(" * 20_000 + "; SELECT g(1)"

    def extract_union_count_and_depth(query_col):
        metrics = structure_columns(parse_statement_structure(query_col))
        return array(metrics["n_unions"], metrics["function_depth"])

    expected = {unclosed_quote_sql: [1, 1], deeply_nested_sql: [0, 20_000]}
    assert (
        evaluate_column_function(spark, extract_union_count_and_depth, expected)
        == expected
    )
