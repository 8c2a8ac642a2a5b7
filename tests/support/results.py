"""Helpers for normalizing Spark and DuckDB results so they can be compared."""

from contextlib import contextmanager
from datetime import UTC, datetime

import duckdb
import pytest


def collect_rows(df):
    """Collect rows as tuples, preserving order and converting timestamps to aware UTC datetimes."""
    return _table_to_tuples(df.toArrow())


def collect_sorted_rows(df):
    """Collect rows as tuples, sorted with nulls first."""
    return sorted(collect_rows(df), key=_nulls_first_sort_key)


def collect_by_key(df, *columns):
    """Collect a dict mapping the first column to the second, or to a tuple of the remaining ones."""
    rows = collect_rows(df.select(*columns) if columns else df)
    mapping = {row[0]: row[1] if len(row) == 2 else row[1:] for row in rows}
    assert len(mapping) == len(rows), "the key is not unique"
    return mapping


def evaluate_column_function(spark, column_fn, inputs):
    """Apply a column function to each input string and return an `{input: result}` dict."""
    df = spark.createDataFrame([(text,) for text in inputs], "text string")
    return collect_by_key(df.withColumn("result", column_fn(df["text"])))


@contextmanager
def override_session_conf(spark, name, value):
    """Temporarily override a config value on the shared SparkSession."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def get_final_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().partition("== Initial Plan ==")[0]


def _table_to_tuples(table):
    return list(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _nulls_first_sort_key(row):
    return [(value is not None, value) for value in row]
