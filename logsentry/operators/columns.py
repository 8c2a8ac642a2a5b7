"""Helpers for adding, selecting and unpivoting columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add new, expensive columns while blocking predicate pushdown of later filters on them.

    Spark pushes a filter below a projection by inlining the projected expression and all its
    dependencies into the filter. A single-row generator prevents that at almost no cost.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(values)))


def select_existing_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named columns in order, skipping any that are missing from `df`."""
    return df.select(*(name for name in names if name in df.columns))


def select_trailing_columns(
    df: DataFrame, id_cols: Sequence[str], count: int
) -> DataFrame:
    """Select `id_cols` followed by the last `count` remaining columns."""
    other_cols = [name for name in df.columns if name not in id_cols]
    return df.select(*id_cols, *other_cols[max(len(other_cols) - count, 0) :])


def unpivot_columns(
    df: DataFrame, id_cols: Sequence[str], values: dict[str, Column]
) -> DataFrame:
    """Unpivot `values` into rows of `column_no` (1-based), `column_name` and `cell` (the text)."""
    entries = [
        struct(
            lit(index).alias("column_no"),
            lit(name).alias("column_name"),
            value.alias("cell"),
        )
        for index, (name, value) in enumerate(values.items(), start=1)
    ]
    return df.select(*id_cols, inline(array(*entries)))
