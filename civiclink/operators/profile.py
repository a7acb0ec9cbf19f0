"""Profiling operators: exact distinct counts, value counts, maxima and most frequent keys.

Everything aggregates with partial (map-side) aggregation, so a key holding a third of all rows
is combined inside each task before the shuffle. Top-1 queries use an ordered limit, which Spark
runs as a per-partition top-k followed by one small merge, never a global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_with_null(column) -> Column:
    """Exact number of distinct values, a null counting as one value of its own."""
    c = F.col(column) if isinstance(column, str) else column
    return F.count_distinct(c) + F.coalesce(F.max(c.isNull().cast("int")), F.lit(0))


def value_counts(df: DataFrame, key: str, name: str = "rows") -> DataFrame:
    """Rows per distinct value of ``key``, null included as its own value."""
    return df.groupBy(key).agg(F.count("*").alias(name))


def top_by_count(df: DataFrame, key: str, name: str = "rows", drop_null: bool = False) -> DataFrame:
    """The value of ``key`` with the most rows; ties go to the smallest value in code point
    order. A one-row report: the limit is the feature."""
    counts = value_counts(df.where(F.col(key).isNotNull()) if drop_null else df, key, name)
    return counts.orderBy(F.desc(name), F.asc_nulls_last(key)).limit(1)


def groups_with_first_value(df: DataFrame, key: str, value_col: str, expected: str,
                            order: str = "line_no") -> DataFrame:
    """Groups of ``key`` whose row with the smallest ``order`` has ``value_col == expected``,
    with the number of rows in each group."""
    grouped = df.groupBy(key).agg(F.min_by(value_col, order).alias("first_value"),
                                  F.count("*").alias("rows"))
    return grouped.where(F.col("first_value") == expected).select(key, "rows")
