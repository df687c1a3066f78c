"""Aggregations.  All are hash aggregates with a map-side partial step, so a
hot group (one invitation code shared by a third of the rows) is reduced on
each executor before anything is shuffled."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def distinct_rows(df: DataFrame, cols: Iterable[str | Column] | None = None) -> DataFrame:
    """Remove duplicates over all selected columns (not by key)."""
    return (df if cols is None else df.select(*cols)).distinct()


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def grouped_count(
    df: DataFrame, keys: Iterable[str | Column], col: str | Column | None = None, name: str = "n"
) -> DataFrame:
    """Rows (or non-NULL values of ``col``) per group; keys may be expressions."""
    counted = F.count(F.lit(1)) if col is None else F.count(_col(col))
    return df.groupBy(*keys).agg(counted.alias(name))


def conditional_count(df: DataFrame, keys: Iterable[str | Column], conds: Mapping[str, Column]) -> DataFrame:
    """Rows meeting each condition per group; 0 when none does."""
    return df.groupBy(*keys).agg(*[F.count_if(c).alias(n) for n, c in conds.items()])


def conditional_sum_expr(value: Column, cond: Column) -> Column:
    """Sum of ``value`` over rows meeting ``cond``; other rows add 0, NULL
    values are skipped.  The result is NULL only when every row of the group
    meets ``cond`` and has a NULL value."""
    return F.sum(F.when(cond, value).otherwise(F.lit(0)))


def sum_avg(df: DataFrame, keys: Iterable[str | Column], col: str) -> DataFrame:
    c = F.col(col)
    return df.groupBy(*keys).agg(F.sum(c).alias(f"sum_{col}"), F.avg(c).alias(f"avg_{col}"))


def min_max(df: DataFrame, keys: Iterable[str | Column], col: str) -> DataFrame:
    c = F.col(col)
    return df.groupBy(*keys).agg(F.min(c).alias(f"min_{col}"), F.max(c).alias(f"max_{col}"))


def frequency_order(n: Column, value: Column) -> Column:
    """Sort key of a (value, count) pair: most frequent first, then the
    smallest value in binary order, NULL after every value."""
    return F.struct((-n).alias("neg_n"), value.isNull().alias("is_null"), value.alias("value"))


def dominant_value(df: DataFrame, keys: list[str], col: str, name: str | None = None) -> DataFrame:
    """Most frequent value of ``col`` per group (NULL is a value of its own
    and can win); ties go to the smallest value, NULL last.

    Counted per (group, value) first, then reduced with ``min_by`` -- two
    partial aggregates and no window sort.
    """
    counts = df.groupBy(*keys, col).agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(*keys).agg(
        F.min_by(F.col(col), frequency_order(F.col("_n"), F.col(col))).alias(name or col)
    )


