"""Date and calendar expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def date_hour(c: Column) -> tuple[Column, Column]:
    """Calendar date and hour of day (0-23) of a zone-less timestamp."""
    return F.to_date(c), F.hour(c)


def date_parts(c: Column) -> dict[str, Column]:
    """Year, quarter, month, day of month and weekday (1 = Sunday)."""
    return {
        "year": F.year(c),
        "quarter": F.quarter(c),
        "month": F.month(c),
        "day_of_month": F.dayofmonth(c),
        "day_of_week": F.dayofweek(c),
    }


def date_names(c: Column) -> dict[str, Column]:
    """English month and day names, long and short."""
    return {
        "month_name": F.date_format(c, "MMMM"),
        "month_name_short": F.date_format(c, "MMM"),
        "day_name": F.date_format(c, "EEEE"),
        "day_name_short": F.date_format(c, "EEE"),
    }


def weekend_flag(c: Column) -> Column:
    """'Weekend' on Saturday and Sunday, else 'Weekday'."""
    return F.when(F.dayofweek(c).isin(1, 7), F.lit("Weekend")).otherwise(F.lit("Weekday"))


def as_date(value) -> Column:
    """A date given as text, date, datetime or Column."""
    if isinstance(value, Column):
        return F.to_date(value)
    if isinstance(value, (dt.date, dt.datetime)):
        value = value.isoformat()[:10]
    return F.to_date(F.lit(str(value)))


def date_series(spark: SparkSession, start, end, name: str = "date_key") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    ``start``/``end`` are dates, ISO text or Columns of a one-row frame's scalar
    subqueries.  The range is generated by ``sequence`` on the executors.
    """
    return spark.range(1).select(
        F.explode(F.sequence(as_date(start), as_date(end), F.expr("INTERVAL 1 DAY"))).alias(name)
    )
