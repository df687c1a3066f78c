"""Arrival reports built on the hourly arrivals fact and the cleaned check-ins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import parse_dayfirst_timestamp
from ..operators import running_total
from . import sqltext as q
from .gold import FACT_HOURLY_ARRIVALS_SQL
from .silver import silver_guests_sql

HOURS_PER_DAY = 24


def cumulative_arrivals(hourly: DataFrame) -> DataFrame:
    """Arrivals per date and hour with the running total since the start of
    that day.  The window is partitioned by day, at most 24 rows each."""
    return running_total(hourly, ["date_key"], "hour", "arrivals", "cumulative_arrivals").select(
        "date_key", "hour", "arrivals", F.col("cumulative_arrivals").cast("long")
    )


def peak_arrival_hour(hourly: DataFrame) -> DataFrame:
    """Each day's busiest hour (ties to the earliest), its arrivals and the
    day's total."""
    order = F.struct((-F.col("arrivals")).alias("neg"), F.col("hour").alias("hour"))
    return hourly.groupBy("date_key").agg(
        F.min_by("hour", order).alias("peak_hour"),
        F.max("arrivals").alias("peak_arrivals"),
        F.sum("arrivals").cast("long").alias("day_arrivals"),
    )


def hourly_arrivals_filled(hourly: DataFrame) -> DataFrame:
    """All 24 hours of every day present in the hourly fact, 0 where nobody
    arrived.  Each day's (at most 24) hours are gathered into a map and read
    back for hours 0..23, so no join is needed."""
    per_day = hourly.groupBy("date_key").agg(
        F.map_from_entries(F.collect_list(F.struct("hour", "arrivals"))).alias("by_hour")
    )
    hours = F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1))).alias("hour")
    return per_day.select("date_key", hours, "by_hour").select(
        "date_key",
        "hour",
        F.coalesce(F.try_element_at("by_hour", F.col("hour")), F.lit(0).cast("long")).alias("arrivals"),
    )


#: How much the mean of earlier days counts in an estimate: as this share of a day's arrivals.
EARLIER_DAYS_WEIGHT = 0.02


def expected_day_total(hourly: DataFrame) -> DataFrame:
    """Estimate, at the end of each hour with arrivals, the day's final number of arrivals.

    Earlier days tell which share of a day's guests has usually come by that hour, and how
    many come on a day.  The pace of the day so far soon outweighs that mean, since a
    reception day has many times the guests of a quiet one.  Only earlier days and the hours
    so far are used; the first day has no estimate."""
    filled = running_total(hourly_arrivals_filled(hourly), ["date_key"], "hour", "arrivals", "so_far")
    filled = filled.withColumn("total", F.max("so_far").over(Window.partitionBy("date_key")))
    earlier = Window.partitionBy("hour").orderBy("date_key").rowsBetween(Window.unboundedPreceding, -1)
    known = filled.select(
        "date_key", "hour", F.col("so_far").cast("long").alias("arrivals_so_far"),
        F.avg("total").over(earlier).alias("mean"), F.sum("so_far").over(earlier).alias("come"), F.sum("total").over(earlier).alias("all"),
    )
    # Where no guest has ever come, none is expected to follow.
    share = F.coalesce(F.try_divide("come", "all"), F.lit(1.0))
    pace = (F.col("mean") * EARLIER_DAYS_WEIGHT + F.col("arrivals_so_far")) / (share + EARLIER_DAYS_WEIGHT)
    expected = F.when(F.col("mean").isNotNull(), F.col("arrivals_so_far") + pace * (1 - share))
    return known.join(hourly.select("date_key", "hour"), ["date_key", "hour"], "left_semi").select(
        "date_key", "hour", "arrivals_so_far", expected.alias("expected_total"))


def late_checkins(raw: DataFrame, lag: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Check-ins that landed more than ``lag`` after the guest arrived, with
    the delay in whole seconds.  These rows revise days already published."""
    arrived = parse_dayfirst_timestamp(F.col("created_at"))
    lag_seconds = int(lag.total_seconds())
    rows = raw.select("sheet_row", "landed_at", arrived.alias("arrived_at"))
    return rows.where(
        F.col("arrived_at").isNotNull()
        & (F.col("landed_at") > F.col("arrived_at") + F.make_dt_interval(secs=F.lit(lag_seconds)))
    ).select(
        "sheet_row", "landed_at", "arrived_at",
        F.timestamp_diff("SECOND", F.col("arrived_at"), F.col("landed_at")).alias("delay_seconds"),
    )


def approx_distinct_guests_daily(guests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Check-ins per day (exact) and distinct guest codes per day (HyperLogLog
    estimate, relative standard deviation ``rsd``).  NULL and empty codes are
    not guests.  The sketch merges map-side, so a crowded day costs one small
    register array per task, not its list of codes."""
    code = F.col("guest_code")
    real = F.when(code.isNotNull() & (code != F.lit("")), code)
    return (
        guests.where(F.col("arrived_at").isNotNull())
        .groupBy(F.to_date("arrived_at").alias("date_key"))
        .agg(F.count(F.lit(1)).alias("checkins"), F.approx_count_distinct(real, rsd).alias("distinct_guests"))
    )


def landing_delay_daily(raw: DataFrame, lag: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Per arrival day: check-ins with a readable arrival time, how many
    reached the lake more than ``lag`` after the arrival, and the mean and
    greatest delay in seconds -- how far behind the guest desk the lake runs.
    Replayed records count each time they landed."""
    arrived = parse_dayfirst_timestamp(F.col("created_at"))
    rows = raw.select(arrived.alias("arrived_at"), "landed_at").where(F.col("arrived_at").isNotNull())
    delay = F.timestamp_diff("SECOND", F.col("arrived_at"), F.col("landed_at"))
    late = F.col("landed_at") > F.col("arrived_at") + F.make_dt_interval(secs=F.lit(int(lag.total_seconds())))
    return rows.groupBy(F.to_date("arrived_at").alias("date_key")).agg(
        F.count(F.lit(1)).alias("checkins"),
        F.count_if(late).alias("late_checkins"),
        F.avg(delay).alias("avg_delay_seconds"),
        F.max(delay).alias("max_delay_seconds"),
    )


# ---------------------------------------------------------------- reference SQL

CUMULATIVE_ARRIVALS_SQL = f"""
SELECT date_key, hour, arrivals,
  CAST(sum(arrivals) OVER (PARTITION BY date_key ORDER BY hour) AS BIGINT) AS cumulative_arrivals
FROM ({FACT_HOURLY_ARRIVALS_SQL})
"""

PEAK_ARRIVAL_HOUR_SQL = f"""
SELECT date_key, arg_min(hour, (-arrivals, hour)) AS peak_hour, max(arrivals) AS peak_arrivals,
  CAST(sum(arrivals) AS BIGINT) AS day_arrivals
FROM ({FACT_HOURLY_ARRIVALS_SQL}) GROUP BY date_key
"""

HOURLY_ARRIVALS_FILLED_SQL = f"""
WITH h AS ({FACT_HOURLY_ARRIVALS_SQL})
SELECT d.date_key, CAST(hr.hour AS INTEGER) AS hour, COALESCE(h.arrivals, 0) AS arrivals
FROM (SELECT DISTINCT date_key FROM h) d CROSS JOIN range(24) hr(hour)
LEFT JOIN h ON h.date_key = d.date_key AND h.hour = hr.hour
"""

LATE_CHECKINS_SQL = f"""
SELECT sheet_row, landed_at, arrived_at, CAST(date_diff('second', arrived_at, landed_at) AS BIGINT) AS delay_seconds
FROM (SELECT sheet_row, landed_at, {q.dayfirst_timestamp('created_at')} AS arrived_at FROM guest_checkins)
WHERE arrived_at IS NOT NULL AND landed_at > arrived_at + INTERVAL 1 HOUR
"""

# Exact distinct counts: the estimate must stay within a few percent of these.
DISTINCT_GUESTS_DAILY_EXACT_SQL = f"""
SELECT CAST(arrived_at AS DATE) AS date_key, count(*) AS checkins,
  count(DISTINCT CASE WHEN guest_code <> '' THEN guest_code END) AS distinct_guests
FROM ({silver_guests_sql(q.max_landed('guest_checkins'))}) WHERE arrived_at IS NOT NULL GROUP BY 1
"""


LANDING_DELAY_DAILY_SQL = f"""
SELECT CAST(arrived_at AS DATE) AS date_key, count(*) AS checkins,
  count(*) FILTER (WHERE landed_at > arrived_at + INTERVAL 1 HOUR) AS late_checkins,
  avg(date_diff('second', arrived_at, landed_at)) AS avg_delay_seconds,
  CAST(max(date_diff('second', arrived_at, landed_at)) AS BIGINT) AS max_delay_seconds
FROM (SELECT landed_at, {q.dayfirst_timestamp('created_at')} AS arrived_at FROM guest_checkins)
WHERE arrived_at IS NOT NULL GROUP BY 1
"""
