"""The event dashboard: one zero-filled row per calendar day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import date_series, weekend_flag
from ..functions.dates import as_date
from ..session import reliable_checkpoint
from . import sqltext as q
from .gold import (
    FACT_DAILY_WEATHER_SQL,
    FACT_GIFTS_SQL,
    FACT_HOURLY_ARRIVALS_SQL,
    attendance_from_counts,
    fact_attendance_sql,
    fact_from_partials,
    gift_partial_columns,
    invitation_code_counts,
    with_side_kind,
)

COUNT_COLUMNS = ("invited", "attended", "absent", "walk_ins", "arrivals", "total_gifts")
WEATHER_COLUMNS = ("min_temperature", "max_temperature", "dominant_weather")


def daily_dashboard(
    spark: SparkSession,
    attendance: DataFrame,
    gifts: DataFrame,
    daily_weather: DataFrame,
    start=None,
    end=None,
) -> DataFrame:
    """Attendance, arrivals, gifts and venue weather for every day from
    ``start`` to ``end`` (default: the first and last dated attendance row).

    Daily arrivals are the day's total over the hourly arrivals fact, which
    is the count of non-NULL guest codes among dated check-ins -- the gift
    fact's ``total_gifts`` -- so it is taken from there instead of a second
    pass over the check-ins.  All inputs are at day grain, so every join here
    is between small frames.  The default date range comes from the same
    attendance plan that is joined, so its shuffle is computed once and
    reused rather than re-run in a subquery.
    """
    dated = attendance.where(F.col("date_key").isNotNull())
    if start is None or end is None:
        span = dated.agg(F.min("date_key").alias("lo"), F.max("date_key").alias("hi"))
        lo = F.col("lo") if start is None else as_date(start)
        hi = F.col("hi") if end is None else as_date(end)
        days = span.select(F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))).alias("date_key"))
    else:
        days = date_series(spark, start, end)
    days = days.select("date_key", F.date_format("date_key", "EEEE").alias("day_name"), weekend_flag(F.col("date_key")).alias("weekend_flag"))
    g = gifts.select("date_key", F.col("total_gifts").alias("arrivals"), "total_gifts", "total_amount")
    w = daily_weather.groupBy("date_key").agg(
        F.min_by(F.struct(*WEATHER_COLUMNS), F.col("location_id")).alias("w")
    ).select("date_key", "w.*")
    out = days.join(dated, "date_key", "left").join(g, "date_key", "left").join(w, "date_key", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "date_key", "day_name", "weekend_flag",
        *[F.coalesce(F.col(c), zero).alias(c) for c in COUNT_COLUMNS],
        "total_amount", *WEATHER_COLUMNS,
    )


def guest_day_parts(guests: DataFrame, sides: DataFrame) -> DataFrame:
    """One pass over the check-ins: per (invitation code, arrival date) the
    row count ``c``, the rows with a guest code ``a`` and the additive parts
    of the gift fact.  Attendance needs the first two per code; gifts sum the
    parts over codes."""
    rows = with_side_kind(guests, sides)
    return rows.groupBy(
        F.col("invitation_code").alias("chk_code"), F.to_date("arrived_at").alias("arrival_date")
    ).agg(F.count(F.lit(1)).alias("c"), F.count("guest_code").alias("a"), *gift_partial_columns())


def daily_dashboard_one_pass(
    spark: SparkSession,
    invitations: DataFrame,
    guests: DataFrame,
    sides: DataFrame,
    daily_weather: DataFrame,
    start=None,
    end=None,
) -> DataFrame:
    """``daily_dashboard`` reading the check-ins once.

    The per-(code, day) parts are checkpointed (they are far smaller than the
    check-ins: one row per code and day), and both the attendance and the
    gift figures are derived from them; the day-grain attendance is
    checkpointed too, since the date range and the join both read it."""
    parts = reliable_checkpoint(guest_day_parts(guests, sides))
    chk = parts.select("chk_code", "arrival_date", "c", "a")
    attendance = reliable_checkpoint(attendance_from_counts(chk, invitation_code_counts(invitations)))
    dated_parts = parts.where(F.col("arrival_date").isNotNull()).select(
        F.col("arrival_date").alias("date_key"),
        F.col("c").alias("day_rows"),
        F.col("a").alias("total_gifts"),
        *[c for c in parts.columns if c not in ("chk_code", "arrival_date", "c", "a")],
    )
    return daily_dashboard(spark, attendance, fact_from_partials(dated_parts), daily_weather, start, end)


DAILY_DASHBOARD_SQL = f"""
WITH a AS ({fact_attendance_sql(q.max_landed('guest_checkins', 'invitation_list'))}),
h AS ({FACT_HOURLY_ARRIVALS_SQL}), g AS ({FACT_GIFTS_SQL}), w AS ({FACT_DAILY_WEATHER_SQL}),
days AS (SELECT CAST(d AS DATE) AS date_key FROM generate_series(
           (SELECT min(date_key) FROM a), (SELECT max(date_key) FROM a), INTERVAL 1 DAY) AS t(d)),
wd AS (SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY date_key ORDER BY location_id) = 1),
hd AS (SELECT date_key, CAST(sum(arrivals) AS BIGINT) AS arrivals FROM h GROUP BY 1)
SELECT days.date_key, dayname(days.date_key) AS day_name,
  CASE WHEN dayofweek(days.date_key) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS weekend_flag,
  COALESCE(a.invited, 0) AS invited, COALESCE(a.attended, 0) AS attended, COALESCE(a.absent, 0) AS absent,
  COALESCE(a.walk_ins, 0) AS walk_ins, COALESCE(hd.arrivals, 0) AS arrivals, COALESCE(g.total_gifts, 0) AS total_gifts,
  g.total_amount, wd.min_temperature, wd.max_temperature, wd.dominant_weather
FROM days LEFT JOIN a ON a.date_key = days.date_key LEFT JOIN hd ON hd.date_key = days.date_key
LEFT JOIN g ON g.date_key = days.date_key LEFT JOIN wd ON wd.date_key = days.date_key
"""
