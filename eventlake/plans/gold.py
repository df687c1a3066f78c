"""Gold layer: dimensions and the four facts of the star schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import (
    date_hour,
    date_names,
    date_parts,
    digest_key,
    first_non_null,
    lenient_double,
    parse_local_timestamp,
    weekend_flag,
)
from ..functions.dates import as_date
from ..operators import (
    attach_key_set,
    conditional_sum_expr,
    distinct_rows,
    filter_contains,
    filter_equals,
    filter_not_null,
    frequency_order,
    grouped_count,
    project,
    reconcile,
    round_half_up,
)
from . import sqltext as q
from .bronze import BRONZE_FORECAST_SQL
from .silver import silver_guests_sql, silver_invitations_sql, silver_locations_sql, silver_weather_sql

# The venue village: the forecast feed serves one reception venue.
VENUE_VILLAGE = "tapanrejo"

DEFAULT_CALENDAR = ("2025-01-01", "2030-12-31")

# Exact type for sums of readings before a rounded mean is taken.
EXACT = "decimal(38,10)"


# ------------------------------------------------------------------ dimensions


def dim_guest(guests: DataFrame) -> DataFrame:
    return guests.select("invitation_code", "guest_code", "name", "address", "amount", "side")


def dim_invitation(invitations: DataFrame) -> DataFrame:
    return invitations.select("invitation_code", "name", "address", "gender")


def dim_weather(weather: DataFrame) -> DataFrame:
    return weather.drop("created_at", "updated_at")


def dim_location(locations: DataFrame) -> DataFrame:
    return locations.drop("created_at", "updated_at")


def calendar_columns(days: DataFrame, col: str = "date_key") -> DataFrame:
    c = F.col(col)
    parts = date_parts(c)
    names = date_names(c)
    return days.select(
        c,
        *[parts[k].alias(k) for k in ("year", "quarter", "month", "day_of_month", "day_of_week")],
        *[names[k].alias(k) for k in ("month_name", "month_name_short", "day_name", "day_name_short")],
        weekend_flag(c).alias("weekend_flag"),
    )


def dim_calendar(guests: DataFrame, start=DEFAULT_CALENDAR[0], end=DEFAULT_CALENDAR[1]) -> DataFrame:
    """One row per day, both ends included (2,191 rows by default).  An arrival
    outside the range moves that end to the day of arrival."""
    day = F.to_date("arrived_at")
    ends = guests.agg(F.least(as_date(start), F.min(day)).alias("start"), F.greatest(as_date(end), F.max(day)).alias("end"))
    return calendar_columns(ends.select(F.explode(F.sequence("start", "end")).alias("date_key")))


def dim_observed_dates(guests: DataFrame) -> DataFrame:
    """Distinct arrival days with year, month, English month name and day."""
    days = distinct_rows(filter_not_null(guests, "arrived_at"), [F.to_date("arrived_at").alias("date_key")])
    c = F.col("date_key")
    parts = date_parts(c)
    return project(days, {"date_key": c, "year": parts["year"], "month": parts["month"], "month_name": date_names(c)["month_name"], "day_of_month": parts["day_of_month"]})


# ----------------------------------------------------------------------- facts


def checkin_code_counts(guests: DataFrame) -> DataFrame:
    """Check-ins per (invitation code, arrival date): rows ``c`` and rows
    with a guest code ``a``."""
    return guests.groupBy(
        F.col("invitation_code").alias("chk_code"), F.to_date("arrived_at").alias("arrival_date")
    ).agg(F.count(F.lit(1)).alias("c"), F.count("guest_code").alias("a"))


def invitation_code_counts(invitations: DataFrame) -> DataFrame:
    """Invitations per code ``i`` with the run date they are stamped with."""
    return invitations.groupBy(F.col("invitation_code").alias("inv_code")).agg(
        F.count(F.lit(1)).alias("i"), F.max(F.to_date("created_at")).alias("run_date")
    )


def attendance_from_counts(chk: DataFrame, inv: DataFrame) -> DataFrame:
    """Daily attendance from per-code counts of both sides (see
    ``fact_attendance``)."""
    j = reconcile(inv.withColumnRenamed("inv_code", "code"), chk.withColumnRenamed("chk_code", "code"), "code")
    j = j.withColumnsRenamed({"expected_code": "inv_code", "actual_code": "chk_code"})
    has_chk, has_inv = F.col("c").isNotNull(), F.col("i").isNotNull()
    both = has_chk & has_inv
    c, a, i = F.col("c"), F.col("a"), F.col("i")
    zero = F.lit(0).cast("long")
    rows = j.select(
        first_non_null(F.col("arrival_date"), F.col("run_date")).alias("date_key"),
        F.when(both, i * c).when(has_inv & F.col("inv_code").isNotNull(), i).otherwise(zero).alias("invited"),
        F.when(both, i * a).when(has_chk, a).otherwise(zero).alias("attended"),
        F.when(both, zero).when(has_chk, F.when(F.col("chk_code").isNull(), c).otherwise(zero)).otherwise(i).alias("absent"),
        F.when(both, zero).when(has_chk, c).otherwise(F.when(F.col("inv_code").isNull(), i).otherwise(zero)).alias("walk_ins"),
    )
    return rows.groupBy("date_key").agg(
        *[F.sum(n).cast("long").alias(n) for n in ("invited", "attended", "absent", "walk_ins")]
    )


def fact_attendance(invitations: DataFrame, guests: DataFrame) -> DataFrame:
    """Invited, attended, absent and walk-in counts per day.

    Semantics are those of a full outer join of invitations and check-ins on
    the invitation code, counted over joined rows (a code issued i times and
    used c times gives i*c rows).  The join is never materialised: each side
    is first aggregated per code (check-ins also per arrival date) with a
    map-side partial aggregate, and the pair counts are products of the
    per-code counts.  The hot codes (blank, shared family code) therefore
    reach the join as a handful of rows, and no pair is ever emitted.
    """
    return attendance_from_counts(checkin_code_counts(guests), invitation_code_counts(invitations))


def fact_hourly_arrivals(guests: DataFrame) -> DataFrame:
    """Non-NULL guest codes per arrival date and hour; empty hours absent."""
    day, hour = date_hour(F.col("arrived_at"))
    return grouped_count(filter_not_null(guests, "arrived_at"), [day.alias("date_key"), hour.alias("hour")], "guest_code", "arrivals")


def with_side_kind(guests: DataFrame, sides: DataFrame) -> DataFrame:
    """Attach ``side_kind`` ('male', 'female' or NULL) from the family-side
    labels, matched exactly against the trimmed side.  The label table is a
    fixed two-row lookup, so the planner broadcasts it on its size estimate."""
    labels = sides.select(F.col("pihak").alias("_label"), F.col("side").alias("side_kind"))
    return guests.join(labels, F.col("side") == F.col("_label"), "left").drop("_label")


def gift_aggregates(kind: str = "side_kind", amount: str = "amount", guest: str = "guest_code") -> list:
    """Aggregates of the gift fact over rows carrying ``side_kind``."""
    kind, amount, guest = F.col(kind), F.col(amount), F.col(guest)
    out = []
    for k in ("male", "female"):
        is_k = kind == F.lit(k)
        out.append(F.count_if(is_k).alias(f"{k}_gifts"))
        out.append(conditional_sum_expr(amount, is_k).cast("long").alias(f"{k}_amount"))
    out += [
        F.count(guest).alias("total_gifts"),
        F.sum(amount).cast("long").alias("total_amount"),
        F.avg(amount).alias("avg_amount"),
    ]
    return out


def fact_gifts(guests: DataFrame, sides: DataFrame) -> DataFrame:
    """Gift count and amount per family side, plus daily totals and mean."""
    dated = filter_not_null(guests, "arrived_at").withColumn("date_key", F.to_date("arrived_at"))
    return with_side_kind(dated, sides).groupBy("date_key").agg(*gift_aggregates())


def gift_partial_columns() -> list:
    """Additive per-group parts of the gift fact, over rows that carry
    ``side_kind``, ``amount`` and ``guest_code``."""
    amount = F.col("amount")
    parts = []
    for k in ("male", "female"):
        is_k = F.col("side_kind") == F.lit(k)
        parts += [
            F.count_if(is_k).alias(f"{k}_gifts"),
            F.coalesce(F.sum(F.when(is_k, amount)), F.lit(0)).cast("long").alias(f"{k}_sum"),
            F.count(F.when(is_k, amount)).alias(f"{k}_n"),
        ]
    parts += [
        F.coalesce(F.sum(amount), F.lit(0)).cast("long").alias("amount_sum"),
        F.count(amount).alias("amount_n"),
    ]
    return parts


def fact_from_partials(partials: DataFrame) -> DataFrame:
    """The gift fact from summed partials.  A side's amount is NULL only when
    every row of the day is on that side with no amount."""
    sums = partials.groupBy("date_key").agg(
        *[F.sum(c).cast("long").alias(c) for c in partials.columns if c not in ("date_key", "batch_id")]
    )
    out = [F.col("date_key")]
    for k in ("male", "female"):
        all_k_without_amount = (F.col("day_rows") == F.col(f"{k}_gifts")) & (F.col(f"{k}_n") == 0)
        out += [
            F.col(f"{k}_gifts"),
            F.when(all_k_without_amount, F.lit(None).cast("long")).otherwise(F.col(f"{k}_sum")).alias(f"{k}_amount"),
        ]
    has_amount = F.col("amount_n") > 0
    out += [
        F.col("total_gifts"),
        F.when(has_amount, F.col("amount_sum")).alias("total_amount"),
        F.when(has_amount, F.col("amount_sum") / F.col("amount_n")).alias("avg_amount"),
    ]
    return sums.select(*out)


def _daily_mean(name: str) -> Column:
    """Rounded mean from exact sums; from double sums on a day with a reading too
    large for them."""
    n = F.sum(f"cnt_{name}")
    exact = round_half_up(F.sum(f"sum_{name}") / n).cast("double")
    return F.when(F.sum(f"fit_{name}") == n, exact).otherwise(round_half_up(F.sum(f"wide_{name}") / n))


def daily_reading_summary(
    readings: DataFrame, date_col, dominant: str = "frequency", keys: tuple[str, ...] = ()
) -> DataFrame:
    """Per day (and ``keys``): temperature range and rounded means, and the
    condition.

    One pass: readings are counted per (keys, day, condition) with partial
    sums, then rolled up to the day.  Sums are exact decimals, so the rounded
    mean does not depend on the order in which partial sums are combined.
    ``dominant='frequency'`` takes the most frequent condition (ties to the
    smallest, NULL last); ``'greatest'`` the greatest condition string."""
    t, h = F.col("temperature"), F.col("humidity")
    per_cond = readings.groupBy(*keys, date_col.alias("date_key"), F.col("weather_desc")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(t).alias("min_t"),
        F.max(t).alias("max_t"),
        F.sum(t.try_cast(EXACT)).alias("sum_t"),
        F.sum(t.cast("double")).alias("wide_t"),
        F.count(t.try_cast(EXACT)).alias("fit_t"),
        F.count(t).alias("cnt_t"),
        F.sum(h.try_cast(EXACT)).alias("sum_h"),
        F.sum(h.cast("double")).alias("wide_h"),
        F.count(h.try_cast(EXACT)).alias("fit_h"),
        F.count(h).alias("cnt_h"),
    )
    if dominant == "frequency":
        cond = F.min_by(F.col("weather_desc"), frequency_order(F.col("n"), F.col("weather_desc")))
    else:
        cond = F.max(F.col("weather_desc"))
    return per_cond.groupBy(*keys, "date_key").agg(
        F.min("min_t").alias("min_temperature"),
        F.max("max_t").alias("max_temperature"),
        _daily_mean("t").alias("avg_temperature"),
        _daily_mean("h").alias("avg_humidity"),
        cond.alias("dominant_weather"),
    )


def venue_location_ids(locations: DataFrame, village: str = VENUE_VILLAGE) -> DataFrame:
    return filter_equals(locations, "village", village).select("location_id")


def fact_daily_weather(weather: DataFrame, locations: DataFrame, village: str = VENUE_VILLAGE) -> DataFrame:
    """Per local date and venue location id: min, max and mean temperature,
    mean humidity and the dominant condition.

    Readings carry no place (the feed is taken to serve one venue), so every
    reading counts for every location id of the venue village.  The day
    summary is computed once and then repeated per venue id; no venue id
    gives no rows.
    """
    readings = filter_not_null(weather, "local_datetime")
    daily = daily_reading_summary(readings, F.to_date("local_datetime"))
    out = attach_key_set(daily, venue_location_ids(locations, village), "location_id")
    return out.select(
        "date_key", "location_id", "min_temperature", "max_temperature",
        "avg_temperature", "avg_humidity", "dominant_weather",
    )


def daily_weather_distinct(bronze: DataFrame, locations: DataFrame, village: str = VENUE_VILLAGE) -> DataFrame:
    """Variant daily venue weather over distinct (day, condition, t, hu)
    readings typed as doubles; venue matched by substring and keyed by the
    digest of the cleaned village; condition = greatest string; a NULL day
    is kept as its own group."""
    distinct = distinct_rows(bronze, [
        F.to_date(parse_local_timestamp(F.col("local_datetime"))).alias("d"),
        "weather_desc",
        lenient_double(F.col("t")).alias("temperature"),
        lenient_double(F.col("hu")).alias("humidity"),
    ])
    daily = daily_reading_summary(distinct, F.col("d"), dominant="greatest")
    venue = filter_contains(locations, "village", village).select(
        digest_key(F.col("village")).alias("location_id")
    )
    out = attach_key_set(daily, venue, "location_id")
    return out.select(
        "date_key", "location_id",
        F.col("min_temperature").cast("double").alias("min_temperature"),
        F.col("max_temperature").cast("double").alias("max_temperature"),
        "avg_temperature", "avg_humidity", "dominant_weather",
    )


# ---------------------------------------------------------------- reference SQL

_GUEST_AS_OF = q.max_landed("guest_checkins")
_INVITATION_AS_OF = q.max_landed("invitation_list")
_SHEETS_AS_OF = q.max_landed("guest_checkins", "invitation_list")
_FORECAST_AS_OF = q.max_landed("forecast_payloads")

DIM_GUEST_SQL = f"SELECT invitation_code, guest_code, name, address, amount, side FROM ({silver_guests_sql(_GUEST_AS_OF)})"
DIM_INVITATION_SQL = f"SELECT invitation_code, name, address, gender FROM ({silver_invitations_sql(_INVITATION_AS_OF)})"
DIM_WEATHER_SQL = f"SELECT * EXCLUDE (created_at, updated_at) FROM ({silver_weather_sql(_FORECAST_AS_OF)})"
DIM_LOCATION_SQL = f"SELECT * EXCLUDE (created_at, updated_at) FROM ({silver_locations_sql(_FORECAST_AS_OF)})"

DIM_OBSERVED_DATES_SQL = f"""
SELECT date_key, CAST(year(date_key) AS INTEGER) AS year, CAST(month(date_key) AS INTEGER) AS month,
  monthname(date_key) AS month_name, CAST(day(date_key) AS INTEGER) AS day_of_month
FROM (SELECT DISTINCT CAST(arrived_at AS DATE) AS date_key FROM ({silver_guests_sql(_GUEST_AS_OF)}) WHERE arrived_at IS NOT NULL)
"""

DIM_CALENDAR_SQL = f"""
WITH ends AS (SELECT least(DATE '{DEFAULT_CALENDAR[0]}', min(CAST(arrived_at AS DATE))) AS a,
                greatest(DATE '{DEFAULT_CALENDAR[1]}', max(CAST(arrived_at AS DATE))) AS z FROM ({silver_guests_sql(_GUEST_AS_OF)})),
d AS (SELECT CAST(unnest(generate_series(a, z, INTERVAL 1 DAY)) AS DATE) AS date_key FROM ends)
SELECT date_key, CAST(year(date_key) AS INTEGER) AS year, CAST(quarter(date_key) AS INTEGER) AS quarter,
  CAST(month(date_key) AS INTEGER) AS month, CAST(day(date_key) AS INTEGER) AS day_of_month,
  CAST(dayofweek(date_key) + 1 AS INTEGER) AS day_of_week, monthname(date_key) AS month_name,
  left(monthname(date_key), 3) AS month_name_short, dayname(date_key) AS day_name, left(dayname(date_key), 3) AS day_name_short,
  CASE WHEN dayofweek(date_key) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS weekend_flag
FROM d
"""


def fact_attendance_sql(as_of_sql: str) -> str:
    return f"""
WITH i AS (SELECT *, TRUE AS present FROM ({silver_invitations_sql(as_of_sql)})),
     g AS ({silver_guests_sql(as_of_sql)})
SELECT COALESCE(CAST(g.arrived_at AS DATE), CASE WHEN i.present THEN CAST(i.created_at AS DATE) END) AS date_key,
  count(*) FILTER (WHERE i.invitation_code IS NOT NULL) AS invited,
  count(*) FILTER (WHERE g.guest_code IS NOT NULL) AS attended,
  count(*) FILTER (WHERE g.invitation_code IS NULL) AS absent,
  count(*) FILTER (WHERE i.invitation_code IS NULL) AS walk_ins
FROM i FULL OUTER JOIN g ON i.invitation_code = g.invitation_code
GROUP BY 1
"""


FACT_ATTENDANCE_SQL = fact_attendance_sql(_SHEETS_AS_OF)

FACT_HOURLY_ARRIVALS_SQL = f"""
SELECT CAST(arrived_at AS DATE) AS date_key, CAST(hour(arrived_at) AS INTEGER) AS hour, count(guest_code) AS arrivals
FROM ({silver_guests_sql(_GUEST_AS_OF)}) WHERE arrived_at IS NOT NULL GROUP BY 1, 2
"""

GIFT_AGGREGATES_SQL = """
  count(*) FILTER (WHERE s.side = 'male') AS male_gifts,
  CAST(sum(CASE WHEN s.side = 'male' THEN g.amount ELSE 0 END) AS BIGINT) AS male_amount,
  count(*) FILTER (WHERE s.side = 'female') AS female_gifts,
  CAST(sum(CASE WHEN s.side = 'female' THEN g.amount ELSE 0 END) AS BIGINT) AS female_amount,
  count(g.guest_code) AS total_gifts,
  CAST(sum(g.amount) AS BIGINT) AS total_amount,
  avg(g.amount) AS avg_amount"""

FACT_GIFTS_SQL = f"""
SELECT CAST(g.arrived_at AS DATE) AS date_key, {GIFT_AGGREGATES_SQL}
FROM ({silver_guests_sql(_GUEST_AS_OF)}) g LEFT JOIN family_sides s ON g.side = s.pihak
WHERE g.arrived_at IS NOT NULL GROUP BY 1
"""


def _daily_summary_sql(source: str, date_expr: str, dominant: str) -> str:
    return f"""
SELECT {date_expr} AS date_key, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
  {q.round2_mean('temperature')} AS avg_temperature, {q.round2_mean('humidity')} AS avg_humidity,
  {dominant} AS dominant_weather
FROM {source} GROUP BY 1"""


FACT_DAILY_WEATHER_SQL = f"""
WITH w AS (SELECT * FROM ({silver_weather_sql(_FORECAST_AS_OF)}) WHERE local_datetime IS NOT NULL),
counts AS (SELECT CAST(local_datetime AS DATE) AS d, weather_desc, count(*) AS n FROM w GROUP BY 1, 2),
ranked AS (SELECT d, weather_desc, row_number() OVER (PARTITION BY d ORDER BY n DESC, weather_desc ASC NULLS LAST) AS rn FROM counts),
daily AS ({_daily_summary_sql('w', 'CAST(local_datetime AS DATE)', 'NULL')}),
venue AS (SELECT DISTINCT location_id FROM ({silver_locations_sql(_FORECAST_AS_OF)}) WHERE village = '{VENUE_VILLAGE}' AND location_id IS NOT NULL)
SELECT daily.date_key, venue.location_id, CAST(min_temperature AS INTEGER) AS min_temperature,
  CAST(max_temperature AS INTEGER) AS max_temperature, avg_temperature, avg_humidity, ranked.weather_desc AS dominant_weather
FROM daily JOIN ranked ON ranked.d = daily.date_key AND ranked.rn = 1 CROSS JOIN venue
"""

DAILY_WEATHER_DISTINCT_SQL = f"""
WITH r AS (SELECT DISTINCT CAST({q.iso_timestamp('local_datetime')} AS DATE) AS d, weather_desc,
             {q.lenient_double('t')} AS temperature, {q.lenient_double('hu')} AS humidity
           FROM ({BRONZE_FORECAST_SQL})),
daily AS ({_daily_summary_sql('r', 'd', 'max(weather_desc)')}),
venue AS (SELECT DISTINCT {q.digest_key('village')} AS location_id FROM ({silver_locations_sql(_FORECAST_AS_OF)})
          WHERE lower(village) LIKE '%{VENUE_VILLAGE}%')
SELECT daily.date_key, venue.location_id, min_temperature, max_temperature, avg_temperature, avg_humidity, dominant_weather
FROM daily CROSS JOIN venue
"""
