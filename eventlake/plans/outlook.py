"""Forecasts put to use: the outlook of every forecast area, and guest arrivals
set against the venue's weather."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import parse_local_timestamp
from ..operators import forecast_slots
from ..schemas import FORECAST_DOCUMENT
from ..sources.landing import is_json_object
from . import sqltext as q
from .gold import VENUE_VILLAGE
from .silver import has_slots, silver_guests_body
from .weather import LATEST_FORECAST_PER_SLOT_SQL, typed_slot_columns

# A forecast slot describes the three hours from its local time on.
SLOT_HOURS = 3


def area_outlook(responses: DataFrame, areas: DataFrame) -> DataFrame:
    """The newest usable forecast of every area: its slots, the time they span,
    temperature range, strongest wind and total rain.

    A response is usable when its body is one JSON object with at least one slot,
    so a failed fetch never hides an older forecast.  An area without a usable
    response has 0 slots and NULL readings.  Each task keeps one response per area
    before the shuffle, and only the chosen ones are unnested."""
    body = F.col("body")
    documents = responses.where(is_json_object(body)).select(
        "area_code", "response_id", "fetched_at", F.from_json(body, FORECAST_DOCUMENT).alias("document")
    )
    newest_first = Window.partitionBy("area_code").orderBy(F.desc("fetched_at"), F.desc("response_id"))
    newest = documents.where(has_slots(F.col("document.data"))).withColumn("_rank", F.row_number().over(newest_first))
    slots = forecast_slots(
        newest.where(F.col("_rank") == 1).select("area_code", "response_id", "fetched_at", "document.*"),
        keep=("area_code", "response_id", "fetched_at"),
    )
    readings = slots.select(
        F.col("area_code").alias("_area"), "response_id", "fetched_at",
        parse_local_timestamp(F.col("slot.local_datetime")).alias("local_datetime"), *typed_slot_columns(),
    )
    outlook = readings.groupBy("_area", "response_id", "fetched_at").agg(
        F.count(F.lit(1)).alias("slots"),
        F.min("local_datetime").alias("first_slot"),
        F.max("local_datetime").alias("last_slot"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.max("wind_speed").alias("max_wind_speed"),
        F.sum("precipitation").alias("total_precipitation"),
    )
    return areas.join(outlook, F.col("area_code") == F.col("_area"), "left").select(
        "area_code", F.col("desa").alias("village"), "response_id", "fetched_at",
        F.coalesce("slots", F.lit(0).cast("long")).alias("slots"),
        "first_slot", "last_slot", "min_temperature", "max_temperature", "max_wind_speed", "total_precipitation",
    )


def _span(stamp: Column) -> Column:
    """Number of the three-hour span of the calendar that holds a zone-less time."""
    return F.date_diff(F.to_date(stamp), F.lit("1970-01-01").cast("date")) * (24 // SLOT_HOURS) + F.floor(F.hour(stamp) / SLOT_HOURS)


def arrivals_in_weather(guests: DataFrame, forecast: DataFrame, village: str = VENUE_VILLAGE) -> DataFrame:
    """Arrivals and gift money in each forecast slot of the venue, from the current
    ``forecast``; check-ins in no slot form one more row with a NULL slot.

    A check-in belongs to the last slot that began at or before it, less than three
    hours ago.  Such a slot began in the same three-hour span of the calendar or the
    one before, so slots are offered to both and joined by equality; within a
    span each ends where the next begins, so that one at most fits.  Check-ins are
    counted per arrival time first."""
    newest_first = Window.partitionBy("local_datetime").orderBy(F.desc("landed_at"), F.desc("payload_id"))
    venue = forecast.where(F.col("village") == village).withColumn("_rank", F.row_number().over(newest_first))
    slots = venue.where(F.col("_rank") == 1).select("local_datetime", "weather_desc", "temperature", "precipitation")

    start = F.col("local_datetime")
    offered = slots.select(start.alias("slot_start"), F.explode(F.array(_span(start), _span(start) + 1)).alias("span"))
    following = F.lead("slot_start").over(Window.partitionBy("span").orderBy("slot_start"))
    offered = offered.withColumn("slot_end", F.least(F.col("slot_start") + F.make_dt_interval(hours=F.lit(SLOT_HOURS)), following))

    counted = guests.where(F.col("arrived_at").isNotNull()).groupBy("arrived_at").agg(
        F.count("guest_code").alias("n"), F.sum("amount").alias("money")
    ).withColumn("_span", _span(F.col("arrived_at")))
    within = (F.col("_span") == F.col("span")) & (F.col("arrived_at") >= F.col("slot_start")) & (F.col("arrived_at") < F.col("slot_end"))
    totals = counted.join(offered, within, "left").groupBy("slot_start").agg(
        F.sum("n").alias("arrivals"), F.sum("money").cast("long").alias("gift_amount")
    )
    return slots.join(totals, start == F.col("slot_start"), "full").select(
        start.alias("slot_start"), "weather_desc", "temperature", "precipitation",
        F.coalesce("arrivals", F.lit(0).cast("long")).alias("arrivals"), "gift_amount",
    )


# ---------------------------------------------------------------- reference SQL

AREA_OUTLOOK_SQL = f"""
WITH r AS (SELECT area_code, response_id, fetched_at, TRY_CAST(body AS JSON) AS doc FROM forecast_responses
           WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END),
e AS (SELECT area_code, response_id, fetched_at, unnest(TRY_CAST(doc->'data' AS JSON[])) AS element FROM r),
d AS (SELECT area_code, response_id, fetched_at, unnest(TRY_CAST(element->'cuaca' AS JSON[])) AS day FROM e),
s AS (SELECT area_code, response_id, fetched_at, unnest(TRY_CAST(day AS JSON[])) AS slot FROM d),
newest AS (SELECT * FROM s QUALIFY dense_rank() OVER (PARTITION BY area_code ORDER BY fetched_at DESC, response_id DESC) = 1),
typed AS (SELECT area_code, response_id, fetched_at, {q.iso_timestamp("(slot->>'local_datetime')")} AS local_datetime,
  {q.lenient_int("(slot->>'t')")} AS t, {q.lenient_double("(slot->>'ws')")} AS ws, {q.lenient_double("(slot->>'tp')")} AS tp FROM newest)
SELECT a.area_code, a.desa AS village, response_id, fetched_at, count(response_id) AS slots,
  min(local_datetime) AS first_slot, max(local_datetime) AS last_slot, min(t) AS min_temperature, max(t) AS max_temperature,
  max(ws) AS max_wind_speed, sum(tp) AS total_precipitation
FROM forecast_areas a LEFT JOIN typed ON a.area_code = typed.area_code GROUP BY a.area_code, a.desa, response_id, fetched_at
"""

ARRIVALS_IN_WEATHER_SQL = f"""
WITH s AS (SELECT * FROM ({LATEST_FORECAST_PER_SLOT_SQL}) WHERE village = '{VENUE_VILLAGE}'
           QUALIFY row_number() OVER (PARTITION BY local_datetime ORDER BY landed_at DESC, payload_id DESC) = 1),
g AS (SELECT * FROM ({silver_guests_body()}) WHERE arrived_at IS NOT NULL),
placed AS (SELECT g.guest_code, g.amount, CASE WHEN g.arrived_at < s.local_datetime + INTERVAL {SLOT_HOURS} HOUR THEN s.local_datetime END AS slot
           FROM g ASOF LEFT JOIN s ON g.arrived_at >= s.local_datetime),
totals AS (SELECT slot, count(guest_code) AS arrivals, CAST(sum(amount) AS BIGINT) AS gift_amount FROM placed GROUP BY slot)
SELECT s.local_datetime AS slot_start, s.weather_desc, s.temperature, s.precipitation,
  COALESCE(arrivals, 0) AS arrivals, gift_amount
FROM s FULL JOIN totals ON s.local_datetime = totals.slot
"""
