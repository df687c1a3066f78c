"""Hand-worked cases for the rules that give plausible wrong numbers when
missed: joined-row attendance counts, gift sides and NULL sums, lenient
typing, two title cases, dominant weather with ties."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventlake.functions import (
    lenient_int,
    parse_dayfirst_timestamp,
    parse_iso_timestamp,
    title_case,
    title_case_words,
)
from eventlake.plans import bronze, gold, silver
from eventlake.schemas import FORECAST_DOCUMENT, GUEST_RECORD, INVITATION_RECORD

AS_OF = "2026-03-10 12:00:00"
D = dt.date


# All names, codes and amounts below are made up for the test.
INVITES = [(" U1 ", "a", "b", "L"), ("U2", "a", "b", "P"), ("U3", "a", "b", "L"), ("U4", "a", "b", "P")]
CHECKINS = [
    ("G1", "U1", "05/03/2026 9:07:01", "n", "a", "100000", "Laki-laki"),
    ("G2", "U1", "05/03/2026 09:45:00", "n", "a", "50.000", " Perempuan"),
    ("G3", "", "05/03/2026 10:00:00", "n", "a", "", "Perempuan"),
    ("G4", "U9", "05/03/2026 10:30:00", "n", "a", "20000", "laki-laki"),
    ("", "U2", "06/03/2026 0:00:00", "n", "a", "Rp5", "Laki-laki"),
    ("G6", "U4", "", "n", "a", "70000", "Perempuan"),
    ("G7", "", "junk", "n", "a", "1000", "Perempuan"),
]


@pytest.fixture()
def sheets(spark):
    inv = silver.silver_invitations(spark.createDataFrame(INVITES, INVITATION_RECORD), AS_OF)
    guests = silver.silver_guests(spark.createDataFrame(CHECKINS, GUEST_RECORD), AS_OF)
    sides = spark.createDataFrame([("Laki-laki", "male", "x"), ("Perempuan", "female", "y")], "pihak string, side string, meaning string")
    return inv, guests, sides


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).collect()]


def test_fact_attendance(sheets):
    inv, guests, _ = sheets
    assert rows(gold.fact_attendance(inv, guests), "date_key") == [
        (None, 0, 1, 0, 1),
        (D(2026, 3, 5), 2, 4, 0, 2),
        (D(2026, 3, 6), 1, 1, 0, 0),
        (D(2026, 3, 10), 2, 1, 1, 0),
    ]


def test_fact_hourly_arrivals(sheets):
    _, guests, _ = sheets
    assert rows(gold.fact_hourly_arrivals(guests), "date_key", "hour") == [
        (D(2026, 3, 5), 9, 2),
        (D(2026, 3, 5), 10, 2),
        (D(2026, 3, 6), 0, 1),
    ]


def test_fact_gifts(sheets):
    _, guests, sides = sheets
    got = rows(gold.fact_gifts(guests, sides), "date_key")
    assert got[0][:7] == (D(2026, 3, 5), 1, 100000, 2, 50, 4, 120050)
    assert got[0][7] == pytest.approx(120050 / 3)
    assert got[1] == (D(2026, 3, 6), 1, None, 0, 0, 1, None, None)


def test_blank_and_null_codes_on_both_sides(spark):
    # Made-up sheet rows: blank codes join each other, NULL codes never do.
    inv = silver.silver_invitations(
        spark.createDataFrame([("", "a", "b", "L"), (None, "a", "b", "L"), ("U1", "a", "b", "L"), ("U1", "c", "d", "P")], INVITATION_RECORD),
        AS_OF,
    )
    guests = silver.silver_guests(
        spark.createDataFrame(
            [("G1", "", "05/03/2026 10:00:00", "n", "a", "1", "Laki-laki"),
             ("G2", "", "05/03/2026 11:00:00", "n", "a", "1", "Laki-laki"),
             ("G3", None, "05/03/2026 11:00:00", "n", "a", "1", "Laki-laki"),
             ("G4", "U1", "06/03/2026 11:00:00", "n", "a", "1", "Laki-laki")],
            GUEST_RECORD,
        ),
        AS_OF,
    )
    got = rows(gold.fact_attendance(inv, guests), "date_key")
    # '' x 2 check-ins -> 2 pairs; NULL check-in -> absent + walk-in;
    # U1 issued twice x 1 check-in -> 2 pairs; NULL invitation -> absent + walk-in.
    assert got == [
        (D(2026, 3, 5), 2, 3, 1, 1),
        (D(2026, 3, 6), 2, 2, 0, 0),
        (D(2026, 3, 10), 0, 0, 1, 1),
    ]


def test_empty_inputs(spark):
    inv = silver.silver_invitations(spark.createDataFrame([], INVITATION_RECORD), AS_OF)
    guests = silver.silver_guests(spark.createDataFrame([], GUEST_RECORD), AS_OF)
    assert gold.fact_attendance(inv, guests).count() == 0
    assert gold.fact_hourly_arrivals(guests).count() == 0


def _slot(local, t, hu, desc):
    utc = (dt.datetime.fromisoformat(local) - dt.timedelta(hours=7)).strftime("%Y-%m-%dT%H:%M:%SZ")
    return (utc, local, t, desc, hu, "5.0", "0.0")


# A made-up forecast document for the venue village.
SLOTS = [
    [_slot("2026-03-05 07:00:00", "24", "90", "Sunny"), _slot("2026-03-05 10:00:00", "28", "70", "Cloudy"),
     _slot("2026-03-05 13:00:00", "30.6", "61", "Cloudy")],
    [_slot("2026-03-06 01:00:00", "23", "95", "Sunny"), _slot("2026-03-06 04:00:00", "22", "96", "Rain")],
]
LOKASI = ("Jawa Timur", "Kab. Contoh", "Kec. Contoh", "Tapanrejo", "111.1", "-7.7", "Asia/Jakarta")


@pytest.fixture()
def forecast(spark):
    docs = spark.createDataFrame([(LOKASI, [(SLOTS,)])] * 2, FORECAST_DOCUMENT)
    slots = bronze.bronze_forecast(docs, AS_OF)
    return slots, silver.silver_weather(slots, AS_OF), silver.silver_locations(slots, AS_OF)


def test_weather_layers(forecast):
    slots, weather, locations = forecast
    assert (slots.count(), weather.count(), locations.count()) == (10, 5, 1)


def test_fact_daily_weather(forecast):
    _, weather, locations = forecast
    got = [r[:1] + r[2:] for r in rows(gold.fact_daily_weather(weather, locations), "date_key")]
    assert got == [
        (D(2026, 3, 5), 24, 30, 27.33, 73.67, "Cloudy"),
        (D(2026, 3, 6), 22, 23, 22.5, 95.5, "Rain"),
    ]


def test_daily_weather_distinct(forecast):
    slots, _, locations = forecast
    got = [r[:1] + r[2:] for r in rows(gold.daily_weather_distinct(slots, locations), "date_key")]
    assert got == [
        (D(2026, 3, 5), 24.0, 30.6, 27.53, 73.67, "Sunny"),
        (D(2026, 3, 6), 22.0, 23.0, 22.5, 95.5, "Sunny"),
    ]


def test_null_condition_can_win_and_no_venue_gives_nothing(spark):
    # Made-up readings: two NULL conditions outnumber one 'Rain'.
    day = [_slot("2026-03-05 07:00:00", "20", "80", None), _slot("2026-03-05 10:00:00", "21", "80", None),
           _slot("2026-03-05 13:00:00", "22", "80", "Rain")]
    docs = spark.createDataFrame([(LOKASI, [([day],)])], FORECAST_DOCUMENT)
    slots = bronze.bronze_forecast(docs, AS_OF)
    weather, locations = silver.silver_weather(slots, AS_OF), silver.silver_locations(slots, AS_OF)
    assert rows(gold.fact_daily_weather(weather, locations), "date_key")[0][-1] is None
    elsewhere = spark.createDataFrame([(LOKASI[:3] + ("Tapanrejo Baru",) + LOKASI[4:], [([day],)])], FORECAST_DOCUMENT)
    slots = bronze.bronze_forecast(elsewhere, AS_OF)
    assert gold.fact_daily_weather(silver.silver_weather(slots, AS_OF), silver.silver_locations(slots, AS_OF)).count() == 0


def test_empty_and_null_forecast_arrays(spark):
    # Made-up documents: NULL data, empty data, NULL cuaca, NULL and empty days.
    good = [_slot("2026-03-05 07:00:00", "20", "80", "Rain")]
    docs = spark.createDataFrame(
        [(LOKASI, None), (LOKASI, []), (LOKASI, [(None,)]), (LOKASI, [([None, [], good],)]), (None, [([good],)])],
        FORECAST_DOCUMENT,
    )
    slots = bronze.bronze_forecast(docs, AS_OF)
    assert slots.count() == 2
    assert slots.where(F.col("desa").isNull()).count() == 1


@pytest.mark.parametrize(
    "text, value",
    [("100000", 100000), ("50.000", 50), ("12.9", 12), (" 7 ", 7), ("+5", 5), ("-3", -3), ("", None), ("1e3", None),
     ("1.000.000", None), ("Rp5", None), ("2147483648", None), ("-2147483648", -2147483648), ("12.", 12), (None, None)],
)
def test_lenient_int(spark, text, value):
    assert spark.createDataFrame([(text,)], "s string").select(lenient_int(F.col("s"))).first()[0] == value


@pytest.mark.parametrize(
    "text, value",
    [("05/03/2026 9:07:01", dt.datetime(2026, 3, 5, 9, 7, 1)), ("05/03/2026 09:07:01", dt.datetime(2026, 3, 5, 9, 7, 1)),
     ("5/3/2026 9:07:01", None), ("30/02/2026 10:00:00", None), ("05/03/2026 24:00:00", None),
     ("05/03/2026 9:07", None), ("2026-03-05 09:07:01", None), (" 05/03/2026 9:07:01", None), ("", None)],
)
def test_dayfirst_timestamp(spark, text, value):
    assert spark.createDataFrame([(text,)], "s string").select(parse_dayfirst_timestamp(F.col("s"))).first()[0] == value


def test_iso_timestamp_drops_the_zone_marker(spark):
    got = spark.createDataFrame([("2026-03-05T00:00:00Z",)], "s string").select(parse_iso_timestamp(F.col("s"))).first()[0]
    assert got == dt.datetime(2026, 3, 5, 0, 0, 0)


def test_two_title_cases(spark):
    df = spark.createDataFrame([("  anna-maria O'NEIL\tjl.mawar  ",)], "s string")
    a, b = df.select(title_case(F.col("s")), title_case_words(F.col("s"))).first()
    assert a == "Anna-maria O'neil\tjl.mawar"
    assert b == "Anna-Maria O'Neil\tJl.Mawar"
