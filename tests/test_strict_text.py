"""Text that only looks valid: final line breaks and trailing content."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventlake.functions import parse
from eventlake.plans.gold import daily_reading_summary


@pytest.mark.parametrize("end", ["", "\n", "\r\n"])
def test_parsers_reject_a_final_line_break(spark, end):
    row = spark.createDataFrame([("12" + end, "05/03/2026 9:07:01" + end, "2026-03-05 07:00:00" + end)], "i string, d string, t string")
    got = row.select(parse.lenient_int(F.col("i")), parse.parse_dayfirst_timestamp(F.col("d")), parse.parse_iso_timestamp(F.col("t")), parse.parse_local_timestamp(F.col("t"))).first()
    assert all(v is not None for v in got) if end == "" else all(v is None for v in got)


def test_a_huge_reading_is_averaged_as_a_double(spark):
    rows = spark.createDataFrame([("2026-03-05", 1e30, 50.0), ("2026-03-05", 2e30, 60.0), ("2026-03-06", 1.5, None)], "day string, temperature double, humidity double").withColumn("weather_desc", F.lit("x"))
    got = {str(r.date_key): (r.avg_temperature, r.avg_humidity) for r in daily_reading_summary(rows, F.to_date("day")).collect()}
    assert got["2026-03-05"][0] == pytest.approx(1.5e30) and got["2026-03-05"][1] == 55.0 and got["2026-03-06"] == (1.5, None)


def test_readings_are_plain_numbers(spark):
    texts = {"5": 5.0, " 5.5 ": 5.5, "-.5e1": -5.0, "5d": None, "5.F ": None, "0x1p3": None, "-": None, "": None, "1 2": None, None: None}
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse.lenient_double(F.col("t")).alias("v")).collect()
    assert {r.t: r.v for r in got} == texts
    words = spark.createDataFrame([("NaN",), ("-Infinity",)], "t string").select(parse.lenient_double(F.col("t")).alias("v")).collect()
    assert words[0].v != words[0].v and words[1].v == float("-inf")
