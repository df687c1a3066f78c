"""Operators and functions on small made-up frames."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from eventlake import operators as op
from eventlake.functions import date_names, date_parts, date_series, weekend_flag
from eventlake.plans.gold import dim_calendar
from eventlake.sources import catalog


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_projection_filters_and_audit(spark):
    df = spark.createDataFrame([("a", " Tapanrejo ", 1), ("b", None, 2)], "k string, v string, n int")
    assert op.project(df, {"key": "k", "twice": F.col("n") * 2}).columns == ["key", "twice"]
    assert op.filter_not_null(df, "v").count() == 1
    assert op.filter_equals(df, "k", "a").count() == 1
    assert op.filter_contains(df, "v", "TAPANREJO").count() == 1
    stamped = op.audit_columns(df, ["created_at"], "2026-03-10 12:00:00")
    assert stamped.first().created_at == dt.datetime(2026, 3, 10, 12, 0, 0)


def test_flatten_and_explode_nested(spark):
    df = spark.createDataFrame([(1, (2, 3), [[1, 2], None, []])], "id int, s struct<a:int,b:int>, xs array<array<int>>")
    assert op.flatten_struct(df, "s", keep=["id"]).columns == ["id", "a", "b"]
    out = op.explode_nested(df, [("xs", "inner"), ("inner", "x")], keep=["id"], with_position=True)
    assert [(r.inner_pos, r.x_pos, r.x) for r in out.collect()] == [(0, 0, 1), (0, 1, 2)]


def test_round_half_up(spark):
    got = spark.createDataFrame([(1.005,), (2.675,), (None,)], "x double").select(op.round_half_up(F.col("x")).alias("r"))
    values = [r.r for r in got.collect()]
    assert values[0] == 1.01 and values[1] == 2.68 and values[2] is None


def test_dates(spark):
    df = spark.createDataFrame([(dt.date(2026, 3, 7),)], "d date")
    parts, names = date_parts(F.col("d")), date_names(F.col("d"))
    got = df.select(*parts.values(), *names.values(), weekend_flag(F.col("d"))).first()
    assert tuple(got) == (2026, 1, 3, 7, 7, "March", "Mar", "Saturday", "Sat", "Weekend")
    assert date_series(spark, "2026-03-01", "2026-03-03").count() == 3
    calendar = dim_calendar(spark.createDataFrame([], "arrived_at timestamp_ntz"))
    assert calendar.count() == 2191
    assert calendar.agg(F.min("date_key"), F.max("date_key")).first()[:] == (dt.date(2025, 1, 1), dt.date(2030, 12, 31))


def test_catalog_declares_and_queries(spark, scratch):
    data = spark.createDataFrame([(1, "x"), (2, "y")], "id int, v string")
    data.write.parquet(f"{scratch}/t")
    name = catalog.external_table(spark, "test_layer", "t", f"{scratch}/t", columns=data.schema, schema_location=scratch)
    assert spark.table(name).count() == 2
    sql = "WITH c AS (SELECT * FROM {t}) SELECT count(*) AS n FROM c WHERE id IN (SELECT id FROM {t} WHERE v = 'x')"
    assert catalog.query_tables(spark, sql, {"t": spark.table(name)}).first().n == 1
    catalog.drop_table(spark, "test_layer", "t")
    assert spark.read.parquet(f"{scratch}/t").count() == 2
