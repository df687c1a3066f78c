"""Streaming jobs on small made-up batches: late records are absorbed,
counts can fall, replays are dropped, restarts resume."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from eventlake.schemas import LANDED_GUEST_RECORD, LANDED_INVITATION_RECORD
from eventlake.streaming import checkins

T0 = dt.datetime(2026, 3, 5, 12, 0, 0)


def _guest(sheet_row, landed_minutes, code, created_at, guest="G"):
    # Made-up check-in record for the test.
    return (sheet_row, T0 + dt.timedelta(minutes=landed_minutes), f"{guest}{sheet_row}", code, created_at, "n", "a", "1000", "Laki-laki")


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).write.mode("append").parquet(folder)


def test_hourly_arrivals_absorb_late_records(spark, scratch):
    landed, result, ckpt = f"{scratch}/landed", f"{scratch}/result", f"{scratch}/ckpt"
    _land(spark, [_guest(1, 0, "U1", "05/03/2026 11:50:00")], LANDED_GUEST_RECORD, landed)
    checkins.stream_hourly_arrivals(spark, landed, result, ckpt)
    assert [tuple(r) for r in spark.read.parquet(result).collect()] == [(dt.date(2026, 3, 5), 11, 1)]
    # A record for the same hour lands two days later: it still counts.
    _land(spark, [_guest(2, 2 * 24 * 60, "U2", "05/03/2026 11:55:00")], LANDED_GUEST_RECORD, landed)
    checkins.stream_hourly_arrivals(spark, landed, result, ckpt)
    assert [tuple(r) for r in spark.read.parquet(result).collect()] == [(dt.date(2026, 3, 5), 11, 2)]
    # Restart with nothing new: unchanged.
    checkins.stream_hourly_arrivals(spark, landed, result, ckpt)
    assert [tuple(r) for r in spark.read.parquet(result).collect()] == [(dt.date(2026, 3, 5), 11, 2)]


def test_attendance_counts_can_fall(spark, scratch):
    inv_dir, chk_dir = f"{scratch}/inv", f"{scratch}/chk"
    result, ckpt = f"{scratch}/result", f"{scratch}/ckpt"
    as_of = "2026-03-10 00:00:00"
    # Made-up invitation record for the test.
    inv_row = [(1, T0, "U1", "n", "a", "L")]
    _land(spark, [_guest(1, 0, "U1", "05/03/2026 11:50:00")], LANDED_GUEST_RECORD, chk_dir)
    _land(spark, [], LANDED_INVITATION_RECORD, inv_dir)
    checkins.stream_attendance(spark, inv_dir, chk_dir, as_of, result, ckpt)
    first = {r.date_key: tuple(r)[1:] for r in spark.read.parquet(result).collect()}
    assert first == {dt.date(2026, 3, 5): (0, 1, 0, 1)}
    _land(spark, inv_row, LANDED_INVITATION_RECORD, inv_dir)
    checkins.stream_attendance(spark, inv_dir, chk_dir, as_of, result, ckpt)
    second = {r.date_key: tuple(r)[1:] for r in spark.read.parquet(result).collect()}
    assert second == {dt.date(2026, 3, 5): (1, 1, 0, 0)}


def test_dedup_drops_replays_across_batches(spark, scratch):
    landed, out, ckpt = f"{scratch}/landed", f"{scratch}/out", f"{scratch}/ckpt"
    _land(spark, [_guest(1, 0, "U1", "05/03/2026 11:50:00"), _guest(1, 5, "U1", "05/03/2026 11:50:00")], LANDED_GUEST_RECORD, landed)
    checkins.stream_dedup_checkins(spark, landed, out, ckpt)
    _land(spark, [_guest(1, 90, "U1", "05/03/2026 11:50:00"), _guest(2, 91, "U2", "05/03/2026 11:51:00")], LANDED_GUEST_RECORD, landed)
    checkins.stream_dedup_checkins(spark, landed, out, ckpt)
    got = checkins.read_deduplicated(spark, out).orderBy("sheet_row").select("sheet_row", "landed_at").collect()
    assert [tuple(r) for r in got] == [(1, T0), (2, T0 + dt.timedelta(minutes=91))]
    assert checkins.read_deduplicated(spark, out).where(F.col("sheet_row") == 1).count() == 1
