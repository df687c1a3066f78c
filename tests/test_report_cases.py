"""Report boundaries on made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventlake.plans import arrivals, invitations, silver
from eventlake.schemas import GUEST_RECORD, LANDED_GUEST_RECORD, LANDED_INVITATION_RECORD

AS_OF = "2026-03-10 12:00:00"
T = dt.datetime(2026, 3, 5, 10, 0, 0)


def _guests(spark, rows):
    # Made-up check-in cells for the test.
    return silver.silver_guests(spark.createDataFrame(rows, GUEST_RECORD), AS_OF)


def test_late_checkins_exactly_one_hour_is_not_late(spark):
    # Made-up landed records: one lands exactly an hour after arrival, one a second later.
    raw = spark.createDataFrame(
        [(1, T + dt.timedelta(hours=1), "G1", "U", "05/03/2026 10:00:00", "n", "a", "1", "Laki-laki"),
         (2, T + dt.timedelta(hours=1, seconds=1), "G2", "U", "05/03/2026 10:00:00", "n", "a", "1", "Laki-laki")],
        LANDED_GUEST_RECORD,
    )
    got = [(r.sheet_row, r.delay_seconds) for r in arrivals.late_checkins(raw).collect()]
    assert got == [(2, 3601)]
    delay = arrivals.landing_delay_daily(raw).first()
    assert (delay.checkins, delay.late_checkins, delay.max_delay_seconds) == (2, 1, 3601)


def test_peak_hour_ties_go_to_the_earliest(spark):
    hourly = spark.createDataFrame([(dt.date(2026, 3, 5), 9, 3), (dt.date(2026, 3, 5), 7, 3), (dt.date(2026, 3, 6), 5, 0)],
                                   "date_key date, hour int, arrivals long")
    got = {r.date_key: (r.peak_hour, r.peak_arrivals, r.day_arrivals) for r in arrivals.peak_arrival_hour(hourly).collect()}
    assert got == {dt.date(2026, 3, 5): (7, 3, 6), dt.date(2026, 3, 6): (5, 0, 0)}
    filled = arrivals.hourly_arrivals_filled(hourly)
    assert filled.count() == 48 and filled.where(F.col("arrivals") > 0).count() == 2


def _doc(payload_id, landed, slots):
    # Made-up forecast document for the test: one day of slots at one place.
    lokasi = ("Jawa Timur", "Kab. Contoh", "Kec. Contoh", " Tapanrejo ", "111.1", "-7.7", "Asia/Jakarta")
    return (payload_id, landed, lokasi, [([slots],)])


def _slot(t, desc="Cerah", local="2026-03-05 07:00:00"):
    return ("2026-03-05T00:00:00Z", local, t, desc, "80", "5.0", "0.0")


def _invited(spark, rows):
    # Made-up invitations, one landed record each.
    landed = dt.datetime(2026, 3, 1)
    return spark.createDataFrame([(k, landed, *row, "L") for k, row in enumerate(rows, 1)], LANDED_INVITATION_RECORD)


def test_double_invitations_allow_one_changed_character(spark):
    names = ["Siti Aminah", "siti  aminah", "Siti Aminh", "Siti Aminahh", "Sitti Aminah", "Xiti Aminah", "Siti Aminax", "Siti Amin", "Budi", "A", "Ab", "É", "e", ""]
    frame = _invited(spark, [(f"U{k}", name, "Jl. A 1") for k, name in enumerate(names)] + [("u 0", "Siti Aminah", "JL.A1"), ("U99", "Siti Aminah", "Jl. B"), (None, "Budi", "Jl. A 1")])
    got = {r.sheet_row: (r.earlier_row, r.same_name) for r in invitations.double_invitations(frame).collect()}
    # The last three of the names are one letter each, which any other one letter may replace.
    assert got == {2: (1, True), 3: (1, False), 4: (1, False), 5: (1, False), 6: (1, False), 7: (1, False), 8: (3, False), 11: (10, False), 12: (10, False), 13: (10, False), 15: (2, True)}
