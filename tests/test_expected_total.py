"""The estimate of a day's arrivals: its formula, its accuracy and what it may know."""

from __future__ import annotations

import datetime as dt

import pytest
from eventlake.plans import arrivals


def _estimates(frame) -> dict:
    return {(r.date_key, r.hour): (r.arrivals_so_far, r.expected_total) for r in arrivals.expected_day_total(frame).collect()}


def test_estimates_equal_a_plain_computation(spark):
    # Made-up days: a quiet one, a busy one, one whose guests have no code.
    days = [{9: 2, 12: 6}, {12: 300, 13: 100}, {3: 0}, {8: 5, 23: 1}]
    first = dt.date(2026, 3, 1)
    rows = [(first + dt.timedelta(days=k), hour, n) for k, day in enumerate(days) for hour, n in day.items()]
    got = _estimates(spark.createDataFrame(rows, "date_key date, hour int, arrivals bigint"))
    assert len(got) == len(rows)

    def by(day, hour):
        return sum(n for h, n in day.items() if h <= hour)

    for k, day in enumerate(days):
        for hour in day:
            so_far, expected = got[first + dt.timedelta(days=k), hour]
            assert so_far == by(day, hour)
            if k == 0:
                assert expected is None
                continue
            share = sum(by(d, hour) for d in days[:k]) / sum(by(d, 24) for d in days[:k])
            mean = sum(by(d, 24) for d in days[:k]) / k
            assert expected == pytest.approx(so_far + (0.02 * mean + so_far) / (0.02 + share) * (1 - share))
