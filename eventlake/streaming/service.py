"""Run the lake's streaming jobs together over one lake root.

Folders below ``lake_root``:

* ``raw/guests``, ``raw/invitations`` -- JSON Lines written by
  ``sources.landing.land_sheet_increments`` (one landed record per line);
* ``raw/forecast`` -- JSON documents written by ``sources.landing.land_payloads``;
* ``bronze/forecast_stream``, ``silver/checkins_deduplicated`` and
  ``gold/<name>_live`` -- the stream outputs;
* ``_streams/<name>`` -- each stream's checkpoint.

``start_lake_streams`` starts every stream with the given trigger and
returns the running queries (with the default ``availableNow`` trigger it
returns after each has processed everything landed so far).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from . import checkins, forecast


def lake_stream_paths(lake_root: str) -> dict[str, str]:
    root = lake_root.rstrip("/")
    return {
        "raw_guests": f"{root}/raw/guests",
        "raw_invitations": f"{root}/raw/invitations",
        "raw_forecast": f"{root}/raw/forecast",
        "bronze_forecast": f"{root}/bronze/forecast_stream",
        "deduplicated": f"{root}/silver/checkins_deduplicated",
        "hourly_arrivals": f"{root}/gold/hourly_arrivals_live",
        "gift_totals": f"{root}/gold/gift_totals_live",
        "attendance": f"{root}/gold/attendance_live",
        "checkpoints": f"{root}/_streams",
    }


def start_lake_streams(
    spark: SparkSession,
    lake_root: str,
    sides: DataFrame,
    as_of,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Start the forecast bronze load and the check-in streams (hourly
    arrivals, gift totals, attendance, replay removal) over ``lake_root``."""
    p = lake_stream_paths(lake_root)
    ckpt = p["checkpoints"]
    return [
        forecast.bronze_forecast_incremental(
            spark, p["raw_forecast"], p["bronze_forecast"], f"{ckpt}/bronze_forecast", fmt="json", trigger=trigger
        ),
        checkins.stream_dedup_checkins(
            spark, p["raw_guests"], p["deduplicated"], f"{ckpt}/deduplicated", trigger=trigger, fmt="json"
        ),
        checkins.stream_hourly_arrivals(
            spark, p["raw_guests"], p["hourly_arrivals"], f"{ckpt}/hourly_arrivals", trigger=trigger, fmt="json"
        ),
        checkins.stream_gift_totals(
            spark, p["raw_guests"], sides, p["gift_totals"], f"{ckpt}/gift_totals", trigger=trigger, fmt="json"
        ),
        checkins.stream_attendance(
            spark, p["raw_invitations"], p["raw_guests"], as_of, p["attendance"], f"{ckpt}/attendance",
            trigger=trigger, fmt="json",
        ),
    ]
