"""Bronze layer: landed records kept as untyped text, forecasts flattened."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import as_timestamp, forecast_slots
from ..schemas import GUEST_CELLS, INVITATION_CELLS, LOCATION_FIELDS, SLOT_FIELDS
from . import sqltext as q


def bronze_guests(raw: DataFrame) -> DataFrame:
    """The seven check-in cells of every landed record, exactly as typed.

    Replayed records stay (they are removed, where wanted, by a plan that
    knows the sheet row).  Landing columns are not carried."""
    return raw.select(*GUEST_CELLS)


def bronze_invitations(raw: DataFrame) -> DataFrame:
    """The four invitation cells of every landed record, exactly as typed."""
    return raw.select(*INVITATION_CELLS)


def bronze_forecast(documents: DataFrame, as_of) -> DataFrame:
    """One row per forecast time slot with its document's location fields and
    the load time ``ingested_at``.

    Generators only: no shuffle.  A document without any slot gives no row,
    so its location is not kept either."""
    slots = forecast_slots(documents)
    return slots.select(
        as_timestamp(as_of).alias("ingested_at"),
        *[F.col(f"lokasi.{f}").alias(f) for f in LOCATION_FIELDS],
        *[F.col(f"slot.{f}").alias(f) for f in SLOT_FIELDS],
    )


BRONZE_GUESTS_SQL = f"SELECT {', '.join(GUEST_CELLS)} FROM guest_checkins"
BRONZE_INVITATIONS_SQL = f"SELECT {', '.join(INVITATION_CELLS)} FROM invitation_list"

# Slot rows of every document, with the document's id and landing time.
FORECAST_SLOTS_SQL = """
SELECT d.payload_id, d.landed_at, d.lokasi, s.slot
FROM forecast_payloads d,
     LATERAL (SELECT unnest(d.data) AS element) e,
     LATERAL (SELECT unnest(e.element.cuaca) AS day) c,
     LATERAL (SELECT unnest(c.day) AS slot) s
"""


def bronze_forecast_sql(as_of_sql: str) -> str:
    loc = ", ".join(f"lokasi.{f} AS {f}" for f in LOCATION_FIELDS)
    slot = ", ".join(f"slot.{f} AS {f}" for f in SLOT_FIELDS)
    return f"SELECT CAST({as_of_sql} AS TIMESTAMP) AS ingested_at, {loc}, {slot} FROM ({FORECAST_SLOTS_SQL})"


BRONZE_FORECAST_SQL = bronze_forecast_sql(q.max_landed("forecast_payloads"))
