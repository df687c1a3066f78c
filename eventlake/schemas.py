"""Schemas of the raw inputs.

Raw sheet records are all text: cells arrive exactly as typed.  Forecast
documents are read with a fixed nested schema, so fields the schema does not
list are ignored and numbers arrive as text.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


# Cell columns of the two sheets, in sheet order.
GUEST_CELLS = ("kode_tamu", "kode_undangan", "created_at", "nama", "alamat", "nominal", "pihak")
INVITATION_CELLS = ("kode_undangan", "nama", "alamat", "jenis_kelamin")

# Columns the landing step adds to every sheet record.
LANDING_FIELDS = [StructField("sheet_row", LongType(), True), StructField("landed_at", TimestampNTZType(), True)]

GUEST_RECORD = StructType(_text(*GUEST_CELLS))
INVITATION_RECORD = StructType(_text(*INVITATION_CELLS))
LANDED_GUEST_RECORD = StructType(LANDING_FIELDS + _text(*GUEST_CELLS))
LANDED_INVITATION_RECORD = StructType(LANDING_FIELDS + _text(*INVITATION_CELLS))

LOCATION_FIELDS = ("provinsi", "kotkab", "kecamatan", "desa", "lon", "lat", "timezone")
SLOT_FIELDS = ("datetime", "local_datetime", "t", "weather_desc", "hu", "ws", "tp")

SLOT = StructType(_text(*SLOT_FIELDS))
FORECAST_DOCUMENT = StructType(
    [
        StructField("lokasi", StructType(_text(*LOCATION_FIELDS)), True),
        StructField(
            "data",
            ArrayType(StructType([StructField("cuaca", ArrayType(ArrayType(SLOT)), True)])),
            True,
        ),
    ]
)
LANDED_FORECAST_DOCUMENT = StructType(
    [StructField("payload_id", LongType(), True), StructField("landed_at", TimestampNTZType(), True)]
    + FORECAST_DOCUMENT.fields
)

BRONZE_FORECAST_COLUMNS = ("ingested_at",) + LOCATION_FIELDS + SLOT_FIELDS
BRONZE_FORECAST = StructType(
    [StructField("ingested_at", TimestampNTZType(), True)] + _text(*LOCATION_FIELDS, *SLOT_FIELDS)
)
