"""Full refresh of the lake: raw inputs -> bronze -> silver -> gold.

Every table is stored before the tables that read it are built, and each
later layer reads the stored files of the one before, so lineage is cut at
every layer and no table is read while it is being replaced: a table's plan
only ever reads the folders of earlier layers.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import as_timestamp, row_count, sort_rows
from ..schemas import FORECAST_DOCUMENT, LANDED_GUEST_RECORD, LANDED_INVITATION_RECORD
from ..sources.lake import overwrite_parquet, read_json_typed, read_parquet, table_path
from . import bronze, gold, silver
from . import sqltext as q
from .bronze import BRONZE_FORECAST_SQL, BRONZE_GUESTS_SQL, BRONZE_INVITATIONS_SQL
from .gold import FACT_DAILY_WEATHER_SQL, FACT_GIFTS_SQL, FACT_HOURLY_ARRIVALS_SQL


@dataclass(frozen=True)
class StoredTable:
    name: str
    layer: str
    folder: str
    sort_by: tuple[str, ...] = ()


# Every table the refresh stores, in build order.  Gold facts are small and
# stored sorted on their keys, as dashboards read them.
LAKE_TABLES = (
    StoredTable("bronze_guests", "bronze", "guests"),
    StoredTable("bronze_invitations", "bronze", "invitations"),
    StoredTable("bronze_forecast", "bronze", "forecast"),
    StoredTable("silver_guests", "silver", "guests"),
    StoredTable("silver_invitations", "silver", "invitations"),
    StoredTable("silver_weather", "silver", "weather"),
    StoredTable("silver_locations", "silver", "locations"),
    StoredTable("dim_guest", "gold", "dim_guest"),
    StoredTable("dim_invitation", "gold", "dim_invitation"),
    StoredTable("dim_weather", "gold", "dim_weather"),
    StoredTable("dim_location", "gold", "dim_location"),
    StoredTable("dim_calendar", "gold", "dim_calendar", ("date_key",)),
    StoredTable("fact_attendance", "gold", "fact_attendance", ("date_key",)),
    StoredTable("fact_hourly_arrivals", "gold", "fact_hourly_arrivals", ("date_key", "hour")),
    StoredTable("fact_gifts", "gold", "fact_gifts", ("date_key",)),
    StoredTable("fact_daily_weather", "gold", "fact_daily_weather", ("date_key", "location_id")),
)
TABLES = {t.name: t for t in LAKE_TABLES}


def stored_path(root: str, name: str) -> str:
    t = TABLES[name]
    return table_path(root, t.layer, t.folder)


def gold_builders(s: dict[str, DataFrame], sides: DataFrame, calendar: tuple[str, str]) -> dict[str, Callable[[], DataFrame]]:
    """How to build each gold table from the silver tables ``s``."""
    return {
        "dim_guest": lambda: gold.dim_guest(s["silver_guests"]),
        "dim_invitation": lambda: gold.dim_invitation(s["silver_invitations"]),
        "dim_weather": lambda: gold.dim_weather(s["silver_weather"]),
        "dim_location": lambda: gold.dim_location(s["silver_locations"]),
        "dim_calendar": lambda: gold.dim_calendar(s["silver_guests"], *calendar),
        "fact_attendance": lambda: gold.fact_attendance(s["silver_invitations"], s["silver_guests"]),
        "fact_hourly_arrivals": lambda: gold.fact_hourly_arrivals(s["silver_guests"]),
        "fact_gifts": lambda: gold.fact_gifts(s["silver_guests"], sides),
        "fact_daily_weather": lambda: gold.fact_daily_weather(s["silver_weather"], s["silver_locations"]),
    }


def refresh_lake(
    spark: SparkSession,
    lake_root: str,
    guests_raw: DataFrame,
    invitations_raw: DataFrame,
    documents_raw: DataFrame,
    sides: DataFrame,
    as_of,
    calendar: tuple[str, str] = gold.DEFAULT_CALENDAR,
    parallel_writes: int = 8,
) -> DataFrame:
    """Build and store all sixteen layer tables under ``lake_root``.

    ``as_of`` (text, datetime or Column) stamps the audit columns and dates
    absent invitees.  A rerun with the same inputs and ``as_of`` stores the
    same tables.  Any failure fails the run.  Returns one row per stored
    table with its row count, read back from the stored files.
    """
    stamp = as_timestamp(as_of)

    def store(name: str, df: DataFrame) -> DataFrame:
        t = TABLES[name]
        out = sort_rows(df, list(t.sort_by)) if t.sort_by else df
        path = stored_path(lake_root, name)
        overwrite_parquet(out, path)
        return read_parquet(spark, path)

    def layer(builders: dict) -> dict[str, DataFrame]:
        """Store one layer's tables; they read only earlier layers, so their
        jobs run side by side and share the cluster."""
        with ThreadPoolExecutor(max_workers=min(len(builders), parallel_writes)) as pool:
            futures = {name: pool.submit(store, name, build()) for name, build in builders.items()}
            return {name: f.result() for name, f in futures.items()}

    b = layer({
        "bronze_guests": lambda: bronze.bronze_guests(guests_raw),
        "bronze_invitations": lambda: bronze.bronze_invitations(invitations_raw),
        "bronze_forecast": lambda: bronze.bronze_forecast(documents_raw, stamp),
    })
    s = layer({
        "silver_guests": lambda: silver.silver_guests(b["bronze_guests"], stamp),
        "silver_invitations": lambda: silver.silver_invitations(b["bronze_invitations"], stamp),
        "silver_weather": lambda: silver.silver_weather(b["bronze_forecast"], stamp),
        "silver_locations": lambda: silver.silver_locations(b["bronze_forecast"], stamp),
    })
    layer(gold_builders(s, sides, calendar))

    return stored_row_counts(spark, lake_root)


def refresh_from_raw(
    spark: SparkSession,
    lake_root: str,
    sides: DataFrame,
    as_of,
    calendar: tuple[str, str] = gold.DEFAULT_CALENDAR,
    parallel_writes: int = 8,
) -> DataFrame:
    """``refresh_lake`` over the lake's own raw folders: ``raw/guests`` and
    ``raw/invitations`` (landed sheet records, JSON Lines) and
    ``raw/forecast`` (forecast documents, JSON Lines).  Every reader has a
    fixed schema, so unlisted fields are ignored and an empty folder is an
    empty table."""
    raw = table_path(lake_root, "raw", "")
    guests = read_json_typed(spark, f"{raw}guests", LANDED_GUEST_RECORD)
    invitations = read_json_typed(spark, f"{raw}invitations", LANDED_INVITATION_RECORD)
    documents = read_json_typed(spark, f"{raw}forecast", FORECAST_DOCUMENT)
    return refresh_lake(spark, lake_root, guests, invitations, documents, sides, as_of, calendar, parallel_writes)


def stored_row_counts(spark: SparkSession, lake_root: str) -> DataFrame:
    """(table_name, row_count) of every stored table, read from its files."""
    counts = [
        row_count(read_parquet(spark, stored_path(lake_root, t.name)))
        .select(F.lit(t.name).alias("table_name"), "row_count")
        for t in LAKE_TABLES
    ]
    out = counts[0]
    for other in counts[1:]:
        out = out.unionByName(other)
    return out


# ---------------------------------------------------------------- reference SQL

_ALL_AS_OF = q.max_landed("guest_checkins", "invitation_list", "forecast_payloads")


def _count(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})"


REFRESH_LAKE_SQL = " UNION ALL ".join(
    [
        _count("bronze_guests", BRONZE_GUESTS_SQL),
        _count("bronze_invitations", BRONZE_INVITATIONS_SQL),
        _count("bronze_forecast", BRONZE_FORECAST_SQL),
        _count("silver_guests", BRONZE_GUESTS_SQL),
        _count("silver_invitations", BRONZE_INVITATIONS_SQL),
        _count("silver_weather", silver.silver_weather_sql(_ALL_AS_OF)),
        _count("silver_locations", silver.silver_locations_sql(_ALL_AS_OF)),
        _count("dim_guest", BRONZE_GUESTS_SQL),
        _count("dim_invitation", BRONZE_INVITATIONS_SQL),
        _count("dim_weather", silver.silver_weather_sql(_ALL_AS_OF)),
        _count("dim_location", silver.silver_locations_sql(_ALL_AS_OF)),
        _count("dim_calendar", gold.DIM_CALENDAR_SQL),
        _count("fact_attendance", gold.fact_attendance_sql(_ALL_AS_OF)),
        _count("fact_hourly_arrivals", FACT_HOURLY_ARRIVALS_SQL),
        _count("fact_gifts", FACT_GIFTS_SQL),
        _count("fact_daily_weather", FACT_DAILY_WEATHER_SQL),
    ]
)
