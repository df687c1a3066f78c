"""Dropping forecast documents that only repeat the one before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.lake import materialize
from .weather import place_of


def forecast_changes(documents: DataFrame) -> DataFrame:
    """The documents that change their place's forecast, each with its direct repeats:
    ``(payload_id, landed_at, last_landed_at, documents)``.

    Documents are compared whole with the one before, by a digest.  A busy place may hold
    most documents, so they are put in order day by day; only the last document of each day
    and, in the end, the changes themselves meet over all days of a place."""
    digest = F.sha2(F.to_json(F.struct("lokasi", "data")).cast("binary"), 256)
    rows = documents.select(
        F.to_json(F.struct(*place_of())).alias("place"), F.to_date("landed_at").alias("day"), "payload_id", "landed_at", digest.alias("digest"))
    in_day = Window.partitionBy("place", "day").orderBy("landed_at", "payload_id")
    rows = rows.select("*", F.row_number().over(in_day).alias("number"), F.lag(F.struct("digest", "landed_at")).over(in_day).alias("before"))
    rows = materialize(rows, "ordered-documents")

    by_day, whole = Window.partitionBy("place").orderBy("day"), Window.partitionBy("place")
    last = F.max_by(F.struct("digest", "landed_at"), "number").alias("last")
    days = rows.groupBy("place", "day").agg(F.count(F.lit(1)).alias("n"), last).select(
        "place", "day", (F.sum("n").over(by_day) - F.col("n")).alias("earlier"), F.lag("last").over(by_day).alias("day_before"),
        F.sum("n").over(whole).alias("total"), F.max("last.landed_at").over(whole).alias("newest"),
    )
    joined = rows.join(days, ["place", "day"]).withColumn("before", F.coalesce("before", "day_before"))
    changes = joined.where(F.col("before").isNull() | (F.col("before.digest") != F.col("digest")))
    number, following = F.col("earlier") + F.col("number"), Window.partitionBy("place").orderBy("landed_at", "payload_id")
    return changes.select(
        "payload_id", "landed_at", F.coalesce(F.lead("before.landed_at").over(following), F.col("newest")).alias("last_landed_at"),
        (F.coalesce(F.lead(number).over(following), F.col("total") + 1) - number).alias("documents"),
    )


def prune_repeated_forecasts(documents: DataFrame, table_dir: str) -> DataFrame:
    """Store the documents that change a forecast whole in ``table_dir`` and report them."""
    changes = materialize(forecast_changes(documents), "forecast-changes")
    documents.join(changes.select("payload_id"), "payload_id", "left_semi").write.mode("overwrite").parquet(table_dir)
    return changes


# ---------------------------------------------------------------- reference SQL

_PLACE_SQL = ", ".join(f"lower(trim(lokasi.{part}, ' '))" for part in ("provinsi", "kotkab", "kecamatan", "desa"))

PRUNE_REPEATED_FORECASTS_SQL = f"""
WITH o AS (SELECT *, row({_PLACE_SQL}) AS place, row_number() OVER w AS n, lag(lokasi) OVER w AS l, lag(data) OVER w AS d
           FROM forecast_payloads WINDOW w AS (PARTITION BY {_PLACE_SQL} ORDER BY landed_at, payload_id)),
g AS (SELECT *, sum(CASE WHEN n = 1 OR l IS DISTINCT FROM lokasi OR d IS DISTINCT FROM data THEN 1 ELSE 0 END)
             OVER (PARTITION BY place ORDER BY n) AS version FROM o)
SELECT arg_min(payload_id, n) AS payload_id, min(landed_at) AS landed_at, max(landed_at) AS last_landed_at, count(*) AS documents
FROM g GROUP BY place, version
"""
