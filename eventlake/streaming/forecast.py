"""Incremental bronze load of forecast documents with Structured Streaming."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..plans.bronze import bronze_forecast
from ..schemas import FORECAST_DOCUMENT
from .checkins import AVAILABLE_NOW


def incremental_bronze(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    schema: StructType,
    transform,
    fmt: str = "json",
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    name: str = "incremental_bronze",
):
    """Move newly landed raw files into a bronze table, each file once.

    ``transform(stream, load_time)`` turns the raw stream into bronze rows;
    ``load_time`` is the start time of the micro-batch.  The file source
    remembers which files it has read and the Parquet sink commits each batch
    in its own metadata log, both under ``checkpoint_dir``: a restart resumes
    after the last committed batch and a rerun with no new file adds nothing.
    Readers must read ``out_dir`` through Spark (which follows the sink's
    log), and nothing else may write into it.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = transform(reader.load(raw_dir), F.current_timestamp())
    query = (
        rows.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or AVAILABLE_NOW))
        .queryName(name)
        .start()
    )
    if (trigger or AVAILABLE_NOW) == AVAILABLE_NOW:
        query.awaitTermination()
    return query


def bronze_forecast_incremental(
    spark: SparkSession,
    raw_dir: str,
    bronze_dir: str,
    checkpoint_dir: str,
    fmt: str = "json",
    schema: StructType = FORECAST_DOCUMENT,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Move newly landed forecast documents from ``raw_dir`` into the bronze
    forecast table at ``bronze_dir``, each document exactly once, with
    ``ingested_at`` the start time of the batch that moved it."""
    return incremental_bronze(
        spark, raw_dir, bronze_dir, checkpoint_dir, schema, bronze_forecast, fmt, trigger,
        max_files_per_trigger, "bronze_forecast_incremental",
    )
