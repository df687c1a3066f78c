"""Reading and writing layer tables.

A lake is a root folder with one sub-folder per layer (``raw``, ``bronze``,
``silver``, ``gold``) and one folder per table.  Any URI Spark can write to
works as the root (HDFS, object store, local path).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from ..session import checkpoint_root, reliable_checkpoint
from .store import Files

LAYERS = ("raw", "bronze", "silver", "gold")


def table_path(root: str, layer: str, name: str) -> str:
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
    return f"{root.rstrip('/')}/{layer}/{name}"


#: Scratch folders that this process has named and not removed.
_scratch: list[str] = []


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the cluster's checkpoint folder."""
    path = f"{checkpoint_root(spark)}/eventlake/{purpose}-{uuid.uuid4().hex[:12]}"
    _scratch.append(path)
    return path


def remove_scratch(spark: SparkSession) -> int:
    """Remove the scratch folders that this process has made, and return their number.

    Frames returned by earlier jobs may read from them, and stored tables may live there by
    default, so call it once all results are written elsewhere."""
    files, removed = Files(spark), 0
    while _scratch:
        removed += files.remove(_scratch.pop())
    return removed


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder below the cluster's shared checkpoint folder and read it
    back: later steps, and retries after a lost executor, start from the files."""
    path = scratch_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A given input table ``<source_dir>/<name>.parquet`` (file or folder)."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A layer table.  With ``schema`` an empty folder reads as an empty table."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_parquet_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """A stored table, or None when nothing has been written at ``path`` yet.
    Any other read error is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def read_json_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """JSON Lines with a fixed (possibly nested) schema: unlisted fields are
    ignored, an empty folder gives an empty table, no inference pass."""
    return spark.read.schema(schema).json(path)


def read_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """JSON Lines with a schema inferred across files (one extra pass)."""
    return spark.read.json(path)


def append_json(df: DataFrame, path: str) -> None:
    df.write.mode("append").json(path)


def append_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_parquet(
    df: DataFrame, path: str, partition_by: list[str] | None = None, reads_target: bool = False
) -> None:
    """Replace a whole table.

    A plan that reads the folder it replaces (``reads_target``) is first
    materialised with a reliable ``checkpoint`` in the shared checkpoint
    folder, so the table is never read while it is being rewritten and a
    lost executor can still recompute from the checkpoint.
    """
    if reads_target:
        df = reliable_checkpoint(df)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
