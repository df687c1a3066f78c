"""Spark session helpers.

The library never starts a session on its own inside a transformation; callers
pass one in.  ``build_session`` is a convenience for command-line runs and tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job in this library is written against.  Adaptive execution
# coalesces the small post-aggregation partitions, switches joins to broadcast
# when the runtime size of a side proves small, and splits skewed join
# partitions (the blank invitation code is a hot key).
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    app_name: str = "eventlake",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_DEFAULTS)
    settings.setdefault("spark.ui.enabled", "false")
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and scratch tables.

    Jobs that cut lineage or keep streaming state write below it.  It must be a
    folder every executor can reach (HDFS, object store, shared mount); the
    library refuses to guess one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def reliable_checkpoint(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its
    lineage (a lost executor recomputes from the checkpoint, not from the
    inputs).  Never a local checkpoint: executors can be lost at any time."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def now_text(spark: SparkSession) -> str:
    """The session's current wall-clock time to the second, as text (one
    value computed by Spark)."""
    query = "SELECT CAST(date_trunc('second', current_timestamp()) AS TIMESTAMP_NTZ) AS t"
    return spark.sql(query).first()[0].isoformat(sep=" ")
