"""Exact duplicate removal for corpora that grow by batches.

Texts are equal when they are identical after each run of ASCII white space
becomes one space.  A snapshot is an immutable, already stored set of
documents: a table of its distinct digests (the exact buckets) and one small
binary fuse filter per shard of digests.  An incoming batch is first grouped by
digest on its own; its distinct digests then probe the snapshot's filters, and
only those that may be present join the exact buckets, where the texts
themselves are compared byte by byte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .hashing import mix
from .peeling import Shape, peel, solve
from .tables import SPACE_CLASS, keep_rows, materialize

#: Distinct digests per filter shard, about; bounds the memory of a task.
SHARD_KEYS = 500_000

FILTER_SCHEMA = "shard int, seed int, width int, segments int, prints binary"


def normalized(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), f"{SPACE_CLASS}+", " ")


def digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, digest)`` of every row; the digest is the SHA-256 of the normalised text in hex."""
    return docs.select(F.col(id_col).alias("id"), F.sha2(normalized(F.col(text_col)).cast("binary"), 256).alias("digest"))


def _key(digest: Column) -> Column:
    return F.xxhash64(digest)


def _grouped(rows: DataFrame) -> DataFrame:
    return rows.groupBy("digest").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))


def fuse_filter(keys: np.ndarray) -> tuple[Shape, np.ndarray]:
    """Binary fuse filter of distinct 64-bit keys: no key is missed, and about
    one other key in 256 passes."""
    peeled = peel(keys)
    prints = (mix(keys) >> np.uint64(56)).astype(np.uint8)
    slots = solve(peeled, lambda k, own: prints[k], lambda want, at: want ^ at[0] ^ at[1] ^ at[2])
    return peeled.shape, slots


def may_contain(shape: Shape, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = slots[shape.positions(keys)]
    return (at[0] ^ at[1] ^ at[2]) == (mix(keys) >> np.uint64(56)).astype(np.uint8)


def _build(group: pd.DataFrame) -> pd.DataFrame:
    keys = np.unique(group["key"].to_numpy(np.int64).view(np.uint64))
    shape, slots = fuse_filter(keys)
    return pd.DataFrame([(int(group["shard"].iloc[0]), shape.seed, shape.width, shape.segments, slots.tobytes())],
                        columns=["shard", "seed", "width", "segments", "prints"])


def _probe(incoming: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    hit = np.zeros(len(incoming), bool)
    if len(incoming):
        keys = incoming["key"].to_numpy(np.int64).view(np.uint64)
        for row in filters.itertuples():
            hit |= may_contain(Shape(row.seed, row.width, row.segments), np.frombuffer(row.prints, np.uint8), keys)
    return incoming.loc[hit, ["digest", "first_id"]]


@dataclass
class Snapshot:
    """Stored documents with their exact buckets and filters."""

    documents: DataFrame
    id_col: str
    text_col: str
    rows: DataFrame  # id, digest
    buckets: DataFrame  # digest, first_id, copies
    filters: DataFrame
    shards: int


def write_snapshot(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rows: DataFrame | None = None) -> Snapshot:
    """Index ``docs`` as an immutable snapshot; ``rows`` may hold their digests already."""
    rows = materialize(digests(docs, id_col, text_col), "digests") if rows is None else rows
    buckets = materialize(_grouped(rows), "exact-buckets")
    shards = buckets.count() // SHARD_KEYS + 1
    key = _key(F.col("digest"))
    filters = buckets.select(key.alias("key"), F.pmod(key, F.lit(shards)).cast("int").alias("shard")).groupBy("shard").applyInPandas(_build, FILTER_SCHEMA)
    return Snapshot(docs, id_col, text_col, rows, buckets, materialize(filters, "fuse-filters"), shards)


def _texts(docs: DataFrame, id_col: str, text_col: str, wanted: DataFrame, name: str) -> DataFrame:
    """Normalised text of one row for each wanted ``(first_id, digest)``."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = source.join(wanted, source["id"].eqNullSafe(wanted["first_id"])).select("digest", normalized(F.col("text")).alias(name))
    return found.where(F.sha2(F.col(name).cast("binary"), 256) == F.col("digest")).dropDuplicates(["digest"])


def dedup_batch(batch: DataFrame, snapshot: Snapshot, id_col: str = "doc_id", text_col: str = "text", rows: DataFrame | None = None) -> DataFrame:
    """Groups of equal texts over a snapshot and a new batch.

    Returns ``(id, digest, keep_id, group_size, kept)``, one row per row of
    either side.  In each group the row with the smallest id stays; of rows that
    repeat that id, one.  NULL text counts as empty, and a row with a NULL id
    stays only when all ids of its group are NULL.  Empty tables are allowed.
    """
    rows = materialize(digests(batch, id_col, text_col), "digests") if rows is None else rows
    groups = materialize(_grouped(rows), "batch-groups")
    key = _key(F.col("digest"))
    # A batch far larger than the snapshot meets each filter in several parts.
    parts = groups.count() // (SHARD_KEYS * snapshot.shards) + 1
    incoming = groups.select("digest", "first_id", key.alias("key"), F.pmod(key, F.lit(snapshot.shards)).cast("int").alias("shard"),
                             F.pmod(F.hash("digest"), F.lit(parts)).cast("int").alias("part"))
    filters = snapshot.filters.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1).cast("int"))))
    id_type = dict(groups.dtypes)["first_id"]
    positives = incoming.groupBy("shard", "part").cogroup(filters.groupBy("shard", "part")).applyInPandas(_probe, f"digest string, first_id {id_type}")
    positives = materialize(positives, "filter-positives")
    stored = snapshot.buckets.select("digest", "first_id").join(positives.select("digest"), "digest")
    stored = materialize(stored, "bucket-matches")
    candidates = positives.join(stored.select("digest"), "digest")
    old = _texts(snapshot.documents, snapshot.id_col, snapshot.text_col, stored, "old_text")
    new = _texts(batch, id_col, text_col, candidates, "new_text")
    same = old.join(new, "digest").where(F.col("old_text") == F.col("new_text")).select("digest")
    same = materialize(same, "byte-checked")

    # A batch group whose bytes match a stored one joins it; all others stand alone.
    matched = groups.join(same.withColumn("stored", F.lit(True)), "digest", "left").withColumn("own", F.col("stored").isNull()).drop("stored")
    united = snapshot.buckets.withColumn("own", F.lit(False)).unionByName(matched)
    verdicts = united.groupBy("digest", "own").agg(F.min("first_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    verdicts = materialize(verdicts, "dedup-groups")
    marked = rows.join(same.withColumn("stored", F.lit(True)), "digest", "left").withColumn("own", F.col("stored").isNull()).drop("stored")
    every = snapshot.rows.withColumn("own", F.lit(False)).unionByName(marked)
    # Rows that repeat an id and a text are told apart by a count per such pair.
    pairs = every.groupBy("digest", "own", "id").agg(F.count("*").alias("times"))
    out = pairs.join(verdicts, ["digest", "own"])
    out = out.withColumn("nth", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("times"))))
    return out.select("id", "digest", "keep_id", "group_size", (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 1)).alias("kept"))


def dedup(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """:func:`dedup_batch` within one table: the rows up to the median id are
    taken as the stored snapshot, later ones as the incoming batch."""
    rows = materialize(digests(docs, id_col, text_col), "digests")
    middle = rows.agg(F.percentile_approx("id", 0.5, 1000)).first()[0]
    early = (lambda c: F.lit(True)) if middle is None else (lambda c: F.coalesce(c <= F.lit(middle), F.lit(True)))
    snapshot = write_snapshot(docs.where(early(F.col(id_col))), id_col, text_col, rows.where(early(F.col("id"))))
    return dedup_batch(docs.where(~early(F.col(id_col))), snapshot, id_col, text_col, rows.where(~early(F.col("id"))))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that :func:`dedup` drops, all columns kept.

    Needs numeric or date ids, which have a median."""
    kept = materialize(dedup(docs, id_col, text_col).where("kept").select("id", F.col("digest").alias("key")), "kept-rows")
    return keep_rows(docs, kept, id_col, lambda text: F.sha2(normalized(text).cast("binary"), 256), text_col)
