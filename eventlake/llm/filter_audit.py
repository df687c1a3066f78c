"""Audit of how text filters overlap: what each removes, in every order of applying them.

Each document gets a mask with one bit per filter it fails.  Four filters look at the
document alone.  The fifth, repetition of an earlier document's text, first asks a
counting Bloom filter: tasks count text hashes in a sketch, the sketches are merged, and
a text with a counter of one is unique for certain.  Only texts that may repeat are
grouped by their whole text, to find the smallest id of each.  The masks are counted per
part of the corpus, and all figures of all orders are sums of these counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .hashing import mix, slices
from .tables import materialize

#: The filters: too few words, too few different words, too many capitals, symbols, repeats.
FILTERS = "ABCDE"
MIN_WORDS = 50
DISTINCT_PERCENT = 65
CAPITAL_PERCENT = 5
SYMBOLS = b"#$%&*|"

#: Counters for each text, counters that a text raises, and counters in a block of the sketch.
COUNTERS = 8
PROBES = 3
BLOCK = 1 << 20
#: Blocks of the largest sketch: one bit per counter is sent to the tasks, 32 MB in all.
#: With more than 33 million texts it clears fewer of them, and the others are still
#: compared exactly.
MAX_BLOCKS = 256

_CAPITALS = bytes(range(65, 91))


def _failures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mask of the filters that look at one text alone."""
    for whole in batches:
        for batch in slices(whole):
            masks = []
            for text in batch.column("text").to_pylist():
                data = text.encode()
                words = data.split()  # bytes split at ASCII white space only
                short = len(words) < MIN_WORDS
                repetitive = 100 * len(set(words)) < DISTINCT_PERCENT * len(words)
                loud = 100 * (len(data) - len(data.translate(None, _CAPITALS))) > CAPITAL_PERCENT * len(text)
                marked = len(data.translate(None, SYMBOLS)) < len(data)
                masks.append(short | repetitive << 1 | loud << 2 | marked << 3)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "part", "text_key")), pa.array(masks, pa.int32())], names=["id", "part", "text_key", "mask"])


def counters_of(keys: np.ndarray, blocks: int) -> np.ndarray:
    """The counters of each key, one row per probe."""
    keys, count = keys.astype(np.int64).view(np.uint64), np.uint64(blocks * BLOCK)
    return np.stack([mix(keys ^ np.uint64(k << 40)) % count for k in range(PROBES)]).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch], blocks: int) -> Iterator[pa.RecordBatch]:
    """Sketch of each batch: the counters it raises, by block; twice means twice or more."""
    for batch in batches:
        at, counts = np.unique(counters_of(batch.column("text_key").to_numpy(), blocks), return_counts=True)
        at = np.repeat(at, np.minimum(counts, 2))
        bounds = np.searchsorted(at, np.arange(blocks + 1) * BLOCK)
        used = np.flatnonzero(np.diff(bounds))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array([(at[bounds[b] : bounds[b + 1]] % BLOCK).astype("<u4").tobytes() for b in used], pa.binary())], names=["block", "counters"])


def _merge(sketches: pd.DataFrame) -> pd.DataFrame:
    """Add up the sketches of one block; a bit says that a counter reached two."""
    counters = np.frombuffer(b"".join(sketches["counters"]), "<u4")
    repeated = np.packbits(np.bincount(counters, minlength=BLOCK) > 1)
    return pd.DataFrame({"block": sketches["block"].iloc[:1], "repeated": [repeated.tobytes()]})


def may_repeat(keys: DataFrame, rows: int) -> Column:
    """Whether ``text_key`` may occur twice in ``keys``; false is certain."""
    blocks = int(np.clip(-(-rows * COUNTERS // BLOCK), 1, MAX_BLOCKS))
    sketches = keys.select("text_key").mapInArrow(lambda b: _count(b, blocks), "block int, counters binary")
    merged = sketches.groupBy("block").applyInPandas(_merge, "block int, repeated binary")
    bits = np.zeros((blocks, BLOCK // 8), np.uint8)
    for block, repeated in merged.toLocalIterator():
        bits[block] = np.frombuffer(repeated, np.uint8)
    sent = keys.sparkSession.sparkContext.broadcast(bits.ravel())

    @F.pandas_udf("boolean")
    def check(text_key: pd.Series) -> pd.Series:
        at = counters_of(text_key.to_numpy(), blocks)
        return pd.Series((sent.value[at >> 3] << (at & 7).astype(np.uint8) & 128 > 0).all(axis=0))

    return check("text_key")


def failed_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """``(id, part, mask)`` for every row: bit k is set when filter k of ``FILTERS`` fails.

    A NULL text is empty, a NULL part the empty text.  A text fails the last filter when a
    row with a smaller id has exactly this text; rows that share both fail it together or
    not at all, and a NULL id is smaller than none and fails it never."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    kind = dict(texts.dtypes)["id"]
    alone = materialize(texts.mapInArrow(_failures, f"id {kind}, part string, text_key bigint, mask int"), "filter-masks")
    unclear = may_repeat(alone, alone.count())

    groups = texts.select("id", "text_key", "text").where(unclear).groupBy("text").agg(F.min("id").alias("first_id"))
    firsts = materialize(groups.select("first_id", F.xxhash64("text").alias("first_key")), "first-texts").hint("merge")
    checked = alone.withColumn("unclear", unclear & F.col("id").isNotNull())
    known = checked.join(firsts, (F.col("id") == F.col("first_id")) & (F.col("text_key") == F.col("first_key")), "left")
    repeats = F.when(F.col("unclear") & F.col("first_key").isNull(), 1 << 4).otherwise(0)
    return known.select("id", "part", F.col("mask").bitwiseOR(repeats).alias("mask"))


def order_figures(counts: pd.DataFrame) -> pd.DataFrame:
    """All orders and steps for one part, from its documents, good and toxic ones by mask."""
    total = np.zeros((3, 1 << len(FILTERS)), np.int64)
    total[:, counts["mask"]] = counts[["documents", "good", "toxic"]].to_numpy().T
    masks = np.arange(total.shape[1])
    rows = []
    for order in permutations(range(len(FILTERS))):
        earlier = 0
        for step, one in enumerate(order, 1):
            fails, gone = masks >> one & 1 == 1, masks & earlier > 0
            earlier |= 1 << one
            removed = total[:, fails & ~gone].sum(axis=1)
            rows.append(("".join(FILTERS[k] for k in order), step, total[0, masks & earlier == 0].sum(), removed[0], total[0, fails & gone].sum(), total[0, 1 << one], removed[1], removed[2]))
    out = pd.DataFrame(rows, columns=["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"])
    letter = [order[step - 1] for order, step in zip(out["filter_order"], out["step"])]
    out["shapley"] = out.groupby(letter)["removed"].transform("sum")
    out.insert(0, "part", counts["part"].iloc[0])
    return out


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """What each filter removes at each step of every order, per part of the corpus.

    ``labels`` marks documents as good (``quality`` 1) or ``toxic`` (1) by ``id_col``; of
    several labels of an id, any 1 counts.  Returns ``(part, filter_order, step, kept,
    removed, redundant, unique_fails, good_lost, toxic_lost, shapley)``, counts of rows:
    ``redundant`` ones fail the filter but went earlier, ``unique_fails`` fail no other,
    and ``shapley`` adds up what the filter removes over all orders.  An empty table
    gives no rows."""
    marks = labels.groupBy(F.col(id_col).alias("labelled")).agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = failed_filters(docs, id_col, text_col, part_col)
    rows = rows.join(marks, F.col("id") == F.col("labelled"), "left")
    counts = rows.groupBy("part", "mask").agg(F.count("*").alias("documents"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    return counts.groupBy("part").applyInPandas(
        order_figures, "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint")
