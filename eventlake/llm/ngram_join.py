"""Similarity join of texts on word n-grams.

Two texts are linked when the Jaccard similarity of their sets of word n-grams
reaches a threshold.  Texts with equal sets are copies and count once.  Each set
gets MinHash values, one byte each; sets that share a band of values are
candidates.  Candidates are compared value by value, and a pair is dropped as
soon as the posterior probability that it reaches the threshold falls below a
tolerance.  What survives is grouped, and within the groups every pair is
verified on the n-gram sets themselves.  Pairs are never written out: tasks
return a count of links per text and one edge per text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import components
from .hashing import mix, shingles, slices, words
from .tables import keep_rows, keyed_texts, materialize, same_row

#: MinHash values in a band, and bands: a pair at similarity 0.8 shares no band
#: once in 300,000 times.
BAND_ROWS = 5
BANDS = 32
VALUES = BAND_ROWS * BANDS
#: Values compared between two looks at the posterior.
STEP = 16

#: Sets of a bucket, and n-grams of a group, that one task compares at a time.
BLOCK_SETS = 4096
BLOCK_GRAMS = 1_000_000


def _permutations() -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(20)
    return random.integers(0, 2**31, VALUES, np.uint32) * np.uint32(2) + np.uint32(1), random.integers(0, 2**32, VALUES, np.uint32)


def _sets(batch: pa.RecordBatch, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, sorted, and where each text begins."""
    values, text = shingles(words(batch.column("text")), n)
    order = np.lexsort((values, text))
    values, text = values[order], text[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    values, text = values[new], text[new]
    return values, np.searchsorted(text, np.arange(batch.num_rows + 1))


def _sketch(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    factors, shifts = _permutations()
    for whole in batches:
        for batch in slices(whole):
            values, begins = _sets(batch, n)
            filled = np.flatnonzero(np.diff(begins))
            starts = begins[filled]
            low = mix(values).astype(np.uint32)
            signature = np.empty((len(filled), VALUES), np.uint8)
            keys = np.empty((len(filled), 2), np.uint64)
            if len(filled):
                for k in range(VALUES):
                    least = np.minimum.reduceat(low * factors[k] + shifts[k], starts)
                    signature[:, k] = (least * np.uint32(0x9E3779B1)) >> np.uint32(24)
                keys[:, 0] = np.add.reduceat(mix(values ^ np.uint64(1)), starts)
                keys[:, 1] = np.add.reduceat(mix(values ^ np.uint64(2)), starts)
            picked = batch.select(["id", "text_key"]).take(pa.array(filled))
            yield pa.RecordBatch.from_arrays(
                [*picked.columns, pa.array([k.tobytes() for k in keys], pa.binary()), pa.array(np.diff(begins)[filled], pa.int64()), pa.array([s.tobytes() for s in signature], pa.binary())],
                names=["id", "text_key", "set_key", "grams", "signature"])


def least_matches(threshold: float, tolerance: float) -> dict[int, int]:
    """After so many compared values: the fewest matches with which a pair stays.

    The similarity has a uniform prior; two different values agree in their
    byte once in 256 times."""
    similarity = (np.arange(2000) + 0.5) / 2000
    agree = similarity + (1 - similarity) / 256
    out = {}
    for seen in range(STEP, VALUES + 1, STEP):
        matches = np.arange(seen + 1)[:, None]
        weight = matches * np.log(agree) + (seen - matches) * np.log1p(-agree)
        weight = np.exp(weight - weight.max(axis=1, keepdims=True))
        posterior = weight[:, similarity >= threshold].sum(axis=1) / weight.sum(axis=1)
        out[seen] = int(np.argmax(posterior >= tolerance))
    return out


def similar_enough(signatures: np.ndarray, left: np.ndarray, right: np.ndarray, least: dict[int, int]) -> np.ndarray:
    """Which pairs (rows ``left[i]``, ``right[i]``) survive the incremental comparison."""
    alive = np.arange(len(left))
    matches = np.zeros(len(left), np.int64)
    for seen, fewest in least.items():
        part = slice(seen - STEP, seen)
        matches = matches + (signatures[left[alive], part] == signatures[right[alive], part]).sum(axis=1)
        stay = matches >= fewest
        alive, matches = alive[stay], matches[stay]
    return alive


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Cut a stream sorted by ``keys`` into tables of whole runs; with each, the
    first row of every run and the number of rows."""
    held: list[pa.RecordBatch] = []

    def starts(table: pa.RecordBatch) -> np.ndarray:
        new = np.zeros(table.num_rows, bool)
        new[:1] = True
        for key in keys:
            column = table.column(key).to_numpy(zero_copy_only=False)
            new[1:] |= column[1:] != column[:-1]
        return np.flatnonzero(new)

    def joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        return pa.Table.from_batches(parts).combine_chunks().to_batches()[0]

    for batch in batches:
        if not batch.num_rows:
            continue
        first = starts(batch)
        follows = held and all(held[-1].column(k)[-1] == batch.column(k)[0] for k in keys)
        cut = int(first[-1])
        if follows and cut == 0:
            held.append(batch)
            continue
        done = joined([*held, batch.slice(0, cut)]) if held or cut else None
        if done is not None and done.num_rows:
            yield done, np.append(starts(done), done.num_rows)
        held = [batch.slice(cut)]
    if held:
        done = joined(held)
        yield done, np.append(starts(done), done.num_rows)


def _screen(batches: Iterator[pa.RecordBatch], least: dict[int, int]) -> Iterator[pa.RecordBatch]:
    """Groups of surviving candidates within each bucket, as one edge per set.

    Sets ``step`` rows apart are compared at once over all buckets; two that are in
    one group already need no comparison."""
    for table, bounds in _runs(batches, ["bucket", "low", "high"]):
        rows = table.num_rows
        signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(rows, VALUES)
        nodes = table.column("node").to_numpy()
        begins, ends = (np.repeat(side, np.diff(bounds)) for side in (bounds[:-1], bounds[1:]))
        label = np.arange(rows)
        for step in range(1, int(np.diff(bounds).max())):
            left = np.flatnonzero(np.arange(rows) + step < ends)
            left = left[label[left] != label[left + step]]
            for i in left[similar_enough(signatures, left, left + step, least)]:
                a, b = sorted((label[i], label[i + step]))
                if a != b:
                    inside = label[begins[i] : ends[i]]
                    inside[inside == b] = a
        linked = np.flatnonzero(label != np.arange(rows))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[label[linked]])], names=["a", "b"])


def _verify(batches: Iterator[pa.RecordBatch], n: int, threshold: float) -> Iterator[pa.RecordBatch]:
    """Exact links of each text within its group: how many, and one edge."""
    for table, bounds in _runs(batches, ["cluster", "low", "high"]):
        nodes, block = table.column("node").to_numpy(), table.column("block").to_numpy()
        links, label = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        for start, stop in zip(bounds[:-1], bounds[1:]):
            run = table.slice(start, stop - start)
            values, begins = _sets(run, n)
            sizes = np.diff(begins)
            ids = np.unique(values, return_inverse=True)[1]
            marked = np.zeros(len(values), np.int32)
            same_block = run.column("low")[0].as_py() == run.column("high")[0].as_py()
            own = label[start:stop]
            for i in range(stop - start - 1):
                mine = ids[begins[i] : begins[i + 1]]
                marked[mine] = 1
                shared = np.add.reduceat(marked[ids[begins[i + 1] :]], begins[i + 1 : -1] - begins[i + 1])
                marked[mine] = 0
                found = shared * (1 + threshold) >= threshold * (sizes[i] + sizes[i + 1 :]) - 1e-9
                if not same_block:
                    found &= block[start + i + 1 : stop] != block[start + i]
                other = np.flatnonzero(found) + i + 1
                if len(other):
                    links[start + i] += len(other)
                    links[start + other] += 1
                    joined = np.unique(np.append(own[other], own[i]))
                    if len(joined) > 1:
                        own[np.isin(own, joined)] = joined[0]
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(links), pa.array(nodes[label])], names=["node", "links", "root"])


def _in_blocks(rows: DataFrame, key: str) -> DataFrame:
    """Give each pair of blocks of a group its own task: column ``blocks`` says in how
    many blocks the group falls, and each row meets every block once."""
    split = rows.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    split = split.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)))
    split = split.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other", "blocks")
    return split.repartition(key, "low", "high").sortWithinPartitions(key, "low", "high")


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, threshold: float = 0.8, tolerance: float = 1e-6) -> DataFrame:
    """Link texts whose sets of ``n``-word shingles have a Jaccard similarity of at
    least ``threshold`` (0.8 or more suits the bands).

    Returns ``(id, text_key, class_id, first_key, n_links, n_copies)``, one row per
    row.  ``first_key`` is the ``text_key`` of the class's first row.
    ``class_id`` is the smallest id among all texts joined by links, ``n_links``
    the number of different shingle sets linked to this one, ``n_copies`` the
    number of rows with this very set.  A text of fewer than ``n`` words has one
    shingle, all its words; a NULL text or one without words is linked to
    nothing and is its own class.  A-Z count as a-z.  Empty tables are allowed.
    """
    texts = keyed_texts(docs, id_col, text_col)
    id_type = dict(texts.dtypes)["id"]
    sketches = texts.mapInArrow(lambda b: _sketch(b, n), f"id {id_type}, text_key bigint, set_key binary, grams bigint, signature binary")
    sketches = materialize(sketches, "ngram-sketches")
    sets = sketches.groupBy("set_key").agg(F.min(F.struct("id", "text_key")).alias("first"), F.any_value("grams").alias("grams"), F.any_value("signature").alias("signature"), F.count("*").alias("n_copies"))
    sets = materialize(sets.withColumn("node", F.monotonically_increasing_id()), "ngram-sets")

    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(i, F.substring(F.col("signature"), i * BAND_ROWS + 1, F.lit(BAND_ROWS))))
    buckets = sets.select("node", F.explode(bands).alias("bucket"))
    crowded = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = buckets.join(crowded.select("bucket", F.ceil(F.col("n") / BLOCK_SETS).alias("blocks")), "bucket")
    shared = materialize(shared, "ngram-buckets").join(sets.select("node", "signature"), "node")
    least = least_matches(threshold, tolerance)
    clusters = components(_in_blocks(shared, "bucket").mapInArrow(lambda b: _screen(b, least), "a bigint, b bigint"))

    grouped = clusters.withColumnRenamed("root", "cluster").join(sets.select("node", "first", "grams"), "node")
    loads = grouped.groupBy("cluster").agg(F.ceil(F.sum("grams") / BLOCK_GRAMS).alias("blocks"))
    wanted = grouped.join(loads, "cluster").select("node", "cluster", "blocks", F.col("first.id").alias("id"), F.col("first.text_key").alias("text_key"))
    # They grow with the corpus: merged with the texts at every size, never broadcast.
    wanted = materialize(wanted, "ngram-clusters").hint("merge")
    found = texts.join(wanted, same_row(texts, wanted)).select("node", "cluster", "blocks", "text").dropDuplicates(["node"])
    checked = _in_blocks(found, "cluster").mapInArrow(lambda b: _verify(b, n, threshold), "node bigint, links bigint, root bigint")
    checked = materialize(checked, "ngram-links")
    roots = components(checked.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = checked.groupBy("node").agg(F.sum("links").alias("n_links"))

    classes = sets.select("set_key", "node", "first", "n_copies").join(roots, "node", "left").join(links, "node", "left")
    classes = classes.withColumn("root", F.coalesce("root", "node"))
    names = classes.groupBy("root").agg(F.min("first").alias("named"))
    classes = classes.join(names, "root").select("set_key", F.col("named.id").alias("class_id"), F.col("named.text_key").alias("first_key"), F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies")
    classes = materialize(classes, "ngram-classes")
    linked = sketches.select("id", "text_key", "set_key").join(classes, "set_key").drop("set_key")
    alone = texts.where(~F.col("text").rlike(r"[^\x20\x09-\x0D]")).select("id", "text_key", F.col("id").alias("class_id"), F.col("text_key").alias("first_key"), F.lit(0).cast("bigint").alias("n_links"), F.lit(1).cast("bigint").alias("n_copies"))
    return linked.unionByName(alone)


def drop_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one row of each class of :func:`similar_texts`, all columns kept."""
    classes = similar_texts(docs, id_col, text_col, n, threshold)
    kept = classes.select(F.col("class_id").alias("id"), F.col("first_key").alias("key")).distinct()
    return keep_rows(docs, materialize(kept, "kept-rows"), id_col, lambda text: F.xxhash64(F.coalesce(text, F.lit(""))), text_col)
