"""Removal of lines that many documents share.

Texts are split at line feeds.  Two lines are the same when they are equal
after ASCII white space is stripped at both ends and A-Z lower-cased.  The
distinct line hashes that more than one document holds are indexed, shard by
shard, by a minimal perfect hash: each line's slot leads to a small fingerprint
and to the number of documents that hold it.  Documents send their line hashes
to the shard's arrays and get back only the lines to drop; no line text is
joined or shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hashing import mix, slices
from .peeling import Shape, peel, solve
from .tables import SPACE_CHARS, keyed_texts, materialize, same_row

#: Indexed lines per shard, about, and line probes that one task answers.
SHARD_KEYS = 500_000
TASK_PROBES = 1_000_000

_STRIP = SPACE_CHARS.encode()


def _lines(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    """One row per text and distinct line key: its hash and where the line stands."""
    for whole in batches:
        for batch in slices(whole):
            rows, digests, at = [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                places: dict[bytes, list[int]] = {}
                for number, line in enumerate(text.encode().split(b"\n")):
                    places.setdefault(line.strip(_STRIP).lower(), []).append(number)
                for key, numbers in places.items():
                    if len(key) >= min_chars and len(key.decode()) >= min_chars:
                        rows.append(row)
                        digests.append(blake2b(key, digest_size=16).digest())
                        at.append(numbers)
            pair = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            picked = batch.select(["id", "text_key"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*picked.columns, pa.array(pair[:, 0]), pa.array(pair[:, 1]), pa.array(at, pa.list_(pa.int32()))],
                                             names=["id", "text_key", "hash", "print", "lines"])


def minimal_hash(keys: np.ndarray) -> tuple[Shape, np.ndarray, np.ndarray]:
    """Minimal perfect hash of distinct 64-bit keys: shape, selectors, used slots."""
    peeled = peel(keys)
    choice = np.zeros(len(keys), np.uint8)
    used = np.zeros(peeled.shape.slots, bool)
    for removed, own in peeled.rounds:
        choice[removed] = np.argmax(peeled.places[:, removed] == own, axis=0)
        used[own] = True
    chosen = solve(peeled, lambda k, own: choice[k], lambda want, at: (want + 6 - (at[0] + at[1] + at[2]) % 3) % 3)
    return peeled.shape, chosen, used


def slots_of(shape: Shape, selectors: np.ndarray, used: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The slot, 0 to n - 1, of each indexed key; any slot for another key."""
    places = shape.positions(keys)
    at = selectors[places]
    own = np.take_along_axis(places, ((at[0] + at[1] + at[2]) % 3)[None].astype(np.int64), axis=0)[0]
    return np.maximum(np.cumsum(used)[own] - 1, 0)


INDEX_SCHEMA = "shard int, seed int, width int, segments int, selectors binary, used binary, prints binary, counts binary"


def _index(group: pd.DataFrame) -> pd.DataFrame:
    # Both halves of the hash make the key: halves alone may coincide.
    prints = group["print"].to_numpy(np.int64).view(np.uint64)
    keys = group["hash"].to_numpy(np.int64).view(np.uint64) ^ mix(prints)
    shape, selectors, used = minimal_hash(keys)
    slot = slots_of(shape, selectors, used, keys)
    kept, counts = np.zeros(len(keys), np.uint64), np.zeros(len(keys), np.int64)
    kept[slot], counts[slot] = prints, group["documents"].to_numpy(np.int64)
    return pd.DataFrame([(int(group["shard"].iloc[0]), shape.seed, shape.width, shape.segments, selectors.tobytes(), np.packbits(used).tobytes(), kept.tobytes(), counts.tobytes())],
                        columns=["shard", "seed", "width", "segments", "selectors", "used", "prints", "counts"])


def _shared(lines: pd.DataFrame, index: pd.DataFrame, min_documents: int) -> pd.DataFrame:
    """The probes whose line is held by ``min_documents`` documents or more."""
    columns = ["id", "text_key", "lines"]
    if not len(lines) or not len(index):
        return lines.loc[lines.index[:0], columns]
    row = index.iloc[0]
    shape = Shape(int(row["seed"]), int(row["width"]), int(row["segments"]))
    used = np.unpackbits(np.frombuffer(row["used"], np.uint8), count=shape.slots).astype(bool)
    prints = lines["print"].to_numpy(np.int64).view(np.uint64)
    keys = lines["hash"].to_numpy(np.int64).view(np.uint64) ^ mix(prints)
    slot = slots_of(shape, np.frombuffer(row["selectors"], np.uint8), used, keys)
    known = np.frombuffer(row["prints"], np.uint64)[slot] == prints
    return lines.loc[known & (np.frombuffer(row["counts"], np.int64)[slot] >= min_documents), columns]


def _drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole):
            kept, total, gone = [], [], []
            for text, drop in zip(batch.column("text").to_pylist(), batch.column("drop").to_pylist()):
                lines = text.split("\n")
                out = set(drop or ())
                kept.append("\n".join(x for i, x in enumerate(lines) if i not in out) if out else text)
                total.append(len(lines))
                gone.append(len(out))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(total, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.string())],
                                             names=["id", "n_lines", "n_dropped", "kept_text"])


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """Drop every line whose key stands in at least ``min_documents`` documents.

    Returns ``(id, n_lines, n_dropped, kept_text)``, one row per input row.  A
    NULL or empty text is one empty line.  Keys shorter than ``min_chars``
    characters are never dropped.  Each row counts as a document, also one that
    repeats an id.  ``min_documents`` is 2 or more.  Empty tables give no rows.
    """
    if min_documents < 2:
        raise ValueError("min_documents must be at least 2")
    texts = keyed_texts(docs, id_col, text_col)
    id_type = dict(texts.dtypes)["id"]
    schema = f"id {id_type}, text_key bigint, hash bigint, print bigint, lines array<int>"
    lines = materialize(texts.mapInArrow(lambda batches: _lines(batches, min_chars), schema), "line-hashes")
    counted = lines.groupBy("hash", "print").agg(F.count("*").alias("documents")).where("documents > 1")
    counted = materialize(counted, "line-counts")
    shards = counted.count() // SHARD_KEYS + 1
    shard = F.pmod("hash", F.lit(shards)).cast("int").alias("shard")
    index = materialize(counted.select("*", shard).groupBy("shard").applyInPandas(_index, INDEX_SCHEMA), "line-index")

    # A shard that holds very common lines gets many probes: its arrays are
    # copied to as many tasks as those need.
    load = materialize(lines.groupBy(shard).agg((F.floor(F.count("*") / TASK_PROBES) + 1).cast("int").alias("parts")), "line-load")
    probes = lines.select("*", shard).join(load, "shard").select(*lines.columns, "shard", F.pmod(F.hash("id", "text_key"), F.col("parts")).alias("part"))
    arrays = index.join(load, "shard").select(*index.columns, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    hits = probes.groupBy("shard", "part").cogroup(arrays.groupBy("shard", "part")).applyInPandas(
        lambda left, right: _shared(left, right, min_documents), f"id {id_type}, text_key bigint, lines array<int>")
    drops = materialize(hits.groupBy("id", "text_key").agg(F.flatten(F.collect_set("lines")).alias("drop")), "line-drops")
    # The lines to drop grow with the corpus: merged at every size, never broadcast.
    drops = drops.hint("merge")
    marked = texts.join(drops, same_row(texts, drops), "left").select(texts["id"], "text", "drop")
    return marked.mapInArrow(_drop, f"id {id_type}, n_lines bigint, n_dropped bigint, kept_text string")
