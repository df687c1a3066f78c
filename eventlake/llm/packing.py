"""Packing of tokenised documents into training sequences of a fixed capacity.

Lengths are packed, not documents: the corpus is reduced to its histogram of
piece lengths, whose size depends on the capacity alone.  Patterns of two to
four lengths that fill a sequence exactly are enumerated, non-negative least
squares fits how often to repeat each, the repeats are rounded down, and the
lengths left over go to sequences by best fit.  The resulting plan says which
rank within a length gets which place; every piece then looks up its own place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hashing import IS_SPACE, part_hashes, slices, text_bytes
from .tables import keyed_texts, materialize

#: First bytes of the UTF-8 forms that all Unicode white space beyond ASCII begins with.
_WIDE_SPACE = (b"\xc2", b"\xe1\x9a", b"\xe2\x80", b"\xe2\x81", b"\xe3\x80")

#: Distinct chunks whose ids a worker remembers.
CACHE_CHUNKS = 400_000

#: Chunks that are tokenised as one text.
RUN_CHUNKS = 50


def _chunks(data: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Where chunks begin in texts laid end to end.

    A text may be cut before ASCII white space that follows another character without
    changing how the byte-level tokenizer splits it.  Characters that may be wider
    white space do not count as others."""
    space = IS_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = space[1:] & ~space[:-1]
    for lead in _WIDE_SPACE:
        size = 2 if lead[0] < 0xE0 else 3
        same = np.ones(max(0, len(data) - size), bool)
        for k, byte in enumerate(lead):
            same &= data[k : k + len(same)] == byte
        cut[np.flatnonzero(same) + size] = False
    cut[begins] = True
    return np.flatnonzero(cut[:-1])


class _Encoder:
    """Token ids of texts.  Every distinct chunk is tokenised once and remembered."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        # A byte-level token is written with one character for each byte.
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.forget()

    def forget(self) -> None:
        self.keys, self.ids = np.empty(0, np.uint64), np.empty(0, np.uint32)
        self.begins, self.sizes = np.empty(0, np.int64), np.empty(0, np.int64)

    def learn(self, keys: np.ndarray, raw: bytes, starts: np.ndarray, ends: np.ndarray, inner: np.ndarray) -> None:
        """Tokenise the chunks start:end of ``raw``.  ``inner`` ones, which neither open nor
        close a text, keep their ids when laid end to end, so they go in long runs."""
        order = np.argsort(inner, kind="stable")
        parts = [raw[a:b].decode() for a, b in zip(starts[order].tolist(), ends[order].tolist())]
        alone = len(parts) - int(inner.sum())
        runs = parts[:alone] + ["".join(parts[i : i + RUN_CHUNKS]) for i in range(alone, len(parts), RUN_CHUNKS)]
        ids = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(runs, add_special_tokens=False)]
        ids = np.concatenate([np.empty(0, np.uint32), *ids])
        stops = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum((ends - starts)[order])) + 1
        begins = np.append(0, stops)[:-1]
        keys = np.concatenate([self.keys, keys[order]])
        by_key = np.argsort(keys, kind="stable")
        self.keys = keys[by_key]
        self.begins = np.concatenate([self.begins, begins + len(self.ids)])[by_key]
        self.sizes = np.concatenate([self.sizes, stops - begins])[by_key]
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        data, begins = text_bytes(texts)
        if not len(data):
            return [np.empty(0, np.uint32)] * len(texts)
        starts = _chunks(data, begins)
        ends = np.append(starts[1:], len(data))
        keys, first, which = np.unique(part_hashes(data, starts, ends), return_index=True, return_inverse=True)
        new = np.searchsorted(self.keys, keys, "left") == np.searchsorted(self.keys, keys, "right")
        if len(self.keys) + new.sum() > CACHE_CHUNKS:
            self.forget()
            new[:] = True
        edge = np.zeros(len(data) + 1, bool)
        edge[begins] = True
        a, b = starts[first[new]], ends[first[new]]
        self.learn(keys[new], data.tobytes(), a, b, ~(edge[a] | edge[b]))

        at = np.searchsorted(self.keys, keys)[which]
        sizes = self.sizes[at]
        stops = np.append(0, np.cumsum(sizes))
        ids = self.ids[np.repeat(self.begins[at] - stops[:-1], sizes) + np.arange(stops[-1])]
        return np.split(ids, stops[np.searchsorted(starts, begins[1:-1])])


_encoder = lru_cache(maxsize=1)(_Encoder)


def _pieces(batches: Iterator[pa.RecordBatch], path: str, capacity: int, end_id: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    encode = _encoder(path).encode
    for whole in batches:
        for batch in slices(whole):
            rows, out = [], {"piece": [], "start": [], "length": [], "ids_crc32": [], "ids": []}
            for row, ids in enumerate(encode(batch.column("text"))):
                ids = np.append(ids, np.uint32(end_id))
                first = (len(ids) - 1) % capacity + 1
                for piece, stop in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(0, stop - capacity)
                    part = ids[start:stop]
                    rows.append(row)
                    for name, value in zip(out, (piece, start, stop - start, zlib.crc32(part.astype("<u4").tobytes()), part if with_ids else None)):
                        out[name].append(value)
            kinds = {"piece": pa.int32(), "ids": pa.list_(pa.int64())}
            columns = [pa.array(v, kinds.get(k, pa.int64())) for k, v in out.items()]
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows, pa.int64())), *columns], names=["id", *out])


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Token ids of every text plus ``end_id``, cut into pieces of ``capacity``.

    Returns ``(id, piece, start, length, ids_crc32, ids)``.  Only a document
    longer than the capacity is cut; its first piece may be shorter than the
    others.  A NULL or empty text is the end id alone.  Text that spells a
    special token is ordinary text.  ``with_ids=False`` leaves ``ids`` NULL.
    The tokenizer file must be readable under this path on every executor.
    """
    texts = keyed_texts(docs, id_col, text_col).select("id", "text")
    schema = f"id {dict(texts.dtypes)['id']}, piece int, start bigint, length bigint, ids_crc32 bigint, ids array<bigint>"
    return texts.mapInArrow(lambda batches: _pieces(batches, tokenizer_path, capacity, end_id, with_ids), schema)


def exact_patterns(counts: np.ndarray, capacity: int, per_length: int = 48) -> np.ndarray:
    """Patterns of two to four lengths with sum ``capacity``, as rows of lengths
    padded by 0.  For each longest length: its complement, and the most frequent
    second lengths whose rest is a length, or two equal or nearly equal ones, that occurs."""
    found: set[tuple[int, ...]] = set()
    present = np.flatnonzero(counts)
    often = present[np.argsort(-counts[present], kind="stable")]
    for longest in present[::-1]:
        rest = capacity - int(longest)
        if rest <= 0:
            continue
        if rest <= longest and counts[rest]:
            found.add((int(longest), rest, 0, 0))
        second = often[(often < rest) & (often <= longest)]
        third = rest - second
        triples = second[(third <= second) & (counts[third] > 0)][:per_length]
        found.update((int(longest), int(b), rest - int(b), 0) for b in triples)
        half = third // 2
        quads = second[(half > 0) & (third - half <= second) & (counts[half] > 0) & (counts[third - half] > 0)][:per_length]
        found.update((int(longest), int(b), (rest - int(b) + 1) // 2, (rest - int(b)) // 2) for b in quads)
    return np.array(sorted(found, reverse=True), np.int64).reshape(-1, 4)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Non-negative least squares: repeats x that bring the lengths used by all
    patterns closest to the histogram (accelerated projected gradient)."""
    target = counts.astype(float)
    target[0] = 0.0
    weight = 1.0 / np.sqrt(np.maximum(target, 1.0))
    used = np.bincount(patterns.ravel(), minlength=len(counts)).astype(float)
    used[0] = 0.0
    scale = np.maximum((used * weight**2)[patterns].sum(axis=1), 1e-12)
    x = np.zeros(len(patterns))
    ahead, pace = x, 1.0
    for _ in range(rounds):
        made = np.bincount(patterns.ravel(), np.repeat(ahead, patterns.shape[1]), len(counts))
        made[0] = 0.0
        gradient = ((made - target) * weight**2)[patterns].sum(axis=1)
        new = np.maximum(ahead - gradient / scale, 0.0)
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead, x, pace = np.maximum(new + (pace - 1) / faster * (new - x), 0.0), new, faster
    return x


def pack_histogram(counts: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Pack ``counts[length]`` pieces of each length: ``(lengths, repeats)`` rows.

    Every piece is placed once and no sequence exceeds the capacity."""
    left = counts.astype(np.int64).copy()
    plan: list[tuple[list[int], int]] = []

    def take(lengths: list[int], repeats: int) -> None:
        if repeats > 0:
            plan.append((lengths, int(repeats)))
            np.subtract.at(left, lengths, repeats)

    take([capacity], int(left[capacity]))
    patterns = exact_patterns(left, capacity)
    if len(patterns):
        repeats = fit_repeats(patterns, left)
        for k in np.argsort(-repeats, kind="stable"):
            lengths = [int(v) for v in patterns[k] if v]
            need = {v: lengths.count(v) for v in lengths}
            take(lengths, min(int(repeats[k]), *(int(left[v]) // n for v, n in need.items())))
    # The rest: the longest piece opens a sequence, the longest that fits joins it.
    while (longest := int(np.flatnonzero(left)[-1]) if left.any() else 0):
        lengths, room = [longest], capacity - longest
        free = left.copy()
        free[longest] -= 1
        while room and (fits := np.flatnonzero(free[: room + 1])).size:
            lengths.append(int(fits[-1]))
            free[fits[-1]] -= 1
            room -= int(fits[-1])
        take(lengths, min(int(left[v]) // lengths.count(v) for v in set(lengths)))
    return plan


def _places(plan: list[tuple[list[int], int]], capacity: int) -> dict[int, tuple[np.ndarray, ...]]:
    """By length: first rank of each run of places, its first sequence, stride and offset."""
    runs: dict[int, list[tuple[int, int, int]]] = {}
    ranks = np.zeros(capacity + 1, np.int64)
    sequence = 0
    for lengths, repeats in plan:
        offset = 0
        for length in lengths:
            runs.setdefault(length, []).append((int(ranks[length]), sequence, offset))
            ranks[length] += repeats
            offset += length
        sequence += repeats
    return {length: tuple(np.array(column, np.int64) for column in zip(*rows)) for length, rows in runs.items()}


def pack(pieces: DataFrame, capacity: int = 2048, purpose: str = "packing") -> DataFrame:
    """Place every row of ``pieces`` (column ``length``, 1 to ``capacity``) in a sequence.

    Adds ``sequence_id`` and ``offset``; the pieces of a sequence lie end to end
    from 0.  Ties and repeated rows are placed like any others; an empty
    table gives no rows.  The driver only sees the histogram of lengths.
    """
    numbered = materialize(pieces.withColumn("part", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()), purpose)
    by_part = numbered.groupBy("length", "part").agg(F.count("*").alias("n"))
    by_part = materialize(by_part, "length-counts")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in by_part.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    places = pieces.sparkSession.sparkContext.broadcast(_places(pack_histogram(counts, capacity), capacity))

    # Rank of a piece among all of its length: pieces in earlier parts, plus its rank in its own part.
    before = by_part.selectExpr("length", "part", "sum(n) over (partition by length order by part) - n as before")
    ranked = numbered.join(before, ["length", "part"]).selectExpr("*", "row_number() over (partition by length, part order by row) - 1 + before as rank")
    columns = pieces.columns
    ranked = ranked.select(*columns, "rank")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            sequence, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
            for value in np.unique(length):
                rows = np.flatnonzero(length == value)
                first, begin, at = places.value[int(value)]
                run = np.searchsorted(first, rank[rows], "right") - 1
                sequence[rows], offset[rows] = begin[run] + rank[rows] - first[run], at[run]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(sequence), pa.array(offset)], names=[*columns, "sequence_id", "offset"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{kinds}, sequence_id bigint, offset bigint")
