"""Vectorised hashing of texts inside Arrow tasks.

Words are maximal runs of bytes that are not ASCII white space, with A-Z
lower-cased.  All hashes are 64-bit and the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_STEP = 0xD6E8FEB86659FD93
#: Masks that keep the first 0 to 8 bytes of a block.
_LOW_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Texts are hashed in slices of about this many bytes, to bound memory.
SLICE_BYTES = 2 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and where each begins (NULL: empty)."""
    texts = texts.fill_null("") if texts.null_count else texts
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], (offsets - offsets[0]).astype(np.int64)


def slices(batch: pa.RecordBatch, text_col: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``limit`` text bytes; a longer
    text gets a run of its own, whole."""
    if not batch.num_rows:
        return
    ends = text_bytes(batch.column(text_col))[1][1:]
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def part_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each part start:end of ``data``, letter case kept.

    A part is read in blocks of eight bytes.  Each block is mixed with its place in
    the part before the sum, so no regular pattern of letters cancels out."""
    if not len(starts):
        return np.empty(0, np.uint64)
    sizes = (ends - starts).astype(np.int64)
    blocks = np.maximum((sizes + 7) // 8, 1)
    first = np.cumsum(blocks) - blocks
    place = np.arange(int(blocks.sum())) - np.repeat(first, blocks)
    padded = np.append(data, np.zeros(8, np.uint8))
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    left = np.minimum(np.repeat(sizes, blocks) - 8 * place, 8)
    values = windows[np.repeat(starts, blocks) + 8 * place] & _LOW_BYTES[left]
    place = place.astype(np.uint64)
    sums = np.add.reduceat(mix(mix(values + place * np.uint64(_BASE)) ^ (place + np.uint64(1)) * np.uint64(_STEP)), first)
    return mix(sums ^ sizes.astype(np.uint64) * np.uint64(_BASE))


@dataclass
class Words:
    """The words of several texts in order; text i has words offsets[i]:offsets[i + 1]."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    _lower: np.ndarray

    def part(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hash of the bytes first:last of the slice, A-Z as a-z."""
        return part_hashes(self._lower, first, last)


def words(texts: pa.Array) -> Words:
    data, begins = text_bytes(texts)
    n = len(data)
    solid = ~IS_SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[begins] = True
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1] | edge[1:n]
    closes[:-1] &= ~solid[1:] | edge[1:n]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    lower = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    return Words(part_hashes(lower, starts, ends), np.searchsorted(starts, begins), starts, ends, begins, lower)


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` successive values (over all texts of a slice)."""
    size = max(0, len(hashes) - n + 1)
    out = hashes[:size].copy()
    for k in range(1, n):
        out = mix(out * np.uint64(_BASE) + hashes[k : k + size])
    return out


def shingles(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``(shingle hashes, text of each)``: runs of ``n`` words within a text; a
    shorter text has one shingle, all its words; one without words has none."""
    counts = np.diff(found.offsets)
    runs = np.maximum(counts - n + 1, 0)
    text = np.repeat(np.arange(len(counts)), runs)
    first = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs) + found.offsets[text]
    values = grams(found.hashes, n)[first] if len(first) else np.empty(0, np.uint64)
    short = np.flatnonzero((counts > 0) & (counts < n))
    whole = [int(grams(found.hashes[found.offsets[i] : found.offsets[i + 1]], int(counts[i]))[0]) ^ int(counts[i]) for i in short]
    if not len(short):
        return values, text
    values, text = np.concatenate([values, np.array(whole, np.uint64)]), np.concatenate([text, short])
    order = np.argsort(text, kind="stable")
    return values[order], text[order]
