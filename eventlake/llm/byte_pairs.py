"""Byte-pair encoding and decoding with a byte-level tokenizer file.

A word keeps an array of token ids, one for each of its parts, and an array of the
merge ranks of neighbouring parts.  The smallest rank is looked up, the boundary
between its two parts is deleted, and the ranks on both sides are refreshed, until no
neighbours merge.  Words of the same length take these steps together, as the rows of
two matrices.  The few long words keep their candidate merges in a heap instead, since
looking through all ranks for every merge would take time with the square of the length.
Each task remembers the ids of the words it met.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from .hashing import slices
from .tables import keyed_texts

#: How byte-level tokenizers split a text into words: English contractions, and runs of
#: letters, numbers, other characters (each with one space before it) and white space.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Bytes of the longest word that is merged in a matrix.
SHORT = 48
#: Distinct words whose ids a task remembers.
CACHE_WORDS = 500_000

_NO_MERGE = np.iinfo(np.int32).max


def _alphabet() -> dict[str, int]:
    """The character that stands for each byte in the file: printable Latin-1 ones for
    themselves, the others for the code points from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Codec:
    """Ids of texts and texts of ids, as the tokenizer file defines them."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, split, added = spec["model"], spec["pre_tokenizer"] or {}, spec["added_tokens"]
        plain = model["type"] == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex", True)
        if not plain or spec["normalizer"] or split["add_prefix_space"] or any(t[k] for t in added for k in ("lstrip", "rstrip", "single_word")):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        byte_of, vocabulary = _alphabet(), model["vocab"]
        self.token_bytes = {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items()}
        self.token_bytes |= {t["id"]: t["content"].encode() for t in added}
        self.byte_ids = np.zeros(256, np.int32)
        for char, byte in byte_of.items():
            self.byte_ids[byte] = vocabulary[char]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int32)
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        self.rank_of = {key: rank for rank, key in reversed(list(enumerate(keys.tolist())))}
        self.keys = np.array(sorted(self.rank_of), np.int64)
        self.key_ranks = np.array([self.rank_of[k] for k in self.keys.tolist()], np.int32)
        self.special = {t["content"]: t["id"] for t in added}
        self.special_split = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if added else None
        self.find_words = regex.compile(WORD).findall
        self.forget()

    def forget(self) -> None:
        """Start the memory of words anew, with the special tokens alone."""
        self.slots = {word: k for k, word in enumerate(self.special)}
        self.ids = np.array(list(self.special.values()), np.int32)
        self.begins = np.arange(len(self.special) + 1)

    def words(self, text: str) -> list[str]:
        if self.special_split is None or not any(s in text for s in self.special):
            return self.find_words(text)
        parts = self.special_split.split(text)
        return [w for k, part in enumerate(parts) for w in ([part] if k % 2 else self.find_words(part))]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.key_ranks[at], _NO_MERGE)

    def merge_short(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge words of equal length, one to a row of byte ids: ids, left-aligned, and their number."""
        out, sizes = np.zeros(parts.shape, np.int32), np.zeros(len(parts), np.int64)
        rows, ranks = np.arange(len(parts)), self._ranks(parts[:, :-1], parts[:, 1:])
        while len(rows):
            width = parts.shape[1]
            at = ranks.argmin(axis=1) if width > 1 else np.zeros(len(rows), np.int64)
            more = ranks[np.arange(len(rows)), at] != _NO_MERGE if width > 1 else np.zeros(len(rows), bool)
            out[rows[~more], :width], sizes[rows[~more]] = parts[~more], width
            rows, parts, ranks, at = rows[more], parts[more], ranks[more], at[more]
            if not len(rows):
                break
            row = np.arange(len(rows))
            parts[row, at] = self.merged[ranks[row, at]]
            keep = np.ones(parts.shape, bool)
            keep[row, at + 1] = False
            parts = parts[keep].reshape(len(rows), width - 1)
            keep = np.ones(ranks.shape, bool)
            keep[row, at] = False
            ranks = ranks[keep].reshape(len(rows), width - 2)
            left, right = np.flatnonzero(at > 0), np.flatnonzero(at < width - 2)
            ranks[left, at[left] - 1] = self._ranks(parts[left, at[left] - 1], parts[left, at[left]])
            ranks[right, at[right]] = self._ranks(parts[right, at[right]], parts[right, at[right] + 1])
        return out, sizes

    def merge_long(self, parts: list[int]) -> list[int]:
        """Merge one word of any length, given by its byte ids."""
        size, rank_of = len(parts), self.rank_of
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        waiting = [(rank_of[key], k) for k in range(size - 1) if (key := parts[k] << 32 | parts[k + 1]) in rank_of]
        heapq.heapify(waiting)
        while waiting:
            rank, k = heapq.heappop(waiting)
            gone = after[k]
            # An entry is out of date once either part has merged with another.
            if parts[k] < 0 or gone >= size or rank_of.get(parts[k] << 32 | parts[gone]) != rank:
                continue
            parts[k], parts[gone] = int(self.merged[rank]), -1
            after[k] = after[gone]
            if after[k] < size:
                before[after[k]] = k
            for first in (before[k], k):
                if first >= 0 and after[first] < size and (key := parts[first] << 32 | parts[after[first]]) in rank_of:
                    heapq.heappush(waiting, (rank_of[key], first))
        return [p for p in parts if p >= 0]

    def learn(self, words: list[str]) -> None:
        """Encode words not met before and remember their ids."""
        raw = [w.encode() for w in words]
        sizes = np.array([len(b) for b in raw])
        found, counts = [], np.zeros(len(words), np.int64)
        order = np.argsort(sizes, kind="stable")
        bounds = np.flatnonzero(np.diff(sizes[order], prepend=-1))
        for start, stop in zip(bounds, [*bounds[1:], len(order)]):
            same, size = order[start:stop], int(sizes[order[start]])
            data = self.byte_ids[np.frombuffer(b"".join(raw[i] for i in same), np.uint8)].reshape(len(same), size)
            if size <= SHORT:
                ids, counts[same] = self.merge_short(data)
                found.append(ids[np.arange(size) < counts[same][:, None]])
            else:
                merged = [self.merge_long(row) for row in data.tolist()]
                counts[same] = [len(m) for m in merged]
                found.append(np.array([i for m in merged for i in m], np.int32))
        first = len(self.slots)
        self.slots.update((words[i], first + k) for k, i in enumerate(order.tolist()))
        self.begins = np.append(self.begins, self.begins[-1] + np.cumsum(counts[order]))
        self.ids = np.concatenate([self.ids, *found])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text begins and ends."""
        words = [self.words(text) for text in texts]
        new = {w for own in words for w in own if w not in self.slots}
        if len(self.slots) + len(new) > CACHE_WORDS:
            self.forget()
            new = {w for own in words for w in own if w not in self.slots}
        if new:
            self.learn(list(new))
        sizes = [len(own) for own in words]
        at = np.fromiter((slot for own in words for slot in map(self.slots.__getitem__, own)), np.int64, sum(sizes))
        lengths = self.begins[at + 1] - self.begins[at]
        stops = np.append(0, np.cumsum(lengths))
        ids = self.ids[np.repeat(self.begins[at] - stops[:-1], lengths) + np.arange(stops[-1])]
        return ids, stops[np.append(0, np.cumsum(sizes, dtype=np.int64))]

    def decode(self, ids: list[int]) -> str:
        """Text of token ids; bytes that are no valid UTF-8 become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _codec(path: str) -> Codec:
    return Codec(path)


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: ``(id, ids)``, one row per input row.

    The ids are those that the tokenizer file's library gives without added special
    tokens; a special token spelled out in a text becomes its id, as there.  A NULL or
    empty text has no ids.  Repeated rows and ids are encoded each.  Other columns are
    left behind.  The file must be readable under this path on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokenizer_path)
        for whole in batches:
            for batch in slices(whole):
                ids, bounds = codec.encode(batch.column("text").to_pylist())
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column("id"), lists], names=["id", "ids"])

    texts = keyed_texts(docs, id_col, text_col).select("id", "text")
    return texts.mapInArrow(run, f"id {dict(texts.dtypes)['id']}, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_path: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with a column ``decoded``: the text of its token ids, special tokens
    spelled out.  No ids give the empty text, and NULL gives NULL."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = _codec(tokenizer_path).decode
        for batch in batches:
            texts = [None if ids is None else decode(ids.tolist()) for ids in batch.column(ids_col).to_numpy(zero_copy_only=False)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, f"{schema}, decoded string")
