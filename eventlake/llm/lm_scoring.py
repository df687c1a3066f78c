"""Scoring of texts by a bigram language model with deleted interpolation.

The model mixes maximum-likelihood estimates of a word after its predecessor,
of the word alone, and of any word.  How they mix depends on how often the
predecessor occurs; the weights come from expectation-maximisation on texts
whose own counts are taken out of the corpus counts first.

Counting covers the whole corpus and never leaves the cluster: texts lie in
chunks, each chunk sends its distinct n-grams, packed and sorted, to the shards
that own them, and gets the corpus counts back in the same order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .hashing import mix, slices, words
from .tables import materialize

#: Characters of text in a chunk, and chunks whose distinct n-grams one shard owns, about.
CHUNK_CHARS = 4_000_000
CHUNKS_PER_SHARD = 4

#: Classes of contexts by the binary logarithm of their count, and width, in
#: nats, of the classes of estimates that the weights are fitted on.
BUCKETS = 24
WIDTH = 0.25

_END, _START = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)

_REQUEST = pa.schema([("shard", pa.int64()), ("kind", pa.int32()), ("chunk", pa.int64()), ("size", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])
_ANSWER = pa.schema([("chunk", pa.int64()), ("kind", pa.int32()), ("shard", pa.int64()), ("counts", pa.binary()), ("total", pa.int64()), ("different", pa.int64())])


def pack_sorted(keys: np.ndarray) -> bytes:
    """Ascending 64-bit values as differences, byte by byte, so that the many
    zero bytes lie together and compress."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64)


class _Chunk:
    """Tokens of a chunk: the words of each text, then one end."""

    def __init__(self, table: pa.Table) -> None:
        hashes, sizes = [], []
        for batch in table.select(["text"]).combine_chunks().to_batches():
            for part in slices(batch):
                found = words(part.column("text"))
                hashes.append(np.insert(found.hashes, found.offsets[1:], _END))
                sizes.append(np.diff(found.offsets) + 1)
        self.sizes = np.concatenate(sizes) if sizes else np.empty(0, np.int64)
        self.tokens = np.concatenate(hashes) if hashes else np.empty(0, np.uint64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.text = np.repeat(np.arange(len(self.sizes)), self.sizes)
        before = np.roll(self.tokens, 1)
        before[self.starts] = _START
        self.train = table.column("train").to_numpy().astype(bool)[self.text] if len(self.sizes) else np.empty(0, bool)
        self.keys, self.at = [], []
        for values in (self.tokens, mix(before * np.uint64(0x9E3779B97F4A7C15) + self.tokens)):
            keys, at = np.unique(values, return_inverse=True)
            self.keys.append(keys)
            self.at.append(at)


def _owner(keys: np.ndarray, shards: int) -> np.ndarray:
    return (((keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)).astype(np.int64)


def _ask(table: pa.Table, shards: int) -> pa.Table:
    """What a chunk sends to each shard: its distinct n-grams, and how often its
    training texts hold them."""
    chunk, number = _Chunk(table), table.column("chunk")[0].as_py()
    rows = []
    for kind, (keys, at) in enumerate(zip(chunk.keys, chunk.at)):
        counts = np.bincount(at[chunk.train], minlength=len(keys)).astype(np.uint32)
        bounds = np.searchsorted(_owner(keys, shards), np.arange(shards + 1))
        for shard in np.flatnonzero(np.diff(bounds)):
            part = slice(bounds[shard], bounds[shard + 1])
            rows.append((int(shard), kind, number, len(keys[part]), pack_sorted(keys[part]), counts[part].tobytes()))
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _REQUEST.types)], schema=_REQUEST)


def _count(table: pa.Table) -> pa.Table:
    """Corpus counts of a shard's n-grams, sent back to every chunk that asked;
    the first answer also carries the sums over the shard."""
    keys = np.concatenate([unpack_sorted(k) for k in table.column("keys").to_pylist()])
    counts = np.concatenate([np.frombuffer(c, np.uint32) for c in table.column("counts").to_pylist()])
    distinct, at = np.unique(keys, return_inverse=True)
    total = np.bincount(at, counts, len(distinct)).astype(np.int64)
    ends = np.cumsum(table.column("size").to_numpy())
    answers = [total[at[end - size : end]].tobytes() for end, size in zip(ends, table.column("size").to_numpy())]
    first = np.arange(len(answers)) == 0
    return pa.Table.from_arrays([table.column("chunk"), table.column("kind"), table.column("shard"), pa.array(answers, pa.binary()), pa.array(first * total.sum()), pa.array(first * (total > 0).sum())], schema=_ANSWER)


def _counts(chunk: _Chunk, answers: pa.Table, texts: int, leave_out: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per token: corpus counts of the token, of its predecessor, and of both together."""
    answers = answers.sort_by([("kind", "ascending"), ("shard", "ascending")])
    kinds = answers.column("kind").to_numpy()
    out = []
    for kind, at in enumerate(chunk.at):
        blobs = [b for b, k in zip(answers.column("counts").to_pylist(), kinds) if k == kind]
        found = np.frombuffer(b"".join(blobs), np.int64)[at]
        if leave_out:
            own = np.unique(chunk.text * len(chunk.keys[kind]) + at, return_inverse=True, return_counts=True)
            found = found - own[2][own[1]]
        out.append(found)
    before = np.roll(out[0], 1)
    before[chunk.starts] = texts - leave_out
    return out[0], before, out[1]


def _bucket(before: np.ndarray) -> np.ndarray:
    return np.minimum(np.ceil(np.log2(before + 1)).astype(np.int64), BUCKETS - 1)


def _classes(table: pa.Table, answers: pa.Table, texts: int, total: int) -> pa.Table:
    """Training tokens by class: context bucket, and both estimates without the token's own text."""
    chunk = _Chunk(table)
    alone, before, pair = (c[chunk.train] for c in _counts(chunk, answers, texts, True))
    with np.errstate(divide="ignore", invalid="ignore"):
        levels = [np.where(n > 0, np.minimum(np.round(-np.log(n / np.maximum(d, 1)) / WIDTH), 10_000), -1).astype(np.int64) for n, d in ((pair, before), (alone, total))]
    classes, counts = np.unique(np.stack([_bucket(before), *levels]), axis=1, return_counts=True)
    return pa.table({"bucket": classes[0], "pair": classes[1], "alone": classes[2], "tokens": counts.astype(np.int64)})


def fit_weights(classes: np.ndarray, different: int, rounds: int = 200) -> np.ndarray:
    """Weights of the three estimates for each context bucket, by
    expectation-maximisation.  ``classes``: rows of bucket, pair level, word level, tokens."""
    weights = np.full((BUCKETS, 3), 1 / 3)
    if len(classes):
        bucket, pair, alone, tokens = classes.T
        chance = np.stack([np.where(pair >= 0, np.exp(-WIDTH * pair), 0), np.where(alone >= 0, np.exp(-WIDTH * alone), 0), np.full(len(pair), 1 / (different + 1))], axis=1)
        for _ in range(rounds):
            share = weights[bucket] * chance
            share *= (tokens / share.sum(axis=1))[:, None]
            new = np.full((BUCKETS, 3), 1e-3)
            np.add.at(new, bucket, share)
            weights = new / new.sum(axis=1, keepdims=True)
    # After an unseen context only the word itself tells anything.
    weights[0] = [0, *(weights[0, 1:] / weights[0, 1:].sum())]
    return weights


def _score(table: pa.Table, answers: pa.Table, texts: int, total: int, different: int, weights: np.ndarray) -> pa.Table:
    chunk = _Chunk(table)
    alone, before, pair = _counts(chunk, answers, texts, False)
    mixed = weights[_bucket(before)]
    chance = mixed[:, 0] * pair / np.maximum(before, 1) + mixed[:, 1] * alone / max(total, 1) + mixed[:, 2] / (different + 1)
    base = np.log10((alone + 0.5) / (total + 0.5 * (different + 1)))
    sums = [np.add.reduceat(v, chunk.starts) for v in ((alone > 0).astype(np.int64), base, np.log10(chance))]
    return pa.Table.from_arrays([table.column("id"), table.column("train"), pa.array(chunk.sizes), *(pa.array(s) for s in sums)], names=["id", "train", "n_tokens", "n_known", "base_score", "score"])


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log probability of every text under a model of the rows where ``train`` holds.

    Returns ``(id, train, n_tokens, n_known, train_tokens, base_score, score)``, one row per
    row.  Tokens are words between ASCII white space, A-Z lower-cased, then one
    end.  ``base_score`` is the sum of log10((c + 0.5) / (N + 0.5 (V + 1))) with the
    training counts of single tokens; ``score`` the model's log10 probability.  A NULL
    or empty text is an end alone, and a row whose ``train`` is NULL is not
    learned from.  Without training rows every token is as likely as any other.
    Empty tables give no rows.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    sizes = texts.agg(F.sum(F.length("text")).alias("chars"), F.count_if("train").alias("texts")).first()
    chunks = (sizes["chars"] or 0) // CHUNK_CHARS + 1
    shards = (chunks - 1) // CHUNKS_PER_SHARD + 1
    known = sizes["texts"]
    placed = texts.withColumn("chunk", F.pmod(F.xxhash64("id", "text"), F.lit(chunks)))
    kinds = "chunk bigint, kind int, shard bigint, counts binary, total bigint, different bigint"
    asked = placed.groupBy("chunk").applyInArrow(lambda t: _ask(t, shards), "shard bigint, kind int, chunk bigint, size bigint, keys binary, counts binary")
    answers = materialize(asked.groupBy("kind", "shard").applyInArrow(_count, kinds), "ngram-counts")
    sums = answers.where("kind = 0").agg(F.sum("total"), F.sum("different")).first()
    total, different = int(sums[0] or 0), int(sums[1] or 0)

    classes = placed.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(lambda t, a: _classes(t, a, known, total), "bucket bigint, pair bigint, alone bigint, tokens bigint")
    classes = classes.groupBy("bucket", "pair", "alone").agg(F.sum("tokens")).toPandas().to_numpy(np.int64)
    weights = fit_weights(classes, different)

    id_type = dict(texts.dtypes)["id"]
    scored = placed.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        lambda t, a: _score(t, a, known, total, different, weights), f"id {id_type}, train boolean, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(total).cast("bigint"))
