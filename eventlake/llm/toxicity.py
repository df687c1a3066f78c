"""Toxic spans and document scores from a linear-chain conditional random field.

Labels mark whole documents, so tokens are labelled first: in a toxic document,
words whose spelling is strongly tied to toxic documents count as toxic.  The
field then learns from these token labels, with the word and its beginnings as
features.  Forward-backward marginals give every word of a text its
probability of being toxic; they aggregate to one score, and runs of likely
words to the offending offsets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .hashing import Words, slices, text_bytes, words
from .tables import with_columns

#: Hashed features: the whole word and its first 3 to 8 bytes.
BUCKETS = 1 << 20
BEGINNINGS = (3, 4, 5, 6, 7, 8)

#: A chain ends with a sentence, or after so many words.
CHAIN = 128

_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[c for c in range(33, 127) if not chr(c).isalnum()]] = True
_STOP = np.zeros(256, bool)
_STOP[[ord(c) for c in ".!?"]] = True


@dataclass
class Tokens:
    """Words without the punctuation around them, in chains."""

    words: Words | None  # not kept while fitting
    features: np.ndarray  # one row per kind of feature
    chain_starts: np.ndarray
    chain_sizes: np.ndarray


def tokenize(texts: pa.Array, data: np.ndarray) -> Tokens:
    found = words(texts)
    first, last = found.starts.copy(), found.ends.copy()
    for _ in range(2):
        last -= (last - first > 1) & _PUNCTUATION[data[last - 1]] if len(last) else 0
        first += (last - first > 1) & _PUNCTUATION[data[first]] if len(first) else 0
    kinds = [found.part(first, last)]
    for size in BEGINNINGS:
        cut = np.minimum(first + size, last)
        kinds.append(np.where(last - first >= size, found.part(first, cut) + np.uint64(size), np.uint64(0)))
    features = np.stack([(k & np.uint64(BUCKETS - 1)).astype(np.int32) for k in kinds])
    opens = np.zeros(len(first) + 1, bool)
    opens[found.offsets] = True
    if len(first):
        opens[1:] |= _STOP[data[found.ends - 1]]
    starts = np.flatnonzero(opens[:-1])
    position = np.arange(len(first)) - np.repeat(starts, np.diff(np.append(starts, len(first))))
    starts = np.flatnonzero(position % CHAIN == 0)
    return Tokens(found, features, starts, np.diff(np.append(starts, len(first))))


def marginals(odds: np.ndarray, starts: np.ndarray, sizes: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all chains at once.

    ``odds``: each word's own odds of being toxic; ``moves[i, j]``: weight of label j
    after label i.  Returns each word's probability, and the expected number of moves."""
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    ahead, behind = odds.copy(), np.ones(len(odds))
    alive = [int(np.searchsorted(-sizes, -step, "left")) for step in range(int(sizes.max(initial=0)))]
    for step, n in enumerate(alive):
        if step:
            at = starts[:n] + step
            before = ahead[at - 1]
            ahead[at] *= (moves[0, 1] + before * moves[1, 1]) / (moves[0, 0] + before * moves[1, 0])
    expected = np.zeros((2, 2))
    for step in range(len(alive) - 1, 0, -1):
        at = starts[: alive[step]] + step
        after = odds[at] * behind[at]
        behind[at - 1] = (moves[1, 0] + moves[1, 1] * after) / (moves[0, 0] + moves[0, 1] * after)
        before = ahead[at - 1]
        joint = np.array([[np.full(len(at), moves[0, 0]), moves[0, 1] * after], [before * moves[1, 0], before * moves[1, 1] * after]])
        expected += (joint / joint.sum(axis=(0, 1))).sum(axis=2)
    both = ahead * behind
    return both / (1 + both), expected


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float
    moves: np.ndarray
    document: np.ndarray  # intercept and weights of a text's summary

    def token_odds(self, tokens: Tokens) -> np.ndarray:
        total = self.weights[tokens.features[0]].astype(float)
        for kind in tokens.features[1:]:
            total += self.weights[kind]
        return np.exp(np.clip(total + self.bias, -30, 30))

    def chances(self, tokens: Tokens) -> np.ndarray:
        return marginals(self.token_odds(tokens), tokens.chain_starts, tokens.chain_sizes, self.moves)[0]


def _summary(chances: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text: 1, its highest word probability, log of its expected toxic words, and their share.

    Words under one in five count for nothing, or a long text would gather them."""
    out = np.zeros((len(offsets) - 1, 4))
    out[:, 0] = 1
    sizes = np.diff(offsets)
    filled = np.flatnonzero(sizes)
    if len(filled):
        total = np.add.reduceat(np.where(chances >= 0.2, chances, 0.0), offsets[filled])
        out[filled, 1] = np.maximum.reduceat(chances, offsets[filled])
        out[filled, 2] = np.log1p(total)
        out[filled, 3] = np.sqrt(total / sizes[filled])
    return out


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(curve, x.T @ (weight * (y - p)) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _label_tokens(features: np.ndarray, text: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Words of toxic texts with a feature that is at least 20 times as frequent,
    by texts, among toxic as among other texts, and occurs in 1.5% of them (4 at least)."""
    tied = np.zeros(BUCKETS, bool)
    texts = len(toxic)
    for kind in features:
        pairs = np.unique(kind.astype(np.int64) * texts + text)
        bucket, bad = pairs // texts, toxic[pairs % texts]
        hits, others = np.bincount(bucket[bad], minlength=BUCKETS), np.bincount(bucket[~bad], minlength=BUCKETS)
        tied |= (hits >= max(4, 0.015 * toxic.sum())) & (hits / max(toxic.sum(), 1) > 20 * (others + 0.5) / max((~toxic).sum(), 1))
    tied[0] = False
    found = np.zeros(features.shape[1], bool)
    for kind in features:
        found |= tied[kind]
    return found & toxic[text]


def label_texts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """``(text, text_key, toxic)`` of the labelled documents.

    Texts are hashed before the join, so counting different ones shuffles no texts."""
    texts = docs.select(id_col, F.col(text_col).alias("text"), _text_key(F.col(text_col)).alias("text_key"))
    return texts.join(labels.select(id_col, F.col(label_col).alias("toxic")), id_col).drop(id_col)


def _text_key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", texts_per_label: int = 1500, rounds: int = 60, key_col: str | None = None) -> ToxicityModel | None:
    """Learn from about ``texts_per_label`` different texts of each label (0, 1),
    picked by a hash of the text.  None when a label has no text.

    ``key_col`` names the hash where :func:`label_texts` has added it."""
    key = F.col(key_col) if key_col else _text_key(F.col(text_col))
    rows = labelled.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), key.alias("key"), F.col(label_col).cast("int").alias("toxic")).where("toxic in (0, 1)")
    # Copies count once, as they are drawn once.
    different = rows.select("toxic", "key").distinct()
    sizes = {r["toxic"]: r["n"] for r in different.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return None
    rates = {label: texts_per_label / n for label, n in sizes.items()}
    draw = F.pmod("key", F.lit(1_000_000)) / 1_000_000
    # The first condition needs no label, so it holds back texts before a join with the labels.
    drawn = rows.where(draw < max(rates.values())).where(draw < F.when(F.col("toxic") == 1, rates[1]).otherwise(rates[0]))
    sample = drawn.dropDuplicates(["text", "toxic"]).toArrow().combine_chunks()
    toxic = sample.column("toxic").to_numpy().astype(bool)
    if toxic.all() or not toxic.any():
        return None
    parts = []
    for batch in slices(sample.select(["text"]).to_batches()[0]):
        part = _tokens(batch, "text")
        parts.append((part.features, part.words.offsets[1:], part.chain_starts, part.chain_sizes))
    shift = np.cumsum([0] + [p[0].shape[1] for p in parts])
    features = np.concatenate([p[0] for p in parts], axis=1)
    offsets = np.concatenate([[0], *[p[1] + s for p, s in zip(parts, shift)]])
    starts = np.concatenate([p[2] + s for p, s in zip(parts, shift)])
    chain_sizes = np.concatenate([p[3] for p in parts])
    text = np.repeat(np.arange(len(toxic)), np.diff(offsets))
    truth = _label_tokens(features, text, toxic)

    tokens = Tokens(None, features, starts, chain_sizes)
    model = ToxicityModel(np.zeros(BUCKETS, np.float32), -3.0, np.ones((2, 2)), np.zeros(4))
    inner = np.ones(len(truth), bool)
    inner[starts] = False
    after = np.flatnonzero(inner)
    seen = np.bincount(truth[after - 1] * 2 + truth[after], minlength=4).reshape(2, 2)
    # Adaptive gradient ascent on the likelihood of the label chains.
    speed, move_speed, logs = np.full(BUCKETS, 1e-6), np.full((2, 2), 1e-6), np.zeros((2, 2))
    for _ in range(rounds):
        chances, expected = marginals(model.token_odds(tokens), starts, chain_sizes, np.exp(logs))
        error = truth - chances
        slope = sum(np.bincount(kind, error, BUCKETS) for kind in features) - 0.02 * model.weights
        speed += slope**2
        model.weights += (0.5 * slope / np.sqrt(speed)).astype(np.float32)
        slope = seen - expected - logs
        move_speed += slope**2
        logs += 0.2 * slope / np.sqrt(move_speed)
    model.moves = np.exp(logs)
    # The sample holds both labels alike; weights restore their true shares of the different texts.
    summary = _summary(model.chances(tokens), offsets)
    share = np.where(toxic, sizes[1] / toxic.sum(), sizes[0] / (~toxic).sum())
    model.document = _logistic(summary, toxic.astype(float), share / share.mean())
    return model


def _tokens(batch: pa.RecordBatch, text_col: str) -> Tokens:
    return tokenize(batch.column(text_col), text_bytes(batch.column(text_col))[0])


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text_col: str = "text", prefix: str = "toxicity", span_chance: float = 0.5) -> DataFrame:
    """Add ``<prefix>`` (0 to 1) and ``<prefix>_spans`` to every row.

    A span is a run of words, each toxic with at least ``span_chance``, given as
    start and end in UTF-8 bytes.  NULL and empty texts get the score of a text
    without toxic words and no spans; without a model all scores are 0.  All
    other columns stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = [prefix, f"{prefix}_spans"]
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for whole in batches:
            for batch in slices(whole, text_col):
                total, spans = np.zeros(batch.num_rows), [[] for _ in range(batch.num_rows)]
                if model is not None:
                    tokens = _tokens(batch, text_col)
                    found = tokens.words
                    chances = model.chances(tokens)
                    total = 1 / (1 + np.exp(-np.clip(_summary(chances, found.offsets) @ model.document, -30, 30)))
                    last = (-1, -1)
                    for at in np.flatnonzero(chances >= span_chance):
                        text = int(np.searchsorted(found.offsets, at, "right")) - 1
                        base = int(found.text_starts[text])
                        start, end = int(found.starts[at]) - base, int(found.ends[at]) - base
                        if last == (text, at - 1):
                            spans[text][-1]["end"] = end
                        else:
                            spans[text].append({"start": start, "end": end})
                        last = (text, at)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(total), pa.array(spans, span)], names=[*batch.schema.names, *added])

    return docs.mapInArrow(score, with_columns(docs, dict(zip(added, ("double", "array<struct<start: int, end: int>>")))))
