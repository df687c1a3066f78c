"""Language identification with character language models.

Each language gets an interpolated Kneser-Ney model of characters within words.
The n-grams of all languages share sorted hash arrays, with one column of log
probabilities per language, so one search serves every language.  A text goes to
the language with the lowest cross-entropy per character; it is rejected when
even that is far above what texts of the language reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hashing import mix, slices
from .tables import with_columns

ORDER = 4

#: Lengths at which a text's cross-entropy is as uncertain as the texts of a language differ.
SHORT = 200.0


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case code point of each letter, 0 for everything else."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            table[code] = ord(char.lower()[0])
    return table


def _ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letters and word ends, each with the ``ORDER - 1`` characters before it in
    its word (0 beyond the start), and where each text begins."""
    joined = np.frombuffer(("\n" + "\n".join(texts) + "\n").encode("utf-32-le", "replace"), np.uint32)
    begins = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])]) + 1
    symbols = _letters()[joined]
    keep = np.flatnonzero((symbols[1:] != 0) | (symbols[:-1] != 0)) + 1
    grams = np.zeros((len(keep), ORDER), np.uint32)
    grams[:, -1] = symbols[keep]
    open_ = np.ones(len(keep), bool)
    for back in range(1, ORDER):
        open_ &= keep >= back
        column = np.where(open_, symbols[keep - back], 0)
        grams[:, -1 - back] = column
        open_ = column != 0
    return grams, np.searchsorted(keep, begins)


def _hash(grams: np.ndarray) -> np.ndarray:
    out = np.full(len(grams), grams.shape[1], np.uint64)
    for column in grams.T:
        out = mix(out * np.uint64(0x100000001B3) + column)
    return out


@dataclass
class Level:
    """The n-grams of one order: hashes ascending, log probabilities by language,
    and the log weight that each context leaves to the next shorter order."""

    keys: np.ndarray
    values: np.ndarray
    context_keys: np.ndarray
    context_values: np.ndarray


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def kneser_ney(grams: np.ndarray, counts: np.ndarray) -> list[Level]:
    """Models from distinct n-grams and their counts (a column per language),
    shortest order first."""
    orders = [(grams, counts.astype(float))]
    for _ in range(ORDER - 1):
        longer, seen = orders[-1]
        shorter, at = np.unique(longer[:, 1:], axis=0, return_inverse=True)
        total = np.zeros((len(shorter), counts.shape[1]))
        np.add.at(total, at.ravel(), seen > 0)
        orders.append((shorter, total))
    levels: list[Level] = []
    below = np.full((1, counts.shape[1]), 1.0 / (len(orders[-1][0]) + 1))
    for current, seen in reversed(orders):
        once, twice = (seen == 1).sum(axis=0), (seen == 2).sum(axis=0)
        discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.95)
        contexts, of = np.unique(current[:, :-1], axis=0, return_inverse=True)
        of = of.ravel()
        total, kinds = np.zeros((len(contexts), seen.shape[1])), np.zeros((len(contexts), seen.shape[1]))
        np.add.at(total, of, seen)
        np.add.at(kinds, of, seen > 0)
        left = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        if levels:
            at = _find(levels[-1].keys, _hash(current[:, 1:]))[0]
            below = np.exp(levels[-1].values[at].astype(float))
        chance = np.maximum(seen - discount, 0) / np.maximum(total, 1)[of] + left[of] * below
        keys, context_keys = _hash(current), _hash(contexts)
        order, context_order = np.argsort(keys), np.argsort(context_keys)
        levels.append(Level(keys[order], np.log(chance[order]).astype(np.float32), context_keys[context_order], np.log(left[context_order]).astype(np.float32)))
    return levels


def log_probabilities(levels: list[Level], grams: np.ndarray) -> np.ndarray:
    """Log probability of each n-gram's last character, by language."""
    out = np.zeros((len(grams), levels[0].values.shape[1]), np.float32)
    rows = np.arange(len(grams))
    for n in range(len(levels), 0, -1):
        level, part = levels[n - 1], grams[rows, ORDER - n :]
        at, known = _find(level.keys, _hash(part))
        out[rows[known]] += level.values[at[known]]
        rows, part = rows[~known], part[~known]
        if not len(rows):
            return out
        at, known = _find(level.context_keys, _hash(part[:, :-1]))
        out[rows[known]] += level.context_values[at[known]]
    out[rows] -= np.float32(np.log(len(levels[0].keys) + 1))
    return out


@dataclass
class LanguageModel:
    languages: list[str]
    levels: list[Level]
    usual: np.ndarray  # mean cross-entropy of each language's own texts
    limit: np.ndarray  # excess over it, for a long text, beyond which a text is rejected
    sharpness: float

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character by language, and letters and word ends counted."""
        grams, begins = _ngrams(texts)
        sizes = np.diff(begins)
        sums = np.zeros((len(texts), len(self.languages)))
        filled = np.flatnonzero(sizes)
        if len(filled):
            sums[filled] = np.add.reduceat(log_probabilities(self.levels, grams), begins[filled], axis=0)
        return -sums / np.maximum(sizes, 1)[:, None], sizes

    def chances(self, entropies: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        weight = -self.sharpness * np.sqrt(sizes)[:, None] * entropies
        weight = np.exp(weight - weight.max(axis=1, keepdims=True))
        return weight / weight.sum(axis=1, keepdims=True)


def _count(group: pd.DataFrame) -> pd.DataFrame:
    """Distinct n-grams of a language's fitting texts."""
    parts = []
    for start in range(0, len(group), 100):
        found = _ngrams(group["text"].iloc[start : start + 100].tolist())[0]
        parts.append(np.unique(found, axis=0, return_counts=True))
    grams, at = np.unique(np.concatenate([p[0] for p in parts]), axis=0, return_inverse=True)
    counts = np.bincount(at.ravel(), np.concatenate([p[1] for p in parts]))
    return pd.DataFrame([(group["lang"].iloc[0], grams.astype(np.uint32).tobytes(), counts.astype(np.int64).tobytes())], columns=["lang", "grams", "counts"])


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", texts_per_language: int = 1500) -> LanguageModel | None:
    """Learn from about ``texts_per_language`` different texts of each language,
    picked by a hash of the text; a tenth of them set the rejection limits, but
    every language keeps a text to learn from.

    Rows with NULL text or language are left out; None when no text is left."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where("text is not null and lang is not null and text rlike '\\\\p{L}'")
    # Copies count once, as they are drawn once.
    different = rows.select("lang", F.xxhash64("text").alias("key")).distinct()
    draw = lambda key: F.pmod(key, F.lit(1_000_000))
    sizes = different.groupBy("lang").agg(F.count("*").alias("n"), F.min(draw(F.col("key"))).alias("lowest")).orderBy("lang").collect()
    if not sizes:
        return None
    rates = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], min(1.0, texts_per_language / r["n"]))])
    lowest = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], r["lowest"])])
    drawn = draw(F.xxhash64("text"))
    first = drawn == lowest[F.col("lang")]
    picked = rows.where(first | (drawn / 1_000_000 < rates[F.col("lang")])).dropDuplicates(["text", "lang"])
    picked = picked.withColumn("check", ~first & (F.pmod(F.xxhash64("text", F.lit(1)), F.lit(10)) == 0))
    held = picked.where("check").toPandas()
    counted = picked.where("not check").groupBy("lang").applyInPandas(_count, "lang string, grams binary, counts binary").toPandas().sort_values("lang")
    languages = counted["lang"].tolist()
    own = [np.frombuffer(g, np.uint32).reshape(-1, ORDER) for g in counted["grams"]]
    grams, at = np.unique(np.concatenate(own), axis=0, return_inverse=True)
    counts = np.zeros((len(grams), len(languages)))
    counts[at.ravel(), np.repeat(np.arange(len(own)), [len(g) for g in own])] = np.concatenate([np.frombuffer(c, np.int64) for c in counted["counts"]])
    model = LanguageModel(languages, kneser_ney(grams, counts), np.zeros(len(languages)), np.full(len(languages), np.inf), 1.0)
    held = held[held["lang"].isin(languages)]
    if len(held):
        entropies, letters = model.entropies(held["text"].tolist())
        truth = held["lang"].map(languages.index).to_numpy()
        rows_, loss = np.arange(len(held)), {}
        for sharpness in (0.125, 0.25, 0.5, 1.0, 2.0, 4.0):
            model.sharpness = sharpness
            loss[sharpness] = -np.log(np.maximum(model.chances(entropies, letters)[rows_, truth], 1e-12)).mean()
        model.sharpness = min(loss, key=loss.get)
        for k in range(len(languages)):
            if (truth == k).sum() >= 5:
                mine, size = entropies[truth == k, k], letters[truth == k]
                model.usual[k] = np.median(mine)
                # Twice the excess that one text in two hundred reaches, and never under a nat.
                model.limit[k] = max(1.0, 2 * np.quantile((mine - model.usual[k]) / (1 + np.sqrt(SHORT / size)), 0.995))
    return model


def predict_languages(docs: DataFrame, model: LanguageModel | None, text_col: str = "text", prefix: str = "language") -> DataFrame:
    """Add ``<prefix>`` (``und`` for NULL text, text without a letter, or no model),
    ``<prefix>_score`` (0 to 1), ``<prefix>_entropy`` (nats per character) and
    ``<prefix>_rejected`` to every row.  All other columns stay as they are.
    ``und`` texts have score 0 and are rejected, unless there is no model."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = [f"{prefix}{end}" for end in ("", "_score", "_entropy", "_rejected")]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for whole in batches:
            for batch in slices(whole, text_col):
                n = batch.num_rows
                names, score, best, rejected = np.full(n, "und", object), np.zeros(n), np.full(n, np.nan), np.full(n, model is not None)
                if model is not None:
                    entropies, sizes = model.entropies([t or "" for t in batch.column(text_col).to_pylist()])
                    rows = np.flatnonzero(sizes)
                    pick = entropies[rows].argmin(axis=1)
                    names[rows] = np.array(model.languages, object)[pick]
                    best[rows] = entropies[rows, pick]
                    score[rows] = model.chances(entropies[rows], sizes[rows])[np.arange(len(rows)), pick]
                    excess = (best[rows] - model.usual[pick]) / (1 + np.sqrt(SHORT / sizes[rows]))
                    rejected[rows] = excess > model.limit[pick]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(score), pa.array(best, from_pandas=True), pa.array(rejected)], names=[*batch.schema.names, *added])

    return docs.mapInArrow(predict, with_columns(docs, dict(zip(added, ("string", "double", "double", "boolean")))))
