"""Classifiers and the language model: held-out accuracy, direct counts, odd rows."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from eventlake.llm import language_id, lm_scoring, toxicity
from eventlake.llm.tables import fold
from eventlake.sources.lake import read_table

from ..conftest import data_root

# Invented texts; the columns clash with names that the operators add.
ODD = [(1, None), (2, ""), (3, "123 !? \n"), (4, "word " * 100_000), (5, "a"), (5, "a"), (None, "日本 text")]


def _odd(spark):
    return spark.createDataFrame(ODD, "doc_id bigint, text string").withColumn("score", F.lit("x")).withColumn("lang", F.lit(None).cast("string"))


def _docs(spark):
    return read_table(spark, str(data_root() / "sf0.01"), "documents")


def test_languages_of_held_out_documents(spark):
    docs = _docs(spark)
    model = language_id.fit_languages(docs.where(fold(F.col("doc_id"), 3) != 1))
    found = language_id.predict_languages(docs.where(fold(F.col("doc_id"), 3) == 1), model).toPandas()
    assert (found.language == found.lang).mean() > 0.97
    assert found.language_rejected.mean() < 0.01
    odd = language_id.predict_languages(_odd(spark), model).collect()
    assert len(odd) == len(ODD) and all((r.language == "und") == (r.doc_id in (1, 2, 3)) for r in odd)
    assert all(0 <= r.language_score <= 1 for r in odd)


def test_every_language_is_learned(spark):
    # Invented texts: forty languages of one text each, and one language where a text has 20,000 copies.
    few = spark.range(40).select(F.concat(F.lit("word "), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")).alias("text"), F.col("id").cast("string").alias("lang"))
    assert len(language_id.fit_languages(few).languages) == 40
    number = F.greatest(F.col("id") - 20_000, F.lit(0))
    letters = F.translate(number.cast("string"), "0123456789", "abcdefghij")
    many = spark.range(20_200).select(F.concat(F.lit("common "), letters).alias("text"), F.lit("x").alias("lang"))
    model = language_id.fit_languages(many, texts_per_language=1000)
    assert np.isfinite(model.limit).all()  # set only from five or more texts


def test_language_model_probabilities_sum_to_one():
    grams = np.unique(np.random.default_rng(3).integers(97, 101, (200, language_id.ORDER), np.uint32), axis=0)
    levels = language_id.kneser_ney(grams, np.arange(2 * len(grams)).reshape(-1, 2) % 5)
    every = np.repeat(grams[:1], 4, axis=0)
    every[:, -1] = range(97, 101)
    seen = np.exp(language_id.log_probabilities(levels, every)).sum(axis=0)
    assert ((seen > 0.8) & (seen <= 1.0001)).all()


def test_no_labels_give_no_model(spark):
    odd = _odd(spark)
    assert language_id.fit_languages(odd) is None
    assert {r.language for r in language_id.predict_languages(odd, None).collect()} == {"und"}
    assert toxicity.fit_toxicity(odd.withColumn("toxic", F.lit(0))) is None
    assert {r.toxicity for r in toxicity.score_toxicity(odd, None).collect()} == {0.0}


def test_toxicity_of_held_out_documents(spark):
    root = str(data_root() / "sf0.1")
    docs = read_table(spark, root, "documents").join(read_table(spark, root, "labels"), "doc_id")
    model = toxicity.fit_toxicity(docs.where(fold(F.col("doc_id"), 3) != 1))
    found = toxicity.score_toxicity(docs.where(fold(F.col("doc_id"), 3) == 1), model).toPandas()
    flagged = found.toxicity >= 0.7
    assert found.toxic[flagged].mean() > 0.9 and flagged[found.toxic == 1].mean() > 0.8
    odd = toxicity.score_toxicity(_odd(spark), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.toxicity < 0.7 and not r.toxicity_spans for r in odd)


def test_copies_do_not_crowd_out_other_toxic_texts(spark):
    # Invented texts: "grobnak" stands for an offensive word.  One toxic text has 60,000 copies.
    number = F.when(F.col("id") < 60_000, 0).otherwise(F.col("id"))
    toxic = (F.col("id") < 60_040).cast("int")
    text = F.concat(F.lit("plain words number "), number.cast("string"), F.when(toxic == 1, " you grobnak").otherwise(" you there"))
    model = toxicity.fit_toxicity(spark.range(60_400).select(text.alias("text"), toxic.alias("toxic")))
    new = spark.createDataFrame([("other words and a grobnak",), ("other words and a friend",)], "text string")
    bad, good = (r.toxicity for r in toxicity.score_toxicity(new, model).collect())
    assert bad >= 0.7 > 0.3 > good


def test_marginals_equal_enumeration():
    odds, moves = np.array([0.5, 3.0, 0.2]), np.array([[2.0, 0.5], [0.7, 1.5]])
    weights = {}
    for code in range(8):
        labels = [code >> k & 1 for k in range(3)]
        weights[tuple(labels)] = math.prod(o**v for o, v in zip(odds, labels)) * math.prod(moves[a, b] for a, b in zip(labels, labels[1:]))
    # The first label has no move before it.
    expected = [sum(w for v, w in weights.items() if v[k]) / sum(weights.values()) for k in range(3)]
    got, counts = toxicity.marginals(odds, np.array([0]), np.array([3]), moves)
    assert np.allclose(got, expected) and np.isclose(counts.sum(), 2)


def test_scores_follow_direct_counts(spark):
    texts = [(1, "A b a\tb"), (2, "a c"), (3, None), (4, "a b unseen"), (4, "a b unseen"), (None, "b " * 50_000)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string").withColumn("chunk", F.lit(1))
    got = lm_scoring.score_texts(docs, F.col("doc_id") <= 3).collect()
    words = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None]
    counts = Counter(w for i, t in texts if i in (1, 2, 3) for w in words(t))
    n, v = sum(counts.values()), len(counts)
    expected = sorted((len(words(t)), sum(w in counts for w in words(t)), round(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words(t)), 6)) for _, t in texts)
    assert sorted((r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got) == expected
    assert {r.train_tokens for r in got} == {n} and all(math.isfinite(r.score) and r.score < 0 for r in got)
    assert lm_scoring.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_scores_do_not_depend_on_chunks(spark, monkeypatch):
    docs = _docs(spark).where("doc_id % 10 = 0").select("doc_id", "text")
    score = lambda: {r.id: r.score for r in lm_scoring.score_texts(docs, F.col("doc_id") % 3 != 0).collect()}
    whole = score()
    monkeypatch.setattr(lm_scoring, "CHUNK_CHARS", sum(len(r.text or "") for r in docs.collect()) // 12)
    parts = score()
    assert whole.keys() == parts.keys() and all(math.isclose(whole[k], parts[k], rel_tol=1e-9) for k in whole)


def test_packed_keys_come_back():
    keys = np.unique(np.random.default_rng(2).integers(0, 2**64, 5000, np.uint64))
    assert (lm_scoring.unpack_sorted(lm_scoring.pack_sorted(keys)) == keys).all()
