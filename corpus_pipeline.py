"""Preparation of a text corpus for training, as stages that follow one another.

``documents`` loses its toxic texts, texts in no known language, exact copies and
near copies; what stays is packed into training sequences.  Each stage takes
``(spark, docs, source_dir)`` and returns a DataFrame; :func:`run` stores every
stage as Parquet below ``spark.checkpoint.dir`` and hands the stored table on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventlake.llm import exact_dedup, language_id, ngram_join, packing, toxicity
from eventlake.llm.tables import materialize
from eventlake.sources.lake import read_table

#: Score from which a document is toxic.
TOXIC = 0.7


def remove_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that score as toxic; learns from the labelled ones among them."""
    labelled = toxicity.label_texts(docs, read_table(spark, source_dir, "labels"))
    model = toxicity.fit_toxicity(labelled, key_col="text_key")
    return toxicity.score_toxicity(docs, model, prefix="__toxicity").where(f"__toxicity < {TOXIC}").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that fit none of the languages which the labelled ones are in."""
    model = language_id.fit_languages(docs)
    return language_id.predict_languages(docs, model, prefix="__language").where("not __language_rejected").select(*docs.columns)


def remove_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return ngram_join.drop_similar(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Place the tokens of every document in sequences of 2048."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(packing.token_pieces(docs, path, with_ids=False).drop("ids")).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", remove_toxic),
    ("language", keep_known_languages),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, source_dir), f"stage-{name}")
    return docs
