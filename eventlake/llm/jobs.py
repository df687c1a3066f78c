"""One function per corpus job: ``job(spark, source_dir)`` reads the tables of a
folder and applies an operator to all of it.

Tokenizer files are looked up in the folder that ``TOKENIZER_DIR`` names unless
a path is given; it must be the same on every executor.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.lake import read_table
from . import byte_pairs, exact_dedup, filter_audit, language_id, line_dedup, lm_scoring, merkle, ngram_join, packing, subword_lattice, toxicity, winnowing
from .tables import fold


def _tokenizer(path: str | None, name: str) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class of near duplicates of every document (five-word shingles, similarity 0.8)."""
    found = ngram_join.similar_texts(read_table(spark, source_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "class_id", "n_links", "n_copies")


def shared_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """What stays of every document without lines found in ten or more documents."""
    kept = line_dedup.drop_shared_lines(read_table(spark, source_dir, "documents"), min_documents=10)
    return kept.select(F.col("id").alias("doc_id"), "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from two of three folds."""
    docs = read_table(spark, source_dir, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = language_id.fit_languages(docs.where(~held_out))
    found = language_id.predict_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", F.col("language").alias("lang_pred"), F.col("language_score").alias("score"), F.col("language_rejected").alias("rejected"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document with its offending spans, learned from two of three folds."""
    docs, labels = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = toxicity.fit_toxicity(toxicity.label_texts(docs.where(~held_out), labels), key_col="text_key")
    found = toxicity.score_toxicity(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.7).cast("int").alias("predicted"), F.col("toxicity_spans").alias("spans"))


def document_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document under a model of four of five folds."""
    scored = lm_scoring.score_texts(read_table(spark, source_dir, "documents"), train=fold(F.col("doc_id"), 5) != 1)
    return scored.select(F.col("id").alias("doc_id"), (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_pieces(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    path = _tokenizer(model_path, "piece_bpe_32k.model")
    encoded = subword_lattice.encode_texts(read_table(spark, source_dir, "documents"), path)
    return encoded.select(F.col("id").alias("doc_id"), F.size("ids").alias("n_pieces"), "ids", "lossless")


def packed_sequences(spark: SparkSession, source_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Place of every document's tokens in training sequences of 2048."""
    pieces = packing.token_pieces(read_table(spark, source_dir, "documents"), _tokenizer(tokenizer_path, "byte_bpe_50k.json"), with_ids=False)
    return packing.pack(pieces.drop("ids")).withColumnRenamed("id", "doc_id")


def duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of equal documents, and which one stays."""
    found = exact_dedup.dedup(read_table(spark, source_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    found = winnowing.compare_with_edits(read_table(spark, source_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_chars", "edited_sha256", winnowing.as_text(F.col("packed")).alias("fingerprint"),
                        winnowing.as_text(F.col("edited_packed")).alias("edited_fingerprint"), "near_edited", "near_next")


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order of applying them."""
    return filter_audit.audit_filters(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))


def encoded_documents(spark: SparkSession, source_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Digests of the token ids of every document, and of the text that they decode to."""
    path = _tokenizer(tokenizer_path, "byte_bpe_50k.json")
    found = byte_pairs.decode_ids(byte_pairs.encode_texts(read_table(spark, source_dir, "documents"), path), path)
    written = F.array_join(F.col("ids").cast("array<string>"), ",")
    return found.select(F.col("id").alias("doc_id"), F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(written.cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merkle proof of every document, and whether it still holds.

    To show that a change is noticed, the rows whose id has a CRC-32 that 7 divides are
    checked with ``n_chars`` one higher than stored."""
    docs = read_table(spark, source_dir, "documents")
    before, after = ("doc_id", "source", "lang"), ("text",)
    digest = merkle.row_digest(*map(F.col, (*before, "n_chars", *after)))
    changed = merkle.row_digest(*map(F.col, before), F.col("n_chars").cast("bigint") + 1, *map(F.col, after))
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    rows = docs.select("doc_id", "lang", digest.alias("digest"), F.when(altered, changed).alias("altered"))
    found = merkle.prove(merkle.build_manifest(rows, tree_col="lang", id_col="doc_id"), claim=F.coalesce("altered", "digest"))
    return found.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"), "folded_root", "verified")
