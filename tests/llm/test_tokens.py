"""Tokenising, packing, fingerprints and URL lists, with odd rows."""

from __future__ import annotations

import os
import random
import zlib
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventlake.llm import packing, subword_lattice, url_filter, winnowing

# Invented texts.
TEXTS = ["Hello   world", None, "", " ", "\n \n  x", "日本 é 😀\x00", "a" * 3000, "word, " * 9000, "<|endoftext|> </s>", "tab\there  ", "Hello   world", "x\x1c!\x1c b  c"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [*enumerate(TEXTS), (0, TEXTS[0]), (None, "no id")]
    return spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("rank", F.lit("clash"))


def _file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_pieces_equal_the_tokenizer_and_fill_sequences(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces = packing.token_pieces(docs, _file("byte_bpe_50k.json")).collect()
    for i, text in enumerate(TEXTS[1:], 1):
        own = sorted((p for p in pieces if p.id == i), key=lambda p: p.piece)
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [v for p in own for v in p.ids] == ids
        assert [p.length for p in own[1:]] == [2048] * (len(own) - 1) and own[0].start == 0
        assert all(p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes()) for p in own)
    packed = packing.pack(packing.token_pieces(docs, _file("byte_bpe_50k.json"), with_ids=False).drop("ids")).toPandas()
    assert len(packed) == len(pieces)
    for _, rows in packed.sort_values("offset").groupby("sequence_id"):
        assert (rows.offset == rows.length.cumsum() - rows.length).all() and rows.length.sum() <= 2048
    assert packing.pack(packing.token_pieces(docs.limit(0), _file("byte_bpe_50k.json")).drop("ids")).count() == 0


def test_histograms_pack_near_the_bound():
    random = np.random.default_rng(5)
    for scale in (200, 20_000):
        lengths = np.minimum(random.lognormal(6, 1, scale).astype(int) + 1, 2048)
        counts = np.bincount(lengths, minlength=2049)
        plan = packing.pack_histogram(counts, 2048)
        used = np.zeros(2049, int)
        for row, repeats in plan:
            np.add.at(used, row, repeats)
            assert sum(row) <= 2048
        assert (used == counts).all()
        assert sum(n for _, n in plan) <= 1.02 * np.ceil(lengths.sum() / 2048) + 1


def test_sentencepiece_ids_equal_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=_file("piece_bpe_32k.model"))
    for frequent in (1000, 2):
        found = subword_lattice.encode_texts(docs, _file("piece_bpe_32k.model"), frequent_words=frequent)
        got = {r.id: r for r in found.collect()}
        assert all(got[i].ids == model.encode(text or "") and got[i].lossless for i, text in enumerate(TEXTS))
    decoded = subword_lattice.decode_ids(found, _file("piece_bpe_32k.model"))
    assert {r.id: r.decoded for r in decoded.collect()} == {**{i: t or "" for i, t in enumerate(TEXTS)}, None: "no id"}


def test_winnowing_selects_the_rightmost_minimum(spark):
    texts = [" ".join(f"w{i * i % 7}" for i in range(60)), "same " * 40, "a b", "", " \n", "a b c d e f g h"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    pick = lambda window: [[(f.hash, f.position) for f in r[0]] for r in rows.select(winnowing.fingerprints(winnowing.packed_fingerprints(F.col("text"), 3, window))).collect()]
    for every, selected in zip(pick(1), pick(4)):
        hashes = [h for h, _ in sorted(every, key=lambda f: f[1])]
        windows = [range(i, min(i + 4, len(hashes))) for i in range(max(len(hashes) - 3, min(len(hashes), 1)))]
        expected = {min((hashes[i], -i) for i in window) for window in windows}
        assert {(value, -position) for value, position in selected} == expected


def test_edits_borrow_from_the_next_document(docs):
    got = {r.id: r for r in winnowing.with_next_tail(docs).collect()}
    for i, text in enumerate(TEXTS):
        text, after = text or "", TEXTS[(i + 1) % len(TEXTS)] or ""
        assert got[i].edited == text[: len(text) - len(text) // 4] + after[: len(text) // 4]
    compared = winnowing.compare_with_edits(docs).collect()
    assert len(compared) == len(TEXTS) + 2 and all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in compared)
    assert winnowing.compare_with_edits(docs.limit(0)).count() == 0


def test_captures_meet_the_entries_of_their_time(spark):
    day = lambda n: datetime(2024, 1, n)
    changes = [("Bad.example", day(2), "add", "spam"), ("bad.example", day(5), "remove", None), ("bad.example", day(8), "add", "adult"), ("ok.example/ads/", day(1), "add", "ads"), (None, day(1), "add", "x"), ("x.example", None, "add", "x"), ("tie.example", day(3), "add", "a"), ("tie.example", day(3), "remove", "a")]
    captures = [("http://www.bad.example/a", day(1), None), ("http://www.bad.example/a", day(2), "spam"), ("https://BAD.example:80", day(4), "spam"), ("http://bad.example", day(5), None), ("//u@bad.example?q", day(9), "adult"), ("http://ok.example/ads/1", day(3), "ads"), ("http://ok.example/adsense", day(3), None), ("http://notbad.example/", day(3), None), ("http://tie.example/", day(4), None), (None, day(3), None), ("no url", day(3), None), ("http://bad.example", None, None), ("http://www.bad.example/a", day(2), "spam")]
    pages = spark.createDataFrame([(i, u, t) for i, (u, t, _) in enumerate(captures)], "page_id bigint, url string, fetched_at timestamp_ntz").withColumn("entry", F.lit("clash"))
    listed = spark.createDataFrame(changes, "entry string, changed_at timestamp_ntz, action string, category string")
    got = {r.id: r for r in url_filter.filter_captures(pages, listed).collect()}
    assert [got[i].category for i in range(len(captures))] == [c for _, _, c in captures]
    assert all(got[i].blocked == (c is not None) for i, (_, _, c) in enumerate(captures))
    assert not any(r.blocked for r in url_filter.filter_captures(pages, listed.limit(0)).collect())


def test_chunked_tokenisation_equals_the_tokenizer():
    """Texts made up of odd spaces, letters of several scripts and a special token."""
    from tokenizers import Tokenizer

    path = _file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    signs = ["a", "b", "'s", "é", "中", "ж", "。", "　", " ", "\xa0", "\x85", "\x1c", "”", " ", " ", "\n", "\t", "12", ".", "<|endoftext|>", "😀"]
    pick = random.Random(5)
    texts = ["", " ", *("".join(pick.choices(signs, k=pick.randrange(20))) for _ in range(5000))]
    found = packing._Encoder(path).encode(pa.array(texts))
    assert [ids.tolist() for ids in found] == [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_likeness_equals_a_comparison_of_the_fingerprints(spark):
    chance = random.Random(11)
    vocabulary = [f"word{k}" for k in range(40)]
    texts = {i * 3: " ".join(chance.choices(vocabulary, k=size)) for i, size in enumerate([0, 1, 4, 5, 30, 200, 201, 900, 3])}
    texts[100], texts[101] = texts[21], None
    ids = sorted(texts)
    edited = {}
    for i, after in zip(ids, ids[1:] + ids[:1]):
        text, lender = texts[i] or "", texts[after] or ""
        quarter = len(text) // 4
        edited[i] = text[: len(text) - quarter] + lender[:quarter]

    def prints(values):
        frame = spark.createDataFrame(list(values.items()), "id bigint, text string")
        rows = frame.select("id", winnowing.fingerprints(winnowing.packed_fingerprints(F.coalesce("text", F.lit("")))).alias("found")).collect()
        return {r.id: {f.hash for f in r.found} for r in rows}

    def alike(a, b):
        return len(a & b) / len(a | b) if a | b else 1.0

    own, changed = prints(texts), prints(edited)
    got = {r.id: (r.near_edited, r.near_next) for r in winnowing.compare_with_edits(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()}
    assert got == {i: (alike(own[i], changed[i]), alike(own[i], own[after])) for i, after in zip(ids, ids[1:] + ids[:1])}
