"""Byte-pair ids equal those of the tokenizer file's own library, and decode back."""

from __future__ import annotations

import json
import os
import random

import pytest
from pyspark.sql import functions as F

from eventlake.llm import byte_pairs

# Invented texts: odd white space, joined letters, unusual scripts, special tokens, long words.
TEXTS = ["Hello   world", None, "", " ", "\n \n  x", "日本 é 😀\x00", "a" * 3000, "word, " * 9000, "say <|endoftext|> </s><|endoftext|>", "tab\there  ",
         "Hello   world", "x\x1c!\x1c b  c\x85 d", "we'll don't I'M o'clock", "½ ² 3४५ Ⅷ", "ab" * 40, "\u200b\ufeff\xad", "é नमस्ते", "https://a.b/c?d=1&e=%20" * 9]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def test_texts_encode_as_the_library_does_and_decode_back(spark, path, library):
    rows = [*enumerate(TEXTS), (0, TEXTS[0]), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("ids", F.lit("clash"))
    got = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, path), path).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    for row in got:
        ids = library.encode(texts[row.id] or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False) == (texts[row.id] or "")
    assert byte_pairs.encode_texts(docs.limit(0), path).count() == 0


def test_every_character_splits_words_as_in_the_library(path, library):
    codec = byte_pairs.Codec(path)
    step = 97
    chars = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for start in range(step):
        text = "".join(f"a{c} {c}1{c}{c}!" for c in chars[start::step][:3000])
        ids, _ = codec.encode([text])
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


def test_long_and_short_words_merge_alike(path):
    codec, chance = byte_pairs.Codec(path), random.Random(7)
    for size in (1, 2, 3, 7, 20, byte_pairs.SHORT):
        words = ["".join(chance.choice("aeinorst") for _ in range(size)) for _ in range(200)]
        parts = codec.byte_ids[[list(w.encode()) for w in words]]
        ids, sizes = codec.merge_short(parts.copy())
        assert [row[:n].tolist() for row, n in zip(ids, sizes)] == [codec.merge_long(row) for row in parts.tolist()]


def test_memory_of_words_is_bounded(path, library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "CACHE_WORDS", 20)
    codec = byte_pairs.Codec(path)
    for k in range(30):
        text = f"number {k} of the <|endoftext|> {k * k} words"
        assert codec.encode([text])[0].tolist() == library.encode(text).ids
        assert len(codec.slots) <= 20


def test_ids_that_are_no_text_and_other_tokenizers(spark, path, tmp_path):
    codec = byte_pairs.Codec(path)
    half = int(codec.byte_ids[0xC3])
    rows = spark.createDataFrame([([half, half],), ([],), (None,)], "ids array<int>")
    assert {r.decoded for r in byte_pairs.decode_ids(rows, path).collect()} == {"��", "", None}
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    spec["normalizer"] = {"type": "Lowercase"}
    other = tmp_path / "other.json"
    other.write_text(json.dumps(spec))
    with pytest.raises(ValueError):
        byte_pairs.Codec(str(other))
