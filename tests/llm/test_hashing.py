"""Hashes of words tell regular patterns of letters apart."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from eventlake.llm import ngram_join, packing
from eventlake.llm.hashing import part_hashes, words


def _complements(size: int) -> tuple[str, str]:
    """Thue-Morse words of ``size`` letters, which cancel out in polynomial hashes."""
    word, other = "a", "b"
    while len(word) < size:
        word, other = word + other, other + word
    return word, other


def test_hash_of_a_part_depends_on_its_bytes_alone():
    word, other = _complements(1024)
    data = np.frombuffer((word + other + "x" + word).encode(), np.uint8)
    first, second, third, empty = part_hashes(data, np.array([0, 1024, 2049, 5]), np.array([1024, 2048, 3073, 5]))
    assert first == third != second and empty not in (first, second)
    parts = [f"{'a' * i}b{'a' * (40 - i)}" for i in range(40)] + ["a" * i for i in range(1, 41)]
    assert len(set(words(pa.array(parts)).hashes.tolist())) == len(parts)
    assert words(pa.array(["ABC abc"])).hashes.tolist()[0] == words(pa.array(["x abc"])).hashes.tolist()[1]


def test_long_regular_words_keep_their_token_ids_and_are_no_copies(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    word, other = _complements(1024)
    docs = spark.createDataFrame([(1, word), (2, other)], "doc_id bigint, text string")
    got = {r.id: r.ids for r in packing.token_pieces(docs, path).collect()}
    tokenizer = Tokenizer.from_file(path)
    assert got == {i: [*tokenizer.encode(t).ids, 0] for i, t in ((1, word), (2, other))}
    texts = [" ".join(f"{w}{k}" for k in range(9)) for w in (word, other)]
    found = ngram_join.similar_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {(r.id, r.class_id, r.n_links) for r in found} == {(0, 0, 0), (1, 1, 0)}
