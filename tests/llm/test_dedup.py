"""Exact, line and near-duplicate removal against brute force, with odd rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from eventlake.llm import exact_dedup, line_dedup, ngram_join
from eventlake.operators.graph import components

# Invented texts; the extra columns clash with names that the operators use.
SCHEMA = "doc_id bigint, text string, id string, `digest` int, text_key string"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon".split()
LONG = " ".join(f"w{i}" for i in range(60_000))


def _rows() -> list[tuple]:
    base = " ".join(WORDS * 3)
    texts = [base, base.upper(), base.replace(" ", "  \n"), base + " tail", base + " other tail", None, "", " ", "\n", "one", "one ", "One", LONG, LONG + " x", "é ü", "é ü", "a b c d", "a b c d e f"]
    rows = [(i, t, "x", None, None) for i, t in enumerate(texts)]
    return [*rows, rows[0], rows[5], (3, "same id, other text", None, 1, "k"), (None, base, "n", 2, None), (None, "only here", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA)


def _plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_groups(docs):
    groups = defaultdict(list)
    for row in _rows():
        groups[_plain(row[1])].append(row[0])
    got = exact_dedup.dedup(docs).collect()
    expected = Counter()
    for ids in groups.values():
        first = min((i for i in ids if i is not None), default=None)
        expected.update((i, first, len(ids)) for i in ids)
    assert Counter((r.id, r.keep_id, r.group_size) for r in got) == expected
    assert sum(r.kept for r in got) == len(groups)


def test_exact_removal_keeps_one_row_of_each_text_and_all_columns(docs):
    left = exact_dedup.drop_duplicates(docs)
    assert left.schema == docs.schema
    texts = [_plain(r.text) for r in left.collect()]
    assert sorted(texts) == sorted({_plain(r[1]) for r in _rows()})


def test_fuse_filter_misses_no_key():
    random = np.random.default_rng(1)
    for size in (1, 2, 50, 20_000):
        keys = np.unique(random.integers(0, 2**63, size, np.uint64))
        shape, slots = exact_dedup.fuse_filter(keys)
        assert exact_dedup.may_contain(shape, slots, keys).all()
        others = random.integers(2**63, 2**64, 50_000, np.uint64)
        assert exact_dedup.may_contain(shape, slots, others).mean() < 0.01


def test_minimal_hash_gives_every_key_its_own_slot():
    for size in (1, 3, 1000, 30_000):
        keys = np.unique(np.random.default_rng(size).integers(0, 2**64, size, np.uint64))
        assert sorted(line_dedup.slots_of(*line_dedup.minimal_hash(keys), keys)) == list(range(len(keys)))


def test_shared_lines(spark):
    texts = ["\t Shared LINE \nown %d\n\nshared line" % i for i in range(6)] + [None, "", "É\né", "shared line", "own 1"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.id: (r.n_lines, r.n_dropped, r.kept_text) for r in line_dedup.drop_shared_lines(docs, min_documents=7).collect()}
    assert got == {**{i: (4, 2, f"own {i}\n") for i in range(6)}, 6: (1, 0, ""), 7: (1, 0, ""), 8: (2, 0, "É\né"), 9: (1, 1, ""), 10: (1, 0, "own 1")}


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return frozenset(zip(*[words[i:] for i in range(5)])) if len(words) >= 5 else frozenset([tuple(words)] if words else [])


def test_links_equal_brute_force(docs):
    rows = _rows()
    sets = {s for r in rows if (s := _shingles(r[1]))}
    linked = {s: {o for o in sets if o != s and len(s & o) >= 0.8 * len(s | o)} for s in sets}
    got = defaultdict(list)
    for r in ngram_join.similar_texts(docs).collect():
        got[r.id].append((r.n_links, r.n_copies))
    copies = Counter(_shingles(r[1]) for r in rows)
    expected = defaultdict(list)
    for r in rows:
        s = _shingles(r[1])
        expected[r[0]].append((len(linked[s]), copies[s]) if s else (0, 1))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in expected.items()}
    left = ngram_join.drop_similar(docs)
    assert left.schema == docs.schema
    kept = [_shingles(r.text) for r in left.collect()]
    assert not any(b in linked.get(a, ()) for a in kept for b in kept)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    assert {r.node: r.root for r in components(edges).collect()} == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert exact_dedup.drop_duplicates(none).count() == 0
    assert line_dedup.drop_shared_lines(none).count() == 0
    assert ngram_join.drop_similar(none).count() == 0
