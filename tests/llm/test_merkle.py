"""Roots and proofs of the manifest against a plain tree, for many sizes."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlake.llm import merkle


def _hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[int, str]]]]:
    """Root, and for each leaf its siblings with their side (-1: left), or None."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, k in enumerate(at):
            paths[leaf].append((-1 if k % 2 else 1, nodes[k ^ 1]) if k ^ 1 < len(nodes) else None)
        nodes = [_hash(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)]
        at = [k // 2 for k in at]
    return nodes[0], paths


def test_logs_hold_every_node_where_its_position_says():
    for leaves in (1, 2, 3, 5, 7, 8, 13, 100):
        for levels in {max(0, (leaves - 1).bit_length()), 7}:
            nodes = [_hash(str(k)) for k in range(leaves)]
            log = merkle.append_log(nodes, levels)
            found = 0
            for level in range(levels + 1):
                at = merkle.position(np.arange(len(nodes)), level, leaves)
                assert [log[p] for p in at] == nodes
                found += len(nodes)
                nodes = [_hash(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)]
            assert found == len(log)


@pytest.mark.parametrize("levels", [2, 10])
def test_proofs_equal_those_of_a_plain_tree(spark, levels):
    # Invented rows: trees of many sizes, an empty and a missing language, repeated and missing ids.
    sizes = {"en": 37, "é": 1, None: 6, "": 2, "de": 16, "z": 5}
    rows = [(i, lang, f"text {lang} {i}") for lang, n in sizes.items() for i in range(n)]
    rows += [(3, "en", "text en 3"), (3, "en", "other"), (None, "en", None)]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string")
    digests = docs.select("*", merkle.row_digest(F.col("doc_id"), F.col("text")).alias("digest"), F.lit(1).alias("run"))

    def leaf(i, text):
        return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, text)))

    trees = defaultdict(list)
    for i, lang, text in rows:
        trees[lang].append((i is not None, i or 0, leaf(i, text)))
    order = sorted(trees, key=lambda v: (v is not None, (v or "").encode()))
    built = {lang: _tree([x[2] for x in sorted(trees[lang])]) for lang in order}
    root, tops = _tree([built[lang][0] for lang in order])
    expected = []
    for lang, top in zip(order, tops):
        for (there, i, digest), path in zip(sorted(trees[lang]), built[lang][1]):
            proof = _hash(*(step[1] for step in path + top if step))
            expected.append((i if there else None, digest, built[lang][0], root, proof, root, True))

    manifest = merkle.build_manifest(digests, "lang", "doc_id", levels=levels)
    got = [tuple(r) for r in merkle.prove(manifest).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)

    claim = F.when(F.col("id") == 3, F.sha2(F.lit("forged").cast("binary"), 256)).otherwise(F.col("digest"))
    for row in merkle.prove(manifest, claim).collect():
        assert row.verified == (row.id != 3) == (row.folded_root == root)


def test_empty_and_single_row_tables(spark):
    one = spark.createDataFrame([("a", 1, "0" * 64)], "tree string, id bigint, digest string")
    assert merkle.prove(merkle.build_manifest(one.limit(0))).count() == 0
    row = merkle.prove(merkle.build_manifest(one)).first()
    assert row.root == row.subroot == row.leaf == "0" * 64 and row.proof == _hash() and row.verified
