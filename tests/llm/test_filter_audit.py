"""Filter figures against a plain run of every order over made-up documents."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from eventlake.llm import filter_audit

SCHEMA = "doc_id bigint, source string, text string, mask string, id string"


def _rows() -> list[tuple]:
    """Invented documents that fail every mixture of filters, with copies and odd rows."""
    chance = random.Random(3)
    rows = []
    for i in range(120):
        words = [f"w{k}" for k in range(chance.choice([10, 49, 50, 80]))]
        if chance.random() < 0.4:
            words = ["same"] * len(words)
        if chance.random() < 0.4:
            words = [w.upper() + "ABC" for w in words]
        if chance.random() < 0.3:
            words.append("100%")
        rows.append((i, chance.choice(["web", "book", None, ""]), " ".join(words), "m", None))
    return [*rows, rows[5], (7, "web", "same id, other text", None, None), (None, "web", rows[0][2], None, None), (200, "é", None, None, None), (201, "é", "", None, None), (199, "é", "  ", None, None)]


def _fails(text: str, first: int | None, i: int | None) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    checks = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
              "D": bool(re.search(r"[#$%&*|]", text)), "E": i is not None and first is not None and first < i}
    return {name for name, failed in checks.items() if failed}


@pytest.mark.parametrize("counters", [filter_audit.COUNTERS, 20_000])
def test_figures_equal_a_plain_run_of_every_order(spark, counters, monkeypatch):
    monkeypatch.setattr(filter_audit, "COUNTERS", counters)
    rows = _rows()
    labels = [(i, i % 3 % 2, int(i % 5 == 0)) for i in range(100)] + [(4, None, 1)]
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    firsts: dict[str, int] = {}
    for i, _, text, *_ in rows:
        if i is not None:
            firsts[text or ""] = min(i, firsts.get(text or "", i))
    docs = [(i, source or "", _fails(text or "", firsts.get(text or ""), i)) for i, source, text, *_ in rows]

    expected = {}
    for order in map("".join, permutations("ABCDE")):
        left = docs
        for step, one in enumerate(order, 1):
            gone = [d for d in left if one in d[2]]
            left = [d for d in left if one not in d[2]]
            for part in {d[1] for d in docs}:
                own = [d for d in gone if d[1] == part]
                failing = [d for d in docs if d[1] == part and one in d[2]]
                expected[part, order, step] = (sum(d[1] == part for d in left), len(own), len(failing) - len(own), sum(len(d[2]) == 1 for d in failing),
                                               sum(d[0] in good for d in own), sum(d[0] in toxic for d in own))
    shares = Counter()
    for (part, order, step), figures in expected.items():
        shares[part, order[step - 1]] += figures[1]
    got = filter_audit.audit_filters(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == {k: (*v, shares[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}
    assert len(got) == len(expected)


def test_sketch_never_clears_a_repeated_text(spark):
    keys = [(k % 700 - 350,) for k in range(1000)]
    frame = spark.createDataFrame(keys, "text_key bigint")
    counts = Counter(k for k, in keys)
    found = frame.select("text_key", filter_audit.may_repeat(frame, len(keys)).alias("unclear")).collect()
    assert all(r.unclear for r in found if counts[r.text_key] > 1)
    assert sum(r.unclear for r in found if counts[r.text_key] == 1) < 20


def test_counters_stay_inside_the_sketch():
    at = filter_audit.counters_of(np.arange(-5000, 5000), 3)
    assert at.shape == (filter_audit.PROBES, 10_000) and at.min() >= 0 and at.max() < 3 * filter_audit.BLOCK


def test_empty_tables(spark):
    docs, labels = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert filter_audit.audit_filters(docs, labels).count() == 0
