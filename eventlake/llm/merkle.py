"""Merkle manifest of a dataset: one root over all rows, and proofs against it.

Rows are ordered within trees, and the roots of the trees form one more tree.  Two
neighbouring nodes, or one that is left over, become the hash of their digests, until
one node remains.  Each tree is cut into aligned runs of 1024 nodes.  A builder takes one
run and appends every node to its log once the node is complete, which is postorder,
so a log is written once and never changed.  The last nodes of the logs form the next
tier, up to the root.  Where a node stands in its log follows from the sizes of the
subtrees before it, so proofs find their siblings by position, without a search.
"""

from __future__ import annotations

from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import materialize

#: Levels that one builder closes; its run has two to the power of this nodes.
LEVELS = 10

_LOG = "tree string, run bigint, nodes bigint, log binary"
#: A step of a proof: which side the sibling is on, and its digest.  ``-``: no sibling.
_LEFT, _RIGHT, _ALONE = "L", "R", "-"


def join_digests(*digests: str) -> str:
    """SHA-256 of digests written as lower-case hex, one after the other."""
    return sha256("".join(digests).encode()).hexdigest()


def row_digest(*fields: Column) -> Column:
    """SHA-256 of the fields of a row, each written as its UTF-8 length, a colon and its
    value, or as ``-`` when it is NULL."""
    texts = [field.cast("string") for field in fields]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def levels_above(nodes: int, levels: int) -> int:
    """Levels that one run closes when its tier of the tree has so many nodes."""
    return min(levels, (nodes - 1).bit_length())


def append_log(digests: list[str], levels: int) -> list[str]:
    """All nodes over ``digests``, each written as soon as it is complete."""
    log: list[str] = []
    waiting: list[str | None] = [None] * levels

    def write(node: str, level: int) -> None:
        log.append(node)
        while level < levels and waiting[level] is not None:
            node, waiting[level] = join_digests(waiting[level], node), None
            level += 1
            log.append(node)
        if level < levels:
            waiting[level] = node

    for digest in digests:
        write(digest, 0)
    for level in range(levels):
        if waiting[level] is not None:
            node, waiting[level] = waiting[level], None
            write(join_digests(node), level + 1)
    return log


def position(index: np.ndarray, level: int, leaves: int) -> np.ndarray:
    """Place in the log of node ``index`` of a level, over a run of ``leaves``.

    Up to its own end there are ``index + 1`` subtrees of full size, the last one perhaps
    cut short by the end of the run; above them, ``index`` less its number of one bits
    nodes are complete."""
    cut = sum(-(-leaves >> k) for k in range(level + 1))
    return np.minimum((index + 1) * ((2 << level) - 1), cut) + index - np.bitwise_count(index) - 1


def sibling_steps(log: list[str], leaves: int, levels: int) -> list[list[str]]:
    """For each leaf of a log, its steps from the leaf to the top."""
    index = np.arange(leaves)
    columns = []
    for level in range(levels):
        node = index >> level
        other = node ^ 1
        at = position(other, level, leaves)
        there = other < -(-leaves >> level)
        columns.append([(_LEFT if o < n else _RIGHT) + log[p] if t else _ALONE for o, n, p, t in zip(other.tolist(), node.tolist(), at.tolist(), there.tolist())])
    return [list(steps) for steps in zip(*columns)] if columns else [[] for _ in range(leaves)]


def fold(digest: str, steps: list[str]) -> str:
    """The root that a leaf and its steps lead to."""
    for step in steps:
        side, other = step[0], step[1:]
        digest = join_digests(other, digest) if side == _LEFT else join_digests(digest, other)
    return digest


def _unpack(log: bytes) -> list[str]:
    text = log.hex()
    return [text[k : k + 64] for k in range(0, len(text), 64)]


def _build(rows: pd.DataFrame, levels: int) -> pd.DataFrame:
    rows = rows.sort_values("index")
    nodes = int(rows["nodes"].iloc[0])
    log = append_log(rows["digest"].tolist(), levels_above(nodes, levels))
    return pd.DataFrame({"tree": rows["tree"].iloc[:1], "run": rows["run"].iloc[:1], "nodes": nodes, "log": bytes.fromhex("".join(log))})


def _open(rows: pd.DataFrame, levels: int) -> tuple[list[list[str]], list[str]]:
    """Steps of each leaf of one stored log, and the steps above the log."""
    row = rows.iloc[0]
    nodes = int(row["nodes"])
    leaves = min(1 << levels, nodes - (int(row["run"]) << levels))
    return sibling_steps(_unpack(row["log"]), leaves, levels_above(nodes, levels)), row["path"].split()


def _spread(rows: pd.DataFrame, levels: int) -> pd.DataFrame:
    """The path of every leaf of one log."""
    own, above = _open(rows, levels)
    first = int(rows["run"].iloc[0]) << levels
    return pd.DataFrame({"tree": rows["tree"].iloc[0], "run": range(first, first + len(own)), "path": [" ".join(steps + above) for steps in own]})


class Manifest(NamedTuple):
    """A stored manifest.

    ``leaves`` has the rows with their place in their tree; ``logs`` has the node logs
    of the trees, tier by tier, and ``top`` those of the tree over the trees' roots.  Each
    log closes ``levels`` levels at most."""

    leaves: DataFrame
    logs: list[DataFrame]
    trees: DataFrame
    top: list[DataFrame]
    levels: int


def _numbered(rows: DataFrame, order: list[str], purpose: str) -> DataFrame:
    """Adds ``index``, the place of a row in its ``tree``, and ``nodes``, the tree's rows.

    Rows are sorted over all tasks; only the number of rows of each tree and task is
    summed up, so a tree may hold most rows."""
    rows = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = materialize(rows.withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}), purpose)
    parts = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    parts = parts.selectExpr("tree", "part", "sum(n) over (partition by tree order by part) - n - first as shift", "sum(n) over (partition by tree) as nodes")
    return rows.join(parts, ["tree", "part"]).withColumn("index", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _climb(nodes: DataFrame, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """Write the logs of all trees over ``nodes``: one table per tier, and the roots."""
    logs: list[DataFrame] = []
    while True:
        runs = nodes.select("tree", F.shiftright("index", levels).alias("run"), "index", "nodes", "digest")
        logs.append(materialize(runs.groupBy("tree", "run").applyInPandas(lambda rows: _build(rows, levels), _LOG), "node-log"))
        last = F.lower(F.hex(F.expr("substring(log, -32)"))).alias("digest")
        nodes = logs[-1].select("tree", F.col("run").alias("index"), (F.shiftright(F.col("nodes") - 1, levels) + 1).alias("nodes"), last)
        if not nodes.where("nodes > 1").take(1):
            return logs, nodes.select("tree", "digest")


def _paths(logs: list[DataFrame], paths: DataFrame, levels: int) -> DataFrame:
    """``(tree, run, path)`` for every node below the logs, given the paths of the roots."""
    for log in reversed(logs):
        paths = log.join(paths, ["tree", "run"]).groupBy("tree", "run").applyInPandas(lambda rows: _spread(rows, levels), "tree string, run bigint, path string")
    return paths


def build_manifest(rows: DataFrame, tree_col: str = "tree", id_col: str = "id", digest_col: str = "digest", levels: int = LEVELS) -> Manifest:
    """Store the trees over ``rows``, whose other columns stay with the leaves.

    Each value of ``tree_col`` has a tree, NULL and the empty text too.  Leaves ascend by
    id, NULL first; rows that repeat an id ascend by digest.  Trees ascend by the UTF-8
    bytes of their value, NULL first.  A lone leaf is its own root.  An empty table has
    no trees and no root.  The columns ``tree``, ``id``, ``digest``, ``index``, ``nodes``,
    ``part`` and ``row`` of the leaves are the manifest's own.
    """
    # A tree's key sorts as its value does and is never NULL.
    key = F.coalesce(F.concat(F.lit("="), F.col(tree_col)), F.lit(""))
    taken = {tree_col, id_col, digest_col, "tree", "id", "digest", "index", "nodes", "part", "row"}
    others = [F.col(f"`{c}`") for c in rows.columns if c not in taken]
    leaves = materialize(rows.select(key.alias("tree"), F.col(id_col).alias("id"), F.col(digest_col).alias("digest"), *others), "leaf-digests")
    leaves = materialize(_numbered(leaves, ["id", "digest"], "sorted-leaves"), "leaves")
    logs, roots = _climb(leaves, levels)
    trees = _numbered(roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"], "tree-roots")
    trees = materialize(trees, "trees")
    return Manifest(leaves, logs, trees, _climb(trees, levels)[0], levels)


def _root_of(logs: list[DataFrame]) -> DataFrame:
    """``(tree, digest)`` of the last node of the last log."""
    return logs[-1].select("tree", F.lower(F.hex(F.expr("substring(log, -32)"))).alias("digest"))


def _prove(rows: pd.DataFrame, log: pd.DataFrame, levels: int) -> pd.DataFrame:
    own, above = _open(log, levels)
    subroot, root = log["subroot"].iloc[0], log["root"].iloc[0]
    rows = rows.sort_values("index")
    siblings = "".join(step[1:] for step in above)
    proofs = [join_digests(*(step[1:] for step in steps), siblings) for steps in own]
    folded = [fold(leaf, steps + above) for leaf, steps in zip(rows["claim"], own)]
    return pd.DataFrame({"id": rows["id"].to_numpy(), "leaf": rows["digest"].to_numpy(), "subroot": subroot, "root": root, "proof": proofs,
                         "folded_root": folded, "verified": [f == root for f in folded]})


def prove(manifest: Manifest, claim: Column | None = None) -> DataFrame:
    """Check every leaf against the root by its own proof.

    ``claim`` gives the digest to check, from the columns of the leaves; by default that
    is the stored one.  Returns ``(id, leaf, subroot, root, proof, folded_root, verified)``:
    ``proof`` is the SHA-256 of the siblings from the leaf to the root, ``folded_root`` the
    root that claim and siblings lead to."""
    levels, root = manifest.levels, _root_of(manifest.top)
    names = _paths(manifest.top, root.select("tree", F.lit(0).cast("bigint").alias("run"), F.lit("").alias("path")), levels)
    trees = manifest.trees.join(names.withColumnRenamed("run", "index"), ["tree", "index"]).join(root.select("tree", F.col("digest").alias("root")), "tree")
    trees = materialize(trees.select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", "path"), "tree-paths")
    paths = _paths(manifest.logs[1:], trees.select("tree", F.lit(0).cast("bigint").alias("run"), "path"), levels)
    logs = manifest.logs[0].join(paths, ["tree", "run"]).join(trees.drop("path"), "tree")
    leaves = manifest.leaves.select("tree", F.shiftright("index", levels).alias("run"), "index", "id", "digest", (F.col("digest") if claim is None else claim).alias("claim"))
    kind = dict(leaves.dtypes)["id"]
    return leaves.groupBy("tree", "run").cogroup(logs.groupBy("tree", "run")).applyInPandas(
        lambda rows, log: _prove(rows, log, levels), f"id {kind}, leaf string, subroot string, root string, proof string, folded_root string, verified boolean")
