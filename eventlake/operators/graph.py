"""Connected components of an edge table, by repeated joins in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.lake import materialize


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges`` (``a``, ``b``: bigint); the root is the
    smallest node of the component.

    Each round gives a node the smallest label among its neighbours and then the label of
    that label, so even long chains close in few rounds.  Every round is stored, and a lost
    executor repeats one round at most."""
    both = edges.where("a <> b").select("a", "b")
    both = materialize(both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "graph-edges")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")).select("node", F.least("node", "root").alias("root")), "graph-labels")
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), "root"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        nearer = labels.join(near, "node").select("node", "root", F.least("root", "near").alias("new"))
        jump = labels.select(F.col("node").alias("new"), F.col("root").alias("next"))
        moved = nearer.join(jump, "new", "left").select("node", F.least("new", "next").alias("root"), (F.least("new", "next") < F.col("root")).alias("moved"))
        moved = materialize(moved, "graph-labels")
        labels = moved.select("node", "root")
        if not moved.where("moved").take(1):
            return labels
