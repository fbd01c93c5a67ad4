"""Connected components of a graph that is held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesforge.llm.files import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b: long) as node and root, the smallest node of its
    component.  In each round every node takes the smallest label around it,
    then its label's label, so the rounds grow with the logarithm of a
    component's width."""
    pairs = edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct()
    pairs = stored(pairs, "edges")
    labels = stored(pairs.groupBy("a").agg(F.min("b").alias("b")).selectExpr("a as node", "least(a, b) as root"), "labels")
    while True:
        around = pairs.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        lower = labels.join(around, F.col("node") == F.col("a")).selectExpr("node", "root as old", "least(root, near) as root")
        lower = stored(lower, "labels")
        target = lower.selectExpr("node as root", "root as next")
        jumped = stored(lower.join(target, "root").selectExpr("node", "old", "next as root"), "labels")
        labels = jumped.select("node", "root")
        if not jumped.where("root < old").take(1):
            return labels
