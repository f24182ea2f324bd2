"""Connected components of an edge table, by repeated contraction in Spark."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.operators.ordering import materialize


def spanning_forest(count: int, a: np.ndarray, b: np.ndarray, root: np.ndarray | None = None) -> np.ndarray:
    """The smallest node reachable from each of ``count`` nodes over the edges a-b.

    ``root`` continues from an earlier result.
    """
    root = np.arange(count) if root is None else root
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        if not apart.any():
            break
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]
    return root


def connected_components(edges: DataFrame) -> DataFrame:
    """For edges ``a``-``b``, each node's ``root``: the smallest node it is connected to.

    Every round hangs each node on its smallest neighbour and replaces edges between
    nodes by edges between the nodes they hang on, so a round removes every node that
    has a smaller neighbour.  Groups are reduced by minimum before they are shuffled; no
    neighbour list is ever gathered.  Repeated edges, loops and nulls do no harm; no
    edges give an empty result.
    """
    spark = edges.sparkSession
    links = materialize(edges.where("a <> b").select("a", "b").distinct(), "links")
    steps = []
    while not links.isEmpty():
        ends = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(
            links.select("b", "a"))
        low = materialize(ends.groupBy("node").agg(F.min("other").alias("up"))
                          .select("node", F.least("node", "up").alias("up")), "hooks")
        steps.append(low)
        left = low.select(F.col("node").alias("a"), F.col("up").alias("low_a"))
        right = low.select(F.col("node").alias("b"), F.col("up").alias("low_b"))
        links = materialize(
            links.join(left, "a").join(right, "b").where("low_a <> low_b")
            .select(F.least("low_a", "low_b").alias("a"), F.greatest("low_a", "low_b").alias("b"))
            .distinct(), "links")
    if not steps:
        return spark.createDataFrame([], "node bigint, root bigint")
    roots = steps[-1].withColumnRenamed("up", "root")
    for low in reversed(steps[:-1]):
        upper = roots.select(F.col("node").alias("up"), "root")
        roots = low.join(upper, "up", "left").select("node", F.coalesce("root", "up").alias("root"))
    return roots
