"""Connected components of a sparse graph of links, as Spark jobs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def star_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by fewer ones that connect the same nodes: each node with the
    smallest node that it reaches. Returns nodes and those smallest nodes, without loops."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    far = label != np.arange(len(nodes))
    return nodes[far], nodes[label[far]]


def component_roots(links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``node, root`` for each node of ``links`` (``a``, ``b``; any order, repeats and loops
    allowed; neither null): ``root`` is the smallest node reachable.

    Each round ties every node's larger neighbours, then its smaller ones, to the
    smallest node among them. Links never get more, and paths halve, so the rounds
    grow with the logarithm of the longest path. Each round is written to the
    checkpoint folder. Raises RuntimeError if ``max_rounds`` do not suffice.
    """
    links = (links.filter(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint())

    def tie(pairs: DataFrame, larger: bool) -> DataFrame:
        """``pairs``: node and neighbour. Larger neighbours, or the node and its smaller
        ones, are linked to the smallest of node and neighbours."""
        low = pairs.groupBy("node").agg(F.min("near").alias("low")).withColumn("low", F.least("low", "node"))
        tied = pairs.join(low, "node")
        if larger:
            tied = tied.filter(F.col("near") > F.col("node")).select(F.col("near").alias("a"), F.col("low").alias("b"))
        else:
            tied = (tied.select(F.col("near").alias("a"), F.col("low").alias("b"))
                    .unionByName(low.select(F.col("node").alias("a"), F.col("low").alias("b"))))
        return tied.filter(F.col("a") != F.col("b")).distinct()

    for _ in range(max_rounds):
        down = links.select(F.col("a").alias("node"), F.col("b").alias("near"))
        up = links.select(F.col("b").alias("node"), F.col("a").alias("near"))
        large = tie(down.unionByName(up), larger=True)
        new = tie(large.select(F.col("a").alias("node"), F.col("b").alias("near")), larger=False).checkpoint()
        changed = new.exceptAll(links).limit(1).count() or links.exceptAll(new).limit(1).count()
        links = new
        if not changed:
            roots = links.select(F.col("b").alias("node")).distinct().withColumn("root", F.col("node"))
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
