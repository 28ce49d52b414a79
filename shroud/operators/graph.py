"""Connected components of a graph whose edges are rows of a table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shroud.sources.stored import materialize


def spanning_links(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same nodes as ``left[i] - right[i]`` do, one for
    each node but the smallest of its component: ``(node, smallest node)``."""
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = ends[: len(left)], ends[len(left) :]
    root = np.arange(len(nodes))
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            break
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root != root[root]).any():
            root = root[root]
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` holds two columns of node ids, of any type that has an order.  Returns ``node, component`` for
    every node with a link to another one, the smallest node of a component
    included; links of a node to itself and links with a null end count for
    nothing.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows.  Each step
    is one aggregation and one join, so a node with very many neighbours is
    never gathered in one place, and each round is written to the shared folder.
    """
    a, b = links.columns
    spark = links.sparkSession
    edges = materialize(
        spark,
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .filter("u > v")
        .distinct(),
        "links",
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        far = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        far = far.distinct()
        least = far.groupBy("u").agg(F.min("v").alias("m"))
        near = far.join(least, "u")
        near = near.select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = materialize(spark, near.select("e.*").filter("u > v").distinct(), "links")
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
