"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintlens.store.paths import checkpoint_root


def connected(links: DataFrame) -> DataFrame:
    """(node, component): each linked node with the smallest node it can reach.

    ``links`` holds pairs in its two columns; a node paired with itself stands alone unless
    other pairs name it. Links are rewired to point at ever smaller neighbours, first from
    the larger nodes around each node, then from the smaller ones, until none changes. That
    takes about as many rounds as the logarithm of the longest chain, and no round has more
    links than the last. Each round is checkpointed to the session's shared folder.
    """
    checkpoint_root(links.sparkSession)
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    edges, state = pairs.where("u != v"), None
    while True:
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
        outer = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        root = outer.groupBy("u").agg(F.min("v").alias("least"))
        inner = outer.join(root, "u").where("v != least").select(F.col("v").alias("u"), F.col("least").alias("v"))
        edges = inner.unionAll(root.select("u", F.col("least").alias("v"))).distinct().checkpoint()
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    alone = pairs.select(F.col("v").alias("u")).distinct().join(edges, "u", "left_anti").select("u", F.col("u").alias("v"))
    return edges.unionAll(alone).select(F.col("u").alias("node"), F.col("v").alias("component"))
