"""Connected components of a table of links, by minima around each node."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from popsynth.session import materialize


def _neighbour_minimum(links: DataFrame) -> DataFrame:
    """Each link (node, other) with the smallest node next to ``node``."""
    return links.withColumn("least", F.min("other").over(Window.partitionBy("node")))


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    near = _neighbour_minimum(both).where("other > node")
    return near.select(F.col("other").alias("node"),
                       F.least("least", "node").alias("other")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    near = _neighbour_minimum(links)
    moved = near.where("other > least").select(F.col("other").alias("node"),
                                               F.col("least").alias("other"))
    return moved.union(near.select("node", F.col("least").alias("other"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node that it can reach.

    ``links`` has two columns of one orderable type; loops, repeats and nulls
    are ignored.  Returns (node, root) for every node that has a link and is
    not its own root.  Alternating star steps at least halve the depth of each
    component, so a few rounds do, and no step holds a node's neighbours in
    memory.  Each round is one job, written to the shared folder.
    """
    a, b = links.columns
    links = materialize(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, other))")).first()
        if now == state:
            return links.select("node", F.col("other").alias("root"))
        state = now
        links = materialize(_small_star(_large_star(links)), "links")
