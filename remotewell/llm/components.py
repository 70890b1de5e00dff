"""Connected components of a graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remotewell.llm.common import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them and the node itself.

    The large star moves the neighbours above a node, the small star those below
    it.  Edges run from the larger node ``a`` to the smaller ``b``.
    """
    both = edges.union(edges.select("b", "a")) if large else edges
    least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    met = both.join(least, F.col("a") == F.col("node"))
    root = F.least("node", "least")
    moved = met.where(F.col("b") > F.col("node")) if large else met.where(F.col("b") != F.col("least"))
    out = moved.select(F.col("b").alias("a"), root.alias("b"))
    if not large:
        out = out.union(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return out.where("a != b").distinct()


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node is either the centre of a star or linked to one centre alone."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    per_node = ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
    return per_node.where("below > 1 or (below = 1 and above = 1)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest node) for every linked node but the smallest of each component.

    ``links`` has two integer columns, in any direction; loops and repeats don't
    matter.  Each round is written to the shared work folder, so a lost executor
    costs no more than one round.  The number of rounds grows with the logarithm
    of the nodes.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    edges = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct(),
                   "components")
    while not _only_stars(edges):
        edges = stored(_star(_star(edges, True), False), "components")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
