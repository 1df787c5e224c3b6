"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.stored import stored


# Up to this many edges (some 20 MB), a node's smallest neighbours are sent to all tasks instead of shuffling the edges.
_FEW = 1_000_000


def _with_least(edges: DataFrame, few: bool) -> DataFrame:
    """Edges with ``least``, the smallest ``low`` of their node."""
    least = edges.groupBy("node").agg(F.min("low").alias("least"))
    return edges.join(F.broadcast(least) if few else least, "node")


def _large_star(edges: DataFrame, few: bool) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of its neighbourhood."""
    both = edges.union(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    return _with_least(both, few).where("low > node").select(F.col("low").alias("node"), F.least("node", "least").alias("low"))


def _small_star(edges: DataFrame, few: bool) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    moved = F.when(F.col("low") > F.col("least"), F.col("low")).otherwise(F.col("node"))
    return _with_least(edges, few).select(moved.alias("node"), F.col("least").alias("low"))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has one edge, to a node that has none."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("node").alias("end"), F.lit(1).alias("up")), F.struct(F.col("low").alias("end"), F.lit(0).alias("up")))).alias("e"))
    seen = ends.groupBy("e.end").agg(F.sum("e.up").alias("edges"), F.min("e.up").alias("least"))
    return seen.where("edges > 1 or edges = 1 and least = 0").isEmpty()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and its ``component``, the smallest node it is connected with.

    Only nodes that have a smaller one in their component are listed. Edges
    with a null end, loops and repeated edges change nothing. Alternating
    large-star and small-star steps turn every component into a star around
    its smallest node; the number of edges never grows, and rounds grow with
    the logarithm of the graph, not with the length of its paths.
    """
    edges = stored(edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")), "components")
    count = edges.count()
    done = count == 0
    while not done:
        edges = stored(_small_star(_large_star(edges, count <= _FEW), count <= _FEW).distinct(), "components")
        done = _are_stars(edges)
    return edges.select("node", F.col("low").alias("component"))
