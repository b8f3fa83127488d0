"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menagerie.llm.storage import stored


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Move edges to the smallest neighbour: of each node's larger neighbours, or of the smaller ones."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not larger:
        both = both.filter("b < a")
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    moved = both.join(least, "a")
    if larger:
        moved = moved.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        own = least.select("a", F.col("least").alias("b"))
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(own)
    return moved.filter("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of ``edges`` (a, b: bigint) with the smallest node that it is connected to.

    Returns (node, component). Every round moves all edges to smaller neighbours, first those to
    larger nodes and then those to smaller ones, until each component is a star around its smallest
    node. The number of rounds grows with the logarithm of the graph's size; nothing but a count and
    a checksum reaches the driver. Loops and NULL ends are ignored; no edges give no rows.
    """
    edges = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, seen = stored(edges, "components"), None
    while True:
        now = tuple(edges.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if now == seen or not now[0]:
            break
        seen = now
        edges = stored(_to_smallest(_to_smallest(edges, larger=True), larger=False), "components")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
