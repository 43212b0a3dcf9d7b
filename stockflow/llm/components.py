"""Connected components of an edge table.

Two steps alternate until nothing changes. The first connects each node's
larger neighbours to the smallest node it knows, the second does so for its
smaller neighbours. Components shrink to stars around their smallest node in a
number of rounds that grows with the logarithm of their size.

The minimum per node is pre-aggregated before the shuffle and joined back, so
the edges of a node with very many neighbours are never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import keep


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Edges (a, b) with a > b. Link each node's larger neighbours, or its
    smaller ones and itself, to the smallest node among them and itself."""
    if larger:
        edges = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    linked = edges.join(least, "a")
    if larger:
        out = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b")))
    return out.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b: long), where
    component is the smallest node reachable. Nulls and loops link nothing;
    a node that only has loops gets no row."""
    edges = edges.where("a is not null and b is not null and a != b")
    edges = keep(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        edges = keep(_star(_star(edges, larger=True), larger=False))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
