"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.staging import Staging


def _hang_on_least(edges: DataFrame) -> DataFrame:
    """Link every node, and what it is linked to, with the least node among them.

    ``edges`` runs from ``a`` to ``b``. The least neighbour is found by an aggregate that
    combines before its shuffle, and then joined back, so no node's links are gathered."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")) \
        .withColumn("least", F.least("a", "least"))
    return edges.join(least, "a")


def connected_components(links: DataFrame, staging: Staging) -> DataFrame:
    """The component of every node in ``links (a, b)``, as ``(node, component)``.

    A component is named by its least node. Nodes without links do not appear. Each round
    hangs larger, then smaller neighbours on the least one in sight; the number of rounds
    grows with the logarithm of the number of nodes. Links with a null end are ignored.
    """
    def pairs(frame: DataFrame, a: str, b: str) -> DataFrame:
        return frame.select(F.col(a).alias("a"), F.col(b).alias("b"))

    edges = staging.save(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.unionByName(pairs(edges, "b", "a"))
        larger = pairs(_hang_on_least(both).where("b > a"), "b", "least").distinct()
        seen = _hang_on_least(larger)
        smaller = pairs(seen, "b", "least").unionByName(pairs(seen, "a", "least"))
        edges = staging.save(smaller.where("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("a"), "b").distinct()
    return edges.unionByName(roots).select(F.col("a").alias("node"), F.col("b").alias("component"))
