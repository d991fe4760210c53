"""Connected components of a graph given as an edge table.

Two steps alternate until the edges no longer change. The large-star step links every larger
neighbour of a node to the least node around it; the small-star step does the same for the node
itself and its smaller neighbours. Both keep the components and shorten every path, so even a long
chain collapses into stars within a few dozen rounds. Each step is an aggregation and a join, so no
component is gathered in one task. Each round's edges are checkpointed to the shared folder: the
plan stays short, and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotmetrics.session import cut_lineage


def star_edges(groups: DataFrame, group_cols: list[str], member: str) -> DataFrame:
    """Undirected edges linking each group's members to its smallest member."""
    members = groups.select(*group_cols, F.col(member).alias("_m")).where(F.col("_m").isNotNull()).distinct()
    hubs = members.groupBy(*group_cols).agg(F.min("_m").alias("_hub"))
    linked = members.join(hubs, group_cols).where(F.col("_m") != F.col("_hub"))
    return linked.select(F.col("_hub").alias("a"), F.col("_m").alias("b")).distinct()


def _pairs(a: Column, b: Column) -> list[Column]:
    return [a.alias("a"), b.alias("b")]


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(*_pairs(F.col("b"), F.col("a"))))
    hubs = both.groupBy("a").agg(F.least("a", F.min("b")).alias("hub"))
    return both.where("b > a").join(hubs, "a").select(*_pairs(F.col("b"), F.col("hub"))).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    hubs = edges.groupBy("a").agg(F.min("b").alias("hub"))
    others = edges.join(hubs, "a").where("b > hub").select(*_pairs(F.col("b"), F.col("hub")))
    return others.unionByName(hubs.select(*_pairs(F.col("a"), F.col("hub")))).distinct()


def _signature(edges: DataFrame) -> tuple[int, int | None]:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) where component is the least node of its component.

    ``nodes`` has a column ``node``; ``edges`` has columns ``a`` and ``b``, in either order.
    """
    links = cut_lineage(edges.where("a != b").select(*_pairs(F.greatest("a", "b"), F.least("a", "b"))).distinct())
    before, now = None, _signature(links)
    while now != before and now[0]:
        links = cut_lineage(_small_star(_large_star(links)))
        before, now = now, _signature(links)
    joined = nodes.select("node").distinct().join(links.withColumnRenamed("a", "node"), "node", "left")
    return joined.select("node", F.coalesce("b", "node").alias("component"))
