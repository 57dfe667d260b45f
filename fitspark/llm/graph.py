"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitspark.session import durable


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of an undirected graph.

    ``edges`` has two BIGINT columns; direction, repeats and loops don't matter.
    Returns ``node`` and ``root``, one row per node that has an edge to another
    node. An edge with a NULL end is left out.

    Alternates two star steps: each node first hands its larger neighbours, then
    its smaller ones, to the smallest node it knows. Both are joins with a
    per-node minimum, so a node with very many neighbours is summed before the
    shuffle and never gathered in one task. The number of rounds grows with the
    logarithm of the longest path. Every round is checkpointed.
    """
    a, b = edges.columns
    current = durable(
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct()
    )
    before = _signature(current)
    while before[0]:
        current = durable(_small_star(_large_star(current)))
        after = _signature(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    return current.select(F.col("high").alias("node"), F.col("low").alias("root")).union(roots)


def _signature(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum, to tell whether a round changed anything."""
    checksum = F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))
    return tuple(edges.agg(F.count("*"), checksum).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
        edges.select("low", "high")
    )
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return (
        both.where("other > node")
        .join(least, "node")
        .select(F.col("other").alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = (
        edges.join(least, "high")
        .where("low != least")
        .select(F.col("low").alias("high"), F.col("least").alias("low"))
    )
    return moved.union(least.select("high", F.col("least").alias("low"))).distinct()
