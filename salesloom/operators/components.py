"""Connected components of large graphs by alternating star contractions.

Every round joins each node's neighbours to the smallest id they know, first
over the larger neighbours, then over the smaller ones.  The edge count never
grows, and the number of rounds grows with the logarithm of the longest chain,
so neither hubs nor long chains need a limit.  Minimums are aggregated before
the shuffle, edges meet them in ordinary joins (which Spark splits when a hub
is hot), and each round is checkpointed to keep the recovery lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.session import work_dir


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """One round: edges ``(node, low)`` with ``low < node``, pulled towards each component's minimum."""
    both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    smallest = both.groupBy("node").agg(F.min("low").alias("seen")).select(
        "node", F.least("seen", "node").alias("root")
    )
    larger = (
        both.join(smallest, "node")
        .filter(F.col("low") > F.col("node"))
        .select(F.col("low").alias("node"), F.col("root").alias("low"))
        .distinct()
    )
    smallest = larger.groupBy("node").agg(F.min("low").alias("root"))
    siblings = larger.join(smallest, "node").filter(F.col("low") > F.col("root"))
    return (
        siblings.select(F.col("low").alias("node"), F.col("root").alias("low"))
        .unionByName(smallest.select("node", F.col("root").alias("low")))
        .distinct()
    )


def _state(edges: DataFrame) -> tuple:
    """Count and order-free checksum of the edges."""
    digest = F.xxhash64("node", "low").cast("decimal(38,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(digest)).first())


def linked_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node that a link joins to another node.

    ``component`` is the smallest node id reachable.  Links to a null or to the
    node itself are ignored, repeated links count once.
    """
    work_dir(links.sparkSession)
    edges = (
        links.filter(F.col(left).isNotNull() & F.col(right).isNotNull())
        .select(F.greatest(left, right).alias("node"), F.least(left, right).alias("low"))
        .filter(F.col("low") < F.col("node"))
        .distinct()
        .checkpoint()
    )
    before = _state(edges)
    while before[0]:
        edges = _towards_smallest(edges).checkpoint()
        after = _state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("low").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select("node", F.col("low").alias("component")).unionByName(roots)


def connected_components(edges: DataFrame, item: str = "item", key: str = "key") -> DataFrame:
    """``(item, component)`` for every item in ``edges``, where a shared key links items.

    ``component`` is the smallest item id of the item's connected component.
    Each item links to its key's smallest item, never to every other item of it.
    """
    work_dir(edges.sparkSession)
    held = edges.select(F.col(item).alias("item"), F.col(key).alias("key")).distinct().checkpoint()
    first = held.groupBy("key").agg(F.min("item").alias("first"))
    found = linked_components(held.join(first, "key"), "item", "first")
    items = held.select("item").distinct()
    return items.join(found, items.item == found.node, "left").select(
        F.col("item").alias(item), F.coalesce("component", "item").alias("component")
    )
