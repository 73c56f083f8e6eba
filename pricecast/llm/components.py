"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.session import reliable_checkpoint


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.hash("src", "dst").cast("bigint"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select("dst", "src"))
    smallest = both.groupBy("src").agg(F.min("dst").alias("low"))
    linked = both.filter("dst > src").join(smallest, "src")
    return linked.select(F.col("dst").alias("src"), F.least("src", "low").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("src").agg(F.min("dst").alias("low"))
    neighbours = edges.join(smallest, "src").filter("dst <> low")
    return neighbours.select(F.col("dst").alias("src"), F.col("low").alias("dst")).union(smallest).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it.

    ``edges`` has two columns of one orderable type; direction, repeats,
    self-loops and rows with a null end don't matter, and only nodes with an
    edge to another node are returned.  Large-star and small-star steps
    alternate until nothing changes: every step is a partial aggregate and a
    join, so a node with very many neighbours is never gathered in one task.
    Each round is checkpointed, so that a lost executor repeats one round only.
    """
    a, b = edges.columns[:2]
    found = (
        edges.select(F.greatest(a, b).alias("src"), F.least(a, b).alias("dst"))
        .filter(F.col(a).isNotNull() & F.col(b).isNotNull())
        .filter("src > dst")
        .distinct()
    )
    found = reliable_checkpoint(found)
    before, now = None, _state(found)
    while now != before and now[0]:
        found = reliable_checkpoint(_small_star(_large_star(found)))
        before, now = now, _state(found)
    return found.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(
        found.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    )
