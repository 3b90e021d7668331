"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import reliable_checkpoint


def _canonical(edges: DataFrame) -> DataFrame:
    """Distinct edges between different nodes, the larger node first."""
    return (
        edges.where("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _to_smallest(edges: DataFrame) -> DataFrame:
    """For every directed edge (a, b), the edge's end ``b`` and the smallest end ``m`` of ``a``'s edges."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("m")), "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for every node with an edge.

    ``edges`` has two long columns, ``a`` and ``b``.  Alternates two steps until
    nothing changes: first every node links its larger neighbours to its
    smallest one, then its smaller neighbours.  Both keep the components and
    never add edges, and a component of n nodes becomes a star around its
    smallest node in about log(n) rounds.  Nothing but a count and a checksum of
    the edges reaches the driver.
    """
    edges = reliable_checkpoint(_canonical(edges))
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        large = _canonical(large)
        small = _to_smallest(large)
        small = small.select("b", F.col("m")).toDF("a", "b").unionByName(small.select("a", F.col("m").alias("b")))
        edges = reliable_checkpoint(_canonical(small))
    star = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return star.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
