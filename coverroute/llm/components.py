"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverroute.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root): the smallest node of each node's component, for edges (a, b) of longs.

    Alternates two steps until nothing changes: every node hangs its larger neighbours, then its
    smaller ones, under its smallest neighbour. Each step is a minimum per node and a join, so a
    node with very many edges is spread over tasks, and paths shrink to stars in a logarithmic
    number of rounds.
    """

    def hang(edges: DataFrame, nearest: DataFrame) -> DataFrame:
        return edges.join(nearest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))

    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))

    def checksum(edges: DataFrame):
        return edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()

    # edges point from the larger node to the smaller one
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .filter("a > b").distinct())
    before, now = None, checksum(edges)
    while now != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = materialize(hang(both.filter("b > a"), smallest(both)).filter("a > b").distinct())
        nearest = smallest(large)
        edges = materialize(
            hang(large, nearest).filter("a > b")
            .unionByName(nearest.select("a", F.col("least").alias("b"))).distinct())
        before, now = now, checksum(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
