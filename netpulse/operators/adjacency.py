"""Undirected views of a directed multigraph used by the structural operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.operators.iterate import Stored

#: Edges of one vertex that are kept together; a vertex with more is a hub.
HUB_EDGES = 100_000


def simple_pairs(edges: DataFrame) -> DataFrame:
    """``(a, b)`` with ``a < b``: the simple undirected graph (direction, repeats and
    self-loops dropped)."""
    e = edges.where(F.col("src") != F.col("dst"))
    return (e.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
            .distinct())


def both_directions(pairs: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(x, y)``: each undirected pair in both orientations."""
    return pairs.select(F.inline(F.array(
        F.struct(F.col(a).alias("x"), F.col(b).alias("y")),
        F.struct(F.col(b).alias("x"), F.col(a).alias("y")))))


class PlacedEdges:
    """Edges that are dealt out once by their ``key`` end and then stay where they are.

    Every round of a loop brings values of vertices to them.  The edges of a hub lie in several
    parts, and its value is copied to each of them, so no task holds all edges of a hub."""

    def __init__(self, spark: SparkSession, edges: DataFrame, key: str, other: str, hub_edges: int = HUB_EDGES):
        self.key, self.on = key, [key]
        sizes = edges.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > hub_edges)
        # At most one row for every ``hub_edges`` edges.
        self.hubs = Stored(spark, "hubs")(sizes.select(key, F.ceil(F.col("n") / hub_edges).cast("int").alias("parts")))
        if not self.hubs.isEmpty():
            self.on = [key, "part"]
            part = F.pmod(F.hash(other), F.coalesce("parts", F.lit(1)))
            edges = edges.join(self.hubs, key, "left").withColumn("part", part).drop("parts")
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.edges = edges.repartition(partitions, *self.on).persist()

    def meet(self, values: DataFrame) -> DataFrame:
        """``values``, one or more rows for a ``key``, joined with the edges at that end."""
        if "part" in self.on:
            parts = F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)
            values = values.join(self.hubs, self.key, "left").withColumn("part", F.explode(parts)).drop("parts")
        return values.join(self.edges, self.on).drop("part")

    def release(self) -> None:
        self.edges.unpersist()
