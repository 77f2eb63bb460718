"""PageRank by delta propagation.

Every vertex starts at rank 0.15 with a pending change of 0.15.  In each round,
vertices whose pending change exceeds ``tol`` pass ``change / out_degree`` along
each out-edge (repeats included); a receiver's new change is 0.85 times what it
received, and is added to its rank.  Sinks pass nothing on.  Only the active
frontier is joined to the edges, so late rounds touch few edges.  The ranks are
finally scaled to sum to the vertex count."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.graph import Graph
from netpulse.operators.adjacency import PlacedEdges
from netpulse.operators.iterate import Rounds

RESET = 0.15


def pagerank(spark: SparkSession, g: Graph, tol: float = 1e-4, reset: float = RESET,
             max_iter: int | None = None, max_rounds: int = 10_000) -> DataFrame:
    """``(id, rank)`` with ranks summing to the number of vertices.

    ``max_iter`` stops after a fixed number of propagation rounds (a fixed-depth
    variant); otherwise the loop runs until no change exceeds ``tol``."""
    damp = 1.0 - reset
    out = g.edges.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    weights = (g.edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("k"))
               .join(out, "src").select("src", "dst", (F.col("k") / F.col("out")).alias("w")))
    weights = PlacedEdges(spark, weights, "src", "dst")
    vertices = g.vertices.persist()
    rounds = Rounds(spark, "pagerank", max_rounds)
    frontier = rounds.cut(vertices.select(F.col("id").alias("src"), F.lit(reset).alias("delta"))
                          .where(F.col("delta") > tol))
    gains: list[DataFrame] = []
    while max_iter is None or rounds.done < max_iter:
        if frontier.limit(1).count() == 0:
            break
        rounds.tick()
        recv = (weights.meet(frontier)
                .groupBy(F.col("dst").alias("id"))
                .agg((F.sum(F.col("delta") * F.col("w")) * F.lit(damp)).alias("gain")))
        recv = rounds.cut(recv)
        gains.append(recv)
        frontier = recv.where(F.col("gain") > tol).select(F.col("id").alias("src"),
                                                          F.col("gain").alias("delta"))
    base = vertices.select("id", F.lit(reset).alias("gain"))
    total = reduce(DataFrame.unionByName, gains, base)
    rank = total.groupBy("id").agg(F.sum("gain").alias("rank"))
    rank = rank.persist()
    weights.release()
    scale = rank.agg(F.count(F.lit(1)) / F.sum("rank")).scalar()
    return rank.select("id", (F.col("rank") * scale).alias("rank"))
