"""Weakly connected components by alternating large-star and small-star rounds
(Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, 2014).

Each round is a few joins and grouped minima over the current edge set, which
shrinks towards one star per component; the number of rounds grows with the
logarithm of the component size, not with its diameter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.graph import Graph
from netpulse.operators.adjacency import both_directions, simple_pairs
from netpulse.operators.iterate import Rounds


def _large_star(e: DataFrame) -> DataFrame:
    """Every vertex links its larger neighbours to the smallest vertex of its
    closed neighbourhood.  ``e`` holds ``(a, b)`` with ``a > b``; so does the result."""
    d = both_directions(e, "a", "b")
    m = d.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("m"))
    return (d.where(F.col("y") > F.col("x")).join(m, "x")
            .select(F.col("y").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(e: DataFrame) -> DataFrame:
    """Every vertex links itself and its smaller neighbours to the smallest of them."""
    m = e.groupBy("a").agg(F.min("b").alias("m"))
    j = e.join(m, "a")
    moved = j.where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    own = m.select("a", F.col("m").alias("b"))
    return moved.unionByName(own).distinct()


def connected_components(spark: SparkSession, g: Graph, max_rounds: int = 1_000) -> DataFrame:
    """``(id, component)``: weak components labelled by their smallest id.

    Direction, repeats and self-loops do not matter; a vertex without other
    neighbours is its own component."""
    pairs = simple_pairs(g.edges).select(F.col("b").alias("a"), F.col("a").alias("b"))
    rounds = Rounds(spark, "connected_components", max_rounds)
    e = rounds.cut(pairs)
    while True:
        rounds.tick()
        e = rounds.cut(_small_star(_large_star(e)))
        # Converged when the edges form stars: each leaf has one centre and no
        # centre is itself a leaf.
        leaves = e.groupBy("a").agg(F.count(F.lit(1)).alias("k"))
        multi = leaves.where(F.col("k") > 1).limit(1).count()
        nested = e.join(leaves.select(F.col("a").alias("b")), "b", "left_semi").limit(1).count()
        if multi == 0 and nested == 0:
            break
    label = e.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return (g.vertices.join(label, "id", "left")
            .select("id", F.coalesce("component", F.col("id")).alias("component")))


def component_sizes(cc: DataFrame) -> DataFrame:
    """``(component, size)``: vertices per component."""
    return cc.groupBy("component").agg(F.count(F.lit(1)).alias("size"))


def component_summary(sizes: DataFrame) -> DataFrame:
    """One row: vertices, components, components per vertex, largest size and its share."""
    row = sizes.agg(F.sum("size").cast("long").alias("n_vertices"),
                    F.count(F.lit(1)).alias("n_components"), F.max("size").alias("largest"))
    return row.select("n_vertices", "n_components",
                      (F.col("n_components") / F.col("n_vertices")).alias("components_per_vertex"),
                      "largest", (F.col("largest") / F.col("n_vertices")).alias("largest_share"))
