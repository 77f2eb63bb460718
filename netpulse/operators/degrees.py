"""Degrees, sizes, distributions and summary statistics of a graph.

Degrees come from one pass over the edges: each edge row is split into its two
endpoints and counted with a map-side partial aggregate, so a hub that holds a
large share of the edges costs one partial count per task, not one hot task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.graph import Graph


def degrees(g: Graph) -> DataFrame:
    """``(id, in_degree, out_degree, degree)`` for every vertex of ``g``.

    Repeats count; a self-loop adds one to each side, two to the total.  With
    explicit vertices, vertices without edges get zeros."""
    ends = g.edges.select(F.inline(F.array(
        F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
        F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
    )))
    deg = ends.groupBy("id").agg(F.sum("i").cast("long").alias("in_degree"),
                                 F.sum("o").cast("long").alias("out_degree"))
    if g.explicit_vertices is not None:
        deg = (g.explicit_vertices.join(deg, "id", "left")
               .select("id", F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_degree"),
                       F.coalesce("out_degree", F.lit(0)).cast("long").alias("out_degree")))
    return deg.withColumn("degree", F.col("in_degree") + F.col("out_degree"))


def total_degrees(g: Graph) -> DataFrame:
    """``(id, degree)``: in plus out, repeats counted."""
    return degrees(g).select("id", "degree")


def graph_summary(deg: DataFrame) -> DataFrame:
    """One row: size, density and statistics of the non-zero in- and out-degrees.

    ``deg`` is the output of :func:`degrees`.  Density is ``m / (n (n - 1))``,
    null below two vertices; on a multigraph it can exceed 1.  Deviations are
    population deviations."""
    def stats(col: str, prefix: str) -> list:
        nz = F.when(F.col(col) > 0, F.col(col))
        return [F.count(nz).alias(f"{prefix}_n"), F.avg(nz).alias(f"{prefix}_mean"),
                F.stddev_pop(nz).alias(f"{prefix}_stdev"), F.max(nz).alias(f"{prefix}_max"),
                F.min(nz).alias(f"{prefix}_min")]
    row = deg.agg(F.count(F.lit(1)).alias("n_vertices"),
                  F.coalesce(F.sum("out_degree"), F.lit(0)).cast("long").alias("n_edges"),
                  *stats("in_degree", "in"), *stats("out_degree", "out"))
    n = F.col("n_vertices").cast("double")
    density = F.when(F.col("n_vertices") >= 2,
                     F.col("n_edges").cast("double") / (n * (n - F.lit(1.0))))
    return row.select("n_vertices", "n_edges", density.alias("density"),
                      *[c for c in row.columns if c.startswith(("in_", "out_"))])


def distribution(df: DataFrame, col: str, name: str | None = None) -> DataFrame:
    """``(value, n, p)``: how many input rows hold each value of ``col`` and their share.

    The total is a scalar subquery over the grouped counts, so that Spark can reuse their
    shuffle; there is no unpartitioned window and no join."""
    name = name or col
    counts = df.groupBy(F.col(col).alias(name)).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return counts.select(name, "n", (F.col("n") / total).alias("p"))


def degree_distribution(g: Graph, direction: str = "degree") -> DataFrame:
    """``(degree, n, p)``: share of vertices with each degree.

    ``direction`` is ``degree`` (total), ``in_degree`` or ``out_degree``; the
    directional forms count only vertices whose degree in that direction is
    positive."""
    deg = degrees(g)
    if direction != "degree":
        deg = deg.where(F.col(direction) > 0)
    return distribution(deg, direction, "degree")


def dangling_ids(edges: DataFrame, known: DataFrame) -> DataFrame:
    """``(id, n_rows)``: endpoints missing from ``known(id)``, with the rows that touch
    them (a self-loop row counts once)."""
    touched = edges.select(F.explode(F.array_distinct(F.array("src", "dst"))).alias("id"))
    counts = touched.groupBy("id").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.join(known.select("id"), "id", "left_anti")
