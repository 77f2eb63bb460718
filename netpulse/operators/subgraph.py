"""Subgraphs, vertex properties and edge triplets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netpulse.graph import Graph
from netpulse.operators.degrees import degrees


def join_vertices(vertices: DataFrame, prop: DataFrame, default=None) -> DataFrame:
    """Attach every column of ``prop(id, ...)`` to each vertex, ``default`` for misses."""
    out = vertices.join(prop, "id", "left")
    if default is None:
        return out
    return out.select("id", *[F.coalesce(F.col(c), F.lit(default)).alias(c)
                              for c in prop.columns if c != "id"])


def induced_subgraph(g: Graph, keep: DataFrame) -> Graph:
    """Vertices in ``keep(id)`` and the edges with both ends kept (two semi-joins)."""
    keep = keep.select("id")
    e = (g.edges.join(keep.withColumnRenamed("id", "src"), "src", "left_semi")
         .join(keep.withColumnRenamed("id", "dst"), "dst", "left_semi"))
    return Graph(e.select(*g.edges.columns), keep)


def degree_subgraph(g: Graph, min_degree: int = 150) -> Graph:
    """Vertices whose total degree in ``g`` reaches ``min_degree``, and the edges
    among them.  One pass: survivors may be left with few or no edges."""
    keep = degrees(g).where(F.col("degree") >= min_degree).select("id")
    return induced_subgraph(g, keep)


def filter_vertices(g: Graph, predicate: Column, props: DataFrame) -> Graph:
    """Induced subgraph of the vertices of ``props(id, ...)`` matching ``predicate``."""
    return induced_subgraph(g, props.where(predicate).select("id"))


def triplets(edges: DataFrame, props: DataFrame) -> DataFrame:
    """Each edge with the properties of both ends, prefixed ``src_`` and ``dst_``."""
    cols = [c for c in props.columns if c != "id"]
    s = props.select(F.col("id").alias("src"), *[F.col(c).alias(f"src_{c}") for c in cols])
    d = props.select(F.col("id").alias("dst"), *[F.col(c).alias(f"dst_{c}") for c in cols])
    return edges.join(s, "src").join(d, "dst")
