"""A directed (multi)graph held as two DataFrames.

``edges`` has one row per edge ``(src, dst)``; repeats and self-loops are kept, so
the holder serves both the follower graph and the activity multigraph.
``vertices`` is ``(id)``.  When it is not given it is the set of endpoints; it is
explicit only where an operator can leave isolated vertices (a degree subgraph)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def endpoints(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct endpoint ids ``(id)`` of an edge table."""
    return (edges.select(F.explode(F.array(F.col(src), F.col(dst))).alias("id"))
            .distinct())


@dataclass(frozen=True)
class Graph:
    edges: DataFrame
    explicit_vertices: DataFrame | None = None

    @property
    def vertices(self) -> DataFrame:
        if self.explicit_vertices is not None:
            return self.explicit_vertices
        return endpoints(self.edges)

    @classmethod
    def from_edges(cls, df: DataFrame, src: str = "src", dst: str = "dst",
                   keep: tuple[str, ...] = ()) -> "Graph":
        """One directed edge per row of ``df``; rows with a null endpoint are not edges."""
        cols = [F.col(src).cast("long").alias("src"), F.col(dst).cast("long").alias("dst")]
        cols += [F.col(c) for c in keep]
        edges = df.where(F.col(src).isNotNull() & F.col(dst).isNotNull()).select(*cols)
        return cls(edges)

    def with_vertices(self, vertices: DataFrame) -> "Graph":
        return Graph(self.edges, vertices.select(F.col("id").cast("long").alias("id")))
