"""Writers of result tables.  All use Spark's parallel writers; a single output
file is produced only on request, by coalescing to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, header: bool = False, sep: str = ",",
                single_file: bool = False, order: list[str] | None = None) -> None:
    """Overwrite ``path`` with headerless (by default) CSV.  ``order`` sorts the rows
    (a range-partitioned sort, so part files follow each other in order)."""
    out = df.orderBy(*order) if order else df
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("header", str(header).lower()).option("sep", sep).csv(path)


def write_vertices(prop: DataFrame, value: str, path: str) -> None:
    """``id,value`` lines for a vertex property."""
    write_table(prop.select("id", value), path)


def write_edges(edges: DataFrame, path: str, sep: str = ",") -> None:
    """``src<sep>dst`` lines without attributes."""
    write_table(edges.select("src", "dst"), path, sep=sep)


def write_edge_list_text(edges: DataFrame, path: str) -> None:
    """Plain ``src dst`` text lines, readable by the edge-list parser."""
    lines = edges.select(F.concat_ws(" ", F.col("src").cast("string"), F.col("dst").cast("string")).alias("value"))
    lines.write.mode("overwrite").text(path)


def write_snapshots(df: DataFrame, path: str, key: str = "t") -> None:
    """One folder of CSV rows per snapshot key, for example per hourly bucket."""
    df.write.mode("overwrite").partitionBy(key).option("header", "false").csv(path)


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)
