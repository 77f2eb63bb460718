"""Top-k reports and reproducible vertex samples.

``orderBy(...).limit(k)`` plans as a distributed top-k (each task keeps its own k
best, one task merges them), so only k rows per task move.  Ranks are numbered
after the limit, over at most k rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netpulse.functions.columns import md5_order_key


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank_col``; ``order`` must
    end with a unique tie-breaker for the ranks to be reproducible."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def sample_vertices(vertices: DataFrame, k: int, seed: str = "1") -> DataFrame:
    """``(iteration, id)``: a uniform sample of ``k`` vertices without replacement.

    Vertices are ordered by the hex MD5 of ``seed:id`` (ties by id) and the first
    ``k`` kept; ``iteration`` is the 0-based position."""
    key = md5_order_key("id", seed)
    keyed = vertices.select("id", key.alias("_key"))
    order = [F.col("_key"), F.col("id")]
    top = top_k(keyed, k, order, "_pos")
    return top.select((F.col("_pos") - 1).cast("long").alias("iteration"), "id")
