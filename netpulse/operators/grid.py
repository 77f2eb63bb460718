"""Dense grids from sparse two-dimensional histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_grid(df: DataFrame, x: str, y: str, value: str) -> DataFrame:
    """``(x, y, value)`` on every integer cell between the minima and maxima of ``x``
    and ``y``, 0 where ``df`` has no row.

    The result is the product of the two ranges, and that is the job.  The
    cells come from one distributed ``range`` over the cell numbers (no cross
    join), and the sparse counts join in by cell key."""
    b = df.agg(F.min(x).alias("x0"), F.max(x).alias("x1"),
               F.min(y).alias("y0"), F.max(y).alias("y1")).first()
    if b["x0"] is None:
        return df.select(x, y, value).limit(0)
    width = b["y1"] - b["y0"] + 1
    n_cells = (b["x1"] - b["x0"] + 1) * width
    cells = df.sparkSession.range(n_cells).select(
        (F.lit(b["x0"]) + F.floor(F.col("id") / F.lit(width))).cast("long").alias(x),
        (F.lit(b["y0"]) + F.pmod(F.col("id"), F.lit(width))).cast("long").alias(y))
    return (cells.join(df.select(x, y, value), [x, y], "left")
            .select(x, y, F.coalesce(F.col(value), F.lit(0)).cast("long").alias(value)))
