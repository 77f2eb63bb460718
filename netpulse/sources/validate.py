"""Validation of the typed interaction log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.functions.columns import normalise_kind


def validate_activity_log(log: DataFrame, kinds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the log into ``(clean, quarantine)``.

    A row is clean when its target is known and its normalised kind is null or
    one of the kinds that ``kinds`` marks as occurring in the log.  Clean rows
    keep every column, with ``kind`` normalised; repeats stay, since every row
    is an action.  The quarantine adds a ``reason``.  ``kinds`` is a small
    lookup table of interaction codes."""
    allowed = F.broadcast(kinds.where(F.col("in_log")).select(F.col("kind").alias("_k"), F.lit(True).alias("_ok")))
    tagged = log.withColumn("kind", normalise_kind("kind")).join(allowed, F.col("kind") == F.col("_k"), "left")
    reason = (F.when(F.col("dst").isNull(), F.lit("null target"))
              .when(F.col("kind").isNotNull() & F.col("_ok").isNull(), F.lit("unknown kind")))
    tagged = tagged.withColumn("reason", reason).drop("_k", "_ok")
    cols = [c for c in log.columns]
    clean = tagged.where(F.col("reason").isNull()).select(*cols)
    quarantine = tagged.where(F.col("reason").isNotNull()).select(*cols, "reason")
    return clean, quarantine
