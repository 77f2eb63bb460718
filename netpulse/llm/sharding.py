"""Contiguous shards of equal byte size, from prefix sums over all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netpulse.session import scratch_path


def shard_by_bytes(spark: SparkSession, docs: DataFrame, shards: int, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``(id_col, size, text_crc32, shard, slot)`` for every row of ``docs``.

    Rows are put in the order of their ids and cut where the running sum of sizes passes
    equal shares of the total, so every shard is one range of ids and sizes differ by one
    row's at most.  A row's size is its text in UTF-8 and one byte more; a null text has
    none.  ``slot`` counts from 0 within a shard.  Null ids come first, and rows that
    repeat an id follow each other, if need be into the next shard.

    Only ids and sizes are sorted.  Each partition adds up its own rows; the sums of the
    partitions before it, one row each, turn those into sums over all rows."""
    rows = docs.select(id_col, (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("long").alias("size"),
                       F.crc32(F.coalesce(text_col, F.lit(""))).alias("text_crc32"),
                       F.monotonically_increasing_id().alias("_row"))
    folder = scratch_path(spark, "shards")
    order = [id_col, "text_crc32", "_row"]
    # Written once, so that both passes see the same partitions.
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .select(id_col, "size", "text_crc32", F.spark_partition_id().alias("_part"),
             F.monotonically_increasing_id().alias("_place")).write.parquet(folder))
    placed = spark.read.parquet(folder)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("_part").agg(F.sum("size").alias("_size"), F.count(F.lit(1)).alias("_rows"))
    parts = parts.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_size_before"),
                         F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
                         F.sum("_size").over(Window.partitionBy()).alias("_total"))
    within = Window.partitionBy("_part").orderBy("_place")
    middle = F.col("_size_before") + F.sum("size").over(within) - F.col("size") / 2
    # One row for each partition, so small enough for every task.
    cut = placed.join(F.broadcast(parts), "_part").select(
        id_col, "size", "text_crc32", F.least(F.floor(middle * shards / F.col("_total")), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("_rows_before") + F.row_number().over(within) - 1).alias("_index"))
    first = cut.groupBy("shard").agg(F.min("_index").alias("_first"))
    return cut.join(F.broadcast(first), "shard").select(
        id_col, "size", "text_crc32", "shard", (F.col("_index") - F.col("_first")).alias("slot"))
