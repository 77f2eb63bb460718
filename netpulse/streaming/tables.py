"""Stream sources and an idempotent keyed table sink for ``foreachBatch``.

Each micro-batch is written to its own ``batch=<id>`` folder, overwriting that
folder, so a batch replayed after a failure replaces its earlier partial output
instead of adding to it.  With the query's checkpoint this gives exactly-once
results across stops and restarts.  For aggregating queries, every batch holds
the current totals of the keys it touched; the table's value for a key is its
row from the latest batch."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType


def read_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a Parquet table: a folder of files, or one file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    local = path[len("file:"):] if path.startswith("file:") else path
    if os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(local))
    return reader.parquet(path)


def batch_writer(path: str):
    """A ``foreachBatch`` function writing each batch to ``path/batch=<id>``."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def read_appended(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Every row written by :func:`batch_writer` (an append-only table)."""
    try:
        df = spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise
    return df.select(*schema.fieldNames())


def read_latest(spark: SparkSession, path: str, schema: StructType, key: list[str]) -> DataFrame:
    """The upserted view of a :func:`batch_writer` table: per key, the row of the latest batch."""
    full = StructType(list(schema.fields)).add("batch", LongType())
    try:
        df = spark.read.schema(full).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise
    w = Window.partitionBy(*key).orderBy(F.desc("batch"))
    return (df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select(*schema.fieldNames()))


def read_state(spark: SparkSession, checkpoint: str) -> DataFrame | None:
    """The keys and values that a stopped query holds in its first stateful operator, as of its
    last batch; None if it has not run a batch yet."""
    try:
        return spark.read.format("statestore").load(checkpoint)
    except Exception as err:
        if "STDS_COMMITTED_BATCH_UNAVAILABLE" in str(err):
            return None
        raise


def run_to_end(query: StreamingQuery) -> dict:
    """Wait for an ``availableNow`` query; returns its number of batches."""
    query.awaitTermination()
    return {"batches": len(query.recentProgress)}
