"""Typed readers for the tables of a data folder (one Parquet file or folder per table).

Readers select columns explicitly, so Parquet scans read only what a job needs and
filters on raw columns reach the scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.functions.columns import normalise_kind
from netpulse.graph import Graph

ACTIVITY_COLUMNS = ["src", "dst", "ts", "kind", "ingested_at"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def activity_log(spark: SparkSession, folder: str) -> DataFrame:
    """The interaction log ``(src, dst, ts, kind, ingested_at)``, every row as stored."""
    return read_table(spark, folder, "activity_log").select(*ACTIVITY_COLUMNS)


def valid_actions(log: DataFrame) -> DataFrame:
    """Rows of the log that are actions between two users: the target is known.

    Repeats and identical copies stay: every row is an action."""
    return log.where(F.col("dst").isNotNull())


def with_kind(log: DataFrame) -> DataFrame:
    """Replace ``kind`` by its normalised code (trimmed, upper case, null kept)."""
    return log.withColumn("kind", normalise_kind("kind"))


def follow_edges(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "follow_edges").select("src", "dst")


def accounts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "accounts")


def analysis_periods(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "analysis_periods").select("period", "t_start", "t_end")


def interaction_kinds(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "interaction_kinds").select("kind", "label", "in_log")


def follower_graph(spark: SparkSession, folder: str) -> Graph:
    """The static follower graph: one edge per follow row, repeats and self-loops kept."""
    return Graph.from_edges(follow_edges(spark, folder))


def activity_graph(spark: SparkSession, folder: str, kind: str | None = None) -> Graph:
    """The activity multigraph: one edge per valid action; optionally one kind only."""
    log = valid_actions(activity_log(spark, folder))
    if kind is not None:
        log = log.where(normalise_kind("kind") == F.lit(kind))
    return Graph.from_edges(log)
