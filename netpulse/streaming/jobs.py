"""Streaming jobs over the interaction log and the raw log lines.

Each job reads its table as a file stream in arrival order, runs to the end of
the available input (``trigger(availableNow=True)``) with its progress in a
checkpoint, and returns the resulting table.  Run again with the same
``out_dir`` and ``checkpoint`` after a stop, a job resumes where it left off."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from netpulse.functions.columns import HOUR, bucket_start, grid_bin
from netpulse.session import scratch_path
from netpulse.sources import tables
from netpulse.sources.sinks import write_parquet
from netpulse.sources.text import parse_activity_lines
from netpulse.streaming.tables import batch_writer, read_appended, read_latest, read_state, read_stream, run_to_end

DAY = 24 * HOUR


@dataclass
class StreamRun:
    """Where a streaming job keeps its output table and its checkpoint."""
    out_dir: str
    checkpoint: str
    max_files_per_trigger: int | None = None

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "StreamRun":
        base = scratch_path(spark, name)
        return cls(f"{base}/table", f"{base}/checkpoint")


def _log_stream(spark: SparkSession, folder: str, run: StreamRun) -> DataFrame:
    schema = tables.activity_log(spark, folder).schema
    return read_stream(spark, tables.table_path(folder, "activity_log"), schema, run.max_files_per_trigger)


def _start(df: DataFrame, run: StreamRun, mode: str, writer) -> dict:
    q = (df.writeStream.outputMode(mode).foreachBatch(writer)
         .option("checkpointLocation", run.checkpoint).trigger(availableNow=True).start())
    return run_to_end(q)


def new_edges_stream(spark: SparkSession, folder: str, run: StreamRun) -> dict:
    """Append every ordered pair once, the first time it arrives, with the smallest
    ``ingested_at`` among its rows of that batch.

    Pairs seen before are keyed state of the query, together with the time of the batch that
    brought them, so a batch looks up its own pairs only and never the table written so far."""
    # Within a batch the current time is one constant, which a replay of the batch repeats.
    valid = _log_stream(spark, folder, run).where(F.col("dst").isNotNull()).withColumn("batch", F.current_timestamp())
    pairs = valid.groupBy("src", "dst").agg(F.min("ingested_at").alias("first_ingested_at"), F.min("batch").alias("first_batch"))
    new = pairs.where(F.col("first_batch") == F.current_timestamp()).drop("first_batch")
    return _start(new, run, "update", batch_writer(f"{run.out_dir}/pairs"))


def stream_new_edges(spark: SparkSession, folder: str, run: StreamRun | None = None) -> DataFrame:
    """Every ordered pair of the activity stream, emitted once at its first arrival."""
    run = run or StreamRun.fresh(spark, "stream_new_edges")
    new_edges_stream(spark, folder, run)
    schema = StructType().add("src", "long").add("dst", "long").add("first_ingested_at", "timestamp")
    return read_appended(spark, f"{run.out_dir}/pairs", schema)


FRAME_SCHEMA = StructType().add("t", "long").add("x", "integer").add("y", "integer").add("n", "long")


def adjacency_frames_stream(spark: SparkSession, folder: str, run: StreamRun,
                            origin: int = 1772409600, step: int = HOUR, bins: int = 500,
                            lo: int = 1_000_000_000_000_000, hi: int = 1_001_000_000_000_000,
                            delay_seconds: int = 2 * DAY) -> dict:
    """Tumbling per-step adjacency counts by event time, each window written once, when the
    watermark passes its end.

    A row belongs to the window ``(t - step, t]``: Spark's windows are
    ``[start, end)``, so the window is taken over ``ts - 1 s`` with its start
    aligned to ``origin``, and ``t`` is the window's end.  Windows that are open when the
    input ends stay in the query's state until later input closes them."""
    valid = _log_stream(spark, folder, run).where(F.col("dst").isNotNull())
    ev = valid.select(F.timestamp_seconds(F.col("ts") - F.lit(1)).alias("et"),
                      grid_bin("src", F.lit(lo), F.lit(hi), bins).alias("x"),
                      grid_bin("dst", F.lit(lo), F.lit(hi), bins).alias("y"))
    counts = (ev.withWatermark("et", f"{delay_seconds} seconds")
              .groupBy(F.window("et", f"{step} seconds", f"{step} seconds", f"{origin % step} seconds"), "x", "y")
              .agg(F.count(F.lit(1)).alias("n")))
    frames = counts.select(F.unix_seconds(F.col("window.end")).alias("t"), "x", "y", "n")
    return _start(frames, run, "append", batch_writer(f"{run.out_dir}/closed"))


def closed_adjacency_frames(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The windows that :func:`adjacency_frames_stream` has closed so far."""
    return read_appended(spark, f"{run.out_dir}/closed", FRAME_SCHEMA)


def open_adjacency_frames(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The windows that are still open, as they are in the state of the stopped query."""
    state = read_state(spark, run.checkpoint)
    if state is None:
        return spark.createDataFrame([], FRAME_SCHEMA)
    start, x, y = (F.col("key").getField(name) for name in state.schema["key"].dataType.fieldNames())
    counts = F.col("value").getField(state.schema["value"].dataType.fieldNames()[0])
    return state.select(F.unix_seconds(start.getField("end")).alias("t"), x.alias("x"), y.alias("y"), counts.alias("n"))


def late_rows(spark: SparkSession, folder: str, frames: DataFrame) -> DataFrame:
    """One row ``(valid_rows, counted_rows, late_rows)``: valid rows of the log that is read to
    its end, those in ``frames``, and those that came after their window had closed.

    It is a difference of totals, so it is exact over any number of stops and restarts."""
    valid = tables.activity_log(spark, folder).where(F.col("dst").isNotNull()).agg(F.count(F.lit(1)).alias("valid_rows"))
    counted = frames.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("counted_rows"))
    return valid.crossJoin(counted).withColumn("late_rows", F.col("valid_rows") - F.col("counted_rows"))


def stream_adjacency_frames(spark: SparkSession, folder: str, run: StreamRun | None = None,
                            delay_seconds: int = 2 * DAY) -> DataFrame:
    """Per-hour adjacency counts on a 500 by 500 id grid from the activity stream: the windows
    closed on the way and those still open at the end.

    How many rows came too late to count is written to ``late_rows`` in the output folder."""
    run = run or StreamRun.fresh(spark, "stream_adjacency_frames")
    adjacency_frames_stream(spark, folder, run, delay_seconds=delay_seconds)
    frames = closed_adjacency_frames(spark, run).unionByName(open_adjacency_frames(spark, run))
    write_parquet(late_rows(spark, folder, frames), f"{run.out_dir}/late_rows")
    return frames


RATE_SCHEMA = StructType().add("t", "long").add("n", "long")


def hourly_rate_stream(spark: SparkSession, folder: str, run: StreamRun) -> dict:
    """Hourly counts kept in the state store; late rows update their own bucket."""
    valid = _log_stream(spark, folder, run).where(F.col("dst").isNotNull())
    rate = valid.groupBy(bucket_start("ts", HOUR).alias("t")).agg(F.count(F.lit(1)).alias("n"))
    return _start(rate, run, "update", batch_writer(f"{run.out_dir}/rate"))


def stream_hourly_action_rate(spark: SparkSession, folder: str, run: StreamRun | None = None) -> DataFrame:
    """Hourly action counts kept current as the activity stream arrives."""
    run = run or StreamRun.fresh(spark, "stream_hourly_action_rate")
    hourly_rate_stream(spark, folder, run)
    return read_latest(spark, f"{run.out_dir}/rate", RATE_SCHEMA, ["t"])


FIRST_SCHEMA = StructType().add("src", "long").add("first_ts", "long").add("t", "long")


def activated_users_stream(spark: SparkSession, folder: str, run: StreamRun) -> dict:
    """Each user's smallest action time, kept in the state store."""
    valid = _log_stream(spark, folder, run).where(F.col("dst").isNotNull())
    first = valid.groupBy("src").agg(F.min("ts").alias("first_ts"))
    return _start(first.select("src", "first_ts", bucket_start("first_ts", HOUR).alias("t")),
                  run, "update", batch_writer(f"{run.out_dir}/first"))


def stream_activated_users(spark: SparkSession, folder: str, run: StreamRun | None = None) -> DataFrame:
    """Each user's first action time, maintained even when earlier actions arrive late."""
    run = run or StreamRun.fresh(spark, "stream_activated_users")
    activated_users_stream(spark, folder, run)
    return read_latest(spark, f"{run.out_dir}/first", FIRST_SCHEMA, ["src"])


DEGREE_SCHEMA = StructType().add("id", "long").add("in_degree", "long").add("out_degree", "long")


def running_degrees_stream(spark: SparkSession, folder: str, run: StreamRun) -> dict:
    """In- and out-degree totals per vertex, kept in the state store."""
    valid = _log_stream(spark, folder, run).where(F.col("dst").isNotNull())
    ends = valid.select(F.inline(F.array(
        F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
        F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")))))
    deg = ends.groupBy("id").agg(F.sum("i").cast("long").alias("in_degree"),
                                 F.sum("o").cast("long").alias("out_degree"))
    return _start(deg, run, "update", batch_writer(f"{run.out_dir}/degrees"))


def stream_running_degrees(spark: SparkSession, folder: str, run: StreamRun | None = None) -> DataFrame:
    """In- and out-degree of every user kept current from the activity stream."""
    run = run or StreamRun.fresh(spark, "stream_running_degrees")
    running_degrees_stream(spark, folder, run)
    return read_latest(spark, f"{run.out_dir}/degrees", DEGREE_SCHEMA, ["id"])


LINE_SCHEMA = (StructType().add("file_name", "string").add("line_no", "long").add("src", "long")
               .add("dst", "long").add("ts", "long").add("kind", "string"))
QUARANTINE_SCHEMA = (StructType().add("file_name", "string").add("line_no", "long")
                     .add("line", "string").add("reason", "string"))


def ingest_lines_stream(spark: SparkSession, folder: str, run: StreamRun) -> dict:
    """Parse raw activity lines as they arrive: good lines to the typed table,
    malformed ones to the quarantine, both per batch and idempotent."""
    path = tables.table_path(folder, "activity_lines")
    schema = tables.read_table(spark, folder, "activity_lines").schema
    lines = read_stream(spark, path, schema, run.max_files_per_trigger)

    def write(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        good, bad = parse_activity_lines(df)
        batch_writer(f"{run.out_dir}/log")(good, batch_id)
        batch_writer(f"{run.out_dir}/quarantine")(bad, batch_id)
        df.unpersist()

    return _start(lines, run, "append", write)


def stream_ingest_activity_lines(spark: SparkSession, folder: str, run: StreamRun | None = None) -> DataFrame:
    """Typed activity rows parsed from raw lines as they arrive."""
    run = run or StreamRun.fresh(spark, "stream_ingest_activity_lines")
    ingest_lines_stream(spark, folder, run)
    return read_appended(spark, f"{run.out_dir}/log", LINE_SCHEMA)


# Reference SQL for the final tables: each equals the batch result over the whole log.
STREAM_NEW_EDGES_SQL = """
SELECT src, dst, min(ingested_at) AS first_ingested_at FROM activity_log WHERE dst IS NOT NULL GROUP BY src, dst
"""
STREAM_HOURLY_ACTION_RATE_SQL = """
SELECT ts - ts % 3600 AS t, count(*) AS n FROM activity_log WHERE dst IS NOT NULL GROUP BY 1
"""
STREAM_ACTIVATED_USERS_SQL = """
SELECT src, min(ts) AS first_ts, min(ts) - min(ts) % 3600 AS t FROM activity_log WHERE dst IS NOT NULL GROUP BY src
"""
STREAM_RUNNING_DEGREES_SQL = """
WITH e AS (SELECT src, dst FROM activity_log WHERE dst IS NOT NULL),
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e)
SELECT v.id, (SELECT count(*) FROM e WHERE e.dst = v.id) AS in_degree,
       (SELECT count(*) FROM e WHERE e.src = v.id) AS out_degree FROM v
"""
STREAM_ADJACENCY_FRAMES_SQL = """
WITH v AS (SELECT src, dst, ts FROM activity_log WHERE dst IS NOT NULL)
SELECT 1772409600 + CAST(ceil((ts - 1772409600) / 3600.0) AS BIGINT) * 3600 AS t,
  CAST(least(greatest(((src - 1000000000000000)::HUGEINT * 500) // 1000000000000, 0), 499) AS INTEGER) AS x,
  CAST(least(greatest(((dst - 1000000000000000)::HUGEINT * 500) // 1000000000000, 0), 499) AS INTEGER) AS y,
  count(*) AS n
FROM v GROUP BY 1, 2, 3
"""
