"""Streams must equal the batch results, across several micro-batches and a restart."""

import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from netpulse.operators import temporal
from netpulse.operators.degrees import degrees
from netpulse.plans import loader_jobs, series_jobs
from netpulse.sources import tables
from netpulse.streaming import jobs as sj
from tests.compare import assert_frames_match, spark_pdf


@pytest.fixture(scope="module")
def split_folder(sf0001):
    """The smallest tables with the log and the raw lines cut into four arrival-ordered files."""
    out = tempfile.mkdtemp(prefix="netpulse-stream-in-")
    con = duckdb.connect()
    for name in ("activity_log", "activity_lines"):
        os.makedirs(f"{out}/{name}.parquet")
        src = f"{sf0001}/{name}.parquet"
        n = con.execute(f"SELECT count(*) FROM '{src}'").fetchone()[0]
        for i in range(4):
            con.execute(f"COPY (SELECT * FROM '{src}' LIMIT {n // 4 + 1} OFFSET {i * (n // 4 + 1)}) "
                        f"TO '{out}/{name}.parquet/part-{i}.parquet' (FORMAT PARQUET)")
    for name in ("accounts", "follow_edges", "interaction_kinds", "analysis_periods"):
        os.symlink(f"{sf0001}/{name}.parquet", f"{out}/{name}.parquet")
    return out


def _run(spark, tmp_name):
    base = tempfile.mkdtemp(prefix=f"netpulse-{tmp_name}-")
    return sj.StreamRun(f"{base}/table", f"{base}/ck", max_files_per_trigger=1)


def _growing_input(split_folder, n_parts):
    """A data folder whose log and lines hold the first ``n_parts`` files; call again
    with a larger ``n_parts`` to let more files arrive."""
    def add(folder, upto):
        for name in os.listdir(split_folder):
            target = os.path.join(split_folder, name)
            if os.path.isdir(target):
                os.makedirs(f"{folder}/{name}", exist_ok=True)
                for part in sorted(os.listdir(target))[:upto]:
                    if not os.path.exists(f"{folder}/{name}/{part}"):
                        os.symlink(os.path.join(target, part), f"{folder}/{name}/{part}")
            elif not os.path.exists(f"{folder}/{name}"):
                os.symlink(target, f"{folder}/{name}")
    folder = tempfile.mkdtemp(prefix="netpulse-arrivals-")
    add(folder, n_parts)
    return folder, add


BATCH = {
    "stream_hourly_action_rate": lambda s, f: series_jobs.hourly_action_rate(s, f),
    "stream_running_degrees": lambda s, f: degrees(tables.activity_graph(s, f)).select("id", "in_degree", "out_degree"),
    "stream_activated_users": lambda s, f: tables.valid_actions(tables.activity_log(s, f)).groupBy("src")
        .agg(F.min("ts").alias("first_ts")).select("src", "first_ts", temporal.bucket_start("first_ts").alias("t")),
    "stream_ingest_activity_lines": lambda s, f: loader_jobs.load_activity_log(s, f),
}


@pytest.mark.parametrize("name", sorted(BATCH))
def test_stream_equals_batch(spark, split_folder, name):
    run = _run(spark, name)
    got = spark_pdf(getattr(sj, name)(spark, split_folder, run))
    want = spark_pdf(BATCH[name](spark, split_folder))
    assert_frames_match(got, want[list(got.columns)])


def test_new_edges_after_restart(spark, split_folder):
    run = _run(spark, "new-edges")
    folder, add = _growing_input(split_folder, 2)
    sj.new_edges_stream(spark, folder, run)
    add(folder, 4)
    got = spark_pdf(sj.stream_new_edges(spark, folder, run))
    log = tables.valid_actions(tables.activity_log(spark, split_folder))
    want = spark_pdf(log.groupBy("src", "dst").agg(F.min("ingested_at").alias("first_ingested_at")))
    assert_frames_match(got, want)


def test_hourly_rate_after_restart(spark, split_folder):
    run = _run(spark, "rate-restart")
    folder, add = _growing_input(split_folder, 1)
    sj.hourly_rate_stream(spark, folder, run)
    add(folder, 4)
    got = spark_pdf(sj.stream_hourly_action_rate(spark, folder, run))
    assert_frames_match(got, spark_pdf(series_jobs.hourly_action_rate(spark, split_folder)))


def _batch_frames(spark, folder):
    log = tables.valid_actions(tables.activity_log(spark, folder))
    return spark_pdf(temporal.adjacency_frames(log, 3600, 500, lo=1_000_000_000_000_000,
                                               hi=1_001_000_000_000_000, origin=1772409600))


def test_adjacency_frames_match_batch(spark, split_folder):
    run = _run(spark, "frames")
    got = spark_pdf(sj.stream_adjacency_frames(spark, split_folder, run))
    assert_frames_match(got, _batch_frames(spark, split_folder))
    assert len(spark_pdf(sj.closed_adjacency_frames(spark, run))) > 0


def _write_log(folder, name, rows):
    os.makedirs(f"{folder}/activity_log.parquet", exist_ok=True)
    frame = pd.DataFrame(rows, columns=["src", "dst", "ts"]).assign(kind="RT", ingested_at=pd.Timestamp("2026-03-02"))
    frame["ingested_at"] = frame["ingested_at"].astype("datetime64[us]")
    frame.to_parquet(f"{folder}/activity_log.parquet/{name}.parquet")


def test_late_rows_are_counted_over_restarts(spark):
    """Actions made up for the test: five rows of one cell come after their window has closed."""
    run, folder = _run(spark, "late"), tempfile.mkdtemp(prefix="netpulse-late-")
    t0, low = 1772409600, 1_000_000_000_000_000
    _write_log(folder, "a", [(low, low, t0 + 10)] * 3 + [(low, low, t0 + 20_000)])
    first = spark_pdf(sj.stream_adjacency_frames(spark, folder, run, delay_seconds=3600))
    assert sorted(zip(first["t"], first["n"])) == [(t0 + 3600, 3), (t0 + 21_600, 1)]
    _write_log(folder, "b", [(low, low, t0 + 30)] * 5 + [(low, low, t0 + 20_001)])
    second = spark_pdf(sj.stream_adjacency_frames(spark, folder, run, delay_seconds=3600))
    assert sorted(zip(second["t"], second["n"])) == [(t0 + 3600, 3), (t0 + 21_600, 2)]
    report = spark.read.parquet(f"{run.out_dir}/late_rows").first()
    assert (report.valid_rows, report.counted_rows, report.late_rows) == (10, 5, 5)
