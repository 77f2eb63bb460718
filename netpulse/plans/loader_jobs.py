"""File-reader jobs: parse raw text exports, validate the typed log and export edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netpulse.session import scratch_path
from netpulse.sources import tables
from netpulse.sources.sinks import write_edge_list_text, write_parquet
from netpulse.sources.text import parse_activity_lines, parse_edge_list, read_text_lines
from netpulse.sources.validate import validate_activity_log as validate_op


def _written(spark: SparkSession, good: DataFrame, bad: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    """Write the good rows to ``out_dir/name`` and the others, with their reasons, to
    ``out_dir/quarantine``; returns the written good rows.  Without ``out_dir``, the folder is
    a new one under the session's shared checkpoint folder."""
    folder = out_dir or scratch_path(spark, name)
    write_parquet(good, f"{folder}/{name}")
    write_parquet(bad, f"{folder}/quarantine")
    return spark.read.schema(good.schema).parquet(f"{folder}/{name}")


def load_edge_list(spark: SparkSession, folder: str, strict: bool = False,
                   out_dir: str | None = None) -> DataFrame:
    """Typed follower edges parsed from the raw edge-list lines and written as a table, beside
    a quarantine of the malformed lines."""
    good, bad = parse_edge_list(tables.read_table(spark, folder, "edge_list_lines"), strict)
    return _written(spark, good, bad, "edges", out_dir)


def load_activity_log(spark: SparkSession, folder: str, strict: bool = False,
                      out_dir: str | None = None) -> DataFrame:
    """Typed activity rows parsed from the raw log lines, headers skipped anywhere, and written
    as a table, beside a quarantine of the malformed lines."""
    good, bad = parse_activity_lines(tables.read_table(spark, folder, "activity_lines"), strict)
    return _written(spark, good, bad, "log", out_dir)


def read_edge_list_files(spark: SparkSession, path: str, strict: bool = False):
    """Parse edge-list text files under ``path``: ``(edges, quarantine)``."""
    return parse_edge_list(read_text_lines(spark, path), strict)


def read_activity_files(spark: SparkSession, path: str, strict: bool = False):
    """Parse activity text files under ``path``: ``(log, quarantine)``."""
    return parse_activity_lines(read_text_lines(spark, path), strict)


def validate_activity_log(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The activity log with kinds normalised, written as a table beside a quarantine of the
    invalid rows."""
    clean, bad = validate_op(tables.activity_log(spark, folder), tables.interaction_kinds(spark, folder))
    return _written(spark, clean, bad, "clean", out_dir)


def export_edge_list(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the follower edges as ``src dst`` text lines and read them back.

    Without ``out_dir`` the folder is a new one under the session's shared
    checkpoint folder."""
    path = out_dir or scratch_path(spark, "export_edge_list")
    write_edge_list_text(tables.follow_edges(spark, folder), path)
    edges, _ = parse_edge_list(read_text_lines(spark, path, numbered=False), strict=True)
    return edges.select("src", "dst")


LOAD_EDGE_LIST_SQL = r"""
WITH l AS (SELECT file_name, line_no, trim(regexp_replace(line, '\r$', ''), ' ' || chr(9)) AS s FROM edge_list_lines),
k AS (SELECT file_name, line_no, regexp_split_to_array(s, '[ \t]+') AS f FROM l WHERE s <> '' AND NOT starts_with(s, '#'))
SELECT file_name, line_no, TRY_CAST(f[1] AS BIGINT) AS src, TRY_CAST(f[2] AS BIGINT) AS dst FROM k
WHERE len(f) >= 2 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[2], '[+-]?[0-9]+')
  AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
"""

LOAD_ACTIVITY_LOG_SQL = r"""
WITH l AS (SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS s FROM activity_lines),
k AS (SELECT file_name, line_no, string_split(s, ' ') AS f FROM l
      WHERE trim(s, ' ' || chr(9)) <> 'Source Target Timestamp Kind')
SELECT file_name, line_no, CAST(f[1] AS BIGINT) AS src, CAST(f[2] AS BIGINT) AS dst, CAST(f[3] AS BIGINT) AS ts,
       CASE WHEN len(f) = 4 THEN f[4] END AS kind
FROM k
WHERE len(f) IN (3, 4)
  AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
  AND (len(f) = 3 OR f[4] <> '')
"""

VALIDATE_ACTIVITY_LOG_SQL = """
SELECT src, dst, ts, upper(trim(kind, ' ' || chr(9))) AS kind, ingested_at FROM activity_log
WHERE dst IS NOT NULL AND (kind IS NULL OR upper(trim(kind, ' ' || chr(9))) IN
      (SELECT kind FROM interaction_kinds WHERE in_log))
"""

EXPORT_EDGE_LIST_SQL = "SELECT src, dst FROM follow_edges"
