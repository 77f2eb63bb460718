"""Jobs over the interaction log in time: hourly rates, the time spine, cumulative
snapshot series, the replay change log and adjacency frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.functions.columns import HOUR
from netpulse.operators import history, temporal
from netpulse.sources import tables

DEFAULT_SNAPSHOT_T = 1772755200


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return tables.valid_actions(tables.activity_log(spark, folder))


def time_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """First and last hourly bucket and the number of intervals between them."""
    return temporal.time_bounds(_valid(spark, folder), HOUR)


TIME_BOUNDS_SQL = """
SELECT min(ts) - min(ts) % 3600 AS t_start, max(ts) - max(ts) % 3600 AS t_end,
       CAST(((max(ts) - max(ts) % 3600) - (min(ts) - min(ts) % 3600)) / 3600 AS BIGINT) AS n_intervals
FROM activity_log WHERE dst IS NOT NULL
"""

SPINE_CTE = """
WITH v AS (SELECT src, dst, ts, ts - ts % 3600 AS t FROM activity_log WHERE dst IS NOT NULL),
spine AS (SELECT unnest(generate_series((SELECT min(t) FROM v), (SELECT max(t) FROM v), 3600)) AS t)
"""


def bucketed_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid action with ``t``, the start of its epoch-aligned hour."""
    return temporal.with_bucket(_valid(spark, folder), HOUR)


BUCKETED_ACTIVITY_SQL = """
SELECT src, dst, ts, kind, ingested_at, ts - ts % 3600 AS t FROM activity_log WHERE dst IS NOT NULL
"""


def time_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Every hourly bucket from the first to the last, empty ones included."""
    return temporal.time_spine(_valid(spark, folder), HOUR)


TIME_SPINE_SQL = SPINE_CTE + "SELECT t FROM spine"


def snapshot_edges(spark: SparkSession, folder: str, t: int = DEFAULT_SNAPSHOT_T) -> DataFrame:
    """Edges of the cumulative activity graph at hour ``t``: all actions to the end of its bucket."""
    return temporal.snapshot_rows(_valid(spark, folder), t, HOUR).select("src", "dst", "ts")


SNAPSHOT_EDGES_SQL = f"""
SELECT src, dst, ts FROM activity_log
WHERE dst IS NOT NULL AND ts < {DEFAULT_SNAPSHOT_T - DEFAULT_SNAPSHOT_T % 3600 + 3600}
"""


def time_slice_edges(spark: SparkSession, folder: str, t: int = DEFAULT_SNAPSHOT_T,
                     step: int = HOUR) -> DataFrame:
    """Actions in the left-open window ``(t - step, t]`` as directed edges."""
    return temporal.time_slice_rows(_valid(spark, folder), t, step).select("src", "dst", "ts")


TIME_SLICE_EDGES_SQL = f"""
SELECT src, dst, ts FROM activity_log
WHERE dst IS NOT NULL AND ts > {DEFAULT_SNAPSHOT_T - 3600} AND ts <= {DEFAULT_SNAPSHOT_T}
"""


def hourly_action_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Actions in each non-empty epoch-aligned hour."""
    return temporal.action_rate(_valid(spark, folder), HOUR)


HOURLY_ACTION_RATE_SQL = """
SELECT ts - ts % 3600 AS t, count(*) AS n FROM activity_log WHERE dst IS NOT NULL GROUP BY 1
"""


def action_rate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Highest and mean hourly count over the non-empty hours."""
    return temporal.action_rate_summary(hourly_action_rate(spark, folder))


ACTION_RATE_SUMMARY_SQL = f"SELECT max(n) AS max_n, avg(n) AS avg_n FROM ({HOURLY_ACTION_RATE_SQL})"


def peak_hour(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest hour, ties to the earliest."""
    return temporal.peak_bucket(hourly_action_rate(spark, folder))


PEAK_HOUR_SQL = f"SELECT t, n FROM ({HOURLY_ACTION_RATE_SQL}) ORDER BY n DESC, t LIMIT 1"


def kind_action_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly action counts per normalised interaction kind (null and unknown kept)."""
    return temporal.action_rate(tables.with_kind(_valid(spark, folder)), HOUR, by=["kind"])


KIND_ACTION_RATE_SQL = """
SELECT ts - ts % 3600 AS t, upper(trim(kind, ' \t')) AS kind, count(*) AS n
FROM activity_log WHERE dst IS NOT NULL GROUP BY 1, 2
"""


def activated_users_series(spark: SparkSession, folder: str) -> DataFrame:
    """Share of all eventually active users who have acted by each hour."""
    return temporal.activated_users(_valid(spark, folder), HOUR)


ACTIVATED_USERS_SERIES_SQL = SPINE_CTE + """,
first AS (SELECT src, min(t) AS t FROM v GROUP BY src)
SELECT s.t, (SELECT count(*) FROM first f WHERE f.t <= s.t) AS n_activated,
       (SELECT count(*) FROM first f WHERE f.t <= s.t)::DOUBLE / (SELECT count(*) FROM first) AS share
FROM spine s
"""


def growth_series(spark: SparkSession, folder: str) -> DataFrame:
    """Vertex and edge count of the cumulative activity graph at every hour."""
    return temporal.growth_series(_valid(spark, folder), HOUR)


GROWTH_SERIES_SQL = SPINE_CTE + """,
ends AS (SELECT src AS id, t FROM v UNION ALL SELECT dst, t FROM v),
first AS (SELECT id, min(t) AS t FROM ends GROUP BY id)
SELECT s.t, (SELECT count(*) FROM first f WHERE f.t <= s.t) AS n_vertices,
       (SELECT count(*) FROM v WHERE v.t <= s.t) AS n_edges
FROM spine s
"""


def max_degree_series(spark: SparkSession, folder: str) -> DataFrame:
    """Largest in- and out-degree of the cumulative activity graph at every hour."""
    return temporal.max_degree_series(_valid(spark, folder), HOUR)


MAX_DEGREE_SERIES_SQL = SPINE_CTE + """
SELECT s.t,
  (SELECT max(c) FROM (SELECT count(*) AS c FROM v WHERE v.t <= s.t GROUP BY dst)) AS max_in,
  (SELECT max(c) FROM (SELECT count(*) AS c FROM v WHERE v.t <= s.t GROUP BY src)) AS max_out
FROM spine s
"""


def in_degree_distribution_series(spark: SparkSession, folder: str) -> DataFrame:
    """In-degree distribution of the cumulative activity graph at every hour."""
    return temporal.in_degree_distribution_series(_valid(spark, folder), HOUR)


IN_DEGREE_DISTRIBUTION_SERIES_SQL = SPINE_CTE + """,
snap AS (SELECT s.t, v.dst, count(*) AS d FROM spine s JOIN v ON v.t <= s.t GROUP BY s.t, v.dst),
dist AS (SELECT t, d AS degree, count(*) AS n FROM snap GROUP BY t, d)
SELECT t, degree, n, n::DOUBLE / sum(n) OVER (PARTITION BY t) AS p FROM dist
"""


def degree_stats_series(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, population deviation, max and min of the in-degrees of every snapshot."""
    return temporal.degree_stats_series(in_degree_distribution_series(spark, folder))


DEGREE_STATS_SERIES_SQL = SPINE_CTE + """,
snap AS (SELECT s.t, v.dst, count(*) AS d FROM spine s JOIN v ON v.t <= s.t GROUP BY s.t, v.dst)
SELECT t, count(*) AS n, avg(d) AS mean, stddev_pop(d) AS stdev, max(d) AS max, min(d) AS min
FROM snap GROUP BY t
"""


def graph_change_log(spark: SparkSession, folder: str, step: int = HOUR) -> DataFrame:
    """The log replayed as add-vertex and add-edge events in hourly steps."""
    return temporal.change_log(_valid(spark, folder), step)


GRAPH_CHANGE_LOG_SQL = """
WITH v AS (SELECT src, dst, ts FROM activity_log WHERE dst IS NOT NULL),
t0 AS (SELECT min(ts) AS t0 FROM v),
vs AS (SELECT id, min(ts) AS ts FROM (SELECT src AS id, ts FROM v UNION ALL SELECT dst, ts FROM v) GROUP BY id),
es AS (SELECT src, dst, min(ts) AS ts FROM v GROUP BY src, dst)
SELECT t0 + CAST(ceil((ts - t0) / 3600.0) AS BIGINT) * 3600 AS t, 'add_vertex' AS change, id AS src,
       CAST(NULL AS BIGINT) AS dst FROM vs, t0
UNION ALL
SELECT t0 + CAST(ceil((ts - t0) / 3600.0) AS BIGINT) * 3600, 'add_edge', src, dst FROM es, t0
"""


def adjacency_frames(spark: SparkSession, folder: str, bins: int = 500) -> DataFrame:
    """Per-step adjacency counts with ids scaled onto a ``bins x bins`` grid."""
    return temporal.adjacency_frames(_valid(spark, folder), HOUR, bins)


ADJACENCY_FRAMES_SQL = """
WITH v AS (SELECT src, dst, ts FROM activity_log WHERE dst IS NOT NULL),
p AS (SELECT min(ts) AS t0, least(min(src), min(dst)) AS lo, greatest(max(src), max(dst)) AS hi FROM v),
c AS (SELECT t0 + CAST(ceil((ts - t0) / 3600.0) AS BIGINT) * 3600 AS t,
        CASE WHEN hi = lo THEN 0 ELSE CAST(least(greatest(((src - lo)::HUGEINT * 500) // (hi - lo), 0), 499) AS INTEGER) END AS x,
        CASE WHEN hi = lo THEN 0 ELSE CAST(least(greatest(((dst - lo)::HUGEINT * 500) // (hi - lo), 0), 499) AS INTEGER) END AS y
      FROM v, p)
SELECT t, x, y, count(*) AS n FROM c GROUP BY t, x, y
"""


def kind_degree_distribution(spark: SparkSession, folder: str,
                             kinds: tuple[str, ...] = ("RT", "MT", "RE")) -> DataFrame:
    """In-degree distribution of the activity graph for each interaction kind."""
    v = tables.with_kind(_valid(spark, folder)).where(F.col("kind").isin(*kinds))
    per = v.groupBy("kind", "dst").agg(F.count(F.lit(1)).alias("degree"))
    counts = per.groupBy("kind", "degree").agg(F.count(F.lit(1)).alias("n"))
    totals = per.groupBy("kind").agg(F.count(F.lit(1)).alias("m"))
    return (counts.join(F.broadcast(totals), "kind")
            .select("kind", "degree", "n", (F.col("n") / F.col("m")).alias("p")))


KIND_DEGREE_DISTRIBUTION_SQL = """
WITH v AS (SELECT upper(trim(kind, ' \t')) AS kind, dst FROM activity_log WHERE dst IS NOT NULL),
per AS (SELECT kind, dst, count(*) AS degree FROM v WHERE kind IN ('RT', 'MT', 'RE') GROUP BY kind, dst),
c AS (SELECT kind, degree, count(*) AS n FROM per GROUP BY kind, degree)
SELECT kind, degree, n, n::DOUBLE / sum(n) OVER (PARTITION BY kind) AS p FROM c
"""


def follow_activity_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Share of actions of each kind that go from a user to someone the user follows."""
    v = tables.with_kind(_valid(spark, folder)).select("src", "dst", "kind")
    follows = tables.follow_edges(spark, folder).distinct().withColumn("_f", F.lit(1))
    flagged = v.join(follows, ["src", "dst"], "left")
    out = flagged.groupBy("kind").agg(F.count(F.lit(1)).alias("n_actions"),
                                      F.count("_f").alias("n_followed"))
    return out.select("kind", "n_actions", "n_followed",
                      (F.col("n_followed") / F.col("n_actions")).alias("share"))


FOLLOW_ACTIVITY_OVERLAP_SQL = """
WITH v AS (SELECT src, dst, upper(trim(kind, ' \t')) AS kind FROM activity_log WHERE dst IS NOT NULL),
f AS (SELECT DISTINCT src, dst FROM follow_edges)
SELECT v.kind, count(*) AS n_actions, count(f.src) AS n_followed,
       count(f.src)::DOUBLE / count(*) AS share
FROM v LEFT JOIN f ON v.src = f.src AND v.dst = f.dst GROUP BY v.kind
"""


def approx_hourly_distinct_actors(spark: SparkSession, folder: str,
                                  rsd: float = 0.01) -> DataFrame:
    """Estimated distinct acting users per hour (HyperLogLog++, ``rsd`` relative error).

    Each task keeps one small sketch per hour, so hot users and hot hours cost no
    more than a register update."""
    v = temporal.with_bucket(_valid(spark, folder), HOUR)
    return v.groupBy("t").agg(F.approx_count_distinct("src", rsd).cast("double").alias("n_actors"))


def clustering_series(spark: SparkSession, folder: str) -> DataFrame:
    """Mean local clustering coefficient of the cumulative activity graph at every hour."""
    return temporal.clustering_series(_valid(spark, folder), HOUR)


def component_series(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` largest weak components of the cumulative activity graph at every hour."""
    return history.component_series(spark, _valid(spark, folder), HOUR, k)


def path_length_series(spark: SparkSession, folder: str, k: int = 5, seed: str = "1") -> DataFrame:
    """Largest landmark mean distance of the cumulative activity graph at every hour."""
    return history.path_length_series(spark, _valid(spark, folder), HOUR, k, seed)
