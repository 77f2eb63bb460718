"""Jobs on how acting spreads along the follower graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netpulse.operators import spread
from netpulse.sources import tables


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, "activity_log").where("dst IS NOT NULL")


def activation_by_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """How likely users are to start acting once so many of the accounts they follow have acted."""
    return spread.activation_by_exposure(_valid(spark, folder), tables.follow_edges(spark, folder))


ACTIVATION_BY_EXPOSURE_SQL = """
WITH s AS (SELECT src AS id, min(ts) AS start FROM activity_log WHERE dst IS NOT NULL GROUP BY src),
f AS (SELECT DISTINCT src, dst FROM follow_edges),
u AS (SELECT src AS id FROM f UNION SELECT dst FROM f UNION SELECT id FROM s),
x AS (SELECT u.id, any_value(own.start) AS start,
             count(*) FILTER (seen.start IS NOT NULL AND (own.start IS NULL OR seen.start < own.start)) AS exposure
      FROM u LEFT JOIN s own ON own.id = u.id LEFT JOIN f ON f.src = u.id LEFT JOIN s seen ON seen.id = f.dst GROUP BY u.id),
e AS (SELECT exposure, count(*) AS n, count(start) AS n_activated FROM x GROUP BY exposure),
r AS (SELECT exposure, sum(n) OVER (ORDER BY exposure DESC)::BIGINT AS n_exposed, n_activated FROM e)
SELECT exposure, n_exposed, n_activated, n_activated::DOUBLE / n_exposed AS rate FROM r
"""


def activation_cascades(spark: SparkSession, folder: str) -> DataFrame:
    """Each acting user's place in a cascade, and how many users it set off."""
    return spread.activation_cascades(spark, _valid(spark, folder), tables.follow_edges(spark, folder))
