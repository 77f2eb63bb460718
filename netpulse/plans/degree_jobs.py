"""Degree, size and per-account jobs over the follower graph and the activity graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netpulse.functions.columns import normalise_kind
from netpulse.graph import endpoints
from netpulse.operators.degrees import (dangling_ids, degree_distribution, degrees,
                                        graph_summary)
from netpulse.operators.topk import sample_vertices as sample_op
from netpulse.operators.topk import top_k
from netpulse.sources import tables


def follower_graph_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Size, density and in/out-degree statistics of the follower graph, one row."""
    return graph_summary(degrees(tables.follower_graph(spark, folder)))


FOLLOWER_GRAPH_SUMMARY_SQL = """
WITH e AS (SELECT src, dst FROM follow_edges),
ind AS (SELECT dst AS id, count(*) AS d FROM e GROUP BY dst),
outd AS (SELECT src AS id, count(*) AS d FROM e GROUP BY src),
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e)
SELECT (SELECT count(*) FROM v) AS n_vertices,
       (SELECT count(*) FROM e) AS n_edges,
       CASE WHEN (SELECT count(*) FROM v) >= 2 THEN
         (SELECT count(*) FROM e)::DOUBLE / ((SELECT count(*) FROM v)::DOUBLE * ((SELECT count(*) FROM v) - 1)) END AS density,
       (SELECT count(*) FROM ind) AS in_n, (SELECT avg(d) FROM ind) AS in_mean,
       (SELECT stddev_pop(d) FROM ind) AS in_stdev, (SELECT max(d) FROM ind) AS in_max,
       (SELECT min(d) FROM ind) AS in_min,
       (SELECT count(*) FROM outd) AS out_n, (SELECT avg(d) FROM outd) AS out_mean,
       (SELECT stddev_pop(d) FROM outd) AS out_stdev, (SELECT max(d) FROM outd) AS out_max,
       (SELECT min(d) FROM outd) AS out_min
"""


def follower_degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Share of follower-graph vertices with each total degree."""
    return degree_distribution(tables.follower_graph(spark, folder))


def _total_degree_sql(edges: str) -> str:
    return f"""
WITH e AS ({edges}),
deg AS (SELECT id, count(*) AS degree FROM
        (SELECT src AS id FROM e UNION ALL SELECT dst AS id FROM e) GROUP BY id)
"""


FOLLOWER_DEGREE_DISTRIBUTION_SQL = _total_degree_sql("SELECT src, dst FROM follow_edges") + """
SELECT degree, count(*) AS n, count(*)::DOUBLE / (SELECT count(*) FROM deg) AS p
FROM deg GROUP BY degree
"""

VALID_ACTIVITY_EDGES = "SELECT src, dst FROM activity_log WHERE dst IS NOT NULL"


def activity_degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Share of activity-graph vertices with each total degree (multigraph degree)."""
    return degree_distribution(tables.activity_graph(spark, folder))


ACTIVITY_DEGREE_DISTRIBUTION_SQL = _total_degree_sql(VALID_ACTIVITY_EDGES) + """
SELECT degree, count(*) AS n, count(*)::DOUBLE / (SELECT count(*) FROM deg) AS p
FROM deg GROUP BY degree
"""


def vertex_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """In-, out- and total degree of every activity-graph vertex, repeats counted."""
    return degrees(tables.activity_graph(spark, folder)).select(
        "id", "in_degree", "out_degree", "degree")


VERTEX_DEGREES_SQL = f"""
WITH e AS ({VALID_ACTIVITY_EDGES}),
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
i AS (SELECT dst AS id, count(*) AS c FROM e GROUP BY dst),
o AS (SELECT src AS id, count(*) AS c FROM e GROUP BY src)
SELECT v.id, coalesce(i.c, 0) AS in_degree, coalesce(o.c, 0) AS out_degree,
       coalesce(i.c, 0) + coalesce(o.c, 0) AS degree
FROM v LEFT JOIN i ON v.id = i.id LEFT JOIN o ON v.id = o.id
"""


def activity_top_in_degree(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` most targeted users of the activity log, ties by ascending id."""
    deg = degrees(tables.activity_graph(spark, folder)).where(F.col("in_degree") > 0)
    top = top_k(deg, k, [F.desc("in_degree"), F.asc("id")])
    return top.select("rank", "id", "in_degree")


ACTIVITY_TOP_IN_DEGREE_SQL = f"""
WITH e AS ({VALID_ACTIVITY_EDGES}),
i AS (SELECT dst AS id, count(*) AS in_degree FROM e GROUP BY dst)
SELECT CAST(row_number() OVER (ORDER BY in_degree DESC, id) AS INTEGER) AS rank, id, in_degree
FROM i ORDER BY in_degree DESC, id LIMIT 5
"""


def kind_top_in_degree(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` most targeted users of each interaction kind, ties by ascending id: whom people
    retweet, mention and reply to.  Rows without a known kind don't count."""
    actions = tables.valid_actions(tables.activity_log(spark, folder))
    targeted = (actions.groupBy(normalise_kind("kind").alias("kind"), F.col("dst").alias("id"))
                .agg(F.count(F.lit(1)).alias("in_degree")).where(F.col("kind").isin("RT", "MT", "RE")))
    place = F.row_number().over(Window.partitionBy("kind").orderBy(F.desc("in_degree"), "id"))
    return targeted.withColumn("rank", place).where(F.col("rank") <= k).select("kind", "rank", "id", "in_degree")


KIND_TOP_IN_DEGREE_SQL = """
WITH i AS (SELECT upper(trim(kind, ' ' || chr(9))) AS kind, dst AS id, count(*) AS in_degree
           FROM activity_log WHERE dst IS NOT NULL GROUP BY 1, 2)
SELECT kind, CAST(row_number() OVER (PARTITION BY kind ORDER BY in_degree DESC, id) AS INTEGER) AS rank, id, in_degree
FROM i WHERE kind IN ('RT', 'MT', 'RE') QUALIFY rank <= 5
"""


def activity_graph_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Every id that appears as actor or target of a valid action."""
    return endpoints(tables.activity_graph(spark, folder).edges)


ACTIVITY_GRAPH_VERTICES_SQL = f"""
WITH e AS ({VALID_ACTIVITY_EDGES}) SELECT src AS id FROM e UNION SELECT dst FROM e
"""


def edge_endpoint_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Every follower edge with the total degrees of both its ends."""
    g = tables.follower_graph(spark, folder)
    deg = degrees(g).select("id", "degree")
    s = deg.select(F.col("id").alias("src"), F.col("degree").alias("src_degree"))
    d = deg.select(F.col("id").alias("dst"), F.col("degree").alias("dst_degree"))
    return g.edges.join(s, "src").join(d, "dst").select("src", "dst", "src_degree", "dst_degree")


EDGE_ENDPOINT_DEGREES_SQL = _total_degree_sql("SELECT src, dst FROM follow_edges") + """
SELECT e.src, e.dst, a.degree AS src_degree, b.degree AS dst_degree
FROM e JOIN deg a ON e.src = a.id JOIN deg b ON e.dst = b.id
"""


def follower_hub_subgraph(spark: SparkSession, folder: str, min_degree: int = 150) -> DataFrame:
    """Follower edges whose two ends both have total degree ``>= min_degree`` in the
    whole graph (one pass)."""
    from netpulse.operators.subgraph import degree_subgraph
    return degree_subgraph(tables.follower_graph(spark, folder), min_degree).edges


FOLLOWER_HUB_SUBGRAPH_SQL = _total_degree_sql("SELECT src, dst FROM follow_edges") + """
SELECT e.src, e.dst FROM e
WHERE e.src IN (SELECT id FROM deg WHERE degree >= 150)
  AND e.dst IN (SELECT id FROM deg WHERE degree >= 150)
"""


def account_degree_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: followers, followings, actions made and actions received.

    All four counts come from one aggregate over the endpoint rows of both
    tables, then one join to the accounts."""
    f = tables.follow_edges(spark, folder)
    a = tables.valid_actions(tables.activity_log(spark, folder))

    def side(df, col, name):
        return df.select(F.col(col).alias("id"), F.lit(name).alias("side"))
    rows = (side(f, "dst", "followers").unionByName(side(f, "src", "following"))
            .unionByName(side(a, "src", "actions")).unionByName(side(a, "dst", "targeted")))
    names = ["followers", "following", "actions", "targeted"]
    counts = rows.groupBy("id").agg(*[F.count(F.when(F.col("side") == n, 1)).alias(n) for n in names])
    acc = tables.accounts(spark, folder).select(F.col("user_id").alias("id")).distinct()
    out = acc.join(counts, "id", "left")
    return out.select(F.col("id").alias("user_id"),
                      *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names])


ACCOUNT_DEGREE_PROFILE_SQL = """
WITH a AS (SELECT src, dst FROM activity_log WHERE dst IS NOT NULL)
SELECT u.user_id,
  coalesce((SELECT count(*) FROM follow_edges f WHERE f.dst = u.user_id), 0) AS followers,
  coalesce((SELECT count(*) FROM follow_edges f WHERE f.src = u.user_id), 0) AS following,
  coalesce((SELECT count(*) FROM a WHERE a.src = u.user_id), 0) AS actions,
  coalesce((SELECT count(*) FROM a WHERE a.dst = u.user_id), 0) AS targeted
FROM (SELECT DISTINCT user_id FROM accounts) u
"""


def dangling_activity_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids acting or targeted in the log that are missing from the accounts table."""
    a = tables.valid_actions(tables.activity_log(spark, folder))
    known = tables.accounts(spark, folder).select(F.col("user_id").alias("id"))
    return dangling_ids(a, known)


DANGLING_ACTIVITY_IDS_SQL = f"""
WITH e AS ({VALID_ACTIVITY_EDGES}),
t AS (SELECT src AS id FROM e UNION ALL SELECT dst FROM e WHERE dst <> src)
SELECT id, count(*) AS n_rows FROM t
WHERE id NOT IN (SELECT user_id FROM accounts WHERE user_id IS NOT NULL)
GROUP BY id
"""


def sample_vertices(spark: SparkSession, folder: str, k: int = 100, seed: str = "1") -> DataFrame:
    """A reproducible uniform sample of ``k`` follower-graph vertices."""
    return sample_op(tables.follower_graph(spark, folder).vertices, k, seed)


SAMPLE_VERTICES_SQL = """
WITH v AS (SELECT src AS id FROM follow_edges UNION SELECT dst FROM follow_edges)
SELECT CAST(row_number() OVER (ORDER BY md5('1:' || CAST(id AS VARCHAR)), id) - 1 AS BIGINT) AS iteration, id
FROM v ORDER BY md5('1:' || CAST(id AS VARCHAR)), id LIMIT 100
"""


def approx_degree_quantiles(spark: SparkSession, folder: str,
                            qs: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999),
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of follower-graph total degree.

    ``percentile_approx`` keeps a mergeable quantile summary per task; its rank
    error is at most ``1 / accuracy`` of the vertex count (0.01% by default)."""
    deg = degrees(tables.follower_graph(spark, folder))
    values = deg.agg(F.percentile_approx("degree", list(qs), accuracy).alias("v"))
    pairs = values.select(F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                                                 F.col("v").alias("degree"))).alias("p"))
    return pairs.select(F.col("p.q").cast("double").alias("q"), F.col("p.degree").cast("long").alias("degree"))


def follower_degree_assortativity(spark: SparkSession, folder: str) -> DataFrame:
    """Degree assortativity of the follower graph: the Pearson correlation of the total
    degrees at the two ends of every follow row (repeats and self-loops kept).

    Positive when popular users follow popular users.  Null when either end's
    degree is constant."""
    e = edge_endpoint_degrees(spark, folder).select(F.col("src_degree").cast("double").alias("a"),
                                                    F.col("dst_degree").cast("double").alias("b"))
    m = e.agg(F.count(F.lit(1)).alias("n_edges"), F.covar_pop("a", "b").alias("cov"),
              F.stddev_pop("a").alias("sa"), F.stddev_pop("b").alias("sb"))
    r = F.when((F.col("sa") > 0) & (F.col("sb") > 0), F.col("cov") / (F.col("sa") * F.col("sb")))
    return m.select("n_edges", r.alias("assortativity"))


FOLLOWER_DEGREE_ASSORTATIVITY_SQL = _total_degree_sql("SELECT src, dst FROM follow_edges") + """,
x AS (SELECT a.degree::DOUBLE AS a, b.degree::DOUBLE AS b FROM e JOIN deg a ON e.src = a.id JOIN deg b ON e.dst = b.id)
SELECT count(*) AS n_edges,
       CASE WHEN stddev_pop(a) > 0 AND stddev_pop(b) > 0 THEN covar_pop(a, b) / (stddev_pop(a) * stddev_pop(b)) END
       AS assortativity FROM x
"""


def activity_reciprocity(spark: SparkSession, folder: str) -> DataFrame:
    """Per normalised kind (null and unknown codes as their own groups): distinct
    directed pairs between two different users, how many of them also occur
    reversed with the same kind, and that share."""
    from netpulse.sources.tables import valid_actions, with_kind
    v = with_kind(valid_actions(tables.activity_log(spark, folder)))
    pairs = v.where(F.col("src") != F.col("dst")).select("kind", "src", "dst").distinct()
    rev = pairs.select(F.col("kind").alias("_k"), F.col("dst").alias("_s"), F.col("src").alias("_d"),
                       F.lit(1).alias("_r"))
    cond = (F.col("kind").eqNullSafe(F.col("_k")) & (F.col("src") == F.col("_s"))
            & (F.col("dst") == F.col("_d")))
    j = pairs.join(rev, cond, "left").select("kind", "_r")
    out = j.groupBy("kind").agg(F.count(F.lit(1)).alias("n_pairs"), F.count("_r").alias("n_reciprocated"))
    return out.select("kind", "n_pairs", "n_reciprocated",
                      (F.col("n_reciprocated") / F.col("n_pairs")).alias("share"))


ACTIVITY_RECIPROCITY_SQL = """
WITH p AS (SELECT DISTINCT upper(trim(kind, ' ' || chr(9))) AS kind, src, dst FROM activity_log
           WHERE dst IS NOT NULL AND src <> dst)
SELECT p.kind, count(*) AS n_pairs, count(q.src) AS n_reciprocated, count(q.src)::DOUBLE / count(*) AS share
FROM p LEFT JOIN p q ON q.src = p.dst AND q.dst = p.src AND q.kind IS NOT DISTINCT FROM p.kind
GROUP BY p.kind
"""
