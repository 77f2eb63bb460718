"""Structural jobs: shells, cores, components, PageRank and clustering of the
follower graph and the activity graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.graph import Graph
from netpulse.operators import clustering as cl
from netpulse.operators.components import component_sizes, component_summary, connected_components
from netpulse.operators.cores import exact_coreness as exact_core_op
from netpulse.operators.cores import k_shell
from netpulse.operators.degrees import degrees, distribution, graph_summary
from netpulse.operators.grid import fill_grid
from netpulse.operators.pagerank import pagerank
from netpulse.operators.subgraph import degree_subgraph
from netpulse.operators.topk import top_k
from netpulse.sources import tables

# -- shells and cores -------------------------------------------------------------


def follower_k_shells(spark: SparkSession, folder: str) -> DataFrame:
    """Shell index of every follower-graph vertex by one-pass-per-k peeling."""
    return k_shell(spark, tables.follower_graph(spark, folder))


def activity_k_shells(spark: SparkSession, folder: str) -> DataFrame:
    """Shell index of every activity-graph vertex by peeling on multigraph degree."""
    return k_shell(spark, tables.activity_graph(spark, folder))


def hub_subgraph_k_shells(spark: SparkSession, folder: str, min_degree: int = 150) -> DataFrame:
    """Shells computed inside the subgraph of follower hubs (total degree >= ``min_degree``)."""
    return k_shell(spark, degree_subgraph(tables.follower_graph(spark, folder), min_degree))


def follower_shell_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Share of follower-graph vertices in each shell."""
    return distribution(follower_k_shells(spark, folder), "shell")


def activity_shell_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Share of activity-graph vertices in each shell."""
    return distribution(activity_k_shells(spark, folder), "shell")


def activity_top_shells(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` innermost activity-graph users: highest shell first, ties by ascending id."""
    return top_k(activity_k_shells(spark, folder), k, [F.desc("shell"), F.asc("id")])


def _degree_shell(spark: SparkSession, folder: str) -> DataFrame:
    g = tables.follower_graph(spark, folder)
    return degrees(g).select("id", "degree").join(k_shell(spark, g), "id")


def follower_degree_shell_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Joint histogram of total degree and shell over the follower graph."""
    return _degree_shell(spark, folder).groupBy("degree", "shell").agg(F.count(F.lit(1)).alias("n"))


def fill_degree_shell_grid(spark: SparkSession, folder: str) -> DataFrame:
    """The degree-by-shell histogram made dense between the observed extremes."""
    return fill_grid(follower_degree_shell_counts(spark, folder), "degree", "shell", "n")


def exact_coreness(spark: SparkSession, folder: str) -> DataFrame:
    """Textbook core number of every follower-graph vertex (simple undirected graph)."""
    return exact_core_op(spark, tables.follower_graph(spark, folder))


# -- components ---------------------------------------------------------------------


def follower_components(spark: SparkSession, folder: str) -> DataFrame:
    """Weak components of the follower graph and their sizes."""
    return component_sizes(connected_components(spark, tables.follower_graph(spark, folder)))


def activity_components(spark: SparkSession, folder: str) -> DataFrame:
    """Weak components of the activity graph and their sizes."""
    return component_sizes(connected_components(spark, tables.activity_graph(spark, folder)))


def activity_component_summary(spark: SparkSession, folder: str) -> DataFrame:
    """How fragmented the activity graph is: its component count and the largest one's share."""
    return component_summary(activity_components(spark, folder))


def largest_components(spark: SparkSession, folder: str, k: int = 1) -> DataFrame:
    """The ``k`` largest weak components of the activity graph with their vertex share."""
    sizes = activity_components(spark, folder)
    total = sizes.agg(F.sum("size")).scalar()
    top = top_k(sizes, k, [F.desc("size"), F.asc("component")])
    return top.select("rank", "component", "size", (F.col("size") / total).alias("share"))


# -- PageRank ---------------------------------------------------------------------------


def activity_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of the activity multigraph, tolerance 1e-4, scaled to sum to the vertex count."""
    return pagerank(spark, tables.activity_graph(spark, folder), tol=1e-4)


def activity_top_pagerank(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` most influential activity-graph users by PageRank."""
    top = top_k(activity_pagerank(spark, folder), k, [F.desc("rank"), F.asc("id")], "position")
    return top.select("position", "id", "rank")


def kind_pagerank(spark: SparkSession, folder: str, kind: str = "RT") -> DataFrame:
    """PageRank of the activity graph restricted to one normalised interaction kind."""
    return pagerank(spark, tables.activity_graph(spark, folder, kind=kind), tol=1e-4)


# -- clustering ---------------------------------------------------------------------------


def triangle_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Triangles through every follower-graph vertex (simple undirected graph)."""
    return cl.triangle_count(tables.follower_graph(spark, folder))


def local_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """Multigraph and simple-graph clustering coefficients of every follower-graph vertex."""
    return cl.local_clustering(tables.follower_graph(spark, folder))


def follower_clustering_by_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Mean local clustering coefficient per total degree, C(k), of the follower graph."""
    return cl.clustering_by_degree(local_clustering(spark, folder))


def activity_clustering_by_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Mean local clustering coefficient per total degree, C(k), of the activity graph."""
    return cl.clustering_by_degree(cl.local_clustering(tables.activity_graph(spark, folder)))


def top_clustering(g: Graph, k: int) -> DataFrame:
    """``(rank, id, coefficient)``: the ``k`` highest coefficients, compared as exact
    fractions, ties by ascending id."""
    lc = cl.local_clustering(g)
    keys = cl.exact_ratio_key(F.col("triangles"), F.col("degree"))
    keyed = lc.select("id", "coefficient", *[kc.alias(f"_k{i}") for i, kc in enumerate(keys)])
    order = [F.desc("_k0"), F.desc("_k1"), F.desc("_k2"), F.asc("id")]
    return top_k(keyed, k, order).select("rank", "id", "coefficient")


def activity_top_clustering(spark: SparkSession, folder: str, k: int = 50_000) -> DataFrame:
    """The ``k`` activity-graph users with the highest local clustering coefficient."""
    return top_clustering(tables.activity_graph(spark, folder), k)


def activity_graph_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Size, density, in/out-degree statistics and mean clustering of the activity graph."""
    g = tables.activity_graph(spark, folder)
    summary = graph_summary(degrees(g))
    avg = cl.average_clustering(cl.local_clustering(g)).scalar()
    return summary.withColumn("avg_clustering", avg)


# -- reference SQL --------------------------------------------------------------------------

def _simple_graph_sql(edges: str) -> str:
    return f"""
WITH e AS ({edges}),
p AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM e WHERE src <> dst),
nb AS (SELECT a AS x, b AS y FROM p UNION ALL SELECT b, a FROM p),
tri AS (SELECT p1.a, p1.b, p2.b AS c FROM p p1 JOIN p p2 ON p1.a = p2.a AND p1.b < p2.b
        JOIN p p3 ON p3.a = p1.b AND p3.b = p2.b),
corner AS (SELECT a AS id FROM tri UNION ALL SELECT b FROM tri UNION ALL SELECT c FROM tri),
t AS (SELECT id, count(*) AS triangles FROM corner GROUP BY id),
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
deg AS (SELECT id, count(*) AS degree FROM (SELECT src AS id FROM e UNION ALL SELECT dst FROM e) GROUP BY id),
s AS (SELECT x AS id, count(*) AS s FROM nb GROUP BY x),
lc AS (SELECT v.id, coalesce(deg.degree, 0) AS degree, coalesce(t.triangles, 0) AS triangles,
         CASE WHEN coalesce(deg.degree, 0) >= 2 THEN 2.0 * coalesce(t.triangles, 0) / (deg.degree::DOUBLE * (deg.degree - 1)) ELSE 0.0 END AS coefficient,
         CASE WHEN coalesce(s.s, 0) >= 2 THEN 2.0 * coalesce(t.triangles, 0) / (s.s::DOUBLE * (s.s - 1)) ELSE 0.0 END AS simple_coefficient
       FROM v LEFT JOIN deg ON v.id = deg.id LEFT JOIN t ON v.id = t.id LEFT JOIN s ON v.id = s.id)
"""


FOLLOW_EDGES = "SELECT src, dst FROM follow_edges"
ACTIVITY_EDGES = "SELECT src, dst FROM activity_log WHERE dst IS NOT NULL"

TRIANGLE_COUNTS_SQL = _simple_graph_sql(FOLLOW_EDGES) + "SELECT id, triangles FROM lc"
LOCAL_CLUSTERING_SQL = _simple_graph_sql(FOLLOW_EDGES) + \
    "SELECT id, degree, triangles, coefficient, simple_coefficient FROM lc"
FOLLOWER_CLUSTERING_BY_DEGREE_SQL = _simple_graph_sql(FOLLOW_EDGES) + \
    "SELECT degree, avg(coefficient) AS avg_coefficient FROM lc GROUP BY degree"
ACTIVITY_CLUSTERING_BY_DEGREE_SQL = _simple_graph_sql(ACTIVITY_EDGES) + \
    "SELECT degree, avg(coefficient) AS avg_coefficient FROM lc GROUP BY degree"
# Orders by the double coefficient; it equals the exact-fraction order whenever no
# two distinct fractions round to the same double.
ACTIVITY_TOP_CLUSTERING_SQL = _simple_graph_sql(ACTIVITY_EDGES) + """
, ranked AS (SELECT id, coefficient, triangles, degree FROM lc)
SELECT CAST(row_number() OVER (ORDER BY coefficient DESC, id) AS INTEGER) AS rank, id, coefficient
FROM ranked ORDER BY coefficient DESC, id LIMIT 50000
"""
ACTIVITY_GRAPH_SUMMARY_SQL = _simple_graph_sql(ACTIVITY_EDGES) + """,
ind AS (SELECT dst AS id, count(*) AS d FROM e GROUP BY dst),
outd AS (SELECT src AS id, count(*) AS d FROM e GROUP BY src)
SELECT (SELECT count(*) FROM v) AS n_vertices, (SELECT count(*) FROM e) AS n_edges,
  CASE WHEN (SELECT count(*) FROM v) >= 2 THEN (SELECT count(*) FROM e)::DOUBLE /
    ((SELECT count(*) FROM v)::DOUBLE * ((SELECT count(*) FROM v) - 1)) END AS density,
  (SELECT count(*) FROM ind) AS in_n, (SELECT avg(d) FROM ind) AS in_mean,
  (SELECT stddev_pop(d) FROM ind) AS in_stdev, (SELECT max(d) FROM ind) AS in_max, (SELECT min(d) FROM ind) AS in_min,
  (SELECT count(*) FROM outd) AS out_n, (SELECT avg(d) FROM outd) AS out_mean,
  (SELECT stddev_pop(d) FROM outd) AS out_stdev, (SELECT max(d) FROM outd) AS out_max, (SELECT min(d) FROM outd) AS out_min,
  (SELECT avg(coefficient) FROM lc) AS avg_clustering
"""


# -- null model -------------------------------------------------------------------------------


def null_model_clustering(spark: SparkSession, folder: str, seed: int = 1) -> DataFrame:
    """Mean clustering of R-MAT graphs with as many vertices and distinct directed
    pairs as the follower and the activity graph, beside each observed mean.

    ``(graph, n, m, avg_coefficient, observed_avg_coefficient)``."""
    from netpulse.sources.generators import rmat_edges
    rows = []
    for name, g in (("follower", tables.follower_graph(spark, folder)),
                    ("activity", tables.activity_graph(spark, folder))):
        n = g.vertices.count()
        m = g.edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct().count()
        observed = cl.average_clustering(cl.local_clustering(g)).first()[0]
        model = Graph.from_edges(rmat_edges(spark, n, m, seed))
        avg = cl.average_clustering(cl.local_clustering(model)).first()[0]
        rows.append((name, n, m, avg, observed))
    return spark.createDataFrame(rows, "graph string, n long, m long, avg_coefficient double, "
                                       "observed_avg_coefficient double")
