from collections import Counter

import duckdb
import pytest

from netpulse.plans import structure_jobs as j
from tests import brute
from tests.compare import assert_frames_match, duck, spark_pdf

SQL_CASES = [
    (j.triangle_counts, j.TRIANGLE_COUNTS_SQL),
    (j.local_clustering, j.LOCAL_CLUSTERING_SQL),
    (j.follower_clustering_by_degree, j.FOLLOWER_CLUSTERING_BY_DEGREE_SQL),
    (j.activity_clustering_by_degree, j.ACTIVITY_CLUSTERING_BY_DEGREE_SQL),
    (j.activity_graph_summary, j.ACTIVITY_GRAPH_SUMMARY_SQL),
    (j.activity_top_clustering, j.ACTIVITY_TOP_CLUSTERING_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_reference_sql(spark, sf0001, job, sql):
    assert_frames_match(spark_pdf(job(spark, sf0001)), duck(sf0001, sql))


def _edges(folder, table):
    where = " WHERE dst IS NOT NULL" if table == "activity_log" else ""
    return duckdb.connect().execute(
        f"SELECT src, dst FROM read_parquet('{folder}/{table}.parquet'){where}").fetchall()


def test_shells_and_components_match_brute_force(spark, odd):
    fol, act = _edges(odd, "follow_edges"), _edges(odd, "activity_log")
    got = {r["id"]: r["shell"] for r in j.follower_k_shells(spark, odd).collect()}
    assert got == brute.k_shell(fol)
    got = {r["id"]: r["shell"] for r in j.activity_k_shells(spark, odd).collect()}
    assert got == brute.k_shell(act)
    sizes = {r["component"]: r["size"] for r in j.activity_components(spark, odd).collect()}
    assert sizes == dict(Counter(brute.components(act).values()))


def test_activity_shells_and_summary_match_brute_force(spark, odd):
    act = _edges(odd, "activity_log")
    shells = brute.k_shell(act)
    dist = {r["shell"]: r["p"] for r in j.activity_shell_distribution(spark, odd).collect()}
    assert dist == pytest.approx({s: n / len(shells) for s, n in Counter(shells.values()).items()})
    top = [(r["rank"], r["id"], r["shell"]) for r in j.activity_top_shells(spark, odd).collect()]
    innermost = sorted(shells.items(), key=lambda item: (-item[1], item[0]))[:5]
    assert top == [(i + 1, v, s) for i, (v, s) in enumerate(innermost)]
    sizes = Counter(brute.components(act).values())
    n, largest = sum(sizes.values()), max(sizes.values())
    row = j.activity_component_summary(spark, odd).first()
    assert tuple(row) == pytest.approx((n, len(sizes), len(sizes) / n, largest, largest / n))


def test_top_clustering_orders_exact_fractions(spark):
    from netpulse.graph import Graph
    from tests.graphs import GOLDEN, edges_df
    g = Graph.from_edges(edges_df(spark, GOLDEN["messy"]))
    top = [(r["rank"], r["id"]) for r in j.top_clustering(g, 4).collect()]
    assert top == [(1, 1), (2, 2), (3, 3), (4, 4)]


def test_pagerank_sums_to_vertex_count(spark, sf0001):
    pr = spark_pdf(j.activity_pagerank(spark, sf0001))
    assert abs(pr["rank"].sum() - len(pr)) < 1e-6
    want = brute.pagerank(_edges(sf0001, "activity_log"))
    got = dict(zip(pr["id"], pr["rank"]))
    assert all(abs(got[v] - want[v]) / want[v] < 0.01 for v in want)
