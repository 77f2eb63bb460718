import numpy as np
import pytest

from netpulse.graph import Graph
from netpulse.operators import cores
from netpulse.operators.components import connected_components
from netpulse.operators.cores import exact_coreness, k_shell
from netpulse.operators.pagerank import pagerank
from tests import brute
from tests.graphs import GOLDEN, edges_df, random_multigraph

# Expected values from the hand-drawn shapes, in ascending vertex id.
SHELL = {"star": [2, 1, 1, 1, 1], "cascade": [2, 2, 2, 1, 1, 1],
         "mutual": [2, 2, 2, 3, 1, 3], "messy": [4, 4, 4, 1, 1, 1]}
CORE = {"star": [1] * 5, "cascade": [1] * 6, "mutual": [2, 2, 2, 2, 1, 2],
        "messy": [2, 2, 2, 1, 1, 1]}
PR1 = {"star": 0.8547, "cascade": 2.3519, "mutual": 2.0816, "messy": 1.3814}


def _as_dict(df, key, val):
    return {r[key]: r[val] for r in df.collect()}


@pytest.mark.parametrize("name", sorted(GOLDEN))
def test_golden_shells_and_cores(spark, name):
    g = Graph.from_edges(edges_df(spark, GOLDEN[name]))
    shell = _as_dict(k_shell(spark, g), "id", "shell")
    core = _as_dict(exact_coreness(spark, g), "id", "core")
    ids = sorted(shell)
    assert [shell[i] for i in ids] == SHELL[name]
    assert [core[i] for i in ids] == CORE[name]


@pytest.mark.parametrize("name", sorted(GOLDEN))
def test_golden_pagerank(spark, name):
    g = Graph.from_edges(edges_df(spark, GOLDEN[name]))
    pr = _as_dict(pagerank(spark, g), "id", "rank")
    assert abs(pr[1] - PR1[name]) / PR1[name] < 0.01
    assert abs(sum(pr.values()) - len(pr)) < 1e-9


def test_single_vertex_graph(spark):
    g = Graph(edges_df(spark, []), spark.createDataFrame([(1,)], "id long"))
    assert _as_dict(k_shell(spark, g), "id", "shell") == {1: 0}
    assert _as_dict(connected_components(spark, g), "id", "component") == {1: 1}


@pytest.mark.parametrize("ends_at_once", [40, 10_000])
def test_shells_and_cores_do_not_depend_on_the_number_of_parts(spark, ends_at_once, monkeypatch):
    monkeypatch.setattr(cores, "ENDS_AT_ONCE", ends_at_once)
    edges = random_multigraph(21, n=40, m=160)
    g = Graph.from_edges(edges_df(spark, edges))
    assert _as_dict(k_shell(spark, g), "id", "shell") == brute.k_shell(edges)
    coreness = brute.coreness(edges)
    assert _as_dict(exact_coreness(spark, g), "id", "core") == {v: coreness.get(v, 0) for v in brute.vertices(edges)}


def test_a_round_of_levels_takes_few_jobs(spark):
    """On a path, levels are lowered from both ends, one vertex further in each round."""
    edges = [(i + 1, i) for i in range(30)]
    spark.sparkContext.setJobGroup("core rounds", "core numbers of a path")
    try:
        core = _as_dict(exact_coreness(spark, Graph.from_edges(edges_df(spark, edges))), "id", "core")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert core == {v: 1 for v in range(31)}
    assert 15 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("core rounds")) < 60


def test_long_path_components(spark):
    edges = [(i + 1, i) for i in range(60)] + [(100, 101), (102, 101)]
    g = Graph.from_edges(edges_df(spark, edges))
    assert _as_dict(connected_components(spark, g), "id", "component") == brute.components(edges)


def test_hub_subgraph_keeps_isolated_hubs(spark):
    from netpulse.operators.subgraph import degree_subgraph
    edges = GOLDEN["messy"]
    sub = degree_subgraph(Graph.from_edges(edges_df(spark, edges)), 4)
    assert sorted(r["id"] for r in sub.vertices.collect()) == [1, 2, 3]
    kept = sorted((r["src"], r["dst"]) for r in sub.edges.collect())
    assert kept == sorted(e for e in edges if e[0] in (1, 2, 3) and e[1] in (1, 2, 3))
    assert _as_dict(k_shell(spark, sub), "id", "shell") == brute.k_shell(kept, [1, 2, 3])


def test_fill_grid_is_dense(spark):
    from netpulse.operators.grid import fill_grid
    df = spark.createDataFrame([(1, 2, 5), (3, 4, 1)], "degree long, shell long, n long")
    rows = {(r["degree"], r["shell"]): r["n"] for r in fill_grid(df, "degree", "shell", "n").collect()}
    assert len(rows) == 9 and rows[(1, 2)] == 5 and rows[(3, 4)] == 1 and sum(rows.values()) == 6


def test_round_limit_raises(spark):
    from netpulse.operators.iterate import RoundLimitReached
    edges = [(i + 1, i) for i in range(40)]
    g = Graph.from_edges(edges_df(spark, edges))
    with pytest.raises(RoundLimitReached):
        connected_components(spark, g, max_rounds=1)


def test_edges_stay_where_they_are(spark):
    """Hubs are spread over parts, every edge is met once, and the plan moves values only."""
    from netpulse.operators.adjacency import PlacedEdges

    rows = [(0, i) for i in range(250)] + [(i, 0) for i in range(1, 60)] + [(7, i) for i in range(100, 130)]
    placed = PlacedEdges(spark, spark.createDataFrame(rows, "src long, dst long"), "src", "dst", hub_edges=50)
    assert placed.edges.where("src = 0").select("part").distinct().count() == 5
    values = spark.range(300).selectExpr("id AS src", "id * 2 AS value")
    met = placed.meet(values)
    assert sorted((r.src, r.dst, r.value) for r in met.collect()) == sorted((a, b, 2 * a) for a, b in rows)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = placed.meet(values)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    scan = next(i for i, line in enumerate(plan.splitlines()) if "InMemoryTableScan" in line)
    above = [line for line in plan.splitlines()[:scan]][-2:]
    assert not any("Exchange" in line for line in above), plan
    placed.release()
