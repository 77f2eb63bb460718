from collections import Counter, defaultdict

import pytest

from netpulse.graph import Graph
from netpulse.operators import flow as fl
from tests import brute
from tests.graphs import edges_df, random_multigraph

CANCEL = [(1, 2), (2, 3), (3, 8), (2, 4), (4, 5), (5, 8), (1, 6), (6, 7), (7, 3)]


def _cap(spark, rows):
    return spark.createDataFrame(rows, "src long, dst long, capacity long")


def _check_flow(edges_cap, rows, s, t, value):
    out, inn = defaultdict(int), defaultdict(int)
    for r in rows:
        assert 0 <= r["flow"] <= r["capacity"]
        out[r["src"]] += r["flow"]
        inn[r["dst"]] += r["flow"]
    pos = {(r["src"], r["dst"]) for r in rows if r["flow"] > 0}
    assert not any((b, a) in pos for a, b in pos)
    for v in set(out) | set(inn):
        if v not in (s, t):
            assert out[v] == inn[v]
    assert out[s] - inn[s] == value


def test_cancel_network_undoes_flow(spark):
    cap = _cap(spark, [(a, b, 1) for a, b in CANCEL])
    res = fl.max_flow(spark, cap, 1, 8)
    assert res.value == 2 and res.converged
    rows = fl.edge_flows(cap, res.flow).collect()
    _check_flow(CANCEL, rows, 1, 8, 2)
    assert {(r["src"], r["dst"]): r["flow"] for r in rows}[(2, 3)] == 0


def test_widest_first_path(spark):
    cap = _cap(spark, [(1, 2, 1), (2, 4, 1), (1, 3, 5), (3, 4, 5)])
    path, b = fl.shortest_path(spark, cap, 1, 4)
    assert path == [1, 3, 4] and b == 5
    assert fl.max_flow(spark, cap, 1, 4).value == 6


def test_cap_reports_not_converged(spark):
    cap = _cap(spark, [(a, b, 1) for a, b in CANCEL])
    res = fl.max_flow(spark, cap, 1, 8, enough=1)
    assert res.value == 1 and not res.converged


@pytest.mark.parametrize("seed", [11, 12])
def test_random_flows_match_brute_force(spark, seed):
    edges = random_multigraph(seed, n=12, m=45)
    cap_d = Counter((a, b) for a, b in edges if a != b)
    cap = fl.capacities(Graph.from_edges(edges_df(spark, edges)))
    s, t = 1, 0
    res = fl.max_flow(spark, cap, s, t)
    assert res.value == brute.max_flow(cap_d, s, t)
    _check_flow(cap_d, fl.edge_flows(cap, res.flow).collect(), s, t, res.value)


def test_same_or_missing_vertex_gives_zero(spark):
    cap = _cap(spark, [(1, 2, 1)])
    assert fl.max_flow(spark, cap, 1, 1).value == 0
    assert fl.max_flow(spark, cap, 1, 99).value == 0


def test_searches_do_not_follow_the_flow(spark):
    """A thousand units over forty paths of equal length take one search, and one to see that none is left."""
    cap = _cap(spark, [(0, i, 25) for i in range(1, 41)] + [(i, 100 + i % 7, 20 + i % 9) for i in range(1, 41)]
               + [(100 + i, 200, 1_000) for i in range(7)])
    res = fl.max_flow(spark, cap, 0, 200)
    assert res.value == sum(min(25, 20 + i % 9) for i in range(1, 41)) and res.searches == 2


def test_excess_is_returned(spark):
    """Vertex 2 gets more than it can pass on, and the surplus must not stay there."""
    rows = [(0, 1, 5), (0, 3, 5), (1, 2, 5), (3, 2, 5), (3, 4, 2), (2, 5, 3), (4, 5, 9)]
    cap = _cap(spark, rows)
    res = fl.max_flow(spark, cap, 0, 5)
    assert res.value == 5
    _check_flow(rows, fl.edge_flows(cap, res.flow).collect(), 0, 5, 5)
