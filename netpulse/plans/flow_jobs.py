"""Flow jobs: augmenting paths, per-edge maximum flow and pair connectivity.

Without explicit ``source`` and ``target``, the pair is the first two vertices
of the reproducible sample (MD5 of ``seed:id``), so every run picks real,
existing vertices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netpulse.graph import Graph
from netpulse.operators import flow as fl
from netpulse.operators.topk import sample_vertices
from netpulse.sources import tables


def sampled_pair(g: Graph, seed: str = "1") -> tuple[int | None, int | None]:
    rows = sample_vertices(g.vertices, 2, seed).orderBy("iteration").collect()
    ids = [r["id"] for r in rows]
    return (ids + [None, None])[0], (ids + [None, None])[1]


def _pair(g: Graph, source, target, seed):
    if source is None or target is None:
        s, t = sampled_pair(g, seed)
        return (s if source is None else source), (t if target is None else target)
    return source, target


def first_augmenting_path(spark: SparkSession, folder: str, source: int | None = None,
                          target: int | None = None, seed: str = "1") -> DataFrame:
    """The first augmenting path between two follower-graph users: fewest hops, then widest."""
    g = tables.follower_graph(spark, folder)
    s, t = _pair(g, source, target, seed)
    cap = fl.capacities(g).persist()
    path, b = fl.shortest_path(spark, cap, s, t) if s is not None and t is not None else (None, 0)
    return fl.path_rows(spark, path, b)


def max_flow_edges(spark: SparkSession, folder: str, source: int | None = None,
                   target: int | None = None, seed: str = "1") -> DataFrame:
    """Maximum flow between two follower-graph users with the net flow on every edge."""
    g = tables.follower_graph(spark, folder)
    s, t = _pair(g, source, target, seed)
    cap = fl.capacities(g).persist()
    result = fl.max_flow(spark, cap, s, t)
    return fl.edge_flows(cap, result.flow)


def _connectivity(spark: SparkSession, g: Graph, source, target, seed, max_paths,
                  with_converged: bool) -> DataFrame:
    s, t = _pair(g, source, target, seed)
    if s is None or t is None:
        value, converged = 0, True
    else:
        result = fl.max_flow(spark, fl.capacities(g).persist(), s, t, max_paths)
        value, converged = result.value, result.converged
    if with_converged:
        return spark.createDataFrame([(s, t, value, converged)],
                                     "source long, target long, flow_value long, converged boolean")
    return spark.createDataFrame([(s, t, value)], "source long, target long, flow_value long")


def follower_pair_connectivity(spark: SparkSession, folder: str, source: int | None = None,
                               target: int | None = None, seed: str = "1",
                               max_paths: int | None = 5) -> DataFrame:
    """Edge-disjoint follow paths between two users; the search ends once it has ``max_paths``.

    A search finds many paths at once, so the value may be higher; ``converged`` tells
    whether there are no more."""
    return _connectivity(spark, tables.follower_graph(spark, folder), source, target, seed,
                         max_paths, True)


def activity_pair_connectivity(spark: SparkSession, folder: str, source: int | None = None,
                               target: int | None = None, seed: str = "1") -> DataFrame:
    """Maximum flow between two sampled activity users, capacity = actions per ordered pair."""
    return _connectivity(spark, tables.activity_graph(spark, folder), source, target, seed,
                         None, False)
