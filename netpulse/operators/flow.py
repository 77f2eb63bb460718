"""Maximum flow by blocking flows (Dinic, 1970), computed on tables.

Capacities are the merged parallel edges of a directed graph; self-loops carry nothing.
Each phase searches from the source, layer by layer, up to the target's layer, and keeps the
edges that lead from one layer to the next.  Flow is then sent along all of these shortest
paths at once, in three passes over the layers:

1. from the target back, how much every vertex could pass on;
2. from the source on, every vertex deals what it got to its edges, up to what they can take;
3. from the target back, what a vertex got but could not pass on is returned.

That is repeated until the layers let nothing through.  The next phase then has longer paths,
so the number of searches follows the lengths of paths and not the amount of flow.  Layers and
flow are written tables; only counts and totals reach the driver."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netpulse.graph import Graph
from netpulse.operators.iterate import RoundLimitReached, Stored

UNBOUNDED = 2 ** 62
#: A vertex's edges are dealt with in so many parts, so that a hub is not one task's work.
PARTS = 32


def capacities(g: Graph, capacity: str | None = None) -> DataFrame:
    """``(src, dst, capacity)``: parallel edges merged, self-loops dropped.  Without
    a ``capacity`` column each edge row adds 1."""
    e = g.edges.where(F.col("src") != F.col("dst"))
    c = F.sum(capacity) if capacity else F.count(F.lit(1))
    return e.groupBy("src", "dst").agg(c.cast("long").alias("capacity")).where(F.col("capacity") > 0)


def shortest_path(spark: SparkSession, cap: DataFrame, source: int, target: int,
                  max_hops: int = 100_000) -> tuple[list[int] | None, int]:
    """The vertices and the bottleneck of a path with the fewest edges and, among those, the
    widest bottleneck, or ``(None, 0)`` without a path."""
    if source == target:
        return None, 0
    store = Stored(spark, "shortest_path")
    frontier = spark.createDataFrame([(source, [source], UNBOUNDED)], "v long, path array<long>, b long")
    seen = frontier.select("v")
    for _ in range(max_hops):
        reached = (frontier.join(cap, F.col("v") == F.col("src"))
                   .select(F.col("dst").alias("v"), F.concat("path", F.array("dst")).alias("path"), F.least("b", "capacity").alias("b"))
                   .join(seen, "v", "left_anti"))
        frontier = store(reached.groupBy("v").agg(F.min(F.struct((-F.col("b")).alias("nb"), "path")).alias("m"))
                         .select("v", F.col("m.path").alias("path"), (-F.col("m.nb")).alias("b")))
        hit = frontier.where(F.col("v") == target).first()
        if hit:
            return list(hit["path"]), hit["b"]
        if frontier.isEmpty():
            return None, 0
        seen = seen.unionByName(frontier.select("v"))
    raise RoundLimitReached(f"shortest_path: no end after {max_hops} hops")


def path_rows(spark: SparkSession, path: list[int] | None, bottleneck: int) -> DataFrame:
    """``(hop, src, dst, bottleneck)`` for the edges of a path, 1-based."""
    rows = [] if not path else [(i + 1, path[i], path[i + 1], bottleneck) for i in range(len(path) - 1)]
    return spark.createDataFrame(rows, "hop int, src long, dst long, bottleneck long")


@dataclass
class FlowResult:
    """``flow(src, dst, f)`` has the net flow of each ordered pair that carries any;
    ``converged`` says whether no path is left, ``searches`` how often one was looked for."""

    value: int
    converged: bool
    searches: int
    flow: DataFrame


def _residual(store: Stored, cap: DataFrame, flow: DataFrame) -> DataFrame:
    """``(x, y, r)``: what every ordered pair can still take.

    Only pairs with flow differ from their capacity, and only the reverse pairs of those can
    take something without one."""
    used = store(flow.unionByName(flow.select(F.col("dst").alias("src"), F.col("src").alias("dst"), (-F.col("f")).alias("f"))))
    back = store(used.where("f < 0").join(cap, ["src", "dst"], "left_anti").select("src", "dst", (-F.col("f")).alias("r")))
    left = cap.join(used, ["src", "dst"], "left").select("src", "dst", (F.col("capacity") - F.coalesce("f", F.lit(0))).alias("r"))
    return left.where("r > 0").unionByName(back).toDF("x", "y", "r")


def _layers(spark: SparkSession, store: Stored, residual: DataFrame, source: int, target: int,
            max_hops: int) -> list[DataFrame]:
    """The edges ``(x, y, r)`` from each layer to the next, up to the target's; none if it can't be reached."""
    seen = frontier = spark.createDataFrame([(source,)], "v long")
    layers = []
    for _ in range(max_hops):
        edges = store(residual.join(frontier, F.col("x") == F.col("v"), "left_semi").join(seen, F.col("y") == F.col("v"), "left_anti"))
        n, hit = edges.agg(F.count(F.lit(1)), F.max((F.col("y") == target).cast("int"))).first()
        if not n:
            return []
        layers.append(edges)
        if hit:
            return layers
        frontier = edges.select(F.col("y").alias("v")).distinct()
        seen = seen.unionByName(frontier)
    raise RoundLimitReached(f"max_flow: no end after {max_hops} hops")


def _dealt(edges: DataFrame, held: DataFrame, end: str, amount: str) -> DataFrame:
    """``edges`` with ``amount`` cut so that the edges of each vertex at their ``end`` get no more
    than what ``held(v, have)`` has for it, in the order of their other ends."""
    other = "y" if end == "x" else "x"
    cut = edges.join(held, F.col(end) == F.col("v")).drop("v").withColumn("part", F.pmod(F.hash(other), F.lit(PARTS)))
    parts = cut.groupBy(end, "part").agg(F.sum(amount).alias("total"))
    earlier = Window.partitionBy(end).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(end, "part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy(end, "part").orderBy(other).rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("before") + F.coalesce(F.sum(amount).over(within), F.lit(0))
    return (cut.join(parts, [end, "part"])
            .withColumn(amount, F.least(amount, F.greatest(F.col("have") - before, F.lit(0))))
            .where(F.col(amount) > 0).select(*edges.columns))


def _held(edges: DataFrame, end: str, amount: str) -> DataFrame:
    return edges.groupBy(F.col(end).alias("v")).agg(F.sum(amount).alias("have"))


def _send(store: Stored, layers: list[DataFrame], source: int, target: int) -> tuple[int, list[DataFrame]]:
    """``(value, sent)``: the flow ``(x, y, f)`` of each layer; more than nothing if a path is left."""
    able, usable = None, []
    for edges in reversed(layers):
        if able is None:
            taken = edges.where(F.col("y") == target).withColumn("f", F.col("r"))
        else:
            taken = edges.join(able, F.col("y") == F.col("v")).select("x", "y", "r", F.least("r", "have").alias("f"))
        usable.insert(0, store(taken.select("x", "y", "f")))
        able = _held(usable[0], "x", "f")
    got, sent = able.where(F.col("v") == source), []
    for edges in usable:
        sent.append(store(_dealt(edges, got, "x", "f")))
        got = _held(sent[-1], "y", "f")
    for nth in range(len(sent) - 2, -1, -1):
        sent[nth] = store(_dealt(sent[nth], _held(sent[nth + 1], "x", "f"), "y", "f"))
    return sent[0].agg(F.coalesce(F.sum("f"), F.lit(0))).first()[0], sent


def _net(flow: DataFrame, sent: list[DataFrame]) -> DataFrame:
    """The flow after more was sent; what goes both ways between two vertices cancels out."""
    for edges in sent:
        flow = flow.unionByName(edges.select(F.col("x").alias("src"), F.col("y").alias("dst"), "f"))
    up = F.col("src") < F.col("dst")
    total = (flow.groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
             .agg(F.sum(F.when(up, F.col("f")).otherwise(-F.col("f"))).alias("f")).where("f <> 0"))
    return total.select(F.when(F.col("f") > 0, F.col("a")).otherwise(F.col("b")).alias("src"),
                        F.when(F.col("f") > 0, F.col("b")).otherwise(F.col("a")).alias("dst"), F.abs("f").alias("f"))


def max_flow(spark: SparkSession, cap: DataFrame, source: int, target: int, enough: int | None = None,
             max_hops: int = 100_000) -> FlowResult:
    """The maximum flow over ``cap(src, dst, capacity)``, one row for each pair.

    With ``enough``, nothing more is sent once the flow has reached it; ``converged`` then
    still says whether more could be.  The same or a missing vertex at both ends gives 0."""
    store = Stored(spark, "max_flow")
    flow, value, searches = spark.createDataFrame([], "src long, dst long, f long"), 0, 0
    if source == target:
        return FlowResult(0, True, 0, flow)
    while True:
        searches += 1
        layers = _layers(spark, store, _residual(store, cap, flow) if value else cap.toDF("x", "y", "r"), source, target, max_hops)
        if not layers or (enough is not None and value >= enough):
            return FlowResult(value, not layers, searches, flow)
        while True:
            more, sent = _send(store, layers, source, target)
            if not more:
                break
            value += more
            flow = store(_net(flow, sent))
            if enough is not None and value >= enough:
                break
            layers = [edges.join(own.withColumnRenamed("f", "less"), ["x", "y"], "left")
                      .select("x", "y", (F.col("r") - F.coalesce("less", F.lit(0))).alias("r")).where("r > 0")
                      for edges, own in zip(layers, sent)]


def edge_flows(cap: DataFrame, flow: DataFrame) -> DataFrame:
    """``(src, dst, capacity, flow)`` for every pair with capacity: the net flow, so at
    most one of a pair and its reverse carries flow."""
    return (cap.join(flow, ["src", "dst"], "left")
            .select("src", "dst", "capacity", F.coalesce("f", F.lit(0)).cast("long").alias("flow")))
