"""Components and distances of every cumulative snapshot of a growing graph.

A snapshot at bucket ``t`` holds every action whose bucket is ``<= t``.  What stays the
same for a while is one row, a span of buckets from ``t`` up to but not including
``until`` (null: to the end), so no table holds vertices times buckets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netpulse.functions.columns import HOUR, md5_order_key
from netpulse.graph import Graph
from netpulse.operators.adjacency import PlacedEdges
from netpulse.operators.components import connected_components
from netpulse.operators.iterate import Rounds, Stored
from netpulse.operators.temporal import first_seen_vertices, growth_series, time_bounds, with_bucket


def top_over_time(log: DataFrame, interval: int, spans: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` of ``spans`` by ``order`` at every bucket of the log, with their ``rank``.

    Each span is cut into aligned blocks of 1, 2, 4, ... buckets, at most two of a length.
    What is among the first at a bucket is also among the first of its block, so only ``k``
    rows of each block are spread over the buckets."""
    bounds = time_bounds(log, interval).first()
    start, buckets = bounds["t_start"] or 0, (bounds["n_intervals"] or 0) + 1
    first = F.floor((F.col("t") - start) / interval)
    end = F.coalesce(F.floor((F.col("until") - start) / interval), F.lit(buckets))
    blocks = []
    for level in range(buckets.bit_length()):
        low, high = F.ceil(first / (1 << level)), F.floor(end / (1 << level))
        for odd, block in ((low, low), (high, high - 1)):
            taken = (low < high) & (odd % 2 == 1)
            blocks.append(F.when(taken, F.struct(F.lit(1 << level).alias("width"), block.alias("block"))))
    cut = spans.withColumn("_in", F.explode(F.array_compact(F.array(*blocks)))).drop("t", "until")

    def leading(rows: DataFrame, by: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(by).orderBy(*order)).cast("int")
        return rows.withColumn("rank", rank).where(F.col("rank") <= k)

    begin = F.col("_in.block") * F.col("_in.width")
    bucket = F.explode(F.sequence(begin, begin + F.col("_in.width") - 1))
    spread = leading(cut, "_in").withColumn("_at", bucket).withColumn("t", F.col("_at") * interval + start)
    return leading(spread.drop("_in", "_at", "rank"), "t")


def component_history(spark: SparkSession, log: DataFrame, interval: int = HOUR) -> DataFrame:
    """``(t, until, component, size)``: the spans of all weak components of the snapshots.
    A component is named by its smallest member.

    Every group of vertices, at first each vertex alone, has an earliest edge to another
    group; groups joined by such edges make up the next groups (Borůvka, 1926).  Up to its
    earliest edge a group is apart from all others, and from then on its members are with
    those of the next group that have left theirs.  Each round at least halves the groups
    that have edges, and members are counted per group and bucket, not moved one by one."""
    stored = Stored(spark, "component_history")
    pairs = with_bucket(log, interval).where("src <> dst")
    links = stored(pairs.groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
                   .agg(F.min("t").alias("born")))
    members = first_seen_vertices(log, interval).select(F.col("id").alias("group"), "t", F.lit(1).cast("long").alias("n"),
                                                        F.col("id").alias("low"))
    so_far = Window.partitionBy("group").orderBy("t")

    def spans(present: DataFrame) -> DataFrame:
        return present.select("t", F.coalesce(F.lead("t").over(so_far), "leaves").alias("until"),
                              F.min("low").over(so_far).alias("component"), F.sum("n").over(so_far).alias("size"))

    found = []
    while not links.isEmpty():
        ends = links.select(F.explode(F.array("a", "b")).alias("group"), F.struct("born", "a", "b").alias("link"))
        earliest = stored(ends.groupBy("group").agg(F.min("link").alias("link")))
        joined = stored(connected_components(spark, Graph.from_edges(earliest.select("link.*"), "a", "b")))
        leaving = earliest.join(joined, F.col("group") == F.col("id")).select("group", F.col("link.born").alias("leaves"), "component")
        members = stored(members.join(leaving, "group", "left"))
        found.append(spans(members.where("leaves IS NULL OR t < leaves")))
        members = (members.where("leaves IS NOT NULL").groupBy(F.col("component").alias("group"), F.greatest("t", "leaves").alias("t"))
                   .agg(F.sum("n").alias("n"), F.min("low").alias("low")))
        for end in ("a", "b"):
            links = links.join(joined.select(F.col("id").alias(end), F.col("component").alias(f"new_{end}")), end)
        links = stored(links.where("new_a <> new_b").groupBy(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
                       .agg(F.min("born").alias("born")))
    found.append(spans(members.withColumn("leaves", F.lit(None).cast("long"))))
    return reduce(DataFrame.unionByName, found)


def component_series(spark: SparkSession, log: DataFrame, interval: int = HOUR, k: int = 5) -> DataFrame:
    """``(t, rank, component, size)``: the ``k`` largest weak components of every snapshot,
    by size, ties by the smaller label."""
    largest = top_over_time(log, interval, component_history(spark, log, interval), k, [F.desc("size"), F.asc("component")])
    return largest.select("t", "rank", "component", "size")


def _distance_changes(spark: SparkSession, links: DataFrame, landmarks: DataFrame, max_rounds: int = 100_000) -> DataFrame:
    """``(mark, t, change)``: by how much the sum of all vertices' distances to a landmark
    changes at a bucket.

    For each number of hops the search keeps the bucket from which on a vertex is that near
    to a landmark, if this is earlier than with fewer hops."""
    edges = PlacedEdges(spark, links.select(F.col("dst").alias("v"), F.col("src").alias("u"), "born"), "v", "u")
    rounds = Rounds(spark, "distance_changes", max_rounds)
    new = rounds.keep(landmarks.select(F.col("id").alias("v"), F.col("id").alias("mark"), "t"))
    reached, changes = rounds.cut(new), []
    while not new.isEmpty():
        hops = rounds.tick()
        arriving = edges.meet(new).groupBy(F.col("u").alias("v"), "mark").agg(F.min(F.greatest("t", "born")).alias("t"))
        new = rounds.keep(arriving.join(reached.withColumnRenamed("t", "before"), ["v", "mark"], "left")
                          .where("before IS NULL OR t < before"))
        both = F.array(F.struct("t", F.lit(hops).alias("change")), F.struct(F.col("before").alias("t"), F.lit(-hops).alias("change")))
        changes.append(new.select("mark", F.inline(both)).where("t IS NOT NULL"))
        reached = rounds.cut(reached.unionByName(new.drop("before")).groupBy("v", "mark").agg(F.min("t").alias("t")))
    edges.release()
    rounds.release()
    return reduce(DataFrame.unionByName, changes, landmarks.select(F.col("id").alias("mark"), "t", F.lit(0).alias("change")))


def path_length_series(spark: SparkSession, log: DataFrame, interval: int = HOUR, k: int = 5, seed: str = "1") -> DataFrame:
    """``(t, max_mean_dist)``: for every snapshot, the largest landmark mean distance over its
    first ``k`` vertices in MD5 order (not a diameter)."""
    stored = Stored(spark, "path_length_series")
    links = (with_bucket(log, interval).where("src <> dst").groupBy("src", "dst").agg(F.min("t").alias("born")))
    seen = first_seen_vertices(log, interval)
    keyed = seen.select("id", "t", F.lit(None).cast("long").alias("until"), md5_order_key("id", seed).alias("key"))
    marks = stored(top_over_time(log, interval, keyed, k, [F.asc("key"), F.asc("id")]).select("t", F.col("id").alias("mark")))
    landmarks = stored(seen.join(marks.select(F.col("mark").alias("id")).distinct(), "id"))
    changes = _distance_changes(spark, links, landmarks).groupBy("mark", "t").agg(F.sum("change").alias("change"))
    rows = (changes.withColumn("wanted", F.lit(False))
            .unionByName(marks.select("mark", "t", F.lit(0).cast("long").alias("change"), F.lit(True).alias("wanted"))))
    total = F.sum("change").over(Window.partitionBy("mark").orderBy("t"))
    sums = rows.select("t", "wanted", total.alias("total")).where("wanted")
    return (sums.join(growth_series(log, interval).select("t", "n_vertices"), "t")
            .groupBy("t").agg(F.max(F.col("total") / F.col("n_vertices")).alias("max_mean_dist")))
