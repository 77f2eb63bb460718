"""Time buckets and per-snapshot series of a timestamped interaction log.

A snapshot at bucket ``t`` is the cumulative multigraph of every action whose
bucket is ``<= t``; edges never expire.  Rather than rebuilding a graph per
bucket, each series is one plan: per-vertex or per-edge first-seen buckets and
per-bucket increments are aggregated once, then accumulated with running windows
over the time spine.  Windows that run over time alone see one row per bucket
(the spine is bounded by the time span, not by the data size); windows over
vertices are partitioned by vertex and see at most one row per bucket each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netpulse.functions.columns import HOUR, anchored_step, bucket_start, grid_bin
from netpulse.operators.clustering import triangles_by_birth

RUNNING = (Window.unboundedPreceding, Window.currentRow)


def _over_time() -> Window:
    return Window.orderBy("t").rowsBetween(*RUNNING)


def with_bucket(log: DataFrame, interval: int = HOUR, ts: str = "ts") -> DataFrame:
    """The log with ``t``, the epoch-aligned start of the bucket holding ``ts``."""
    return log.withColumn("t", bucket_start(ts, interval))


def time_bounds(log: DataFrame, interval: int = HOUR) -> DataFrame:
    """One row ``(t_start, t_end, n_intervals)``; nulls for an empty log."""
    b = log.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    t_start, t_end = bucket_start("lo", interval), bucket_start("hi", interval)
    return b.select(t_start.alias("t_start"), t_end.alias("t_end"),
                    ((t_end - t_start) / F.lit(interval)).cast("long").alias("n_intervals"))


def time_spine(log: DataFrame, interval: int = HOUR) -> DataFrame:
    """``(t)``: every bucket from the first to the last, empty ones included."""
    b = time_bounds(log, interval)
    return b.select(F.explode(F.sequence("t_start", "t_end", F.lit(interval).cast("long"))).alias("t"))


def snapshot_rows(log: DataFrame, t: int, interval: int = HOUR) -> DataFrame:
    """Rows of the cumulative snapshot at ``t``: everything up to the end of its bucket.

    The bound is a literal on the raw ``ts`` column, so it reaches the Parquet scan."""
    end = t - (t % interval) + interval
    return log.where(F.col("ts") < F.lit(end))


def time_slice_rows(log: DataFrame, t: int, step: int = HOUR) -> DataFrame:
    """Rows in the left-open window ``(t - step, t]``; not cumulative."""
    return log.where((F.col("ts") > F.lit(t - step)) & (F.col("ts") <= F.lit(t)))


def action_rate(log: DataFrame, interval: int = HOUR, by: list[str] | None = None) -> DataFrame:
    """``(t, [by...], n)``: actions per non-empty bucket."""
    keys = ["t"] + list(by or [])
    return (with_bucket(log, interval).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n")))


def action_rate_summary(rate: DataFrame) -> DataFrame:
    """One row ``(max_n, avg_n)`` over the non-empty buckets; nulls when there are none."""
    return rate.agg(F.max("n").alias("max_n"), F.avg("n").alias("avg_n"))


def peak_bucket(rate: DataFrame) -> DataFrame:
    """The busiest bucket ``(t, n)``, ties to the earliest; no row for an empty log."""
    return rate.orderBy(F.desc("n"), F.asc("t")).limit(1)


def _on_spine(spine: DataFrame, per_bucket: DataFrame) -> DataFrame:
    return spine.join(per_bucket, "t", "left")


def activated_users(log: DataFrame, interval: int = HOUR) -> DataFrame:
    """``(t, n_activated, share)``: users who have acted (as ``src``) by each bucket,
    over all users who ever act.  Ends at 1.0."""
    b = with_bucket(log, interval)
    first = b.groupBy("src").agg(F.min("t").alias("t"))
    new = first.groupBy("t").agg(F.count(F.lit(1)).alias("new"))
    s = _on_spine(time_spine(log, interval), new)
    n_act = F.sum(F.coalesce("new", F.lit(0))).over(_over_time()).cast("long")
    total = F.sum(F.coalesce("new", F.lit(0))).over(Window.partitionBy())
    return (s.select("t", n_act.alias("n_activated"), total.alias("_u"))
            .select("t", "n_activated", (F.col("n_activated") / F.col("_u")).alias("share")))


def first_seen_vertices(log: DataFrame, interval: int = HOUR) -> DataFrame:
    """``(id, t)``: the first bucket in which each endpoint appears."""
    b = with_bucket(log, interval)
    ends = b.select(F.inline(F.array(F.struct(F.col("src").alias("id"), "t"),
                                     F.struct(F.col("dst").alias("id"), "t"))))
    return ends.groupBy("id").agg(F.min("t").alias("t"))


def growth_series(log: DataFrame, interval: int = HOUR) -> DataFrame:
    """``(t, n_vertices, n_edges)``: size of every cumulative snapshot."""
    edges = action_rate(log, interval).withColumnRenamed("n", "e")
    verts = (first_seen_vertices(log, interval).groupBy("t")
             .agg(F.count(F.lit(1)).alias("v")))
    s = _on_spine(time_spine(log, interval), edges).join(verts, "t", "left")
    w = _over_time()
    return s.select("t", F.sum(F.coalesce("v", F.lit(0))).over(w).cast("long").alias("n_vertices"),
                    F.sum(F.coalesce("e", F.lit(0))).over(w).cast("long").alias("n_edges"))


def _cumulative_degree(log: DataFrame, end: str, interval: int) -> DataFrame:
    """``(id, t, c, deg)``: for every vertex and bucket in which its ``end``-side
    degree grows, the growth ``c`` and the degree ``deg`` reached."""
    per = (with_bucket(log, interval).groupBy(F.col(end).alias("id"), "t")
           .agg(F.count(F.lit(1)).alias("c")))
    w = Window.partitionBy("id").orderBy("t").rowsBetween(*RUNNING)
    return per.withColumn("deg", F.sum("c").over(w).cast("long"))


def max_degree_series(log: DataFrame, interval: int = HOUR) -> DataFrame:
    """``(t, max_in, max_out)``: largest degrees of every cumulative snapshot.

    Degrees never fall, so the snapshot maximum is a running maximum of the
    per-bucket maxima of the degrees reached."""
    mi = _cumulative_degree(log, "dst", interval).groupBy("t").agg(F.max("deg").alias("mi"))
    mo = _cumulative_degree(log, "src", interval).groupBy("t").agg(F.max("deg").alias("mo"))
    s = _on_spine(time_spine(log, interval), mi).join(mo, "t", "left")
    w = _over_time()
    return s.select("t", F.coalesce(F.max("mi").over(w), F.lit(0)).cast("long").alias("max_in"),
                    F.coalesce(F.max("mo").over(w), F.lit(0)).cast("long").alias("max_out"))


def in_degree_distribution_series(log: DataFrame, interval: int = HOUR) -> DataFrame:
    """``(t, degree, n, p)``: in-degree distribution of every cumulative snapshot, over
    the vertices with in-degree above zero.

    Each degree change of a vertex adds one vertex at its new degree and removes
    one at its old degree.  Running sums per degree give the count at every
    change point; each count is then carried forward until the next change of
    that degree, so buckets without actions repeat the previous distribution."""
    cum = _cumulative_degree(log, "dst", interval)
    moves = cum.select("t", F.inline(F.array(
        F.struct(F.col("deg").alias("degree"), F.lit(1).alias("d")),
        F.struct((F.col("deg") - F.col("c")).alias("degree"), F.lit(-1).alias("d")))))
    moves = moves.where(F.col("degree") > 0).groupBy("degree", "t").agg(F.sum("d").alias("d"))
    w = Window.partitionBy("degree").orderBy("t")
    level = moves.select("degree", "t",
                         F.sum("d").over(w.rowsBetween(*RUNNING)).alias("n"),
                         F.lead("t").over(w).alias("t_next"))
    t_end = time_bounds(log, interval).select("t_end").scalar()
    step = F.lit(interval).cast("long")
    last = F.coalesce(F.col("t_next") - step, t_end)
    filled = (level.where(F.col("n") > 0)
              .select("degree", F.col("n").cast("long").alias("n"),
                      F.explode(F.sequence("t", last, step)).alias("t")))
    m = F.sum("n").over(Window.partitionBy("t"))
    return filled.select("t", "degree", "n", (F.col("n") / m).alias("p"))


def degree_stats_series(dist_series: DataFrame) -> DataFrame:
    """``(t, n, mean, stdev, max, min)`` of the in-degrees of each snapshot, from
    :func:`in_degree_distribution_series`.  Population deviation, in two passes
    for numerical stability."""
    w = Window.partitionBy("t")
    mean = F.sum(F.col("degree") * F.col("n")).over(w) / F.sum("n").over(w)
    d = dist_series.select("t", "degree", "n", mean.alias("mean"))
    agg = d.groupBy("t").agg(
        F.sum("n").cast("long").alias("n"), F.first("mean").alias("mean"),
        F.sum(F.col("n") * F.pow(F.col("degree") - F.col("mean"), 2)).alias("ss"),
        F.max("degree").alias("max"), F.min("degree").alias("min"))
    return agg.select("t", "n", "mean", F.sqrt(F.col("ss") / F.col("n")).alias("stdev"),
                      "max", "min")


def change_log(log: DataFrame, step: int = HOUR) -> DataFrame:
    """``(t, change, src, dst)``: the log replayed as graph events, one batch per step.

    Steps are ``(t - step, t]`` anchored at the first timestamp ``t0``; the last
    partial step is kept.  Every endpoint gets one ``add_vertex`` at the step of
    its earliest row, every ordered pair one ``add_edge`` at the step of its
    earliest row; later rows of a pair add nothing."""
    t0 = log.agg(F.min("ts")).scalar()
    verts = (log.select(F.inline(F.array(F.struct(F.col("src").alias("v"), "ts"),
                                         F.struct(F.col("dst").alias("v"), "ts"))))
             .groupBy("v").agg(F.min("ts").alias("ts")))
    pairs = log.groupBy("src", "dst").agg(F.min("ts").alias("ts"))
    v = verts.select(anchored_step("ts", t0, step).alias("t"), F.lit("add_vertex").alias("change"),
                     F.col("v").alias("src"), F.lit(None).cast("long").alias("dst"))
    e = pairs.select(anchored_step("ts", t0, step).alias("t"), F.lit("add_edge").alias("change"),
                     "src", "dst")
    return v.unionByName(e)


def adjacency_frames(log: DataFrame, step: int = HOUR, bins: int = 500,
                     lo: int | None = None, hi: int | None = None,
                     origin: int | None = None) -> DataFrame:
    """``(t, x, y, n)``: per-step (not cumulative) adjacency counts with ids scaled
    linearly onto a ``bins x bins`` grid.

    Steps follow :func:`change_log`'s rule, anchored at ``origin`` or, by default,
    the first timestamp.  ``lo`` and ``hi`` default to the extreme endpoint ids."""
    t0 = F.lit(origin).cast("long") if origin is not None else log.agg(F.min("ts")).scalar()
    lo_c = (F.lit(lo).cast("long") if lo is not None
            else log.agg(F.least(F.min("src"), F.min("dst"))).scalar())
    hi_c = (F.lit(hi).cast("long") if hi is not None
            else log.agg(F.greatest(F.max("src"), F.max("dst"))).scalar())
    cells = log.select(anchored_step("ts", t0, step).alias("t"),
                       grid_bin("src", lo_c, hi_c, bins).alias("x"),
                       grid_bin("dst", lo_c, hi_c, bins).alias("y"))
    return cells.groupBy("t", "x", "y").agg(F.count(F.lit(1)).alias("n"))


def clustering_series(log: DataFrame, interval: int = HOUR) -> DataFrame:
    """``(t, avg_coefficient)``: mean local clustering of every cumulative snapshot.

    Each simple pair is born at its first bucket and each triangle at the
    latest birth of its three pairs.  Per vertex, running triangle and degree
    counts give the coefficient at every bucket where either changes; the
    per-bucket sum of coefficient changes, accumulated over the spine and divided
    by the snapshot's vertex count, is the mean."""
    b = with_bucket(log, interval)
    pairs = (b.where(F.col("src") != F.col("dst"))
             .groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
             .agg(F.min("t").alias("born")))
    corners = triangles_by_birth(pairs).select("id", "t", F.col("triangles").alias("dT"), F.lit(0).cast("long").alias("dd"))
    ends = b.select(F.explode(F.array("src", "dst")).alias("id"), "t",
                    F.lit(0).cast("long").alias("dT"), F.lit(1).cast("long").alias("dd"))
    changes = corners.unionByName(ends).groupBy("id", "t").agg(F.sum("dT").alias("dT"), F.sum("dd").alias("dd"))
    w = Window.partitionBy("id").orderBy("t")
    run = changes.select("id", "t", F.sum("dT").over(w.rowsBetween(*RUNNING)).alias("tri"),
                         F.sum("dd").over(w.rowsBetween(*RUNNING)).alias("deg"))
    coef = F.when(F.col("deg") >= 2,
                  (F.lit(2.0) * F.col("tri")) / (F.col("deg").cast("double") * (F.col("deg") - 1)))\
        .otherwise(F.lit(0.0))
    c = run.select("id", "t", coef.alias("c"))
    delta = c.select("t", (F.col("c") - F.coalesce(F.lag("c").over(w), F.lit(0.0))).alias("dc"))
    per_t = delta.groupBy("t").agg(F.sum("dc").alias("dc"))
    growth = growth_series(log, interval).select("t", "n_vertices")
    s = growth.join(per_t, "t", "left")
    total = F.sum(F.coalesce("dc", F.lit(0.0))).over(_over_time())
    return s.select("t", F.when(F.col("n_vertices") > 0, total / F.col("n_vertices")).alias("avg_coefficient"))
