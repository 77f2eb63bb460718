"""How acting spreads from user to user along follow edges.

``follows(src, dst)`` says that ``src`` follows ``dst``, and ``log(src, ts)`` holds the
actions.  A user starts with its first action."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netpulse.graph import endpoints
from netpulse.operators.iterate import Rounds


def first_actions(log: DataFrame) -> DataFrame:
    """``(id, start)`` for every acting user."""
    return log.groupBy(F.col("src").alias("id")).agg(F.min("ts").alias("start"))


def _examples(follows: DataFrame, starts: DataFrame) -> DataFrame:
    """``(id, start, seen, seen_start)``: the accounts that a user follows and that started
    before it, or that started at all if the user never did."""
    seen = starts.select(F.col("id").alias("seen"), F.col("start").alias("seen_start"))
    return (follows.select(F.col("src").alias("id"), F.col("dst").alias("seen")).distinct()
            .join(seen, "seen").join(starts, "id", "left").where("start IS NULL OR seen_start < start"))


def activation_by_exposure(log: DataFrame, follows: DataFrame) -> DataFrame:
    """``(exposure, n_exposed, n_activated, rate)``: of the users that ever followed so many
    active accounts before acting, how many started at that point.

    Exposures are few next to the users, so the sum over larger ones is one small window."""
    starts = first_actions(log)
    exposures = _examples(follows, starts).groupBy("id").agg(F.count(F.lit(1)).alias("exposure"))
    users = endpoints(follows).unionByName(starts.select("id")).distinct().join(starts, "id", "left").join(exposures, "id", "left")
    per = (users.groupBy(F.coalesce("exposure", F.lit(0)).cast("long").alias("exposure"))
           .agg(F.count(F.lit(1)).alias("n"), F.count("start").alias("n_activated")))
    exposed = F.sum("n").over(Window.orderBy(F.desc("exposure")))
    return (per.withColumn("n_exposed", exposed)
            .select("exposure", "n_exposed", "n_activated", (F.col("n_activated") / F.col("n_exposed")).alias("rate")))


def activation_cascades(spark: SparkSession, log: DataFrame, follows: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``(id, parent, root, depth, reach)`` for every acting user.

    The parent is the followed account that started last before the user, ties to the
    smallest id.  Each round doubles the length of the paths towards the roots, so the
    number of rounds is the logarithm of the greatest depth."""
    starts = first_actions(log)
    latest = F.min_by("seen", F.struct(-F.col("seen_start"), F.col("seen")))
    parents = _examples(follows, starts).where("start IS NOT NULL").groupBy("id").agg(latest.alias("parent"))
    rounds = Rounds(spark, "activation_cascades", max_rounds)
    users = rounds.cut(starts.select("id").join(parents, "id", "left")
                       .select("id", "parent", F.coalesce("parent", "id").alias("root"),
                               F.when(F.col("parent").isNull(), 0).otherwise(1).cast("long").alias("depth"),
                               F.lit(1).cast("long").alias("reach")))
    length = 1
    while not users.where(F.col("depth") == length).isEmpty():
        rounds.tick()
        # Whoever is a full length below another brings the users it has reached so far.
        brought = (users.where(F.col("depth") == length).groupBy(F.col("root").alias("id"))
                   .agg(F.sum("reach").alias("brought")))
        above = users.select(F.col("id").alias("root"), F.col("root").alias("above"), F.col("depth").alias("further"))
        users = rounds.cut(users.join(above, "root").join(brought, "id", "left")
                           .select("id", "parent", F.col("above").alias("root"), (F.col("depth") + F.col("further")).alias("depth"),
                                   (F.col("reach") + F.coalesce("brought", F.lit(0))).alias("reach")))
        length *= 2
    return users.withColumn("reach", F.col("reach") - 1)
