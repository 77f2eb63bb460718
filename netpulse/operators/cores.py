"""Shell decomposition by one-pass-per-k peeling, and exact k-core numbers.

Both give a vertex the largest level that enough of its edges support, and both are found by
lowering levels that are too high until none is.  Vertices are dealt into parts by their hash.
The edges of a part stay where they are.  It keeps the levels of the vertices at their other ends,
and in each round parts only send each other those that were lowered."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from netpulse.graph import Graph
from netpulse.operators.iterate import Rounds, Stored

#: About as many edge ends as one part holds at least, if there are fewer parts than
#: partitions, and at most.
FEW_ENDS, ENDS_AT_ONCE = 500_000, 2_000_000

#: Rows of a part: its own vertices and the far ends of its edges, by ``peer``, and what it
#: sends to or gets from a peer.
_OWN, _FAR = -1, -2
_HELD = "part int, peer int, ids binary, starts binary, ends binary, weights binary, begins binary"
_SENT = "part int, peer int, places binary, levels binary, lowered long"


def _packed(values: np.ndarray) -> bytes:
    """Numbers from 0 on, in the smallest type that holds them, after that type and their size."""
    kind = np.min_scalar_type(values.max(initial=0))
    data = values.astype(kind).tobytes()
    return kind.char.encode() + len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[1:9], "little")
    return np.frombuffer(pa.decompress(data[9:], size, codec="zstd", asbytes=True), chr(data[0])).astype(np.int64)


def _part_of_edges(rows: pd.DataFrame) -> pd.DataFrame:
    """The edges ``(x, y, w)`` of one part, sorted by ``x``, and for every peer, the vertices
    whose levels the part needs from it.  ``ends`` points into those levels, put together by
    peer from ``begins`` on; a self-loop points past their end."""
    part = rows["part"].iloc[0]
    x, y, home, w = (rows[name].to_numpy() for name in ("x", "y", "home", "w"))
    order = np.argsort(x, kind="stable")
    ids, starts = np.unique(x[order], return_index=True)
    far = np.flatnonzero(x != y)
    far = far[np.lexsort((y[far], home[far]))]
    new = np.append(True, y[far][1:] != y[far][:-1])[:len(far)]
    ends = np.full(len(x), new.sum())
    ends[far] = np.cumsum(new) - 1
    needed = far[new]
    peers, begin = np.unique(home[needed], return_index=True)
    begins = np.array([[*peers, _FAR], [*begin, len(needed)]], np.int64)
    found = [(part, _OWN, ids.tobytes(), starts.astype(np.int64).tobytes(),
              ends[order].astype(np.int32).tobytes(), _packed(w[order]), begins.tobytes())]
    found += [(peer, part, asked.tobytes(), None, None, None, None)
              for peer, asked in zip(peers, np.split(y[needed], begin[1:]))]
    return pd.DataFrame(found, columns=["part", "peer", "ids", "starts", "ends", "weights", "begins"])


def _lowered(level: np.ndarray, starts: np.ndarray, value: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """For each vertex the largest level that its edges support: those to neighbours valued at
    least as high weigh as much.  ``level`` is known to be no less than that."""
    sizes = np.diff(np.append(starts, len(value)))
    owner = np.repeat(np.arange(len(level)), sizes)
    high = np.add.reduceat(np.where(value >= level[owner], weight, 0), starts) < level
    chosen = np.flatnonzero(high[owner])
    if len(chosen) == 0:
        return level
    chosen = chosen[np.lexsort((-value[chosen], owner[chosen]))]
    begin = np.append(0, np.cumsum(sizes[high])[:-1])
    total = np.cumsum(weight[chosen])
    total -= np.repeat(total[begin] - weight[chosen[begin]], sizes[high])
    level = level.copy()
    level[high] = np.maximum.reduceat(np.minimum(value[chosen], total), begin)
    return level


def _supported_levels(spark: SparkSession, g: Graph, weight: Column, loops: bool, lift: int,
                      name: str, max_rounds: int) -> DataFrame:
    """``(id, level)`` for every vertex of ``g``: the largest levels for which the edges to
    neighbours with at least ``level - lift`` weigh ``level`` or more; 0 without edges."""
    edges = g.edges if loops else g.edges.where("src <> dst")
    partitions, n_ends = int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * edges.count()
    parts = max(1, min(partitions, n_ends // FEW_ENDS), -(-n_ends // ENDS_AT_ONCE))
    tasks = min(partitions, 2 * parts)

    def part_of(end: str) -> Column:
        return F.pmod(F.xxhash64(end), F.lit(parts)).cast("int")

    # A self-loop has both its ends at one vertex, and counts there twice.
    pairs = edges.groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).agg(weight.cast("long").alias("w"))
    ends = pairs.select("w", F.inline(F.array(F.struct(F.col("a").alias("x"), F.col("b").alias("y")),
                                              F.struct(F.col("b").alias("x"), F.col("a").alias("y")))))
    dealt = ends.select(part_of("x").alias("part"), part_of("y").alias("home"), "x", "y", "w")
    held = (dealt.groupBy("part").applyInPandas(_part_of_edges, _HELD)
            .repartition(tasks, "part").sortWithinPartitions("part").persist())

    def next_levels(mine: pd.DataFrame, arrived: pd.DataFrame) -> pd.DataFrame:
        own = mine["peer"] == _OWN
        block = mine[own].iloc[0]
        ids, starts = np.frombuffer(block["ids"], np.int64), np.frombuffer(block["starts"], np.int64)
        ends, weights = np.frombuffer(block["ends"], np.int32), _unpacked(block["weights"])
        begins = dict(np.frombuffer(block["begins"], np.int64).reshape(2, -1).T.tolist())
        if arrived.empty:
            level, far = np.add.reduceat(weights, starts), np.zeros(begins[_FAR], np.int64)
            lowered = np.arange(len(ids))
        else:
            kept = arrived.set_index("peer")["levels"]
            level, far = _unpacked(kept[_OWN]), _unpacked(kept[_FAR])
            news = np.zeros(len(far) + 1, bool)
            for peer, places, levels in arrived.loc[arrived["peer"] >= 0, ["peer", "places", "levels"]].itertuples(index=False):
                at = begins[peer] + np.frombuffer(places, np.int32)
                far[at], news[at] = _unpacked(levels), True
            lowered = np.flatnonzero(np.logical_or.reduceat(news[ends], starts))
            if len(lowered):
                sizes = np.diff(starts, append=len(ends))[lowered]
                begin = np.cumsum(sizes) - sizes
                edges = np.arange(sizes.sum()) + np.repeat(starts[lowered] - begin, sizes)
                values = np.append(far, np.iinfo(np.int64).max - lift) + lift
                before, level[lowered] = level[lowered], _lowered(level[lowered], begin, values[ends[edges]], weights[edges])
                lowered = lowered[level[lowered] < before]
        part = block["part"]
        sent = [(part, _OWN, None, _packed(level), len(lowered)), (part, _FAR, None, _packed(far), 0)]
        for peer, data in mine.loc[~own, ["peer", "ids"]].itertuples(index=False):
            asked = np.frombuffer(data, np.int64)
            places = np.minimum(np.searchsorted(asked, ids[lowered]), len(asked) - 1)
            at = np.flatnonzero(asked[places] == ids[lowered])
            if len(at):
                sent.append((peer, part, places[at].astype(np.int32).tobytes(), _packed(level[lowered[at]]), 0))
        return pd.DataFrame(sent, columns=["part", "peer", "places", "levels", "lowered"])

    def listed(mine: pd.DataFrame, arrived: pd.DataFrame) -> pd.DataFrame:
        ids = mine.loc[mine["peer"] == _OWN, "ids"].iloc[0]
        return pd.DataFrame({"id": np.frombuffer(ids, np.int64), "level": _unpacked(arrived["levels"].iloc[0])})

    rounds, stored = Rounds(spark, name, max_rounds), Stored(spark, name)
    levels, lowered = spark.createDataFrame([], _SENT), True
    while lowered:
        rounds.tick()
        # Each round is one job: it writes the levels and counts the lowered ones as it does.
        seen = Observation()
        arriving = levels.repartition(tasks, "part").groupBy("part")
        sent = held.groupBy("part").cogroup(arriving).applyInPandas(next_levels, _SENT)
        levels = stored(sent.observe(seen, F.sum("lowered").alias("lowered")))
        lowered = seen.get["lowered"]
    own = levels.where(F.col("peer") == _OWN)
    found = stored(held.where(F.col("peer") == _OWN).groupBy("part").cogroup(own.groupBy("part"))
                   .applyInPandas(listed, "id long, level long"))
    held.unpersist()
    return g.vertices.join(found, "id", "left").select("id", F.coalesce("level", F.lit(0)).cast("long").alias("level"))


def k_shell(spark: SparkSession, g: Graph, max_rounds: int = 10_000) -> DataFrame:
    """``(id, shell)`` by the peeling rule: for k = 1, 2, ... recompute the total
    (multigraph) degree, remove once every vertex below k, label the survivors k;
    stop when none is left.  A vertex keeps its last label, 0 if removed at k = 1.

    This is an upper bound on coreness (a star's hub gets 2).  Peeling takes one round
    per k.  But a vertex survives k exactly if its edges to vertices that survived k - 1
    weigh at least k, self-loops included, and the peeling outcome is the greatest solution
    of this rule.  So lowering levels from the degree on until all comply gives exactly the
    peeling result, in far fewer rounds than the deepest shell."""
    return _supported_levels(spark, g, F.count(F.lit(1)), True, 1, "k_shell", max_rounds).withColumnRenamed("level", "shell")


def exact_coreness(spark: SparkSession, g: Graph, max_rounds: int = 10_000) -> DataFrame:
    """``(id, core)``: textbook k-core numbers of the simple undirected graph.

    Starts from each vertex's number of distinct neighbours and repeatedly replaces it with
    the h-index of its neighbours' values (the largest h with at least h neighbours valued h
    or more) until nothing changes.  Vertices with only self-loops get 0."""
    return _supported_levels(spark, g, F.lit(1), False, 0, "exact_coreness", max_rounds).withColumnRenamed("level", "core")
