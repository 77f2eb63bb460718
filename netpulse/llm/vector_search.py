"""Approximate nearest neighbours by one navigable small-world graph per shard.

Vectors are dealt to shards of bounded size by a hash of their ids.  Each shard's graph
(Malkov and Yashunin, 2016) is stored as flat neighbour arrays, one per layer.  Every
query searches every shard, and the shards' results are merged.

The measure is the inner product.  One more coordinate gives all vectors of a shard the
same length, so that a larger inner product with a query is also a smaller distance."""

from __future__ import annotations

import io

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netpulse.llm.words import mix
from netpulse.session import scratch_path

SHARD_VECTORS = 4096
QUERY_BLOCK = 4096
LINKS = 16
_NEAR = 64
_BEAM = 96
_CHUNK = 512


def _layer(points: np.ndarray, members: np.ndarray) -> np.ndarray:
    """``members`` by ``2 * LINKS`` neighbours (-1: none) among the members of one layer.

    Of its nearest points, each point links to those that are nearer to it than to any
    point linked before, which leaves links in all directions; links run both ways."""
    own = points[members]
    n, near = len(members), min(_NEAR, len(members) - 1)
    links = np.full((n, 2 * LINKS), -1, np.int32)
    if near < 1:
        return links
    chosen: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for start in range(0, n, _CHUNK):
        rows = np.arange(start, min(start + _CHUNK, n))
        close = own[rows] @ own.T
        close[np.arange(len(rows)), rows] = -np.inf
        found = np.argpartition(-close, near - 1, axis=1)[:, :near]
        score = np.take_along_axis(close, found, 1)
        order = np.argsort(-score, axis=1)
        found, score = np.take_along_axis(found, order, 1), np.take_along_axis(score, order, 1)
        between = own[found] @ own[found].transpose(0, 2, 1)
        kept = np.zeros(found.shape, bool)
        for k in range(near):
            rival = np.where(kept, between[:, k], -np.inf).max(axis=1)
            kept[:, k] = (score[:, k] > rival) & (kept.sum(axis=1) < LINKS)
        # The nearest others fill what is left, so that dense places stay reachable.
        rest = np.cumsum(~kept, axis=1) <= (LINKS - kept.sum(axis=1))[:, None]
        kept |= rest & ~kept
        row, place = np.nonzero(kept)
        chosen.append((rows[row], found[row, place], score[row, place]))
    a, b, score = map(np.concatenate, zip(*chosen))
    a, b, score, back = np.r_[a, b], np.r_[b, a], np.r_[score, score], np.repeat([0, 1], len(a))
    # Own links first, then links from others, nearest first, each pair once.
    _, once = np.unique(np.stack([a, b]), axis=1, return_index=True)
    a, b, score, back = a[once], b[once], score[once], back[once]
    order = np.lexsort((-score, back, a))
    a, b = a[order], b[order]
    place = np.arange(len(a)) - np.searchsorted(a, a)
    fits = place < 2 * LINKS
    links[a[fits], place[fits]] = members[b[fits]]
    return links


class GraphIndex:
    """Distinct vectors of one shard with their ids, and the layers of their graph."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.arrays = arrays
        self.ids, self.first, self.vectors, self.points = (arrays[k] for k in ("ids", "first", "vectors", "points"))
        self.layers = [(arrays[f"members_{k}"], arrays[f"links_{k}"]) for k in range(int(arrays["layers"]))]

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> GraphIndex:
        distinct, of = np.unique(vectors, axis=0, return_inverse=True)
        order = np.lexsort((ids, of.ravel()))
        first = np.searchsorted(of.ravel()[order], np.arange(len(distinct) + 1))
        square = (distinct ** 2).sum(axis=1)
        points = np.column_stack([distinct, np.sqrt(square.max() - square)]) / np.sqrt(square.max())
        arrays = {"ids": ids[order], "first": first, "vectors": distinct, "points": points.astype(np.float32)}
        # A point reaches each next layer with a chance of 1 in LINKS.
        drawn = (mix(ids[order][first[:-1]].view(np.uint64)) >> np.uint64(11)).astype(np.float64) * 2.0 ** -53 + 1e-18
        level = np.floor(-np.log(drawn) / np.log(LINKS)).astype(int)
        top = max(k for k in range(level.max() + 1) if k == 0 or (level >= k).sum() > 1)
        for k in range(top + 1):
            arrays[f"members_{k}"] = np.flatnonzero(level >= k).astype(np.int32)
            arrays[f"links_{k}"] = _layer(arrays["points"], arrays[f"members_{k}"])
        return cls(arrays | {"layers": np.array(top + 1)})

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **self.arrays)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> GraphIndex:
        with np.load(io.BytesIO(data)) as stored:
            return cls(dict(stored))

    def _search_layer(self, queries: np.ndarray, seeds: np.ndarray, layer: int, beam: int) -> np.ndarray:
        """The best ``beam`` points found for each query from its seeds (-1: none)."""
        members, links = self.layers[layer]
        place = np.full(len(self.points), -1, np.int32)
        place[members] = np.arange(len(members))
        row = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(self.points) + 1), bool)

        def closeness(found: np.ndarray) -> np.ndarray:
            return np.where(found < 0, -np.inf, np.einsum("qd,qkd->qk", queries, self.points[found]))

        ids, score = seeds, closeness(seeds)
        seen[row, seeds] = True
        done = seeds < 0
        while True:
            pick = np.argsort(np.where(done, np.inf, -score), axis=1, kind="stable")[:, :2]
            fresh = ~done[row, pick]
            live = np.flatnonzero(fresh.any(axis=1))
            if not len(live):
                return ids
            done[row, pick] = True
            step = np.where(fresh[:, :, None], links[place[ids[row, pick]]], -1).reshape(len(queries), -1)
            step = np.sort(step, axis=1)
            step[:, 1:][step[:, 1:] == step[:, :-1]] = -1
            step[seen[row, step]] = -1
            seen[row, step] = True
            ids, score = np.hstack([ids, step]), np.hstack([score, closeness(step)])
            done = np.hstack([done, step < 0])
            best = np.argsort(-score, axis=1, kind="stable")[:, :beam]
            ids, score, done = ids[row, best], score[row, best], done[row, best]

    def search(self, queries: np.ndarray, most: int, beam: int = _BEAM) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(query, id, inner product)`` of at least the ``most`` best vectors found."""
        beam = max(beam, 2 * most)
        length = np.sqrt((queries ** 2).sum(axis=1, keepdims=True))
        flat = np.column_stack([queries / length, np.zeros(len(queries))]).astype(np.float32)
        top = len(self.layers) - 1
        seeds = np.repeat(self.layers[top][0][None, :LINKS], len(queries), axis=0)
        for layer in range(top, -1, -1):
            seeds = self._search_layer(flat, seeds, layer, beam if layer == 0 else 2 * LINKS)
        query, place = np.nonzero(seeds >= 0)
        found = seeds[query, place]
        score = np.einsum("kd,kd->k", queries[query].astype(np.float64), self.vectors[found].astype(np.float64))
        # Of ids with the same vector, a query needs one more than it asks for: it may be one itself.
        times = np.minimum(np.diff(self.first)[found], most + 1)
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        return np.repeat(query, times), self.ids[np.repeat(self.first[found], times) + nth], np.repeat(score, times)


def _usable(vector: Column) -> Column:
    """Whether a vector takes part: finite, without nulls and not zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def build_index(spark: SparkSession, vectors: DataFrame, folder: str, id_col: str = "vec_id",
                vector_col: str = "embedding", shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """Write one graph per shard to ``folder`` and return ``(dims, shard, graph)``.

    Vectors that are null or zero, or hold a null or a number that is not finite, are left
    out, and so are rows without an id.  Vectors of different lengths are never compared."""
    rows = (vectors.where(F.col(id_col).isNotNull() & _usable(F.col(vector_col)))
            .select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")))
    shards = max(1, -(-rows.count() // shard_vectors))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        graph = GraphIndex.build(group["id"].to_numpy(np.int64), np.stack(group["vector"].to_numpy()))
        return group[["dims", "shard"]].head(1).assign(graph=graph.to_bytes())

    keyed = rows.withColumns({"dims": F.size("vector"), "shard": F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")})
    keyed.groupBy("dims", "shard").applyInPandas(build, "dims int, shard int, graph binary").write.parquet(folder)
    return spark.read.parquet(folder)


def search(index: DataFrame, queries: DataFrame, most: int, id_col: str = "vec_id", vector_col: str = "embedding",
           query_block: int = QUERY_BLOCK) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``most`` best vectors found for each query,
    without the query's own id; ties go to the smaller id.

    Queries go to the shards in blocks, so a task holds one graph and one block.  Query
    ids are unique; a query that is not usable as a vector has no result."""
    rows = (queries.where(F.col(id_col).isNotNull() & _usable(F.col(vector_col)))
            .select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .dropDuplicates(["id"]))
    blocks = max(1, -(-rows.count() // query_block))
    block = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int")
    asked = (rows.withColumns({"dims": F.size("vector"), "block": block})
             .join(F.broadcast(index.select("dims", "shard")), "dims")
             .select("id", "vector", F.col("dims").alias("of_dims"), F.col("shard").alias("of_shard"), F.col("block").alias("of_block")))
    graphs = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def find(graph: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if graph.empty or asking.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        found = GraphIndex.from_bytes(graph["graph"].iloc[0])
        own, parts = asking["id"].to_numpy(np.int64), []
        for start in range(0, len(own), _CHUNK):
            query, vec, score = found.search(np.stack(asking["vector"].iloc[start:start + _CHUNK].to_numpy()), most)
            query = own[start + query]
            other = query != vec
            parts.append(pd.DataFrame({"query_id": query[other], "vec_id": vec[other], "score": score[other]}))
        return (pd.concat(parts).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
                .groupby("query_id").head(most))

    found = (graphs.groupBy("dims", "shard", "block").cogroup(asked.groupBy("of_dims", "of_shard", "of_block"))
             .applyInPandas(find, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, vectors: DataFrame, queries: DataFrame, most: int,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """:func:`search` over a new index of ``vectors`` in the session's shared folder."""
    index = build_index(spark, vectors, scratch_path(spark, "vector_index"), id_col, vector_col)
    return search(index, queries, most, id_col, vector_col)
