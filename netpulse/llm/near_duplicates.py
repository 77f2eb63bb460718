"""Near-duplicate documents by BagMinHash signatures (Ertl, 2018).

A text is the multiset of its five-word shingles; two texts are near copies when
their weighted Jaccard similarity, shared shingle occurrences over all occurrences,
is at least 0.8.  A signature holds, for each of its positions, the earliest point of
a set of Poisson processes.  Every shingle has one process for each of the weight
levels 1, 2, 3-4, 5-8, ...; the processes of the levels that a text's count reaches
are merged, and points above the count are left out.  Two signatures then agree at a
position with a probability equal to the weighted Jaccard similarity.

Signatures are cut into bands.  Texts that share a band are candidates: within each
band's bucket every text is paired with two pseudo-randomly chosen leaders, never with
all others, so the pairs grow with the rows and not with the square of a bucket.
Pairs are verified on the whole multisets, and verified links are joined into groups.

That finds most groups.  All links that are left between different groups are then found
exactly, by prefix filtering (Chaudhuri et al., 2006; Xiao et al., 2008): with the shingle
occurrences of every text in one common order, two similar texts share one of their first
fifth.  The order puts rare shingles first, so few other texts share one.  Each text is
first compared with the one that has the fewest rarer shingles before a shared one, such
as the original of many edited copies, and then with every text of another group.  Whole
texts are compared only where their first fifths have enough in common."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.graph import Graph
from netpulse.llm.bit_table import bit_table, is_set
from netpulse.llm.words import mix, shingles, word_hashes
from netpulse.operators.components import connected_components
from netpulse.session import scratch_path

SIMILARITY = 0.8
BANDS, ROWS = 8, 4
_POSITIONS = BANDS * ROWS
#: Texts from which common shingles are counted, and the most shingles that are kept.
#: They only order the shingles: any order gives the same groups.
_ORDER_TEXTS, _ORDER_SHINGLES = 20_000, 1_000_000
_GROUP_SHINGLES = 400_000
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _uniform(h: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) from 64-bit hashes."""
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53


def _bags(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, shingle, times)`` for the distinct shingles of each text."""
    owner = np.repeat(np.arange(len(counts)), counts)
    ends = np.cumsum(counts)
    values = values.copy()
    for begin, end in zip(ends - counts, ends):
        values[begin:end].sort()
    fresh = np.ones(len(values), bool)
    fresh[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(fresh)
    return owner[first], values[first], np.diff(first, append=len(values))


def _signatures(owner: np.ndarray, items: np.ndarray, times: np.ndarray, n_texts: int) -> np.ndarray:
    """One row of ``_POSITIONS`` hashes per text; every text needs at least one shingle."""
    # One process per weight level up to the one that holds the count.
    levels = np.ceil(np.log2(times)).astype(np.int64) + 1
    row = np.repeat(np.arange(len(items)), levels)
    level = np.arange(len(row)) - np.repeat(np.cumsum(levels) - levels, levels)
    below = np.where(level == 0, 0, 1 << np.maximum(level - 1, 0))
    width = np.maximum(below, 1)
    seed = mix(items[row] + level.astype(np.uint64) * _GOLDEN)
    text, limit = owner[row], times[row]
    weight = np.bincount(owner, times, n_texts)

    earliest = np.full(n_texts * _POSITIONS, np.inf)
    result = np.zeros(n_texts * _POSITIONS, np.uint64)
    horizon = _POSITIONS * (np.log(_POSITIONS) + 3) / weight
    todo = np.ones(n_texts, bool)
    while todo.any():
        live = np.flatnonzero(todo[text])
        now = np.zeros(len(live))
        state = seed[live]
        slots, whens, marks = [], [], []
        while len(live):
            state = mix(state + _GOLDEN)
            now = now - np.log(_uniform(state)) / width[live]
            going = now < horizon[text[live]]
            live, now, state = live[going], now[going], state[going]
            mark = mix(state ^ _GOLDEN)
            height = below[live] + 1 + ((mark >> np.uint64(32)) % width[live].astype(np.uint64)).astype(np.int64)
            kept = height <= limit[live]
            slots.append(text[live][kept] * _POSITIONS + (mark[kept] & np.uint64(_POSITIONS - 1)).astype(np.int64))
            whens.append(now[kept])
            marks.append(mark[kept])
        slot, when, mark = map(np.concatenate, (slots, whens, marks))
        np.minimum.at(earliest, slot, when)
        won = when == earliest[slot]
        result[slot[won]] = mark[won]
        # A text with an empty position is drawn again over a longer time; its
        # processes are fixed by their seeds, so earlier points come out the same.
        todo = np.isinf(earliest).reshape(n_texts, _POSITIONS).any(axis=1)
        horizon = horizon * 2
    return result.reshape(n_texts, _POSITIONS)


def _bands(signatures: np.ndarray) -> np.ndarray:
    keys = np.arange(1, BANDS + 1, dtype=np.uint64) * _GOLDEN + np.zeros((len(signatures), 1), np.uint64)
    for r in range(ROWS):
        keys = mix(keys ^ signatures[:, r::ROWS])
    return keys.view(np.int64)


def _content_keys(hashes: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """16 bytes for each text, equal for texts of the same words in the same order."""
    ends = np.cumsum(counts)
    place = np.arange(len(hashes)) - np.repeat(ends - counts, counts)
    halves = []
    for salt in (1, 2):
        scrambled = mix(hashes ^ mix(place.astype(np.uint64) * _GOLDEN + np.uint64(salt)))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(scrambled, dtype=np.uint64)])
        halves.append(mix(total[ends] - total[ends - counts] + counts.astype(np.uint64)))
    return [row.tobytes() for row in np.stack(halves, axis=1)]


def _groups(counts: np.ndarray, most: int) -> Iterator[slice]:
    """Consecutive texts with about ``most`` words together."""
    start, total = 0, 0
    for i, n in enumerate(counts):
        total += n
        if total >= most:
            yield slice(start, i + 1)
            start, total = i + 1, 0
    if start < len(counts):
        yield slice(start, len(counts))


def _marks(owner: np.ndarray, items: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Each shingle occurrence as a number of its own: the second one of a shingle
    differs from the first.  Multisets then compare like sets."""
    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    return mix(np.repeat(items, times) + nth.astype(np.uint64) * _GOLDEN)


def _first_marks(marks: np.ndarray, counts: np.ndarray, common: tuple[np.ndarray, np.ndarray],
                 similarity: float) -> list[np.ndarray]:
    """For each text the first of its marks, rare ones first: a text that is similar enough
    shares at least one of them, and has it among its own first marks."""
    known, seen = common
    keys = marks >> np.uint64(16)
    if len(known):
        at = np.minimum(np.searchsorted(known, marks), len(known) - 1)
        keys |= np.where(known[at] == marks, seen[at], np.uint64(0)) << np.uint64(48)
    first = []
    for end, n in zip(np.cumsum(counts), counts):
        own, most = keys[end - n:end], min(n, n - int(np.ceil(similarity * n - 1e-6)) + 1)
        first.append(np.sort(np.partition(own, most - 1)[:most]).view(np.int64))
    return first


def _common_marks(docs: DataFrame, text_col: str) -> tuple[np.ndarray, np.ndarray]:
    """The marks that several texts of a sample have, in order, and how many have each."""
    def marks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in _groups(batch["text"].str.len().to_numpy() / 5, _GROUP_SHINGLES):
                values, n = shingles(*word_hashes(batch["text"].iloc[part].tolist()))
                yield pd.DataFrame({"mark": _marks(*_bags(values, n)).view(np.int64)})

    texts = docs.select(F.col(text_col).alias("text")).where("text IS NOT NULL")
    one_in = -(-docs.count() // _ORDER_TEXTS) or 1
    rows = (texts.where(F.pmod(F.xxhash64("text"), F.lit(one_in)) == 0).mapInPandas(marks, "mark long")
            .groupBy("mark").count().where("count > 2").orderBy(F.desc("count"), "mark").limit(_ORDER_SHINGLES).toPandas())
    known = rows["mark"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(known)
    return known[order], np.minimum(rows["count"].to_numpy(np.int64), 2 ** 15 - 1).astype(np.uint64)[order]


def text_signatures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    similarity: float = SIMILARITY) -> DataFrame:
    """``(id, content, bands, size, first_marks)`` for every row; a text without a word has
    only its id.  ``content`` is equal for texts of the same words in the same order, and
    ``size`` is the number of shingles."""
    common = _common_marks(docs, text_col)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in _groups(batch["text"].str.len().fillna(0).to_numpy() / 5, _GROUP_SHINGLES):
                rows = batch.iloc[part]
                hashes, counts = word_hashes(rows["text"].tolist())
                filled = counts > 0
                content, bands, size, first = np.full((4, len(rows)), None, object)
                if filled.any():
                    values, n = shingles(hashes, counts[filled])
                    bags = _bags(values, n)
                    content[filled] = _content_keys(hashes, counts[filled])
                    bands[filled] = pd.Series(list(_bands(_signatures(*bags, filled.sum())))).to_numpy()
                    size[filled] = n
                    first[filled] = pd.Series(_first_marks(_marks(*bags), n, common, similarity)).to_numpy()
                yield pd.DataFrame({"id": rows["id"], "content": content, "bands": bands, "size": size, "first_marks": first})

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(sign, "id long, content binary, bands array<long>, size long, first_marks array<long>"))


def _candidates(keys: DataFrame) -> DataFrame:
    """``(a, b)``, ``a < b``: from ``(node, key)``, every node with the two leaders of each
    bucket that it shares.

    The leaders are the nodes whose ids are smallest and largest after an exclusive or
    with the bucket's key, so that each bucket chooses others."""
    rank = F.col("node").bitwiseXOR(F.col("key"))
    leaders = keys.groupBy("key").agg(F.min(rank).alias("low"), F.max(rank).alias("high")).where("low <> high")
    both = F.array(*(F.col(end).bitwiseXOR(F.col("key")) for end in ("low", "high")))
    return (keys.join(leaders, "key").select("node", F.explode(both).alias("leader")).where("node <> leader")
            .select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct())


def _may_be_similar(similarity: float) -> Column:
    """Whether two texts can be similar enough if the shared mark is the first they share:
    they have no more in common than either has from there on."""
    shared = F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place"))
    return (1 + similarity) * shared >= similarity * (F.col("size") + F.col("other_size")) - 1e-6


def _pairs(found: DataFrame) -> DataFrame:
    return found.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()


def _others(postings: DataFrame) -> DataFrame:
    return postings.select("mark", *(F.col(c).alias(f"other_{c}".removesuffix("_node")) for c in ("node", "group", "size", "place")))


def _central_pairs(postings: DataFrame, similarity: float) -> DataFrame:
    """``(a, b)``: every node with the one that has each of its marks earliest, if that is
    of another group."""
    central = (_others(postings).groupBy("mark")
               .agg(F.min(F.struct("other_place", "other_size", "other", "other_group")).alias("first")).select("mark", "first.*"))
    return _pairs(postings.join(central, "mark").where((F.col("group") != F.col("other_group")) & _may_be_similar(similarity)))


def _remaining_pairs(postings: DataFrame, similarity: float) -> DataFrame:
    """``(a, b)``: all nodes of different groups that share a mark and may be similar.

    Of such a pair, at least one is outside the mark's largest group.  Only those nodes
    look for others, so a large group is never compared with itself."""
    largest = (postings.groupBy("mark", "group").count()
               .groupBy("mark").agg(F.max_by("group", F.struct("count", "group")).alias("largest"), F.count(F.lit(1)).alias("groups"))
               .where("groups > 1").select("mark", "largest"))
    outside = postings.join(largest, "mark").where("group <> largest")
    once = (F.col("other_group") == F.col("largest")) | (F.col("node") < F.col("other"))
    return _pairs(outside.join(_others(postings), "mark")
                  .where((F.col("group") != F.col("other_group")) & once & _may_be_similar(similarity)))


def _occurrences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The marks of whole texts."""
    for batch in batches:
        batch = batch.reset_index(drop=True)
        for part in _groups(batch["text"].str.len().to_numpy() / 5, _GROUP_SHINGLES):
            rows = batch.iloc[part]
            values, counts = shingles(*word_hashes(rows["text"].tolist()))
            marks = _marks(*_bags(values, counts)).view(np.int64)
            yield pd.DataFrame({"node": rows["node"], "marks": np.split(marks, np.cumsum(counts)[:-1])})


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()


def _possible_pairs(nodes: DataFrame, pairs: DataFrame, ends: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``(a, b)`` whose first marks leave room for enough shared ones.

    Up to the last mark that both texts' first marks reach, all that they share is known.
    Beyond it they share no more than either has left (Xiao et al., 2008), so no similar
    pair is lost, and whole texts are compared only where the first marks agree."""
    known = nodes.join(ends, "node")
    sides = pairs
    for end in ("a", "b"):
        sides = sides.join(known.select(F.col("node").alias(end), F.col("size").alias(f"size_{end}"),
                                        F.col("first_marks").alias(f"first_{end}")), end)
    reach = F.least(F.element_at("first_a", -1), F.element_at("first_b", -1))
    sides = sides.withColumn("reach", reach)
    left = F.least(*(F.col(f"size_{end}") - F.size(F.filter(f"first_{end}", lambda mark: mark <= F.col("reach")))
                     for end in ("a", "b")))
    shared = F.size(F.array_intersect("first_a", "first_b")) + left
    return (sides.where((1 + similarity) * shared >= similarity * (F.col("size_a") + F.col("size_b")) - 1e-6)
            .select("a", "b").distinct())


def _similar_pairs(texts: DataFrame, pairs: DataFrame, ends: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``(a, b)`` whose multisets of shingles are similar enough, by exact count.

    ``ends`` holds the pairs' nodes; read from a written table, its size is known to Spark,
    which can then leave the texts where they are."""
    spark, folder = texts.sparkSession, scratch_path(texts.sparkSession, "near_duplicates")
    texts.join(ends, "node").mapInPandas(_occurrences, "node long, marks array<long>").write.parquet(f"{folder}/bags")
    bags = spark.read.parquet(f"{folder}/bags")
    shared = F.size(F.array_intersect("marks_a", "marks_b"))
    return (pairs.join(bags.select(F.col("node").alias("a"), F.col("marks").alias("marks_a")), "a")
            .join(bags.select(F.col("node").alias("b"), F.col("marks").alias("marks_b")), "b")
            .where(shared >= similarity * (F.size("marks_a") + F.size("marks_b") - shared))
            .select("a", "b").distinct())


def _merged(spark: SparkSession, groups: DataFrame, links: DataFrame) -> DataFrame:
    """``(node, group)`` after the groups of linked nodes have been joined."""
    for end in ("a", "b"):
        links = links.join(groups.select(F.col("node").alias(end), F.col("group").alias(f"group_{end}")), end)
    between = links.where("group_a <> group_b").select("group_a", "group_b").distinct()
    whole = connected_components(spark, Graph.from_edges(between, "group_a", "group_b")).withColumnRenamed("id", "group")
    return groups.join(whole, "group", "left").select("node", F.coalesce("component", "group").alias("group"))


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          similarity: float = SIMILARITY) -> DataFrame:
    """``(id_col, group_id, group_rows)``: one row per row of ``docs``.

    ``group_id`` is the smallest id of the row's group of near copies, and ``group_rows``
    the number of rows of that group; a text without a near copy is a group of its own.
    Texts of the same words are copies whatever their case and punctuation.  A text that
    is null or has no word is never a copy.  A row without an id takes the group of its
    copies, or null if none of them has an id.  Where an id repeats with other texts, it
    may tie their groups together.  Other columns of ``docs`` are ignored."""
    folder = scratch_path(spark, "near_duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    signed = stored(text_signatures(docs, id_col, text_col, similarity), "signatures")
    contents = stored(signed.where("content IS NOT NULL").groupBy("content")
                      .agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("rows")), "contents")
    nodes = stored(signed.join(contents.select("content", F.col("node").alias("id")), ["content", "id"])
                   .select(F.col("id").alias("node"), "bands", "size", "first_marks"), "nodes")
    texts = (docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
             .select(F.col(id_col).cast("long").alias("node"), F.col(text_col).alias("text")))

    def linked(groups: DataFrame, pairs: DataFrame, name: str) -> DataFrame:
        pairs = stored(pairs, f"{name}_pairs")
        pairs = stored(_possible_pairs(nodes, pairs, stored(_ends(pairs), f"{name}_pair_ends"), similarity), f"{name}_possible")
        links = stored(_similar_pairs(texts, pairs, stored(_ends(pairs), f"{name}_ends"), similarity), f"{name}_links")
        return stored(_merged(spark, groups, links), f"{name}_groups")

    def regrouped(groups: DataFrame) -> DataFrame:
        return postings.drop("group").join(groups, "node")

    groups = nodes.select("node", F.col("node").alias("group")).distinct()
    groups = linked(groups, _candidates(nodes.select("node", F.explode("bands").alias("key"))), "band")
    # Marks of a single group have nothing to compare, and most marks are of a single text.  A
    # table of the others' bits keeps nearly all of them from being shuffled with their places.
    grouped_nodes = nodes.join(groups, "node")
    shared = (grouped_nodes.select("group", F.explode("first_marks").alias("key"))
              .groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high"))
    several = bit_table(shared)

    @F.pandas_udf("array<int>")
    def shared_places(marks: pd.Series) -> pd.Series:
        return marks.map(lambda own: np.flatnonzero(is_set(several, np.asarray(own, np.int64))).astype(np.int32))

    placed = grouped_nodes.select("node", "group", "size", "first_marks", F.explode(shared_places("first_marks")).alias("place"))
    postings = stored(placed.select("node", "group", "size", "place", F.get("first_marks", F.col("place")).alias("mark")), "postings")
    groups = linked(groups, _central_pairs(postings, similarity), "central")
    groups = linked(groups, _remaining_pairs(stored(regrouped(groups), "regrouped"), similarity), "remaining")

    grouped = (contents.join(groups, "node", "left")
               .select("content", "rows", F.col("group").alias("group_id")))
    sizes = grouped.groupBy("group_id").agg(F.sum("rows").alias("group_rows"))
    grouped = grouped.join(sizes, "group_id", "left").select("content", "group_id", "group_rows")
    copies = signed.where("content IS NOT NULL").select("id", "content").join(grouped, "content")
    wordless = signed.where("content IS NULL").select("id", F.col("id").alias("group_id"), F.lit(1).cast("long").alias("group_rows"))
    return copies.select("id", "group_id", "group_rows").unionByName(wordless).withColumnRenamed("id", id_col)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one row of each group of near copies: the one with the smallest id.

    Of rows that repeat an id one stays; rows without an id all stay."""
    groups = near_duplicate_groups(spark, docs, id_col, text_col, similarity)
    kept = groups.where(F.col(id_col) == F.col("group_id")).select(F.col(id_col).alias("_kept")).distinct()
    chosen = (docs.join(kept, F.col(id_col).cast("long") == F.col("_kept")).dropDuplicates(["_kept"]).drop("_kept"))
    return chosen.unionByName(docs.where(F.col(id_col).isNull()))
