"""Near copies by SimHash fingerprints, found through the binary Golay code.

A text's fingerprint has 64 bits; a bit is set if it is set in over half of the hashes of
the text's four-word shingles.  Texts are linked if their fingerprints differ in at most
four bits, and groups are the connected components of all links.

Links are found by keys that two such fingerprints must share.  The 64 bits are cut into
five blocks, so at least one block has no differing bit.  Two segments of 23 bits are taken
from the other bits, so one of them has at most two differing bits.  Every 23-bit word lies
within three bits of exactly one codeword of the Golay code, and two words that differ in at
most two bits have a codeword within four bits of both: the one nearest to the word between
them.  A segment is therefore decoded to all codewords within four bits, which are one or
six, and a key is a block's value with the number of such a codeword."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.graph import Graph
from netpulse.llm.byte_words import pieces
from netpulse.operators.components import connected_components
from netpulse.session import scratch_path

SHINGLE_WORDS = 4
HASH_SEED = 42
DIFFERING_BITS = 4
_BLOCK_ENDS = (0, 13, 26, 39, 52, 64)
_BLOCKS = [(low, high - low) for low, high in zip(_BLOCK_ENDS, _BLOCK_ENDS[1:])]
_SEGMENT_BITS, _DATA_BITS = 23, 12
#: The Golay code's generator polynomial, x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
_GENERATOR = 0b101011100011
#: From this size on, a bucket has more pairs than its fingerprints have words within two bits.
CROWDED = 4_096


def _remainder(word: int) -> int:
    """The word modulo the generator: zero for codewords, else the same for all words with
    the same differences from codewords."""
    for bit in range(_SEGMENT_BITS - 1, _SEGMENT_BITS - _DATA_BITS - 1, -1):
        if word >> bit & 1:
            word ^= _GENERATOR << (bit - _SEGMENT_BITS + _DATA_BITS)
    return word


@lru_cache(maxsize=1)
def _code_tables() -> tuple[np.ndarray, np.ndarray]:
    """The remainder of every value of a word's upper 12 bits, and for every remainder the
    six differences of at most four bits that lead to a codeword (one, repeated, where there
    is only one)."""
    upper = np.array([_remainder(value << (_SEGMENT_BITS - _DATA_BITS)) for value in range(1 << _DATA_BITS)])
    single = [_remainder(1 << bit) for bit in range(_SEGMENT_BITS)]
    found: list[list[int]] = [[] for _ in range(1 << (_SEGMENT_BITS - _DATA_BITS))]
    for size in range(5):
        for bits in combinations(range(_SEGMENT_BITS), size):
            found[reduce(int.__xor__, (single[b] for b in bits), 0)].append(sum(1 << b for b in bits))
    return upper, np.array([(own * 6)[:6] for own in found])


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """The numbers (0 to 4,095) of the codewords within four bits of each 23-bit word, six a row."""
    upper, differences = _code_tables()
    low = _SEGMENT_BITS - _DATA_BITS
    remainder = upper[words >> low] ^ (words & ((1 << low) - 1))
    return (words[:, None] ^ differences[remainder]) >> low


def golay_keys(fingerprints: np.ndarray) -> list[np.ndarray]:
    """The distinct keys of each fingerprint; the block's place is in the bits from 26 on."""
    f = fingerprints.astype(np.uint64)
    keys = []
    for nth, (low, bits) in enumerate(_BLOCKS):
        block = (f >> np.uint64(low) & np.uint64((1 << bits) - 1)).astype(np.int64)
        above = f >> np.uint64(low + bits) if low + bits < 64 else np.zeros_like(f)
        rest = (f & np.uint64((1 << low) - 1)) | above << np.uint64(low)
        for half in (0, 1):
            segment = (rest >> np.uint64(half * _SEGMENT_BITS) & np.uint64((1 << _SEGMENT_BITS) - 1)).astype(np.int64)
            keys.append((((nth * 2 + half) << 13 | block) << _DATA_BITS)[:, None] | nearby_codewords(segment))
    return [np.unique(row) for row in np.concatenate(keys, axis=1)] if len(f) else []


def fingerprint(text: bytes | None) -> int:
    """The fingerprint of one UTF-8 text, as an unsigned number."""
    ones, total, last = np.zeros(64, np.int64), 0, []
    for piece in pieces((text or b"").lower()):
        words = last + piece.split()
        if len(words) >= SHINGLE_WORDS:
            runs = map(b" ".join, zip(*(words[k:] for k in range(SHINGLE_WORDS))))
            hashes = np.fromiter((xxhash.xxh64_intdigest(run, HASH_SEED) for run in runs), np.uint64)
            ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
            total += len(hashes)
        last = words[1 - SHINGLE_WORDS:]
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(last), HASH_SEED) if last else 0
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def text_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, fingerprint)``, the fingerprint as a signed 64-bit number, for every row.

    Words are runs without ASCII white space, and only A-Z lose their case.  A text of fewer
    than four words has one shingle of them all; one without words, or null, has fingerprint 0."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t) for t in texts], np.uint64).view(np.int64))

    return docs.select(id_col, of(F.col(text_col).cast("binary")).alias("fingerprint"))


def _first_equal_block(difference: Column, key: Column) -> Column:
    """Whether the key's block is the first without a differing bit, so that other keys of
    the same pair are passed over."""
    block = F.shiftright(key, 26)
    earlier = [(block <= nth) | (difference.bitwiseAND(F.lit(((1 << bits) - 1) << low)) != 0)
               for nth, (low, bits) in enumerate(_BLOCKS[:-1])]
    return reduce(Column.__and__, earlier)


def _words_between(crowded: DataFrame) -> DataFrame:
    """``(a, b)``: links that join the same groups as all links between ``crowded`` fingerprints.

    Two fingerprints differ in at most four bits exactly if a word lies within two bits of
    both.  Each is linked with the smallest one near each such word, so the rows grow with
    the fingerprints and not with their square."""
    @F.pandas_udf("array<long>")
    def near(values: pd.Series) -> pd.Series:
        one = np.uint64(1) << np.arange(64, dtype=np.uint64)
        two = np.array([a | b for a, b in combinations(one, 2)], np.uint64)
        flips = np.concatenate([np.zeros(1, np.uint64), one, two])
        return pd.Series([(np.uint64(v) ^ flips).view(np.int64) for v in values.to_numpy(np.int64).view(np.uint64)])

    words = crowded.select("fingerprint", F.explode(near("fingerprint")).alias("word"))
    least = words.groupBy("word").agg(F.min("fingerprint").alias("b"), F.max("fingerprint").alias("most")).where("b < most")
    return words.join(least, "word").where("fingerprint <> b").select(F.col("fingerprint").alias("a"), "b").distinct()


def fingerprint_links(spark: SparkSession, fingerprints: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """``(a, b)``: pairs of the distinct values in ``fingerprints`` that differ in at most four
    bits, enough of them to join all values that links join.

    Each value is first linked with the smallest one of its buckets.  Only values that this
    leaves in different groups are then compared with each other, so a large group of similar
    values does not give all its pairs."""
    @F.pandas_udf("array<long>")
    def keys(values: pd.Series) -> pd.Series:
        return pd.Series(golay_keys(values.to_numpy(np.int64).view(np.uint64)))

    folder = scratch_path(spark, "fingerprint_links")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    difference = F.col("a").bitwiseXOR(F.col("b"))
    similar = F.bit_count(difference) <= DIFFERING_BITS
    keyed = stored(fingerprints.select(F.col("fingerprint").alias("a"), F.explode(keys("fingerprint")).alias("key")), "keys")
    buckets = keyed.groupBy("key").agg(F.min("a").alias("b"), F.count(F.lit(1)).alias("size")).where("size > 1")
    nearest = stored(keyed.join(buckets.select("key", "b"), "key").where((F.col("a") != F.col("b")) & similar)
                     .select("a", "b").distinct(), "nearest")
    groups = connected_components(spark, Graph.from_edges(nearest, "a", "b"))
    grouped = (fingerprints.join(groups.withColumnRenamed("id", "fingerprint"), "fingerprint", "left")
               .select("fingerprint", F.coalesce("component", "fingerprint").alias("group")))
    placed = stored(grouped.select("fingerprint", "group", F.explode(keys("fingerprint")).alias("key")), "grouped_keys")
    full = buckets.where(F.col("size") > crowded).select("key")
    a, b = (placed.join(full, "key", "left_anti").select("key", F.col("fingerprint").alias(end), F.col("group").alias(f"group_{end}"))
            for end in "ab")
    others = a.join(b, (a["key"] == b["key"]) & (F.col("a") < F.col("b")) & (F.col("group_a") != F.col("group_b")) & similar
                    & _first_equal_block(difference, a["key"])).select("a", "b")
    dense = placed.join(full, "key", "left_semi").select("fingerprint").distinct()
    return nearest.unionByName(others).unionByName(_words_between(dense)).distinct()


def fingerprint_groups(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       crowded: int = CROWDED) -> DataFrame:
    """``(id_col, fingerprint, component_id)``: one row per row of ``docs``.

    ``fingerprint`` is written as 16 hexadecimal digits.  ``component_id`` is the smallest id
    that can be reached over links, the row's own included; it is null only if no row there
    has an id.  Rows that repeat an id each keep their own fingerprint's group.  Texts without
    words have fingerprint 0 and are linked like others.  Other columns are ignored."""
    folder = scratch_path(spark, "fingerprints")
    text_fingerprints(docs, id_col, text_col).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    rows.groupBy("fingerprint").agg(F.min(id_col).alias("least")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    fingerprint_links(spark, distinct, crowded).write.parquet(f"{folder}/links")
    linked = connected_components(spark, Graph.from_edges(spark.read.parquet(f"{folder}/links"), "a", "b"))
    # Only fingerprints with links need a group; the others are their own.
    members = distinct.join(linked.withColumnRenamed("id", "fingerprint"), "fingerprint")
    smallest = members.groupBy("component").agg(F.min("least").alias("component_id"))
    joined = members.join(smallest, "component").select("fingerprint", "component_id")
    groups = (distinct.join(joined, "fingerprint", "left")
              .select("fingerprint", F.coalesce("component_id", "least").alias("component_id")))
    return rows.join(groups, "fingerprint").select(
        id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
