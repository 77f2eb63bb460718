"""Collocations: phrases whose words keep company more often than their parts do.

Phrases are counted in every task by a HAT-trie (Askitis and Sinha, 2007): branches that lead
from word to word, and hash tables below them that hold the rest of a phrase.  A table that
grows too large bursts into a branch with one table per next word.  When a task holds too many
phrases, whole subtrees leave it as a run in the order of their text.  Runs are written as a
table, dealt out by ranges of that order, so by common beginnings, and merged there.

A phrase is no more frequent than its words.  Words are therefore counted first, then hashes of
phrases of frequent words, and the trie takes only phrases whose hash is frequent.  Tasks know
what is frequent from a bit table of fixed size.  It may let a rare phrase through, which is
then counted in vain, but never keeps back a frequent one."""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netpulse.functions.columns import idiv
from netpulse.llm.bit_table import bit_table, is_set
from netpulse.llm.byte_words import pieces
from netpulse.llm.words import mix
from netpulse.session import scratch_path

LONGEST = 4
LEAST_COUNT = 30
#: Phrases that a task holds before it writes a run, and entries of a table before it bursts.
HELD_PHRASES, TABLE_ENTRIES = 600_000, 4_096
#: Hashes of phrases that a task adds up before it passes them on.
HELD_HASHES = 2_000_000
#: Bits of such a hash that are counted; phrases that share them are counted together at first.
HASH_BITS = 40
_ID_BITS = 21
_ID_MASK = (1 << _ID_BITS) - 1
_REST_MASK = (1 << 3 * _ID_BITS) - 1
_MOST_WORDS = 500_000
_TEXT_BYTES = 1_000_000
_BREAK = b"\xff"  # never part of UTF-8
_BYTES = bytes(0xFF if c in b".,;:!?\n\v\f\r" else c for c in range(256)).lower()
_FACTOR = np.uint64(0xD6E8FEB86659FD93)


class _Branch(dict):
    """Goes from a word to what follows it: another branch, or a table of rests of phrases."""


class PhraseTrie:
    """Counts of phrases of up to four word numbers.

    Below the first word, the rest of a phrase is one number with a slot for each word, the
    next one on top; going down a branch shifts it by a slot."""

    def __init__(self) -> None:
        self.root = _Branch()
        self.size = 0

    def add(self, first: np.ndarray, rest: np.ndarray) -> None:
        """Count phrases; equal ones are added up before they reach the trie."""
        order = np.lexsort((rest, first))
        first, rest = first[order], rest[order]
        fresh = np.ones(len(first), bool)
        fresh[1:] = (first[1:] != first[:-1]) | (rest[1:] != rest[:-1])
        at = np.flatnonzero(fresh)
        self._add(self.root, first[at], rest[at], np.diff(at, append=len(first)))

    def _add(self, branch: _Branch, words: np.ndarray, rest: np.ndarray, counts: np.ndarray) -> None:
        begins = np.flatnonzero(np.diff(words, prepend=-1))
        rest_list, count_list = rest.tolist(), counts.tolist()
        for word, begin, end in zip(words[begins].tolist(), begins.tolist(), [*begins[1:].tolist(), len(words)]):
            below = branch.get(word)
            if below is None:
                below = branch[word] = {}
            if type(below) is _Branch:
                own = rest[begin:end]
                self._add(below, own >> 2 * _ID_BITS, own << _ID_BITS & _REST_MASK, counts[begin:end])
                continue
            before = len(below)
            for key, n in zip(rest_list[begin:end], count_list[begin:end]):
                below[key] = below.get(key, 0) + n
            self.size += len(below) - before
            if len(below) > TABLE_ENTRIES:
                branch[word] = self._burst(below)

    @staticmethod
    def _burst(table: dict[int, int]) -> _Branch:
        branch = _Branch()
        for key, n in table.items():
            branch.setdefault(key >> 2 * _ID_BITS, {})[key << _ID_BITS & _REST_MASK] = n
        return branch

    def _tables(self, below: dict, above: int, depth: int) -> Iterator[tuple[int, int, dict[int, int]]]:
        """Every table with the slots of the words that lead to it, and their number."""
        if type(below) is not _Branch:
            yield above, depth, below
            return
        for word, under in below.items():
            yield from self._tables(under, above | word << (2 - depth) * _ID_BITS, depth + 1)

    def take(self, leave: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Remove whole subtrees, the largest first, until at most ``leave`` phrases are held;
        returns first words, rests and counts."""
        def weight(below: dict) -> int:
            return sum(map(weight, below.values())) if type(below) is _Branch else len(below)

        weights = {word: weight(below) for word, below in self.root.items()}
        firsts, aboves, depths, tables = [], [], [], []
        for word in sorted(weights, key=weights.get, reverse=True):
            if self.size <= leave:
                break
            self.size -= weights[word]
            for above, depth, table in self._tables(self.root.pop(word), 0, 0):
                firsts.append(word)
                aboves.append(above)
                depths.append(depth)
                tables.append(table)
        sizes = [len(t) for t in tables]
        first, above, depth = (np.repeat(np.array(x, np.int64), sizes) for x in (firsts, aboves, depths))
        keys = np.fromiter(chain.from_iterable(tables), np.int64, sum(sizes))
        counts = np.fromiter(chain.from_iterable(t.values() for t in tables), np.int64, sum(sizes))
        return first, above | keys >> depth * _ID_BITS, counts


class _Words:
    """The words that a task has met, numbered from 1, with their texts and hashes."""

    def __init__(self) -> None:
        self.langs, self.texts, self.hashes = [""], [b""], array("Q", [0])


class _Numbers(dict):
    """Numbers the words of one language as they come; a word that is not frequent gets 0."""

    def __init__(self, lang: str, words: _Words, frequent: np.ndarray | None):
        super().__init__({_BREAK: 0})
        self.lang, self.start, self.words, self.frequent = lang, lang.encode() + b"\0", words, frequent

    def __missing__(self, word: bytes) -> int:
        key = xxhash.xxh64_intdigest(self.start + word, 42)
        if self.frequent is not None and not is_set(self.frequent, key):
            self[word] = 0
            return 0
        self[word] = len(self.words.texts)
        self.words.langs.append(self.lang)
        self.words.texts.append(word)
        self.words.hashes.append(key)
        return self[word]


class _Reader:
    """Reads the texts of one task as word numbers; subclasses say what is counted."""

    def __init__(self, frequent_words: np.ndarray | None = None):
        self.frequent_words = frequent_words
        self.clear()

    def clear(self) -> None:
        self.words, self.numbers = _Words(), {}

    def phrases(self, ids: np.ndarray, size: int, fresh: int) -> tuple[np.ndarray, np.ndarray]:
        """Where phrases of ``size`` words start that end at ``fresh`` or later, and their hashes."""
        start = np.arange(max(fresh - size + 1, 0), len(ids) - size + 1)
        for k in range(size):
            start = start[ids[start + k] > 0]
        hashes = np.array(self.words.hashes, np.uint64)
        keys = np.full(len(start), size, np.uint64)
        for k in range(size):
            keys = keys * _FACTOR + hashes[ids[start + k]]
        return start, mix(keys)

    def count(self, ids: np.ndarray, fresh: int) -> None:
        """Count what ends at place ``fresh`` or later."""
        raise NotImplementedError

    def results(self, all_of_it: bool) -> Iterator[pa.RecordBatch]:
        """What has to leave the task now."""
        raise NotImplementedError

    def _groups(self, batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
        """The texts of each language, joined to about ``_TEXT_BYTES``."""
        for lang in batch["lang"].unique().to_pylist():
            own, held = [], 0
            for text in batch.filter(pc.equal(batch["lang"], lang))["text"]:
                own.append(text.as_py())
                held += len(own[-1])
                if held > _TEXT_BYTES:
                    yield lang, _BREAK.join(own)
                    own, held = [], 0
            yield lang, _BREAK.join(own)

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in self._groups(batch):
                last = np.empty(0, np.int64)
                for piece in pieces(text.translate(_BYTES).replace(_BREAK, b" \xff ")):
                    numbers = self.numbers.setdefault(lang, _Numbers(lang, self.words, self.frequent_words))
                    words = piece.split()
                    ids = np.concatenate([last, np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))])
                    self.count(ids, len(last))
                    last = ids[1 - LONGEST:]
                    yield from self.results(False)
                    if sum(map(len, self.numbers.values())) > _MOST_WORDS:
                        yield from self.results(True)
                        # Numbers start anew, so the words before the cut are numbered again.
                        before = [self.words.texts[i] if i else _BREAK for i in last.tolist()]
                        self.clear()
                        numbers = self.numbers[lang] = _Numbers(lang, self.words, self.frequent_words)
                        last = np.array([numbers[w] for w in before], np.int64)
        yield from self.results(True)


class _PhraseHashes(_Reader):
    """``(key, n)``: hashes of phrases of two words and more."""

    def clear(self) -> None:
        super().clear()
        self.held: list[np.ndarray] = []

    def count(self, ids: np.ndarray, fresh: int) -> None:
        self.held += [self.phrases(ids, size, fresh)[1] for size in range(2, LONGEST + 1)]

    def results(self, all_of_it: bool) -> Iterator[pa.RecordBatch]:
        if self.held and (all_of_it or sum(map(len, self.held)) > HELD_HASHES):
            keys = np.concatenate(self.held) & np.uint64((1 << HASH_BITS) - 1)
            keys, counts = np.unique(keys, return_counts=True)
            self.held = []
            yield pa.record_batch({"key": keys.view(np.int64), "n": counts.astype(np.int64)})


def _run(words: _Words, slots: list[np.ndarray], counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """``(lang, phrase, n)`` in order, from the word numbers of each phrase; 0 is no word."""
    texts = pa.array(words.texts, pa.binary())
    parts = [texts.take(pa.array(slot, mask=slot == 0)) for slot in slots]
    phrases = pc.binary_join_element_wise(*parts, pa.scalar(b" "), null_handling="skip").cast(pa.string())
    run = pa.table({"lang": pa.array(words.langs).take(pa.array(slots[0])), "phrase": phrases, "n": counts})
    yield from run.sort_by([("lang", "ascending"), ("phrase", "ascending")]).to_batches(max_chunksize=100_000)


class _SingleWords(_Reader):
    """``(lang, phrase, n)`` for phrases of one word, in sorted runs."""

    def clear(self) -> None:
        super().clear()
        self.counts = np.zeros(1, np.int64)

    def count(self, ids: np.ndarray, fresh: int) -> None:
        counts = np.bincount(ids[fresh:], minlength=len(self.words.texts))
        counts[:len(self.counts)] += self.counts
        self.counts = counts

    def results(self, all_of_it: bool) -> Iterator[pa.RecordBatch]:
        if all_of_it:
            found = np.flatnonzero(self.counts[1:]) + 1
            yield from _run(self.words, [found], self.counts[found])


class _Phrases(_Reader):
    """``(lang, phrase, n)`` for phrases of two words and more, in sorted runs."""

    def __init__(self, frequent_words: np.ndarray | None = None, frequent_phrases: np.ndarray | None = None):
        self.frequent_phrases = frequent_phrases
        super().__init__(frequent_words)

    def clear(self) -> None:
        super().clear()
        self.trie = PhraseTrie()

    def count(self, ids: np.ndarray, fresh: int) -> None:
        for size in range(2, LONGEST + 1):
            start, keys = self.phrases(ids, size, fresh)
            if self.frequent_phrases is not None:
                start = start[is_set(self.frequent_phrases, keys.view(np.int64)) > 0]
            rest = np.zeros(len(start), np.int64)
            for k in range(1, LONGEST):
                rest = rest << _ID_BITS | (ids[start + k] if k < size else 0)
            self.trie.add(ids[start], rest)

    def results(self, all_of_it: bool) -> Iterator[pa.RecordBatch]:
        if self.trie.size <= (0 if all_of_it else HELD_PHRASES):
            return
        first, rest, counts = self.trie.take(0 if all_of_it else HELD_PHRASES // 2)
        yield from _run(self.words, [first, rest >> 2 * _ID_BITS, rest >> _ID_BITS & _ID_MASK, rest & _ID_MASK], counts)


def phrase_counts(spark: SparkSession, docs: DataFrame, least: int = LEAST_COUNT, lang_col: str = "lang",
                  text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """``(lang, phrase, words, n)`` for all phrases of one to four words with at least ``least``
    occurrences, and ``(lang, n)`` with the number of all words."""
    folder = scratch_path(spark, "phrases")
    rows = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text")).where("text IS NOT NULL")

    def merged(name: str, reader: _Reader) -> DataFrame:
        rows.mapInArrow(reader, "lang string, phrase string, n long").write.parquet(f"{folder}/{name}_runs")
        (spark.read.parquet(f"{folder}/{name}_runs").repartitionByRange("lang", "phrase")
         .groupBy("lang", "phrase").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/{name}"))
        return spark.read.parquet(f"{folder}/{name}")

    enough = F.col("n") >= least
    words = merged("words", _SingleWords())
    # The same hash as in _Numbers.
    frequent_words = bit_table(words.where(enough).select(F.xxhash64(F.concat("lang", F.lit("\0"), "phrase")).alias("key")))
    # Dealt out before they are added up: within a task, few of them still have an equal.
    hashes = (rows.mapInArrow(_PhraseHashes(frequent_words), "key long, n long").repartition("key")
              .groupBy("key").agg(F.sum("n").alias("n")))
    phrases = merged("phrases", _Phrases(frequent_words, bit_table(hashes.where(enough))))
    return (words.unionByName(phrases).where(enough).select("lang", "phrase", F.split("phrase", " ").alias("words"), "n"),
            words.groupBy("lang").agg(F.sum("n").alias("n")))


def _run_of(first: Column | int, size: Column | int) -> Column:
    """``size`` of the words from place ``first`` on, joined as a phrase."""
    return F.array_join(F.slice("words", first, size), " ")


def find_collocations(spark: SparkSession, docs: DataFrame, best: int = 2_000, least: int = LEAST_COUNT,
                      lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``best`` phrases of two to four words of
    each language.

    Only A-Z lose their case.  Words end at spaces and tabs, and phrases don't go beyond a line
    end or any of ``.,;:!?``.  ``a`` counts the phrase, ``l`` and ``r`` its two parts at the
    cut that scores lowest (the first such cut), ``n`` all words of the language, and the score
    is 2,000,000 a / (l + r), rounded down.  A phrase under ``least`` occurrences is left out,
    and so is one that lies inside a longer one with at least 0.8 of its occurrences.  Equal
    scores are ranked by ``a``, then by the phrase.  A missing language is ``und``; null and
    empty texts hold nothing, and repeated rows count each time.  Other columns are ignored."""
    counts, totals = phrase_counts(spark, docs, least, lang_col, text_col)
    phrases = counts.where(F.size("words") > 1).withColumnRenamed("n", "a")
    size = F.size("words")
    cuts = phrases.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", _run_of(1, F.col("cut")).alias("left"), _run_of(F.col("cut") + 1, size - F.col("cut")).alias("right"))
    for part, n in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(n)), ["lang", part])
    score = idiv(F.col("a").cast("decimal(38,0)") * 2_000_000, F.col("l") + F.col("r"))
    lowest = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("at"))
              .select("lang", "phrase", "a", "at.l", "at.r", "at.score"))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda first: F.array_join(F.slice("words", first, n), " "))))
    longer = (phrases.where(size > 2).select("lang", "a", F.explode(inner).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = (lowest.join(longer, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (F.col("longer") < F.col("a") - idiv("a", 5))))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    # One row for each language.
    return (kept.withColumn("rank", place).where(F.col("rank") <= best).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
