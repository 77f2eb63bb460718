"""Ranked full-text search by the no-random-access algorithm (Fagin, Lotem and Naor, 2003).

Documents are worked on in blocks.  Within a block every query term has a list of its
documents, ordered by how much the term adds to their scores.  A query reads the lists of
its terms from the top, all to the same depth.  What it has read of a document is the lower
end of the document's score; adding the last value read of every list in which the document
hasn't appeared gives the upper end.  Documents whose upper end is below the tenth best lower
end are out.  Reading goes on until all others have their final score, so places and ties are
exact.  The best of all blocks are then ranked together.

A term's weight needs the number of documents that hold it, so a first pass counts those."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netpulse.llm.byte_words import pieces

BEST = 10
#: Items that are searched in one pass, and the characters that they may have together.
ITEMS_AT_ONCE, CHARS_AT_ONCE = 2_000, 20_000_000
BLOCK_POSTINGS = 2_000_000
_FIRST_DEPTH = 64
#: Separators are all ASCII characters but letters and digits; A-Z become a-z.
_TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, in lists of bounded length."""
    for piece in pieces((text or b"").translate(_TERM_BYTES)):
        yield piece.split()


class _Postings:
    """Which of the known terms a batch of texts holds, and how often."""

    def __init__(self, texts: pd.Series, known: dict[bytes, int]):
        self.lengths = np.zeros(len(texts), np.int64)
        docs, found, times = [], [], []
        for row, text in enumerate(texts):
            own = []
            for words in terms(text):
                self.lengths[row] += len(words)
                own.append(np.fromiter((known[w] for w in words if w in known), np.int64))
            term, tf = np.unique(np.concatenate(own), return_counts=True)
            docs.append(np.full(len(term), row))
            found.append(term)
            times.append(tf)
        self.doc, self.term, self.tf = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (docs, found, times))

    def blocks(self) -> Iterator[tuple[slice, slice]]:
        """Rows and their postings, about ``BLOCK_POSTINGS`` at a time."""
        ends = np.searchsorted(self.doc, np.arange(len(self.lengths)), "right")
        row, posting = 0, 0
        while row < len(ends):
            upto = max(int(np.searchsorted(ends, posting + BLOCK_POSTINGS, "right")), row + 1)
            yield slice(row, upto), slice(posting, int(ends[upto - 1]))
            row, posting = upto, int(ends[upto - 1])


def best_rows(lists: list[tuple[np.ndarray, np.ndarray]], rows: int, best: int = BEST) -> tuple[np.ndarray, np.ndarray]:
    """``(row, score)`` of all rows that may be among the ``best``, by sequential reads.

    ``lists`` holds for each term its rows and what it adds to their scores, highest first.
    Rows with a score of 0 are left out; rows that tie with the last place are kept."""
    lower = np.zeros(rows, np.int64)
    seen = np.zeros((len(lists), rows), bool)
    begin, depth = 0, _FIRST_DEPTH
    while True:
        last = np.zeros(len(lists), np.int64)
        for nth, (docs, adds) in enumerate(lists):
            lower[docs[begin:depth]] += adds[begin:depth]
            seen[nth, docs[begin:depth]] = True
            if depth < len(docs):
                last[nth] = adds[depth - 1]
        upper = lower + last.sum() - last @ seen
        least = np.partition(lower, rows - best)[rows - best] if rows > best else 0
        alive = np.flatnonzero((upper >= least) & (upper > 0))
        if (upper[alive] == lower[alive]).all():
            return alive, lower[alive]
        begin, depth = depth, depth * 2


def _item_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[pd.DataFrame]:
    """The items as ``(item, texts)``, one row for each id, in blocks of bounded size."""
    own = items.groupBy(F.col(id_col).alias("item")).agg(F.collect_set(F.col(text_col).cast("binary")).alias("texts"))
    size = F.coalesce(F.aggregate("texts", F.lit(0).cast("long"), lambda n, t: n + F.length(t)), F.lit(0))
    n, chars = own.agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    blocks = max(-(-n // ITEMS_AT_ONCE), -(-chars // CHARS_AT_ONCE))
    for block in range(blocks):
        yield own.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toPandas()


def _search(docs: DataFrame, block: pd.DataFrame, item_type: str, best: int) -> DataFrame:
    """``(item_id, doc_id, score)``: each item's best rows of every block of documents."""
    known: dict[bytes, int] = {}
    wanted = [np.unique([known.setdefault(w, len(known)) for text in texts for words in terms(text) for w in words]).astype(np.int64)
              for texts in block["texts"]]
    ids = block["item"].tolist()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, total = np.zeros(len(known) + 1, np.int64), 0
        for batch in batches:
            found = _Postings(batch["text"], known)
            held[:-1] += np.bincount(found.term, minlength=len(known))
            held[-1] += (found.lengths > 0).sum()
            total += found.lengths.sum()
        filled = np.flatnonzero(held)
        yield pd.DataFrame({"term": np.append(filled, -1), "n": np.append(held[filled], total)})

    counts = docs.select("text").mapInPandas(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    held = np.zeros(len(known) + 1, np.int64)
    held[counts["term"][counts["term"] >= 0]] = counts["n"][counts["term"] >= 0]
    texts, length = int(held[-1]), int(counts["n"][counts["term"] < 0].sum())
    weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * int(df) + 1))) for df in held[:-1]], np.int64)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = _Postings(batch["text"], known)
            penalty = 100 - 90 + 90 * found.lengths * texts // max(length, 1)
            for rows, own in found.blocks():
                doc, term, tf = found.doc[own], found.term[own], found.tf[own]
                adds = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * penalty[doc]))
                order = np.lexsort((-adds, term))
                doc, adds = doc[order] - rows.start, adds[order]
                ends = np.cumsum(np.bincount(term, minlength=len(known)))
                begins = np.append(0, ends)
                for item, list_terms in zip(ids, wanted):
                    lists = [(doc[begins[t]:ends[t]], adds[begins[t]:ends[t]]) for t in list_terms if begins[t] < ends[t]]
                    if lists:
                        row, score = best_rows(lists, rows.stop - rows.start, best)
                        yield pd.DataFrame({"item_id": [item] * len(row), "doc_id": batch["doc_id"].iloc[row + rows.start].to_numpy(), "score": score})

    schema = f"item_id {item_type}, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score long"
    return docs.mapInPandas(search, schema)


def rank_documents(spark: SparkSession, docs: DataFrame, items: DataFrame, best: int = BEST, id_col: str = "doc_id",
                   text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``best`` documents of each item with a score above 0.

    Terms are runs of letters and digits and of all characters beyond ASCII; only A-Z lose
    their case.  A term that is in fewer documents, more often, and in shorter ones adds more.
    Equal scores are ranked by id.  Null and empty texts hold no term, so they are never found
    and find nothing.  Rows that repeat an item's id add their terms to it; rows that repeat a
    document's id are documents of their own.  Items are searched in blocks of bounded size."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    item_type = items.schema[item_id_col].dataType.simpleString()
    found = spark.createDataFrame([], f"item_id {item_type}, doc_id {rows.schema['doc_id'].dataType.simpleString()}, score long")
    for block in _item_blocks(items, item_id_col, item_text_col):
        found = found.unionByName(_search(rows, block, item_type, best))
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")
