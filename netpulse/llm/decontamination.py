"""Benchmark items inside training documents."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.llm.passages import CONTAINMENT, PassageIndex

BLOCK_ITEMS = 20_000
BLOCK_CHARS = 50_000_000
_TEXTS_AT_ONCE = 500


def passage_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[pd.DataFrame]:
    """The distinct texts of ``items`` as ``(item_id, text)`` in blocks of about
    ``BLOCK_ITEMS`` rows and ``BLOCK_CHARS`` characters at most.

    Equal texts are one item with their smallest id; null and empty texts are none."""
    distinct = (items.where(F.length(text_col) > 0).groupBy(F.col(text_col).alias("text"))
                .agg(F.min(id_col).alias("item_id")))
    n, chars = distinct.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    blocks = max(-(-n // BLOCK_ITEMS), -(-chars // BLOCK_CHARS))
    for block in range(blocks):
        yield distinct.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id").toPandas()


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text",
               containment: float = CONTAINMENT) -> DataFrame:
    """``(id_col, item_id, containment, shared_shingles, item_shingles)``: one row for each
    row of ``docs`` and item of which it holds at least ``containment``.

    Items are searched block by block against all documents, each read as a whole.  Items
    of equal text count as the one with the smallest id.  An item of fewer than five words
    is found wherever its words stand in a row.  Null and empty texts hold nothing."""
    schema = f"{id_col} {docs.schema[id_col].dataType.simpleString()}, item_id {items.schema[item_id_col].dataType.simpleString()}, containment double, shared_shingles int, item_shingles int"
    rows = docs.select(id_col, F.col(text_col).alias("_text"))

    def search(index: PassageIndex, ids: list):
        def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for start in range(0, len(batch), _TEXTS_AT_ONCE):
                    part = batch.iloc[start:start + _TEXTS_AT_ONCE]
                    text, item, shared = index.find(part["_text"].tolist())
                    if not len(item):
                        continue
                    sizes = [len(index.shingles[i]) for i in item]
                    yield pd.DataFrame({id_col: part[id_col].iloc[text].to_numpy(), "item_id": [ids[i] for i in item],
                                        "containment": shared / sizes, "shared_shingles": shared,
                                        "item_shingles": sizes})
        return rows.mapInPandas(scan, schema)

    found = docs.sparkSession.createDataFrame([], schema)
    for block in passage_blocks(items, item_id_col, item_text_col):
        found = found.unionByName(search(PassageIndex(block["text"].tolist(), containment), block["item_id"].tolist()))
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                      item_text_col: str = "text", containment: float = CONTAINMENT) -> DataFrame:
    """``docs`` without the rows that hold an item (see :func:`find_items`)."""
    for block in passage_blocks(items, item_id_col, item_text_col):
        index = PassageIndex(block["text"].tolist(), containment)

        @F.pandas_udf("boolean")
        def clean(texts: pd.Series) -> pd.Series:
            kept = pd.Series(True, index=range(len(texts)))
            for start in range(0, len(texts), _TEXTS_AT_ONCE):
                kept.iloc[start + index.find(texts.iloc[start:start + _TEXTS_AT_ONCE].tolist())[0]] = False
            return kept

        docs = docs.where(clean(F.col(text_col)))
    return docs
