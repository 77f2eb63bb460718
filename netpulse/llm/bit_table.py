"""A set of 64-bit keys as a table of bits that every task can hold.

The table has a fixed size whatever the number of keys.  A key that is in the set is always
found; another one may be taken for it, more often the fuller the table is."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 27


def bit_table(keys: DataFrame) -> np.ndarray:
    """The table of all values in the column ``key``, as bytes: 16 MB."""
    place = F.col("key").bitwiseAND(F.lit(BITS - 1)) + 1
    parts = (keys.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).toPandas())
    table = np.zeros((BITS >> 15, 4_096), np.uint8)
    for part, bits in zip(parts["part"], parts["bits"]):
        table[part - 1] = np.frombuffer(bits, np.uint8)
    return table.reshape(-1)


def is_set(table: np.ndarray, keys: np.ndarray | int) -> np.ndarray:
    """1 for every key whose bit is set, else 0."""
    at = keys & (BITS - 1)
    return table[at >> 3] >> (at & 7) & 1
