"""A filter of fixed size that tells which 64-bit keys may be in a table.

A table of keys that grows with the corpus can't be broadcast, but a bitmap of it can:
its size never changes. It lets through every key of the table and a few others, which a
later join drops, so that join moves a small part of the rows. On a corpus so large that
the bitmap fills up, it lets more rows through and the result is the same.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 25


def bitmap(keys: DataFrame, column: str) -> np.ndarray:
    """The set bits for the keys: 2^BITS bits, four megabytes, however many keys there are."""
    place = F.shiftrightunsigned(column, 64 - BITS)
    words = keys.select(F.shiftright(place, 6).alias("word"), F.expr(f"shiftleft(1L, int(shiftrightunsigned({column}, {64 - BITS}) & 63))").alias("bit"))
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    filled = np.zeros(1 << (BITS - 6), dtype=np.int64)
    filled[found["word"].to_numpy(dtype=np.int64)] = found["bits"].to_numpy(dtype=np.int64)
    return filled.view(np.uint64)


def may_hold(filled: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each key, whether the table may hold it."""
    place = keys.view(np.uint64) >> np.uint64(64 - BITS)
    return (filled[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
