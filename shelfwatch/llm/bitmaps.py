"""A bitmap of fixed size that tells which keys may occur in a table.

Its size does not depend on the table, so it can go to every task. A key that is
absent from the bitmap is surely absent from the table; the others still need a
join. With very many keys it lets everything through, and only that join remains.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 22


def build_bitmap(keys: DataFrame, key: Column) -> np.ndarray:
    """The bitmap of a 64-bit integer key: ``2**BITS`` bits in 64-bit parts, combined by Spark."""
    place = F.shiftrightunsigned(key, 64 - BITS)
    parts = (keys.where(key.isNotNull()).select(place.alias("place"))
             .groupBy(F.shiftright("place", 6).alias("part"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("set")).collect())
    bitmap = np.zeros(1 << (BITS - 6), np.int64)
    for part, bits in parts:
        bitmap[part] = bits
    return bitmap.view(np.uint64)


def in_bitmap(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each unsigned 64-bit key may be in the table."""
    place = keys >> np.uint64(64 - BITS)
    return (bitmap[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1
