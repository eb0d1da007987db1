"""A filter of fixed size for 64-bit keys: it lets all known keys pass and few others."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 24


def build(keys: DataFrame, column: str) -> np.ndarray:
    """The filter for the keys in ``column``, 2 MB whatever their number; Spark sets the bits."""
    mask = (1 << BITS) - 1
    bit = F.explode(F.array(F.col(column).bitwiseAND(mask), F.shiftrightunsigned(column, BITS).bitwiseAND(mask)))
    words = keys.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits")).toArrow()
    table = np.zeros(1 << (BITS - 6), np.uint64)
    table[words.column("word").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return table


def known(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key passes."""
    mask = np.uint64((1 << BITS) - 1)
    has = lambda k: (table[(k >> np.uint64(6)).astype(np.int64)] >> (k & np.uint64(63))) & np.uint64(1)
    return (has(keys & mask) & has((keys >> np.uint64(BITS)) & mask)).astype(bool)
