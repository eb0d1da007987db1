"""Reproducible shuffling of a table into shards of near equal row counts.

Rows are numbered from 0 without gaps. A Feistel network permutes these
numbers; where a value falls outside the range, the network is applied again
until it falls inside (cycle walking), which keeps the mapping one to one.
The place ``p`` of a row gives its shard ``p % n_shards`` and its slot
``p // n_shards``, so the place of any row, and the row of any place, can be
computed without a global sort.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import read, stored
from ledgerline.llm.words import mix

# Rows are numbered within this many hashed buckets: enough that a bucket of a very
# large table is sorted by one task, and few enough that their counts are a small table.
BUCKETS = 8192
ROUNDS = 6


class Permutation:
    """A keyed one-to-one mapping of 0..n-1 onto itself."""

    def __init__(self, n: int, seed: int = 0):
        self.n = n
        self.half = np.uint64(max(1, math.ceil(math.log2(max(n, 2)) / 2)))
        self.mask = np.uint64((1 << int(self.half)) - 1)
        self.keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed) * np.uint64(1_000_003))

    def _once(self, x: np.ndarray, backward: bool) -> np.ndarray:
        left, right = x >> self.half, x & self.mask
        for key in self.keys[::-1] if backward else self.keys:
            if backward:
                left, right = right ^ (mix(left ^ key) & self.mask), left
            else:
                left, right = right, left ^ (mix(right ^ key) & self.mask)
        return (left << self.half) | right

    def _walk(self, x: np.ndarray, backward: bool) -> np.ndarray:
        out = self._once(np.asarray(x, np.uint64), backward)
        while len(outside := np.flatnonzero(out >= self.n)):
            out[outside] = self._once(out[outside], backward)
        return out.astype(np.int64)

    def place(self, number: np.ndarray) -> np.ndarray:
        return self._walk(number, False)

    def number(self, place: np.ndarray) -> np.ndarray:
        """The inverse of ``place``."""
        return self._walk(place, True)


def number_rows(df: DataFrame, by: list[Column], name: str) -> tuple[DataFrame, int]:
    """Add gap-free row numbers that depend on the values ``by`` alone, and return the row count too.

    Rows are hashed to buckets by these values, ordered by them within a bucket, and
    counted on from the buckets before. Rows equal in all of them are interchangeable.
    """
    bucket, start = f"{name}_bucket", f"{name}_start"
    bucketed = df.withColumn(bucket, F.pmod(F.xxhash64(*by), F.lit(BUCKETS)).cast("int"))
    counts = stored(bucketed.groupBy(bucket).agg(F.count(F.lit(1)).alias(start)))
    total = counts.agg(F.sum(start)).first()[0] or 0
    before = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(bucket, F.coalesce(F.sum(start).over(before), F.lit(0)).alias(start))
    rank = F.row_number().over(Window.partitionBy(bucket).orderBy(*by))
    ranked = bucketed.withColumn(name, rank.cast("long") - 1)
    numbered = ranked.join(F.broadcast(starts), bucket).withColumn(name, F.col(name) + F.col(start))
    return numbered.drop(bucket, start), total


def shard_rows(df: DataFrame, n_shards: int, by: list[Column], seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (from 0, gap-free within the shard).

    Row counts of shards differ by one at most. The result depends on the values
    ``by``, the row count and ``seed``, not on how the table is stored. Null values
    are values like any other; repeated rows each get a place of their own; an empty
    table stays empty. Columns named ``shard`` or ``slot`` are replaced.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    name = "_row_number"
    numbered, total = number_rows(df, by, name)
    permutation = Permutation(total, seed)

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permutation.place(numbers.to_numpy()))

    placed = numbered.withColumn(name, place(name))
    return placed.withColumns({
        "shard": F.pmod(F.col(name), F.lit(n_shards)).cast("int"),
        "slot": F.expr(f"{name} div {n_shards}"),
    }).drop(name)


def run_shard_documents(spark: SparkSession, data_dir: str, n_shards: int = 16) -> DataFrame:
    """Place every document in a shard; one row per document with a digest of its text instead of the text.

    The law is ``rows``: shard sizes differ by one row at most. A null text counts
    as empty.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = shard_rows(docs, n_shards, [F.col(c) for c in ("doc_id", "text_crc32", "size")])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
