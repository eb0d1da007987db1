"""Keeping one row per key in one scan and one shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(rows: DataFrame, key: str, order: Sequence[Column | str], columns: Sequence[str]) -> DataFrame:
    """``columns`` of the first row by ``order`` of every non-null ``key``.

    As only the first place is asked for, Spark already keeps one row per key in each
    task before the shuffle, so a key with very many rows does not gather in one task.
    """
    place = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return rows.where(F.col(key).isNotNull()).withColumn("_place", place).where(F.col("_place") == 1).select(*columns)
