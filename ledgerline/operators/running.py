"""Numbers and totals that run on through very long groups, without one task having to read a whole group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(rows: DataFrame, group: str, order: Sequence[str], totals: Mapping[str, Column]) -> DataFrame:
    """``rows`` with the sums of ``totals`` from the start of their ``group`` up to each row, by ``order`` (nulls first).

    Rows are divided into ranges of group and order, which many tasks add up at once. A range goes on with at most one
    group of the range before it, so what has to be carried on is one row for each range. A null group is a group of its own.
    """
    # Where the ranges end is estimated anew at each run, so they are written down first.
    values = {f"_{name}": value for name, value in totals.items()}
    ranged = rows.withColumns(values).repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy(group, "_range").agg(*[F.sum(v).alias(v) for v in values])
    carried = sums.select(F.col(group).alias("_group"), F.col("_range").alias("_at"), F.count(F.lit(1)).over(before).alias("_earlier"),
                          *[F.sum(v).over(before).alias(f"{v}_before") for v in values]).where("_earlier > 0")
    inside = Window.partitionBy("_range", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = ranged.withColumns({v: F.sum(v).over(inside) for v in values})
    same = (F.col("_range") == F.col("_at")) & F.col(group).eqNullSafe(F.col("_group"))
    return summed.join(F.broadcast(carried), same, "left").select(  # at most as many rows as there are ranges
        *rows.columns, *[(F.col(f"_{name}") + F.coalesce(f"_{name}_before", F.lit(0))).alias(name) for name in totals])
