"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it is connected with, for every node of ``edges`` (a, b) but the roots.

    Alternates two steps until nothing changes: neighbours above a node are tied to the least neighbour, then
    those below it. A node of many edges is never gathered in one place: only its least neighbour is.
    """
    now = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        above = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        root = above.groupBy("a").agg(F.min("b").alias("m"))
        tied = above.join(root, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e"))
        now = stored(tied.select("e.a", F.col("e.m").alias("b")).where("a != b").distinct())
