"""Sharding: one-to-one permutation, even shards, independence of storage, odd rows."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm.sharding import Permutation, shard_rows

SCHEMA = "doc_id long, text string, shard string, n long"
ROWS = [(i, f"text {i % 7}", "old", i) for i in range(200)] + [(None, None, None, None)] * 9 + [(5, "text 5", "old", 5)] * 40


@pytest.mark.parametrize("n", [1, 2, 3, 16, 17, 5000])
def test_permutation_is_one_to_one_and_inverts(n):
    p = Permutation(n, seed=4)
    places = p.place(np.arange(n))
    assert sorted(places) == list(range(n))
    assert (p.number(places) == np.arange(n)).all()


def place(df, n=16):
    return shard_rows(df, n, [F.col("doc_id"), F.col("text")])


def test_shards_are_even_and_slots_have_no_gaps(spark):
    got = place(spark.createDataFrame(ROWS, SCHEMA)).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter((r[0], r[1]) for r in ROWS)
    shards = {s: sorted(r.slot for r in got if r.shard == s) for s in range(16)}
    assert all(v == list(range(len(v))) for v in shards.values())
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1


def test_places_do_not_depend_on_order_or_partitions(spark):
    a = place(spark.createDataFrame(ROWS, SCHEMA).repartition(1)).collect()
    b = place(spark.createDataFrame(ROWS[::-1], SCHEMA).repartition(7)).collect()
    assert Counter(a) == Counter(b)


def test_empty_table(spark):
    assert place(spark.createDataFrame([], SCHEMA)).count() == 0
