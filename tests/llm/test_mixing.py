"""Mixing reaches the wanted shares of tokens on made-up texts."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.mixing import mix_documents, repeat_by_rate


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(6)
    words = {"en": "the of and to in".split(), "fr": "le des et un dans".split()}
    rows = []
    for k in range(1200):
        lang = "en" if rng.random() < 0.7 else "fr"
        source = "big" if k % 2 else ("a", "b", None)[k % 3]
        rows.append((k, source, lang, " ".join(rng.choices(words[lang], k=rng.randint(20, 40)))))
    return spark.createDataFrame(rows, "doc_id long, source string, lang string, text string").cache()


def shares(mixed, column):
    sums = {r[0]: r[1] for r in mixed.groupBy(column).agg(F.sum(F.col("tokens") * F.col("rate"))).collect()}
    return {k: v / sum(sums.values()) for k, v in sums.items()}


def test_sources_and_languages_reach_their_targets(docs):
    mixed = mix_documents(docs, weights={"en": 0.6, "fr": 0.4}, source_weights={"big": 0.25, "a": 0.25, "b": 0.3, "": 0.2})
    assert mixed.where("rate < 1").count() == 0
    assert shares(mixed, "source") == pytest.approx({"big": 0.25, "a": 0.25, "b": 0.3, None: 0.2}, abs=0.01)
    assert shares(mixed, "lang") == pytest.approx({"en": 0.6, "fr": 0.4}, abs=0.01)


def test_repeating_keeps_the_columns_and_all_rows(docs):
    more = docs.select("*", F.lit(-7).alias("tokens"), F.lit("mine").alias("rate")).union(docs.limit(1).selectExpr("-1L", "null", "null", "null", "-7", "'mine'"))
    out = repeat_by_rate(more)
    assert out.columns == more.columns
    assert {(r.tokens, r.rate) for r in out.select("tokens", "rate").distinct().collect()} == {(-7, "mine")}
    assert out.select("doc_id").distinct().count() == more.count()
    assert repeat_by_rate(more.where("false")).collect() == []
