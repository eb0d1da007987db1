"""From raw documents to training shards.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.decontaminate import without_passages
from ledgerline.llm.grading import keep_good, train_grades
from ledgerline.llm.jaccard import one_of_each_group
from ledgerline.llm.mixing import repeat_by_rate
from ledgerline.llm.sharding import shard_rows
from ledgerline.llm.tables import read, stored

SHARDS = 16


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents and those of low quality."""
    return keep_good(docs, train_grades(docs, read(spark, sf_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return without_passages(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that sources and languages even out; none is lost."""
    return repeat_by_rate(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle all rows into shards."""
    return shard_rows(docs, SHARDS, [F.col("doc_id"), F.xxhash64("text")])


STAGES = [
    ("quality", keep_good_quality),
    ("near copies", drop_near_copies),
    ("benchmark", drop_benchmark_passages),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
