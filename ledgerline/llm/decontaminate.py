"""Documents that hold passages of a benchmark, also where single words were replaced.

Spaced seeds, fixed masks over neighbouring words, are hashed in benchmark items
and documents alike. Positions a mask leaves out may differ, so a replaced word
spoils only the seeds that look at it. Documents' seeds are first tested against a
bitmap of the benchmark's seeds, of fixed size, so hardly any reach the join. Around
every joined pair the words themselves are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bitmap
from ledgerline.llm.tables import read, stored
from ledgerline.llm.words import Words, blocks, lists, mix, split_words

# Wherever a fifth of 10 to 20 words is replaced, one of these masks fits between the replaced words.
MASKS = ("1101111", "111010011", "1100010111", "1111101", "1110111", "101001111")
SPAN = max(map(len, MASKS))
# A passage counts when this many words in a row, or the whole item if it is shorter, agree for the most part.
STRETCH, AGREEING = 20, 0.8


def seeds(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all seeds that lie within one text of at least ``SPAN`` words, and the first word of each."""
    long = words.per_row >= SPAN
    seed, place = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for k, mask in enumerate(MASKS):
        size = len(words.hash) - len(mask) + 1
        if size <= 0:
            continue
        first = np.flatnonzero((words.row[:size] == words.row[len(mask) - 1:]) & long[words.row[:size]])
        h = np.full(size, k + 1, np.uint64)
        for j in [j for j, c in enumerate(mask) if c == "1"]:
            h = h * np.uint64(0x9E3779B97F4A7C15) + words.hash[j:j + size]
        seed.append(mix(h[first]))
        place.append(first)
    return np.concatenate(seed), np.concatenate(place)


def _benchmark_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch):
            words = split_words(block.column("text"))
            begin = np.searchsorted(words.row, np.arange(words.n_rows))
            seed, first = seeds(words)
            order = np.argsort(words.row[first], kind="stable")
            row, seed, first = words.row[first][order], seed[order], first[order]
            yield pa.RecordBatch.from_arrays(
                [block.column("item_id"), lists(words.row, words.hash.view(np.int64), words.n_rows),
                 lists(row, seed.view(np.int64), words.n_rows), lists(row, (first - begin[row]).astype(np.int32), words.n_rows)],
                ["item_id", "item_words", "seeds", "places"])


def _overlap(doc: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Of the stretch that agrees best when word ``i`` of the item is laid on ``i + shift`` of ``doc``:
    first word in ``doc``, words, agreeing words."""
    length = min(STRETCH, len(item))
    at, to = max(0, shift), min(len(doc), len(item) + shift)
    if to - at < length:
        return 0, 0, 0
    same = np.concatenate([[0], np.cumsum(doc[at:to] == item[at - shift:to - shift])])
    agree = same[length:] - same[:-length]
    best = int(agree.argmax())
    return at + best, length, int(agree[best])


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of documents and benchmark items that share a passage.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other columns are ignored. Returns
    doc_id, text_key (a hash of the text), item_id, first_word, n_words and n_agreeing of the best stretch.
    Null and empty texts share nothing, nor do texts of under ten words. Repeated
    rows give one pair.
    """
    spark = docs.sparkSession
    items = stored(benchmark.select("item_id", "text").distinct().mapInArrow(
        _benchmark_rows, "item_id long, item_words array<long>, seeds array<long>, places array<int>"))
    item_seeds = items.select("item_id", F.explode(F.arrays_zip("seeds", "places")).alias("s")).select(
        "item_id", F.col("s.seeds").alias("seed"), F.col("s.places").alias("place"))
    known = spark.sparkContext.broadcast(bitmap.build(item_seeds, "seed"))

    def near_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stretches of documents around possible seeds of the benchmark."""
        for batch in batches:
            for block in blocks(batch):
                words = split_words(block.column("text"))
                seed, first = seeds(words)
                hit = np.flatnonzero(bitmap.known(known.value, seed))
                hit = hit[np.argsort(first[hit], kind="stable")]
                seed, first = seed[hit], first[hit]
                if not len(hit):
                    continue
                row = words.row[first]
                new = np.ones(len(first), bool)
                new[1:] = (row[1:] != row[:-1]) | (first[1:] - first[:-1] > STRETCH)
                part = np.cumsum(new) - 1
                begin, end = np.searchsorted(words.row, row[new]), np.searchsorted(words.row, row[new], "right")
                last = first[np.append(np.flatnonzero(new)[1:], len(first)) - 1]
                at, to = np.maximum(begin, first[new] - STRETCH), np.minimum(end, last + SPAN + STRETCH)
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id").take(pa.array(row[new])), block.column("text_key").take(pa.array(row[new])),
                     pa.array(at - begin), pa.array([words.hash[i:j].view(np.int64) for i, j in zip(at, to)], pa.list_(pa.int64())),
                     lists(part, seed.view(np.int64), len(at)), lists(part, (first - at[part]).astype(np.int32), len(at))],
                    ["doc_id", "text_key", "at", "words", "seeds", "places"])

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, item = batch.column("words"), batch.column("item_words")
            found = [_overlap(doc[k].values.to_numpy(), item[k].values.to_numpy(), shift)
                     for k, shift in enumerate(batch.column("shift").to_pylist())]
            first, length, agree = np.array(found, np.int64).reshape(-1, 3).T
            out = pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), batch.column("item_id"),
                 pa.array(first + batch.column("at").to_numpy()), pa.array(length), pa.array(agree)],
                ["doc_id", "text_key", "item_id", "first_word", "n_words", "n_agreeing"])
            yield out.filter(pa.array((length > 0) & (agree >= AGREEING * length)))

    stretches = stored(docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        near_seeds, "doc_id long, text_key long, at long, words array<long>, seeds array<long>, places array<int>")
        .withColumn("stretch", F.xxhash64("doc_id", "text_key", "at")))
    hits = stretches.select("stretch", F.explode(F.arrays_zip("seeds", "places")).alias("s"))
    laid = hits.select("stretch", F.col("s.seeds").alias("seed"), F.col("s.places").alias("there")).join(item_seeds, "seed").select(
        "stretch", "item_id", (F.col("there") - F.col("place")).alias("shift")).distinct()
    compared = laid.join(stretches.drop("seeds", "places"), "stretch").join(items.select("item_id", "item_words"), "item_id")
    pairs = compared.select("doc_id", "text_key", "item_id", "at", "words", "item_words", "shift").mapInArrow(
        verified, "doc_id long, text_key long, item_id long, first_word long, n_words long, n_agreeing long")
    best = F.max_by(F.struct("first_word", "n_words", "n_agreeing"), F.struct("n_agreeing", -F.col("first_word"))).alias("best")
    return pairs.groupBy("doc_id", "text_key", "item_id").agg(best).select("doc_id", "text_key", "item_id", "best.*")


def without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text shares no passage with the benchmark, with all their columns."""
    found = find_passages(docs, benchmark).select(F.col("text_key").alias("_text_key")).distinct()
    return docs.join(found, F.xxhash64(docs["text"]) == F.col("_text_key"), "left_anti")


def run_find_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item and where it lies."""
    return find_passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")).drop("text_key")
