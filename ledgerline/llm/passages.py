"""Passages that repeat across documents.

A passage can start anywhere in a line, so line breaks do not delimit it. Paragraphs are stretches of
``LENGTH`` words that begin where a hash of the next words is lowest in its
surroundings; the same passage is cut the same way wherever it stands, and one of over 50 words
holds a whole paragraph for certain. MinHash bands over pairs of words bring similar paragraphs together.
All different paragraphs of a band are compared by their edit distance in words; a large band is divided into
blocks that are compared in pairs. The components of similar paragraphs are clusters: the first occurrence of each stays,
the others are removals. Each removal goes on to both sides for as long as its text equals the one that stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm import bitmap
from ledgerline.llm.components import components
from ledgerline.llm.tables import read, stored
from ledgerline.llm.words import Words, blocks, gram_hashes, mix, split_words

# A start is the lowest of AROUND neighbouring places, so 51 words hold AROUND places with LENGTH words after them.
LENGTH, AROUND, SHINGLE = 20, 32, 2
# Similar paragraphs have at least 80 of 100 words in common, in order.
EDITS = LENGTH // 5
# Bands of ROWS minima: two paragraphs that share a part s of their word pairs share one with probability 1 - (1 - s**ROWS)**BANDS.
ROWS = 2
WIDTH = LENGTH - SHINGLE + 1


def bands_for(recall: float, similarity: float, rows: int = ROWS) -> int:
    """The fewest bands that find pairs of the given similarity with the given recall."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity**rows)))


# One replaced word changes two pairs of words. A passage mostly has several paragraphs, and one that is found is enough.
BANDS = bands_for(0.85, (WIDTH - 2) / (WIDTH + 2))
# The text on either side of a paragraph is known by hashes of its next STEP words, twice as many and so on.
STEP, STEPS, STEP_BITS = 6, 5, 12
# Enough for the words of the longest text that Spark can hold.
PLACE_BITS = 31
# A band is cut into eight blocks at least when it has more paragraphs than BLOCK, and into blocks of about LARGE at most.
BLOCK, LARGE = 1024, 4096
# In groups of up to so many paragraphs every two are compared, for all groups at once.
SMALL = 32


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of ``width`` values from each place on."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _beside(words: Words, at: np.ndarray, way: int) -> np.ndarray:
    """Hashes of more and more words from each place on, in one number; zero where the text ends."""
    total, out = np.zeros(len(at), np.uint64), np.zeros(len(at), np.uint64)
    for n in range(STEP * STEPS):
        place = np.clip(at + way * n, 0, len(words.hash) - 1)
        total = mix(total + words.hash[place])
        if n % STEP == STEP - 1:
            inside = (place == at + way * n) & (words.row[place] == words.row[at - way])
            part = np.where(inside, total >> np.uint64(64 - STEP_BITS) | np.uint64(1), np.uint64(0))
            out |= part << np.uint64(n // STEP * STEP_BITS)
    return out


def _places(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of texts, hashes of the word pairs from each word on, and the first word of every paragraph."""
    words = split_words(texts)
    grams = np.zeros(len(words.hash), np.uint64)
    hashed, first = gram_hashes(words, SHINGLE)
    grams[first] = hashed
    size = len(words.hash) - LENGTH + 1
    if size < 1:
        return words, grams, np.zeros(0, np.int64)
    # The lowest start in any AROUND places. The place is part of the number: it breaks ties, and tells where the lowest one is.
    order = mix(grams[:size] + np.uint64(77))
    inside = words.row[:size] == words.row[LENGTH - 1:]
    order[~inside] = np.uint64(2**64 - 1)
    order = order >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | np.arange(size, dtype=np.uint64)
    starts = np.zeros(size, bool)
    starts[(_lowest(order, min(AROUND, size)) & np.uint64(2**PLACE_BITS - 1)).astype(np.int64)] = True
    return words, grams, np.flatnonzero(starts & inside)


def _nodes(grams: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The hash of every paragraph."""
    return mix((grams[at[:, None] + np.arange(WIDTH)] * np.arange(1, 2 * WIDTH, 2, dtype=np.uint64)).sum(1, dtype=np.uint64))


def paragraphs(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Text, first word, hash and band hashes of every paragraph, and what stands before and after it."""
    words, grams, at = _places(texts)
    if not len(at):
        none = np.zeros(0, np.uint64)
        return none.astype(int), none.astype(int), none, np.zeros((0, BANDS), np.uint64), none, none
    lows = [_lowest(mix(grams ^ np.uint64(k * 0x5851F42D4C957F2D & (2**64 - 1))), WIDTH)[at] for k in range(1, BANDS * ROWS + 1)]
    bands = np.stack([mix(sum(lows[b * ROWS + r] * np.uint64(2 * r + 3) for r in range(ROWS)) + np.uint64(b)) for b in range(BANDS)], 1)
    begin = np.searchsorted(words.row, words.row[at])
    return words.row[at], at - begin, _nodes(grams, at), bands, _beside(words, at - 1, -1), _beside(words, at + LENGTH, 1)


def paragraph_words(texts: pa.Array, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and word hashes of the different paragraphs that pass the filter ``wanted``."""
    words, grams, at = _places(texts)
    node = _nodes(grams, at)
    hit = np.flatnonzero(bitmap.known(wanted, node))
    node, first = np.unique(node[hit], return_index=True)
    return node, (words.hash[at[hit[first], None] + np.arange(LENGTH)] >> np.uint64(48)).astype(np.uint16)


def edits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Edit distance in words of each row of ``a`` to that of ``b``, with a column of the distance table as bits (Myers 1999)."""
    size = a.shape[1]
    top, score = np.int64(size - 1), np.full(len(a), size)
    more, less = np.full(len(a), (1 << size) - 1), np.zeros(len(a), np.int64)
    bit = (1 << np.arange(size)).astype(np.float32)
    for j in range(size):
        same = ((a == b[:, j:j + 1]).astype(np.float32) @ bit).astype(np.int64)
        level = ((same & more) + more ^ more) | same
        up, down = less | ~(level | more), more & level
        score += (up >> top & 1) - (down >> top & 1)
        up, down = up << 1 | 1, down << 1
        more, less = down | ~(same | less | up), up & (same | less)
    return score


def _alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether a few edits turn one row into the other; most similar ones only have words replaced."""
    alike = (a != b).sum(1) <= EDITS
    rest = np.flatnonzero(~alike)
    if len(rest):
        alike[rest] = edits(a[rest], b[rest]) <= EDITS
    return alike


def similar_rows(group: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that connect all similar paragraphs of each group; rows of a group stand together.

    Each paragraph also has 64 bits, one set by each word. An edit changes two of them at most, so only pairs with
    few different bits are compared in full.
    """
    bits = np.bitwise_or.reduce(np.uint64(1) << (words & np.uint16(63)).astype(np.uint64), 1)
    start = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    end = np.append(start[1:], len(group))
    near = lambda a, b: np.bitwise_count(bits[a] ^ bits[b]) <= 2 * EDITS
    found = [(start[:0], start[:0])]
    last = np.repeat(end, end - start)
    rows = np.flatnonzero(np.repeat(end - start <= SMALL, end - start))
    for step in range(1, SMALL):
        rows = rows[rows + step < last[rows]]
        close = rows[near(rows, rows + step)]
        close = close[_alike(words[close], words[close + step])]
        found.append((close, close + step))
    # In a large group what is linked so far, all of one cluster, is compared with the rest, more and more paragraphs at once.
    for at, to in zip(start[end - start > SMALL], end[end - start > SMALL]):
        rest, linked, many = np.arange(at, to), start[:0], 1
        while len(rest):
            some = linked[:many] if len(linked) else rest[:many]
            x, y = np.nonzero(near(some[:, None], rest) & (some[:, None] != rest))
            alike = _alike(words[some[x]], words[rest[y]])
            x, y = x[alike], y[alike]
            if len(linked):
                linked = linked[many:]
            elif len(x):  # a new cluster begins; those before are similar to nothing
                first, many = x[0], 1
                y = y[x == first] - first - 1
                some, rest, x = rest[first:first + 1], rest[first + 1:], np.zeros(len(y), int)
            else:
                rest = rest[many:]
            y, one = np.unique(y, return_index=True)
            found.append((some[x[one]], rest[y]))
            linked, rest = np.append(linked, rest[y]), np.delete(rest, y)
            many = min(2 * many, SMALL)
    a, b = zip(*found)
    return np.concatenate(a), np.concatenate(b)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the similar paragraphs of each task, from rows sorted by task."""

    def links(part: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(part)
        node = table.column("node").to_numpy()
        words = np.frombuffer(b"".join(table.column("words").to_pylist()), np.uint16).reshape(-1, LENGTH)
        a, b = similar_rows(table.column("task").to_numpy(), words)
        return pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], ["a", "b"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            task = batch.column("task").to_numpy()
            whole = int(np.flatnonzero(np.append(True, task[1:] != task[:-1]))[-1])  # the last task may go on
            if whole:
                yield links([*held, batch.slice(0, whole)])
                held = []
            held.append(batch.slice(whole))
    if held:
        yield links(held)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Stretches of ``docs`` (doc_id, text) that another document has before them.

    Returns doc_id, first_word, n_words, cluster and kept_doc_id, the document whose occurrence stays: the least
    doc_id, of rows without one only if there is no other. Repeats within one document are left alone, as are
    texts of under 20 words. Repeated rows of one doc_id count as one document. Null texts are empty, a text of any length
    is searched whole, other columns are left out, and no documents have no passages.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                row, first, node, bands, before, after = paragraphs(block.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id").take(pa.array(row)), pa.array(first.astype(np.int32)), pa.array(node.view(np.int64)),
                     pa.array(before.view(np.int64)), pa.array(after.view(np.int64)),
                     *(pa.array(bands[:, b].copy().view(np.int64)) for b in range(BANDS))],
                    ["doc_id", "first_word", "node", "before", "after", *(f"band{b}" for b in range(BANDS))])

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                node, words = paragraph_words(block.column("text"), wanted.value)
                yield pa.RecordBatch.from_arrays([pa.array(node.view(np.int64)), pa.array([x.tobytes() for x in words], pa.binary())], ["node", "words"])

    bands = [f"band{b}" for b in range(BANDS)]
    found = stored(docs.mapInArrow(cut, f"doc_id long, first_word int, node long, before long, after long, {', '.join(b + ' long' for b in bands)}"))
    # Equal paragraphs are one node and need no comparison. Bands of the same paragraphs are compared once.
    banded = found.select("node", F.explode(F.array(*bands)).alias("band")).distinct()
    size = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.expr("bit_xor(xxhash64(node))").alias("members")).where("n > 1")
    cuts = F.when(F.col("n") <= BLOCK, 1).otherwise(F.greatest(F.lit(8), F.ceil(F.col("n") / LARGE))).cast("int")
    size = size.groupBy("n", "members").agg(F.min("band").alias("band")).select("band", cuts.alias("blocks"))
    placed = banded.join(size, "band").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("blocks = 1 or block != other")
    tasks = stored(met.select("node", F.xxhash64("band", F.least("block", "other"), F.greatest("block", "other")).alias("task")))
    wanted = spark.sparkContext.broadcast(bitmap.build(tasks, "node"))
    sets = docs.mapInArrow(contents, "node long, words binary").dropDuplicates(["node"])
    full = tasks.join(sets, "node").select("task", "node", "words")
    linked = components(full.repartition("task").sortWithinPartitions("task").mapInArrow(_compared, "a long, b long"))
    # Only clusters with two documents are of interest. The text beside the first occurrence tells how far the others go on.
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "before", "after")))
    by_node = found.groupBy("node").agg(first.alias("low"), F.max("doc_id").alias("high"))
    rooted = by_node.join(linked, "node", "left").withColumn("cluster", F.coalesce("root", "node"))
    shared = rooted.groupBy("cluster").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low.doc_id < high")
    nodes = rooted.select("node", "cluster").join(shared.select("cluster", "low"), "cluster")
    gone = found.select("doc_id", "first_word", "node", "before", "after").join(nodes, "node").where("doc_id is distinct from low.doc_id")

    def steps(side: str) -> Column:
        parts = [F.shiftrightunsigned(c, k * STEP_BITS).bitwiseAND(2**STEP_BITS - 1) for k in range(STEPS) for c in (side, f"low.{side}")]
        return sum(((a == b) & (a != 0)).cast("int") for a, b in zip(parts[::2], parts[1::2])) * STEP

    gone = gone.select("doc_id", "cluster", F.col("low.doc_id").alias("kept_doc_id"), (F.col("first_word") - steps("before")).alias("first_word"),
                       (F.col("first_word") + LENGTH + steps("after")).alias("end"))
    # Overlapping removals of a document become one.
    inside = Window.partitionBy("doc_id").orderBy("first_word", "end", "cluster")
    so_far = F.max("end").over(inside.rowsBetween(Window.unboundedPreceding, -1))
    spans = gone.withColumn("opens", F.coalesce(F.col("first_word") > so_far, F.lit(True)).cast("int")).withColumn("span", F.sum("opens").over(inside))
    return spans.groupBy("doc_id", "span").agg(
        F.min("first_word").alias("first_word"), (F.max("end") - F.min("first_word")).alias("n_words"),
        F.min("cluster").alias("cluster"), F.min("kept_doc_id").alias("kept_doc_id")).drop("span")


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage to remove because another document has it too."""
    return repeated_passages(read(spark, data_dir, "documents"))
