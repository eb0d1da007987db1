"""Expected quality grades of texts by ordinal regression on hashed text features.

Grades are ordered: 0 for toxic documents, 1 for documents of low quality, 2 for
good ones. One weight for each hashed feature is shared by all grades; ordered
thresholds on the sum of a text's weights give the probability of each grade or
a better one (a cumulative-link model). A penalty on absolute weights leaves
features that say nothing at zero, so long texts do not gather noise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read
from ledgerline.llm.words import blocks, lists, mix, split_words

BITS = 18
GRADES = 3
# The model is fitted on about this many labelled documents, chosen by a hash of their id.
MAX_LABELLED = 20_000
_LETTER = np.ones(256, bool)
_LETTER[[c for c in range(0x21, 0x7F) if not chr(c).isalnum()]] = False


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs, sorted: words without the punctuation around them, that
    punctuation, and whether a word follows itself."""
    words = split_words(texts)
    start, end = words.start.copy(), words.end.copy()
    for _ in range(3):
        start += (start < end - 1) & ~_LETTER[words.data[start]] if len(start) else 0
        end -= (end > start + 1) & ~_LETTER[words.data[end - 1]] if len(end) else 0
    core = words.hash_of(start, end)
    tail = np.flatnonzero(words.end - end > 1)
    again = np.flatnonzero((words.hash[1:] == words.hash[:-1]) & (words.row[1:] == words.row[:-1]))
    rows = np.concatenate([words.row, words.row[tail], words.row[again]])
    hashed = np.concatenate([core, mix(words.hash_of(end[tail], words.end[tail]) + np.uint64(1)),
                             np.full(len(again), 12345, np.uint64)])
    pairs = np.unique((rows.astype(np.uint64) << np.uint64(BITS)) | (hashed >> np.uint64(64 - BITS)))
    return (pairs >> np.uint64(BITS)).astype(np.int64), (pairs & np.uint64((1 << BITS) - 1)).astype(np.int32)


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray  # ascending; P(grade >= k) = sigmoid(sum of weights - thresholds[k - 1])
    cut: float = 0.5  # documents whose probability of the best grade is lower are rejected

    def tails(self, rows: np.ndarray, found: np.ndarray, n_rows: int) -> np.ndarray:
        score = np.bincount(rows, self.weights[found], n_rows)
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - score[:, None], -40, 40)))


def fit_grades(rows: np.ndarray, found: np.ndarray, grades: np.ndarray, steps: int = 120, penalty: float = 2e-4,
               keep: float = 0.995) -> GradeModel:
    """Fit by proximal gradient steps with per-weight rates; ``rows`` and ``found`` are feature pairs of the graded texts.

    A fifth of the texts is held back: the cut is the highest at which ``keep`` of the best-graded ones among
    them pass, though not over one half. Without texts of two grades everything passes.
    """
    n = len(grades)
    model = GradeModel(np.zeros(1 << BITS), np.linspace(-4, -2, GRADES - 1), 0.0)
    if len(np.unique(grades)) < 2:
        return model
    held = np.arange(n) % 5 == 0
    common = np.bincount(found, minlength=1 << BITS) >= 5
    use = ~held[rows] & common[found]
    r, f = rows[use], found[use]
    better = grades[:, None] > np.arange(GRADES - 1)[None, :]
    share = np.bincount(grades, minlength=GRADES)
    weight = np.where(held, 0, (n / np.maximum(share, 1) / GRADES)[grades])
    weight = weight / weight.sum()
    squares, squares_t = np.full(1 << BITS, 1e-8), np.full(GRADES - 1, 1e-8)
    for _ in range(steps):
        slope = (model.tails(r, f, n) - better) * weight[:, None]
        down = np.bincount(f, slope.sum(1)[r], 1 << BITS)
        squares += down * down
        rate = 0.3 / np.sqrt(squares)
        moved = model.weights - rate * down
        model.weights = np.sign(moved) * np.maximum(np.abs(moved) - rate * penalty, 0)
        up = -slope.sum(0)
        squares_t += up * up
        model.thresholds = np.sort(model.thresholds - 0.3 * up / np.sqrt(squares_t))
    best = model.tails(rows, found, n)[held & (grades == GRADES - 1), -1]
    model.cut = float(min(0.5, np.quantile(best, 1 - keep))) if len(best) else 0.5
    return model


def train_grades(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> GradeModel:
    """Fit on labelled documents; labels without id or quality are ignored, of several the lowest grade counts."""
    grade = F.when(F.col("toxic") > 0, 0).when(F.col("quality") < 1, 1).otherwise(2)
    graded = (labels.where("doc_id is not null and (quality is not null or toxic is not null)")
              .groupBy("doc_id").agg(F.min(grade).alias("grade")))
    part = int(1_000_000 * min(1.0, max_labelled / max(graded.count(), 1)))
    chosen = graded.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < part)
    texts = docs.select("doc_id", "text").join(chosen, "doc_id")

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                rows, found = features(block.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), block.column("grade"), lists(rows, found, block.num_rows)],
                    ["doc_id", "grade", "features"])

    sample = texts.mapInArrow(featured, "doc_id long, grade int, features array<int>").toArrow().sort_by("doc_id")
    found = sample.column("features").combine_chunks()
    sizes = np.array([len(x) for x in found] or [0], np.int64)[:sample.num_rows]
    return fit_grades(np.repeat(np.arange(sample.num_rows), sizes), found.flatten().to_numpy(), sample.column("grade").to_numpy())


def grade_documents(docs: DataFrame, model: GradeModel) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with ``expected_grade``, ``p_good`` and ``kept``.

    A null or empty text has no features and gets the grade that their absence gives; repeated rows are
    graded alike; other columns are dropped.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def graded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                tails = shared.value.tails(*features(block.column("text")), block.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.array(tails.sum(1)), pa.array(tails[:, -1]), pa.array(tails[:, -1] >= shared.value.cut)],
                    ["doc_id", "expected_grade", "p_good", "kept"])

    return docs.select("doc_id", "text").mapInArrow(graded, "doc_id long, expected_grade double, p_good double, kept boolean")


def keep_good(docs: DataFrame, model: GradeModel) -> DataFrame:
    """The rows of ``docs`` that are not rejected, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                tails = shared.value.tails(*features(block.column("text")), block.num_rows)
                yield block.filter(pa.array(tails[:, -1] >= shared.value.cut))

    return docs.mapInArrow(passed, docs.schema)


def run_grade_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade, probability of the best grade and verdict for every document."""
    docs = read(spark, data_dir, "documents")
    return grade_documents(docs, train_grades(docs, read(spark, data_dir, "labels")))
