"""Log probabilities of texts under a word model learned from the corpus itself.

Each word's probability mixes two maximum-likelihood estimates: how often it follows the
word before it, and how often it occurs at all. The weight of the first depends on how often the word
before was seen. These weights are learned by expectation-maximisation on a part of the
training texts whose own counts are left out (deleted interpolation).

Counts of all words and pairs grow with the corpus, so they are never gathered anywhere. Tasks ask
for what their texts need: each sends its distinct words and pairs with its own counts, packed by
hashed bucket. A bucket adds up the counts and answers every task. The packed answers meet the
packed texts once more to be scored. Texts are packed and written once, so all steps see the same
chunks of them even if executors are lost in between.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read, runs, stored
from ledgerline.llm.words import blocks, mix, split_words

CHUNK_BYTES = 8 << 20
CLASSES = 20  # of contexts by how often they were seen, each twice as often as the one before
END = np.uint64(0xE0D)
_LOW = np.uint64((1 << 48) - 1)
FOLDS, HELD_OUT, WEIGHTS = 7, 2, 3
PACKED = "chunk long, bucket int, kept binary, left binary, ids array<long>, fold array<int>, lengths array<long>"
ANSWER = "chunk long, bucket int, kept binary, left binary, n long, v long, kept_n long, kept_v long"


@dataclass
class Chunk:
    """The tokens of some texts in a row. Every text ends with a token of its own."""

    key: int
    ids: pa.Array
    fold: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    """Texts in the order of their partition, about ``CHUNK_BYTES`` at a time."""
    key, held, size = TaskContext.get().partitionId() << 24, [], 0

    def joined() -> Chunk:
        return Chunk(key, pa.concat_arrays([h[0] for h in held]), *(np.concatenate([h[k] for h in held]) for k in (1, 2, 3)))

    for batch in batches:
        for block in blocks(batch):
            words = split_words(block.column("text"))
            count = words.per_row
            ends = np.cumsum(count)
            held.append((block.column("doc_id"), block.column("fold").to_numpy(), count + 1, np.insert(words.hash, ends, END)))
            size += len(words.data)
            if size >= CHUNK_BYTES:
                yield joined()
                key, held, size = key + 1, [], 0
    if held:
        yield joined()


def pairs_of(tokens: np.ndarray) -> np.ndarray:
    """A hash for each token and the one before it; what stands before a text's first token is the end of another."""
    return mix(np.concatenate([[END], tokens[:-1]]) * np.uint64(0x9E3779B97F4A7C15) + tokens)


def by_bucket(values: np.ndarray, n_buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values ordered by bucket and value, where each bucket starts among them, and each value's place."""
    distinct, place = np.unique(values, return_inverse=True)
    bucket = ((distinct >> np.uint64(40)) % np.uint64(n_buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    return distinct[order], np.searchsorted(bucket[order], np.arange(n_buckets + 1)), rank[place]


def _pack(values: np.ndarray) -> bytes:
    """Unsigned numbers in as few bytes as the largest needs, all lowest bytes first; most are small, so they compress well."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T)
    return np.array([width, len(values)], "<i8").tobytes() + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    width, size = np.frombuffer(data, "<i8", 2).tolist()
    out = np.zeros((size, 8), np.uint8)
    if size:
        out[:, :width] = np.frombuffer(pa.decompress(data[16:], width * size, "zstd"), np.uint8).reshape(width, size).T
    return out.view("<u8")[:, 0]


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packed tokens of each chunk, as a row that sorts before the answers."""
    for chunk in chunks(batches):
        distinct, place, count = np.unique(chunk.tokens, return_inverse=True, return_counts=True)
        order = np.argsort(-count, kind="stable")  # frequent words get small numbers
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        yield pa.RecordBatch.from_arrays(
            [pa.array([chunk.key]), pa.array([-1], pa.int32()), pa.array([distinct[order].tobytes()]), pa.array([_pack(rank[place])]),
             pa.ListArray.from_arrays([0, len(chunk.ids)], chunk.ids), pa.array([chunk.fold], pa.list_(pa.int32())), pa.array([chunk.lengths], pa.list_(pa.int64()))],
            ["chunk", "bucket", "kept", "left", "ids", "fold", "lengths"])


def _unpacked(row: dict) -> Chunk:
    tokens = np.frombuffer(row["kept"], np.uint64)[_unpack(row["left"]).astype(np.int64)]
    return Chunk(row["chunk"], pa.array(row["ids"], pa.int64()), np.array(row["fold"]), np.array(row["lengths"], np.int64), tokens)


def _requests(n_buckets: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                chunk = _unpacked(batch.slice(row, 1).to_pylist()[0])
                fold = np.repeat(chunk.fold, chunk.lengths)
                for kind, values in enumerate((chunk.tokens, pairs_of(chunk.tokens))):
                    keys, start, place = by_bucket(values, n_buckets)
                    kept = np.bincount(place[(fold != HELD_OUT) & (fold != WEIGHTS)], minlength=len(keys))
                    left = np.bincount(place[fold == WEIGHTS], minlength=len(keys))
                    asked = np.flatnonzero(np.diff(start))  # only buckets that hold a key of this chunk
                    cut = [slice(start[b], start[b + 1]) for b in asked]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([chunk.key] * len(asked)), pa.array((asked * 2 + kind).astype(np.int32)),
                         *(pa.array([_pack(x[c]) for c in cut]) for x in (keys & _LOW, kept, left))],
                        ["chunk", "bucket", "keys", "kept", "left"])
    return ask


def _answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Total counts for the keys of every request, in their order; with the first also the bucket's tokens and distinct ones."""
    for part in runs(batches, "bucket"):
        keys = [_unpack(x) for x in part.column("keys").to_pylist()]
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        kept, left = (np.bincount(place, np.concatenate([_unpack(x) for x in part.column(c).to_pylist()]), len(distinct)).astype(np.int64)
                      for c in ("kept", "left"))
        ends = np.cumsum([len(k) for k in keys])[:-1]
        at = np.split(place, ends)
        first = np.arange(len(at)) == 0
        words = first & (part.column("bucket")[0].as_py() % 2 == 0)
        total = lambda n: pa.array(np.where(words, int(n), 0))
        yield pa.RecordBatch.from_arrays(
            [part.column("chunk").combine_chunks(), part.column("bucket").combine_chunks(), pa.array([_pack(kept[p]) for p in at]),
             pa.array([_pack(left[p]) for p in at]), total((kept + left).sum()), total((kept + left > 0).sum()), total(kept.sum()), total((kept > 0).sum())],
            ["chunk", "bucket", "kept", "left", "n", "v", "kept_n", "kept_v"])


def _counted(part: pa.Table, n_buckets: int):
    """Of a chunk's rows: ids, folds, lengths, and for each token the counts (kept, left) of itself, its context and both together."""
    chunk = _unpacked(part.slice(0, 1).to_pylist()[0])
    answers = part.slice(1)
    kind = answers.column("bucket").to_numpy() % 2
    found = []
    for k, values in enumerate((chunk.tokens, pairs_of(chunk.tokens))):
        rows = np.flatnonzero(kind == k)
        place = by_bucket(values, n_buckets)[2]
        found.append([np.concatenate([_unpack(answers.column(c)[int(r)].as_py()) for r in rows])[place].astype(np.int64) for c in ("kept", "left")])
    first = np.cumsum(chunk.lengths) - chunk.lengths
    context = [np.concatenate([[0], c[:-1]]) for c in found[0]]
    for c in context:
        c[first] = 0  # nothing stands before a text
    return chunk.ids, chunk.fold, chunk.lengths, found[0], context, found[1]


def _class(context: np.ndarray) -> np.ndarray:
    return np.minimum(CLASSES - 1, np.log2(np.maximum(context, 1))).astype(np.int64)


def learn_weights(gains: np.ndarray, counts: np.ndarray, classes: np.ndarray, steps: int = 60) -> np.ndarray:
    """Weight of the pair estimate for each class of contexts by expectation-maximisation.

    ``gains`` are ratios of the pair estimate to the word estimate, seen ``counts`` times in contexts of ``classes``.
    """
    weight = np.full(CLASSES, 0.5)
    total = np.bincount(classes, counts, CLASSES)
    for _ in range(steps):
        pair = weight[classes] * gains
        due = np.bincount(classes, counts * pair / (1 - weight[classes] + pair), CLASSES)
        weight = np.where(total > 0, due / np.maximum(total, 1), weight)
    return np.clip(weight, 0, 0.999)


def score_texts(docs: DataFrame, fold: Column) -> DataFrame:
    """Counts and log10 probabilities for every row of ``docs`` (doc_id, text).

    ``fold`` is a number from 0 to 6: texts of fold 2 are held out of all counts, weights are learned on fold 3.
    A null text counts as empty and has its end as its only token. Repeated rows are scored alike.
    """
    docs = docs.select("doc_id", "text", fold.cast("int").alias("fold"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = int(size // CHUNK_BYTES) + 1
    packed = stored(docs.mapInArrow(_texts, PACKED))
    asked = packed.mapInArrow(_requests(n_buckets), "chunk long, bucket int, keys binary, kept binary, left binary")
    answers = stored(asked.repartition(2 * n_buckets, "bucket").sortWithinPartitions("bucket", "chunk").mapInArrow(_answers, ANSWER))
    n, v, kept_n, kept_v = (x or 0 for x in answers.agg(*[F.sum(c) for c in ("n", "v", "kept_n", "kept_v")]).first())

    both = packed.unionByName(answers.select("chunk", "bucket", "kept", "left"), allowMissingColumns=True)
    met = both.repartition(n_buckets, "chunk").sortWithinPartitions("chunk", "bucket")

    def gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in runs(batches, "chunk"):
            _, folds, lengths, (word, _), (context, _), (pair, _) = _counted(part, n_buckets)
            use = (np.repeat(folds, lengths) == WEIGHTS) & (context > 0)
            ratio = pair[use] / context[use] * (kept_n + kept_v + 1) / (word[use] + 1)
            step = np.where(ratio > 0, np.round(32 * np.log(np.maximum(ratio, 1e-12))), -9999).astype(np.int64)
            cells, count = np.unique(np.stack([_class(context[use]), step]), axis=1, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells[0]), pa.array(cells[1]), pa.array(count)], ["class", "step", "n"])

    seen = met.mapInArrow(gains, "class long, step long, n long").groupBy("class", "step").agg(F.sum("n").alias("n")).toArrow()
    step = seen.column("step").to_numpy()
    weight = learn_weights(np.where(step > -9999, np.exp(step / 32), 0), seen.column("n").to_numpy(), seen.column("class").to_numpy())

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in runs(batches, "chunk"):
            ids, folds, lengths, word, context, pair = _counted(part, n_buckets)
            word, context, pair = sum(word), sum(context), sum(pair)
            base = (word + 1) / (n + v + 1)
            share = np.where(context > 0, weight[_class(context)], 0)
            mixed = share * pair / np.maximum(context, 1) + (1 - share) * base
            first = np.cumsum(lengths) - lengths
            add = lambda x: pa.array(np.add.reduceat(x, first))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(folds == HELD_OUT), pa.array(lengths), add((word > 0).astype(np.int64)),
                 pa.array(np.full(len(lengths), n)), add(np.log10(base)), add(np.log10(mixed))],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return met.mapInArrow(
        scores, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def run_score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log probability of every document; documents are assigned to folds by a checksum of their id."""
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % FOLDS
    return score_texts(read(spark, data_dir, "documents"), fold)
