"""Whitening of embeddings: their strongest independent directions, each with variance one.

Tasks centre their rows and reduce them by QR factorisations, block by block, to a triangle with as many
rows as a vector has entries, and triangles are combined in the same way. The last one has the singular
values of all rows. It is brought to bidiagonal form by Householder reflections. The differential
quotient-difference algorithm with shifts finds the squares of its singular values with a small relative
error each. The direction of each is read from a twisted factorisation: elimination from both ends that
meets where the rest is smallest. The rows are never multiplied with themselves, so nothing is lost to
squared rounding errors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read

EPS = np.finfo(float).eps
# Entries become whole numbers, so that sums are exact whatever their order.
SCALE, OFFSET = 1024, 100_000
LARGEST = 2.0**31
ROWS = 4096


# ---------------------------------------------------------------- small matrices

def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of B, and V, of ``r`` = U B V' for a square ``r``."""
    r, size = r.astype(float), len(r)
    v = np.eye(size)

    def mirror(x: np.ndarray) -> np.ndarray:
        """The unit vector whose reflection turns ``x`` onto its first axis."""
        x = x.copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(x)
        return x / length if length else x

    for k in range(size - 1):
        h = mirror(r[k:, k])
        r[k:, k:] -= 2 * np.outer(h, h @ r[k:, k:])
        if k < size - 2:
            h = mirror(r[k, k + 1:])
            r[k:, k + 1:] -= 2 * np.outer(r[k:, k + 1:] @ h, h)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ h, h)
    return np.diag(r).copy(), np.diag(r, 1).copy(), v


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float]:
    """One quotient-difference step, and a lower bound for the least eigenvalue if ``shift`` is zero."""
    d, inverse = q[0] - shift, 0.0
    new_q, new_e = [], []
    for at, off in enumerate(e):
        inverse += 1 / d if d > 0 else np.inf
        both = d + off
        new_q.append(both)
        new_e.append(off * q[at + 1] / both if both > 0 else 0.0)
        d = q[at + 1] * (d / both if both > 0 else 1.0) - shift
    inverse += 1 / d if d > 0 else np.inf
    return [*new_q, d], new_e, 1 / inverse


def _apart(off: float, last: float, shifted: float) -> bool:
    """Whether leaving out ``off`` changes no eigenvalue, ``shifted`` included, by more than its rounding error."""
    return off <= EPS**2 * (shifted + last) or off <= EPS * shifted and off * last <= (EPS * shifted) ** 2


def squared_singular_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squares of the singular values of the bidiagonal matrix with diagonal ``a`` and upper diagonal ``b``, falling."""
    top = max(np.abs(a).max(initial=0), np.abs(b).max(initial=0))
    if top == 0:
        return np.zeros(len(a))
    q, e = ((a / top) ** 2).tolist(), ((b / top) ** 2).tolist()
    found, shifted = [], 0.0
    while q:
        part = 1 - 8 * len(q) * EPS
        while e and not _apart(e[-1], q[-1], shifted):
            if q[0] < q[-1]:  # steps carry small values to the end, so start with the end where they are not
                q, e = q[::-1], e[::-1]
            # The step without shift tells how far it is safe to shift.
            q, e, bound = _sweep(q, e, 0.0)
            new_q, new_e, _ = _sweep(q, e, part * bound)
            if min(new_q) >= 0:
                q, e, shifted = new_q, new_e, shifted + part * bound
            else:
                part /= 2
        found.append(shifted + q.pop())
        e = e[:-1]
    return np.sort(found)[::-1] * top**2


def direction(a: np.ndarray, b: np.ndarray, value: float, found: list[np.ndarray]) -> np.ndarray:
    """Unit right singular vector of a bidiagonal matrix for the squared singular value ``value``, at right angles to ``found``."""
    size = len(a)
    tiny = EPS**3 * max(np.abs(a).max(), np.abs(b).max(initial=0)) ** 2
    safe = lambda x: x if abs(x) > tiny else tiny
    down, up, rest = np.zeros(size), np.zeros(size), np.zeros(size)
    s = -value
    for i in range(size):
        rest[i] = s
        if i < size - 1:
            pivot = safe(a[i] ** 2 + s)
            down[i] = a[i] * b[i] / pivot
            s = b[i] ** 2 * (s / pivot) - value
    p = a[-1] ** 2 - value
    for i in range(size - 1, -1, -1):
        rest[i] += p + value
        if i:
            pivot = safe(b[i - 1] ** 2 + p)
            up[i - 1] = a[i - 1] * b[i - 1] / pivot
            p = a[i - 1] ** 2 * (p / pivot) - value
    best = np.zeros(size)
    for twist in np.argsort(np.abs(rest), kind="stable"):
        z = np.zeros(size)
        z[twist] = 1
        for i in range(twist - 1, -1, -1):
            z[i] = -down[i] * z[i + 1]
        for i in range(twist, size - 1):
            z[i + 1] = -up[i] * z[i]
        z /= np.linalg.norm(z)
        # Directions of equal values are not unique: others of the same value are taken out.
        for _ in range(2):
            for other in found:
                z -= (z @ other) * other
        length = np.linalg.norm(z)
        if length > 0.1:
            return z / length
        if length > np.linalg.norm(best):
            best = z
    return best / max(np.linalg.norm(best), np.finfo(float).tiny)


# ---------------------------------------------------------------- tables of vectors

@dataclass
class Whitening:
    """What was learned from ``n`` vectors: sums of their entries, and the strongest directions as rows."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float  # variance in all directions

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Centred rows along each direction, with variance one; not a number where the direction has none."""
        with np.errstate(divide="ignore"):
            scale = np.where(self.variances > 0, 1 / np.sqrt(self.variances), np.nan)
        return (x - self.sums / self.n) @ self.directions.T * scale


def whole_numbers(vectors: pa.ListArray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows with a usable vector of ``length`` entries, and those vectors as whole numbers."""
    rows = np.flatnonzero(vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False) == length)
    flat = vectors.take(pa.array(rows)).flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    scaled = np.floor(SCALE * flat.reshape(len(rows), length))
    usable = (np.abs(scaled) < LARGEST).all(1)
    return rows[usable], scaled[usable].astype(np.int64) + OFFSET


def _lengths(vectors: pa.Array) -> list[int]:
    return [n for n in vectors.value_lengths().unique().to_pylist() if n]


def _triangle(rows: np.ndarray, before: np.ndarray) -> np.ndarray:
    return np.linalg.qr(np.concatenate([before, rows]), "r")


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One triangle for all those of a task."""
    r = None
    for batch in batches:
        for width, flat in zip(batch.column("width").to_pylist(), batch.column("r")):
            part = flat.values.to_numpy().reshape(-1, width)
            r = part if r is None else _triangle(part, r)
    if r is not None:
        yield pa.RecordBatch.from_arrays([pa.array([r.shape[1]], pa.int32()), pa.array([r.ravel()])], ["width", "r"])


def fit(vectors: DataFrame, column: str = "embedding", components: int = 8) -> Whitening | None:
    """Learn from all usable vectors of ``vectors``; None if there are none.

    A vector is usable if it has as many entries as most have (the more, if equally many do), and all are numbers below 2**21.
    """
    vectors = vectors.select(F.col(column).alias("v"))

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            for length in _lengths(batch.column("v")):
                x = whole_numbers(batch.column("v"), length)[1]
                if len(x):
                    n, s = sums.get(length, (0, 0))
                    sums[length] = n + len(x), s + x.sum(0)
        yield pa.RecordBatch.from_arrays(
            [pa.array([n for n, _ in sums.values()], pa.int64()), pa.array([s for _, s in sums.values()], pa.list_(pa.int64()))], ["n", "sums"])

    parts = vectors.mapInArrow(added, "n long, sums array<long>").select("n", F.size("sums").alias("length"), F.posexplode("sums"))
    entries = parts.groupBy("length", "pos").agg(F.sum("n").alias("n"), F.sum("col").alias("total"))
    most = entries.groupBy("length", "n").agg(F.array_sort(F.collect_list(F.struct("pos", "total"))).alias("totals")).orderBy(
        F.desc("n"), F.desc("length")).first()
    if most is None:
        return None
    n, length, sums = most["n"], most["length"], np.array([x["total"] for x in most["totals"]])

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r, mean = np.zeros((0, length)), sums / n
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                x = whole_numbers(batch.column("v").slice(at, ROWS), length)[1]
                if len(x):
                    r = _triangle(x - mean, r)
        if len(r):
            yield pa.RecordBatch.from_arrays([pa.array([length], pa.int32()), pa.array([r.ravel()])], ["width", "r"])

    schema = "width int, r array<double>"
    triangles = vectors.mapInArrow(reduced, schema)
    middle = triangles.repartition(vectors.sparkSession.sparkContext.defaultParallelism).mapInArrow(_combined, schema)
    last = np.array(middle.repartition(1).mapInArrow(_combined, schema).first()["r"]).reshape(-1, length)
    a, b, turn = bidiagonal(np.concatenate([last, np.zeros((length - len(last), length))]))
    squares = squared_singular_values(a, b)
    squares[squares <= (length * EPS) ** 2 * squares[0]] = 0  # as far as the factorisations can tell
    found: list[np.ndarray] = []
    for value in squares[:components]:
        found.append(direction(a, b, value, found) if value else np.zeros(length))
    return Whitening(n, sums, np.array(found) @ turn.T, squares[:components] / n, squares.sum() / n)


def whiten(vectors: DataFrame, model: Whitening | None, column: str = "embedding") -> DataFrame:
    """``vectors`` without the unusable ones, and their ``whitened`` values for each direction, and ``deviation``.

    The deviation is the sum over all entries of (n * entry - sum of the entries of all rows) squared, exact, or null where it does
    not fit 64 bits. The value is null in directions without variance. Columns of these names are replaced.
    """
    schema = vectors.drop("whitened", "deviation")
    names = schema.columns

    def applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if model is None:
                continue
            rows, x = whole_numbers(batch.column(column), len(model.sums))
            apart = model.n * x - model.sums  # whole numbers wrap around, which does no harm where the sum fits
            fits = (apart.astype(float) ** 2).sum(1) < 2.0**63
            values = model.apply(x)
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * values.shape[1]
            yield pa.RecordBatch.from_arrays(
                [*(c.take(pa.array(rows)) for c in batch.select(names).columns),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel(), from_pandas=True)),
                 pa.array((apart * apart).sum(1), mask=~fits)], [*names, "whitened", "deviation"])

    return schema.mapInArrow(applied, schema.withColumns({"whitened": F.lit(None).cast("array<double>"), "deviation": F.lit(None).cast("long")}).schema)


def identity_error(whitened: DataFrame, model: Whitening | None) -> float | None:
    """How far the covariance of all whitened rows is from the identity, at most, over directions with variance."""
    if model is None or not model.variances.any():
        return None
    real = int((model.variances > 0).sum())

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((real, real))
        for batch in batches:
            w = batch.column("whitened").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)[:, :real]
            total += w.T @ w
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["sums"])

    sums = whitened.select("whitened").mapInArrow(products, "sums array<double>").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("total"))
    apart = F.abs(F.col("total") / model.n - F.when(F.col("pos") % (real + 1) == 0, 1.0).otherwise(0.0))
    return sums.agg(F.max(apart)).first()[0]


def run_whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding along the eight strongest directions, one row for each."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = fit(vectors)
    rows = whiten(vectors, model)
    error = identity_error(rows, model)
    shares = [] if model is None or not model.total else (model.variances / model.total).tolist()
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.lit(shares).cast("array<double>"), F.col("at")).alias("explained"), F.lit(error).cast("double").alias("identity_error"))
