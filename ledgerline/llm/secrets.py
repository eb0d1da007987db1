"""Credentials in texts: fixed patterns, and a character model for what they miss.

Patterns find assignments of passwords and the like, access keys and long hex strings. Other
long tokens with a digit or of mixed case, very long ones, and shorter ones that are assigned to a key-like word are candidates. A small convolutional network over the characters
of a candidate and of the text around it tells how likely it is a credential. It is
trained on labelled findings: all candidates of the given texts, labelled by the patterns, and
generated ones of kinds that are rare there. Parts of the findings train copies of it side by side, whose weights are
averaged. Its probabilities are calibrated on findings held
back, and the threshold is the highest that still recalls nearly all of those.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read, stored
from ledgerline.llm.words import blocks

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{32,}")
# Long tokens with a digit, with a capital after a small letter, or of 20 characters and more.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])(?:(?=[A-Za-z+/_.=-]*[0-9])|(?=[A-Z+/_.=-]*[a-z][a-z+/_.=-]*[A-Z])|(?=[A-Za-z+/_.=-]{20}))"
                       r"[A-Za-z0-9+/_.=-]{12,}")
KEYED = re.compile(r"""(?:key|pwd|pass|pin|auth|cred|secret|token|login|bearer)[a-z0-9_-]{0,20}["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]{8,})""", re.I | re.A)
BEFORE, INSIDE, AFTER = 20, 36, 8
# Findings of the texts that train one copy of the network, unless that makes more than MAX_PARTS copies.
PART, MAX_PARTS = 100_000, 256
_KNOWN = 97


def patterns(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (its place in ``KINDS``) and end of every finding, in that order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    return sorted(found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def candidates(text: str, found: list[tuple[int, int, int]]) -> list[tuple[int, int, bool]]:
    """Start and end of tokens that may be credentials, and whether a finding covers part of them."""
    # Both patterns end where the token does, so one found by both counts once.
    starts_by_end = {m.end(1): m.start(1) for m in KEYED.finditer(text)} | {m.end(): m.start() for m in CANDIDATE.finditer(text)}
    tokens = sorted((s, e) for e, s in starts_by_end.items())
    if not tokens:
        return []
    starts, ends = np.array([f[0] for f in found] or [0]), np.maximum.accumulate([f[2] for f in found] or [0])
    last = np.searchsorted(starts, [e for _, e in tokens]) - 1
    return [(s, e, bool(found) and k >= 0 and bool(ends[k] > s)) for (s, e), k in zip(tokens, last)]


def window(text: str, start: int, end: int) -> np.ndarray:
    """Codes of the characters around and in a candidate; a longer one shows both of its ends."""
    half = INSIDE // 2
    inside = text[start:end] if end - start <= INSIDE else text[start:start + half] + text[end - half:end]
    shown = text[max(0, start - BEFORE):start].rjust(BEFORE) + inside.ljust(INSIDE) + text[end:end + AFTER].ljust(AFTER)
    codes = np.frombuffer(shown.encode("utf-32-le", "replace"), np.uint32).astype(np.int64) - 31
    return np.where((codes > 0) & (codes < _KNOWN - 1), codes, 0)


@dataclass
class CharNetwork:
    """Embedding, one convolution, the largest answer of each filter, and a logistic output."""

    embed: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)
    threshold: float = 1.0

    WIDTH = 5

    def weights(self) -> list[np.ndarray]:
        return [self.embed, self.filters, self.bias, self.out]

    def forward(self, x: np.ndarray) -> tuple[np.ndarray, ...]:
        seen = np.lib.stride_tricks.sliding_window_view(self.embed[x], self.WIDTH, 1).reshape(len(x), x.shape[1] - self.WIDTH + 1, -1)
        answers = seen @ self.filters + self.bias
        best = answers.argmax(1)
        top = np.maximum(np.take_along_axis(answers, best[:, None], 1)[:, 0], 0)
        return top @ self.out[:-1] + self.out[-1], top, best, seen

    def probability(self, x: np.ndarray) -> np.ndarray:
        a, b = self.scale
        return np.concatenate([1 / (1 + np.exp(-np.clip(a * self.forward(part)[0] + b, -40, 40)))
                               for part in np.array_split(x, len(x) // 512 + 1)])


def descend(net: CharNetwork, x: np.ndarray, y: np.ndarray, batches: Iterable[np.ndarray], rate: float) -> CharNetwork:
    """The network after a step of Adam for each batch of rows."""
    net = replace(net, embed=net.embed.copy(), filters=net.filters.copy(), bias=net.bias.copy(), out=net.out.copy())
    params = net.weights()
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    for step, at in enumerate(batches, 1):
        score, top, best, seen = net.forward(x[at])
        slope = (1 / (1 + np.exp(-np.clip(score, -40, 40))) - y[at]) / len(at)
        back = slope[:, None] * net.out[:-1] * (top > 0)
        chosen = np.take_along_axis(seen, best[:, :, None], 1)  # what each filter answered to most
        to_embed = np.zeros_like(net.embed)
        places = best[:, :, None] + np.arange(net.WIDTH)
        np.add.at(to_embed, x[at][np.arange(len(at))[:, None, None], places],
                  (back[:, :, None] * net.filters.T[None]).reshape(*back.shape, net.WIDTH, -1))
        slopes = [to_embed, np.einsum("bf,bfc->cf", back, chosen), back.sum(0), np.append(slope @ top, slope.sum())]
        for p, g, (m, v) in zip(params, slopes, moments):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def calibrate(net: CharNetwork, score: np.ndarray, truth: np.ndarray, weight: np.ndarray, recall: float) -> CharNetwork:
    """The network with probabilities and a threshold that fit the scores of findings held back, each counted by its weight."""
    weight = weight / weight.sum()
    a, b = 1.0, 0.0
    for _ in range(300):  # Platt scaling
        off = weight * (1 / (1 + np.exp(-np.clip(a * score + b, -40, 40))) - truth)
        a, b = a - 0.05 * float(off @ score), b - 0.05 * float(off.sum())
    sure = 1 / (1 + np.exp(-np.clip(a * score[truth] + b, -40, 40)))
    order = np.argsort(sure)
    so_far = np.cumsum(weight[truth][order])
    lowest = sure[order][np.searchsorted(so_far, (1 - recall) * so_far[-1], "right")]
    return replace(net, scale=(a, b), threshold=min(float(lowest), 0.999))


def train_network(x: np.ndarray, y: np.ndarray, steps: int = 500, recall: float = 0.98, seed: int = 5) -> CharNetwork:
    """Fit by Adam on four fifths of the findings, calibrate and set the threshold on the rest."""
    rng = np.random.default_rng(seed)
    size, width, n_filters = 8, CharNetwork.WIDTH, 24
    net = CharNetwork(rng.normal(0, 0.5, (_KNOWN, size)), rng.normal(0, 0.2, (width * size, n_filters)), np.zeros(n_filters),
                      rng.normal(0, 0.2, n_filters + 1))
    held = np.arange(len(y)) % 5 == 0
    yes, no = np.flatnonzero(~held & y), np.flatnonzero(~held & ~y)
    net = descend(net, x, y, (np.concatenate([rng.choice(yes, 64), rng.choice(no, 64)]) for _ in range(steps)), 0.01)
    return calibrate(net, net.forward(x[held])[0], y[held], np.ones(held.sum()), recall)


def generated_findings(n: int = 3000, seed: int = 3) -> tuple[list[str], list[tuple[int, int]], list[bool]]:
    """Made-up texts with one candidate each: its place, and whether it is a credential."""
    rng = np.random.default_rng(seed)
    pick = lambda chars, k: "".join(rng.choice(list(chars), k))
    low, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    mixed, syllables = low + low.upper() + digits, ["ther", "ing", "ed", "an", "on", "re", "st", "en", "la", "que", "ver", "ge"]
    word = lambda: "".join(rng.choice(syllables, rng.integers(1, 4)))
    yes = [lambda: ("key = ", pick(mixed, rng.integers(20, 44))), lambda: ("pwd: ", pick(mixed, rng.integers(12, 24))),
           lambda: ("Bearer ", pick(mixed + "-_", 40)), lambda: ("sk_live_", pick(mixed, 24)), lambda: ("", pick(mixed, 40)),
           lambda: ("auth=", pick(digits + "abcdef", 24)), lambda: ("key = ", pick(low + low.upper(), rng.integers(12, 30))),
           lambda: (rng.choice(["pwd: ", "pass = ", "login_key: "]), pick(mixed, rng.integers(8, 12)))]
    no = [lambda: ("", f"{word()}.{rng.integers(1, 99)}"), lambda: ("", pick(digits, rng.integers(12, 20))),
          lambda: ("", ".".join(str(rng.integers(10, 255)) for _ in range(4))), lambda: ("@", f"mail{rng.integers(9)}.example.com"),
          lambda: ("", f"{word()}-{word()}-{rng.integers(1, 2030)}"), lambda: ("//", f"{word()}.com/{word()}/{rng.integers(1, 9999)}"),
          lambda: ("", f"20{rng.integers(10, 30)}-{rng.integers(10, 13)}-{rng.integers(10, 29)}T10.00"),
          lambda: ("", f"{word()}{word()}{word()}{rng.integers(1, 99)}"), lambda: ("", f"{word()}{word().title()}{word().title()}"),
          lambda: (rng.choice(["key: ", "pass = ", "author: "]), f"{word()}{word()}{word()}"), lambda: ("", str(rng.choice(list("-=_."))) * int(rng.integers(20, 60)))]
    texts, places, truth = [], [], []
    for k in range(n):
        lead, token = (yes if k % 2 else no)[rng.integers(len(yes if k % 2 else no))]()
        before = f"{word()} {word()} {word()} {lead}"
        texts.append(f"{before}{token} {word()} {word()}")
        places.append((len(before), len(before) + len(token)))
        truth.append(bool(k % 2))
    return texts, places, truth


def _every_one(groups: list[np.ndarray], rng: np.random.Generator, size: int = 32) -> Iterator[np.ndarray]:
    """Batches with as many rows of each group, until every row was in one."""
    groups = [rng.permutation(group) for group in groups if len(group)]
    for at in range(0, max(map(len, groups)), size):
        yield np.concatenate([group.take(np.arange(at, at + size), mode="wrap") for group in groups])


def train_on(docs: DataFrame, recall: float = 0.98) -> CharNetwork:
    """Train on generated findings and on every labelled candidate of ``docs`` (text).

    A fifth of the candidates is held back. The others are dealt by a hash to parts, each of which goes on
    training the network that the generated findings gave. Generated findings count as much as those of the texts.
    """
    texts, places, truth = generated_findings()
    made, is_secret = np.array([window(t, *p) for t, p in zip(texts, places)]), np.array(truth)
    back = np.arange(len(made)) % 5 == 0
    first = train_network(made, is_secret, recall=recall)

    def codes(windows: pa.ChunkedArray | pa.Array) -> np.ndarray:
        return np.frombuffer(b"".join(windows.to_pylist()), np.uint8).reshape(-1, made.shape[1])

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                rows = [(window(t, s, e).astype(np.uint8).tobytes(), covered) for t in block.column("text").to_pylist() if t
                        for s, e, covered in candidates(t, patterns(t))]
                yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.bool_())], ["window", "secret"])

    def trained(part: pa.Table) -> pa.Table:
        part = part.sort_by([("window", "ascending"), ("secret", "ascending")])  # the result does not depend on the order of rows
        x = np.concatenate([made[~back].astype(np.uint8), codes(part.column("window"))])
        y = np.concatenate([is_secret[~back], part.column("secret").to_numpy()])
        of_texts = np.arange(len(x)) >= (~back).sum()
        groups = [np.flatnonzero((y == label) & (of_texts == side)) for label in (True, False) for side in (True, False)]
        net = descend(first, x, y, _every_one(groups, np.random.default_rng(7)), 0.002)
        return pa.table({"part": part.column("part")[:1], "n": [part.num_rows], "weights": [np.concatenate([w.ravel() for w in net.weights()])]})

    found = stored(docs.select("text").mapInArrow(labelled, "window binary, secret boolean").withColumn("key", F.xxhash64("window")))
    held = F.pmod("key", F.lit(5)) == 0
    n_parts = min(MAX_PARTS, found.count() // PART + 1)
    dealt = found.where(~held).select("window", "secret", F.pmod(F.shiftright("key", 8), F.lit(n_parts)).alias("part"))
    nets = dealt.groupBy("part").applyInArrow(trained, "part long, n long, weights array<double>").toArrow().sort_by("part")
    net = first
    if nets.num_rows:
        mean = np.average(np.stack(nets.column("weights").to_pylist()), 0, nets.column("n").to_numpy())
        ends = np.cumsum([w.size for w in first.weights()])[:-1]
        net = CharNetwork(*(part.reshape(w.shape) for part, w in zip(np.split(mean, ends), first.weights())))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = batch.slice(at, 512)
                score = np.floor(100 * np.clip(net.forward(codes(rows.column("window")))[0], -40, 40))
                yield pa.RecordBatch.from_arrays([pa.array(score.astype(np.int32)), rows.column("secret")], ["score", "secret"])

    # Scores in hundredths: a few thousand rows, however many findings there are.
    told = found.where(held).select("window", "secret").mapInArrow(scored, "score int, secret boolean").groupBy("score", "secret").agg(
        F.count(F.lit(1)).alias("n")).toArrow().sort_by([("score", "ascending"), ("secret", "ascending")])
    often = told.column("n").to_numpy()
    return calibrate(net, np.concatenate([net.forward(made[back])[0], told.column("score").to_numpy() / 100]),
                     np.concatenate([is_secret[back], told.column("secret").to_numpy().astype(bool)]),
                     np.concatenate([np.full(back.sum(), 1 / back.sum()), often / max(1, often.sum())]), recall)


def find_secrets(docs: DataFrame, net: CharNetwork) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): counts by pattern, a digest of those spans, and all spans.

    Spans are kind:start:end in characters, end exclusive, ordered by start and kind and joined by
    commas; what only the network found is of kind ``model``. A null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)
    names = (*KINDS, "model")
    joined = lambda found: ",".join(f"{names[k]}:{s}:{e}" for s, k, e in found)

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                base = [patterns(t or "") for t in block.column("text").to_pylist()]
                open_ = [(k, s, e) for k, t in enumerate(block.column("text").to_pylist()) if t
                         for s, e, covered in candidates(t, base[k]) if not covered]
                more: dict[int, list[tuple[int, int, int]]] = {}
                if open_:
                    texts = block.column("text")
                    held = {k: texts[k].as_py() for k in {k for k, _, _ in open_}}
                    sure = shared.value.probability(np.array([window(held[k], s, e) for k, s, e in open_])) >= shared.value.threshold
                    for (k, s, e), yes in zip(open_, sure):
                        if yes:
                            more.setdefault(k, []).append((s, 3, e))
                counts = [pa.array([sum(f[1] == kind for f in found) for found in base], pa.int64()) for kind in range(3)]
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), *counts,
                     pa.array([hashlib.sha256(joined(f).encode()).hexdigest() for f in base]),
                     pa.array([joined(sorted(f + more.get(k, []))) for k, f in enumerate(base)])],
                    ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        scanned, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def run_find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document."""
    docs = read(spark, data_dir, "documents")
    return find_secrets(docs, train_on(docs))
