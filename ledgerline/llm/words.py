"""Words, word hashes and word shingles of whole Arrow text columns, computed with numpy.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return; A-Z are lower-cased first. All of
these are single bytes in UTF-8, so texts are split on their bytes and a
column is handled as one buffer instead of row by row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at once; numpy needs about 60 times as much for its arrays.
# A longer text is a block of its own.
BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE = np.random.default_rng(20240229).integers(0, 2**64, 256, np.uint64)[_LOWER]
_PLACE = np.random.default_rng(7).integers(0, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class _Powers:
    """Powers of an odd base modulo 2**64 and their inverses, extended on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            n = max(n, BLOCK_BYTES + 1)
            up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 2**64), np.uint64)
            up[0] = down[0] = 1
            self.up, self.down = np.multiply.accumulate(up), np.multiply.accumulate(down)
        return self.up, self.down


_POWERS = _Powers()


@dataclass
class Words:
    """The words of a block of texts in order; ``row`` counts texts from 0."""

    n_rows: int
    data: np.ndarray  # the bytes of all texts, one after the other
    offsets: np.ndarray  # where each text starts in data, and the end
    start: np.ndarray  # first byte of each word
    end: np.ndarray
    row: np.ndarray
    total: np.ndarray  # running sums from which the hash of any stretch of bytes follows

    def hash_of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        down = _POWERS.get(len(self.total))[1]
        return mix((self.total[end] - self.total[start]) * down[start] + (end - start).astype(np.uint64))

    @cached_property
    def hash(self) -> np.ndarray:
        return self.hash_of(self.start, self.end)

    @property
    def per_row(self) -> np.ndarray:
        return np.bincount(self.row, minlength=self.n_rows)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each text's offset; a null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def split_words(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    space = _SPACE[data]
    edge = np.ones(len(data) + 1, bool)  # whether a word may start here, or end before
    edge[1:] = False
    edge[offsets] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= space[:-1]
    after[:-1] |= space[1:]
    start, end = np.flatnonzero(~space & before), np.flatnonzero(~space & after) + 1
    up = _POWERS.get(len(data) + 1)[0]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[:len(data)], out=total[1:])
    row = np.searchsorted(offsets, start, "right") - 1
    return Words(len(offsets) - 1, data, offsets, start, end, row, total)


def blocks(batch: pa.RecordBatch, column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``size`` bytes of text each, so memory does not follow the batch."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + size, "right")))
        yield batch.slice(at, to - at)
        at = to


def gram_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``n`` words from each word on, and the first words of those that lie within one text."""
    size = len(words.hash) - n + 1
    if size <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.flatnonzero(words.row[:size] == words.row[n - 1:])
    grams = np.zeros(size, np.uint64)
    for j in range(n):
        grams += words.hash[j:j + size] * _PLACE[j]
    return mix(grams[first]), first


def shingle_sets(words: Words, n: int = 5, key: Callable[[np.ndarray], np.ndarray] = lambda h: h) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct ``n``-word shingles as (text, key of the hash), sorted by both.

    A text of fewer words has its whole sequence as the one shingle; a text without words has none.
    """
    grams, first = gram_hashes(words, n)
    rows = words.row[first]
    count = words.per_row
    short = np.flatnonzero((count > 0) & (count < n))
    if len(short):
        at, whole = np.searchsorted(words.row, short), count[short].astype(np.uint64)
        for j in range(n - 1):
            inside = count[short] > j
            whole[inside] += words.hash[at[inside] + j] * _PLACE[j + n]
        grams, rows = np.concatenate([grams, mix(whole)]), np.concatenate([rows, short])
    grams = key(grams)
    order = np.lexsort((grams, rows))
    grams, rows = grams[order], rows[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (rows[1:] != rows[:-1])
    return rows[new], grams[new]


def lists(rows: np.ndarray, values: np.ndarray, n_rows: int) -> pa.ListArray:
    """``values``, sorted by ``rows``, as one list for each row."""
    offsets = np.zeros(n_rows + 1, np.int32)
    np.cumsum(np.bincount(rows, minlength=n_rows), out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
