"""Encoding texts with a SentencePiece BPE model, and decoding the ids again.

Merging pairs of pieces in order of their scores needs the whole text at once. The result can be
found from left to right instead. The encoding of every prefix of a text ends with one certain
piece, and two pieces can only stand side by side if merging their joined text gives these two
again. So a table holds the last piece of each prefix: of the pieces that an automaton finds to end
there, it is the one that is compatible with the last piece of the prefix before it. Read backwards
from the end of the text, the table gives the pieces. The work grows with the length of the text,
also for texts without any space.

No piece of such a model goes on after a word's end, so texts are cut before their spaces, and every
different word is encoded once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read

SPACE = "▁"  # stands for a space in pieces
MODEL = "piece_bpe_32k.model"
# Words of up to LONG_WORD characters are remembered by each Python worker, about so many; BLOCK characters of text are encoded at once.
REMEMBERED, LONG_WORD, BLOCK = 1 << 18, 64, 1 << 22
NEVER = float("-inf")


class _Grown:
    """How the last (or first) part of each piece grows while it is merged: the parts, each with the score at which it goes on."""

    def __init__(self, parts: list[list[tuple[int, float]]]) -> None:
        self.start = np.cumsum([0, *map(len, parts)])[:-1]
        self.part = np.array([part for grown in parts for part, _ in grown])
        self.goes = np.array([score for grown in parts for _, score in grown])


class _Lookup:
    """Values of whole numbers, or ``missing``: a table that is mostly empty, where a taken place sends a number to the next."""

    def __init__(self, values: dict[int, float], missing: float) -> None:
        self.shift = np.uint64(64 - max(4, (4 * len(values)).bit_length()))
        self.keys = np.full((1 << (64 - int(self.shift))) + len(values), -1)
        self.values = np.full(len(self.keys), missing)
        keys, given = np.array([*values], np.int64), np.array([*values.values()])
        at = self._place(keys)
        while len(keys):
            free = self.keys[at] == -1
            self.keys[at[free]], self.values[at[free]] = keys[free], given[free]
            rest = self.keys[at] != keys
            keys, given, at = keys[rest], given[rest], at[rest] + 1

    def _place(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        at = self._place(keys)
        while True:
            held = self.keys[at]
            on = np.flatnonzero((held != keys) & (held != -1))
            if not len(on):
                return self.values[at]
            at[on] += 1


class PieceTable:
    """Encodes with a BPE model with byte fallback and no pieces defined by its users."""

    def __init__(self, model: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(self.library.get_piece_size())
        if any(self.library.is_unused(i) for i in every):
            raise ValueError("models with unused pieces are not supported")
        named = [i for i in every if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i))]
        self.ids = {self.library.id_to_piece(i): i for i in named}
        self.scores = {piece: self.library.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # Whether no piece goes on after a word's end or a line break, so that words can be encoded one by one.
        self.parts_words = not any(SPACE in piece.lstrip(SPACE) or "\n" in piece and len(piece) > 1 for piece in self.ids)
        self.words = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+" if self.parts_words else "(?s).+")
        self.known: dict[str, bytes] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        self.size = len(every)
        self._build()

    def _build(self) -> None:
        """The automaton that reads backwards from a character through the pieces that end there, and how these are merged."""
        firsts, lasts = ([[(i, NEVER)] for i in range(self.size)] for _ in range(2))
        letters = {c: k for k, c in enumerate(sorted({c for piece in self.ids for c in piece}), 1)}
        self.foreign = re.compile(f"([^{re.escape(''.join(letters))}])")
        self.letter = np.zeros(0x110000, np.int64)
        self.letter[[ord(c) for c in letters]] = list(letters.values())
        self.n_letters = len(letters) + 1
        steps: dict[int, int] = {}
        self.longest, ends = max(map(len, self.ids)), {}
        self.uneven = np.zeros(self.size, bool)  # pieces whose scores do not tell what is merged first
        for piece, number in self.ids.items():
            merges = list(self._merges(piece))
            if merges[-1][1] != [piece]:
                continue  # never made
            state = 0
            for c in reversed(piece):
                state = steps.setdefault(state * self.n_letters + letters[c], len(steps) + 1)
            ends[state] = number
            scores = [score for score, _ in merges]
            if len(piece) > 1 and (set(piece) == {SPACE} or scores != sorted(scores, reverse=True)):
                self.uneven[number] = True
            for grown, end in ((firsts, 0), (lasts, -1)):
                after = [parts[end] for _, parts in merges[1:]] + [""]
                grown[number] = [(self.ids[parts[end]], score) for (score, parts), then in zip(merges, after) if parts[end] != then]
        self.steps, self.ends = _Lookup(steps, -1), np.array([ends.get(state, -1) for state in range(len(steps) + 1)])
        self.firsts, self.lasts = _Grown(firsts), _Grown(lasts)
        joined = {self.ids[piece[:i]] * self.size + self.ids[piece[i:]]: self.scores[piece]
                  for piece in self.ids for i in range(1, len(piece)) if piece[:i] in self.ids and piece[i:] in self.ids}
        self.joined = _Lookup(joined, NEVER)

    def _merges(self, text: str) -> Iterator[tuple[float, list[str]]]:
        """Merges the best pair of a short text, the first of equal ones, until none is a piece: each score, and the parts before it."""
        parts = list(text)
        while True:
            scores = [self.scores.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            best = max(scores, default=NEVER)
            yield best, parts
            if best == NEVER:
                return
            at = scores.index(best)
            parts = [*parts[:at], parts[at] + parts[at + 1], *parts[at + 2:]]

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging the joined text of two pieces gives them again: no merge across their border may come before those inside."""
        fits = np.ones(len(left), bool)
        rows, i, j = np.arange(len(left)), self.lasts.start[left], self.firsts.start[right]
        while len(rows):
            a_goes, b_goes = self.lasts.goes[i], self.firsts.goes[j]
            across = self.joined[self.lasts.part[i] * self.size + self.firsts.part[j]]
            broken = (across > a_goes) & (across >= b_goes) & (across != NEVER)
            fits[rows[broken]] = False
            on = ~broken & ((a_goes != NEVER) | (b_goes != NEVER))
            first = a_goes >= b_goes
            rows, i, j = rows[on], (i + first)[on], (j + ~first)[on]
        for row in np.flatnonzero(self.uneven[left] | self.uneven[right]):
            pair = [self.library.id_to_piece(int(side[row])) for side in (left, right)]
            fits[row] = list(self._merges("".join(pair)))[-1][1] == pair
        return fits

    def _endings(self, words: list[str]) -> np.ndarray:
        """The piece of each length that ends at each character of the words, or -1."""
        size = np.array(list(map(len, words)))
        letter = self.letter[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        place = np.arange(len(letter)) - np.repeat(np.cumsum(size) - size, size)
        ending = np.full((self.longest, len(letter)), -1, np.int32)
        at, state = np.arange(len(letter)), np.zeros(len(letter), np.int64)
        for back in range(self.longest):
            inside = place[at] >= back
            at, state = at[inside], state[inside]
            state = self.steps[state * self.n_letters + letter[at - back]].astype(np.int64)
            at, state = at[state >= 0], state[state >= 0]
            ending[back, at] = self.ends[state]
        return ending

    def _long_word(self, word: str) -> bytes:
        """The ids of one word, prefix by prefix."""
        last: list[tuple[int, int]] = []  # piece and length
        for at, pieces in enumerate(self._endings([word]).T.tolist()):
            for back in range(min(at, self.longest - 1), -1, -1):
                piece = pieces[back]
                if piece < 0:
                    continue
                if back < at:
                    pair = last[at - back - 1][0], piece
                    if pair not in self.fits:
                        self.fits[pair] = bool(self.compatible(*np.array(pair)[:, None])[0])
                    if not self.fits[pair]:
                        continue
                last.append((piece, back + 1))
                break
        ids, at = [], len(word) - 1
        while at >= 0:
            ids.append(last[at][0])
            at -= last[at][1]
        return np.array(ids[::-1], "<i4").tobytes()

    def _short_words(self, words: list[str]) -> list[bytes]:
        """The ids of words, longest first; all their prefixes of one length are handled at once."""
        if not words:
            return []
        ending = self._endings(words)
        size = np.array(list(map(len, words)))
        start = np.cumsum(size) - size
        last, length = np.zeros(ending.shape[1], np.int32), np.zeros(ending.shape[1], np.int32)
        for prefix in range(size[0]):
            at = start[:np.searchsorted(-size, -prefix)] + prefix
            for back in range(min(prefix, self.longest - 1), -1, -1):
                piece = ending[back, at]
                some = np.flatnonzero(piece >= 0)
                if len(some) and back < prefix:
                    some = some[self.compatible(last[at[some] - back - 1], piece[some])]
                if len(some):
                    last[at[some]], length[at[some]] = piece[some], back + 1
                    at = np.delete(at, some)
        # Backwards from the ends of the words.
        found, rows, at = [], np.arange(len(words)), start + size - 1
        count = np.zeros(len(words), np.int64)
        while len(rows):
            found.append((rows, last[at]))
            count[rows] += 1
            at = at - length[at]
            on = at >= start[rows]
            rows, at = rows[on], at[on]
        ends = np.cumsum(count)
        ids = np.zeros(ends[-1], np.int32)
        for step, (rows, piece) in enumerate(found, 1):
            ids[ends[rows] - step] = piece
        flat = ids.astype("<i4").tobytes()
        return [flat[a:b] for a, b in zip((4 * (ends - count)).tolist(), (4 * ends).tolist())]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, 32 bits each. Characters that are no piece stand alone, as bytes."""
        if not words:
            return []
        size = np.array(list(map(len, words)))
        foreign = self.letter[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)] == 0
        mixed = np.flatnonzero(np.logical_or.reduceat(foreign, np.cumsum(size) - size)).tolist()
        parts = {at: self.foreign.split(words[at]) for at in mixed}  # every second one is a character that is no piece
        whole = [word for at, word in enumerate(words) if at not in parts] + [part for of in parts.values() for part in of[::2] if part]
        size = np.array(list(map(len, whole)), np.int64)
        order = np.flatnonzero(size <= LONG_WORD)[np.argsort(-size[size <= LONG_WORD], kind="stable")].tolist()
        ids: list[bytes] = [b""] * len(whole)
        for at, found in zip(order, self._short_words([whole[at] for at in order])):
            ids[at] = found
        for at in np.flatnonzero(size > LONG_WORD).tolist():
            ids[at] = self._long_word(whole[at])
        if not parts:
            return ids
        rest = iter(ids)
        out = [b"" if at in parts else next(rest) for at in range(len(words))]
        for at, of in parts.items():
            out[at] = b"".join([np.array([self.bytes[b] for b in part.encode()], "<i4").tobytes() if k % 2 else next(rest)
                                for k, part in enumerate(of) if part])
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, 32 bits each."""
        return self.encode_pieces([self.library.normalize(text) for text in texts])

    def encode_pieces(self, texts: list[str]) -> list[bytes]:
        """The same for texts that are normalised, with ``SPACE`` for spaces."""
        return by_words(texts, self.words, [(self.known, self.encode_words)])[0]


def by_words(texts: list[str], words: re.Pattern, encoders: list[tuple[dict[str, bytes], Callable[[list[str]], list[bytes]]]]) -> list[list[bytes]]:
    """The joined ids of all words of each text, for each encoder. It is asked for words that are not in its dictionary, where they are kept."""
    out: list[list[bytes]] = [[] for _ in encoders]
    size, held = 0, []
    for at, text in enumerate(texts, 1):
        held.append(words.findall(text))
        size += len(text)
        if size < BLOCK and at < len(texts):
            continue
        if len(encoders[0][0]) > REMEMBERED:
            for known, _ in encoders:
                known.clear()
        new = list(set().union(*held).difference(encoders[0][0]))
        long = [word for word in new if len(word) > LONG_WORD]
        for (known, encode), joined in zip(encoders, out):
            known.update(zip(new, encode(new)))
            joined += [b"".join(map(known.__getitem__, found)) for found in held]
            for word in long:
                del known[word]
        size, held = 0, []
    return out


@lru_cache(2)
def table(model: bytes) -> PieceTable:
    return PieceTable(model)


def read_model(spark: SparkSession, path: str) -> bytes:
    """A model file of at most a few megabytes, read where the job is started; tasks get it with their functions."""
    with open(path, "rb") as file:
        return file.read()


def _encoded(pieces: PieceTable, texts: pa.Array, ends: bool) -> pa.ListArray:
    first, last = ((np.array([i], "<i4").tobytes() for i in (pieces.library.bos_id(), pieces.library.eos_id())) if ends else (b"", b""))
    rows = [first + row + last for row in pieces.encode([text or "" for text in texts.to_pylist()])]
    offsets = np.cumsum([0, *(len(row) // 4 for row in rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(rows), np.int32)))


def _rows(ids: pa.ListArray) -> Iterator[np.ndarray]:
    flat, at = ids.values.to_numpy(), ids.offsets.to_numpy()
    return (flat[a:b] for a, b in zip(at[:-1], at[1:]))


def encoder(model: bytes, ends: bool = True) -> Callable[[Column | str], Column]:
    """A function from a text column to its ids, an array; with ``ends``, between the ids for begin and end.

    A null text is empty, and a text of any length is encoded whole.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _encoded(table(model), texts, ends)

    return encode.asNondeterministic()  # else Spark would encode again for each function that is given the ids


def decoder(model: bytes) -> Callable[[Column | str], Column]:
    """A function from an array of ids to their text; null stays null."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        texts = [table(model).library.decode(row.tolist()) for row in _rows(ids)]
        return pa.array(texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False))

    return decode


def round_trip_digests(documents: DataFrame, model: bytes) -> DataFrame:
    """For each ``doc_id``, how many ids its ``text`` has, and SHA-256 digests of the ids and of the text that they decode to.

    The digest of ids is taken over unsigned 32-bit integers, lowest byte first. Ids and decoded texts stay in the
    Python worker that made them, one document at a time beside the ids of its batch. A null text counts as empty.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = table(model)
        for batch in batches:
            ids = _encoded(pieces, batch.column("text"), ends=True)
            found = [(len(row), sha256(row.astype("<u4").tobytes()).hexdigest(), sha256(pieces.library.decode(row.tolist()).encode()).hexdigest())
                     for row in _rows(ids)]
            counts, of_ids, of_texts = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()),
                                              pa.array(of_texts, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(digests, f"doc_id {key}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def run_encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's ids and the text they decode to, as digests."""
    model = read_model(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL))
    return round_trip_digests(read(spark, data_dir, "documents"), model)
