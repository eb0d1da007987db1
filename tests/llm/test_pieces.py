"""Encoding with a SentencePiece model against the library itself, which merges pairs in whole texts."""

import os
import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import pieces


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL), "rb") as file:
        return file.read()


# Texts made up to hold what is hard to encode.
ODD = [
    "", " ", "  ", "a", "\0", "\n\n x\t\r\n", "<s></s><unk><0x41>", "a" * 3000, " " * 1000, "▁▁x ▁", "été é", "日本語のテキスト", "🦊🦊 ok 👩‍👩‍👧",
    "-" * 77, "training including London server", "x" + " " * 19 + "t", "ab" * 500 + "=", "﻿z ",
]


def test_equals_the_library_for_any_text(model):
    table = pieces.table(model)
    choose = random.Random(3)
    names = list(table.ids)
    alphabets = ["abcdeinrst", " a\n\tx  ▁", "ab01=-", "абвге жзи", "".join(map(chr, range(0x4E00, 0x4F00))), "--**  ##=="]
    texts = ODD + ["".join(choose.choice(names) for _ in range(choose.randint(1, 9))).replace("▁", choose.choice(" ▁")) for _ in range(4000)]
    texts += ["".join(choose.choice(letters) for _ in range(choose.randint(1, 60))) for letters in alphabets for _ in range(500)]
    texts += ["".join(choose.choice(letters) for _ in range(300)) for letters in alphabets]  # words too long to be remembered
    for text, ids in zip(texts, table.encode(texts)):
        assert np.frombuffer(ids, np.int32).tolist() == table.library.encode(text), text


def test_columns_of_ids_and_texts(spark, model):
    rows = [(i, text) for i, text in enumerate([None, *ODD, ODD[4], "word " * 60_000])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    encoded = docs.withColumn("ids", pieces.encoder(model)("text"))
    got = {row.doc_id: row for row in encoded.select("doc_id", "ids", pieces.decoder(model)("ids").alias("back")).collect()}
    library = pieces.table(model).library
    for number, text in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert got[number].ids == ids
        assert got[number].back == library.decode(ids)
    assert encoded.where("false").select(F.size("ids")).collect() == []
    bare = docs.where("doc_id = 4").select(pieces.encoder(model, ends=False)("text")).first()[0]
    assert bare == library.encode(rows[4][1])


def test_digests_of_a_round_trip(spark, model):
    texts = [None, *ODD, ODD[4]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids_sha256", F.lit("other"))
    got = {row.doc_id: tuple(row)[1:] for row in pieces.round_trip_digests(docs, model).collect()}
    library = pieces.table(model).library
    for number, text in enumerate(texts):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        written = b"".join(i.to_bytes(4, "little") for i in ids)
        assert got[number] == (len(ids), sha256(written).hexdigest(), sha256(library.decode(ids).encode()).hexdigest())
    assert pieces.round_trip_digests(docs.where("false"), model).collect() == []
