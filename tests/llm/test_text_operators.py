"""Text operators against brute force on small made-up texts, with null, empty, repeated and long rows."""

import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from ledgerline.llm.decontaminate import find_passages, seeds
from ledgerline.llm.language_model import score_texts
from ledgerline.llm.rules import text_statistics
from ledgerline.llm.words import split_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice("abcdefghijklmnop") * rng.randint(1, 4) for _ in range(n))
    base = text(120)
    near = [" ".join(w if rng.random() > p else "changed" for w in base.split()) for p in (0.005, 0.01, 0.02, 0.05) for _ in range(6)]
    texts = [None, "", " \n\t", "one two", "one two", "ONE two", base, base, *near, text(30), text(3000), "x y z x y z x y z\nq\n\nq"]
    return [*enumerate(texts), (6, base), (None, text(50))]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("node", F.lit(1)).cache()


def test_text_statistics_equal_a_plain_count(docs, rows):
    def plain(doc_id, text):
        w, text = words(text), text or ""
        seen = Counter(tuple(w[i:i + 3]) for i in range(len(w) - 2))
        inside = {i + k for i in range(len(w) - 2) if seen[tuple(w[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if words(x)]
        return doc_id, len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside)

    got = text_statistics(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert Counter(map(tuple, got)) == Counter(plain(*r) for r in rows)


def test_base_scores_are_exact_and_the_model_beats_them_on_held_out_texts(spark, tmp_path):
    rng = random.Random(5)
    chain = {w: rng.sample("abcdefghijklmnop", 3) for w in "abcdefghijklmnop"}
    rows = [(None, None), (1000, "")]
    for k in range(150):
        text = ["a"]
        for _ in range(60):
            text.append(rng.choice(chain[text[-1]]))
        rows.append((k, " ".join(text)))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "docs"))
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7
    got = score_texts(spark.read.parquet(str(tmp_path / "docs")), fold).collect()
    held = lambda d: zlib.crc32(str("" if d is None else d).encode()) % 7 == 2
    count = Counter(w for d, t in rows if not held(d) for w in [*words(t), None])
    n, v, texts = sum(count.values()), len(count), dict(rows)
    assert len(got) == len(rows)
    for r in got:
        tokens = [*words(texts[r.doc_id]), None]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held(r.doc_id), len(tokens), n)
        assert math.isclose(r.base_score, sum(math.log10((count[w] + 1) / (n + v + 1)) for w in tokens), rel_tol=1e-9)
    assert sum(r.score for r in got if r.held_out) > 0.7 * sum(r.base_score for r in got if r.held_out)


def test_passages_are_found_with_a_replaced_word(spark):
    rng = random.Random(9)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    item = text(25)
    changed = item.split()
    changed[12] = "replaced"
    docs = [(1, f"{text(40)} {item} {text(9)}"), (2, f"{text(5)} {' '.join(changed)}"), (3, text(80)), (4, None), (5, "")]
    found = find_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                          spark.createDataFrame([(7, item), (8, None), (9, text(30))], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 7), (2, 7)}


def test_passages_are_found_with_every_fifth_word_replaced(spark):
    rng = random.Random(10)
    text = lambda n: ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]
    items = [text(n) for n in (10, 15, 20, 60)]
    changed = [[w if k % 5 != 4 else "replaced" for k, w in enumerate(item)] for item in items]
    docs = [(k, " ".join(text(12) + c + text(7))) for k, c in enumerate(changed)]
    found = find_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                          spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(k, k) for k in range(4)}


@pytest.mark.parametrize("length", range(10, 21))
def test_a_seed_is_left_wherever_a_fifth_of_the_words_is_replaced(length):
    item = [f"w{k}" for k in range(length)]
    changed = [[f"x{k}" if k in gone else w for k, w in enumerate(item)] for gone in itertools.combinations(range(length), length // 5)]
    known = set(seeds(split_words(pa.array([" ".join(item)])))[0].tolist())
    words = split_words(pa.array([" ".join(c) for c in changed]))
    seed, first = seeds(words)
    assert {int(r) for r, s in zip(words.row[first], seed.tolist()) if s in known} == set(range(len(changed)))
