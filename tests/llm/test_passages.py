"""Repeated passages against brute force on made-up texts."""

import random

import numpy as np
import pytest

from ledgerline.llm import passages


def edit_distance(a, b):
    """The textbook table, cell by cell."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_edit_distance_in_words():
    rng = random.Random(8)
    a = [[rng.randrange(6) for _ in range(20)] for _ in range(300)]
    b = [(rng.choices(range(6), k=3) + row)[:20] if rng.random() < 0.5 else [rng.randrange(6) for _ in range(20)] for row in a]
    got = passages.edits(np.array(a, np.uint16), np.array(b, np.uint16))
    assert got.tolist() == [edit_distance(x, y) for x, y in zip(a, b)]


def test_large_and_small_groups_link_the_same_paragraphs():
    """All share their first words, and only each two neighbours are similar."""
    rng = np.random.default_rng(5)
    rows = np.repeat(rng.integers(0, 2**16, (60, passages.LENGTH)), 2, 0).astype(np.uint16)
    rows[:, :10] = rows[0, :10]
    rows[1::2, -passages.EDITS:] += 1
    assert all((edit_distance(rows[i].tolist(), rows[j].tolist()) <= passages.EDITS) == (i // 2 == j // 2) for i in range(0, 120, 7) for j in range(120) if i != j)
    for size in (2, 30, 120):
        a, b = passages.similar_rows(np.arange(120) // size, rows)
        assert sorted(zip(a.tolist(), b.tolist())) == [(k, k + 1) for k in range(0, 120, 2)]


def test_large_groups_are_compared_many_rows_at_once(monkeypatch):
    """Made-up chains in which each paragraph is similar to the one before it only, among as many that are similar to none."""
    rng = np.random.default_rng(9)
    chains = [rng.integers(0, 2**16, passages.LENGTH) for _ in range(60)]
    rows, chain = [], []
    for k, row in enumerate(chains):
        for step in range(1 + k % 6):
            row = row.copy()
            row[3 * step:3 * step + 3] += 1
            rows.append(row)
            chain.append(k)
    rows += [rng.permutation(rows[0]) for _ in range(1000)]
    chain += range(60, 1060)
    order = rng.permutation(len(rows))
    rows, chain = np.array(rows, np.uint16)[order], np.array(chain)[order]
    calls = []
    edits = passages.edits
    monkeypatch.setattr(passages, "edits", lambda a, b: calls.append(len(a)) or edits(a, b))
    a, b = passages.similar_rows(np.zeros(len(rows), int), rows)
    assert (chain[a] == chain[b]).all()
    assert len(a) == len(rows) - len(set(chain.tolist()))  # as many as connect all chains, as no link closes a circle
    root = np.arange(len(rows))
    for _ in range(6):
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
    assert len(set(root.tolist())) == len(set(chain.tolist()))
    assert len(calls) < len(rows) / 4


@pytest.fixture(scope="module")
def made_up():
    """Pairs of documents that share a passage, in which some words are replaced in the second one."""
    rng = random.Random(2)
    text = lambda k: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(k)]
    cases, docs = [], []
    for length in (52, 60, 100):
        for replaced in (0, 1, 2):
            for _ in range(60):
                passage = text(length)
                other = list(passage)
                for at in rng.sample(range(length), replaced):
                    other[at] = text(1)[0]
                lead = rng.randint(0, 40)
                docs += [" ".join(text(30) + passage + text(25)), "\n".join(text(lead) + other + text(30))]
                cases.append((length, replaced, len(docs) - 2, len(docs) - 1, lead))
    return docs, cases


def test_whole_passages_are_found_also_with_replaced_words(spark, made_up):
    docs, cases = made_up
    rows = [(i, text, "x") for i, text in enumerate(docs)]
    odd = [(-1, None, "x"), (-2, "", "x"), (None, docs[0], "x"), (0, docs[0], "x")]  # a repeated row and a row without id
    found = passages.repeated_passages(spark.createDataFrame(rows + odd, "doc_id long, text string, node string").repartition(5)).collect()
    spans = {}
    for row in found:
        if row.doc_id is not None:
            spans.setdefault((row.kept_doc_id, row.doc_id), []).append((row.first_word, row.first_word + row.n_words))
    assert set(spans) <= {(a, b) for _, _, a, b, _ in cases}
    for length in (52, 60, 100):
        for replaced in (0, 1, 2):
            covered = [sum(min(end, lead + length) - max(start, lead) for start, end in spans.get((a, b), []))
                       for n, r, a, b, lead in cases if (n, r) == (length, replaced)]
            beyond = [end - start for n, r, a, b, lead in cases if (n, r) == (length, replaced) for start, end in spans.get((a, b), [])]
            recall, share = np.mean(np.array(covered) > 0), np.mean([c for c in covered if c]) / length
            print(length, replaced, recall, round(share, 2))
            assert max(beyond) <= length + passages.EDITS
            assert recall >= (1 if replaced == 0 else 0.9) and share >= (0.9 if replaced == 0 else 0.6)
    assert passages.repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
