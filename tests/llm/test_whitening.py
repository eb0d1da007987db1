"""Whitening against a dense eigenvalue solver, and rows that cannot be used."""

import numpy as np
import pytest

from ledgerline.llm import whitening


def matrices():
    make = np.random.default_rng(11)
    turned = np.linalg.qr(make.normal(size=(12, 12)))[0]
    columns = np.linalg.qr(make.normal(size=(40, 12)))[0]
    return {
        "plain": make.normal(size=(300, 40)) * np.exp(make.normal(size=40)),
        "graded": make.normal(size=(60, 8)) * 10.0 ** -np.arange(8),
        "equal values": columns * [5, 5, 5, 3, 3, 1, 1, 1, 1, 1, 1e-3, 1e-3] @ turned,
        "nearly equal": columns * [5, 5 + 1e-9, 5 - 1e-9, 3, 3, 1, 1, 1, 1, 1, 1e-3, 1e-9] @ turned,
        "few rows": make.normal(size=(5, 20)),
        "one column": make.normal(size=(9, 1)),
        "nothing": np.zeros((4, 6)),
    }


@pytest.mark.parametrize("name", matrices())
def test_singular_values_and_directions(name):
    rows = matrices()[name]
    size = rows.shape[1]
    r = np.linalg.qr(rows, "r")
    a, b, turn = whitening.bidiagonal(np.concatenate([r, np.zeros((size - len(r), size))]))
    squares = whitening.squared_singular_values(a, b)
    known = np.zeros(size)
    known[:min(rows.shape)] = np.linalg.svd(rows, compute_uv=False) ** 2
    assert np.allclose(squares, known, rtol=1e-12, atol=1e-15 * known[0])
    found = []
    for value in squares[squares > 1e-13 * squares[0]][:8]:
        found.append(whitening.direction(a, b, value, found))
    if found:
        directions = np.array(found) @ turn.T
        assert np.allclose(directions @ directions.T, np.eye(len(found)), atol=1e-12)
        assert np.allclose(directions @ rows.T @ rows, squares[:len(found), None] * directions, atol=1e-12 * known[0])


def test_whitened_rows(spark):
    make = np.random.default_rng(4)
    usable = (make.normal(size=(400, 12)) * np.linspace(0.2, 3, 12)).astype(np.float32).tolist()
    usable += usable[:5]  # repeated rows count each time
    broken = [None, [], [None] * 12, usable[0][:11] + [None], usable[0][:11] + [float("nan")], usable[0][:11] + [float("inf")], usable[0][:5]]
    rows = [(i, v, "x") for i, v in enumerate(usable + broken)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, deviation string").repartition(5)
    model = whitening.fit(vectors)
    out = whitening.whiten(vectors, model)
    got = {row.vec_id: row for row in out.collect()}
    assert sorted(got) == list(range(len(usable)))
    x = np.floor(1024 * np.array(usable)).astype(np.int64) + 100_000
    apart = len(x) * x - x.sum(0)
    assert [got[i].deviation for i in range(len(x))] == (apart**2).sum(1).tolist()
    values, vectors_ = np.linalg.eigh(np.cov((x - x.mean(0)).T, bias=True))
    wanted = ((x - x.mean(0)) @ vectors_ / np.sqrt(values))[:, ::-1][:, :8]
    found = np.array([got[i].whitened for i in range(len(x))])
    assert np.allclose(np.abs(found), np.abs(wanted), atol=1e-8)
    assert np.allclose(model.variances, values[::-1][:8], rtol=1e-12)
    assert whitening.identity_error(out, model) < 1e-10


def test_tables_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    model = whitening.fit(same)
    out = whitening.whiten(same, model)
    assert {(row.vec_id, tuple(row.whitened), row.deviation) for row in out.collect()} == {(1, (None, None), 0), (2, (None, None), 0)}
    assert whitening.identity_error(out, model) is None
    empty = same.where("vec_id > 2")
    assert whitening.fit(empty) is None
    assert whitening.whiten(empty, None).collect() == []
