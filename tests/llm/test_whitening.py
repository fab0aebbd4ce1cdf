"""Whitening equals a dense eigendecomposition; unusable vectors and flat data have defined results."""

from __future__ import annotations

import numpy as np
import pytest

from salesmart.llm.eigen import correct, leading_eigenpairs
from salesmart.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def _expected(vectors: list[list[float]], components: int):
    x = np.floor(1024 * np.array(vectors, np.float32).astype(float)).astype(np.int64)
    sums, n = x.sum(axis=0), len(x)
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    return ((n * x - sums) ** 2).sum(axis=1), centred @ axes / np.sqrt(values), values / np.square(centred).sum() * n


def test_equals_dense_decomposition(spark):
    rng = np.random.default_rng(3)
    good = (rng.standard_normal((300, 12)) * np.linspace(2, 0.1, 12)).tolist()
    good += good[:40]                                       # repeated rows count each time
    bad = [None, [], [1.0] * 11, [None] + [1.0] * 11, [float("nan")] + [1.0] * 11, [float("inf")] + [1.0] * 11]
    rows = [(i, v, "kept elsewhere") for i, v in enumerate(good)] + [(None, v, None) for v in bad]
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), "embedding", 4).orderBy("vec_id").collect()
    deviation, whitened, explained = _expected(good, 4)
    assert [r.vec_id for r in got] == list(range(340)) and {r.n for r in got} == {340}
    assert [int(r.deviation) for r in got] == deviation.tolist()
    found = np.array([r.whitened for r in got])
    signs = np.sign((found * whitened).sum(axis=0))
    np.testing.assert_allclose(found, whitened * signs, atol=1e-9)
    np.testing.assert_allclose(got[0].explained, explained, rtol=1e-12)
    assert got[0].identity_error < 1e-9


def test_data_without_variance(spark):
    flat = whiten(spark.createDataFrame([(1, [0.5, 0.5], None), (2, [0.5, 0.5], None)], SCHEMA), "embedding", 8).collect()
    assert [(r.n, int(r.deviation), r.whitened, r.explained) for r in flat] == [(2, 0, [None, None], [0.0, 0.0])] * 2
    line = whiten(spark.createDataFrame([(1, [0.0, 1.0], None), (2, [0.0, 3.0], None)], SCHEMA)).orderBy("vec_id").collect()
    assert [abs(r.whitened[0]) for r in line] == pytest.approx([1, 1]) and line[0].whitened[1] is None
    assert whiten(spark.createDataFrame([], SCHEMA)).collect() == []


def test_correction_equations_are_solved():
    rng = np.random.default_rng(5)
    matrix = rng.standard_normal((30, 30))
    matrix = matrix + matrix.T
    space = np.linalg.qr(rng.standard_normal((30, 3)))[0]
    outside = np.eye(30) - space @ space.T
    rhs, shifts = outside @ rng.standard_normal((30, 2)), np.array([20.0, 25.0])
    found = correct(lambda block: matrix @ block, shifts, space, rhs, 60, 1e-12)
    for i, shift in enumerate(shifts):
        np.testing.assert_allclose(outside @ (matrix - shift * np.eye(30)) @ found[:, i], rhs[:, i], atol=1e-8)


def test_restarts_and_repeated_eigenvalues():
    rng = np.random.default_rng(6)
    turn = np.linalg.qr(rng.standard_normal((200, 200)))[0]
    spectrum = np.r_[9.0, 5.0, 5.0, 5.0, np.linspace(4, 0, 196)]
    matrix = turn * spectrum @ turn.T
    values, axes = leading_eigenpairs(lambda block: matrix @ block, 200, 6, max_space=24)
    np.testing.assert_allclose(values, spectrum[:6], rtol=1e-12)
    np.testing.assert_allclose(matrix @ axes, axes * values, atol=1e-10)
