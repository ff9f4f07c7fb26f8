"""Whitened embeddings against NumPy's own eigenvalues, on made-up vectors."""

import math

import numpy as np
import pytest

from feedloom.llm import eigen, queries


def covariance(rows):
    centred = rows - rows.mean(axis=0)
    return centred.T @ centred / len(rows)


@pytest.mark.parametrize("rows, size, most", [(400, 40, 12), (6, 30, 12), (50, 1, 3), (1, 5, 3)])
def test_eigenpairs(rows, size, most):
    draw = np.random.default_rng(rows)
    matrix = covariance(draw.standard_normal((rows, size)) * np.linspace(1, 9, size))
    values, vectors = eigen.top_eigenpairs(matrix, most)
    want = np.linalg.eigvalsh(matrix)[::-1][: min(most, size, rows - 1)]
    assert np.allclose(values, want, rtol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * np.abs(matrix).max(initial=1))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def test_equal_eigenvalues_and_inertia():
    matrix = np.diag([5.0] * 11 + [1.0] * 12 + [0.0] * 9)
    values, vectors = eigen.top_eigenpairs(matrix, 32)
    assert np.allclose(values, [5] * 11 + [1] * 12) and np.allclose(matrix @ vectors, vectors * values)
    assert [eigen.count_above(matrix - 2 * np.eye(32), x) for x in (-2.5, -1.5, 0, 4)] == [32, 23, 11, 0]
    assert eigen.count_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0) == 1
    assert len(eigen.top_eigenpairs(np.zeros((4, 4)), 3)[0]) == 0


def write(spark, scratch, vectors):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], "x") for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string").write.parquet(f"{scratch}/embeddings.parquet")
    return queries.whitened_embeddings(spark, scratch).collect()


def test_whitened_embeddings(spark, scratch):
    draw = np.random.default_rng(5)
    good = np.vstack([draw.standard_normal((150, 40)), np.repeat(draw.standard_normal((1, 40)), 70, axis=0)]).astype(np.float32)
    odd = [None, [None] * 40, [math.nan] * 40, [math.inf] * 40, [1.0] * 39, []]
    found = write(spark, scratch, [*good, *odd])

    x = np.floor(good.astype(float) * 64).astype(int) + 1_000_000
    values, vectors = np.linalg.eigh(covariance(x - 1_000_000.0))
    values, vectors = values[::-1][:32], vectors[:, ::-1][:, :32]
    centred = x - 1_000_000.0 - (x - 1_000_000.0).mean(axis=0)
    want = centred @ vectors / np.sqrt(values)
    assert len(found) == 220 * 32 and {(r.n, type(r.component)) for r in found if r.n != 220} == set()
    deviation = ((220 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    got = np.zeros((220, 32))
    for r in found:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.deviation == deviation[r.vec_id] and r.identity_error < 1e-9
        assert math.isclose(r.explained, values[r.component - 1] / np.trace(covariance(centred)), rel_tol=1e-9)
    signs = np.sign((got * want).sum(axis=0))
    assert np.allclose(got * signs, want, atol=1e-8)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3])
def test_nothing_to_whiten(spark, scratch, vectors):
    assert write(spark, scratch, vectors) == []
