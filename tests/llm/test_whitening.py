"""Whitened embeddings against numpy, and rank-one updates against direct eigendecomposition."""

import math

import numpy as np
import pytest

from fleetlens.llm.whitening import spectrum, whiten_embeddings

SCHEMA = "vec_id long, embedding array<float>, deviation string"


def rows_of(vectors):
    return [(i, None if v is None else [None if c is None else float(c) for c in v], "x") for i, v in enumerate(vectors)]


@pytest.mark.parametrize("rows", [
    np.random.default_rng(1).normal(size=(90, 12)) * np.arange(12), np.repeat(np.eye(6) * 3, 4, 0), np.zeros((3, 4)),
    np.random.default_rng(2).integers(-2, 3, (40, 9)).astype(float), np.random.default_rng(3).normal(size=(4, 7))])
def test_updates_equal_direct_decomposition(rows):
    eigenvalues, vectors = spectrum(rows)
    scatter = rows.T @ rows
    assert np.allclose(vectors.T @ vectors, np.eye(len(vectors)), atol=1e-12)
    assert np.allclose(vectors * eigenvalues @ vectors.T, scatter, atol=1e-12 * max(1, scatter.max()))
    assert np.allclose(eigenvalues, np.linalg.eigvalsh(scatter), atol=1e-12 * max(1, scatter.max()))


def test_equals_numpy(spark):
    """Made-up vectors: correlated ones, copies, and unusable ones."""
    rng = np.random.default_rng(4)
    vectors = list((rng.normal(size=(700, 20)) @ rng.normal(size=(20, 20)) / 5).astype(np.float32))
    vectors += [vectors[0]] * 300
    odd = [None, [], [math.nan] * 20, [math.inf] + [0] * 19, [None] + [0] * 19, [1.0, 2.0], [1e30] * 20]
    frame = spark.createDataFrame(rows_of(vectors + odd), SCHEMA).repartition(40)
    whitened, model = whiten_embeddings(frame)
    got = {r["vec_id"]: r for r in whitened.collect()}
    assert sorted(got) == list(range(len(vectors)))

    x = np.floor(64 * np.array(vectors, float)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    assert model.n == len(fit) and (model.sums == fit.sum(0)).all() and model.identity_error < 1e-9
    eigenvalues, components = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (x - fit.mean(0)) @ components[:, :3:-1] / np.sqrt(eigenvalues[:3:-1])
    have = np.array([got[i]["whitened"] for i in range(len(vectors))])
    assert have.shape == (len(vectors), 16)
    assert np.allclose(have * np.sign((have * want).sum(0)), want, atol=1e-7)
    assert np.allclose(model.eigenvalues / model.variance, eigenvalues[:3:-1] / eigenvalues.sum(), rtol=1e-10)
    deviation = [sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(row, fit.sum(0))) for row in x[:50]]
    assert [int(got[i]["deviation"]) for i in range(50)] == deviation


def test_tables_without_variance(spark):
    for vectors in [[], [None, []], [[1.0, 2.0]] * 3]:
        rows, model = whiten_embeddings(spark.createDataFrame(rows_of(vectors), SCHEMA))
        assert rows.count() == 0 and model is None
    rows, model = whiten_embeddings(spark.createDataFrame(rows_of([[0, 0, 1], [1, 0, 1], [1, 0, 1]]), SCHEMA))
    assert [abs(r["whitened"][0]) for r in rows.collect()] == pytest.approx([1, 1, 1]) and len(model.eigenvalues) == 1
