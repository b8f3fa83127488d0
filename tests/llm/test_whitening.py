import math

import numpy as np
import pytest

from menagerie.llm.spectral import eigenvectors, polar_factor
from menagerie.llm.whitening import whitened

EMBEDDINGS = "vec_id bigint, embedding array<float>, n string"


@pytest.mark.parametrize("values", [[3.0], [2.0, 1.0], [5.0, 5.0, 1.0, 0.0, 0.0], [1.0, 0.0, -1.0], [0.0] * 4, [9.0, 4 + 1e-9, 4.0, 1e-7] * 8])
def test_eigenvectors_of_any_spectrum(values):
    turn, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values), len(values))))
    matrix = (turn * values) @ turn.T
    found, vectors = eigenvectors(matrix)
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.allclose(eigenvectors(matrix, 2)[0], found[:2], atol=1e-12)


def test_polar_factor_of_a_nearly_singular_matrix():
    factor = polar_factor(np.diag([1.0, 1e-12, -1e-3]))
    assert np.allclose(factor, np.diag([1.0, 1.0, -1.0]), atol=1e-9)


def test_whitened_vectors_match_numpy(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12))).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(0, vectors[0].tolist(), None)]
    odd = [(900, None, None), (901, [], None), (902, [1.0] * 11 + [None], None), (903, [math.nan] + [1.0] * 11, None), (904, [math.inf] * 12, None), (905, [1.0, 2.0], None), (906, [1e30] * 12, None)]
    found = whitened(spark.createDataFrame(rows + odd, EMBEDDINGS).repartition(3)).toPandas()
    x = np.array([[math.floor(1024 * float(c)) + 100_000 for c in v] for _, v, _ in rows])
    n, total = len(x), x.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    values, directions = values[::-1][:8], directions[:, ::-1][:, :8]
    expected = np.abs((x - total / n) @ directions / np.sqrt(values))
    assert len(found) == 8 * n and set(found.n) == {n} and found.identity_error.max() < 1e-9
    for i in (0, 7, 299):
        mine = found[found.vec_id == i].sort_values("component").drop_duplicates("component")
        assert np.allclose(np.abs(mine.whitened), expected[i])
        assert set(mine.deviation) == {int(((n * x[i] - total) ** 2).sum())}


def test_vectors_without_variance_or_none_at_all(spark):
    same = whitened(spark.createDataFrame([(i, [1.0, 2.0, 3.0], None) for i in range(5)], EMBEDDINGS)).collect()
    assert len(same) == 15 and {(r.deviation, r.whitened, r.explained, r.identity_error) for r in same} == {(0, 0.0, 0.0, 0.0)}
    assert whitened(spark.createDataFrame([(1, None, None)], EMBEDDINGS)).count() == 0
    assert whitened(spark.createDataFrame([], EMBEDDINGS)).count() == 0
