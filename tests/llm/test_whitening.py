"""Whitened vectors against numpy's eigenvectors."""

from __future__ import annotations

import numpy as np
import pytest

from shroud.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, n int, component string"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, 7, "x") for i, v in enumerate(vectors)], SCHEMA)


def expected(vectors: list[list[float]]):
    x = np.floor(np.array(vectors) * 256)
    distinct = np.unique(x, axis=0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    return distinct, x, values[::-1], directions[:, ::-1]


def test_equals_eigenvectors_of_the_distinct_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((300, 9)) * np.linspace(0.2, 2, 9)).tolist()
    vectors += vectors[:40]
    odd = [None, [None] * 9, [float("nan")] * 9, [float("inf")] + [0.0] * 8, []]
    found = whitening.whiten(frame(spark, vectors + odd)).toPandas()
    distinct, x, values, directions = expected(vectors)
    assert len(found) == 4 * len(vectors)
    assert set(found["n"]) == {len(distinct)}
    own = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    for i in range(4):
        other = (x - distinct.mean(0)) @ directions[:, i] / values[i] ** 0.5
        assert min(abs(own[:, i] - other).max(), abs(own[:, i] + other).max()) < 1e-9
        assert found["explained"][found["component"] == i + 1].iloc[0] == pytest.approx(values[i] / values.sum(), rel=1e-9)
    exact = ((x.astype(int) * len(distinct) - distinct.sum(0).astype(int)) ** 2).sum(1)
    assert found[found["component"] == 1].sort_values("vec_id")["deviation"].tolist() == exact.tolist()
    assert found["identity_error"].max() < 1e-12


def test_equal_roots_and_directions_without_variance(spark):
    corners = [[float(a), float(b), 1.0] for a in (-1, 1) for b in (-1, 1)]
    found = whitening.whiten(frame(spark, corners)).toPandas().pivot(index="vec_id", columns="component", values="whitened")
    assert found[3].isna().all()
    spread = found[[1, 2]].to_numpy()
    assert np.allclose(spread.T @ spread / 4, np.eye(2))
    single = whitening.whiten(frame(spark, [[1.0, 2.0]])).toPandas()
    assert len(single) == 2 and single["whitened"].isna().all() and set(single["deviation"]) == {0}


def test_large_entries_stay_exact_and_sizes_apart(spark):
    large = [[2.0**40 + 1, 0.0], [-(2.0**40), 3.0], [0.0, 2.0**41]]
    found = whitening.whiten(frame(spark, large + [[1.0], [2.0], [4.0]])).toPandas()
    assert len(found) == 3 * 2 + 3
    assert found[found["vec_id"] < 3]["deviation"].isna().all()
    spread = found[(found["vec_id"] < 3)].pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(spread.T @ spread / 3, np.eye(2))


def test_no_vectors_give_no_rows(spark):
    assert whitening.whiten(frame(spark, [[1.0]]).limit(0)).collect() == []


def test_characteristic_polynomial_of_a_known_matrix(spark):
    matrix = np.array([[2, 1, 0], [1, 2, 0], [0, 0, 10**30]], object)
    poly = whitening.characteristic_polynomial(spark, matrix)
    assert poly == [-3 * 10**30, 3 + 4 * 10**30, -4 - 10**30, 1]
    assert [r >> whitening.ROOT_BITS for r in whitening.largest_roots(poly, 3, 10**30 + 4)] == [10**30, 3, 1]
