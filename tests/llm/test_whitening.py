from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermill.llm.whitening import eigenvalues_above, fit_whitening, leading_eigenpairs, whitened, whole_vectors


def symmetric(values, seed=0):
    q, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return (q * values) @ q.T


def test_pivot_signs_count_eigenvalues():
    rng = np.random.default_rng(1)
    for size in (1, 2, 5, 30):
        values = rng.standard_normal(size) * 10
        for shift in (-50.0, 0.0, *(values + 1e-6), *(values - 1e-6)):
            assert eigenvalues_above(symmetric(values, size), shift) == (values > shift).sum()
    assert eigenvalues_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1


@pytest.mark.parametrize(
    "values",
    [np.arange(40.0), [5.0, 5.0, 5.0, 2.0, 2.0, 1.0], [1.0, 1 + 1e-9, 1 + 2e-9, 0.5], [1e9, 1.0, 1e-3], [3.0, 0.0, 0.0], [0.0, 0.0], [7.0]],
)
def test_leading_eigenpairs(values):
    matrix = symmetric(np.array(values))
    want = np.array(sorted((v for v in values if v > 0), reverse=True))[:16]
    found, vectors = leading_eigenpairs(matrix, 16)
    assert found == pytest.approx(want, rel=1e-6, abs=1e-5 * max([1.0, *values]) * 1e-6)
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max(initial=0) < 1e-12
    assert np.abs(matrix @ vectors - vectors * found).max(initial=0) <= 1e-11 * max(1.0, *values)


def test_whitened_vectors_equal_a_full_decomposition(spark):
    rng = np.random.default_rng(2)
    x = np.floor(rng.standard_normal((300, 20)) @ rng.standard_normal((20, 20)) * 30).astype(int) + 1_000_000
    rows = [r.tolist() for r in x] + [x[0].tolist()] * 500  # copies count once
    df = spark.createDataFrame([(k, r) for k, r in enumerate(rows)], "id bigint, x array<bigint>").repartition(5)
    fitted = fit_whitening(df.select("x"), 6)
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    assert fitted.n == 300 and fitted.identity_error < 1e-9
    assert fitted.explained == pytest.approx(values[::-1][:6] / values.sum())
    found = {r.id: r.w for r in df.select("id", whitened(spark, F.col("x"), fitted).alias("w")).collect()}
    entries = np.array([found[k].entries for k in range(300)])
    want = centred @ (vectors[:, ::-1][:, :6] / np.sqrt(values[::-1][:6]))
    assert np.abs(np.abs(entries) - np.abs(want)).max() < 1e-8
    assert all(found[k].deviation == sum((300 * int(a) - int(s)) ** 2 for a, s in zip(x[k], x.sum(axis=0))) for k in range(300))


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [([0.5, -0.01],), (None,), ([],), ([1.0, None],), ([nan, 1.0],), ([1.0, -inf],), ([1e30, 0.0],)]
    df = spark.createDataFrame(rows, "e array<float>").select(whole_vectors(F.col("e"), 64.0, 1000).alias("x"))
    assert [r.x for r in df.collect()] == [[1032, 999], *[None] * 6]
    assert fit_whitening(df.where("x is null")) is None
    fitted = fit_whitening(df)  # a single vector varies in no direction
    assert df.where("x is not null").select(whitened(spark, F.col("x"), fitted).alias("w")).first().w == (0, [])


def test_deviation_beyond_64_bits_is_null(spark):
    df = spark.createDataFrame([([0, 5],), ([2**40, 5],), ([3, 4],)], "x array<bigint>")
    fitted = fit_whitening(df)
    found = df.select("x", whitened(spark, F.col("x"), fitted).alias("w")).collect()
    assert {r.x[0]: r.w.deviation for r in found} == dict.fromkeys([0, 2**40, 3])
