"""Whitening against numpy's eigenvectors, on made-up vectors with dependent dimensions and unusable rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import whitening


def _table(spark, vectors):
    return spark.createDataFrame([(k, v) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>").repartition(3)


@pytest.mark.parametrize("case", ["full", "dependent", "nearly dependent", "few rows"])
def test_components_match_eigenvectors(spark, case):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(400, 8)) @ rng.normal(size=(8, 8)) + 1000
    if case == "dependent":
        x[:, 3], x[:, 5] = x[:, 1] + x[:, 2], 7.0
    if case == "nearly dependent":
        x[:, 3] = x[:, 1] + 1e-7 * x[:, 3]
    if case == "few rows":
        x = x[:4]
    rows = _table(spark, x.tolist())
    model = whitening.fit_whitening(rows, components=None if case == "full" else 3)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    k = len(model.variances)
    assert k == (8 if case == "full" else 3)
    assert np.allclose(model.variances, values[::-1][:k], rtol=1e-9)
    assert np.allclose(np.abs((model.directions * vectors[:, ::-1][:, :k]).sum(axis=0)), 1, atol=1e-9)
    assert np.allclose(model.explained, values[::-1][:k] / values.sum())
    assert whitening.identity_error(rows, model) < 1e-8
    got = np.array([r.w for r in rows.orderBy("vec_id").select(whitening.whitened(F.col("embedding"), model).alias("w")).collect()])
    assert np.allclose(got, model.project(x))


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = _table(spark, [[1.0, 2.0], None, [], [1.0, None], [nan, 1.0], [inf, 1.0], [1.0, 2.0, 3.0], [3.0, 2.0]])
    assert {r.vec_id for r in whitening.whole_vectors(rows, "embedding").collect()} == {0, 7}
    for vectors in ([], [[1.0, 2.0]], [[1.0, 2.0]] * 5):
        model = whitening.fit_whitening(_table(spark, vectors))
        assert model.n == len(vectors) and not len(model.variances)


def test_deviation_is_exact_or_null(spark):
    rows = spark.createDataFrame([([3, -5],), ([4_000_000_000, 0],)], "x array<long>").coalesce(1)
    got = [r[0] for r in rows.select(whitening.scaled_deviation(F.col("x"), 7, [2, 3])).collect()]
    assert got == [(21 - 2) ** 2 + (-35 - 3) ** 2, None]


def test_embeddings_job(spark, tmp_path):
    rng = np.random.default_rng(3)
    c = rng.normal(size=(60, 6)) / 10
    c = np.concatenate([c, c[:20], c[:20]])
    _table(spark, c.tolist()).write.parquet(str(tmp_path / "embeddings.parquet"))
    rows = whitening.whitened_embeddings(spark, str(tmp_path)).collect()
    x = np.floor(256 * c)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh((fit - total / n).T @ (fit - total / n) / n)
    assert len(rows) == 400
    for r in rows:
        want = (x[r.vec_id] - total / n) @ vectors[:, -r.component] / np.sqrt(values[-r.component])
        assert abs(abs(r.whitened) - abs(want)) < 1e-9 and r.n == n
        assert r.deviation == int(((n * x[r.vec_id] - total) ** 2).sum()) and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[-r.component] / values.sum())
