"""Whitening against a dense eigendecomposition, on small tables built here."""

from __future__ import annotations

import math

import numpy as np
import pytest

from factorlake.llm import whitening

COLUMNS = "vec_id long, embedding array<float>, whitened string, n string"


@pytest.mark.parametrize("copies", [1, 3])
def test_spectrum_of_updates_and_joins(copies):
    rng = np.random.default_rng(copies)
    points = np.rint(rng.normal(size=(500, 12)) * [900, 900, 40, 30, 20, 9, 8, 7, 6, 5, 0, 3]).astype(np.int64) + 1_000_000
    points[:, 11] = points[:, 5]  # one direction without variance, one that repeats another
    parts = [whitening.Spectrum.empty(12) for _ in range(4)]
    for part, rows in zip(parts, np.split(np.repeat(points, copies, axis=0), [3 * copies, 4 * copies, 200 * copies]), strict=True):
        for block in np.array_split(rows, 3):
            if len(block):
                part.add(block)
    whole = parts[0]
    for other in parts[1:]:
        whole.join(other)
    scatter = np.cov(points.T, bias=True) * 500 * copies
    assert whole.n == 500 * copies and (whole.sums == points.sum(axis=0) * copies).all()
    assert np.allclose(whole.vectors.T @ whole.vectors, np.eye(12), atol=1e-10)
    assert np.allclose(whole.vectors * whole.values @ whole.vectors.T, scatter, atol=1e-9 * scatter.max())


def test_rows_equal_dense_decomposition(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 20)) @ rng.normal(size=(20, 20))).astype(np.float32)
    rows = [(i, v.tolist(), "x", "y") for i, v in enumerate(vectors)]
    rows += [(5, vectors[5].tolist(), "x", "y"), (400, vectors[7].tolist(), "x", "y"), (None, vectors[8].tolist(), "x", "y")]
    rows += [(501, None, "x", "y"), (502, [None, *[1.0] * 19], "x", "y"), (503, [math.nan] * 20, "x", "y"), (504, [math.inf] * 20, "x", "y"), (505, [1.0], "x", "y")]
    got = whitening.whiten(spark.createDataFrame(rows, COLUMNS).repartition(5)).collect()
    assert sorted(r["vec_id"] if r["vec_id"] is not None else -1 for r in got) == [-1, *range(6), 5, *range(6, 300), 400]
    points = np.floor(vectors.astype(float) * 64).astype(int)
    values, basis = np.linalg.eigh(np.cov(points.T, bias=True))
    values, basis = values[::-1][:16], basis[:, ::-1][:, :16]
    expected = (points - points.mean(axis=0)) @ basis / np.sqrt(values)
    own = {r["vec_id"]: r for r in got}
    white = np.array([own[i]["whitened"] for i in range(300)])
    assert np.allclose(np.abs(white), np.abs(expected), atol=1e-8)
    assert np.allclose(np.abs((white * expected).mean(axis=0)), 1)  # one sign for all rows
    assert np.allclose(got[0]["explained"], values / np.trace(np.cov(points.T, bias=True)))
    assert got[0]["n"] == 300 and got[0]["identity_error"] < 1e-9
    assert own[9]["deviation"] == sum((300 * int(x) - int(s)) ** 2 for x, s in zip(points[9], points.sum(axis=0), strict=True))
    assert own[400]["whitened"] == own[7]["whitened"]


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1.0, 2.0]], [[1.0, 2.0]] * 3, [[0.0, 0.0], [3e38, -3e38], [1.0, 1.0]]])
def test_few_or_odd_vectors(spark, vectors):
    rows = [(i, v, "x", "y") for i, v in enumerate(vectors)]
    got = whitening.whiten(spark.createDataFrame(rows, COLUMNS)).collect()
    assert len(got) == sum(v is not None for v in vectors)
    directions = 2 if len(vectors) == 3 and vectors[0] != vectors[1] else 0
    assert all(len(r["whitened"]) == directions and np.isfinite(r["whitened"]).all() for r in got)
