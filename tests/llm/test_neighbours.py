"""Nearest neighbours against brute force, on vectors built here."""

from __future__ import annotations

import numpy as np
import pytest

from factorlake.llm.neighbours import nearest_neighbours


@pytest.mark.parametrize("tile_rows", [40, 10_000])
def test_neighbours_equal_brute_force(spark, tile_rows):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(200, 8)).astype(np.float32)
    vectors[50:90] = vectors[7]  # many equal vectors, so ties decide
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [1.0, 2.0]), (5, rows[5][1])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got: dict[int, list] = {}
    for r in nearest_neighbours(df, df.where("vec_id % 10 = 0 OR vec_id > 900"), k=6, tile_rows=tile_rows).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert set(got) == set(range(0, 200, 10))
    exact = vectors.astype(float)
    for query, found in got.items():
        distance = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        want = [i for i in np.lexsort((np.arange(200), distance)) if i != query][:6]
        assert [i for _, i, _ in sorted(found)] == want
        assert [s for _, _, s in sorted(found)] == pytest.approx(distance[want].tolist())
