"""Whitening against the plain formula, with incomplete, repeated and degenerate vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.llm import jobs, whitening


def write_embeddings(spark, folder, vectors):
    rows = [(i, v, 1) for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{folder}/embeddings.parquet")


def test_components_of_embeddings(spark, scratch):
    random = np.random.default_rng(3)
    good = (random.normal(size=(2500, 5)) @ random.normal(size=(5, 5)) * 3).astype("float32").tolist()
    odd = [None, [None] * 5, [1.0, math.nan, 1.0, 1.0, 1.0], [math.inf] * 5, [1.0], []]
    write_embeddings(spark, scratch, good + odd + good[:1])
    rows = jobs.whitened_embeddings(spark, scratch).collect()
    x = np.floor(np.array(good + good[:1], "float32").astype(float) * 64).astype(int) + 1_000_000
    n, centred = len(x), x - x.mean(0)
    variances = np.linalg.eigvalsh(centred.T @ centred / n)[::-1]
    ids = [*range(2500), 2506]
    assert sorted((r.vec_id, r.component) for r in rows) == [(i, c) for i in ids for c in range(1, 6)]
    result = np.zeros((n, 5))
    for r in rows:
        result[ids.index(r.vec_id), r.component - 1] = r.whitened
        assert r.n == n and math.isclose(r.explained, variances[r.component - 1] / variances.sum(), rel_tol=1e-9) and r.identity_error < 1e-9
    assert {r.vec_id: r.deviation for r in rows} == {i: int(sum((n * v - x.sum(0)) ** 2)) for i, v in zip(ids, x)}
    assert np.allclose(result.T @ result / n, np.eye(5), atol=1e-9)
    assert np.allclose((result * np.sqrt(variances)) @ (result * np.sqrt(variances)).T, centred @ centred.T, atol=1e-5)


@pytest.mark.parametrize("vectors", [[], [None], [[1, 2, 3]], [[1, 2, 3]] * 4])
def test_without_variance_there_are_no_components(spark, vectors):
    frame = spark.createDataFrame([(v,) for v in vectors], "v array<long>").withColumns({"n": F.lit("own"), "place": F.lit("own")})
    rows = whitening.whiten(frame, "v", 2).collect()
    assert len(rows) == len([v for v in vectors if v]) and all(r.whitened == [] and r.place == "own" and r.n == len(rows) for r in rows)


def test_fewer_components_than_dimensions(spark):
    frame = spark.createDataFrame([([i, 2 * i, 7],) for i in range(9)], "v array<long>")
    rows = whitening.whiten(frame, "v", 3).collect()
    assert all(len(r.whitened) == 1 and r.explained == pytest.approx([1.0]) for r in rows)
