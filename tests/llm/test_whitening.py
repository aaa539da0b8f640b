"""Whitening against numpy on whole numbers, and on odd vectors."""

from __future__ import annotations

import math

import numpy as np

from tidemark.llm import whitening


def test_components_equal_those_of_numpy(spark):
    random = np.random.default_rng(5)
    vectors = (random.normal(size=(400, 5)) @ random.normal(size=(5, 5)) + [0, 3, -2, 0.5, 9]).astype(np.float32)
    vectors[100:250] = vectors[0]
    rows = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, id string")
    got = whitening.whitened_components(rows.repartition(7), components=4).collect()
    steps = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    n, centred = len(steps), steps - steps.mean(0)
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    variances, axes = variances[::-1], axes[:, ::-1]
    white = centred @ axes / np.sqrt(variances)
    table = np.zeros((n, 4))
    for row in got:
        table[row["vec_id"], row["component"] - 1] = row["whitened"]
        assert row["n"] == n and row["identity_error"] < 1e-9
        assert math.isclose(row["explained"], variances[row["component"] - 1] / variances.sum(), rel_tol=1e-9)
        assert row["deviation"] == sum(int(d) ** 2 for d in n * steps[row["vec_id"]] - steps.sum(0))
    assert len(got) == 4 * n
    signs = np.sign((table * white[:, :4]).sum(0))
    assert np.allclose(table * signs, white[:, :4], atol=1e-9)


def test_odd_vectors(spark):
    odd = [(1, [1.0, 2.0]), (2, None), (3, []), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (7, [5.0]),
           (8, [3.0, 2.0]), (8, [3.0, 2.0]), (None, [-4.0, 2.0])]
    rows = spark.createDataFrame(odd, "vec_id long, embedding array<double>")
    got = whitening.whitened_components(rows).collect()
    assert sorted((r["vec_id"] or 0, r["component"]) for r in got) == [(0, 1), (0, 2), (1, 1), (1, 2), (8, 1), (8, 1), (8, 2), (8, 2)]
    assert all(r["whitened"] == 0 and r["explained"] == 0 for r in got if r["component"] == 2)  # a dimension that never varies
    assert {r["n"] for r in got} == {4}
    assert whitening.whitened_components(rows.filter("vec_id between 2 and 6")).count() == 0
    assert whitening.whitened_components(rows.filter("vec_id = 1")).collect()[0]["whitened"] == 0
    huge = spark.createDataFrame([(1, [1e300, 0.0]), (2, [-1e300, 1.0])], rows.schema)
    assert [abs(r["whitened"]) for r in whitening.whitened_components(huge, components=1).collect()] == [1, 1]
