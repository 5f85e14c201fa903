"""Whitening against a direct eigendecomposition, with all rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from roadpulse.llm import eigenupdate, whitening


def _rows(count: int, dims: int) -> np.ndarray:
    return np.random.default_rng(3).normal(size=(count, dims)) * np.logspace(0, -2, dims) + 5


@pytest.mark.parametrize("rows", [
    _rows(300, 12), _rows(5, 12), np.ones((40, 4)), np.repeat(_rows(3, 6), 20, axis=0), np.eye(9), _rows(1, 3), _rows(90, 1),
], ids=["spread", "fewer rows than dimensions", "all equal", "repeats", "equal eigenvalues", "one row", "one dimension"])
def test_rank_one_updates_follow_the_scatter_matrix(rows):
    sets = 4
    spectra = eigenupdate.empty_spectra(sets, rows.shape[1])
    for i in range(0, len(rows), sets):
        now = np.zeros((sets, rows.shape[1]))
        now[: len(rows[i: i + sets])] = rows[i: i + sets]
        spectra = eigenupdate.add_vectors(spectra, now, np.arange(sets) < len(rows) - i)
    count, mean, values, vectors = (x[0] for x in eigenupdate.combine(spectra))
    scatter = (rows - rows.mean(axis=0)).T @ (rows - rows.mean(axis=0))
    assert count == len(rows)
    np.testing.assert_allclose(mean, rows.mean(axis=0), atol=1e-12)
    np.testing.assert_allclose(vectors @ np.diag(values) @ vectors.T, scatter, atol=1e-10)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_whitening_equals_a_direct_decomposition_and_skips_unusable_rows(spark):
    whole = np.floor(_rows(200, 6) * 1000).astype(int)
    whole[:, 4] = 7  # no variance, so one component less
    whole[1] = whole[0]
    unusable = [(900, None), (901, []), (902, [1.0, None, 2.0, 3.0, 4.0, 5.0]), (903, [float("nan")] * 6),
                (904, [float("inf")] * 6), (905, [1.0, 2.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(whole.astype(float))] + unusable
    given = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, vector array<double>, whitened string")
    table, found = whitening.whiten_vectors(given.repartition(5), 8)
    got = {r["vec_id"]: r["whitened"] for r in table.collect()}
    centred = whole - whole.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(whole))
    want = centred @ vectors[:, :0:-1] / np.sqrt(values[:0:-1])
    assert set(got) == set(range(len(whole))) and found.count == len(whole) and found.sums == whole.sum(axis=0).tolist()
    np.testing.assert_allclose(np.abs([got[i] for i in range(len(whole))]), np.abs(want), atol=1e-9)
    assert whitening.identity_error(table, "whitened", 5) < 1e-9


def test_whitening_without_vectors_or_variance(spark):
    schema = "vec_id long, vector array<double>"
    table, found = whitening.whiten_vectors(spark.createDataFrame([], schema), 8)
    assert table.collect() == [] and found.count == 0
    table, found = whitening.whiten_vectors(spark.createDataFrame([(1, [2.0, 3.0]), (1, [2.0, 3.0])], schema), 8)
    assert [r["whitened"] for r in table.collect()] == [[], []] and len(found.values) == 0
