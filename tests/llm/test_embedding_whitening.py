"""Whitening against a plain decomposition in numpy. All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm.embedding_whitening import fit_whitening, identity_error, usable_vectors, whiten


def _vectors(spark, rows, kind="array<double>"):
    table = [(i, None if r is None else [None if c is None else c for c in r]) for i, r in enumerate(rows)]
    return spark.createDataFrame(table, f"vec_id long, embedding {kind}").repartition(4)


def _plain(rows, k):
    centred = rows - rows.mean(axis=0)
    _, singular, right = np.linalg.svd(centred, full_matrices=False)
    return singular[:k] ** 2 / len(rows), right[:k], centred @ right[:k].T / (singular[:k] / np.sqrt(len(rows)))


def _check(spark, rows, k, tolerance):
    vectors = _vectors(spark, rows.tolist())
    fitted = fit_whitening(vectors, components=k)
    variances, axes, expected = _plain(rows, k)
    np.testing.assert_allclose(fitted.variances, variances, rtol=1e-9)
    assert fitted.total_variance == pytest.approx(rows.var(axis=0).sum())
    whitened = whiten(vectors, fitted)
    found = np.array([r.whitened for r in whitened.orderBy("vec_id").collect()])
    signs = np.sign((fitted.components * axes).sum(axis=1))
    np.testing.assert_allclose(found * signs, expected, atol=tolerance)
    assert identity_error(whitened) < 1e-9


def test_equals_plain_decomposition(spark):
    rng = np.random.default_rng(3)
    _check(spark, rng.normal(size=(700, 12)) @ rng.normal(size=(12, 12)) + 5, 8, 1e-9)


def test_small_components_far_from_the_origin_keep_their_digits(spark):
    rng = np.random.default_rng(4)
    # Variances from 1 down to 1e-14: their squares would not fit a double beside each other.
    mixed = rng.normal(size=(500, 6)) * 10.0 ** -np.arange(0, 12, 2)[None, :6] ** 0.8
    turned, _ = np.linalg.qr(rng.normal(size=(6, 6)))
    _check(spark, mixed @ turned, 6, 1e-5)


def test_dependent_and_constant_dimensions_give_no_component(spark):
    rng = np.random.default_rng(5)
    free = rng.normal(size=(300, 3))
    rows = np.column_stack([free, free[:, 0] + free[:, 1], np.full(300, 7.0)])
    fitted = fit_whitening(_vectors(spark, rows.tolist()))
    assert len(fitted.components) == 3
    np.testing.assert_allclose(fitted.variances, _plain(rows, 3)[0], rtol=1e-9)


def test_incomplete_vectors_are_left_out(spark):
    rows = [[1.0, 2.0], None, [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [3.0, 1.0], [3.0], [], [2.0, 5.0], [2.0, 5.0]]
    vectors = _vectors(spark, rows).withColumn("whitened", F.lit("replaced"))
    assert usable_vectors(vectors).count() == 4
    fitted = fit_whitening(vectors)
    assert (fitted.n, fitted.sums) == (4, [8.0, 13.0])
    found = {r.vec_id: r.whitened for r in whiten(vectors, fitted).collect()}
    assert {i for i, w in found.items() if w} == {0, 5, 8, 9} and found[8] == found[9] and found[1] is None


@pytest.mark.parametrize("rows", [[], [None], [[]], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_no_variance_gives_no_component(spark, rows):
    vectors = _vectors(spark, rows)
    fitted = fit_whitening(vectors)
    assert len(fitted.components) == 0
    whitened = whiten(vectors, fitted)
    assert all(r.whitened is None for r in whitened.collect())
    assert identity_error(whitened) == 0.0
