"""Training rows kept as record batches give the same sums as plain rows."""

import numpy as np
import pytest

from quadmargin.batches import PACKED
from quadmargin.operators import hinge, sparse
from quadmargin.session import materialize


def test_packed_rows_give_the_same_sums(spark):
    rng = np.random.default_rng(5)
    rows = spark.createDataFrame([(float(rng.choice([-1, 1])), rng.normal(size=3).tolist()) for _ in range(50)], "y double, x1 array<double>")
    packed, a = materialize(rows, packed=True), rng.normal(size=(3, 3))
    assert packed.columns == [PACKED] and packed.count() < 50
    plain, found = hinge.pass_sums(rows, a, 0.2, 3), hinge.pass_sums(packed, a, 0.2, 3)
    assert (found.n, found.n_active) == (plain.n, plain.n_active) == (50, plain.n_active)
    assert np.allclose(found.g_sum, plain.g_sum) and found.loss_sum == pytest.approx(plain.loss_sum)


@pytest.mark.parametrize("values", [2, 6])  # of 12: sums of single products, and of whole matrices
def test_sparse_rows_give_the_sums_of_dense_ones(spark, values):
    rng = np.random.default_rng(6)
    x, y, a = np.zeros((30, 12)), rng.choice([-1.0, 1.0], 30), rng.normal(size=(12, 12))
    places = [np.sort(rng.choice(12, values, replace=False)) for _ in x]
    for row, at in zip(x, places, strict=True):
        row[at] = rng.normal(size=values)
    rows = spark.createDataFrame([(float(t), at.tolist(), r[at].tolist()) for t, at, r in zip(y, places, x, strict=True)], "y double, i1 array<int>, v1 array<double>")
    found = sparse.pass_sums(materialize(rows, packed=True), a, 0.1, 12)
    margin = y * (((x @ a) * x).sum(axis=1) + 0.1)
    assert found.n_active == (margin < 1).sum() and found.loss_sum == pytest.approx(np.maximum(1 - margin, 0).sum())
    assert np.allclose(found.g_sum, (x * np.where(margin < 1, -y, 0)[:, None]).T @ x)


def test_models_that_see_the_rows_alike_share_one_view(spark):
    rows = spark.createDataFrame([(k % 2, 1.0 - 2 * (k % 3 == 0), [float(k), 1.0]) for k in range(12)], "fold int, y double, x array<double>")
    weights = {(lam, fold): (np.full((2, 2), lam), 0.0) for lam in (0.01, 0.1) for fold in (0, 1)}

    def other_folds(columns, fold):
        used = columns["fold"] != fold  # a model's whole name would match no fold
        return columns["y"][used], columns["x"][used]

    found = hinge.shared_pass_sums(materialize(rows, packed=True), weights, 2, other_folds, lambda name: name[1])
    for (lam, fold), (a, b) in weights.items():
        own = hinge.pass_sums(rows.where(f"fold != {fold}").withColumnRenamed("x", "x1"), a, b, 2)
        assert found[lam, fold].n == own.n == 6
        assert np.allclose(found[lam, fold].g_sum, own.g_sum)
