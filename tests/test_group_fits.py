"""Fits of many groups at once: every group must get what a fit on its rows alone would give."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quadmargin.operators import blocks
from quadmargin.plans import training


def objective(w, x, y, decay=0.1):
    a = w[:-1].reshape(x.shape[1], -1)
    return np.maximum(0, 1 - y * (((x @ a) * x).sum(axis=1) + w[-1])).mean() + decay / 2 * (a**2).sum()


def smallest_objective(x, y, decay=0.1, steps=3_000):
    """A bound from below within about 1e-3, by projected ascent on the dual problem."""
    z = np.einsum("ni,nj->nij", x, x).reshape(len(x), -1)
    u, k = np.zeros(len(y)), (z @ z.T) * np.outer(y, y) / decay
    rate, best = 1 / max(np.linalg.eigvalsh(k)[-1], 1e-9), 0.0
    for _ in range(steps):
        u = u + rate * (1 - k @ u)
        low, high = -10.0, 10.0  # shift along y until the weights of both labels balance
        for _ in range(40):
            middle = (low + high) / 2
            low, high = (middle, high) if y @ np.clip(u - middle * y, 0, 1 / len(y)) > 0 else (low, middle)
        new = np.clip(u - low * y, 0, 1 / len(y))
        gain, u = np.abs(new - u).max(), new
        best = max(best, u.sum() - u @ k @ u / 2)
        if gain < 1e-13:
            break
    return best


@pytest.mark.parametrize("rows_per_block", [4096, 16])
def test_quasi_newton_reaches_each_groups_smallest_objective(spark, rows_per_block):
    rng = np.random.default_rng(3)
    groups = {name: (rng.normal(size=(n, 2)), np.where(rng.random(n) < share, 1.0, -1.0))
              for name, n, share in [("big", 90, 0.6), ("few", 7, 0.5), ("one label", 30, 1.0), ("one row", 1, 0.0)]}
    rows = spark.createDataFrame([(g, float(v), r.tolist()) for g, (x, y) in groups.items() for r, v in zip(x, y)]
                                 + [(None, 1.0, [0.0, 0.0])], "g string, y double, x1 array<double>")
    found = {r.g: r for r in blocks.quasi_newton_by_group(rows, "g", 2, rows_per_block=rows_per_block).collect()}
    assert set(found) == set(groups)
    for g, (x, y) in groups.items():
        r, w = found[g], np.array(found[g].weights)
        least = 0.0 if len(set(y)) == 1 else smallest_objective(x, y)
        assert r.n == len(y) and r.stop_reason in ("converged", "no lower point", "max_iter")
        assert r.objective == pytest.approx(objective(w, x, y))
        assert r.objective <= least * 1.002 + 0.002
        assert np.allclose(w[1], w[2], atol=1e-9)


def test_descent_is_the_same_for_any_block_size(spark):
    rng = np.random.default_rng(4)
    rows = spark.createDataFrame([(int(g), float(rng.choice([-1, 1])), rng.normal(size=2).tolist()) for g in rng.integers(0, 3, 60)],
                                 "g int, y double, x1 array<double>")
    one, many = ({r.g: r for r in blocks.descent_by_group(rows, "g", 2, max_iter=5, step_size=0.5, rows_per_block=size).collect()}
                 for size in (100, 6))
    assert set(one) == set(many) == {0, 1, 2}
    for g in one:
        assert (one[g].steps, one[g].n) == (many[g].steps, many[g].n)
        assert np.allclose(one[g].weights, many[g].weights)
    assert blocks.descent_by_group(rows.where("g > 9"), "g", 2).isEmpty()
    assert blocks.quasi_newton_by_group(rows.where("g > 9"), "g", 2).isEmpty()


def test_fits_by_source_are_complete_and_symmetric(spark, sf0001):
    terms = training.fit_lbfgs_per_source(spark, sf0001).toPandas()
    sources = training.quadratic_training_rows(spark, sf0001).select("source_key").where(F.col("source_key").isNotNull()).distinct().count()
    assert len(terms) == sources * 26
    a = terms[terms.term == "A"]
    both = a.merge(a, left_on=["source_key", "i", "j"], right_on=["source_key", "j", "i"])
    assert len(both) == len(a) and np.abs(both.value_x - both.value_y).max() < 1e-9


def test_a_pass_over_large_groups_leaves_their_blocks_in_place(spark, capsys):
    packed = spark.createDataFrame([("a", [1.0, 1.0, 2.0]), ("a", [2.0, -1.0, 1.0])], "_group string, block array<double>")
    models = spark.createDataFrame([("a", [0.0, 0.0])], "_group string, weights array<double>")
    sums = blocks.block_sums(F.col("block"), F.col("weights"), 1, paired=False)
    found = blocks._sums_by_group(packed, models, sums).agg(F.sum(F.col("sums")[4]).alias("rows"))
    found.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and plan.count("Exchange hashpartitioning") == 1  # that of the sums
    assert found.first().rows == 3
