"""Training and evaluation jobs on the regular tables: fixed values and stated properties."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quadmargin.operators import descent, hinge
from quadmargin.plans import benchmarks, evaluation, training
from quadmargin.session import materialize
from quadmargin.sources.tables import read_table


def _matrix(df, d):
    A = np.zeros((d, d))
    b = None
    for r in df.collect():
        if r["term"] == "A":
            A[r["i"], r["j"]] = r["value"]
        else:
            b = r["value"]
    return A, b


def test_planted_lineitem_fit_values(spark, sf001):
    fits = benchmarks.planted_fits(spark, sf001)
    q = fits[("quadratic", "exact")]
    np.testing.assert_allclose(np.diag(q.A), [0.429837, 0.391009, 0.472433, 0.506383], atol=1e-6)
    assert q.b == pytest.approx(-1.288006, abs=1e-6)
    qd = fits[("quadratic", "damped")]
    np.testing.assert_allclose(np.diag(qd.A), [0.256214, 0.249015, 0.262610, 0.269676], atol=1e-6)
    p = fits[("paired", "exact")]
    np.testing.assert_allclose(p.A, [[-0.028226, 1.196927], [-1.149823, -0.008334]], atol=1e-6)
    assert p.b == pytest.approx(-0.402480, abs=1e-6)
    pd_ = fits[("paired", "damped")]
    np.testing.assert_allclose(pd_.A, [[-0.004115, 0.187629], [-0.179233, -0.001672]], atol=1e-6)


def test_planted_lineitem_evaluation(spark, sf001):
    got = {(r["layout"], r["mode"]): r for r in benchmarks.lineitem_planted_evaluate(spark, sf001).collect()}
    assert all(r["test_rows"] == 17896 for r in got.values())
    expected = {("quadratic", "exact"): (0.8909, 0.5891), ("quadratic", "damped"): (0.8951, 0.6205),
                ("paired", "exact"): (0.8971, 0.7247), ("paired", "damped"): (0.8971, 0.5368)}
    for k, (auc, acc) in expected.items():
        assert got[k]["area_under_roc"] == pytest.approx(auc, abs=5e-5)
        assert got[k]["accuracy"] == pytest.approx(acc, abs=5e-5)


def test_quadratic_descent_is_symmetric_and_summary_consistent(spark, sf0001):
    A, _ = _matrix(training.fit_gd_quadratic(spark, sf0001), 5)
    np.testing.assert_allclose(A, A.T, atol=1e-12)
    summary = training.training_summary(spark, sf0001).orderBy("iteration").collect()
    assert summary[0]["objective"] == 1.0
    assert len(summary) == 101 and {r["stop_reason"] for r in summary} == {"max_iter"}


def test_damped_first_step_equals_exact(spark, sf0001):
    rows = materialize(training.quadratic_training_rows(spark, sf0001).select("y", "x1", "x2"))
    a = descent.gradient_descent(rows, 5, max_iter=1, gradient="exact")
    b = descent.gradient_descent(rows, 5, max_iter=1, gradient="damped")
    np.testing.assert_allclose(a.A, b.A, atol=1e-15)


def test_swapping_pairs_transposes_the_fit(spark, sf0001):
    rows = training.paired_training_rows(spark, sf0001).select("y", "x1", "x2")
    swapped = rows.select("y", F.col("x2").alias("x1"), F.col("x1").alias("x2"))
    a = descent.gradient_descent(materialize(rows), 4, max_iter=10)
    b = descent.gradient_descent(materialize(swapped), 4, max_iter=10)
    np.testing.assert_allclose(a.A, b.A.T, atol=1e-12)


def test_engines_agree_for_large_d(spark):
    rng = np.random.default_rng(9)
    d = 12
    data = [(float(rng.choice([-1, 1])), [float(v) for v in rng.normal(size=d)], [float(v) for v in rng.normal(size=d)])
            for _ in range(300)]
    df = spark.createDataFrame(data, "y double, x1 array<double>, x2 array<double>").repartition(3)
    A = rng.normal(size=(d, d)) * 0.1
    a = hinge.pass_sums(df, A, 0.3, d, engine="arrow")
    e = hinge.pass_sums(df, A, 0.3, d, engine="expressions")
    assert a.n == e.n == 300 and a.n_active == e.n_active
    np.testing.assert_allclose(a.g_sum, e.g_sum, atol=1e-9)
    assert a.loss_sum == pytest.approx(e.loss_sum, abs=1e-9)


def test_lbfgs_reaches_the_minimum(spark, sf0001):
    rows = materialize(training.quadratic_training_rows(spark, sf0001).select("y", "x1", "x2"))
    lb = descent.lbfgs_fit(rows, 5, max_iter=400, reg_param=0.1, tol=1e-9, symmetric=True)
    gd = descent.gradient_descent(rows, 5)
    np.testing.assert_allclose(lb.A, lb.A.T, atol=1e-9)
    assert lb.final_objective() <= gd.final_objective()
    # an independent long subgradient run on the collected rows never does better by more than 0.5%
    pdf = rows.toPandas()
    y = pdf.y.values
    Z = np.stack([np.outer(a, a).ravel() for a in pdf.x1.values])
    w, b, best = np.zeros(25), 0.0, np.inf
    for t in range(1, 40001):
        m = y * (Z @ w + b)
        act = m < 1
        best = min(best, np.maximum(0, 1 - m).mean() + 0.05 * w @ w)
        eta = 1.0 / (0.1 * (t + 100))
        w = w - eta * (-(y[act, None] * Z[act]).sum(0) / len(y) + 0.1 * w)
        b = b - eta * 10 * (-(y[act]).sum() / len(y))
    assert lb.final_objective() <= best * 1.005


def test_approximate_area_is_within_one_percent(spark, sf001):
    exact = {r[0]: r[1] for r in evaluation.area_under_roc(spark, sf001).collect()}
    approx = {r[0]: r[1] for r in evaluation.approx_area_under_roc(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for k in exact:
        assert abs(approx[k] - exact[k]) <= 0.01 * exact[k]


def test_approximate_quantiles_have_small_rank_error(spark, sf001):
    q = evaluation.approx_score_quantiles(spark, sf001).collect()
    clean = evaluation.prediction_log_clean(spark, sf001).where(
        F.col("score").isNotNull() & ~F.isnan("score") & (F.abs("score") != float("inf")))
    scores = {}
    for r in clean.select("model_id", "score").collect():
        scores.setdefault(r[0], []).append(r[1])
    by_model = {}
    for r in q:
        by_model.setdefault(r["model_id"], []).append((r["q"], r["score"]))
    for m, pts in by_model.items():
        s = np.sort(scores[m])
        n = len(s)
        last = -np.inf
        for prob, v in sorted(pts):
            assert v >= last
            last = v
            lo = np.searchsorted(s, v, side="left") + 1
            hi = np.searchsorted(s, v, side="right")
            target_lo, target_hi = np.floor(prob * n - 0.001 * n), np.ceil(prob * n + 0.001 * n)
            assert hi >= target_lo and lo <= target_hi


def test_model_save_refuses_existing_folder(spark, sf0001, tmp_path):
    from quadmargin.plans import serving

    path = str(tmp_path / "models")
    first = serving.model_save_load(spark, sf0001, path=path)
    assert first.count() == serving.model_save_load(spark, sf0001, path=path, overwrite=True).count()
    with pytest.raises(FileExistsError):
        serving.model_save_load(spark, sf0001, path=path)


def test_embeddings_fit_uses_all_valid_rows(spark, sf0001):
    out = benchmarks.embeddings_fit_gd(spark, sf0001)
    assert out.count() == 64 * 64 + 1
    emb = read_table(spark, sf0001, "embeddings")
    assert emb.count() > 0


def test_sweep_entry_equals_the_single_training_job(spark, sf0001):
    sweep = {r["reg_param"]: r for r in training.reg_param_sweep(spark, sf0001).collect()}
    assert set(sweep) == set(training.SWEEP_REG_PARAMS)
    alone = training.train_evaluate(spark, sf0001, "exact", reg_param=training.REG_PARAM)
    r = sweep[training.REG_PARAM]
    assert r["iterations"] == alone["iterations"]
    assert r["final_objective"] == pytest.approx(alone["final_objective"], rel=1e-12)
    assert r["area_under_roc"] == pytest.approx(alone["area_under_roc"], abs=1e-12)
    assert r["best_threshold"] == pytest.approx(alone["best_threshold"], abs=1e-12)
