"""Small exact cases with values worked out by hand from the model's equations."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quadmargin.estimator import SecondOrderSVC, SecondOrderSVCModel
from quadmargin.functions.linalg import bilinear_score, bilinear_score_from_columns
from quadmargin.session import checkpointed
from quadmargin.operators import blocks, classification, curves, descent, hinge, prepare
from quadmargin.operators.models import dense_models

# ------------------------------------------------------------------ scoring

A1 = np.array([[1.0, 2.0], [3.0, 4.0]])
B1 = -0.5
SCORING = [
    (1, [1.0, 2.0], 26.5), (2, [-1.0, -2.0], 26.5), (3, [0.0, 0.0], -0.5),
    (4, [1.0, 0.0, 0.0, 1.0], 1.5), (5, [0.0, 1.0, 1.0, 0.0], 2.5),
    (6, [1.0, 2.0, 3.0, 5.0], 70.5), (7, [1.0, 2.0, 1.0, 2.0], 26.5),
]


def test_scores_both_layouts(spark):
    df = spark.createDataFrame([(i, x) for i, x, _ in SCORING], "id long, features array<double>")
    model = SecondOrderSVCModel.from_weights(A1, B1)
    got = {r["id"]: r["score"] for r in model.transform(df).collect()}
    assert got == {i: s for i, _, s in SCORING}


def test_literal_and_column_scores_agree(spark):
    rng = np.random.default_rng(3)
    A = rng.normal(size=(4, 4))
    rows = [(k, [float(v) for v in rng.normal(size=4)], [float(v) for v in rng.normal(size=4)]) for k in range(30)]
    df = spark.createDataFrame(rows, "k long, x1 array<double>, x2 array<double>")
    flat = F.array(*[F.lit(float(v)) for v in A.ravel()])
    out = df.select(
        "k", "x1", "x2",
        bilinear_score(F.col("x1"), F.col("x2"), A, 0.25).alias("a"),
        bilinear_score_from_columns(F.col("x1"), F.col("x2"), flat, F.lit(0.25), F.lit(4)).alias("b"),
    ).collect()
    for r in out:
        want = float(np.array(r["x1"]) @ A @ np.array(r["x2"])) + 0.25
        assert r["a"] == pytest.approx(want, abs=1e-12)
        assert r["b"] == pytest.approx(want, abs=1e-12)


def test_swapping_the_pair_transposes_the_matrix(spark):
    df = spark.createDataFrame([([1.0, 2.0], [3.0, 5.0])], "x1 array<double>, x2 array<double>")
    s = df.select(bilinear_score(F.col("x2"), F.col("x1"), A1, B1).alias("s")).first()["s"]
    t = df.select(bilinear_score(F.col("x1"), F.col("x2"), A1.T, B1).alias("s")).first()["s"]
    assert s == t


def test_scoring_from_sparse_terms(spark):
    models = spark.createDataFrame(
        [(1, "m", "quadratic", 2, None, None, None, None, None)],
        "model_id long, name string, layout string, num_features int, threshold double, "
        "created_at timestamp, retired_at timestamp, settings string, note string",
    )
    # A = [[1, 2], [3, 4]] stored sparsely: the (0, 0) entry is a repeated copy
    terms = spark.createDataFrame(
        [(1, "A", 0, 0, 1.0), (1, "A", 0, 0, 1.0), (1, "A", 0, 1, 2.0), (1, "A", 1, 0, 3.0), (1, "A", 1, 1, 4.0),
         (1, "b", None, None, -0.5)],
        "model_id long, term string, i int, j int, value double",
    )
    dm = dense_models(models, terms).first()
    assert dm["a_flat"] == [1.0, 2.0, 3.0, 4.0] and dm["b"] == -0.5 and dm["stored_entries"] == 4


# ------------------------------------------------------------ loss, gradient

F2_ROWS = [
    (1, 1.0, [1.0, 0.0], [0.0, 1.0]),
    (2, 1.0, [1.0, 2.0], [1.0, 1.0]),
    (3, -1.0, [0.0, 1.0], [1.0, 0.0]),
    (4, -1.0, [2.0, 1.0], [1.0, 0.0]),
    (5, 1.0, [1.0, 1.0], [0.0, 2.0]),
]
A2 = np.array([[0.25, 1.0], [-0.5, 0.0]])


@pytest.fixture(scope="module")
def f2(spark):
    return spark.createDataFrame(F2_ROWS, "id long, y double, x1 array<double>, x2 array<double>")


@pytest.mark.parametrize("engine", ["arrow", "expressions"])
def test_pass_sums(f2, engine):
    s = hinge.pass_sums(f2, A2, 0.0, 2, engine=engine)
    assert s.n == 5 and s.n_active == 3
    assert s.loss_sum / s.n == pytest.approx(0.45)
    assert s.objective(A2, 0.1) == pytest.approx(0.515625)
    G, gb = s.direction(A2, damped=False)
    np.testing.assert_allclose(G + 0.1 * A2, [[0.225, -0.1], [-0.05, -0.4]], atol=1e-12)
    assert gb == pytest.approx(0.2)
    Gd, _ = s.direction(A2, damped=True)
    np.testing.assert_allclose(Gd + 0.1 * A2, [[0.375, 0.5], [-0.35, -0.4]], atol=1e-12)


def test_hinge_is_strict_at_margin_one(spark, f2):
    s = f2.select("id", *[c.alias(k) for k, c in hinge.hinge_columns(
        bilinear_score(F.col("x1"), F.col("x2"), A2, 0.0), F.col("y")).items()])
    r = {x["id"]: x for x in s.collect()}
    assert r[1]["margin"] == 1.0 and not r[1]["active"] and r[1]["loss"] == 0.0
    assert r[2]["active"] and r[2]["loss"] == pytest.approx(0.75)


def test_exact_gradient_matches_finite_differences(f2):
    A = A2.copy()
    A[0, 1] = 1.25  # moves row 1 off the hinge, where J is differentiable
    s = hinge.pass_sums(f2, A, 0.0, 2)
    G, _ = s.direction(A, damped=False)
    np.testing.assert_allclose(G + 0.1 * A, [[0.225, -0.075], [-0.05, -0.4]], atol=1e-12)
    eps = 1e-6
    for i in range(2):
        for j in range(2):
            up, dn = A.copy(), A.copy()
            up[i, j] += eps
            dn[i, j] -= eps
            fd = (hinge.pass_sums(f2, up, 0.0, 2).objective(up, 0.1) - hinge.pass_sums(f2, dn, 0.0, 2).objective(dn, 0.1)) / (2 * eps)
            assert fd == pytest.approx((G + 0.1 * A)[i, j], abs=1e-6)


# ------------------------------------------------------------- descent steps

F3 = {
    ("exact", 1): ([-0.095, 0.38, 0.0, 0.38], 0.1, 0.52089125),
    ("exact", 2): ([-0.2280625990, 0.4347756493, -0.1364213562, 0.3665649712], 0.0292893219, 0.4535523860),
    ("exact", 3): ([-0.2775473591, 0.5343614779, -0.1324832109, 0.4681198724], 0.0292893219, 0.3734611251),
    ("damped", 1): ([-0.095, 0.38, 0.0, 0.38], 0.1, 0.52089125),
    ("damped", 2): ([-0.2086225558, 0.3570154762, -0.1364213562, 0.2888047981], 0.0292893219, 0.5135975001),
    ("damped", 3): ([-0.2118800031, 0.3787769583, -0.1018875239, 0.3278331964], 0.0292893219, 0.4902909771),
}


@pytest.mark.parametrize("mode,steps", sorted(F3))
def test_descent_steps(f2, mode, steps):
    r = descent.gradient_descent(f2, 2, max_iter=steps, step_size=0.5, reg_param=0.1, tol=1e-9, gradient=mode)
    a, b, j = F3[(mode, steps)]
    np.testing.assert_allclose(r.A.ravel(), a, atol=1e-9)
    assert r.b == pytest.approx(b, abs=1e-9)
    assert r.objective_history[0] == 1.0
    assert len(r.objective_history) == steps + 1
    assert r.final_objective() == pytest.approx(j, abs=1e-9)
    assert r.iterations == steps and r.stop_reason == "max_iter"


def test_descent_does_not_depend_on_partitioning(f2):
    one = descent.gradient_descent(f2.coalesce(1), 2, max_iter=3, step_size=0.5)
    many = descent.gradient_descent(f2.repartition(4), 2, max_iter=3, step_size=0.5)
    np.testing.assert_allclose(one.A, many.A, atol=1e-12)


def test_grouped_descent_equals_separate_fits(spark, f2, monkeypatch):
    both = f2.select(F.lit("a").alias("g"), "y", "x1", "x2").unionByName(
        f2.where("id <= 4").select(F.lit("b").alias("g"), "y", "x1", "x2"))
    # blocks of about two rows, so that a group is summed from several
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 2)
    res = {r["g"]: r for r in blocks.descent_by_group(both, "g", 2, max_iter=3, step_size=0.5).collect()}
    alone = descent.gradient_descent(f2.where("id <= 4"), 2, max_iter=3, step_size=0.5)
    np.testing.assert_allclose(res["b"]["weights"], [*alone.A.ravel(), alone.b], atol=1e-12)
    np.testing.assert_allclose(res["a"]["weights"][:4], F3[("exact", 3)][0], atol=1e-9)
    assert (res["b"]["n"], res["b"]["steps"]) == (alone.n, alone.iterations)


@pytest.mark.parametrize("mode", ["exact", "damped"])
def test_models_sharing_rows_equal_separate_fits(f2, mode):
    lams = [0.0, 0.1, 2.0]
    paired = f2.select("y", "x1", "x2")
    quadratic = f2.select("y", "x1")
    for rows in (paired, quadratic):
        res = descent.shared_gradient_descent(
            rows, 2, lams, max_iter=4, step_size=0.5, reg_param={v: v for v in lams}, gradient=mode
        )
        for lam in lams:
            alone = descent.gradient_descent(rows, 2, max_iter=4, step_size=0.5, reg_param=lam, gradient=mode)
            np.testing.assert_allclose(res[lam].A, alone.A, atol=1e-12)
            assert res[lam].b == pytest.approx(alone.b, abs=1e-12)
            np.testing.assert_allclose(res[lam].objective_history, alone.objective_history, atol=1e-12)
            assert (res[lam].iterations, res[lam].stop_reason, res[lam].n) == (alone.iterations, alone.stop_reason,
                                                                                 alone.n)


def test_descent_stops_on_tolerance(f2):
    r = descent.gradient_descent(f2, 2, max_iter=500, step_size=1e-12, tol=1e-3)
    assert r.stop_reason == "converged" and r.iterations == 2


# ------------------------------------------------------------------- metrics

F4 = [(3.0, 1.0), (2.0, 1.0), (2.0, -1.0), (1.0, 1.0), (0.0, -1.0), (-1.0, -1.0), (-1.0, 1.0), (-2.0, -1.0)]


def _table(spark, rows):
    df = spark.createDataFrame(rows, "score double, label double").select(
        F.lit(7).alias("g"), "score", (F.col("label") == 1.0).alias("positive"), "label")
    return df, curves.threshold_table(df, ["g"], ranges=3)


def test_threshold_table_and_curves(spark):
    _, t = _table(spark, F4)
    got = sorted(((r["threshold"], r["tp"], r["fp"], r["rank"]) for r in t.collect()), reverse=True)
    assert got == [(3.0, 1, 0, 1), (2.0, 2, 1, 2), (1.0, 3, 1, 3), (0.0, 3, 2, 4), (-1.0, 4, 3, 5), (-2.0, 4, 4, 6)]
    assert curves.roc_points(t, ["g"]).count() == 8
    assert curves.pr_points(t, ["g"]).count() == 7
    a = curves.areas(t, ["g"]).first()
    assert a["area_under_roc"] == pytest.approx(0.75)
    assert a["area_under_pr"] == pytest.approx(0.7818452381)
    best = curves.best_threshold(t, ["g"]).first()
    assert best["best_threshold"] == 1.0 and best["best_f1"] == pytest.approx(0.75)
    pr0 = curves.pr_points(t, ["g"]).where("point_index = 0").first()
    assert pr0["recall"] == 0.0 and pr0["precision"] == 1.0


def test_running_totals_do_not_depend_on_the_number_of_ranges(spark):
    rng = np.random.default_rng(5)
    rows = [(float(round(s, 2)), float(rng.choice([-1.0, 1.0]))) for s in rng.normal(size=400)]
    df, t1 = _table(spark, rows)
    t2 = curves.threshold_table(df, ["g"], ranges=1)
    t3 = curves.threshold_table(df, ["g"], ranges=97)
    a = sorted(tuple(r) for r in t1.collect())
    assert a == sorted(tuple(r) for r in t2.collect()) == sorted(tuple(r) for r in t3.collect())
    # ROC area equals the share of (positive, negative) pairs ranked right, ties counting half
    pos = [s for s, y in rows if y == 1.0]
    neg = [s for s, y in rows if y == -1.0]
    pairs = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert curves.areas(t1, ["g"]).first()["area_under_roc"] == pytest.approx(pairs, abs=1e-12)


def test_ranges_follow_the_size_of_a_group(spark):
    rows = spark.range(20_000).select((F.col("id") % 20 == 0).alias("small"), F.col("id").cast("double").alias("score"), (F.col("id") % 3 == 0).alias("positive"))
    seen = []

    def watch(df, name="table"):
        seen.append((df, name))
        return checkpointed(df, name)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(curves, "checkpointed", watch)
        table = curves.threshold_table(rows, ["small"], ranges=10)
    sizes = [r["count"] for r in checkpointed(seen[-1][0]).groupBy("range").count().collect()]
    assert len(sizes) == 10 and max(sizes) < 3000
    assert table.agg(F.max("rank")).first()[0] == 19_000


@pytest.mark.parametrize("rows,roc,pr,best", [
    ([(4.0, 1.0), (3.0, -1.0), (2.0, -1.0), (1.0, 1.0)], None, None, 4.0),
    ([(0.0, 1.0), (0.0, -1.0), (0.0, -1.0), (0.0, -1.0)], 0.5, 0.25, None),
    ([(1.0, -1.0), (0.0, -1.0)], 0.0, 0.0, None),
    ([(1.0, 1.0), (0.0, 1.0)], 1.0, 1.0, None),
])
def test_metric_edge_cases(spark, rows, roc, pr, best):
    _, t = _table(spark, rows)
    a = curves.areas(t, ["g"]).first()
    if roc is not None:
        assert a["area_under_roc"] == pytest.approx(roc) and a["area_under_pr"] == pytest.approx(pr)
    if best is not None:
        b = curves.best_threshold(t, ["g"]).first()
        assert b["best_threshold"] == best and b["best_f1"] == pytest.approx(2 / 3)


@pytest.mark.parametrize("t,acc,wp,wf1,wfpr", [
    (3.0, 0.625, 0.7857142857, 0.5636363636, 0.375),
    (1.0, 0.75, 0.75, 0.75, 0.25),
    (-2.0, 0.5, 0.25, 0.3333333333, 0.5),
])
def test_weighted_metrics(spark, t, acc, wp, wf1, wfpr):
    df = spark.createDataFrame(F4, "score double, label double").select(
        F.lit(1).alias("g"), F.col("label").alias("true_class"),
        F.when(F.col("score") >= t, 1.0).otherwise(-1.0).alias("predicted_class"))
    m = classification.weighted_metrics(classification.confusion(df, ["g"]), ["g"]).first()
    assert m["accuracy"] == pytest.approx(acc) and m["weighted_recall"] == pytest.approx(acc)
    assert m["weighted_tpr"] == pytest.approx(acc)
    assert m["weighted_precision"] == pytest.approx(wp, abs=1e-9)
    assert m["weighted_f1"] == pytest.approx(wf1, abs=1e-9)
    assert m["weighted_fpr"] == pytest.approx(wfpr, abs=1e-9)


def test_weighted_fpr_is_nan_with_one_true_class(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, -1.0)], "true_class double, predicted_class double").withColumn("g", F.lit(1))
    m = classification.weighted_metrics(classification.confusion(df, ["g"]), ["g"]).first()
    assert math.isnan(m["weighted_fpr"])


def test_nan_score_is_never_positive(spark):
    df = spark.createDataFrame([(float("nan"),), (None,), (float("inf"),), (0.5,)], "s double")
    got = [r["p"] for r in df.select(classification.predicted_class(F.col("s"), F.lit(0.0)).alias("p")).collect()]
    assert got == [None, None, None, 1.0]


def test_binned_area_is_close_to_exact(spark):
    rng = np.random.default_rng(11)
    rows = [(float(s + (0.8 if y > 0 else 0.0)), float(y)) for s, y in zip(rng.normal(size=5000), rng.choice([-1, 1], 5000))]
    df, t = _table(spark, rows)
    exact = curves.areas(t, ["g"]).first()["area_under_roc"]
    binned = curves.binned_scores(df, ["g"], bins=1000)
    approx = curves.areas(curves.threshold_table(binned, ["g"]), ["g"]).first()["area_under_roc"]
    assert abs(approx - exact) / exact < 0.01


# ------------------------------------------------------------ scaler, input

def test_scaler(spark):
    df = spark.createDataFrame([([1.0, 5.0],), ([2.0, 5.0],), ([3.0, 5.0],)], "features array<double>")
    stats = prepare.fit_scaler(df, 2)
    cases = {
        (False, False): [[1, 5], [2, 5], [3, 5]],
        (False, True): [[1, 0], [2, 0], [3, 0]],
        (True, False): [[-1, 0], [0, 0], [1, 0]],
        (True, True): [[-1, 0], [0, 0], [1, 0]],
    }
    for (wm, ws), want in cases.items():
        got = [r[0] for r in df.select(prepare.scale_vector(F.col("features"), stats, wm, ws)).collect()]
        assert got == [[float(v) for v in w] for w in want]


@pytest.mark.parametrize("rows", [
    [],
    [(1.0, [1.0])],
    [(1.0, [1.0, 2.0, 3.0])],
    [(1.0, [1.0, 2.0, 3.0, 4.0, 5.0])],
    [(1.0, [1.0, None])],
    [(1.0, [1.0, float("nan")])],
    [(1.0, [1.0, float("inf")])],
    [(None, [1.0, 2.0])],
    [(2.0, [1.0, 2.0])],
])
def test_fit_refuses_bad_input(spark, rows):
    good = [(1.0, [1.0, 2.0]), (-1.0, [2.0, 1.0])]
    df = spark.createDataFrame(good + rows if rows else [], "label double, features array<double>")
    with pytest.raises(ValueError):
        SecondOrderSVC(numFeatures=2, solver="gd", maxIter=2).fit(df)


def test_fit_infers_d_only_when_lengths_agree(spark):
    mixed = spark.createDataFrame([(1.0, [1.0, 2.0]), (-1.0, [2.0, 1.0, 0.0, 1.0])], "label double, features array<double>")
    with pytest.raises(ValueError):
        SecondOrderSVC(solver="gd", maxIter=2).fit(mixed)
    model = SecondOrderSVC(numFeatures=2, solver="gd", maxIter=2).fit(mixed)
    assert model.dimension == 2


def test_zero_label_means_negative(spark, f2):
    zero = f2.select(F.when(F.col("y") < 0, 0.0).otherwise(F.col("y")).alias("label"),
                     F.concat("x1", "x2").alias("features"))
    minus = f2.select(F.col("y").alias("label"), F.concat("x1", "x2").alias("features"))
    a = SecondOrderSVC(numFeatures=2, solver="gd", maxIter=3, stepSize=0.5).fit(zero)
    b = SecondOrderSVC(numFeatures=2, solver="gd", maxIter=3, stepSize=0.5).fit(minus)
    np.testing.assert_allclose(a.A, b.A)
    np.testing.assert_allclose(a.A.ravel(), F3[("exact", 3)][0], atol=1e-9)


def test_save_refuses_existing_path_and_reloads_identically(spark, f2, tmp_path):
    df = f2.select(F.col("y").alias("label"), "x1", "x2")
    model = SecondOrderSVC(rightCol="x2", featuresCol="x1", solver="gd", maxIter=3, stepSize=0.5).fit(df)
    path = str(tmp_path / "m")
    model.save(path)
    with pytest.raises(FileExistsError):
        model.save(path)
    model.save(path, overwrite=True)
    again = SecondOrderSVCModel.load(path)
    assert np.array_equal(again.A, model.A) and again.b == model.b


def test_pipeline_of_scaler_and_trainer(spark, f2):
    from pyspark.ml import Pipeline

    from quadmargin.estimator import ArrayStandardScaler

    df = f2.select(F.col("y").alias("label"), F.concat("x1", "x2").alias("features"))
    identity = ArrayStandardScaler(numFeatures=2)
    pipe = Pipeline(stages=[identity, SecondOrderSVC(numFeatures=2, solver="gd", maxIter=3, stepSize=0.5)])
    model = pipe.fit(df)
    np.testing.assert_allclose(model.stages[-1].A.ravel(), F3[("exact", 3)][0], atol=1e-9)
    scored = model.transform(df).collect()
    assert all(r["prediction"] in (1.0, -1.0) for r in scored)
    scaled = ArrayStandardScaler(numFeatures=2, withMean=True, withStd=True).fit(
        spark.createDataFrame([([1.0, 5.0],), ([2.0, 5.0],), ([3.0, 5.0],)], "features array<double>"))
    out = scaled.transform(spark.createDataFrame([([1.0, 5.0, 3.0, 5.0],)], "features array<double>")).first()[0]
    assert out == [-1.0, 0.0, 1.0, 0.0]


def test_hash_split_is_disjoint_and_complete(spark):
    df = spark.range(5000).withColumnRenamed("id", "k")
    parts = prepare.hash_split(df, "k", [0.6, 0.3, 0.1])
    sizes = [p.count() for p in parts]
    assert sum(sizes) == 5000
    keys = [set(r[0] for r in p.collect()) for p in parts]
    assert not (keys[0] & keys[1]) and not (keys[1] & keys[2]) and not (keys[0] & keys[2])
    assert abs(sizes[0] / 5000 - 0.6) < 0.03
    train = prepare.with_split(df, "k").where("split = 'train'")
    assert set(r[0] for r in train.select("k").collect()) == set(r[0] for r in prepare.hash_split(df, "k", [0.7, 0.3])[0].collect())
