"""Fits that stop and go on, weekly training, cross-validation and the comparison of two areas."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quadmargin.operators import curves, descent, merge, prepare
from quadmargin.plans import continued, examples, validation
from quadmargin.session import work_folder
from quadmargin.sources import model_store, progress
from quadmargin.sources.tables import read_table


def area_of(score, positive):
    return (score[positive][:, None] > score[~positive]).mean() + 0.5 * (score[positive][:, None] == score[~positive]).mean()


def steps(x, y, a, b, first, last, decay=0.1):
    for t in range(first, last + 1):
        w, eta = np.where(y * (((x @ a) * x).sum(axis=1) + b) < 1, -y, 0.0), 0.01 / np.sqrt(t)
        a, b = (1 - eta * decay) * (a - eta * (x * w[:, None]).T @ x / len(y)), b - eta * w.sum() / len(y)
    return a, b


@pytest.mark.parametrize("stop", [1, 4, 6])
def test_stopped_fit_ends_like_one_that_never_stopped(spark, stop):
    rng = np.random.default_rng(8)
    rows = spark.createDataFrame([(float(rng.choice([-1, 1])), rng.normal(size=2).tolist()) for _ in range(40)], "y double, x1 array<double>").cache()
    path, settings = work_folder(spark, "fit"), {"max_iter": 6, "step_size": 0.5}

    def crash(state):
        if state.iterations == stop:
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        progress.resumable_descent(rows, 2, path, save_every=2, after_step=crash, **settings)
    found, whole = progress.resumable_descent(rows, 2, path, save_every=2, **settings), descent.gradient_descent(rows, 2, **settings)
    assert np.allclose(found.A, whole.A) and np.isclose(found.b, whole.b)
    assert found.iterations == whole.iterations == 6
    assert np.allclose(found.objective_history, whole.objective_history)


def test_weekly_training_equals_plain_steps_and_resumes(spark, sf0001):
    deliveries = read_table(spark, sf0001, "examples")
    path = work_folder(spark, "weeks-test")
    first = continued.continue_training(deliveries, path, max_weeks=2).collect()
    found = continued.continue_training(deliveries, path).orderBy("week").collect()
    assert len(first) == 2 and found[:2] == sorted(first)  # finished weeks are not repeated
    assert continued.continue_training(deliveries, path).count() == len(found) > 3

    a, b, t, scale = np.zeros((5, 5)), 0.0, 0, None
    weeks = [r[0] for r in deliveries.select(F.date_trunc("week", "ingested_at").cast("date").alias("w")).distinct().orderBy("w").collect()]
    expected = []
    for week in weeks:
        current, _ = merge.current_examples(deliveries.where(F.date_trunc("week", "ingested_at").cast("date") == F.lit(week)))
        rows = prepare.validate_examples(current, 5).where("reason is null and layout = 'quadratic'").select("y", "features").toPandas()
        if len(rows) < (1 if scale else 2):
            continue
        x, y = np.stack(rows["features"]), rows["y"].to_numpy()
        scale = scale or (x.mean(axis=0), x.std(axis=0, ddof=1))
        x = (x - scale[0]) / scale[1]
        area = area_of(((x @ a) * x).sum(axis=1) + b, y > 0) if len(set(y)) == 2 else None
        a, b = steps(x, y, a, b, t + 1, t + 10)
        t += 10
        expected.append((week, len(y), t, area, b))
    assert [(r.week, r.n, r.steps) for r in found] == [e[:3] for e in expected]
    assert np.allclose([r.intercept for r in found], [e[4] for e in expected])
    assert all(e[3] is None or r.area_under_roc == pytest.approx(e[3]) for r, e in zip(found, expected, strict=True))


def test_cross_validation_equals_separate_fits(spark, sf0001):
    path = work_folder(spark, "validated")
    found = validation.cross_validated_training(spark, sf0001, path).first()
    losses = {r.reg_param: r for r in validation.cross_validated_losses(spark, sf0001).collect()}
    rows = examples.split_examples(spark, sf0001).where("layout = 'quadratic'")
    rows = rows.withColumn("fold", F.floor(5 * F.conv(F.substring(F.md5(F.concat(F.lit("43:"), F.col("example_id").cast("string"))), 1, 8), 16, 10).cast("long") / 2**32))
    rows = rows.select("split", "fold", "y", "features").toPandas()
    train, test = rows[rows.split == "train"], rows[rows.split == "test"]
    x, y, fold = np.stack(train["features"]), train["y"].to_numpy(), train["fold"].to_numpy()

    def fitted(x, y, decay):
        mean, std = x.mean(axis=0), x.std(axis=0, ddof=1)
        a, b = steps((x - mean) / std, y, np.zeros((5, 5)), 0.0, 1, 100, decay)
        return lambda v: ((((v - mean) / std) @ a) * ((v - mean) / std)).sum(axis=1) + b

    assert sorted(losses) == [0.001, 0.01, 0.1, 1.0]
    for decay, r in losses.items():
        score = np.zeros(len(y))
        for k in range(5):
            score[fold == k] = fitted(x[fold != k], y[fold != k], decay)(x[fold == k])
        assert r.cv_loss == pytest.approx(np.maximum(0, 1 - y * score).mean())
    best = min(losses.values(), key=lambda r: (r.cv_loss, -r.reg_param))
    assert (found.reg_param, found.cv_loss, found.threshold) == pytest.approx((best.reg_param, best.cv_loss, best.threshold))
    score, positive = fitted(x, y, found.reg_param)(np.stack(test["features"])), test["y"].to_numpy() > 0
    assert (found.n_train, found.n_test) == (len(y), len(score))
    assert found.area_under_roc == pytest.approx(area_of(score, positive))
    assert found.accuracy == pytest.approx(((score >= found.threshold) == positive).mean())
    assert model_store.load_workflow(spark, path).stages[-1].getOrDefault("threshold") == found.threshold


def test_area_variance_of_a_hand_worked_case(spark):
    rows = [(1, s, True) for s in (3.0, 2.0, 1.0, -1.0)] + [(1, s, False) for s in (2.0, 0.0, -1.0, -2.0)] + [(2, 1.0, True), (2, 0.0, False)]
    table = curves.threshold_table(spark.createDataFrame(rows, "model_id int, score double, positive boolean"), ["model_id"])
    found = curves.area_with_variance(table, ["model_id"]).collect()
    assert [r.model_id for r in found] == [1]
    assert found[0].area == pytest.approx(0.75) and found[0].variance == pytest.approx(0.0364583, abs=1e-7)
