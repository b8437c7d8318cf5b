"""Saved workflows, sparse training, backtests by month and one model per class."""

import duckdb
import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from quadmargin.estimator import ArrayStandardScalerModel, SecondOrderSVC, SecondOrderSVCModel
from quadmargin.operators import descent, merge, prepare
from quadmargin.operators.prepare import ScalerStats
from quadmargin.plans import backtest, multiclass, returned_lines, training
from quadmargin.session import work_folder
from quadmargin.sources import model_store
from quadmargin.sources.tables import read_table


def workflow(factor, scaled=True):
    model = SecondOrderSVCModel(np.array([[1.0, 2.0], [0.5, -1.0]]) * factor, 0.25)
    model._set(threshold=1.5, featuresCol="scaled" if scaled else "features")
    scaler = ArrayStandardScalerModel(ScalerStats(9, np.array([1.0, -2.0]), np.array([0.5, 0.0])))
    scaler._set(outputCol="scaled", withMean=True, withStd=True)
    return PipelineModel([scaler, model] if scaled else [model])


def rows_of(model, df):
    return sorted(map(tuple, model.transform(df).select("score", "prediction").collect()))


def test_stored_workflow_is_replaced_as_a_whole(spark):
    df = spark.createDataFrame([([1.0, 2.0],), ([-3.0, 0.5],), ([0.1, 7.0],)], "features array<double>")
    path = work_folder(spark, "workflow")
    model_store.save_workflow(spark, workflow(1.0), path)
    other = spark.newSession()
    assert rows_of(model_store.load_workflow(other, path), df) == rows_of(workflow(1.0), df)
    with pytest.raises(FileExistsError):
        model_store.save_workflow(spark, workflow(2.0), path)

    def crash(folder):  # a writer that dies when half of its files are there
        workflow(3.0).stages[0].write().save(f"{folder}/stages/0")
        raise RuntimeError("lost")

    with pytest.raises(RuntimeError):
        model_store.publish(spark, path, crash, overwrite=True)
    assert rows_of(model_store.load_workflow(spark, path), df) == rows_of(workflow(1.0), df)
    model_store.save_workflow(spark, workflow(2.0, scaled=False), path, overwrite=True)
    loaded = model_store.load_workflow(spark, path)
    assert len(loaded.stages) == 1 and loaded.stages[0].scaler is None
    assert rows_of(loaded, df) == rows_of(workflow(2.0, scaled=False), df)


def test_saved_training_run_scores_like_the_fitted_model(spark, sf0001):
    path = work_folder(spark, "saved-run")
    found = {r.example_id: r for r in training.saved_workflow_scores(spark, sf0001, path).collect()}
    rows, _ = training.quadratic_data(spark, sf0001)
    train, test = (rows.where(F.col("split") == part).select("example_id", "y", "x").toPandas() for part in ("train", "test"))
    x, y = np.stack(train["x"]), train["y"].to_numpy()
    a, b = plain_descent(x, y)
    x = np.stack(test["x"])
    expected = ((x @ a) * x).sum(axis=1) + b
    assert set(found) == set(test["example_id"])
    assert np.allclose([found[i].score for i in test["example_id"]], expected)
    threshold = model_store.load_workflow(spark, path).stages[-1].getOrDefault("threshold")
    assert all(r.prediction == (1.0 if r.score >= threshold else -1.0) for r in found.values())


def plain_descent(x, y, steps=100, size=0.01, decay=0.1):
    a, b = np.zeros((x.shape[1],) * 2), 0.0
    for t in range(1, steps + 1):
        w = np.where(y * (((x @ a) * x).sum(axis=1) + b) < 1, -y, 0.0)
        eta = size / np.sqrt(t)
        a, b = (1 - eta * decay) * (a - eta * (x * w[:, None]).T @ x / len(y)), b - eta * w.sum() / len(y)
    return a, b


@pytest.mark.parametrize("paired", [False, True])
def test_sparse_and_dense_vectors_give_equal_weights(spark, paired):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(200, 8)) * (rng.random((200, 8)) < 0.3)
    x[0] = 0.0
    labels = np.where(rng.random(200) < 0.5, 1.0, -1.0).tolist()
    kinds = [Vectors.dense(v) if i % 2 else Vectors.sparse(8, np.flatnonzero(v).tolist(), v[v != 0].tolist()) for i, v in enumerate(x)]
    df = spark.createDataFrame([(y, v, d.tolist()) for y, v, d in zip(labels, kinds, x)], ["label", "vector", "dense"])
    settings = {"solver": "gd", "maxIter": 4, "stepSize": 0.5, "numFeatures": 4 if paired else 8}
    sparse, dense = (SecondOrderSVC(featuresCol=c, **settings).fit(df) for c in ("vector", "dense"))
    assert np.allclose(sparse.A, dense.A, atol=1e-12) and np.isclose(sparse.b, dense.b)
    assert np.allclose(sparse.summary.objective_history, dense.summary.objective_history)
    with pytest.raises(ValueError, match="infinite"):
        SecondOrderSVC(featuresCol="vector", solver="gd").fit(spark.createDataFrame([(1.0, Vectors.dense([1.0, float("nan")]))], ["label", "vector"]))


def test_returned_lines_equal_a_plain_fit(spark, sf0001):
    found = returned_lines.returned_lines_train_evaluate(spark, sf0001).first()
    table = duckdb.sql(f"""
        SELECT l_quantity, l_extendedprice, l_discount, l_tax, o_orderpriority, c_mktsegment, l_returnflag = 'R',
               ('0x' || substr(md5('42:' || l_orderkey), 1, 8))::BIGINT / 4294967296 < 0.7
        FROM '{sf0001}/lineitem.parquet' JOIN '{sf0001}/orders.parquet' ON l_orderkey = o_orderkey
        JOIN '{sf0001}/customer.parquet' ON o_custkey = c_custkey
        WHERE isfinite(l_quantity) AND isfinite(l_extendedprice) AND isfinite(l_discount) AND isfinite(l_tax)
          AND o_orderpriority IS NOT NULL AND c_mktsegment IS NOT NULL AND l_returnflag IS NOT NULL""").fetchall()
    columns = list(zip(*table, strict=True))
    flags = [np.array(c) == v for c in columns[4:6] for v in sorted(set(c))]
    x, y, train = np.stack([*columns[:4], *flags], 1).astype(float), np.where(columns[6], 1.0, -1.0), np.array(columns[7])
    x /= x[train].std(axis=0, ddof=1)
    a, b = plain_descent(x[train], y[train])
    loss = np.maximum(0, 1 - y[train] * (((x[train] @ a) * x[train]).sum(axis=1) + b)).mean() + 0.05 * (a**2).sum()
    assert (found.n_train, found.n_test, found.num_features) == (train.sum(), (~train).sum(), x.shape[1])
    assert found.iterations == 100 and found.final_objective == pytest.approx(loss)
    score = ((x[~train] @ a) * x[~train]).sum(axis=1) + b
    above = score >= found.best_threshold - 1e-9
    positive = y[~train] > 0
    assert found.best_f1 == pytest.approx(2 * (above & positive).sum() / (above.sum() + positive.sum()))


def test_versions_equal_a_merge_as_of_each_month(spark, sf0001, odd):
    for folder in (sf0001, odd):
        deliveries = read_table(spark, folder, "examples")
        versions = backtest.quadratic_versions(deliveries).cache()
        for month in ("2026-08-01", "2026-09-01", "2026-10-01"):
            start = F.lit(f"{month} 00:00:00+00:00").cast("timestamp")
            number = int(month[:4]) * 12 + int(month[5:7]) - 1
            current, _ = merge.current_examples(deliveries.where(F.col("ingested_at") < start))
            known = prepare.validate_examples(current, 5).where(F.col("event_time") < start)
            known = known.where("reason is null and layout = 'quadratic'").select("y", F.col("features").alias("x"))
            found = versions.where((F.col("first") <= number) & (F.col("last") >= number)).select("y", "x")
            assert found.count() == known.count() > 0
            assert found.exceptAll(known).isEmpty()
        versions.unpersist()


def test_backtest_equals_separate_fits(spark, sf0001):
    found = {str(r.month): r for r in backtest.monthly_backtest(spark, sf0001).collect()}
    assert sorted(found) == ["2026-08-01", "2026-09-01"]
    deliveries = read_table(spark, sf0001, "examples")

    def usable(rows):
        current, _ = merge.current_examples(rows)
        rows = prepare.validate_examples(current, 5).where("reason is null and layout = 'quadratic'")
        rows = rows.select("y", "features", F.month("event_time").alias("month")).toPandas()
        return np.stack(rows["features"]), rows["y"].to_numpy(), rows["month"].to_numpy()

    every = usable(deliveries)
    for month in (8, 9):
        row = found[f"2026-0{month}-01"]
        x, y, happened = usable(deliveries.where(F.col("ingested_at") < F.lit(f"2026-0{month}-01 00:00:00+00:00").cast("timestamp")))
        x, y = x[happened < month], y[happened < month]
        mean, std = x.mean(axis=0), x.std(axis=0, ddof=1)
        x = (x - mean) / std
        a, b = plain_descent(x, y)
        score = ((x @ a) * x).sum(axis=1) + b
        f1 = [2 * ((score >= t) & (y > 0)).sum() / ((score >= t).sum() + (y > 0).sum()) for t in score]
        test = (every[0][every[2] == month] - mean) / std
        positive, judged = every[1][every[2] == month] > 0, ((test @ a) * test).sum(axis=1) + b
        above = judged >= row.threshold - 1e-12
        assert (row.n_train, row.n_test) == (len(y), len(judged))
        assert row.threshold == pytest.approx(max(zip(f1, score))[1])
        assert row.test_f1 == pytest.approx(2 * (above & positive).sum() / (above.sum() + positive.sum()))
        area = (judged[positive][:, None] > judged[~positive]).mean() + 0.5 * (judged[positive][:, None] == judged[~positive]).mean()
        assert row.area_under_roc == pytest.approx(area)


def test_one_model_per_class_equals_separate_fits(spark):
    rng = np.random.default_rng(6)
    x, labels = rng.normal(size=(90, 3)), rng.integers(3, 6, 90)
    rows = spark.createDataFrame([(int(k), v.tolist()) for k, v in zip(labels, x)], "label int, x array<double>")
    settings = {"max_iter": 3, "step_size": 0.5, "reg_param": 0.1}
    fits = multiclass.fit_one_vs_rest(rows, 3, **settings)
    assert sorted(fits) == [3, 4, 5]
    for k, fit in fits.items():
        one = descent.gradient_descent(rows.select(F.when(F.col("label") == k, 1.0).otherwise(-1.0).alias("y"), F.col("x").alias("x1")), 3, **settings)
        assert np.allclose(fit.A, one.A) and np.isclose(fit.b, one.b)
    tie = {7: fits[3], 2: fits[3]}
    assert {r[0] for r in rows.select(multiclass.best_class(F.col("x"), tie)["prediction"]).collect()} == {2}


def test_conflicting_requests_report_only_what_all_copies_agree_on(spark):
    times = [F.lit(f"2026-08-0{d} 00:00:00+00:00").cast("timestamp") for d in (1, 2)]
    rows = spark.createDataFrame([(1, 5, "a", 1.0, 0), (1, 5, "b", 1.0, 1), (1, 5, "c", 1.0, 0), (2, 5, "a", 1.0, 0), (2, 5, "b", 1.0, 0)],
                                 "request_id long, model_id long, source string, value double, day int")
    rows = rows.select("request_id", "model_id", "source", F.array("value").alias("features"), F.when(F.col("day") == 0, times[0]).otherwise(times[1]).alias("requested_at"))
    found = {r.request_id: r for r in merge.distinct_requests(rows).collect()}
    assert found[1].conflict and found[1].model_id == 5 and found[1].requested_at is None
    assert found[2].conflict and found[2].requested_at is not None
