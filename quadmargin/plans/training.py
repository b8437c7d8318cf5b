"""Training jobs: stored-model diagnostics, descent and quasi-Newton fits,
the whole train-and-evaluate workflow, and sweeps.

Training rows are ``(y, x1, x2)``: for the quadratic layout ``x1 = x2 = x``.
Before an iterative fit they are projected and materialised once (see
``quadmargin.session.materialize``), so every step reads only three columns
from a checkpointed copy instead of re-running the merge and validation.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadmargin.estimator import ArrayStandardScalerModel, SecondOrderSVCModel
from quadmargin.operators import blocks, curves, descent, models, prepare
from quadmargin.operators.classification import confusion, weighted_metrics
from quadmargin.operators.descent import TERM_SCHEMA, FitResult
from quadmargin.plans import examples, serving
from quadmargin.session import checkpointed, materialize, work_folder
from quadmargin.sources import model_store
from quadmargin.functions.linalg import bilinear_score

D = examples.D
PAIR_D = 4
REG_PARAM = 0.1
GD_SETTINGS = {"max_iter": 100, "step_size": 0.01, "reg_param": REG_PARAM, "tol": 1e-9}
LBFGS_SETTINGS = {"max_iter": 400, "reg_param": REG_PARAM, "tol": 1e-9}
SWEEP_REG_PARAMS = [0.001, 0.01, 0.1, 1.0]


# ------------------------------------------------------------------ rows

def quadratic_data(spark: SparkSession, data_dir: str):
    """``(rows, stats)``: usable quadratic examples written once, and the training scaler.

    ``rows`` holds ``(example_id, source_key, split, y, x)`` with ``x`` the
    scaled vector; the merge and validation run once per job, however many
    times the rows are read afterwards.
    """
    base = checkpointed(
        examples.split_examples(spark, data_dir).where(F.col("layout") == "quadratic").select(
            "example_id", "source_key", "split", "y", "features"
        )
    )
    stats = prepare.fit_scaler(base.where(F.col("split") == "train"), D)
    rows = base.select(
        "example_id", "source_key", "split", "y", prepare.scale_vector(F.col("features"), stats).alias("x")
    )
    return rows, stats


def quadratic_training_rows(spark: SparkSession, data_dir: str, split: str | None = "train") -> DataFrame:
    """``(example_id, source_key, y, x1, x2)`` of scaled quadratic examples of a split."""
    rows, _ = quadratic_data(spark, data_dir)
    if split is not None:
        rows = rows.where(F.col("split") == split)
    return rows.select("example_id", "source_key", "y", F.col("x").alias("x1"), F.col("x").alias("x2"))


def paired_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(pair_id, y, x1, x2)`` of usable labelled pairs, unscaled."""
    return examples.labeled_pairs(spark, data_dir).where("usable").select("pair_id", "y", "x1", "x2")


def _terms_frame(spark: SparkSession, result: FitResult) -> DataFrame:
    return spark.createDataFrame(result.terms(), TERM_SCHEMA)


def _training_projection(rows: DataFrame, quadratic: bool) -> DataFrame:
    """The columns a pass reads; quadratic rows keep one copy of the vector."""
    return rows.select("y", "x1") if quadratic else rows.select("y", "x1", "x2")


def _fit_gd(rows: DataFrame, d: int, gradient: str = "exact", quadratic: bool = False, **settings) -> FitResult:
    cached = materialize(_training_projection(rows, quadratic), packed=True)
    try:
        return descent.gradient_descent(cached, d, gradient=gradient, **{**GD_SETTINGS, **settings})
    finally:
        cached.unpersist()


# ------------------------------------------------------ stored-model checks

def _quadratic_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.dense_models(spark, data_dir).where((F.col("layout") == "quadratic") & (F.col("d") == D))


def _paired_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.dense_models(spark, data_dir).where((F.col("layout") == "paired") & (F.col("d") == PAIR_D))


def hinge_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score, margin, active flag and hinge loss of each stored 5-feature quadratic model on each training row."""
    rows = quadratic_training_rows(spark, data_dir).select("example_id", "y", "x1", "x2")
    out = models.model_hinge_rows(rows, _quadratic_models(spark, data_dir))
    return out.select("model_id", "example_id", "score", "margin", "active", "loss")


def objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regularised objective J of each stored 5-feature quadratic model on the training rows."""
    rows = quadratic_training_rows(spark, data_dir).select("y", "x1", "x2")
    return models.model_objectives(rows, _quadratic_models(spark, data_dir), D, REG_PARAM)


def gradient_quadratic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact subgradient of J for each stored 5-feature quadratic model."""
    rows = quadratic_training_rows(spark, data_dir).select("y", "x1", "x2")
    return models.model_gradients(rows, _quadratic_models(spark, data_dir), D, REG_PARAM)


def gradient_paired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact subgradient of J for each stored 4-feature paired model on the usable pairs."""
    rows = paired_training_rows(spark, data_dir).select("y", "x1", "x2")
    return models.model_gradients(rows, _paired_models(spark, data_dir), PAIR_D, REG_PARAM)


def gradient_damped(spark: SparkSession, data_dir: str) -> DataFrame:
    """The damped descent direction G + (ρ + λ)·A for each stored 4-feature paired model."""
    rows = paired_training_rows(spark, data_dir).select("y", "x1", "x2")
    return models.model_gradients(rows, _paired_models(spark, data_dir), PAIR_D, REG_PARAM, damped=True)


# ------------------------------------------------------------------ fits

def fit_gd_quadratic_result(spark: SparkSession, data_dir: str, gradient: str = "exact") -> FitResult:
    return _fit_gd(quadratic_training_rows(spark, data_dir), D, gradient, quadratic=True)


def fit_gd_quadratic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quadratic model fitted by full-batch descent with the exact subgradient."""
    return _terms_frame(spark, fit_gd_quadratic_result(spark, data_dir))


def fit_gd_damped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quadratic model fitted by the damped descent recurrence."""
    return _terms_frame(spark, fit_gd_quadratic_result(spark, data_dir, "damped"))


def fit_gd_paired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paired model fitted by descent on the usable labelled pairs."""
    return _terms_frame(spark, _fit_gd(paired_training_rows(spark, data_dir), PAIR_D))


def fit_gd_damped_paired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paired model fitted by the damped descent recurrence."""
    return _terms_frame(spark, _fit_gd(paired_training_rows(spark, data_dir), PAIR_D, "damped"))


def training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objective at the start and after every step of the quadratic descent fit, with the stop reason."""
    result = fit_gd_quadratic_result(spark, data_dir)
    rows = [(t, float(j), result.stop_reason) for t, j in enumerate(result.objective_history)]
    return spark.createDataFrame(rows, "iteration int, objective double, stop_reason string")


def _fit_lbfgs(rows: DataFrame, d: int, symmetric: bool) -> FitResult:
    cached = materialize(_training_projection(rows, symmetric))
    try:
        return descent.lbfgs_fit(cached, d, symmetric=symmetric, **LBFGS_SETTINGS)
    finally:
        cached.unpersist()


def fit_lbfgs_quadratic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quadratic model fitted by the distributed quasi-Newton trainer."""
    return _terms_frame(spark, _fit_lbfgs(quadratic_training_rows(spark, data_dir), D, True))


def fit_lbfgs_paired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paired model fitted by the distributed quasi-Newton trainer."""
    return _terms_frame(spark, _fit_lbfgs(paired_training_rows(spark, data_dir), PAIR_D, False))


def _terms_by_source(fits: DataFrame) -> DataFrame:
    in_a = F.col("k") < D * D
    return fits.select("source_key", F.posexplode("weights").alias("k", "value")).select(
        "source_key", F.when(in_a, "A").otherwise("b").alias("term"), F.when(in_a, F.floor(F.col("k") / D).cast("int")).alias("i"),
        F.when(in_a, F.col("k") % D).alias("j"), "value",
    )


def fit_gd_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """One quadratic descent fit per source."""
    rows = quadratic_training_rows(spark, data_dir).select("source_key", "y", "x1")
    return _terms_by_source(blocks.descent_by_group(rows, "source_key", D, **GD_SETTINGS))


def _quasi_newton_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = quadratic_training_rows(spark, data_dir).select("source_key", "y", "x1")
    return blocks.quasi_newton_by_group(rows, "source_key", D, **LBFGS_SETTINGS)


def fit_lbfgs_per_source(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """One quadratic quasi-Newton fit per source.

    The fits are written to ``path`` (a new folder, by default under the checkpoint root) with each source's objective,
    iterations and reason to stop.
    """
    path = path or work_folder(spark, "fits-by-source")
    fits = _quasi_newton_fits(spark, data_dir)
    fits.write.parquet(path)
    return _terms_by_source(spark.read.schema(fits.schema).parquet(path))


def lbfgs_summary_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, final objective, iterations and reason to stop of every source's quasi-Newton fit."""
    return _quasi_newton_fits(spark, data_dir).select("source_key", "n", "objective", "iterations", "stop_reason")


def fit_gd_mixed_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """One descent fit on quadratic and paired examples together; each block of 5 is scaled."""
    _, stats = quadratic_data(spark, data_dir)
    rows = examples.split_examples(spark, data_dir).where(F.col("split") == "train")
    parts = F.when(F.col("layout") == "quadratic", 1).otherwise(2)
    scaled = rows.withColumn("features", prepare.scale_blocks(F.col("features"), stats, parts))
    x1, x2 = prepare.split_pair(F.col("features"), F.col("layout"), D)
    return _terms_frame(spark, _fit_gd(scaled.select("y", x1.alias("x1"), x2.alias("x2")), D))


# -------------------------------------------------------------- workflow

EVAL_COLUMNS = (
    "n_train bigint, n_test bigint, iterations int, final_objective double, best_threshold double, "
    "best_f1 double, area_under_pr double, area_under_roc double, accuracy double, "
    "weighted_precision double, weighted_recall double, weighted_f1 double, weighted_fpr double"
)


def evaluate_scores(scored: DataFrame) -> dict:
    """Best-F1 threshold, both areas and the weighted report at that threshold of ``(score, y)`` rows.

    The scored rows are written once (two columns) and read by the three
    small aggregates that follow.
    """
    scored = checkpointed(scored.select("score", "y"))
    rows = scored.select("score", (F.col("y") == 1.0).alias("positive"), F.lit(0).alias("g"))
    table = checkpointed(curves.threshold_table(rows, ["g"]))
    best = curves.best_threshold(table, ["g"]).first()
    ar = curves.areas(table, ["g"]).first()
    t = best["best_threshold"]
    classified = scored.select(
        F.col("y").alias("true_class"),
        F.when(F.col("score") >= F.lit(t), 1.0).otherwise(-1.0).alias("predicted_class"),
        F.lit(0).alias("g"),
    )
    report = weighted_metrics(confusion(classified, ["g"]), ["g"]).first()
    return {
        "best_threshold": t, "best_f1": best["best_f1"],
        "area_under_pr": ar["area_under_pr"], "area_under_roc": ar["area_under_roc"],
        "n": int(report["n"]),
        **{k: report[k] for k in ("accuracy", "weighted_precision", "weighted_recall", "weighted_f1", "weighted_fpr")},
    }


def train_evaluate(
    spark: SparkSession,
    data_dir: str,
    gradient: str = "exact",
    model_path: str | None = None,
    reg_param: float = REG_PARAM,
    overwrite: bool = False,
) -> dict:
    """Split, standardise, fit by descent, tune the threshold on the test rows and report.

    The fitted workflow, which is the scaler and the model with its threshold and
    objective history, is saved as one unit to ``model_path`` (a new folder under the
    checkpoint root when not given).  The threshold is chosen on the same held-out rows
    the metrics are computed on, so the report is optimistic; pass a separate
    validation table to ``evaluate_scores`` for an unbiased one.
    """
    rows, stats = quadratic_data(spark, data_dir)
    train = materialize(rows.where(F.col("split") == "train").select("y", F.col("x").alias("x1")), packed=True)
    try:
        result = descent.gradient_descent(train, D, gradient=gradient, **{**GD_SETTINGS, "reg_param": reg_param})
    finally:
        train.unpersist()
    test = rows.where(F.col("split") == "test")
    scored = test.select("y", bilinear_score(F.col("x"), F.col("x"), result.A, result.b).alias("score"))
    metrics = evaluate_scores(scored)
    path = model_path or work_folder(spark, f"model-gd-{gradient}")
    scaler = ArrayStandardScalerModel(stats)
    scaler._set(outputCol="scaled", numFeatures=D, withMean=True, withStd=True)
    model = SecondOrderSVCModel(result.A, result.b, result)
    model._set(featuresCol="scaled", numFeatures=D, threshold=metrics["best_threshold"], solver="gd", gradient=gradient, regParam=reg_param)
    model_store.save_workflow(spark, PipelineModel([scaler, model]), path, overwrite)
    return {
        "n_train": result.n, "n_test": metrics["n"], "iterations": result.iterations,
        "final_objective": result.final_objective(), **metrics, "model_path": path,
    }


def _eval_row(spark: SparkSession, out: dict) -> DataFrame:
    cols = [c.split()[0] for c in EVAL_COLUMNS.split(", ")]
    return spark.createDataFrame([tuple(out[c] for c in cols)], EVAL_COLUMNS)


def train_evaluate_gd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole training job with the exact subgradient: one row of held-out metrics."""
    return _eval_row(spark, train_evaluate(spark, data_dir, "exact"))


def train_evaluate_damped_gd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole training job with the damped descent recurrence: one row of held-out metrics."""
    return _eval_row(spark, train_evaluate(spark, data_dir, "damped"))


def saved_workflow_scores(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Train and save the workflow, load it again, and score the held-out examples as sent from the saved unit alone."""
    stored = train_evaluate(spark, data_dir, model_path=path, overwrite=path is not None)["model_path"]
    held_out = examples.split_examples(spark, data_dir).where("split = 'test' and layout = 'quadratic'")
    return model_store.load_workflow(spark, stored).transform(held_out).select("example_id", "y", "score", "prediction")


def reg_param_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descent fits for several λ in one job per step, with held-out ranking quality of each."""
    rows, _ = quadratic_data(spark, data_dir)
    train = materialize(rows.where(F.col("split") == "train").select("y", F.col("x").alias("x1")), packed=True)
    try:
        # every λ trains on the same rows: one pass per step serves all of them
        results = descent.shared_gradient_descent(
            train, D, SWEEP_REG_PARAMS,
            **{**GD_SETTINGS, "reg_param": {v: v for v in SWEEP_REG_PARAMS}},
        )
    finally:
        train.unpersist()
    test = rows.where(F.col("split") == "test")
    out = []
    for lam in SWEEP_REG_PARAMS:
        r = results[lam]
        m = evaluate_scores(test.select("y", bilinear_score(F.col("x"), F.col("x"), r.A, r.b).alias("score")))
        out.append((lam, r.iterations, r.final_objective(), m["area_under_roc"], m["best_threshold"], m["best_f1"]))
    return spark.createDataFrame(
        out, "reg_param double, iterations int, final_objective double, area_under_roc double, "
             "best_threshold double, best_f1 double"
    )


def lbfgs_training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objective per iteration of the quadratic quasi-Newton fit, with iterations taken and stop reason.

    The optimiser's own history is reported, except that the last value is
    ``J`` recomputed at the returned weights by the same pass descent uses.
    'max_iter' means the iteration limit ended the run; 'converged' means the
    optimiser stopped on its own convergence test before that.
    """
    result = _fit_lbfgs(quadratic_training_rows(spark, data_dir), D, True)
    rows = [(t, float(j), result.iterations, result.stop_reason) for t, j in enumerate(result.objective_history)]
    return spark.createDataFrame(rows, "iteration int, objective double, iterations int, stop_reason string")
