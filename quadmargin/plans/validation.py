"""Cross-validated training: regularisation and threshold come from folds of the training rows, never from test rows.

The models of all folds and strengths are trained together.  Each pass reads the rows once, and each model takes the rows
outside its own fold, scaled with their statistics.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadmargin.estimator import ArrayStandardScalerModel, SecondOrderSVCModel
from quadmargin.functions.columns import hash_uniform
from quadmargin.functions.linalg import bilinear_score
from quadmargin.operators import curves, descent, prepare
from quadmargin.plans import examples
from quadmargin.plans.training import GD_SETTINGS, SWEEP_REG_PARAMS, D
from quadmargin.session import checkpointed, materialize, work_folder
from quadmargin.sources import model_store

FOLDS, FOLD_SEED = 5, 43


def _fold_scores(train: DataFrame, fits: dict, stats: dict) -> DataFrame:
    """``(reg_param, score, y)``: every training row scored by the models that were trained without its fold."""
    scored = None
    for fold, own in stats.items():
        x = prepare.scale_vector(F.col("x"), own)
        by_model = F.array(*[F.struct(F.lit(lam).alias("reg_param"), bilinear_score(x, x, fits[lam, fold].A, fits[lam, fold].b).alias("score"))
                             for lam in SWEEP_REG_PARAMS])
        part = train.where(F.col("fold") == fold).select("y", F.explode(by_model).alias("m")).select("m.*", "y")
        scored = part if scored is None else scored.unionByName(part)
    return scored


def cross_validate(train: DataFrame) -> DataFrame:
    """``(reg_param, cv_loss, threshold)`` of every regularisation strength, from ``(fold, y, x)`` rows."""
    folds = [r[0] for r in train.select("fold").distinct().orderBy("fold").collect()]
    if len(folds) < 2:
        raise ValueError("cross-validation needs rows in at least two folds")
    stats = {k: prepare.fit_scaler(train.where(F.col("fold") != k), D, "x") for k in folds}

    def without_fold(columns: dict, fold: int) -> tuple[np.ndarray, np.ndarray]:
        own, used = stats[fold], columns["fold"] != fold
        moves = np.isfinite(own.std) & (own.std > 0)
        return columns["y"][used], np.where(moves, (columns["x"][used] - own.mean) / np.where(moves, own.std, 1.0), 0.0)

    names = [(lam, k) for lam in SWEEP_REG_PARAMS for k in folds]
    packed = materialize(train.select("fold", "y", "x"), packed=True)
    try:
        fits = descent.shared_gradient_descent(
            packed, D, names, view=without_fold, view_of=lambda model: model[1], **{**GD_SETTINGS, "reg_param": {m: m[0] for m in names}})
    finally:
        packed.unpersist()
    scores = checkpointed(_fold_scores(train, fits, stats), "fold scores")
    loss = scores.groupBy("reg_param").agg(F.avg(F.greatest(1 - F.col("y") * F.col("score"), F.lit(0.0))).alias("cv_loss"))
    table = curves.threshold_table(scores.withColumn("positive", F.col("y") == 1.0), ["reg_param"])
    best = curves.best_threshold(table, ["reg_param"]).select("reg_param", F.col("best_threshold").alias("threshold"))
    return checkpointed(loss.join(best, "reg_param"), "strengths")


def _folded_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = examples.split_examples(spark, data_dir).where("layout = 'quadratic'")
    fold = F.floor(FOLDS * hash_uniform(FOLD_SEED, F.col("example_id"))).cast("int")
    return checkpointed(rows.select("split", fold.alias("fold"), "y", F.col("features").alias("x")), "folds")


def cross_validated_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss and best threshold of every regularisation strength over the folds."""
    train = materialize(_folded_examples(spark, data_dir).where("split = 'train'").select("fold", "y", "x"))
    try:
        return cross_validate(train)
    finally:
        train.unpersist()


def cross_validated_training(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """One row: the chosen regularisation and threshold, and how the final model does on untouched test rows.

    The model is saved at ``path`` with its scaler and threshold (a new folder under the checkpoint root when not given).
    """
    rows = _folded_examples(spark, data_dir)
    train = materialize(rows.where("split = 'train'").select("fold", "y", "x"))
    try:
        best = cross_validate(train).orderBy("cv_loss", F.desc("reg_param")).first()
        stats = prepare.fit_scaler(train, D, "x")
        scaled = materialize(train.select("y", prepare.scale_vector(F.col("x"), stats).alias("x1")), packed=True)
    finally:
        train.unpersist()
    try:
        fit = descent.gradient_descent(scaled, D, **{**GD_SETTINGS, "reg_param": best.reg_param})
    finally:
        scaled.unpersist()
    scaler = ArrayStandardScalerModel(stats)
    scaler._set(outputCol="scaled", numFeatures=D, withMean=True, withStd=True)
    model = SecondOrderSVCModel(fit.A, fit.b, fit)
    model._set(featuresCol="scaled", numFeatures=D, threshold=best.threshold, solver="gd", regParam=best.reg_param)
    model_store.save_workflow(spark, PipelineModel([scaler, model]), path or work_folder(spark, "validated-model"))

    x = prepare.scale_vector(F.col("x"), stats)
    test = rows.where("split = 'test'").select(bilinear_score(x, x, fit.A, fit.b).alias("score"), (F.col("y") == 1.0).alias("positive"), F.lit(0).alias("g"))
    test = checkpointed(test, "test scores")
    area = curves.areas(curves.threshold_table(test, ["g"]), ["g"]).first()
    above = F.col("score") >= best.threshold
    hits, either = F.sum((above & F.col("positive")).cast("long")), F.sum(above.cast("long") + F.col("positive").cast("long"))
    return test.agg(
        F.lit(stats.n).cast("long").alias("n_train"), F.count("*").alias("n_test"), F.lit(best.reg_param).alias("reg_param"),
        F.lit(best.cv_loss).alias("cv_loss"), F.lit(best.threshold).alias("threshold"),
        F.lit(area.area_under_roc if area else None).cast("double").alias("area_under_roc"),
        F.when(either > 0, 2 * hits / either).otherwise(0.0).alias("test_f1"), F.avg((above == F.col("positive")).cast("double")).alias("accuracy"))
