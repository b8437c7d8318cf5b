"""Jobs over ``prediction_log``: cleaning, classification at each model's
threshold, threshold curves, areas and monitoring summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadmargin.functions.columns import finite_value, source_key, utc_day
from quadmargin.operators import classification, curves, drift, merge, summaries
from quadmargin.session import checkpointed, work_folder
from quadmargin.sources.tables import read_table

MODEL = ["model_id"]
THRESHOLD_CUTOFF = "2026-09-01 00:00:00+00:00"  # outcomes known by then choose the next thresholds


def prediction_log_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per prediction_id; repeated lines merge, disagreeing copies are left out."""
    return merge.clean_prediction_log(read_table(spark, data_dir, "prediction_log"))


def _evaluation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.evaluation_rows(prediction_log_clean(spark, data_dir))


def _thresholds_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(model_id, threshold)`` for every model in ``models``; null threshold means 0."""
    return read_table(spark, data_dir, "models").select(
        "model_id", F.coalesce(F.col("threshold"), F.lit(0.0)).alias("threshold")
    )


def _with_model_threshold(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    return rows.join(_thresholds_by_model(spark, data_dir), on="model_id", how="left").withColumn(
        "threshold", F.coalesce(F.col("threshold"), F.lit(0.0))
    )


def classify_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of every logged score at the threshold of the model that served it."""
    rows = _with_model_threshold(spark, data_dir, prediction_log_clean(spark, data_dir))
    return rows.select(
        "prediction_id", "model_id", "threshold",
        classification.predicted_class(F.col("score"), F.col("threshold")).alias("prediction"),
    )


def _classified_evaluation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _with_model_threshold(spark, data_dir, _evaluation_rows(spark, data_dir))
    return rows.select(
        "model_id", "threshold",
        F.when(F.col("positive"), 1.0).otherwise(-1.0).alias("true_class"),
        F.when(F.col("score") >= F.col("threshold"), 1.0).otherwise(-1.0).alias("predicted_class"),
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of (true class, predicted class) per model at its own threshold."""
    return classification.confusion(_classified_evaluation_rows(spark, data_dir), MODEL)


def _report(spark: SparkSession, data_dir: str) -> DataFrame:
    conf = confusion_matrix(spark, data_dir)
    metrics = classification.weighted_metrics(conf, MODEL)
    return metrics.join(_thresholds_by_model(spark, data_dir), on="model_id", how="left").withColumn(
        "threshold", F.coalesce(F.col("threshold"), F.lit(0.0))
    )


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir).select("model_id", "n", "correct", "accuracy")


def weighted_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir).select("model_id", "weighted_recall")


def weighted_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir).select("model_id", "weighted_precision")


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir).select("model_id", "weighted_f1")


def weighted_tpr(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir).select("model_id", "weighted_tpr")


def weighted_fpr(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir).select("model_id", "weighted_fpr")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All threshold classification metrics of each model, one row per model."""
    return _report(spark, data_dir).select(
        "model_id", "threshold", "n", "accuracy", "weighted_precision", "weighted_recall",
        "weighted_f1", "weighted_tpr", "weighted_fpr",
    )


def _threshold_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.threshold_table(_evaluation_rows(spark, data_dir), MODEL)


def score_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct score of a model as a threshold, with running counts at or above it."""
    return _threshold_table(spark, data_dir).select("model_id", "threshold", "tp", "fp", "pos_at", "neg_at")


def precision_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return _threshold_table(spark, data_dir).select("model_id", "threshold", curves.precision_col().alias("precision"))


def recall_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return _threshold_table(spark, data_dir).select("model_id", "threshold", curves.recall_col().alias("recall"))


def f1_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return _threshold_table(spark, data_dir).select("model_id", "threshold", curves.f1_col().alias("f1"))


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold of largest F1 per model (ties: the highest threshold) and that F1."""
    return curves.best_threshold(_threshold_table(spark, data_dir), MODEL)


def threshold_refresh(spark: SparkSession, data_dir: str, cutoff: str = THRESHOLD_CUTOFF) -> DataFrame:
    """Each model's next threshold, chosen on outcomes known by ``cutoff``, against its current one on later scores."""
    at = F.lit(cutoff).cast("timestamp")
    rows = checkpointed(_evaluation_rows(spark, data_dir).select("model_id", "score", "positive", "scored_at", "labeled_at"))
    tuning = rows.where((F.col("scored_at") < at) & (F.col("labeled_at") < at))
    chosen = curves.best_threshold(curves.threshold_table(tuning, MODEL), MODEL).join(
        tuning.groupBy("model_id").agg(F.count("*").alias("n_tuning")), "model_id")
    later = _with_model_threshold(spark, data_dir, rows.where(F.col("scored_at") >= at)).join(chosen, "model_id")

    def f1(threshold: str) -> Column:
        above, positive = (F.col("score") >= F.col(threshold)).cast("long"), F.col("positive").cast("long")
        return 2.0 * F.sum(above * positive) / F.greatest(F.sum(above + positive), F.lit(1))

    return later.groupBy("model_id", "n_tuning", "threshold", "best_threshold").agg(
        F.count("*").alias("n_later"), f1("threshold").alias("current_f1"), f1("best_threshold").alias("new_f1"),
    ).select(
        "model_id", "n_tuning", "n_later", F.col("threshold").alias("current_threshold"),
        F.col("best_threshold").alias("new_threshold"), "current_f1", "new_f1",
    )


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.pr_points(_threshold_table(spark, data_dir), MODEL)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.roc_points(_threshold_table(spark, data_dir), MODEL)


def area_under_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.areas(_threshold_table(spark, data_dir), MODEL).select("model_id", "area_under_pr")


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.areas(_threshold_table(spark, data_dir), MODEL).select("model_id", "area_under_roc")


def metrics_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts, both areas, best-F1 threshold and accuracy at its own threshold, per model.

    The merged evaluation rows (three columns) are written once and feed both
    the threshold table and the classification counts.
    """
    rows = checkpointed(_evaluation_rows(spark, data_dir).select("model_id", "score", "positive"))
    table = checkpointed(curves.threshold_table(rows, MODEL))
    ar = curves.areas(table, MODEL)
    best = curves.best_threshold(table, MODEL)
    classified = _with_model_threshold(spark, data_dir, rows).select(
        "model_id",
        F.when(F.col("positive"), 1.0).otherwise(-1.0).alias("true_class"),
        F.when(F.col("score") >= F.col("threshold"), 1.0).otherwise(-1.0).alias("predicted_class"),
    )
    acc = classification.weighted_metrics(classification.confusion(classified, MODEL), MODEL).select(
        "model_id", "accuracy")
    return ar.join(best, on="model_id").join(acc, on="model_id").select(
        "model_id",
        (F.col("positives") + F.col("negatives")).alias("n"),
        "positives", "negatives", "area_under_roc", "area_under_pr",
        "best_threshold", "best_f1", "accuracy",
    )


def metrics_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area per (model, caller source), to find sources a model serves badly."""
    rows = _evaluation_rows(spark, data_dir).withColumn("source_key", source_key(F.col("source")))
    keys = ["model_id", "source_key"]
    return curves.areas(curves.threshold_table(rows, keys), keys).select(
        *keys, (F.col("positives") + F.col("negatives")).alias("n"), "positives", "negatives", "area_under_roc"
    )


def daily_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area per model and UTC day the score was served, late outcomes included."""
    rows = _evaluation_rows(spark, data_dir).withColumn("day", utc_day(F.col("scored_at")))
    return daily_auc(rows)


def daily_auc(rows: DataFrame) -> DataFrame:
    keys = ["model_id", "day"]
    return curves.areas(curves.threshold_table(rows, keys), keys).select(
        *keys, (F.col("positives") + F.col("negatives")).alias("n"), "positives", "negatives", "area_under_roc"
    )


def approx_area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area per model from one small summary of its scores, without sorting them."""
    found = summaries.summarise(_evaluation_rows(spark, data_dir), MODEL)
    return found.select("model_id", summaries.area_under_roc().alias("area_under_roc"))


def store_daily_summaries(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write one summary of scores and outcomes per model and UTC day to ``path``, a new folder."""
    rows = _evaluation_rows(spark, data_dir).withColumn("day", utc_day(F.col("scored_at")))
    summaries.summarise(rows, ["model_id", "day"]).write.parquet(path)


def rolling_areas(daily: DataFrame, days: int) -> DataFrame:
    """ROC area and counts of each model over every day and the ``days - 1`` before it, from daily summaries alone.

    Only days with a summary of their own are reported.
    """
    ends = daily.select("model_id", F.col("day").alias("end"))
    spread = daily.withColumn("end", F.explode(F.sequence("day", F.date_add("day", days - 1))))
    found = summaries.merge(spread.join(ends, ["model_id", "end"]), ["model_id", "end"])
    return found.select(
        "model_id", F.col("end").alias("day"), (F.col("positives") + F.col("negatives")).alias("n"), "positives", "negatives",
        summaries.area_under_roc().alias("area_under_roc"),
    )


def rolling_area_under_roc(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Ranking quality of each model over the last 28 days, for every day."""
    path = path or work_folder(spark, "daily-summaries")
    store_daily_summaries(spark, data_dir, path)
    return rolling_areas(spark.read.parquet(path), 28)


QUANTILE_PROBS = [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate score quantiles per model (rank error well under 0.1% of n)."""
    rows = prediction_log_clean(spark, data_dir).where(finite_value(F.col("score")))
    q = rows.groupBy("model_id").agg(F.percentile_approx("score", QUANTILE_PROBS, 10_000).alias("qs"))
    probs = F.array(*[F.lit(p) for p in QUANTILE_PROBS])
    return q.select(
        "model_id", F.explode(F.arrays_zip(probs.alias("q"), F.col("qs").alias("score"))).alias("p")
    ).select("model_id", F.col("p.q").alias("q"), F.col("p.score").alias("score"))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count of served scores per model in bins of width 0.25, with the labelled count."""
    rows = prediction_log_clean(spark, data_dir).where(finite_value(F.col("score")))
    return rows.groupBy(
        "model_id",
        utc_day(F.col("scored_at")).alias("day"),
        F.floor(F.col("score") / 0.25).cast("bigint").alias("bin"),
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("label").alias("labelled"),
    )


CALIBRATION_BINS = 10


def calibration_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed positive share per score decile of each model, for threshold and calibration review.

    Bins are cut at approximate deciles of each model's evaluation scores
    (bin 0 lowest); each row holds the bin's score range, row count, mean
    score and share of positive outcomes.
    """
    rows = _evaluation_rows(spark, data_dir)
    binned = curves.binned_scores(rows.withColumn("raw", F.col("score")), MODEL, bins=CALIBRATION_BINS)
    return binned.groupBy("model_id", F.col("score").cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("raw").alias("min_score"),
        F.max("raw").alias("max_score"),
        F.avg("raw").alias("mean_score"),
        F.avg(F.col("positive").cast("double")).alias("positive_share"),
    )


def score_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability of each model's daily served scores against its first week.

    Uses every finite served score, labelled or not: drift of the input shows
    in the scores before outcomes arrive.  Ranges are the model's first-week
    deciles (see ``quadmargin.operators.drift``).
    """
    rows = prediction_log_clean(spark, data_dir).where(finite_value(F.col("score")))
    return drift.population_stability(
        rows.select("model_id", utc_day(F.col("scored_at")).alias("day"), "score"), MODEL
    )


def model_difference_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every two models, whether their areas under the ROC curve differ by more than chance.

    Models with fewer than two positives or two negatives are left out.  See ``curves.area_with_variance``.
    """
    areas = curves.area_with_variance(curves.threshold_table(_evaluation_rows(spark, data_dir), MODEL), MODEL)
    areas = checkpointed(areas, "areas")  # one row per model
    other = areas.select(F.col("model_id").alias("other_id"), F.col("area").alias("other_area"), F.col("variance").alias("other_variance"))
    both = areas.join(other, F.col("model_id") < F.col("other_id"))
    both = both.withColumn("difference", F.col("area") - F.col("other_area")).withColumn("std_error", F.sqrt(F.col("variance") + F.col("other_variance")))
    return both.select("model_id", "other_id", "area", "other_area", "difference", "std_error",
                       F.when(F.col("std_error") > 0, F.col("difference") / F.col("std_error")).alias("z"))
