"""Every job that has reference SQL returns the same rows as DuckDB, on the
regular tables and on the copy with nulls, repeats and conflicting keys."""

import pytest

from quadmargin.plans import evaluation, examples, reference_sql, serving, training
from tests.compare import assert_same_rows

JOBS = {
    "examples_current": (examples.examples_current, ["example_id"]),
    "validate_examples": (examples.validate_examples, ["example_id"]),
    "quarantine_summary": (examples.quarantine_summary, ["source_key", "reason"]),
    "label_balance_by_source": (examples.label_balance_by_source, ["source_key", "layout"]),
    "feature_layout": (examples.feature_layout, ["example_id"]),
    "infer_num_features": (examples.infer_num_features, ["rows"]),
    "train_test_split": (examples.train_test_split, ["example_id"]),
    "scaler_fit": (examples.scaler_fit, ["pos"]),
    "scaler_transform": (examples.scaler_transform, ["example_id"]),
    "labeled_pairs": (examples.labeled_pairs, ["pair_id"]),
    "hinge_loss": (training.hinge_loss, ["model_id", "example_id"]),
    "objective": (training.objective, ["model_id"]),
    "gradient_quadratic": (training.gradient_quadratic, ["model_id", "term", "i", "j"]),
    "gradient_paired": (training.gradient_paired, ["model_id", "term", "i", "j"]),
    "gradient_damped": (training.gradient_damped, ["model_id", "term", "i", "j"]),
    "score_paired": (serving.score_paired, ["model_id", "pair_id"]),
    "model_save_load": (serving.model_save_load, ["model_id", "term", "i", "j"]),
    "score_requests_batch": (serving.score_requests_batch, ["request_id"]),
    "score_quadratic": (serving.score_quadratic, ["request_id"]),
    "top_scores_per_model": (serving.top_scores_per_model, ["model_id", "rank"]),
    "request_status_summary": (serving.request_status_summary, ["model_id", "day", "status"]),
    "prediction_log_clean": (evaluation.prediction_log_clean, ["prediction_id"]),
    "classify_threshold": (evaluation.classify_threshold, ["prediction_id"]),
    "confusion_matrix": (evaluation.confusion_matrix, ["model_id", "true_class", "predicted_class"]),
    "accuracy": (evaluation.accuracy, ["model_id"]),
    "weighted_recall": (evaluation.weighted_recall, ["model_id"]),
    "weighted_precision": (evaluation.weighted_precision, ["model_id"]),
    "weighted_f1": (evaluation.weighted_f1, ["model_id"]),
    "weighted_tpr": (evaluation.weighted_tpr, ["model_id"]),
    "weighted_fpr": (evaluation.weighted_fpr, ["model_id"]),
    "classification_report": (evaluation.classification_report, ["model_id"]),
    "score_thresholds": (evaluation.score_thresholds, ["model_id", "threshold"]),
    "precision_by_threshold": (evaluation.precision_by_threshold, ["model_id", "threshold"]),
    "recall_by_threshold": (evaluation.recall_by_threshold, ["model_id", "threshold"]),
    "f1_by_threshold": (evaluation.f1_by_threshold, ["model_id", "threshold"]),
    "best_threshold": (evaluation.best_threshold, ["model_id"]),
    "pr_curve": (evaluation.pr_curve, ["model_id", "point_index"]),
    "roc_curve": (evaluation.roc_curve, ["model_id", "point_index"]),
    "area_under_pr": (evaluation.area_under_pr, ["model_id"]),
    "area_under_roc": (evaluation.area_under_roc, ["model_id"]),
    "metrics_by_model": (evaluation.metrics_by_model, ["model_id"]),
    "metrics_by_source": (evaluation.metrics_by_source, ["model_id", "source_key"]),
    "daily_auc_by_model": (evaluation.daily_auc_by_model, ["model_id", "day"]),
    "score_histogram": (evaluation.score_histogram, ["model_id", "day", "bin"]),
}


def test_every_reference_query_has_a_job():
    assert set(JOBS) == set(reference_sql.BY_QUERY)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, sf001, name):
    job, key = JOBS[name]
    assert_same_rows(job(spark, sf001), sf001, reference_sql.BY_QUERY[name], key, tol=1e-7)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    job, key = JOBS[name]
    assert_same_rows(job(spark, odd), odd, reference_sql.BY_QUERY[name], key, tol=1e-7)
