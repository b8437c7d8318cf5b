"""Plan shapes that matter at scale: pruning, broadcasts, and no single-task windows."""

import re

from quadmargin.operators import curves
from quadmargin.plans import evaluation, examples, serving
from quadmargin.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_threshold_windows_are_split_by_range(spark, sf001):
    rows = curves.evaluation_rows(evaluation.prediction_log_clean(spark, sf001))
    plan = _plan(curves.threshold_table(rows, ["model_id"]))
    windows = re.findall(r"Window \[.*?\], \[([^\]]*)\], \[([^\]]*)\]", plan)
    by_score = [part for part, order in windows if "threshold" in order]
    # windows over scores are partitioned by the range as well as the model; others see one row per range
    assert by_score and all("range" in part for part in by_score), plan


def test_request_scoring_broadcasts_the_measured_model_table(spark, sf001):
    plan = _plan(serving.scored_requests(spark, sf001))
    assert "BroadcastHashJoin" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    models = read_table(spark, sf001, "models").select("model_id", "threshold")
    plan = models._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<model_id:bigint,threshold:double>" in plan


def test_top_k_is_cut_to_the_best_rows_before_the_shuffle(spark, sf001):
    plan = _plan(serving.top_scores_per_model(spark, sf001))
    # the plan reads from the result down: final cut, shuffle by model, first cut
    final, first = plan.index("100, Final"), plan.index("100, Partial")
    assert "Exchange hashpartitioning(model_id" in plan[final:first]


def test_merge_combines_on_the_map_side_before_each_shuffle(spark, sf001):
    plan = _plan(examples.current_rows(spark, sf001))
    # one shuffle per key level: (example_id, revision, ingested_at), then example_id
    assert plan.count("Exchange hashpartitioning(example_id") == 2
    assert plan.count("partial_max") >= 2 and "partial_min" in plan
