"""Tables that jobs write: reading them back, repeating a run, and applying later deliveries."""

import itertools
import math
import tempfile

from pyspark.sql import functions as F

from quadmargin.operators import models
from quadmargin.plans import examples, serving
from quadmargin.sources.tables import read_table


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_scored_requests_are_partitioned_by_date_and_repeat_runs_add_nothing(spark, odd):
    path = tempfile.mkdtemp() + "/scored"
    first = _rows(serving.score_requests_batch(spark, odd, path))
    written = spark.read.parquet(path)
    assert "request_date" in written.columns and written.count() == len(first)
    assert first == _rows(serving.scored_requests(spark, odd))
    assert _rows(serving.score_requests_batch(spark, odd, path)) == first
    assert spark.read.parquet(path).count() == len(first)


def test_a_changed_request_replaces_its_row(spark, sf0001):
    path = tempfile.mkdtemp() + "/scored"
    scored = serving.scored_requests(spark, sf0001)
    serving.upsert_scored_requests(scored, path)
    one = scored.agg(F.min("request_id")).first()[0]
    later = scored.where(F.col("request_id") == one).withColumns(
        {"status": F.lit("conflict"), "requested_at": F.lit(None).cast("timestamp")})
    serving.upsert_scored_requests(later, path)
    table = serving.scored_requests_table(spark, path)
    assert table.count() == scored.count()
    assert table.where(F.col("request_id") == one).first().status == "conflict"


def test_later_deliveries_are_upserts(spark, odd):
    path = tempfile.mkdtemp() + "/examples"
    deliveries = read_table(spark, odd, "examples")
    early = F.col("ingested_at") < F.lit("2026-08-15").cast("timestamp")
    examples.upsert_examples(deliveries.where(early), path)
    examples.upsert_examples(deliveries.where(~early), path)
    want = _rows(examples.current_rows(spark, odd))
    assert _rows(examples.current_examples_table(spark, path)) == want
    assert _rows(examples.examples_current(spark, odd, path)) == want  # everything once more


def test_validation_writes_a_clean_and_a_quarantine_table(spark, odd):
    path = tempfile.mkdtemp() + "/validated"
    found = examples.validate_examples(spark, odd, path)
    assert _rows(found) == _rows(examples.validated_rows(spark, odd))
    clean, bad = spark.read.parquet(f"{path}/table=clean"), spark.read.parquet(f"{path}/table=quarantine")
    assert clean.where("reason is not null").isEmpty() and bad.where("reason is null").isEmpty()
    assert clean.count() + bad.count() == found.count() and bad.count() > 0


def test_explanations_of_a_worked_example(spark):
    rows = spark.createDataFrame(
        [(1, "quadratic", [1.0, 2.0], [1.0, 2.0]), (2, "paired", [1.0, 2.0], [0.0, 1.0]), (3, None, None, None)],
        "request_id long, layout string, x1 array<double>, x2 array<double>",
    ).withColumns({"d": F.lit(2), "a_flat": F.array(*[F.lit(float(v)) for v in (1, 2, 3, 4)])})
    found = sorted(map(tuple, models.largest_contributions(rows, 3).collect()))
    assert found == [(1, 1, 1, 1, 16.0), (1, 2, 0, 1, 10.0), (1, 3, 0, 0, 1.0), (2, 1, 1, 1, 8.0), (2, 2, 0, 1, 2.0)]


def test_all_contributions_and_the_intercept_add_up_to_the_score(spark, sf0001):
    dense = serving.scaled_models(spark, sf0001)
    matched = models.match_models(serving.distinct_requests(spark, sf0001), dense)
    sums = models.largest_contributions(matched, 1000).groupBy("request_id").agg(F.sum("contribution").alias("sum"))
    rows = serving.scaler_saved_scoring(spark, sf0001).where("score is not null").join(sums, "request_id", "left")
    found = rows.join(dense.select("model_id", "b"), "model_id").collect()
    assert found and all(math.isclose(r.score, (r["sum"] or 0.0) + r.b, rel_tol=1e-9, abs_tol=1e-6) for r in found)


def test_shadow_comparison_equals_scoring_with_the_other_model(spark, sf0001):
    dense, requests = serving.scaled_models(spark, sf0001), serving.distinct_requests(spark, sf0001)
    served = {r.request_id: r for r in models.score_against_models(requests, dense).where("status = 'ok'").collect()}
    kinds = {r.model_id: (r.layout, r.num_features) for r in read_table(spark, sf0001, "models").collect()}
    found = {(r.model_id, r.candidate_id): r for r in serving.shadow_score_comparison(spark, sf0001).collect()}
    assert found and all(kinds[a] == kinds[b] and a != b for a, b in found)
    for a, b in itertools.islice(sorted(found), 2):
        swapped = requests.where(F.col("model_id") == a).withColumn("model_id", F.lit(b).cast("long"))
        other = [r for r in models.score_against_models(swapped, dense).where("status = 'ok'").collect() if r.request_id in served]
        pairs = [(served[r.request_id].prediction == 1.0, r.prediction == 1.0) for r in other]
        r = found[a, b]
        assert (r.requests, r.both_positive, r.only_model, r.only_candidate, r.both_negative) == (
            len(pairs), pairs.count((True, True)), pairs.count((True, False)), pairs.count((False, True)), pairs.count((False, False)))
        mean = sum(r.score - served[r.request_id].score for r in other) / len(other)
        assert math.isclose(r.mean_difference, mean, rel_tol=1e-9, abs_tol=1e-9)
