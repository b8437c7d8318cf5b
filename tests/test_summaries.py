"""Areas from merged score summaries against exact ones."""

import pytest
from pyspark.sql import functions as F

from quadmargin.operators import curves, summaries
from quadmargin.plans import evaluation


def test_summaries_are_near_the_exact_area(spark):
    rows = spark.range(60_000).select(
        (F.col("id") % 3).alias("g"), (F.col("id") % 7).alias("day"), (F.xxhash64("id") % 5 == 0).alias("positive"),
        F.round(F.randn(3) + F.when(F.xxhash64("id") % 5 == 0, 1.0).otherwise(0.0), 2).alias("score")).cache()
    exact = {r.g: r.area_under_roc for r in curves.areas(curves.threshold_table(rows, ["g"]), ["g"]).collect()}
    parts = summaries.summarise(rows, ["g", "day"])
    for order in (F.col("day"), -F.col("day")):
        found = summaries.merge(parts.orderBy(order), ["g"]).select("g", summaries.area_under_roc().alias("area")).collect()
        assert {r.g: r.area for r in found} == pytest.approx(exact, rel=0.01)


def test_small_groups_are_exact(spark):
    rows = [("a", 1.0, True), ("a", 1.0, False), ("a", 0.5, False), ("a", 0.1, True), ("b", 1.0, True), ("c", 1.0, False), ("d", -2.0, True), ("d", -3.0, False)]
    df = spark.createDataFrame(rows, "g string, score double, positive boolean")
    found = {r[0]: r[1] for r in summaries.summarise(df, ["g"]).select("g", summaries.area_under_roc()).collect()}
    assert found == pytest.approx({"a": 0.375, "b": 1.0, "c": 0.0, "d": 1.0})


def test_rolling_areas_equal_the_exact_ones(spark, sf0001):
    found = {(r.model_id, r.day): r for r in evaluation.rolling_area_under_roc(spark, sf0001).collect()}
    rows = evaluation._evaluation_rows(spark, sf0001).withColumn("day", F.to_date("scored_at"))
    ends = rows.select("model_id", F.col("day").alias("end")).distinct()
    spread = rows.withColumn("end", F.explode(F.sequence("day", F.date_add("day", 27)))).join(ends, ["model_id", "end"])
    exact = curves.areas(curves.threshold_table(spread, ["model_id", "end"]), ["model_id", "end"]).collect()
    assert set(found) == {(r.model_id, r.end) for r in exact}
    for r in exact:
        got = found[r.model_id, r.end]
        assert (got.positives, got.negatives, got.n) == (r.positives, r.negatives, r.positives + r.negatives)
        assert got.area_under_roc == pytest.approx(r.area_under_roc, rel=0.01, abs=1e-12)
