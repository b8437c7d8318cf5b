"""Replay of monthly retraining: each month's model is trained on what was known when the month began.

All deliveries are merged once.  An example's states are then merged over the months in which they arrived, so every
version of it is known with the months in which it was the current one.  A correction that comes later starts a new
version and leaves the earlier months alone.

The models of all months are trained together: each pass reads the examples once, and each model takes from them the
versions of its own month, scaled with its own statistics.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadmargin.functions.columns import utc_day
from quadmargin.functions.linalg import bilinear_score_from_columns
from quadmargin.operators import curves, descent, merge, prepare
from quadmargin.plans.training import GD_SETTINGS, D
from quadmargin.session import checkpointed, materialize
from quadmargin.sources.tables import read_table

ALWAYS = 1_000_000  # the month until which a version without a successor is the current one


def month_number(time: Column) -> Column:
    """Months since the year 0, in UTC."""
    day = utc_day(time)
    return F.year(day) * 12 + F.month(day) - 1


def example_versions(deliveries: DataFrame) -> DataFrame:
    """Every state of every example with the months ``known_from`` to ``known_until`` at whose beginning it was current.

    Two differing rows that tie make a conflict from their arrival on, and a conflict is no version.
    """
    arrived = merge.example_partials(deliveries, merge.TRAINING_PAYLOAD).withColumn("arrived", month_number(F.col("ingested_at")))
    monthly = arrived.groupBy("example_id", "arrived").agg(
        F.max(F.struct("revision", "ingested_at", "top")).alias("hi"), F.max(F.col("top.fp") != F.col("fp_lo")).alias("conflict"))
    order = Window.partitionBy("example_id").orderBy("arrived")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = monthly.select(
        "example_id", F.max("hi").over(so_far).alias("hi"), F.max("conflict").over(so_far).alias("conflict"),
        (F.col("arrived") + 1).alias("known_from"), F.coalesce(F.lead("arrived").over(order), F.lit(ALWAYS)).alias("known_until"),
    )
    return states.where("not conflict").select("example_id", "hi.top.source", "hi.top.label", "hi.top.features", "hi.top.event_time", "known_from", "known_until")


def quadratic_versions(deliveries: DataFrame) -> DataFrame:
    """Usable single-vector versions: ``y``, ``x``, the month ``happened``, and the months ``first`` to ``last`` that train on them."""
    usable = prepare.validate_examples(example_versions(deliveries), D, keep=("known_from", "known_until"))
    happened = month_number(F.col("event_time"))
    return usable.where("reason is null and layout = 'quadratic'").select(
        "y", F.col("features").alias("x"), happened.alias("happened"), F.greatest("known_from", happened + 1).alias("first"), F.col("known_until").alias("last"))


def _scaled(x: Column, mean: Column, std: Column) -> Column:
    centred = F.zip_with(x, mean, lambda v, m: v - m)
    return F.zip_with(centred, std, lambda v, s: F.when(s > 0, v / s).otherwise(0.0))


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per month with examples and at least two known before it: how well a model trained at its beginning does."""
    rows = checkpointed(quadratic_versions(read_table(spark, data_dir, "examples")), "versions")
    judged = rows.where(F.col("last") == ALWAYS).withColumn("month", F.col("happened"))
    months = judged.select("month").distinct()  # a model for each, so few
    newest = F.lit(months.agg(F.max("month")).first()[0])
    known = rows.where((F.col("first") <= F.least("last", newest))).withColumn("month", F.explode(F.sequence("first", F.least("last", newest))))
    known = known.join(months, "month")
    statistics = known.groupBy("month").agg(
        F.count("*").alias("n_train"), F.array(*[F.avg(F.col("x")[i]) for i in range(D)]).alias("mean"),
        F.array(*[F.coalesce(F.stddev_samp(F.col("x")[i]), F.lit(0.0)) for i in range(D)]).alias("std"),
    ).where("n_train >= 2").collect()
    scale = {r["month"]: (np.array(r["mean"]), np.array(r["std"])) for r in statistics}
    if not scale:
        return spark.createDataFrame([], RESULT)

    def of_month(columns: dict, month: int) -> tuple[np.ndarray, np.ndarray]:
        mine = (columns["first"] <= month) & (month <= columns["last"])
        mean, std = scale[month]
        return columns["y"][mine], np.where(std > 0, (columns["x"][mine] - mean) / np.where(std > 0, std, 1.0), 0.0)

    train = materialize(rows.where(F.col("first") <= F.col("last")).select("y", "x", "first", "last"), packed=True)
    try:
        fits = descent.shared_gradient_descent(train, D, sorted(scale), view=of_month, **GD_SETTINGS)
    finally:
        train.unpersist()
    models = spark.createDataFrame(
        [(r["month"], r["n_train"], r["mean"], r["std"], fits[r["month"]].A.ravel().tolist(), fits[r["month"]].b) for r in statistics],
        "month int, n_train bigint, mean array<double>, std array<double>, a array<double>, b double")

    def scored(examples: DataFrame) -> DataFrame:
        x = _scaled(F.col("x"), F.col("mean"), F.col("std"))
        found = examples.join(models, "month").withColumn("x", x)
        score = bilinear_score_from_columns(F.col("x"), F.col("x"), F.col("a"), F.col("b"), F.lit(D))
        return found.select("month", "n_train", score.alias("score"), (F.col("y") == 1.0).alias("positive"))

    test = checkpointed(scored(judged), "month scores")
    area = curves.areas(curves.threshold_table(test, ["month"]), ["month"]).select("month", "area_under_roc")
    best = curves.best_threshold(curves.threshold_table(scored(known), ["month"]), ["month"]).select("month", F.col("best_threshold").alias("threshold"))
    above, positive = (F.col("score") >= F.col("threshold")).cast("long"), F.col("positive").cast("long")
    f1 = 2.0 * F.sum(above * positive) / F.greatest(F.sum(above + positive), F.lit(1))
    counts = test.join(best, "month").groupBy("month", "n_train", "threshold").agg(F.count("*").alias("n_test"), f1.alias("test_f1"))
    return counts.join(area, "month").select(
        F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("month"),
        "n_train", "n_test", "area_under_roc", "threshold", "test_f1")


RESULT = "month date, n_train bigint, n_test bigint, area_under_roc double, threshold double, test_f1 double"
