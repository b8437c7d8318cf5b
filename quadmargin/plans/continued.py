"""A model that is kept up to date: each week's new examples first judge it, then train it further.

The state after every finished week is a row of the table at ``path``: weights, scaler, step number and results.  A job that
was stopped, or one that runs again when new weeks have arrived, reads only deliveries of weeks that are not finished.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadmargin.functions.columns import utc_day
from quadmargin.functions.linalg import bilinear_score
from quadmargin.operators import curves, descent, merge, prepare
from quadmargin.plans.training import GD_SETTINGS, D
from quadmargin.session import materialize, work_folder
from quadmargin.sources.model_store import path_exists
from quadmargin.sources.tables import read_table

STEPS_PER_WEEK = 10
WEEKS = (
    "week date, n bigint, steps int, area_under_roc double, objective double, intercept double, "
    "a array<double>, mean array<double>, std array<double>, scaler_rows bigint"
)


def week_of(time: Column) -> Column:
    """The Monday, in UTC, of the week of a timestamp."""
    return F.trunc(utc_day(time), "week")


def weekly_rows(deliveries: DataFrame) -> DataFrame:
    """``(week, y, x)``: usable single-vector examples of each week's deliveries, merged among themselves."""
    partials = merge.example_partials(deliveries).withColumn("week", week_of(F.col("ingested_at")))
    usable = prepare.validate_examples(merge.current_from_partials(partials, "week"), D, keep=("week",))
    return usable.where("reason is null and layout = 'quadratic'").select("week", "y", F.col("features").alias("x"))


def continue_training(deliveries: DataFrame, path: str, max_weeks: int | None = None) -> DataFrame:
    """Judge and train the model at ``path`` on every week of ``deliveries`` that it has not seen; returns all its weeks.

    Training starts with the first week that has two rows, whose statistics scale all weeks.  Run it when a week is over:
    what arrives for a finished week afterwards is not read.  ``max_weeks`` ends the job after that many weeks.
    """
    spark = deliveries.sparkSession
    done = spark.read.schema(WEEKS).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], WEEKS)
    last = done.orderBy(F.desc("week")).first()
    if last is not None:
        deliveries = deliveries.where(F.col("ingested_at") >= F.timestamp_micros(F.unix_date(F.date_add(F.lit(last.week), 7)).cast("long") * 86_400_000_000))
    folder = work_folder(spark, "weeks")
    fresh = weekly_rows(deliveries)
    fresh.write.partitionBy("week").parquet(folder)
    fresh = spark.read.schema(fresh.schema).parquet(folder)
    weeks = [(r["week"], r["count"]) for r in fresh.groupBy("week").count().orderBy("week").collect()]
    if last is None:
        state, stats = descent.FitResult(np.zeros((D, D)), 0.0), None
        weeks = weeks[next((i for i, (_, n) in enumerate(weeks) if n >= 2), len(weeks)) :]
    else:
        state = descent.FitResult(np.array(last.a).reshape(D, D), last.intercept, iterations=last.steps)
        stats = prepare.ScalerStats(last.scaler_rows, np.array(last.mean), np.array(last.std))
    for week, n in weeks[:max_weeks]:
        rows = fresh.where(F.col("week") == F.lit(week))
        stats = stats or prepare.fit_scaler(rows, D, "x")
        rows = materialize(rows.select("y", prepare.scale_vector(F.col("x"), stats).alias("x1")), "week")
        try:
            judged = rows.select(bilinear_score(F.col("x1"), F.col("x1"), state.A, state.b).alias("score"), (F.col("y") == 1.0).alias("positive"), F.lit(0).alias("g"))
            area = curves.areas(curves.threshold_table(judged, ["g"]), ["g"]).first()["area_under_roc"]
            start = descent.FitResult(state.A, state.b, iterations=state.iterations)
            # a tolerance of 0 never ends a week early
            state = descent.gradient_descent(rows, D, start=start, **{**GD_SETTINGS, "max_iter": state.iterations + STEPS_PER_WEEK, "tol": 0.0})
        finally:
            rows.unpersist()
        row = (week, n, state.iterations, area, state.final_objective(), float(state.b), state.A.ravel().tolist(), stats.mean.tolist(), stats.std.tolist(), stats.n)
        spark.createDataFrame([row], WEEKS).coalesce(1).write.mode("append").parquet(path)
    return spark.read.schema(WEEKS).parquet(path) if path_exists(spark, path) else done


def weekly_continued_training(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """How the model did on each week's new examples before it was trained on them, and where training left it."""
    weeks = continue_training(read_table(spark, data_dir, "examples"), path or work_folder(spark, "continued"))
    return weeks.select("week", "n", "steps", "area_under_roc", "objective", "intercept")
