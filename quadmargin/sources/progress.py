"""Progress of long fits: every saved state is one row of a Parquet folder, so a stopped fit can go on from the newest.

A row appears as a whole or not at all, and saving a state twice does no harm.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadmargin.operators.descent import FitResult, gradient_descent
from quadmargin.sources.model_store import path_exists

SCHEMA = "steps int, weights array<double>, history array<double>, stop_reason string, n long"


def save_state(spark: SparkSession, path: str, state: FitResult) -> None:
    """Append the state of a fit to the folder ``path``."""
    row = (state.iterations, [*state.A.ravel().tolist(), float(state.b)], [float(v) for v in state.objective_history], state.stop_reason, state.n)
    spark.createDataFrame([row], SCHEMA).coalesce(1).write.mode("append").parquet(path)


def latest_state(spark: SparkSession, path: str) -> FitResult | None:
    """The state with the most steps at ``path``, or null when nothing was saved there."""
    if not path_exists(spark, path):
        return None
    row = spark.read.schema(SCHEMA).parquet(path).orderBy(F.desc("steps")).first()
    if row is None:
        return None
    d = int(len(row.weights) ** 0.5)
    return FitResult(np.array(row.weights[:-1]).reshape(d, d), row.weights[-1], row.history, row.steps, row.stop_reason, row.n)


def resumable_descent(
    rows: DataFrame, d: int, path: str, save_every: int = 10, after_step: Callable[[FitResult], None] | None = None, **settings,
) -> FitResult:
    """``gradient_descent`` that saves its state at ``path`` every few steps and starts from the newest one found there.

    Use a new ``path`` for other rows or settings.
    """
    spark = rows.sparkSession

    def keep(state: FitResult) -> None:
        if state.iterations % save_every == 0 or state.stop_reason != "max_iter":
            save_state(spark, path, state)
        if after_step:
            after_step(state)

    return gradient_descent(rows, d, start=latest_state(spark, path), after_step=keep, **settings)
