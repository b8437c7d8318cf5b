"""The three streaming jobs: current examples, scored requests, daily model metrics.

Each job has a ``start``-style function that takes input and output folders
(for production use) and a ``(spark, data_dir)`` entry that runs the stream
over one data folder into a fresh work folder and returns the final table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadmargin.functions.columns import utc_day
from quadmargin.operators import curves, merge, models
from quadmargin.plans import evaluation, serving
from quadmargin.plans.examples import current_examples_table
from quadmargin.plans.serving import scored_requests_table
from quadmargin.session import work_folder
from quadmargin.sources.tables import stream_table

LOG_STATE = (
    "prediction_id bigint, "
    "hi struct<model_id:bigint, source:string, score:double, scored_at:timestamp>, "
    "lo struct<model_id:bigint, source:string, score:double, scored_at:timestamp>, "
    "label_max double, label_min double, labeled_at timestamp"
)


# ------------------------------------------------------------ examples

def run_stream(changes: DataFrame, handle_batch: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand over every key whose merged state changes, micro-batch by micro-batch, until nothing more is available.

    ``changes`` is a streaming aggregate.  Its state lives in Spark's state store under ``checkpoint``, so a restart
    continues after the last committed batch, and a batch that failed half-way runs again with the same input, state and
    number.  ``trigger(availableNow=True)`` keeps the source's batch limits, so a long backlog is cut into bounded batches.
    """
    query = (
        changes.writeStream.outputMode("update").foreachBatch(handle_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_examples_current(spark: SparkSession, source_dir: str, state_path: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> None:
    """Upsert every micro-batch of ``examples`` into the current-examples table at ``state_path``.

    The table is plain Parquet to which changed states are appended.  Reading it merges them, and a state that was written
    twice changes nothing.
    """
    changes = merge.example_partials(stream_table(spark, source_dir, "examples", max_files_per_trigger))
    run_stream(changes, lambda df, _: df.write.mode("append").parquet(state_path), checkpoint)


def streaming_examples_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the examples stream over ``data_dir`` into a new work folder; return the final table."""
    root = work_folder(spark, "stream-examples")
    stream_examples_current(spark, data_dir, f"{root}/state", f"{root}/checkpoint")
    return current_examples_table(spark, f"{root}/state")


# ------------------------------------------------------------ requests

def stream_score_requests(spark: SparkSession, source_dir: str, model_dir: str, output_path: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Score requests per micro-batch; each batch writes the rows of the request ids it touched.

    A retry or a conflicting copy in a later batch changes its request's state, and so its row.
    """
    dense = serving.dense_models(spark, model_dir)

    def handle(changed: DataFrame, batch_id: int) -> None:
        scored = models.score_against_models(merge.requests_from_partials(changed), dense)
        scored.write.mode("overwrite").parquet(f"{output_path.rstrip('/')}/batch_id={batch_id}")

    run_stream(merge.request_partials(stream_table(spark, source_dir, "score_requests", max_files_per_trigger)), handle, checkpoint)


def streaming_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the request stream over ``data_dir`` with its stored models; return the scored table."""
    root = work_folder(spark, "stream-requests")
    stream_score_requests(spark, data_dir, data_dir, f"{root}/output", f"{root}/checkpoint")
    return scored_requests_table(spark, f"{root}/output")


# ------------------------------------------------------- daily metrics

def stream_daily_metrics(spark: SparkSession, source_dir: str, state_path: str, output_path: str,
                         checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Maintain per (model_id, day) ROC areas from the prediction log stream.

    A batch appends its changed prediction states, finds the (model, day) groups its
    predictions belong to, re-merges all states of those groups' predictions
    and recomputes only those groups.  A late outcome therefore updates the
    day its score was served.
    """
    def handle(df: DataFrame, batch_id: int) -> None:
        df.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(state_path)
        written = spark.read.schema(f"{LOG_STATE}, batch long").parquet(state_path)
        changed, history = written.where(F.col("batch") == batch_id).select("prediction_id").distinct(), written.drop("batch")
        clean = merge.clean_log_from_partials(merge.merge_log_partials(history)).withColumn(
            "day", utc_day(F.col("scored_at"))
        )
        # every (model, day) that any copy of a touched prediction names may change
        touched = history.join(changed, on="prediction_id", how="left_semi")
        groups = touched.select(
            F.col("hi.model_id").alias("model_id"), utc_day(F.col("hi.scored_at")).alias("day")
        ).unionByName(touched.select(
            F.col("lo.model_id").alias("model_id"), utc_day(F.col("lo.scored_at")).alias("day")
        )).distinct()
        rows = curves.evaluation_rows(clean).join(groups, on=["model_id", "day"], how="left_semi")
        daily = evaluation.daily_auc(rows)
        # groups with no evaluation row left (for example after a conflict) get an empty marker
        empty = groups.join(daily.select("model_id", "day"), on=["model_id", "day"], how="left_anti").select(
            "model_id", "day", F.lit(None).cast("bigint").alias("n"), F.lit(None).cast("bigint").alias("positives"),
            F.lit(None).cast("bigint").alias("negatives"), F.lit(None).cast("double").alias("area_under_roc"),
        )
        daily.unionByName(empty).write.mode("overwrite").parquet(f"{output_path.rstrip('/')}/batch_id={batch_id}")

    run_stream(merge.log_partials(stream_table(spark, source_dir, "prediction_log", max_files_per_trigger)), handle, checkpoint)


def daily_metrics_table(spark: SparkSession, output_path: str) -> DataFrame:
    """Latest metrics row per (model_id, day); groups that lost all their rows are dropped."""
    out = spark.read.schema(
        "model_id bigint, day date, n bigint, positives bigint, negatives bigint, area_under_roc double, batch_id bigint"
    ).parquet(output_path)
    latest = out.groupBy("model_id", "day").agg(
        F.max(F.struct("batch_id", "n", "positives", "negatives", "area_under_roc")).alias("r")
    )
    return latest.where(F.col("r.n").isNotNull()).select(
        "model_id", "day", "r.n", "r.positives", "r.negatives", "r.area_under_roc"
    )


def streaming_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the prediction-log stream over ``data_dir``; return the daily metrics table."""
    root = work_folder(spark, "stream-daily")
    stream_daily_metrics(spark, data_dir, f"{root}/state", f"{root}/output", f"{root}/checkpoint")
    return daily_metrics_table(spark, f"{root}/output")
