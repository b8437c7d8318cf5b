"""Jobs that use the stored models: coefficients, request scoring and its summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadmargin.functions.columns import utc_day
from quadmargin.functions.linalg import bilinear_score_from_columns
from quadmargin.operators import merge, models, prepare
from quadmargin.operators.blocks import with_every_model
from quadmargin.session import work_folder
from quadmargin.sources import model_store
from quadmargin.sources.model_store import path_exists
from quadmargin.sources.tables import read_table

TOP_K = 100  # requests kept per model in the review report


def dense_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.dense_models(read_table(spark, data_dir, "models"), read_table(spark, data_dir, "model_terms"))


def model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored model as one row: dense matrix, intercept, symmetry and Frobenius norm."""
    dm = dense_models(spark, data_dir)
    d = F.col("d")
    matrix = F.transform(
        F.sequence(F.lit(0), d - 1), lambda i: F.slice(F.col("a_flat"), i * d + 1, d)
    )
    transposed = F.transform(
        F.sequence(F.lit(0), d * d - 1),
        lambda k: F.element_at(F.col("a_flat"), (k % d) * d + F.floor(k / d).cast("int") + 1),
    )
    return dm.select(
        "model_id",
        F.when(d > 0, matrix).alias("matrix"),
        F.col("b").alias("intercept"),
        (F.col("a_flat") == transposed).alias("symmetric"),
        F.sqrt(F.aggregate(F.col("a_flat"), F.lit(0.0), lambda acc, v: acc + v * v)).alias("frobenius"),
        "stored_entries",
    )


def distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.distinct_requests(read_table(spark, data_dir, "score_requests"))


def scored_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct request scored with the model it names and classified at that model's threshold."""
    return models.score_against_models(distinct_requests(spark, data_dir), dense_models(spark, data_dir))


SCORED = (
    "request_id bigint, model_id bigint, layout string, score double, prediction double, status string, "
    "requested_at timestamp, batch_id bigint"
)


def scored_requests_table(spark: SparkSession, path: str) -> DataFrame:
    """One scored row per request_id of the table at ``path``: the row of the latest batch that wrote it."""
    rows = spark.read.schema(SCORED).parquet(path)
    others = [c for c in rows.columns if c not in ("request_id", "batch_id", "request_date")]
    latest = rows.groupBy("request_id").agg(F.max(F.struct("batch_id", *others)).alias("r"))
    return latest.select("request_id", *[f"r.{c}" for c in others])


def upsert_scored_requests(scored: DataFrame, path: str) -> None:
    """Add scored requests to the table at ``path``, which is partitioned by request date.

    Only rows that are new or differ from the table's are written, as a later batch, so a second run adds nothing
    and no written file is ever replaced.
    """
    spark, batch = scored.sparkSession, 0
    if path_exists(spark, path):
        batch = (spark.read.schema(SCORED).parquet(path).agg(F.max("batch_id")).first()[0] or 0) + 1
        scored = scored.subtract(scored_requests_table(spark, path))
    rows = scored.withColumns({"batch_id": F.lit(batch).cast("long"), "request_date": utc_day(F.col("requested_at"))})
    # ranges give a busy day several files and a quiet one a single file
    rows.repartitionByRange("request_date", "request_id").write.mode("append").partitionBy("request_date").parquet(path)


def score_requests_batch(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Score all requests into the table at ``path`` (by default a new one under the checkpoint root) and read it."""
    path = path or work_folder(spark, "scored-requests")
    upsert_scored_requests(scored_requests(spark, data_dir), path)
    return scored_requests_table(spark, path)


def scaled_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored models with the scaler statistics that their vectors need."""
    return models.with_scalers(
        dense_models(spark, data_dir), read_table(spark, data_dir, "models"), read_table(spark, data_dir, "model_scalers"))


def scaler_saved_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests as ``scored_requests`` does, after scaling each vector by its model's stored statistics."""
    return models.score_against_models(distinct_requests(spark, data_dir), scaled_models(spark, data_dir))


def score_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three feature interactions that moved the score of each request most."""
    return models.largest_contributions(models.match_models(distinct_requests(spark, data_dir), scaled_models(spark, data_dir)), 3)


def shadow_score_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often another model of the same layout and size would have classified a model's requests differently.

    Each request meets only the models that could replace the one it names, and the counts are summed before the
    shuffle.
    """
    dense = scaled_models(spark, data_dir)
    requests = distinct_requests(spark, data_dir).withColumn("vector", F.col("features"))
    served = models.score_against_models(requests, dense).where("status = 'ok'")
    kinds = read_table(spark, data_dir, "models").select("model_id", "layout", "num_features")
    swaps = kinds.join(kinds.withColumnRenamed("model_id", "candidate_id"), ["layout", "num_features"]).where("model_id <> candidate_id")
    asked = served.join(swaps.select("model_id", "candidate_id"), "model_id").select(
        "request_id", F.col("candidate_id").alias("model_id"), F.col("vector").alias("features"), "requested_at", F.lit(False).alias("conflict"),
        F.col("model_id").alias("named_id"), F.col("score").alias("named_score"), (F.col("prediction") == 1.0).alias("named_positive"),
    )
    both = models.score_against_models(asked, dense).where("status = 'ok'").withColumn("positive", F.col("prediction") == 1.0)
    return both.groupBy(F.col("named_id").alias("model_id"), F.col("model_id").alias("candidate_id")).agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("named_positive") & F.col("positive")).alias("both_positive"),
        F.count_if(F.col("named_positive") & ~F.col("positive")).alias("only_model"),
        F.count_if(~F.col("named_positive") & F.col("positive")).alias("only_candidate"),
        F.count_if(~F.col("named_positive") & ~F.col("positive")).alias("both_negative"),
        F.avg(F.col("score") - F.col("named_score")).alias("mean_difference"),
    )


def score_quadratic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw score xᵀAx + b of requests whose vector length equals their model's d."""
    return scored_requests(spark, data_dir).where(F.col("layout") == "quadratic").select(
        "request_id", "model_id", "score"
    )


def score_paired(spark: SparkSession, data_dir: str) -> DataFrame:
    """x1ᵀAx2 + b of every usable labelled pair under every stored four-feature paired model."""
    pairs = prepare.labeled_pairs(read_table(spark, data_dir, "pair_examples"), 4).where("usable")
    dm = dense_models(spark, data_dir).where((F.col("layout") == "paired") & (F.col("d") == 4))
    joined = with_every_model(pairs.select("pair_id", "x1", "x2"), dm.select("model_id", "d", "a_flat", "b"))
    return joined.select(
        "model_id", "pair_id",
        bilinear_score_from_columns(F.col("x1"), F.col("x2"), F.col("a_flat"), F.col("b"), F.col("d")).alias("score"),
    )


def top_scores_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 highest-scoring distinct requests of each model (score desc, request_id asc).

    Spark keeps the best 100 of each model before the shuffle, so a model with most of the requests is no burden.
    """
    scored = scored_requests(spark, data_dir).where(F.col("score").isNotNull())
    w = Window.partitionBy("model_id").orderBy(F.desc("score"), F.asc("request_id"))
    return scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= TOP_K).select(
        "model_id", "rank", "request_id", "score"
    )


def request_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count of request outcomes per model, with how many were classified positive."""
    return scored_requests(spark, data_dir).groupBy(
        "model_id", utc_day(F.col("requested_at")).alias("day"), "status"
    ).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("prediction") == 1.0, 1)).alias("positives"),
    )


def model_save_load(spark: SparkSession, data_dir: str, path: str | None = None, overwrite: bool = False) -> DataFrame:
    """Save every stored model densely to its own folder, then load all folders back.

    ``path`` defaults to a new folder under the checkpoint root.  Writing into
    an existing folder is refused unless ``overwrite`` is set.
    """
    target = path or work_folder(spark, "models")
    model_store.save_models(dense_models(spark, data_dir), target, overwrite=overwrite)
    return model_store.load_models(spark, target).select(
        "model_id", "term", "i", "j", "value", "layout", "threshold"
    )
