"""Jobs over the raw ``examples`` deliveries: merge, validate, split, scale, summarise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadmargin.operators import merge, prepare
from quadmargin.session import work_folder
from quadmargin.sources.tables import read_table

D = 5  # length of one observation vector in the examples table


EXAMPLE_STATE = (
    "example_id bigint, revision int, ingested_at timestamp, "
    "top struct<fp:struct<h1:bigint, h2:bigint>, source:string, label:double, features:array<double>, "
    "event_time:timestamp, meta:string>, "
    "fp_lo struct<h1:bigint, h2:bigint>, min_source_key string"
)

def current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per example_id: highest revision, then latest ingested_at.

    Exact replays collapse; corrections replace older revisions; an example
    with two differing rows tied on (revision, ingested_at) is a conflict and
    is left out (see ``example_conflicts``).  Values pass through unvalidated.
    """
    current, _ = merge.current_examples(read_table(spark, data_dir, "examples"))
    return current


def current_examples_table(spark: SparkSession, path: str) -> DataFrame:
    """The current-examples table: all states written to ``path``, merged, conflicts left out."""
    states = spark.read.schema(EXAMPLE_STATE).parquet(path)
    return merge.current_from_partials(merge.merge_example_partials(states))


def upsert_examples(deliveries: DataFrame, path: str) -> None:
    """Apply deliveries to the current-examples table at ``path``; applying them again changes nothing."""
    merge.example_partials(deliveries).write.mode("append").parquet(path)


def examples_current(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Upsert all deliveries into the table at ``path`` (by default a new one under the checkpoint root) and read it.

    The streaming job keeps the same table; its rows are those of ``current_rows``.
    """
    path = path or work_folder(spark, "examples")
    upsert_examples(read_table(spark, data_dir, "examples"), path)
    return current_examples_table(spark, path)


def example_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Example ids with two differing deliveries tied on (revision, ingested_at), listed apart."""
    _, conflicts = merge.current_examples(read_table(spark, data_dir, "examples"))
    return conflicts


def validated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current examples with a standard label ``y``, a layout and the reason a row is unusable."""
    state = merge.example_partials(read_table(spark, data_dir, "examples"), merge.TRAINING_PAYLOAD)
    return prepare.validate_examples(merge.current_from_partials(state), D)


def usable_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated rows with no reason."""
    return validated_rows(spark, data_dir).where(F.col("reason").isNull())


def validate_examples(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write usable rows to ``path/table=clean`` and the others to ``path/table=quarantine``; read both.

    One pass writes both tables.  ``path`` must be new; by default it is a folder under the checkpoint root.
    """
    path = path or work_folder(spark, "validated-examples")
    rows = validated_rows(spark, data_dir)
    table = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    rows.withColumn("table", table).write.partitionBy("table").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable examples per (source_key, reason), merge conflicts included."""
    state = merge.example_partials(read_table(spark, data_dir, "examples"))
    validated = prepare.validate_examples(merge.current_from_partials(state), D)
    bad = validated.where(F.col("reason").isNotNull()).select("example_id", "source_key", "reason")
    conflicts = merge.conflicts_from_partials(state).select(
        "example_id", "source_key", F.lit("conflict").alias("reason")
    )
    # an example is either current (validated) or a conflict, never both
    return bad.unionByName(conflicts).groupBy("source_key", "reason").agg(
        F.count(F.lit(1)).alias("rows")
    )


def label_balance_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance of usable examples per (source_key, layout)."""
    return usable_examples(spark, data_dir).groupBy("source_key", "layout").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("y") == 1.0, 1).otherwise(0)).cast("long").alias("positives"),
        F.sum(F.when(F.col("y") == -1.0, 1).otherwise(0)).cast("long").alias("negatives"),
    ).withColumn("positive_share", F.col("positives") / F.col("rows"))


def feature_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable example's vector cut into the pair ``(x1, x2)`` that the score uses."""
    return prepare.feature_layout(usable_examples(spark, data_dir), D)


def infer_num_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """d from the usable vectors when they all have one length, else null."""
    return prepare.infer_num_features(usable_examples(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible 70/30 split of usable examples by a hash of example_id."""
    return prepare.with_split(usable_examples(spark, data_dir), "example_id").select("example_id", "u", "split")


def split_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable examples with their split columns."""
    return prepare.with_split(usable_examples(spark, data_dir), "example_id")


def fit_example_scaler(spark: SparkSession, data_dir: str) -> prepare.ScalerStats:
    train = split_examples(spark, data_dir).where(
        (F.col("split") == "train") & (F.col("layout") == "quadratic")
    )
    return prepare.fit_scaler(train, D)


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-position count, mean and sample std of the quadratic training vectors."""
    stats = fit_example_scaler(spark, data_dir)
    return spark.createDataFrame(stats.rows(), "pos int, n bigint, mean double, std double")


def scaled_quadratic_examples(spark: SparkSession, data_dir: str, with_mean: bool = True, with_std: bool = True) -> DataFrame:
    """Usable quadratic examples of both splits, scaled with the training statistics."""
    stats = fit_example_scaler(spark, data_dir)
    rows = split_examples(spark, data_dir).where(F.col("layout") == "quadratic")
    return rows.withColumn("features", prepare.scale_vector(F.col("features"), stats, with_mean, with_std))


def scaler_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled vector of every usable quadratic example (mean removed, unit std)."""
    return scaled_quadratic_examples(spark, data_dir).select("example_id", "features")


def labeled_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled pairs as paired-layout rows: y, usable flag, x1, x2 and their concatenation."""
    return prepare.labeled_pairs(read_table(spark, data_dir, "pair_examples"), 4)
