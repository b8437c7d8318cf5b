"""Model storage.

A registry of many models is one Parquet table partitioned by ``model_id``, with
coefficient rows ``(term, i, j, value)`` and the model's ``layout`` and ``threshold`` on
every row.  Coefficients are written densely (every ``A[i, j]``, zeros included), so a
load needs no knowledge of the sparse source tables, and doubles round-trip bit for bit.

One fitted model, or a pipeline with its scaler, is a single unit in Spark ML's format.
Units are kept in versions, and a new version replaces the former as a whole.

Writing refuses an existing target unless ``overwrite=True``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COEFFICIENT_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("i", T.IntegerType()),
    T.StructField("j", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("layout", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def _check_target(spark: SparkSession, path: str, overwrite: bool) -> str:
    if path_exists(spark, path) and not overwrite:
        raise FileExistsError(f"{path} exists; pass overwrite=True to replace it")
    return "overwrite" if overwrite else "errorifexists"


def dense_coefficient_rows(dense: DataFrame) -> DataFrame:
    """Rows ``(model_id, term, i, j, value, layout, threshold)`` of a dense model table."""
    d = F.col("d")
    a_rows = dense.select(
        "model_id", "layout", "threshold", "d", F.posexplode("a_flat").alias("k", "value")
    ).select(
        "model_id", F.lit("A").alias("term"),
        F.floor(F.col("k") / d).cast("int").alias("i"), (F.col("k") % d).cast("int").alias("j"),
        "value", "layout", "threshold",
    )
    b_rows = dense.select(
        "model_id", F.lit("b").alias("term"), F.lit(None).cast("int").alias("i"),
        F.lit(None).cast("int").alias("j"), F.col("b").alias("value"), "layout", "threshold",
    )
    return a_rows.unionByName(b_rows)


def save_models(dense: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write every model of a dense model table to ``path/model_id=<id>/`` in one job."""
    spark = dense.sparkSession
    mode = _check_target(spark, path, overwrite)
    rows = dense_coefficient_rows(dense)
    rows.repartition("model_id").write.mode(mode).partitionBy("model_id").parquet(path)


def load_models(spark: SparkSession, path: str) -> DataFrame:
    """Read all model folders under ``path`` back as coefficient rows with model_id."""
    schema = T.StructType([*COEFFICIENT_SCHEMA.fields, T.StructField("model_id", T.LongType())])
    return spark.read.schema(schema).parquet(path)


# ------------------------------------------------- one fitted model or workflow

_DONE = "_COMPLETE"


def _folders(spark: SparkSession, path: str) -> list[str]:
    """Version folders under ``path``, oldest first, finished or not."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(root) if status.isDirectory()]
    return sorted(name for name in names if name.startswith("version-"))


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest version at ``path`` that was written to its end; null if there is none."""
    for name in reversed(_folders(spark, path)):
        if path_exists(spark, f"{path}/{name}/{_DONE}"):
            return f"{path}/{name}"
    return None


def publish(spark: SparkSession, path: str, write: Callable[[str], None], overwrite: bool = False) -> str:
    """Let ``write`` fill a new version folder under ``path``, then make it the current one in a single step.

    The step is the creation of an empty marker file.  A writer that dies before it leaves the former version current,
    and readers never see parts of two versions.  Former versions stay, so that jobs which read them can end.
    """
    path = path.rstrip("/")
    if path_exists(spark, path) and not overwrite:
        raise FileExistsError(f"{path} exists; pass overwrite=True to replace it")
    before = _folders(spark, path)
    number = int(before[-1].split("-")[1]) + 1 if before else 1
    folder = f"{path}/version-{number:08d}-{uuid.uuid4().hex[:12]}"
    write(folder)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{_DONE}")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).createNewFile(marker)
    return folder


def save_workflow(spark: SparkSession, workflow: PipelineModel, path: str, overwrite: bool = False) -> str:
    """Store a fitted pipeline, all its stages and settings, as one unit."""
    return publish(spark, path, lambda folder: workflow.write().session(spark).save(folder), overwrite)


def load_workflow(spark: SparkSession, path: str) -> PipelineModel:
    """The current version of a stored pipeline; it needs nothing but its folder."""
    folder = current_version(spark, path.rstrip("/"))
    if folder is None:
        raise FileNotFoundError(f"no complete workflow at {path}")
    return PipelineModel.load(folder)
