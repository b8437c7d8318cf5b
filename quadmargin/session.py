"""Session helpers: shared work folders and lineage cuts.

Jobs that must survive the loss of an executor cut their lineage by writing
checkpoints to the folder the cluster names in ``spark.checkpoint.dir``.  That setting is read
from the session; only a local session (tests, a laptop) gets a fresh private
folder when it is unset, because on a cluster a machine-local folder is not
visible to the other executors.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from quadmargin.batches import pack_batches


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one only in local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; a cluster needs a shared folder for checkpoints"
            )
        root = tempfile.mkdtemp(prefix="quadmargin-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffle_partitions(spark: SparkSession, least: int) -> Iterator[None]:
    """Give the jobs that run inside at least ``least`` shuffle partitions, so that a task's share does not grow with the data."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(max(int(before), least)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


# Bounds on the written bytes per partition for tables that iterative
# jobs re-read: at most ITERATION_PARTITION_BYTES per task, and a table is spread
# over the cores only as far as each task keeps about ITERATION_MIN_TASK_BYTES
# (every pass pays a fixed cost per task, which dominates for small tables).
ITERATION_PARTITION_BYTES = 32 * 1024 * 1024
ITERATION_MIN_TASK_BYTES = 4 * 1024 * 1024


def checkpointed(df: DataFrame, name: str = "table") -> DataFrame:
    """Run ``df`` once and keep its rows in the shared checkpoint folder.

    Used where one intermediate table feeds several branches of a plan, or an iterative job.  Readers start from
    the written rows instead of re-running the upstream shuffles, and a lost executor costs a re-read.  With
    ``spark.cleaner.referenceTracking.cleanCheckpoints=true`` Spark removes the files once no DataFrame refers to
    them.  ``name`` describes the job in Spark's logs.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    spark.sparkContext.setJobDescription(f"checkpoint {name}")
    try:
        return df.checkpoint()
    finally:
        spark.sparkContext.setJobDescription(None)


def _write_table(df: DataFrame, name: str) -> str:
    path = work_folder(df.sparkSession, f"tables/{name}")
    df.write.parquet(path)
    return path


def _written_bytes(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength())


def materialize(df: DataFrame, name: str = "training", packed: bool = False) -> DataFrame:
    """Cut lineage before an iterative job and keep the rows close.

    The rows are written once, as Parquet under the checkpoint folder, and kept in memory,
    spilling to disk, because descent reads them once per step.  They are
    spread over enough partitions to use every core, but none smaller than
    ``ITERATION_MIN_TASK_BYTES`` (each pass pays a fixed cost per task) and
    none larger than ``ITERATION_PARTITION_BYTES`` of Parquet.  With ``packed``, for passes that only NumPy makes,
    the rows are kept as record batches (see ``quadmargin.batches``).
    """
    spark = df.sparkSession
    path = _write_table(df, name)
    table = spark.read.schema(df.schema).parquet(path)
    size = _written_bytes(spark, path)
    cores = spark.sparkContext.defaultParallelism
    fewest = max(1, min(cores, -(-size // ITERATION_MIN_TASK_BYTES)))
    most = max(fewest, -(-size // ITERATION_PARTITION_BYTES))
    n = table.rdd.getNumPartitions()
    if n > most:
        table = table.coalesce(most)
    elif n < fewest:
        # a small table written by few tasks reads back as few unsplittable files
        table = table.repartition(fewest)
    return (pack_batches(table) if packed else table).persist(StorageLevel.MEMORY_AND_DISK)
