"""Declared schemas of the input tables and their batch and streaming readers.

Every job reads its inputs with a fixed schema rather than inferring one, so a
malformed delivery fails at the scan instead of changing types downstream, and
a streaming reader can start before any file exists.  Each table is one Parquet
file or folder named ``<table>.parquet`` inside a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_VEC = T.ArrayType(T.DoubleType(), True)

SCHEMAS: dict[str, T.StructType] = {
    "examples": T.StructType([
        T.StructField("example_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("revision", T.IntegerType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("features", _VEC),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("meta", T.StringType()),
    ]),
    "pair_examples": T.StructType([
        T.StructField("pair_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("left", _VEC),
        T.StructField("right", _VEC),
        T.StructField("event_time", T.TimestampType()),
    ]),
    "models": T.StructType([
        T.StructField("model_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("layout", T.StringType()),
        T.StructField("num_features", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("retired_at", T.TimestampType()),
        T.StructField("settings", T.StructType([
            T.StructField("solver", T.StringType()),
            T.StructField("gradient", T.StringType()),
            T.StructField("max_iter", T.IntegerType()),
            T.StructField("step_size", T.DoubleType()),
            T.StructField("reg_param", T.DoubleType()),
            T.StructField("tol", T.DoubleType()),
            T.StructField("scaled_mean", T.BooleanType()),
            T.StructField("scaled_std", T.BooleanType()),
        ])),
        T.StructField("note", T.StringType()),
    ]),
    "model_terms": T.StructType([
        T.StructField("model_id", T.LongType()),
        T.StructField("term", T.StringType()),
        T.StructField("i", T.IntegerType()),
        T.StructField("j", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
    ]),
    "model_scalers": T.StructType([
        T.StructField("model_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("std", T.DoubleType()),
    ]),
    "score_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("model_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("features", _VEC),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
    "prediction_log": T.StructType([
        T.StructField("prediction_id", T.LongType()),
        T.StructField("model_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("scored_at", T.TimestampType()),
        T.StructField("labeled_at", T.TimestampType()),
    ]),
    "lineitem": T.StructType([
        T.StructField("l_orderkey", T.LongType()),
        T.StructField("l_partkey", T.LongType()),
        T.StructField("l_suppkey", T.LongType()),
        T.StructField("l_linenumber", T.IntegerType()),
        T.StructField("l_quantity", T.DoubleType()),
        T.StructField("l_extendedprice", T.DoubleType()),
        T.StructField("l_discount", T.DoubleType()),
        T.StructField("l_tax", T.DoubleType()),
        T.StructField("l_returnflag", T.StringType()),
    ]),
    "orders": T.StructType([
        T.StructField("o_orderkey", T.LongType()),
        T.StructField("o_custkey", T.LongType()),
        T.StructField("o_orderpriority", T.StringType()),
    ]),
    "customer": T.StructType([
        T.StructField("c_custkey", T.LongType()),
        T.StructField("c_mktsegment", T.StringType()),
    ]),
    "embeddings": T.StructType([
        T.StructField("vec_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType(), True)),
        T.StructField("label", T.IntegerType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (only the declared columns are scanned)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read one table as a file stream with its declared schema.

    ``data_dir`` may hold the table as a single ``<name>.parquet`` file or as a
    folder ``<name>.parquet/`` that receives new files over time; both are
    picked up by a glob on the data folder, so other tables beside it are
    never read.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet*")
