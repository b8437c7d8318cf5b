"""A classifier of returned order lines, trained on numbers and categories from three joined tables.

Each line becomes a Spark ML vector of four numbers and one 0/1 value for every order priority and market segment, so
most values are zero.  The vectors stay sparse from the join to the training passes.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadmargin.estimator import SecondOrderSVC
from quadmargin.functions.columns import finite_value
from quadmargin.operators.prepare import with_split
from quadmargin.plans.training import GD_SETTINGS, evaluate_scores
from quadmargin.session import checkpointed
from quadmargin.sources.tables import read_table

NUMBERS = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]
CATEGORIES = ["o_orderpriority", "c_mktsegment"]


def line_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label ``y`` (+1 for a returned line), the numbers, the categories and the split of every line with its order and customer."""
    lines = read_table(spark, data_dir, "lineitem").select("l_orderkey", "l_returnflag", *[F.col(c).cast("double").alias(c) for c in NUMBERS])
    orders = read_table(spark, data_dir, "orders")
    customers = read_table(spark, data_dir, "customer")
    rows = lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey")).join(customers, F.col("o_custkey") == F.col("c_custkey"))
    for name in NUMBERS:
        rows = rows.where(finite_value(F.col(name)))
    rows = rows.dropna(subset=["l_returnflag", *CATEGORIES])
    rows = rows.withColumn("y", F.when(F.col("l_returnflag") == "R", 1.0).otherwise(-1.0))
    return with_split(rows, "l_orderkey").select("y", *NUMBERS, *CATEGORIES, "split")


def returned_lines_train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 70% of the orders' lines and judge on the rest: one row of metrics.

    Values are divided by their standard deviation over the training rows, without centring, which keeps zeros.
    """
    rows = checkpointed(line_rows(spark, data_dir), "order lines")
    codes, flags = [f"{c}_code" for c in CATEGORIES], [f"{c}_is" for c in CATEGORIES]
    encode = Pipeline(stages=[
        StringIndexer(inputCols=CATEGORIES, outputCols=codes, stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=codes, outputCols=flags, dropLast=False),
        VectorAssembler(inputCols=[*NUMBERS, *flags], outputCol="raw"),
    ]).fit(rows)
    vectors = encode.transform(rows).select("y", "split", "raw")
    train, test = (vectors.where(F.col("split") == part) for part in ("train", "test"))
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True).fit(train)
    model = SecondOrderSVC(
        labelCol="y", solver="gd", maxIter=GD_SETTINGS["max_iter"], stepSize=GD_SETTINGS["step_size"], regParam=GD_SETTINGS["reg_param"],
        tol=GD_SETTINGS["tol"],
    ).fit(scaler.transform(train))
    found = evaluate_scores(model.transform(scaler.transform(test)))
    done = model.summary
    row = (done.n, found["n"], model.dimension, done.iterations, done.final_objective(), found["area_under_roc"], found["best_threshold"], found["best_f1"])
    return spark.createDataFrame([row], (
        "n_train bigint, n_test bigint, num_features int, iterations int, final_objective double, area_under_roc double, "
        "best_threshold double, best_f1 double"))
