"""Benchmark workloads with planted labels on ``lineitem`` and a large-d fit on ``embeddings``.

Planted labels (on every lineitem row, repeats included)::

    id   = l_orderkey-l_linenumber-l_partkey-l_suppkey
    u(k) = first 8 hex digits of md5(k || ':' || id) / 2^32
    x0 = l_quantity/25 − 1      x1 = l_extendedprice/52500 − 1
    x2 = l_discount·20 − 1      x3 = l_tax·25 − 1
    quadratic: [x0, x1, x2, x3], +1 when x0² + x1² + x2² + x3² > 1.45
    paired:    ([x0, x1], [x2, x3]), +1 when x0·x3 − x1·x2 > 0.0512347
    flip the label when u(7) < 0.1;  train when u(42) < 0.7

The labels are a known second-order rule plus 10% noise, so a working trainer
must rank held-out rows well (the best possible ROC area is about 0.9).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadmargin.functions.columns import finite_vector, hash_uniform
from quadmargin.functions.linalg import bilinear_score
from quadmargin.operators import curves, descent
from quadmargin.session import checkpointed, materialize
from quadmargin.sources.tables import read_table

# Planted-label settings: cut-offs of the two rules, noise rate, and the descent run.
QUADRATIC_CUTOFF = 1.45
PAIRED_CUTOFF = 0.0512347
NOISE = 0.1
PLANTED_STEPS = {"max_iter": 5, "step_size": 3.0, "reg_param": 0.01, "tol": 1e-9}
EMBEDDING_STEPS = {"max_iter": 5, "step_size": 1.0, "reg_param": 0.1, "tol": 1e-9}
EMBEDDING_D = 64
LAYOUTS = [("quadratic", 4), ("paired", 2)]
MODES = ["exact", "damped"]


def planted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(split, y_quadratic, y_paired, q, p1, p2)`` for every lineitem row without a null among its four numbers."""
    li = read_table(spark, data_dir, "lineitem")
    rid = F.concat_ws("-", "l_orderkey", "l_linenumber", "l_partkey", "l_suppkey")
    x0 = F.col("l_quantity") / 25.0 - 1.0
    x1 = F.col("l_extendedprice") / 52500.0 - 1.0
    x2 = F.col("l_discount") * 20.0 - 1.0
    x3 = F.col("l_tax") * 25.0 - 1.0
    flip = hash_uniform(7, rid) < F.lit(NOISE)

    def label(rule):
        base = F.when(rule, 1.0).otherwise(-1.0)
        return F.when(flip, -base).otherwise(base)

    return li.select(
        F.when(hash_uniform(42, rid) < F.lit(0.7), "train").otherwise("test").alias("split"),
        label(x0 * x0 + x1 * x1 + x2 * x2 + x3 * x3 > F.lit(QUADRATIC_CUTOFF)).alias("y_quadratic"),
        label(x0 * x3 - x1 * x2 > F.lit(PAIRED_CUTOFF)).alias("y_paired"),
        F.array(x0, x1, x2, x3).alias("q"),
        F.array(x0, x1).alias("p1"),
        F.array(x2, x3).alias("p2"),
    ).where(finite_vector(F.col("q")))


def planted_fits(spark: SparkSession, data_dir: str) -> dict:
    """The four five-step fits: ``{(layout, mode): FitResult}``.

    The training rows of both layouts are written once (both labels and the
    four features); each layout then reads its columns from that copy, and
    both gradient modes of a layout share one pass per step.
    """
    rows = planted_rows(spark, data_dir)
    train = materialize(rows.where(F.col("split") == "train").select("y_quadratic", "y_paired", "q"))
    layout_rows = {
        "quadratic": train.select(F.col("y_quadratic").alias("y"), F.col("q").alias("x1")),
        "paired": train.select(
            F.col("y_paired").alias("y"), F.slice("q", 1, 2).alias("x1"), F.slice("q", 3, 2).alias("x2")
        ),
    }
    out = {}
    try:
        for layout, d in LAYOUTS:
            fits = descent.shared_gradient_descent(
                layout_rows[layout], d, MODES, gradient={m: m for m in MODES}, **PLANTED_STEPS
            )
            out.update({(layout, mode): fits[mode] for mode in MODES})
    finally:
        train.unpersist()
    return out


def lineitem_planted_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of five descent steps for both layouts and both gradient modes."""
    fits = planted_fits(spark, data_dir)
    data = [(layout, mode, *term) for (layout, mode), r in fits.items() for term in r.terms()]
    return spark.createDataFrame(
        data, "layout string, mode string, term string, i int, j int, value double"
    )


def lineitem_planted_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ROC area and accuracy at threshold 0 of the four planted-label models.

    The held-out rows are scored by all four models in one scan and written
    once; the areas and the accuracies are then grouped aggregates over
    (layout, mode) of that table.
    """
    fits = planted_fits(spark, data_dir)
    test = planted_rows(spark, data_dir).where(F.col("split") == "test")
    inputs = {"quadratic": ("y_quadratic", "q", "q"), "paired": ("y_paired", "p1", "p2")}
    scored = [
        F.struct(
            F.lit(layout).alias("layout"), F.lit(mode).alias("mode"), F.col(y).alias("y"),
            bilinear_score(F.col(x1), F.col(x2), fits[(layout, mode)].A, fits[(layout, mode)].b).alias("score"),
        )
        for layout, (y, x1, x2) in inputs.items() for mode in MODES
    ]
    keys = ["layout", "mode"]
    rows = checkpointed(
        test.select(F.explode(F.array(*scored)).alias("r")).select("r.*")
        .withColumn("positive", F.col("y") == 1.0),
        "planted_test_scores",
    )
    area = curves.areas(curves.threshold_table(rows, keys), keys).select(*keys, "area_under_roc")
    acc = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.when(F.col("score") >= 0.0, 1.0).otherwise(-1.0) == F.col("y")).cast("double")).alias("accuracy"),
    )
    return acc.join(area, keys).select(
        "layout", "mode", "test_rows", "area_under_roc", "accuracy"
    )


def embeddings_fit_gd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five descent steps of a 64-dimensional quadratic model on the embeddings table."""
    emb = read_table(spark, data_dir, "embeddings")
    x = F.col("embedding").cast("array<double>")
    rows = emb.where(
        (F.size("embedding") == EMBEDDING_D) & finite_vector(x) & F.col("label").isNotNull()
    ).select(F.when(F.col("label") < 5, 1.0).otherwise(-1.0).alias("y"), x.alias("x1"))
    train = materialize(rows)
    try:
        result = descent.gradient_descent(train, EMBEDDING_D, **EMBEDDING_STEPS)
    finally:
        train.unpersist()
    return spark.createDataFrame(result.terms(), descent.TERM_SCHEMA)
