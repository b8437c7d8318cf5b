"""Classification into more than two classes by one two-class model for each class against the rest."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadmargin.functions.columns import finite_vector
from quadmargin.operators import descent
from quadmargin.operators.prepare import with_split
from quadmargin.plans.benchmarks import EMBEDDING_D, EMBEDDING_STEPS
from quadmargin.session import materialize
from quadmargin.sources.tables import read_table


def fit_one_vs_rest(rows: DataFrame, d: int, **settings) -> dict[int, descent.FitResult]:
    """A model for every distinct ``label`` of (``label``, ``x``); one pass per step serves all classes."""
    classes = sorted(r[0] for r in rows.select("label").distinct().collect())  # a model for each, so few

    def against_rest(columns: dict, label: int) -> tuple[np.ndarray, np.ndarray]:
        return np.where(columns["label"] == label, 1.0, -1.0), columns["x"]

    return descent.shared_gradient_descent(rows, d, classes, view=against_rest, **settings)


def best_class(x: Column, fits: dict[int, descent.FitResult]) -> Column:
    """Struct (``prediction``, ``score``) of the class whose model scores highest; of equal ones the smallest."""
    labels = np.array(sorted(fits), np.int32)
    weights, biases = np.stack([fits[k].A for k in labels.tolist()]), np.array([fits[k].b for k in labels.tolist()])

    def run(vectors: pa.Array) -> pa.Array:
        rows = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), weights.shape[1])
        scores = np.stack([((rows @ a) * rows).sum(axis=1) + b for a, b in zip(weights, biases, strict=True)], 1)
        best = scores.argmax(axis=1)
        return pa.StructArray.from_arrays([pa.array(labels[best]), pa.array(scores[np.arange(len(rows)), best])], ["prediction", "score"])

    run.__annotations__ = {"vectors": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "struct<prediction int, score double>")(x)


def embeddings_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of every held-out embedding, by models trained on the others."""
    x = F.col("embedding").cast("array<double>")
    rows = read_table(spark, data_dir, "embeddings").where((F.size("embedding") == EMBEDDING_D) & finite_vector(x) & F.col("label").isNotNull())
    rows = with_split(rows.select("vec_id", "label", x.alias("x")), "vec_id")
    train = materialize(rows.where("split = 'train'").select("label", "x"))
    try:
        fits = fit_one_vs_rest(train, EMBEDDING_D, **EMBEDDING_STEPS)
    finally:
        train.unpersist()
    if not fits:
        raise ValueError("no training row has a label")
    return rows.where("split = 'test'").select("vec_id", "label", best_class(F.col("x"), fits).alias("best")).select("vec_id", "label", "best.*")
