"""A fitted model must score alike after loading, whatever the layout of its rows."""

import tempfile

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from quadmargin.estimator import SecondOrderSVC, SecondOrderSVCModel
from quadmargin.operators.prepare import ScalerStats


@pytest.fixture(scope="module")
def pairs(spark):
    """Made-up pairs whose label follows an asymmetric rule: x1[0] * x2[1] > 0."""
    rng = np.random.default_rng(4)
    x = rng.normal(size=(600, 4))
    rows = [(float(np.sign(v[0] * v[3])), v[:2].tolist(), v[2:].tolist(), v.tolist()) for v in x]
    return spark.createDataFrame(rows, "label double, left array<double>, right array<double>, both array<double>").cache()


def scores(model, df):
    return np.array([r[0] for r in model.transform(df).select("score").collect()])


def test_concatenated_pairs_train_like_two_columns(pairs):
    two = SecondOrderSVC(featuresCol="left", rightCol="right", regParam=0.01).fit(pairs)
    one = SecondOrderSVC(featuresCol="both", numFeatures=2, regParam=0.01).fit(pairs)
    labels = np.array([r[0] for r in pairs.select("label").collect()])
    assert np.allclose(scores(two, pairs), scores(one, pairs), atol=1e-3)
    assert (np.sign(scores(one, pairs)) == labels).mean() > 0.95


def test_loaded_models_score_alike(pairs):
    path = tempfile.mkdtemp() + "/model"
    model = SecondOrderSVC(featuresCol="left", rightCol="right", solver="gd", maxIter=5).fit(pairs)
    model.scaler = ScalerStats(600, np.array([0.1, -0.2]), np.array([2.0, 0.5]))
    model.save(path)
    assert np.allclose(scores(SecondOrderSVCModel.load(path), pairs), scores(model, pairs))
    model.scaler = None
    model.save(path, overwrite=True)
    assert SecondOrderSVCModel.load(path).scaler is None


def test_ml_vectors_are_accepted(pairs):
    columns = pairs.select("label", F.col("left")[0].alias("a"), F.col("left")[1].alias("b"), "left")
    vectors = VectorAssembler(inputCols=["a", "b"], outputCol="v").transform(columns)
    model = SecondOrderSVC(featuresCol="v", solver="gd", maxIter=5).fit(vectors)
    plain = SecondOrderSVC(featuresCol="left", solver="gd", maxIter=5).fit(vectors)
    assert np.allclose(scores(model, vectors), scores(plain, vectors))
