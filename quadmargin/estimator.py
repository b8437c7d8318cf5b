"""``pyspark.ml``-style estimator and model for the second-order classifier.

    svc = SecondOrderSVC(featuresCol="features", solver="gd", maxIter=100)
    model = svc.fit(train)              # validates, then trains on Spark
    scored = model.transform(test)      # adds raw score and ±1 prediction
    model.save(path)                    # refuses an existing path
    SecondOrderSVCModel.load(path)

Layouts: with only ``featuresCol``, a row of length ``d`` is quadratic and a
row of length ``2d`` is paired (its halves are ``x1`` and ``x2``); with
``rightCol`` set, ``featuresCol`` is ``x1`` and ``rightCol`` is ``x2``, both of
length ``d``.  Labels are +1 or −1, with 0 read as −1.

Vectors are ``array<double>`` or Spark ML vectors.  Descent keeps ML vectors sparse.  Fitted stages are written and
read as Spark ML stages are, alone or in a pipeline (see ``quadmargin.sources.model_store.save_workflow``).
"""

from __future__ import annotations

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasMaxIter,
    HasPredictionCol,
    HasRegParam,
    HasStepSize,
    HasTol,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quadmargin.functions.columns import finite_vector, normalized_label
from quadmargin.functions.linalg import bilinear_score, bilinear_score_from_columns
from quadmargin.operators import descent, prepare, sparse
from quadmargin.operators.hinge import pass_sums
from quadmargin.session import materialize
from quadmargin.sources import model_store


# Up to this d the score is unrolled into d² literal terms (code-generated);
# above it one array literal and array functions keep the plan small.
UNROLL_MAX_D = 16


def _as_array(df: DataFrame, name: str) -> Column:
    """Column ``name`` as ``array<double>``, also from a Spark ML vector, dense or sparse."""
    if isinstance(df.schema[name].dataType, VectorUDT):
        return vector_to_array(F.col(name))
    return F.col(name).cast("array<double>")


class _SVCParams(HasFeaturesCol, HasLabelCol, HasPredictionCol, HasMaxIter, HasTol, HasRegParam, HasStepSize):
    rightCol = Param(Params._dummy(), "rightCol", "column of the second vector (paired layout)",
                     typeConverter=TypeConverters.toString)
    numFeatures = Param(Params._dummy(), "numFeatures", "d, the size of A; -1 infers it",
                        typeConverter=TypeConverters.toInt)
    solver = Param(Params._dummy(), "solver", "'l-bfgs' or 'gd'", typeConverter=TypeConverters.toString)
    gradient = Param(Params._dummy(), "gradient", "'exact' or 'damped' (descent only)",
                     typeConverter=TypeConverters.toString)
    threshold = Param(Params._dummy(), "threshold", "classify +1 when score >= threshold",
                      typeConverter=TypeConverters.toFloat)
    scoreCol = Param(Params._dummy(), "scoreCol", "raw score column", typeConverter=TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(featuresCol="features", labelCol="label", predictionCol="prediction", scoreCol="score",
                         maxIter=100, tol=1e-9, regParam=0.1, stepSize=0.01, numFeatures=-1,
                         solver="l-bfgs", gradient="exact", threshold=0.0)


class SecondOrderSVC(Estimator, _SVCParams, DefaultParamsWritable, DefaultParamsReadable):
    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", rightCol=None, numFeatures=-1,
                 solver="l-bfgs", gradient="exact", maxIter=100, stepSize=0.01, regParam=0.1, tol=1e-9,
                 threshold=0.0, predictionCol="prediction", scoreCol="score"):
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def training_rows(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Validate ``df`` and return ``(y, x1, x2)`` rows with the dimension d.

        Raises ``ValueError`` on an empty table, a null or invalid label, a
        null or non-finite element, or a vector length that fits no layout.
        """
        fcol, lcol = self.getFeaturesCol(), self.getLabelCol()
        right = self.getOrDefault("rightCol") if self.isDefined("rightCol") else None
        x = _as_array(df, fcol)
        y = normalized_label(F.col(lcol))
        checks = [
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.when(y.isNull(), 1).otherwise(0)).alias("bad_label"),
            F.sum(F.when(x.isNull() | ~finite_vector(x), 1).otherwise(0)).alias("bad_vector"),
            F.min(F.size(x)).alias("min_len"),
            F.max(F.size(x)).alias("max_len"),
        ]
        if right:
            xr = _as_array(df, right)
            checks += [
                F.sum(F.when(xr.isNull() | ~finite_vector(xr), 1).otherwise(0)).alias("bad_right"),
                F.sum(F.when(F.size(xr) != F.size(x), 1).otherwise(0)).alias("uneven"),
            ]
        r = df.agg(*checks).first()
        if not r["rows"]:
            raise ValueError("cannot fit on an empty table")
        if r["bad_label"]:
            raise ValueError(f"{r['bad_label']} rows have a null label or one outside {{-1, 0, +1}}")
        if r["bad_vector"] or (right and r["bad_right"]):
            raise ValueError("some feature vectors are null or hold null, NaN or infinite values")
        d = self.getOrDefault("numFeatures")
        if right:
            if r["uneven"]:
                raise ValueError("left and right vectors differ in length")
            if d < 0:
                if r["min_len"] != r["max_len"]:
                    raise ValueError("vector lengths vary; set numFeatures")
                d = r["min_len"]
            if r["min_len"] != d or r["max_len"] != d:
                raise ValueError(f"vectors must have {d} values")
            return df.select(y.alias("y"), x.alias("x1"), xr.alias("x2")), d
        if d < 0:
            if r["min_len"] != r["max_len"]:
                raise ValueError("vector lengths vary; set numFeatures")
            d = r["min_len"]
        bad_len = df.where((F.size(x) != d) & (F.size(x) != 2 * d)).limit(1).count()
        if bad_len or d == 0:
            raise ValueError(f"vector lengths must be {d} or {2 * d}")
        x1 = F.when(F.size(x) == d, x).otherwise(F.slice(x, 1, d))
        x2 = F.when(F.size(x) == d, x).otherwise(F.slice(x, d + 1, d))
        return df.select(y.alias("y"), x1.alias("x1"), x2.alias("x2")), d

    def sparse_training_rows(self, df: DataFrame) -> tuple[DataFrame, int]:
        """As ``training_rows``, for ML vectors: only the values that are not zero, with their positions."""
        x = sparse.entries(F.col(self.getFeaturesCol()))
        y = normalized_label(F.col(self.getLabelCol()))
        rows = df.select(y.alias("y"), x.alias("x"))
        r = rows.agg(
            F.count(F.lit(1)).alias("rows"), F.count("y").alias("labels"), F.min("x.size").alias("least"), F.max("x.size").alias("most"),
            F.count(F.when(finite_vector(F.col("x.values")), 1)).alias("vectors"),
        ).first()
        if not r["rows"]:
            raise ValueError("cannot fit on an empty table")
        if r["labels"] < r["rows"]:
            raise ValueError(f"{r['rows'] - r['labels']} rows have a null label or one outside {{-1, 0, +1}}")
        if r["vectors"] < r["rows"]:
            raise ValueError("some feature vectors are null or hold NaN or infinite values")
        d = self.getOrDefault("numFeatures")
        if d < 0:
            if r["least"] != r["most"]:
                raise ValueError("vector lengths vary; set numFeatures")
            d = r["least"]
        ends = {r["least"], r["most"]}
        if d == 0 or not ends <= {d, 2 * d} or len(ends) > 1 and rows.where(~F.col("x.size").isin(d, 2 * d)).limit(1).count():
            raise ValueError(f"vector lengths must be {d} or {2 * d}")
        return sparse.split_entries(rows, d, paired=r["most"] > d), d

    def _fit(self, df: DataFrame) -> "SecondOrderSVCModel":
        solver = self.getOrDefault("solver")
        is_sparse = solver == "gd" and not self.isDefined("rightCol") and isinstance(df.schema[self.getFeaturesCol()].dataType, VectorUDT)
        rows, d = self.sparse_training_rows(df) if is_sparse else self.training_rows(df)
        cached = materialize(rows, packed=solver == "gd")
        try:
            if solver == "gd":
                result = descent.gradient_descent(
                    cached, d, max_iter=self.getMaxIter(), step_size=self.getStepSize(),
                    reg_param=self.getRegParam(), tol=self.getTol(), gradient=self.getOrDefault("gradient"),
                    sums_of=sparse.pass_sums if is_sparse else pass_sums,
                )
            elif solver == "l-bfgs":
                if self.getOrDefault("gradient") != "exact":
                    raise ValueError("the quasi-Newton trainer minimises the objective with the exact gradient")
                # A may only be made symmetric when every row is a single vector, not two concatenated ones
                symmetric = not self.isDefined("rightCol") and not df.where(
                    F.size(_as_array(df, self.getFeaturesCol())) != d).limit(1).count()
                result = descent.lbfgs_fit(cached, d, max_iter=self.getMaxIter(), reg_param=self.getRegParam(),
                                           tol=self.getTol(), symmetric=symmetric)
            else:
                raise ValueError(f"solver must be 'gd' or 'l-bfgs', not {solver!r}")
        finally:
            cached.unpersist()
        model = SecondOrderSVCModel(result.A, result.b, result)
        model._set(**{p.name: v for p, v in self.extractParamMap().items() if model.hasParam(p.name)})
        return model


_STATISTICS = "array<struct<pos int, n bigint, mean double, std double>>"


def _statistics(rows: list | None) -> prepare.ScalerStats | None:
    if rows is None:
        return None
    _, n, mean, std = zip(*sorted(rows), strict=True)
    return prepare.ScalerStats(n[0], np.array(mean), np.array(std))


class _StageWriter(MLWriter):
    """A fitted stage as Spark ML stores them: settings in ``metadata``, learned values as one row in ``data``."""

    def __init__(self, stage):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        spark = self.sparkSession
        DefaultParamsWriter.saveMetadata(self.stage, path, spark)
        values = self.stage._stored_values()
        spark.createDataFrame([tuple(values.values())], self.stage._stored_schema).coalesce(1).write.parquet(f"{path}/data")


class _StageReader(MLReader):
    def __init__(self, kind: type):
        super().__init__()
        self.kind = kind

    def load(self, path: str):
        spark = self.sparkSession
        folder = model_store.current_version(spark, path.rstrip("/")) or path
        settings = DefaultParamsReader.loadMetadata(folder, spark)
        stage = self.kind()
        stage._resetUid(settings["uid"])
        DefaultParamsReader.getAndSetParams(stage, settings)
        stage._restore(spark.read.parquet(f"{folder}/data").first())
        return stage


class SecondOrderSVCModel(Model, _SVCParams, MLWritable, MLReadable):
    def __init__(self, A=None, b: float = 0.0, summary: descent.FitResult | None = None):
        super().__init__()
        self.A = np.zeros((0, 0)) if A is None else np.asarray(A, dtype=float)
        self.b = float(b)
        self._summary = summary
        self.scaler = None  # statistics of the training vectors, when the weights were learned on scaled ones

    @classmethod
    def from_weights(cls, A, b: float, threshold: float = 0.0) -> "SecondOrderSVCModel":
        m = cls(A, b)
        m._set(threshold=threshold)
        return m

    @property
    def summary(self) -> descent.FitResult | None:
        return self._summary

    @property
    def dimension(self) -> int:
        return self.A.shape[0]

    def coefficients(self, spark) -> DataFrame:
        """``(term, i, j, value)`` rows of the model."""
        res = descent.FitResult(self.A, self.b)
        return spark.createDataFrame(res.terms(), descent.TERM_SCHEMA)

    def objective_history(self, spark) -> DataFrame:
        hist = self._summary.objective_history if self._summary else []
        return spark.createDataFrame(list(enumerate(float(h) for h in hist)), "iteration int, objective double")

    def _transform(self, df: DataFrame) -> DataFrame:
        d = self.dimension
        x = _as_array(df, self.getFeaturesCol())
        right = self.getOrDefault("rightCol") if self.isDefined("rightCol") else None
        if right:
            x1, x2 = x, _as_array(df, right)
            ok = (F.size(x1) == d) & (F.size(x2) == d) & finite_vector(x1) & finite_vector(x2)
        else:
            x1 = F.when(F.size(x) == d, x).otherwise(F.slice(x, 1, d))
            x2 = F.when(F.size(x) == d, x).otherwise(F.slice(x, d + 1, d))
            ok = ((F.size(x) == d) | (F.size(x) == 2 * d)) & finite_vector(x)
        if self.scaler is not None:
            x1, x2 = prepare.scale_vector(x1, self.scaler), prepare.scale_vector(x2, self.scaler)
        if d <= UNROLL_MAX_D:
            raw = bilinear_score(x1, x2, self.A, self.b)
        else:
            flat = F.array(*[F.lit(float(v)) for v in self.A.ravel()])
            raw = bilinear_score_from_columns(x1, x2, flat, F.lit(self.b), F.lit(d))
        score = F.when(F.coalesce(ok, F.lit(False)), raw)
        t = float(self.getOrDefault("threshold"))
        out = df.withColumn(self.getOrDefault("scoreCol"), score)
        s = F.col(self.getOrDefault("scoreCol"))
        return out.withColumn(
            self.getPredictionCol(), F.when(s.isNull(), F.lit(None).cast("double")).when(s >= t, 1.0).otherwise(-1.0)
        )

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)

    def save(self, path: str, overwrite: bool = False) -> None:
        """Store the model as one unit; an earlier one at ``path`` is only replaced when ``overwrite`` is set."""
        spark = SparkSession.active()
        model_store.publish(spark, path, lambda folder: self.write().session(spark).save(folder), overwrite)

    def _stored_values(self) -> dict:
        done = self._summary or descent.FitResult(self.A, self.b)
        return {
            "d": self.dimension, "a": self.A.ravel().tolist(), "b": self.b, "history": [float(v) for v in done.objective_history],
            "iterations": done.iterations, "stop_reason": done.stop_reason, "n": done.n,
            "scaler": self.scaler.rows() if self.scaler is not None else None,
        }

    _stored_schema = (
        "d int, a array<double>, b double, history array<double>, iterations int, stop_reason string, n bigint, "
        f"scaler {_STATISTICS}"
    )

    def _restore(self, row: Row) -> None:
        self.A, self.b = np.array(row["a"], dtype=float).reshape(row["d"], row["d"]), row["b"]
        self._summary = descent.FitResult(self.A, self.b, row["history"], row["iterations"], row["stop_reason"], row["n"])
        self.scaler = _statistics(row["scaler"])


class _ScalerParams(HasFeaturesCol):
    outputCol = Param(Params._dummy(), "outputCol", "scaled vector column", typeConverter=TypeConverters.toString)
    numFeatures = Param(Params._dummy(), "numFeatures", "length of one block of values",
                        typeConverter=TypeConverters.toInt)
    withMean = Param(Params._dummy(), "withMean", "subtract the training mean", typeConverter=TypeConverters.toBoolean)
    withStd = Param(Params._dummy(), "withStd", "divide by the training sample std", typeConverter=TypeConverters.toBoolean)

    def __init__(self):
        super().__init__()
        self._setDefault(featuresCol="features", outputCol="features", withMean=False, withStd=False)


class ArrayStandardScaler(Estimator, _ScalerParams, DefaultParamsWritable, DefaultParamsReadable):
    """Per-position standardisation of an ``array<double>`` column, usable as a Pipeline stage.

    Both flags default to off (the identity), as in the original workflow.
    Vectors of ``2·numFeatures`` values are scaled block by block with the
    same statistics.  A position whose std is 0 maps to 0 when ``withStd``.
    The statistics come from one aggregate over every block of
    ``numFeatures`` values of the fitting rows.
    """

    @keyword_only
    def __init__(self, *, featuresCol="features", outputCol="features", numFeatures=None,
                 withMean=False, withStd=False):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, df: DataFrame) -> "ArrayStandardScalerModel":
        x = _as_array(df, self.getFeaturesCol())
        d = self.getOrDefault("numFeatures") if self.isDefined("numFeatures") else df.agg(F.min(F.size(x))).first()[0]
        blocks = F.when(F.size(x) == d, F.array(x)).when(
            F.size(x) == 2 * d, F.array(F.slice(x, 1, d), F.slice(x, d + 1, d)))
        stats = prepare.fit_scaler(df.select(F.explode(blocks).alias("features")), d)
        model = ArrayStandardScalerModel(stats)
        model._set(**{p.name: v for p, v in self.extractParamMap().items() if model.hasParam(p.name)})
        return model


class ArrayStandardScalerModel(Model, _ScalerParams, MLWritable, MLReadable):
    def __init__(self, stats=None):
        super().__init__()
        self.stats = stats

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)

    _stored_schema = f"scaler {_STATISTICS}"

    def _stored_values(self) -> dict:
        return {"scaler": self.stats.rows()}

    def _restore(self, row: Row) -> None:
        self.stats = _statistics(row["scaler"])

    def _transform(self, df: DataFrame) -> DataFrame:
        x = _as_array(df, self.getFeaturesCol())
        d = len(self.stats.mean)
        blocks = F.when(F.size(x) == d, 1).otherwise(2)
        scaled = prepare.scale_blocks(x, self.stats, blocks, self.getOrDefault("withMean"), self.getOrDefault("withStd"))
        ok = (F.size(x) == d) | (F.size(x) == 2 * d)
        return df.withColumn(self.getOrDefault("outputCol"), F.when(ok, scaled).otherwise(x))
