"""Hinge loss, objective and subgradient of the second-order model.

A training pass evaluates, at fixed weights ``(A, b)``, over rows ``(y, x1, x2)``
(quadratic rows may carry ``x1`` alone, meaning ``x2 = x1``):

* ``n``         row count,
* ``loss_sum``  Σ max(0, 1 − y·s) with ``s = x1ᵀ A x2 + b``,
* ``n_active``  rows with margin ``y·s < 1`` (strict),
* ``g_sum``     Σ_active −y · x1 x2ᵀ  (a d×d matrix),
* ``gb_sum``    Σ_active −y.

Only these ``d² + 4`` numbers reach the driver; the per-row outer products are
summed where the rows live and never stored.  Two physical paths compute them:

* Arrow (default): ``mapInArrow`` turns each record batch into one matrix
  product ``(X1 ⊙ w)ᵀ X2`` in NumPy and emits ``d² + 4`` partial sums per
  task, which Spark then sums by position;
* expressions: one ``agg`` of ``d² + 4`` column sums with partial
  aggregation per task, kept for cross-checks and one-off evaluations.

Several models that share their rows are evaluated in the same pass.  For models in
a table, and for one model per group, see ``quadmargin.operators.blocks``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quadmargin.batches import PACKED, unpack_batches
from quadmargin.functions.linalg import bilinear_score

# Largest number of per-task partial sums (tasks × groups × (d² + 4)) collected
# as Arrow and summed on the driver; above it Spark sums them by position first.
DIRECT_PARTIALS_MAX = 2_000_000


@dataclass
class PassSums:
    n: int
    loss_sum: float
    n_active: int
    g_sum: np.ndarray
    gb_sum: float

    def objective(self, A: np.ndarray, reg_param: float) -> float:
        return self.loss_sum / self.n + 0.5 * reg_param * float(np.sum(np.asarray(A) ** 2))

    def direction(self, A: np.ndarray, damped: bool) -> tuple[np.ndarray, float]:
        """Data part of the step: G (+ ρ·A when damped) and g_b."""
        G = self.g_sum / self.n
        if damped:
            G = G + (self.n_active / self.n) * np.asarray(A)
        return G, self.gb_sum / self.n


def hinge_columns(score: Column, y: Column) -> dict[str, Column]:
    margin = y * score
    active = margin < F.lit(1.0)
    return {
        "score": score,
        "margin": margin,
        "active": active,
        "loss": F.when(active, F.lit(1.0) - margin).otherwise(F.lit(0.0)),
    }


def with_pair(rows: DataFrame) -> DataFrame:
    """Rows of the quadratic layout may carry only ``x1``; give them ``x2 = x1``."""
    return rows if "x2" in rows.columns else rows.withColumn("x2", F.col("x1"))


def _expression_sums(rows: DataFrame, A: np.ndarray, b: float, d: int, group_cols: list[str]) -> DataFrame:
    rows = with_pair(rows)
    scored = rows.select(
        *group_cols, "y", "x1", "x2", bilinear_score(F.col("x1"), F.col("x2"), A, b).alias("s")
    )
    margin = F.col("y") * F.col("s")
    weighted = scored.select(
        *group_cols, "x1", "x2",
        F.when(margin < 1.0, -F.col("y")).otherwise(F.lit(0.0)).alias("w"),
        F.when(margin < 1.0, F.lit(1.0) - margin).otherwise(F.lit(0.0)).alias("loss"),
    )
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.sum("loss").alias("loss_sum"),
        F.sum(F.when(F.col("w") != 0.0, 1).otherwise(0)).alias("n_active"),
        F.sum("w").alias("gb_sum"),
    ]
    w, x1, x2 = F.col("w"), F.col("x1"), F.col("x2")
    for i in range(d):
        for j in range(d):
            aggs.append(F.sum(w * x1.getItem(i) * x2.getItem(j)).alias(f"g{i}_{j}"))
    if group_cols:
        return weighted.groupBy(*group_cols).agg(*aggs)
    return weighted.agg(*aggs)


# Up to this many products of two positions, all of a batch are held at once and serve every model.
PRODUCTS_HELD = 64


def batch_sums(y: np.ndarray, x1: np.ndarray, x2: np.ndarray, weights: np.ndarray, biases: np.ndarray) -> np.ndarray:
    """For each model (``weights[k]``, ``biases[k]``) the sums over a batch: ``d²`` of G, then gb, loss, active rows and rows."""
    models, d = len(biases), x1.shape[1]
    held = d * d <= PRODUCTS_HELD
    if held:
        products = (x1[:, :, None] * x2[:, None, :]).reshape(len(y), d * d)
        scores = weights.reshape(models, d * d) @ products.T
    else:
        scores = np.stack([np.einsum("ni,ni->n", x1 @ a, x2) for a in weights])
    margin = (scores + biases[:, None]) * y
    active = margin < 1.0
    w = np.where(active, -y, 0.0)
    g = w @ products if held else np.stack([((x1 * v[:, None]).T @ x2).ravel() for v in w])
    rest = [w.sum(axis=1), np.where(active, 1.0 - margin, 0.0).sum(axis=1), active.sum(axis=1), np.full(models, len(y))]
    return np.column_stack([g, *rest])


def _numbers(column: pa.Array, rows: int) -> np.ndarray:
    """Values of a column, as a matrix with ``rows`` rows when it holds vectors."""
    if pa.types.is_list(column.type):
        return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)
    return column.to_numpy(zero_copy_only=False)


def _training_columns(batch: pa.RecordBatch) -> list[np.ndarray]:
    x2 = "x2" if "x2" in batch.schema.names else "x1"
    return [_numbers(batch.column(c), batch.num_rows).astype(float, copy=False) for c in ("y", "x1", x2)]


def _read_columns(rows: DataFrame) -> DataFrame:
    """The columns that a pass reads; packed rows hold no others."""
    return rows if PACKED in rows.columns else rows.select("y", "x1", *(["x2"] if "x2" in rows.columns else []))


def _arrow_partials(rows: DataFrame, A: np.ndarray, b: float, d: int) -> DataFrame:
    """Per-batch partial sums as rows ``(pos, value)``; pos < d² is G, then gb, loss, active, n."""
    A = np.asarray(A, dtype=float)
    width = d * d + 4

    def partial(batches):
        acc = np.zeros(width)
        for batch in unpack_batches(batches):
            acc += batch_sums(*_training_columns(batch), A[None], np.array([b]))[0]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(width, dtype=np.int32)), pa.array(acc)], names=["pos", "value"]
        )

    schema = T.StructType([T.StructField("pos", T.IntegerType()), T.StructField("value", T.DoubleType())])
    return _read_columns(rows).mapInArrow(partial, schema)


def pass_sums(rows: DataFrame, A: np.ndarray, b: float, d: int, engine: str = "arrow") -> PassSums:
    """One training pass over ``(y, x1, x2)`` rows at weights ``(A, b)``.

    ``engine='arrow'`` (default) sums batch matrix products in NumPy;
    ``engine='expressions'`` builds one aggregate of ``d² + 4`` column sums
    (only sensible for small ``d``).  Both give the same sums up to rounding.
    Descent re-plans its pass at every step, and a plan with ``d²`` unrolled
    sums costs more to analyse than the Arrow pass costs to run, so
    iterative training uses Arrow.
    """
    if engine == "expressions":
        r = _expression_sums(rows, A, b, d, []).first()
        n = int(r["n"] or 0)
        g = np.array([[r[f"g{i}_{j}"] or 0.0 for j in range(d)] for i in range(d)], dtype=float)
        return PassSums(n, float(r["loss_sum"] or 0.0), int(r["n_active"] or 0), g, float(r["gb_sum"] or 0.0))
    if engine != "arrow":
        raise ValueError(f"unknown engine {engine!r}")
    partials = _arrow_partials(rows, A, b, d)
    v = np.zeros(d * d + 4)
    if rows.rdd.getNumPartitions() * (d * d + 4) > DIRECT_PARTIALS_MAX:
        partials = partials.groupBy("pos").agg(F.sum("value").alias("value"))
    # few partials: add them up on the driver and save a shuffle stage per pass
    table = partials.toArrow()
    np.add.at(v, table.column("pos").to_numpy(), table.column("value").to_numpy())
    return PassSums(int(round(v[d * d + 3])), float(v[d * d + 1]), int(round(v[d * d + 2])),
                    v[: d * d].reshape(d, d), float(v[d * d]))


# Coefficients (models × (d² + 1)) evaluated in one pass; more models take further passes over the rows.
PASS_COEFFICIENTS = 2_000_000


def _shared_partials(
    rows: DataFrame, names: list, weights: np.ndarray, biases: np.ndarray, d: int, view: Callable | None, view_of: Callable | None,
) -> DataFrame:
    """Partial sums per (model index, position) of models that share their rows; each view of a batch is made once."""
    width, seen = d * d + 4, {}
    for k, name in enumerate(names):
        seen.setdefault(name if view_of is None else view_of(name), []).append(k)

    def partial(batches):
        acc = np.zeros((len(names), width))
        for batch in unpack_batches(batches):
            if view is None:
                acc += batch_sums(*_training_columns(batch), weights, biases)
                continue
            columns = {c: _numbers(batch.column(c), batch.num_rows) for c in batch.schema.names}
            for key, models in seen.items():
                y, x = view(columns, key)
                acc[models] += batch_sums(y, x, x, weights[models], biases[models])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(names), dtype=np.int32), width)),
             pa.array(np.tile(np.arange(width, dtype=np.int32), len(names))), pa.array(acc.ravel())],
            names=["g", "pos", "value"],
        )

    return (rows if view else _read_columns(rows)).mapInArrow(partial, "g int, pos int, value double")


def shared_pass_sums(
    rows: DataFrame, weights: dict, d: int, view: Callable | None = None, view_of: Callable | None = None,
) -> dict:
    """One pass for several models ``{name: (A, b)}`` that all train on the same ``(y, x1, x2)`` rows.

    With a ``view`` the rows may have any columns without nulls, and ``view(columns, name)`` gives the labels and the
    vectors that the model called ``name`` is trained on, from arrays of the columns' values.  Where several models see the
    rows alike, ``view_of(name)`` names what they share, and ``view`` gets that instead.
    """
    names, width, out = list(weights), d * d + 4, {}
    size = max(1, PASS_COEFFICIENTS // (d * d + 1))
    for part in (names[i : i + size] for i in range(0, len(names), size)):
        a = np.stack([np.asarray(weights[k][0], dtype=float) for k in part])
        b = np.array([float(weights[k][1]) for k in part])
        partials = _shared_partials(rows, part, a, b, d, view, view_of)
        if rows.rdd.getNumPartitions() * len(part) * width > DIRECT_PARTIALS_MAX:
            partials = partials.groupBy("g", "pos").agg(F.sum("value").alias("value"))
        table = partials.toArrow()
        acc = np.zeros((len(part), width))
        np.add.at(acc, (table.column("g").to_numpy(), table.column("pos").to_numpy()), table.column("value").to_numpy())
        for k, v in zip(part, acc, strict=True):
            if v[-1]:
                out[k] = PassSums(int(round(v[-1])), float(v[-3]), int(round(v[-2])), v[: d * d].reshape(d, d), float(v[d * d]))
    return out
