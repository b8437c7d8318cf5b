"""Training jobs: full-batch subgradient descent and the quasi-Newton trainer.

Descent (``solver='gd'``)
    From ``A = 0, b = 0``, step ``t = 1, 2, …`` with ``η = stepSize / √t``::

        D = G + κ·ρ·A           (κ = 0 exact subgradient, κ = 1 'damped')
        A ← (1 − η·λ)·(A − η·D)
        b ← b − η·g_b

    where ``G``, ``g_b`` and the active share ``ρ`` come from one Spark
    aggregate at the current weights.  The 'damped' direction reproduces the
    original recurrence, whose per-row gradient started from a copy of ``A``.
    Descent stops after ``max_iter`` steps or, from step 2 on, when the change
    of all ``d² + 1`` parameters has norm below ``tol · max(‖w_t‖, 1)``.  The
    objective ``J = mean hinge + (λ/2)‖A‖²`` is recorded at the start and after
    every step (one more pass after the last step).

Quasi-Newton (``solver='l-bfgs'``)
    ``J`` is exactly the objective of a linear SVM on the ``d²`` products
    ``x1[i]·x2[j]`` with an unpenalised intercept, so the fit is Spark MLlib's
    ``LinearSVC`` (L-BFGS with 10 corrections, distributed over the rows) on
    those products with ``standardization=False``.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quadmargin.operators.hinge import PassSums, pass_sums, shared_pass_sums


@dataclass
class FitResult:
    A: np.ndarray
    b: float
    objective_history: list[float] = field(default_factory=list)
    iterations: int = 0
    stop_reason: str = "max_iter"
    n: int = 0

    def final_objective(self) -> float:
        return self.objective_history[-1]

    def terms(self) -> list[tuple[str, int | None, int | None, float]]:
        d = self.A.shape[0]
        rows = [("A", i, j, float(self.A[i, j])) for i in range(d) for j in range(d)]
        rows.append(("b", None, None, float(self.b)))
        return rows


TERM_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("i", T.IntegerType()),
    T.StructField("j", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
])


def _step(A, b, sums: PassSums, t: int, step_size: float, reg_param: float, damped: bool):
    G, gb = sums.direction(A, damped)
    eta = step_size / math.sqrt(t)
    A_new = (1.0 - eta * reg_param) * (A - eta * G)
    b_new = b - eta * gb
    return A_new, b_new


def _converged(A_old, b_old, A_new, b_new, tol: float) -> bool:
    diff = math.sqrt(float(np.sum((A_new - A_old) ** 2)) + (b_new - b_old) ** 2)
    norm = math.sqrt(float(np.sum(A_new ** 2)) + b_new ** 2)
    return diff < tol * max(norm, 1.0)


def gradient_descent(
    rows: DataFrame,
    d: int,
    max_iter: int = 100,
    step_size: float = 0.01,
    reg_param: float = 0.1,
    tol: float = 1e-9,
    gradient: str = "exact",
    sums_of: Callable[..., PassSums] = pass_sums,
    start: FitResult | None = None,
    after_step: Callable[[FitResult], None] | None = None,
) -> FitResult:
    """Full-batch descent over persisted ``(y, x1, x2)`` rows; one aggregate per step.

    ``sums_of(rows, A, b, d)`` makes the pass, for rows of another form.  ``start`` continues from the weights and the
    step number of an earlier fit, up to step ``max_iter``.  ``after_step`` gets the state after every step; a fit that
    starts from such a state on the same rows ends like one that never stopped.
    """
    if gradient not in ("exact", "damped"):
        raise ValueError(f"gradient must be 'exact' or 'damped', not {gradient!r}")
    damped = gradient == "damped"
    start = start or FitResult(np.zeros((d, d)), 0.0)
    A, b, steps, reason = start.A, start.b, start.iterations, start.stop_reason
    history = list(start.objective_history)
    sums = sums_of(rows, A, b, d)
    if sums.n == 0:
        raise ValueError("cannot fit on an empty table")
    for t in range(steps + 1, max_iter + 1) if reason == "max_iter" else ():
        history.append(sums.objective(A, reg_param))
        A_new, b_new = _step(A, b, sums, t, step_size, reg_param, damped)
        steps = t
        done = t >= 2 and _converged(A, b, A_new, b_new, tol)
        A, b = A_new, b_new
        sums = sums_of(rows, A, b, d)
        if not np.isfinite(sums.objective(A, reg_param)):
            raise ValueError(f"the objective is not finite after step {t}: null or non-finite values, or too large a step")
        if done:
            reason = "converged"
        if after_step:
            after_step(FitResult(A, b, list(history), steps, reason, sums.n))
        if done:
            break
    history.append(sums.objective(A, reg_param))
    return FitResult(A, b, history, steps, reason, sums.n)


def shared_gradient_descent(
    rows: DataFrame,
    d: int,
    models: list,
    max_iter: int = 100,
    step_size: float = 0.01,
    reg_param: float | dict = 0.1,
    tol: float = 1e-9,
    gradient: str | dict = "exact",
    view: Callable | None = None,
    view_of: Callable | None = None,
) -> dict:
    """Descent for several named ``models`` that all train on every row, such as one per λ of a sweep.

    The rows are read once per step for all of them.  Each model keeps its own
    weights and stopping test.  ``reg_param`` and ``gradient`` may be mappings
    from model to its own setting.  With a ``view`` each model, or each ``view_of`` it, sees the rows its own way (see
    ``quadmargin.operators.hinge.shared_pass_sums``).  For one model per group of rows see
    ``quadmargin.operators.blocks.descent_by_group``.
    """

    def lam(g) -> float:
        return float(reg_param[g]) if isinstance(reg_param, dict) else float(reg_param)

    def damped(g) -> bool:
        mode = gradient[g] if isinstance(gradient, dict) else gradient
        if mode not in ("exact", "damped"):
            raise ValueError(f"gradient must be 'exact' or 'damped', not {mode!r}")
        return mode == "damped"

    state: dict = {}
    results: dict = {}

    def weights(keys):
        return {k: (state[k]["A"], state[k]["b"]) for k in keys}

    for g in models:
        state[g] = {"A": np.zeros((d, d)), "b": 0.0, "history": [], "t": 0}
    running = list(models)
    sums = shared_pass_sums(rows, weights(running), d, view, view_of)
    t = 0
    while running:
        t += 1
        next_running = []
        finished = []
        for g in running:
            st, s = state[g], sums[g]
            st["history"].append(s.objective(st["A"], lam(g)))
            A_new, b_new = _step(st["A"], st["b"], s, t, step_size, lam(g), damped(g))
            done = t >= 2 and _converged(st["A"], st["b"], A_new, b_new, tol)
            st["A"], st["b"], st["t"], st["n"] = A_new, b_new, t, s.n
            if done:
                st["reason"] = "converged"
                finished.append(g)
            elif t >= max_iter:
                st["reason"] = "max_iter"
                finished.append(g)
            else:
                next_running.append(g)
        sums = shared_pass_sums(rows, weights(next_running + finished), d, view, view_of)
        for g in finished:
            st = state[g]
            st["history"].append(sums[g].objective(st["A"], lam(g)))
            results[g] = FitResult(st["A"], st["b"], st["history"], st["t"], st["reason"], st["n"])
        running = next_running
    return results


def product_features(rows: DataFrame) -> DataFrame:
    """``(label01, features)`` with the d² products ``x1[i]·x2[j]`` as an ML vector."""
    from pyspark.ml.functions import array_to_vector

    from quadmargin.functions.linalg import outer_products

    x2 = F.col("x2") if "x2" in rows.columns else F.col("x1")
    return rows.select(
        ((F.col("y") + 1.0) / 2.0).alias("label"),
        array_to_vector(outer_products(F.col("x1"), x2)).alias("features"),
    )


def lbfgs_fit(
    rows: DataFrame,
    d: int,
    max_iter: int = 400,
    reg_param: float = 0.1,
    tol: float = 1e-9,
    symmetric: bool = False,
) -> FitResult:
    """Minimise ``J`` with MLlib's distributed L-BFGS (``LinearSVC``) on the product features.

    ``symmetric=True`` (quadratic layout) returns ``(A + Aᵀ)/2``: the products
    ``x[i]·x[j]`` and ``x[j]·x[i]`` are the same feature, so the symmetric part
    scores identically and has the smaller penalty.
    """
    from pyspark.ml.classification import LinearSVC

    svc = LinearSVC(
        maxIter=max_iter, regParam=reg_param, tol=tol, fitIntercept=True,
        standardization=False, featuresCol="features", labelCol="label",
    )
    model = svc.fit(product_features(rows))
    A = np.array(model.coefficients.toArray(), dtype=float).reshape(d, d)
    if symmetric:
        A = 0.5 * (A + A.T)
    b = float(model.intercept)
    summary = model.summary()
    history = [float(v) for v in summary.objectiveHistory]
    iterations = int(summary.totalIterations)
    # the optimiser does not say why it stopped, and a failed line search also ends it
    settled = len(history) > 1 and abs(history[-2] - history[-1]) <= 1e-6 * max(abs(history[-1]), 1e-12)
    reason = "max_iter" if iterations >= max_iter else "converged" if settled else "stopped early"
    # the reported history is that of the optimiser; the last entry is replaced
    # by J evaluated by the same training pass that descent uses
    final = pass_sums(rows, A, b, d)
    history = history[:-1] + [final.objective(A, reg_param)] if history else [final.objective(A, reg_param)]
    return FitResult(A, b, history, iterations, reason, final.n)
