"""Score expressions for the second-order model.

Two ways to evaluate ``x1ᵀ A x2 + b`` on a column:

* ``bilinear_score``: ``A`` is known on the driver (one fitted model).  The
  score is unrolled into ``Σ_i x1[i] · (Σ_j A[i, j] · x2[j]) + b`` with the
  coefficients as literals, so it stays inside whole-stage code generation.
  Zero coefficients are skipped, which keeps sparse models cheap.
* ``bilinear_score_from_columns``: ``A`` arrives per row as a flattened,
  row-major array column (for example after joining requests to many stored
  models).  It uses higher-order array functions and works for any ``d``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def bilinear_score(x1: Column, x2: Column, A: np.ndarray, b: float) -> Column:
    """``x1ᵀ A x2 + b`` with ``A`` as literals; ``x1`` indexes the rows of ``A``."""
    A = np.asarray(A, dtype=float)
    d = A.shape[0]
    total = F.lit(float(b))
    for i in range(d):
        row = [(j, float(A[i, j])) for j in range(d) if A[i, j] != 0.0]
        if not row:
            continue
        inner = None
        for j, a in row:
            term = F.lit(a) * x2.getItem(j)
            inner = term if inner is None else inner + term
        total = total + x1.getItem(i) * inner
    return total


def bilinear_score_from_columns(x1: Column, x2: Column, a_flat: Column, b: Column, d: Column) -> Column:
    """``x1ᵀ A x2 + b`` where ``A`` is a row-major array column of length ``d²``."""
    idx = F.sequence(F.lit(0), d - 1)
    a_x2 = F.transform(
        idx,
        lambda i: F.aggregate(
            idx,
            F.lit(0.0),
            lambda acc, j: acc + F.element_at(a_flat, i * d + j + 1) * F.element_at(x2, j + 1),
        ),
    )
    dot = F.aggregate(
        F.zip_with(x1, a_x2, lambda p, q: p * q), F.lit(0.0), lambda acc, v: acc + v
    )
    return dot + b


def outer_products(x1: Column, x2: Column) -> Column:
    """Row-major flattening of ``x1 x2ᵀ``: element ``i·d + j`` is ``x1[i]·x2[j]``."""
    return F.flatten(F.transform(x1, lambda p: F.transform(x2, lambda q: p * q)))
