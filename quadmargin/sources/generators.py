"""Distributed generators of balanced, labelled synthetic tables.

Rows come from ``spark.range`` and every cell draws its own uniform from a
hash of ``(seed, row, position)``, so a table of any size is generated in
parallel, identically on any cluster and partitioning, with nothing built on
the driver.  The distributions match the classic demo data; the random
stream does not (it cannot, without a sequential generator).

* ``single_vector_table``: ``⌊n/2⌋`` positives with Beta(1, 3) features, then
  ``⌊n/2⌋`` negatives with Gamma(shape 1, scale 2) features (an odd ``n`` loses
  one row so the classes stay balanced).
* ``paired_table``: positives Poisson(2), negatives Poisson(1), and the row is
  the vector twice (``2d`` values), the layout of two identical halves.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadmargin.functions.columns import hash_uniform

# Poisson CDF values are computed up to this count; beyond it the remaining
# probability is below 1e-12 for the rates used here.
_POISSON_MAX = 30


def _cell_uniform(seed: int, pos: int) -> Column:
    return hash_uniform(seed, F.concat_ws(":", F.col("id").cast("string"), F.lit(str(pos))))


def _poisson(u: Column, rate: float) -> Column:
    """Inverse-CDF Poisson draw: the number of CDF values at or below ``u``."""
    cdf, term, total = [], math.exp(-rate), 0.0
    for k in range(_POISSON_MAX):
        total += term
        cdf.append(total)
        term *= rate / (k + 1)
    return F.size(F.filter(F.array(*[F.lit(c) for c in cdf]), lambda c: c <= u)).cast("double")


def single_vector_table(spark: SparkSession, n: int, d: int, seed: int = 42) -> DataFrame:
    """``(id, label, features)``: Beta(1, 3) positives first, then Gamma(1, 2) negatives."""
    half = n // 2
    rows = spark.range(2 * half)
    positive = F.col("id") < half
    cells = []
    for pos in range(d):
        u = _cell_uniform(seed, pos)
        beta = F.lit(1.0) - F.pow(F.lit(1.0) - u, F.lit(1.0 / 3.0))
        gamma = -F.lit(2.0) * F.log(F.lit(1.0) - u)
        cells.append(F.when(positive, beta).otherwise(gamma))
    return rows.select("id", F.when(positive, 1.0).otherwise(-1.0).alias("label"), F.array(*cells).alias("features"))


def paired_table(spark: SparkSession, n: int, d: int, seed: int = 42) -> DataFrame:
    """``(id, label, features)`` with ``2d`` values: a Poisson vector followed by itself."""
    half = n // 2
    rows = spark.range(2 * half)
    positive = F.col("id") < half
    cells = [
        F.when(positive, _poisson(_cell_uniform(seed, pos), 2.0)).otherwise(_poisson(_cell_uniform(seed, pos), 1.0))
        for pos in range(d)
    ]
    vec = F.array(*cells)
    return rows.select("id", F.when(positive, 1.0).otherwise(-1.0).alias("label"), F.concat(vec, vec).alias("features"))
