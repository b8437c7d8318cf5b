"""Small mergeable summaries of scores and outcomes, which answer how well a model ranks.

A summary holds exact counts and one KLL sketch each for the scores of positive and of negative rows.  A sketch of up to
``SIZE`` scores is exact; a larger one keeps a sample with bounded rank errors, so its size has a fixed limit.  Summaries of
any groups or days can be merged in any order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZE = 1000  # ranks are right to about a quarter of a percent
POINTS = 2520  # each of up to 10 scores fills a whole number of them


def summarise(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One summary of (``score``, ``positive``) rows per group."""
    return rows.groupBy(*keys).agg(
        F.count_if("positive").alias("positives"), F.count_if(~F.col("positive")).alias("negatives"),
        F.kll_sketch_agg_double(F.when(F.col("positive"), F.col("score")), SIZE).alias("above"),
        F.kll_sketch_agg_double(F.when(~F.col("positive"), F.col("score")), SIZE).alias("below"),
    )


def merge(summaries: DataFrame, keys: list[str]) -> DataFrame:
    """One summary per group of summaries."""
    return summaries.groupBy(*keys).agg(
        F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives"),
        F.kll_merge_agg_double("above").alias("above"), F.kll_merge_agg_double("below").alias("below"),
    )


def area_under_roc() -> Column:
    """Area under the ROC curve of a summary: how often a positive score is above a negative one, equal ones counting half.

    Both classes are read at ``POINTS`` evenly spaced ranks.  The area is 0 without positives, and else 1 without negatives.
    """
    ranks = F.array(*[F.lit((i + 0.5) / POINTS) for i in range(POINTS)])
    scores = [F.when(F.col(n) > 0, F.kll_sketch_get_quantile_double(sketch, ranks)) for n, sketch in (("positives", "above"), ("negatives", "below"))]

    def run(above: pa.Array, below: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(above, below, strict=True):
            if not (a.is_valid and b.is_valid):
                out.append(float(a.is_valid))
                continue
            a, b = a.values.to_numpy(), b.values.to_numpy()
            out.append((np.searchsorted(b, a, "left") + np.searchsorted(b, a, "right")).sum() / (2 * len(a) * len(b)))
        return pa.array(out, pa.float64())

    run.__annotations__ = {"above": pa.Array, "below": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "double")(*scores)
