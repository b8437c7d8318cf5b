"""Score drift: population stability of each day's scores against a baseline window.

For every group (a model), the baseline is the group's scores from its first
day through ``baseline_days`` days later.  Its approximate quantiles cut the
score line into ``bins`` ranges; each day's share of scores per range is then
compared with the baseline's share::

    PSI(day) = Σ_k (p_day[k] − p_base[k]) · ln(p_day[k] / p_base[k])

with every share floored at ``SHARE_FLOOR`` so an empty range stays finite.
A PSI under 0.1 is usually read as stable and over 0.25 as a shifted input.

Everything is a grouped aggregate: the edges come from ``percentile_approx``
(a mergeable sketch, combined on the map side), the range of a score from the
edges array, and the sums from counts per (group, day, range).  No group's
scores are collected in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadmargin.session import checkpointed

# Smallest share a range may take in the PSI sum (keeps ln finite for empty ranges).
SHARE_FLOOR = 1e-4
# Accuracy of the quantile sketch behind the range edges.
EDGE_ACCURACY = 10_000


def range_index(score: Column, edges: Column) -> Column:
    """0-based range of ``score``: how many edges lie strictly below it."""
    return F.size(F.filter(edges, lambda e: e < score))


def population_stability(
    rows: DataFrame,
    groups: list[str],
    day_col: str = "day",
    score_col: str = "score",
    baseline_days: int = 7,
    bins: int = 10,
) -> DataFrame:
    """``groups + [day, rows, baseline_rows, psi]`` for every (group, day) with scores."""
    keys = [F.col(g) for g in groups]
    # three passes read the scores (first day, baseline edges, ranges): write them once
    scored = checkpointed(
        rows.select(*keys, F.col(day_col).alias("day"), F.col(score_col).alias("score")), "drift_scores"
    )

    first = scored.groupBy(*groups).agg(F.min("day").alias("first_day"))
    baseline = scored.join(first, groups).where(F.col("day") < F.date_add("first_day", baseline_days))
    probs = [k / bins for k in range(1, bins)]
    edges = baseline.groupBy(*groups).agg(
        F.percentile_approx("score", probs, EDGE_ACCURACY).alias("edges"),
        F.min("first_day").alias("first_day"),
    )

    per_range = checkpointed(
        scored.join(edges, groups)
        .withColumn("range", range_index(F.col("score"), F.col("edges")))
        .withColumn("in_baseline", F.col("day") < F.date_add("first_day", baseline_days))
        .groupBy(*groups, "day", "range")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("in_baseline").alias("n_base")),
        "drift_ranges",
    )
    base_share = per_range.groupBy(*groups, "range").agg(F.sum("n_base").alias("n_base"))
    base_totals = base_share.groupBy(*groups).agg(F.sum("n_base").alias("baseline_rows"))
    day_totals = per_range.groupBy(*groups, "day").agg(F.sum("n").alias("rows"))

    grid = (
        day_totals.join(base_totals, groups)
        .withColumn("range", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    )
    shares = (
        grid.join(per_range.select(*groups, "day", "range", "n"), groups + ["day", "range"], "left")
        .join(base_share, groups + ["range"], "left")
        .select(
            *groups, "day", "rows", "baseline_rows",
            F.greatest(F.coalesce(F.col("n"), F.lit(0)) / F.col("rows"), F.lit(SHARE_FLOOR)).alias("p"),
            F.greatest(F.coalesce(F.col("n_base"), F.lit(0)) / F.col("baseline_rows"), F.lit(SHARE_FLOOR)).alias("q"),
        )
    )
    return shares.groupBy(*groups, "day", "rows", "baseline_rows").agg(
        F.sum((F.col("p") - F.col("q")) * F.log(F.col("p") / F.col("q"))).alias("psi")
    )
