"""Threshold curves and their areas, per group of rows (a model, a day, a source).

Every distinct score of a group is a threshold; a row is predicted positive
when its score is at or above it.  The threshold table holds, per threshold,
the running counts ``tp`` and ``fp`` of positives and negatives scoring at or
above it, plus the counts exactly at it.

Running totals at scale.  A window ordered by score over a whole group puts
all of that group's distinct scores into one task, and one model may serve
most of the traffic.  Instead:

1. count positives and negatives per (group, score)  – map-side combined;
2. sort these counts into ranges over the whole table, as many as Spark needs for
   their size, so that a large group gets many ranges and small ones share one;
3. total each group's part of a range and turn the totals into offsets with a window
   over one row per range;
4. run the window inside each (group, range) and add the offset.

The counts are written once before and once after they are dealt into ranges; they
are much smaller than the scored rows.

No step holds more than one range in a task.  The previous curve point of a threshold
is ``(tp − pos_at, fp − neg_at)``, so the areas are plain sums over the table, without
ordering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadmargin.functions.columns import finite_value
from quadmargin.session import checkpointed

def evaluation_rows(clean_log: DataFrame) -> DataFrame:
    """Rows with a known outcome (-1, 0 or +1) and a finite score; adds ``positive``."""
    label = F.col("label")
    return clean_log.where(
        label.isin(-1.0, 0.0, 1.0) & finite_value(F.col("score"))
    ).withColumn("positive", label == 1.0)


def threshold_table(
    rows: DataFrame,
    keys: list[str],
    score: str = "score",
    positive: str = "positive",
    ranges: int | None = None,
) -> DataFrame:
    """Per (keys, threshold): tp, fp, pos_at, neg_at, rank (1 = highest), P and N of the group.

    ``ranges`` sets the number of ranges; without it, Spark's shuffle settings do.
    """
    counts = checkpointed(rows.groupBy(*keys, F.col(score).alias("threshold")).agg(
        F.sum(F.col(positive).cast("long")).alias("pos_at"),
        F.sum((~F.col(positive)).cast("long")).alias("neg_at"),
    ))
    order = [*keys, F.desc("threshold")]
    dealt = counts.repartitionByRange(ranges, *order) if ranges else counts.repartitionByRange(*order)
    dealt = checkpointed(dealt.withColumn("range", F.spark_partition_id()), "ranges of scores")
    totals = dealt.groupBy(*keys, "range").agg(
        F.sum("pos_at").alias("bp"), F.sum("neg_at").alias("bn"), F.count(F.lit(1)).alias("bk")
    )
    group = Window.partitionBy(*keys)
    before = group.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "range",
        F.coalesce(F.sum("bp").over(before), F.lit(0)).alias("op"),
        F.coalesce(F.sum("bn").over(before), F.lit(0)).alias("on"),
        F.coalesce(F.sum("bk").over(before), F.lit(0)).alias("ok"),
        F.sum("bp").over(group).alias("P"),
        F.sum("bn").over(group).alias("N"),
    )
    within = Window.partitionBy(*keys, "range").orderBy(F.desc("threshold")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return dealt.join(offsets, on=[*keys, "range"], how="inner").select(
        *keys,
        "threshold",
        (F.sum("pos_at").over(within) + F.col("op")).alias("tp"),
        (F.sum("neg_at").over(within) + F.col("on")).alias("fp"),
        "pos_at",
        "neg_at",
        (F.row_number().over(within) + F.col("ok")).cast("int").alias("rank"),
        "P",
        "N",
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def precision_col() -> Column:
    return F.col("tp").cast("double") / (F.col("tp") + F.col("fp")).cast("double")


def recall_col() -> Column:
    return _ratio(F.col("tp"), F.col("P"))


def fpr_col() -> Column:
    return _ratio(F.col("fp"), F.col("N"))


def f1_col() -> Column:
    return _ratio(2 * F.col("tp"), F.col("tp") + F.col("fp") + F.col("P"))


def best_threshold(table: DataFrame, keys: list[str]) -> DataFrame:
    """Threshold with the largest F1 per group; ties go to the highest threshold."""
    best = F.max(F.struct(f1_col().alias("f1"), F.col("threshold").alias("threshold"))).alias("best")
    return table.groupBy(*keys).agg(best).select(
        *keys, F.col("best.threshold").alias("best_threshold"), F.col("best.f1").alias("best_f1")
    )


def pr_points(table: DataFrame, keys: list[str]) -> DataFrame:
    """Precision-recall points: point 0 at recall 0, then one per threshold, falling."""
    points = table.select(
        *keys, F.col("rank").alias("point_index"), "threshold",
        recall_col().alias("recall"), precision_col().alias("precision"),
    )
    start = table.where(F.col("rank") == 1).select(
        *keys, F.lit(0).alias("point_index"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("recall"), precision_col().alias("precision"),
    )
    return start.unionByName(points)


def roc_points(table: DataFrame, keys: list[str]) -> DataFrame:
    """ROC points: (0, 0), one per threshold, falling, then (1, 1)."""
    points = table.select(
        *keys, F.col("rank").alias("point_index"), "threshold",
        fpr_col().alias("fpr"), recall_col().alias("tpr"),
    )
    start = table.where(F.col("rank") == 1).select(
        *keys, F.lit(0).alias("point_index"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"),
    )
    last = table.groupBy(*keys).agg(F.max("rank").alias("k")).select(
        *keys, (F.col("k") + 1).cast("int").alias("point_index"), F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("fpr"), F.lit(1.0).alias("tpr"),
    )
    return start.unionByName(points).unionByName(last)


def areas(table: DataFrame, keys: list[str]) -> DataFrame:
    """Exact trapezoid areas under the ROC and PR curves per group, with P and N."""
    tp, fp = F.col("tp").cast("double"), F.col("fp").cast("double")
    P, N = F.col("P").cast("double"), F.col("N").cast("double")
    tp0, fp0 = tp - F.col("pos_at"), fp - F.col("neg_at")
    tpr = F.when(P == 0, 0.0).otherwise(tp / P)
    tpr0 = F.when(P == 0, 0.0).otherwise(tp0 / P)
    fpr = F.when(N == 0, 0.0).otherwise(fp / N)
    fpr0 = F.when(N == 0, 0.0).otherwise(fp0 / N)
    prec = tp / (tp + fp)
    prec0 = F.when(tp0 + fp0 == 0, prec).otherwise(tp0 / (tp0 + fp0))
    roc_piece = (fpr - fpr0) * (tpr + tpr0) / 2.0
    pr_piece = (tpr - tpr0) * (prec + prec0) / 2.0
    summed = table.groupBy(*keys).agg(
        F.sum(roc_piece).alias("roc"),
        F.sum(pr_piece).alias("pr"),
        F.max(fpr).alias("last_fpr"),
        F.max(tpr).alias("last_tpr"),
        F.max("P").alias("P"),
        F.max("N").alias("N"),
    )
    # the closing point (1, 1) of the ROC curve
    closing = (F.lit(1.0) - F.col("last_fpr")) * (F.col("last_tpr") + 1.0) / 2.0
    return summed.select(
        *keys,
        F.col("P").alias("positives"),
        F.col("N").alias("negatives"),
        F.when(F.col("P") == 0, 0.0).otherwise(F.col("roc") + closing).alias("area_under_roc"),
        F.when(F.col("P") == 0, 0.0).otherwise(F.col("pr")).alias("area_under_pr"),
    )


def area_with_variance(table: DataFrame, keys: list[str]) -> DataFrame:
    """(``keys``, ``area``, ``variance``): the area under the ROC curve with its sampling variance.

    A row's placement is the share of rows of the other class that it is ranked rightly against, ties counting half.  The
    area is the mean placement of the positives.  Its variance adds up the variances of both classes' placements, each
    divided by the number of rows of that class.  Groups with fewer than two rows of a class are left out.
    """
    lower = (F.col("N") - F.col("fp") + F.col("neg_at") / 2) / F.col("N")
    higher = (F.col("tp") - F.col("pos_at") / 2) / F.col("P")
    placed = table.where("P >= 2 and N >= 2").withColumns({"lower": lower, "higher": higher})
    area = placed.groupBy(*keys).agg((F.sum(F.col("pos_at") * F.col("lower")) / F.max("P")).alias("area"))

    def variance(count: str, placement: str, rows: str) -> Column:
        apart = F.col(placement) - F.col("area")  # both classes have the same mean placement
        return F.sum(F.col(count) * apart * apart) / (F.max(rows) - 1) / F.max(rows)

    spread = variance("pos_at", "lower", "P") + variance("neg_at", "higher", "N")
    return placed.join(area, keys).groupBy(*keys).agg(F.max("area").alias("area"), spread.alias("variance"))


def binned_scores(rows: DataFrame, keys: list[str], bins: int = 1000, score: str = "score") -> DataFrame:
    """Replace each score by the index of its quantile bin within its group (at most ``bins``).

    Bins are contiguous score ranges cut at approximate quantiles of the rows,
    so the binned table has at most ``bins`` thresholds per group.
    """
    probs = [k / bins for k in range(1, bins)]
    # repeated quantiles (ties) collapse once per group, not once per row
    bounds = rows.groupBy(*keys).agg(
        F.array_distinct(F.percentile_approx(score, probs, 10 * bins)).alias("bounds")
    )
    s = F.col(score)
    return rows.join(bounds, on=keys, how="inner").withColumn(
        score, F.size(F.filter(F.col("bounds"), lambda b: b < s)).cast("double")
    ).drop("bounds")
