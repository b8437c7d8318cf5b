"""Confusion counts and the weighted classification metrics derived from them.

Per group (usually a model), with classes c among the true classes present,
``n_c`` rows of true class c and ``n`` rows in all:

* recall_c    = rows true c and predicted c / n_c  (weighted: equals accuracy)
* precision_c = rows true c and predicted c / rows predicted c (0 if none)
* f1_c        = harmonic mean of the two (0 when both are 0)
* fpr_c       = rows predicted c but not true c / (n − n_c)

and each weighted metric is Σ_c (n_c / n) · metric_c.  The confusion table has
at most four rows per group, so everything after it is tiny.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def predicted_class(score: Column, threshold: Column) -> Column:
    """+1.0 at or above the threshold, −1.0 below; null for a null or non-finite score."""
    from quadmargin.functions.columns import finite_value

    return F.when(~finite_value(score), F.lit(None).cast("double")).when(
        score >= threshold, F.lit(1.0)
    ).otherwise(F.lit(-1.0))


def confusion(rows: DataFrame, keys: list[str], true_col: str = "true_class", pred_col: str = "predicted_class") -> DataFrame:
    return rows.groupBy(*keys, F.col(true_col).alias("true_class"), F.col(pred_col).alias("predicted_class")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def weighted_metrics(conf: DataFrame, keys: list[str]) -> DataFrame:
    """n, correct, accuracy and the weighted metrics from a confusion table."""

    def cell(t: float, p: float) -> Column:
        return F.sum(F.when((F.col("true_class") == t) & (F.col("predicted_class") == p), F.col("rows")).otherwise(0))

    wide = conf.groupBy(*keys).agg(
        cell(1.0, 1.0).alias("pp"), cell(1.0, -1.0).alias("pn"),
        cell(-1.0, 1.0).alias("np_"), cell(-1.0, -1.0).alias("nn"),
    )
    pp, pn, np_, nn = (F.col(c).cast("double") for c in ("pp", "pn", "np_", "nn"))
    n = pp + pn + np_ + nn
    n_pos, n_neg = pp + pn, np_ + nn
    pred_pos, pred_neg = pp + np_, pn + nn

    def ratio(a: Column, b: Column) -> Column:
        return F.when(b == 0, F.lit(0.0)).otherwise(a / b)

    rec_pos, rec_neg = ratio(pp, n_pos), ratio(nn, n_neg)
    prec_pos, prec_neg = ratio(pp, pred_pos), ratio(nn, pred_neg)

    def f1(p: Column, r: Column) -> Column:
        return F.when(p + r == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))

    def weigh(pos_value: Column, neg_value: Column) -> Column:
        # only classes present in the true labels carry weight
        return (F.when(n_pos > 0, n_pos / n * pos_value).otherwise(0.0)
                + F.when(n_neg > 0, n_neg / n * neg_value).otherwise(0.0))

    nan = F.lit(float("nan"))
    # fpr of class +1: negatives predicted +1 over the negatives; of class −1: the mirror
    fpr_pos = F.when(n_neg == 0, nan).otherwise(np_ / n_neg)
    fpr_neg = F.when(n_pos == 0, nan).otherwise(pn / n_pos)
    weighted_fpr = (F.when(n_pos > 0, n_pos / n * fpr_pos).otherwise(0.0)
                    + F.when(n_neg > 0, n_neg / n * fpr_neg).otherwise(0.0))
    return wide.select(
        *keys,
        n.cast("long").alias("n"),
        (pp + nn).cast("long").alias("correct"),
        ((pp + nn) / n).alias("accuracy"),
        weigh(prec_pos, prec_neg).alias("weighted_precision"),
        weigh(rec_pos, rec_neg).alias("weighted_recall"),
        weigh(f1(prec_pos, rec_pos), f1(prec_neg, rec_neg)).alias("weighted_f1"),
        weigh(rec_pos, rec_neg).alias("weighted_tpr"),
        weighted_fpr.alias("weighted_fpr"),
    )
