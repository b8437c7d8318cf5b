"""Validation, layout, splitting and scaling of labelled rows.

All of it is narrow, row-local column work (no shuffle) except the scaler fit,
which is one global aggregate with map-side partial sums.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadmargin.functions.columns import finite_vector, hash_uniform, normalized_label, source_key

SPLIT_SEED = 42
TRAIN_FRACTION = 0.7


def validate_examples(current: DataFrame, d: int = 5, keep: tuple[str, ...] = ()) -> DataFrame:
    """Normalise current examples and give each unusable row its first reason; columns to ``keep`` pass through.

    Reasons, in order: null_label, bad_label (not -1, 0 or +1), null_features,
    bad_length (neither d nor 2d), non_finite (a null, NaN or infinite element).
    """
    label, feats = F.col("label"), F.col("features")
    n = F.size(feats)
    reason = (
        F.when(label.isNull(), "null_label")
        .when(normalized_label(label).isNull(), "bad_label")
        .when(feats.isNull(), "null_features")
        .when((n != d) & (n != 2 * d), "bad_length")
        .when(~finite_vector(feats), "non_finite")
    )
    layout = F.when(n == d, "quadratic").when(n == 2 * d, "paired")
    return current.select(
        "example_id",
        source_key(F.col("source")).alias("source_key"),
        normalized_label(label).alias("y"),
        layout.alias("layout"),
        reason.alias("reason"),
        "features",
        "event_time",
        *keep,
    )


def labeled_pairs(pairs: DataFrame, d: int = 4) -> DataFrame:
    """Pairs as paired-layout training rows; unusable rows keep null vectors."""
    y = normalized_label(F.col("label"))
    left, right = F.col("left"), F.col("right")

    def ok(v: Column) -> Column:
        return v.isNotNull() & (F.size(v) == d) & finite_vector(v)

    usable = F.coalesce(y.isNotNull() & ok(left) & ok(right), F.lit(False))
    return pairs.select(
        "pair_id",
        y.alias("y"),
        usable.alias("usable"),
        F.when(usable, left).alias("x1"),
        F.when(usable, right).alias("x2"),
        F.when(usable, F.concat(left, right)).alias("features"),
    )


def split_pair(features: Column, layout: Column, d: int) -> tuple[Column, Column]:
    """``(x1, x2)`` of a vector: the vector twice for quadratic rows, its halves for paired ones."""
    x1 = F.when(layout == "quadratic", features).otherwise(F.slice(features, 1, d))
    x2 = F.when(layout == "quadratic", features).otherwise(F.slice(features, d + 1, d))
    return x1, x2


def feature_layout(usable: DataFrame, d: int = 5) -> DataFrame:
    x1, x2 = split_pair(F.col("features"), F.col("layout"), d)
    return usable.select("example_id", "layout", x1.alias("x1"), x2.alias("x2"))


def infer_num_features(usable: DataFrame, features: str = "features") -> DataFrame:
    """One row: row count, shortest and longest vector, and d when they agree."""
    n = F.size(F.col(features))
    return usable.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(n).cast("int").alias("min_length"),
        F.max(n).cast("int").alias("max_length"),
    ).select(
        "rows", "min_length", "max_length",
        F.when(F.col("min_length") == F.col("max_length"), F.col("min_length")).cast("int").alias("num_features"),
    )


def hash_split(df: DataFrame, key: str, weights: list[float], seed: int = SPLIT_SEED) -> list[DataFrame]:
    """Disjoint, reproducible split by a hash of ``key``, one DataFrame per weight.

    A row goes to the first part whose cumulative share exceeds its hash
    uniform; the result depends only on the key and the seed, never on
    partitioning or run.  Without a key column, use ``DataFrame.randomSplit``.
    """
    total = float(sum(weights))
    edges, acc = [], 0.0
    for w in weights:
        acc += w / total
        edges.append(acc)
    u = hash_uniform(seed, F.col(key))
    parts = []
    lower = 0.0
    for i, upper in enumerate(edges):
        cond = (u >= F.lit(lower)) & ((u < F.lit(upper)) if i < len(edges) - 1 else F.lit(True))
        parts.append(df.where(cond))
        lower = upper
    return parts


def with_split(df: DataFrame, key: str, seed: int = SPLIT_SEED, train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Add ``u`` and ``split`` ('train' when u < train_fraction) from a hash of the key."""
    u = hash_uniform(seed, F.col(key))
    return df.withColumn("u", u).withColumn(
        "split", F.when(F.col("u") < F.lit(train_fraction), "train").otherwise("test")
    )


@dataclass(frozen=True)
class ScalerStats:
    """Per-position training statistics: counts, means and sample standard deviations."""

    n: int
    mean: np.ndarray
    std: np.ndarray

    def rows(self) -> list[tuple[int, int, float, float]]:
        return [(i, self.n, float(self.mean[i]), float(self.std[i])) for i in range(len(self.mean))]


def fit_scaler(train: DataFrame, d: int, features: str = "features") -> ScalerStats:
    """Mean and sample standard deviation of each of the d positions, in one aggregate."""
    x = F.col(features)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(d):
        aggs.append(F.avg(x.getItem(i)).alias(f"m{i}"))
        aggs.append(F.stddev_samp(x.getItem(i)).alias(f"s{i}"))
    row = train.agg(*aggs).first()
    if row is None or row["n"] == 0:
        raise ValueError("cannot fit a scaler on an empty table")
    mean = np.array([row[f"m{i}"] for i in range(d)], dtype=float)
    std = np.array([np.nan if row[f"s{i}"] is None else row[f"s{i}"] for i in range(d)], dtype=float)
    return ScalerStats(int(row["n"]), mean, std)


def scale_vector(x: Column, stats: ScalerStats, with_mean: bool = True, with_std: bool = True) -> Column:
    """Scale each position with the training statistics; a zero (or undefined) std maps to 0."""
    if not with_mean and not with_std:
        return x
    out = []
    for i in range(len(stats.mean)):
        v = x.getItem(i)
        if with_mean:
            v = v - F.lit(float(stats.mean[i]))
        if with_std:
            s = float(stats.std[i])
            v = F.lit(0.0) if (not np.isfinite(s) or s == 0.0) else v / F.lit(s)
        out.append(v)
    return F.array(*out)


def scale_blocks(x: Column, stats: ScalerStats, blocks: Column, with_mean: bool = True, with_std: bool = True) -> Column:
    """Scale a vector made of one or two blocks of d values, each with the same statistics."""
    d = len(stats.mean)
    first = scale_vector(F.slice(x, 1, d), stats, with_mean, with_std)
    second = scale_vector(F.slice(x, d + 1, d), stats, with_mean, with_std)
    return F.when(blocks == 1, first).otherwise(F.concat(first, second))
