"""Bounded samples of texts for fitting a model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_place(text: Column) -> Column:
    """A number from 0 to 1 by a hash of the text."""
    return F.shiftrightunsigned(F.xxhash64(text), 11) / F.lit(float(2**53))


def sample_each(rows: DataFrame, group_col: str, size: int, longest: int, text_col: str = "text", place: Column | None = None) -> DataFrame:
    """About ``size`` distinct texts of every group, or all of a group with fewer: ``group_col`` and ``text_col``.

    A text of more than ``longest`` characters is read in a stretch of that length from its middle.  The choice depends
    only on hashes of the texts, so neither copies nor large groups take the place of others.  Null texts are left out.

    ``rows`` that come from a join may bring the ``text_place`` of each text from before it.  Then Spark joins only these
    numbers to count and choose the texts, and afterwards only the chosen texts.
    """
    placed = rows.where(F.col(text_col).isNotNull()).select(group_col, text_col, (text_place(F.col(text_col)) if place is None else place).alias("place"))
    # the margin covers the error of the count, so that a group of up to `size` texts is whole
    shares = placed.groupBy(group_col).agg((1.25 * size / F.approx_count_distinct("place", 0.03)).alias("share"))
    found = shares.collect()  # one row per group
    begin = F.greatest(F.lit(1), F.floor((F.length(text_col) - longest) / 2) + 1).cast("int")
    known = F.broadcast(rows.sparkSession.createDataFrame(found, shares.schema))
    near = placed.where(F.col("place") <= max([r["share"] for r in found], default=0.0))
    if place is not None:
        # a small group needs a large share of its texts; those of the other groups in that share are left behind here
        chosen = near.join(known, group_col).where("place <= share").select(F.col("place").alias("chosen")).distinct()
        near = near.join(F.broadcast(chosen), F.col("place") == F.col("chosen"), "left_semi")
    near = near.join(known, group_col).where("place <= share")
    return near.select(group_col, "place", F.substring(text_col, begin, F.lit(longest)).alias(text_col)).distinct().drop("place")
