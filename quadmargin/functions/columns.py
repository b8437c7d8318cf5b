"""Row-level column expressions: labels, keys, hashing, validity and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^32: the hash uniform divides a 32-bit unsigned integer by this.
_TWO_POW_32 = 4294967296.0


def hash_uniform(seed, key: Column) -> Column:
    """Deterministic uniform in [0, 1) from a seed and a key.

    ``u = int(first 8 hex digits of md5(seed || ':' || key)) / 2^32``.  It only
    depends on the key, so a split made with it is the same on any cluster,
    partitioning or run, and other engines can reproduce it.
    """
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(_TWO_POW_32)


def normalized_label(label: Column) -> Column:
    """+1 stays 1.0, -1 and the old spelling 0 become -1.0, anything else null."""
    return (
        F.when(label == 1.0, F.lit(1.0))
        .when((label == -1.0) | (label == 0.0), F.lit(-1.0))
        .otherwise(F.lit(None).cast("double"))
    )


def source_key(source: Column) -> Column:
    """Source name with surrounding white space removed and lower-cased."""
    return F.lower(F.regexp_replace(source, r"^\s+|\s+$", ""))


def finite_vector(vec: Column) -> Column:
    """True when every element is non-null and finite (no NaN, no +-Infinity)."""
    return F.forall(
        vec,
        lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))),
    )


def finite_value(x: Column) -> Column:
    """True for a non-null, finite double."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def utc_day(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
