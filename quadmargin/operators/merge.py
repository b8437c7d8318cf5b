"""Collapse repeated deliveries into one current row per key.

Every merge here is an aggregate whose state is a pair of struct extremes per
key (a semilattice: ``max`` and ``min`` are idempotent, commutative and
associative).  That gives three properties at once:

* Spark pre-aggregates on the map side, so a key holding a third of all rows
  is reduced before the shuffle instead of landing whole in one task;
* merging partial states from several batches, in any order, gives the same
  result as one pass over all rows, which is what upserts and streaming need;
* repeating a row, or merging a result with itself, changes nothing.

A conflict is detected without comparing rows pairwise: among the rows that
share an ordering key, the largest and the smallest payload differ.  For
examples, whose payload can hold kilobytes of free text, the smallest side
keeps only a 128-bit fingerprint of the payload, and the state is kept per
(example_id, revision, ingested_at): two differing rows tied on any of an
example's keys make it a conflict, in whatever batch they arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadmargin.functions.columns import source_key

EXAMPLE_PAYLOAD = ["source", "label", "features", "event_time", "meta"]
TRAINING_PAYLOAD = ["source", "label", "features", "event_time"]  # without the free text, which no model reads
EXAMPLE_COLUMNS = ["example_id", "source", "revision", "label", "features", "event_time", "ingested_at", "meta"]


def _same(a: Column, b: Column, fields: list[str]) -> Column:
    return F.struct(*[a[f] for f in fields]).eqNullSafe(F.struct(*[b[f] for f in fields]))


# ---------------------------------------------------------------- examples

def _fingerprint(cols: list[str], array_cols: tuple[str, ...] = ("features",)) -> Column:
    """128-bit fingerprint of a row's values: two independent 64-bit hashes.

    Spark's hash skips null values, so the null pattern is hashed too (a mask
    of the top-level columns, and each array element as ``(is_null, value)``);
    otherwise ``[1, null, 2]`` and ``[1, 2, null]`` would collide.
    """
    mask = F.concat_ws("", *[F.col(c).isNull().cast("int").cast("string") for c in cols])
    values = [
        F.transform(F.col(c), lambda v: F.struct(v.isNull(), F.coalesce(v, F.lit(0.0)))) if c in array_cols
        else F.col(c)
        for c in cols
    ]
    return F.struct(
        F.xxhash64(mask, *values).alias("h1"),
        F.xxhash64(F.lit("second"), mask, *values).alias("h2"),
    )


def example_partials(examples: DataFrame, keep: list[str] = EXAMPLE_PAYLOAD) -> DataFrame:
    """Partial merge state per (example_id, revision, ingested_at).

    ``top`` is the largest row by (fingerprint, payload) at that key and
    ``fp_lo`` the smallest fingerprint there: distinct rows tie on the key
    exactly when the two fingerprints differ.  ``min_source_key`` is the
    smallest normalised source among the key's rows.  Exact replays collapse
    here, before the shuffle.  Only the payload columns to ``keep`` are moved; the
    fingerprint covers all of them.
    """
    payload = [F.col(c) for c in keep]
    fp = _fingerprint(EXAMPLE_PAYLOAD)
    return examples.groupBy("example_id", "revision", "ingested_at").agg(
        F.max(F.struct(fp.alias("fp"), *payload)).alias("top"),
        F.min(fp).alias("fp_lo"),
        F.min(source_key(F.col("source"))).alias("min_source_key"),
    )


def merge_example_partials(partials: DataFrame) -> DataFrame:
    """Merge partial states of several batches into one state per (example_id, revision, ingested_at)."""
    return partials.groupBy("example_id", "revision", "ingested_at").agg(
        F.max("top").alias("top"), F.min("fp_lo").alias("fp_lo"), F.min("min_source_key").alias("min_source_key")
    )


def _per_example(state: DataFrame, *by: str) -> DataFrame:
    """Reduce merged key states to one row per example: winner, conflict flag, smallest source."""
    return state.groupBy(*by, "example_id").agg(
        F.max(F.struct("revision", "ingested_at", "top")).alias("hi"),
        F.max(F.col("top.fp") != F.col("fp_lo")).alias("conflict"),
        F.min("min_source_key").alias("min_source_key"),
    )


def current_from_partials(state: DataFrame, *by: str) -> DataFrame:
    """Current rows of a merged key state, conflicts left out, with the columns of the examples that the state keeps.

    With columns ``by``, such as a period, the states of each value are merged among themselves.
    """
    ex = _per_example(state, *by)
    places = {"example_id": "example_id", "revision": "hi.revision", "ingested_at": "hi.ingested_at"}
    places |= {c: f"hi.top.{c}" for c in state.schema["top"].dataType.names if c in EXAMPLE_PAYLOAD}
    return ex.where(~F.col("conflict")).select(*by, *[F.col(places[c]).alias(c) for c in EXAMPLE_COLUMNS if c in places])


def conflicts_from_partials(state: DataFrame) -> DataFrame:
    """Example ids with two differing rows tied on (revision, ingested_at), with the smallest source key."""
    ex = _per_example(state)
    return ex.where(F.col("conflict")).select(
        "example_id",
        F.col("min_source_key").alias("source_key"),
        F.col("hi.revision").alias("revision"),
        F.col("hi.ingested_at").alias("ingested_at"),
    )


def current_examples(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(current rows, conflicts)`` of raw example deliveries."""
    state = example_partials(examples)
    return current_from_partials(state), conflicts_from_partials(state)


# ---------------------------------------------------------- prediction log

LOG_PAYLOAD = ["model_id", "source", "score", "scored_at"]


def log_partials(log: DataFrame) -> DataFrame:
    """Partial merge state per prediction_id of prediction_log lines."""
    payload = F.struct(*[F.col(c) for c in LOG_PAYLOAD])
    return log.groupBy("prediction_id").agg(
        F.max(payload).alias("hi"),
        F.min(payload).alias("lo"),
        F.max("label").alias("label_max"),
        F.min("label").alias("label_min"),
        F.max("labeled_at").alias("labeled_at"),
    )


def merge_log_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("prediction_id").agg(
        F.max("hi").alias("hi"),
        F.min("lo").alias("lo"),
        F.max("label_max").alias("label_max"),
        F.min("label_min").alias("label_min"),
        F.max("labeled_at").alias("labeled_at"),
    )


def clean_log_from_partials(state: DataFrame) -> DataFrame:
    """One row per prediction; copies that disagree (payload, or two labels) are left out."""
    agree = _same(state["hi"], state["lo"], LOG_PAYLOAD) & (
        state["label_max"].isNull() | (state["label_max"] == state["label_min"])
    )
    return state.where(agree).select(
        "prediction_id",
        F.col("hi.model_id").alias("model_id"),
        F.col("hi.source").alias("source"),
        F.col("hi.score").alias("score"),
        F.col("label_max").alias("label"),
        F.col("hi.scored_at").alias("scored_at"),
        F.col("labeled_at"),
    )


def clean_prediction_log(log: DataFrame) -> DataFrame:
    """Collapse repeated log lines into one prediction per prediction_id."""
    return clean_log_from_partials(log_partials(log))


# ----------------------------------------------------------- score requests

REQUEST_PAYLOAD = ["model_id", "source", "features", "requested_at"]


def request_partials(requests: DataFrame) -> DataFrame:
    """Partial merge state per request_id; copies may differ only in received_at."""
    payload = F.struct(*[F.col(c) for c in REQUEST_PAYLOAD])
    return requests.groupBy("request_id").agg(
        F.max(payload).alias("hi"), F.min(payload).alias("lo"),
        F.min("requested_at").alias("first_requested"), F.max("requested_at").alias("last_requested"),
    )


def merge_request_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("request_id").agg(
        F.max("hi").alias("hi"), F.min("lo").alias("lo"),
        F.min("first_requested").alias("first_requested"), F.max("last_requested").alias("last_requested"),
    )


def requests_from_partials(state: DataFrame) -> DataFrame:
    """``(request_id, model_id, features, requested_at, conflict)`` per request.

    For a conflict, model_id and requested_at are kept only when every copy
    agrees on them, and features is null.  The extremes of the whole payload show
    whether all copies agree on its first field, model_id; requested_at, a later
    field, needs extremes of its own.
    """
    conflict = ~_same(state["hi"], state["lo"], REQUEST_PAYLOAD)
    hi, lo = state["hi"], state["lo"]
    return state.select(
        "request_id",
        F.when(~conflict | hi["model_id"].eqNullSafe(lo["model_id"]), hi["model_id"]).alias("model_id"),
        F.when(~conflict, hi["features"]).alias("features"),
        F.when(F.col("first_requested") == F.col("last_requested"), F.col("last_requested")).alias("requested_at"),
        conflict.alias("conflict"),
    )


def distinct_requests(requests: DataFrame) -> DataFrame:
    return requests_from_partials(request_partials(requests))
