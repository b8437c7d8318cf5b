"""Stored models as dense coefficient rows, and scoring of vectors against them.

``model_terms`` stores a model sparsely: one row per non-zero ``A[i, j]`` (a
missing entry is 0) and one ``b`` row.  ``dense_models`` turns each model into
one row holding ``A`` flattened row-major (``d²`` values) and ``b``.  The work
per model is bounded by its own ``d²`` coefficients, never by the data.

Scoring joins vectors to that table.  Spark broadcasts it where it measures it
as small; otherwise the join is a shuffle join, where adaptive execution splits
a model that receives most of the requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadmargin.functions.columns import finite_vector
from quadmargin.functions.linalg import bilinear_score_from_columns
from quadmargin.operators.blocks import model_sums, with_every_model
from quadmargin.operators.hinge import hinge_columns

def dense_models(models: DataFrame, terms: DataFrame) -> DataFrame:
    """``(model_id, name, layout, d, threshold, retired_at, a_flat, b, stored_entries)``.

    Repeated copies of a term count once; entries outside ``0 ≤ i, j < d`` are ignored.
    """
    t = terms.groupBy("model_id", "term", "i", "j").agg(F.max("value").alias("value"))
    per_model = t.groupBy("model_id").agg(
        F.map_from_entries(
            F.collect_list(F.when(F.col("term") == "A", F.struct(F.struct("i", "j"), F.col("value"))))
        ).alias("entries"),
        F.max(F.when(F.col("term") == "b", F.col("value"))).alias("b"),
        F.sum(F.when(F.col("term") == "A", 1).otherwise(0)).cast("int").alias("stored_entries"),
    )
    m = models.select(
        "model_id", "name", "layout", F.col("num_features").alias("d"), "threshold", "retired_at", "created_at"
    )
    joined = m.join(per_model, on="model_id", how="left")
    d = F.col("d")
    a_flat = F.transform(
        F.sequence(F.lit(0), d * d - 1),
        lambda k: F.coalesce(
            F.element_at(F.col("entries"), F.struct(F.floor(k / d).cast("int").alias("i"), (k % d).cast("int").alias("j"))),
            F.lit(0.0),
        ),
    )
    return joined.select(
        "model_id", "name", "layout", "d", "threshold", "retired_at", "created_at",
        F.when(d > 0, a_flat).alias("a_flat"),
        F.coalesce(F.col("b"), F.lit(0.0)).alias("b"),
        F.coalesce(F.col("stored_entries"), F.lit(0)).alias("stored_entries"),
    )


def with_scalers(dense: DataFrame, models: DataFrame, scalers: DataFrame) -> DataFrame:
    """Add each model's ``scaler`` (``pos, mean, std`` in order of position) and whether it uses ``use_mean``, ``use_std``.

    Repeated copies of a position count once.  Models without settings use neither.
    """
    flags = models.select(
        "model_id", F.coalesce("settings.scaled_mean", F.lit(False)).alias("use_mean"),
        F.coalesce("settings.scaled_std", F.lit(False)).alias("use_std"),
    )
    positions = scalers.groupBy("model_id", "pos").agg(F.max("mean").alias("mean"), F.max("std").alias("std"))
    stats = positions.groupBy("model_id").agg(F.sort_array(F.collect_list(F.struct("pos", "mean", "std"))).alias("scaler"))
    return dense.join(flags, "model_id").join(stats, "model_id", "left")


def _scale(x: Column) -> Column:
    """``x`` scaled as its model asks; a position with deviation 0 becomes 0."""
    def one(v: Column, s: Column) -> Column:
        centred = F.when(F.col("use_mean"), v - s["mean"]).otherwise(v)
        return F.when(~F.col("use_std"), centred).when(s["std"] == 0, 0.0).otherwise(centred / s["std"])

    return F.when(F.col("use_mean") | F.col("use_std"), F.zip_with(x, F.col("scaler"), one)).otherwise(x)


def match_models(requests: DataFrame, dense: DataFrame) -> DataFrame:
    """Put the named model beside each deduplicated request and say whether it can be scored.

    ``requests``: ``(request_id, model_id, features, requested_at, conflict)``; further columns are kept.
    The output has the model's ``d``, ``a_flat``, ``b`` and ``threshold``, and ``status``: 'conflict',
    'unknown_model', 'bad_vector', 'retired' or 'ok'.  For the last two it also has the ``layout``, which
    follows the vector length (d → quadratic, 2d → paired) whatever the model was trained for, and the
    vectors ``x1`` and ``x2``.

    Models from ``with_scalers`` have vectors scaled first; status 'no_scaler' (before
    'retired') says that a model lacks the statistics of exactly the vector's positions.
    """
    scaling = [c for c in ("scaler", "use_mean", "use_std") if c in dense.columns]
    models = dense.select("model_id", "d", "a_flat", "b", "threshold", "retired_at", *scaling, F.lit(True).alias("known"))
    j = requests.join(models, on="model_id", how="left")
    x, d = F.col("features"), F.col("d")
    n = F.size(x)
    layout = F.when(n == d, "quadratic").when(n == 2 * d, "paired")
    well_formed = x.isNotNull() & layout.isNotNull() & finite_vector(x)
    no_scaler = F.lit(False)
    if scaling:
        fits = F.transform("scaler", lambda s: s["pos"]) == F.sequence(F.lit(0), n - 1)
        no_scaler = (F.col("use_mean") | F.col("use_std")) & ~F.coalesce(fits, F.lit(False))
    status = (
        F.when(F.col("conflict"), "conflict")
        .when(F.col("known").isNull(), "unknown_model")
        .when(~F.coalesce(well_formed, F.lit(False)), "bad_vector")
        .when(no_scaler, "no_scaler")
        .when(F.col("retired_at").isNotNull() & (F.col("retired_at") <= F.col("requested_at")), "retired")
        .otherwise("ok")
    )
    scored_ok = status.isin("ok", "retired")
    x = _scale(x) if scaling else x
    kept = [c for c in requests.columns if c not in ("features", "conflict")]
    return j.select(
        *kept, "d", "a_flat", "b", "threshold", status.alias("status"), F.when(scored_ok, layout).alias("layout"),
        F.when(scored_ok, F.when(n == d, x).otherwise(F.slice(x, 1, d))).alias("x1"),
        F.when(scored_ok, F.when(n == d, x).otherwise(F.slice(x, d + 1, d))).alias("x2"),
    )


def score_against_models(requests: DataFrame, dense: DataFrame) -> DataFrame:
    """Score deduplicated requests with the model each one names, and classify them at its threshold.

    Takes what ``match_models`` takes.  Requests that cannot be scored keep their row, with a null ``layout``,
    ``score`` and ``prediction``.
    """
    score = bilinear_score_from_columns(F.col("x1"), F.col("x2"), F.col("a_flat"), F.col("b"), F.col("d"))
    scored = match_models(requests, dense).withColumn("score", F.when(F.col("layout").isNotNull(), score))
    prediction = F.when(F.col("score") >= F.coalesce("threshold", F.lit(0.0)), 1.0).when(F.col("score").isNotNull(), -1.0)
    first = ["request_id", "model_id", "layout", "score", "prediction", "status", "requested_at"]
    others = [c for c in requests.columns if c not in (*first, "features", "conflict")]
    return scored.withColumn("prediction", prediction).select(*first, *others)


def largest_contributions(matched: DataFrame, k: int) -> DataFrame:
    """The ``k`` feature interactions that moved each score most: ``request_id``, ``rank``, ``i``, ``j``, ``contribution``.

    ``matched`` comes from ``match_models``.  In the quadratic layout (i, j) and (j, i) are one interaction, i ≤ j.
    Interactions that contribute nothing are left out; equal ones are ordered by i, then j.
    """
    def contribution(a: Column, at: Column) -> Column:
        d = F.col("d")
        i, j = F.floor(at / d).cast("int"), (at % d).cast("int")
        mirrored = F.when((F.col("layout") == "quadratic") & (i < j), F.get("a_flat", j * d + i)).otherwise(0.0)
        value = (a + mirrored) * F.get("x1", i) * F.get("x2", j)
        return F.struct((-F.abs(value)).alias("order"), i.alias("i"), j.alias("j"), value.alias("contribution"))

    each = F.filter(F.transform("a_flat", contribution), lambda c: (c["order"] != 0) & ((F.col("layout") == "paired") | (c["i"] <= c["j"])))
    first = matched.where(F.col("layout").isNotNull()).select("request_id", F.posexplode(F.slice(F.array_sort(each), 1, k)).alias("at", "c"))
    return first.select("request_id", (F.col("at") + 1).alias("rank"), "c.i", "c.j", "c.contribution")


def model_hinge_rows(rows: DataFrame, dense: DataFrame) -> DataFrame:
    """Score, margin, active flag and loss of every ``(key..., y, x1, x2)`` row under every model of ``dense``."""
    joined = with_every_model(rows, dense.select("model_id", "d", "a_flat", "b"))
    scored = joined.withColumn("score", bilinear_score_from_columns(F.col("x1"), F.col("x2"), F.col("a_flat"), F.col("b"), F.col("d")))
    cols = hinge_columns(F.col("score"), F.col("y"))
    return scored.select("*", *[c.alias(name) for name, c in cols.items() if name != "score"])


def model_gradients(rows: DataFrame, dense: DataFrame, d: int, reg_param: float, damped: bool = False) -> DataFrame:
    """Subgradient of ``J`` for each stored model of ``dense`` over the same rows.

    One row per ``(model_id, term, i, j)``: the 'A' entries of ``G + (κ·ρ + λ)·A``, where ``κ`` is 1 if ``damped``,
    and the 'b' entry ``g_b``.
    """
    pull = F.lit(reg_param) + (F.col("n_active") / F.col("n") if damped else F.lit(0.0))
    a_and_zero = F.concat("a_flat", F.array(F.lit(0.0)))  # the intercept has no penalty
    entries = F.zip_with(F.col("g"), a_and_zero, lambda g, a: g / F.col("n") + pull * a)
    in_a = F.col("k") < d * d
    return model_sums(rows, dense, d).select("model_id", F.posexplode(entries).alias("k", "value")).select(
        "model_id", F.when(in_a, "A").otherwise("b").alias("term"), F.when(in_a, F.floor(F.col("k") / d).cast("int")).alias("i"),
        F.when(in_a, F.col("k") % d).alias("j"), "value",
    )


def model_objectives(rows: DataFrame, dense: DataFrame, d: int, reg_param: float) -> DataFrame:
    """n, active share, mean loss and ``J`` of each stored model of ``dense`` over the same rows."""
    norm2 = F.aggregate("a_flat", F.lit(0.0), lambda total, v: total + v * v)
    return model_sums(rows, dense, d).select(
        "model_id", F.col("n").cast("long").alias("n"), (F.col("n_active") / F.col("n")).alias("active_share"),
        (F.col("loss") / F.col("n")).alias("mean_loss"), (F.col("loss") / F.col("n") + 0.5 * reg_param * norm2).alias("objective"),
    )
