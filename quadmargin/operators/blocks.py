"""Many models over packed rows: sums per stored model, and one fit per group by descent or quasi-Newton steps.

Training rows are packed once into blocks, one array of numbers each.  A model meets a block in one row of a join, and
NumPy sums the whole block for it, so neither the rows nor their products with models are ever multiplied out.
Weights, step counts and stopping state stay in tables; the driver only learns how many groups still run.

A group whose rows fit in one block is fitted from start to end in one task.  Larger groups take each step together, in a
job that reads all their blocks.  Each has more than a block of rows, so there are few of them, and their weights are sent
to where the blocks lie.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import asdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from quadmargin.operators.quasi_newton import Search
from quadmargin.session import checkpointed

ROWS_PER_BLOCK = 4096  # different rows per block, on average
ROWS_PER_GROUP = 65_536  # as many different rows of a group are fitted in one task
CHECK_EVERY = 10  # steps between two looks at how many groups still run


def pack(rows: DataFrame, group_col: str | None = None, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Blocks (``group_col``, ``parts``, ``block``) of ``(y, x1, x2)`` rows; ``parts`` is the group's number of blocks.

    A block holds ``times, y, x1, x2`` of each different row, end to end, or ``times, y, x1`` where the rows have no
    ``x2``.  Equal rows are counted first, so neither a group nor a row that makes up much of the table can fill one block.
    """
    keys = [] if group_col is None else [group_col]
    values = ["y", "x1", "x2"] if "x2" in rows.columns else ["y", "x1"]
    distinct = checkpointed(rows.groupBy(*keys, *values).agg(F.count("*").cast("double").alias("times")), "distinct rows")
    if group_col is None:
        placed = distinct.withColumn("parts", F.lit(max(1, -(-distinct.count() // rows_per_block))))
    else:
        placed = distinct.join(distinct.groupBy(group_col).agg(F.ceil(F.count("*") / rows_per_block).alias("parts")), group_col)
    part = F.pmod(F.xxhash64(*values), "parts").alias("part")
    row = F.concat(F.array("times", "y"), *values[1:])
    return placed.groupBy(*keys, "parts", part).agg(F.flatten(F.collect_list(row)).alias("block")).drop("part")


def _sums_at(packed: np.ndarray, w: np.ndarray, d: int, paired: bool) -> np.ndarray:
    """Sums over the rows of a block at weights ``w``: ``G`` and ``g_b``, then loss, active rows and rows."""
    rows = packed.reshape(-1, (2 * d if paired else d) + 2)
    times, y, x1, x2 = rows[:, 0], rows[:, 1], rows[:, 2 : d + 2], rows[:, -d:]
    margin = y * (((x1 @ w[:-1].reshape(d, d)) * x2).sum(axis=1) + w[-1])
    active = times * (margin < 1)
    data = ((x1 * (-y * active)[:, None]).T @ x2).ravel()
    return np.append(data, [-(y * active).sum(), (active * (1 - margin)).sum(), active.sum(), times.sum()])


def block_sums(block: Column, weights: Column, d: int, paired: bool) -> Column:
    """Sums over a block at ``weights`` (``A`` row by row, then ``b``): those of ``G`` and ``g_b``, loss, active, rows."""
    def run(blocks: pa.Array, models: pa.Array) -> pa.Array:
        out = np.empty((len(blocks), d * d + 4))
        for i, (packed, model) in enumerate(zip(blocks, models, strict=True)):
            out[i] = _sums_at(packed.values.to_numpy(), model.values.to_numpy(), d, paired)
        return pa.FixedSizeListArray.from_arrays(out.ravel(), d * d + 4).cast(pa.list_(pa.float64()))

    run.__annotations__ = {"blocks": pa.Array, "models": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "array<double>")(block, weights)


def _totals(d: int) -> list[Column]:
    """Aggregates that add up ``sums``: arrays ``g`` (``G``, then ``g_b``), and ``loss``, ``n_active`` and ``n``."""
    place = d * d
    return [
        F.array(*[F.sum(F.col("sums")[k]) for k in range(place + 1)]).alias("g"),
        *[F.sum(F.col("sums")[place + k]).alias(name) for k, name in enumerate(("loss", "n_active", "n"), 1)],
    ]


def with_every_model(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Every row with every model.

    The rows are dealt over as many places as a shuffle has partitions, and each place gets all models.  Spark
    broadcasts the models where it finds them small, and shuffles otherwise.
    """
    places = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("_place", F.pmod(F.xxhash64(*rows.columns), F.lit(places)))
    copies = models.withColumn("_place", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(places - 1).cast("long"))))
    return dealt.join(copies, "_place").drop("_place")


def model_sums(rows: DataFrame, dense: DataFrame, d: int) -> DataFrame:
    """``_totals`` of each stored model of ``dense`` (all of dimension ``d``) over the same rows, with its ``a_flat``."""
    models = dense.select("model_id", F.concat("a_flat", F.array("b")).alias("weights"))
    sums = with_every_model(pack(rows), models).select("model_id", block_sums(F.col("block"), F.col("weights"), d, "x2" in rows.columns).alias("sums"))
    return sums.groupBy("model_id").agg(*_totals(d)).join(dense.select("model_id", "a_flat"), "model_id")


def _group_blocks(rows: DataFrame, group_col: str, rows_per_block: int) -> tuple[DataFrame, DataFrame]:
    """Blocks of groups that fill one block, and those of larger groups; rows without a group are not used."""
    vectors = [c for c in ("x1", "x2") if c in rows.columns]
    named = rows.where(F.col(group_col).isNotNull()).select(F.col(group_col).alias("_group"), "y", *vectors)
    # a small block can take long to fit, so blocks are dealt by number, not by size
    places = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = checkpointed(pack(named, "_group", rows_per_block).repartition(places, F.xxhash64("_group", "block")), "blocks")
    return blocks.where("parts = 1"), blocks.where("parts > 1")


def _fit_whole(blocks: DataFrame, fit: Callable[[np.ndarray], dict], fields: str) -> DataFrame:
    """Apply ``fit`` to each group's only block; ``fields`` is the schema of what it returns."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [{"_group": g, **fit(np.asarray(block))} for g, block in zip(batch["_group"], batch["block"], strict=True)]
            if found:
                yield pd.DataFrame(found)

    kind = blocks.schema["_group"].dataType.simpleString()
    return blocks.select("_group", "block").mapInPandas(run, f"_group {kind}, {fields}")


def descent_by_group(
    rows: DataFrame, group_col: str, d: int, max_iter: int = 100, step_size: float = 0.01, reg_param: float = 0.1,
    tol: float = 1e-9, rows_per_block: int = ROWS_PER_GROUP,
) -> DataFrame:
    """One exact-gradient descent fit per group: (``group_col``, ``weights``, ``steps``, ``n``).

    Each group has its own row count and stopping test, by the rules of ``gradient_descent``.  ``weights`` holds ``A``
    row by row, then ``b``.  Rows without a group are not used.
    """
    whole, divided = _group_blocks(rows, group_col, rows_per_block)
    paired = "x2" in rows.columns
    kept = np.ones(d * d + 1)

    def fit(block: np.ndarray) -> dict:
        w = np.zeros(d * d + 1)
        for t in range(1, max_iter + 1):
            sums, eta = _sums_at(block, w, d, paired), step_size / np.sqrt(t)
            kept[:-1] = 1 - eta * reg_param
            before, w = w, kept * (w - eta * sums[: d * d + 1] / sums[-1])
            if t > 1 and np.linalg.norm(w - before) < tol * max(np.linalg.norm(w), 1.0):
                break
        return {"weights": w, "steps": t, "n": int(sums[-1])}

    found = _fit_whole(whole, fit, "weights array<double>, steps int, n long")
    if not divided.isEmpty():
        sums = block_sums(F.col("block"), F.col("weights"), d, paired)
        found = found.unionByName(_descend_together(divided, sums, d, max_iter, step_size, reg_param, tol))
    return found.withColumnRenamed("_group", group_col)


def _sums_by_group(blocks: DataFrame, models: DataFrame, sums: Column) -> GroupedData:
    """``sums`` of every block at its group's ``weights``, by group.  The models go to the blocks, which stay where they are."""
    return blocks.join(F.broadcast(models.select("_group", "weights")), "_group").select("_group", sums.alias("sums")).groupBy("_group")


def _descend_together(blocks: DataFrame, sums: Column, d: int, max_iter: int, step_size: float, reg_param: float, tol: float) -> DataFrame:
    """The fits of ``descent_by_group`` for groups of several blocks, all of which take each step in the same job."""
    blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
    zeros = F.array_repeat(F.lit(0.0), d * d + 1)
    state = blocks.select("_group").distinct().select(
        "_group", zeros.alias("weights"), F.lit(0).alias("steps"), F.lit(0.0).alias("n"), F.lit(False).alias("done"))

    def norm(v: Column) -> Column:
        return F.sqrt(F.aggregate(v, F.lit(0.0), lambda total, x: total + x * x))

    # the step number is read from the table, so all steps share these expressions and their compiled code
    step = F.col("steps") + 1
    eta = step_size / F.sqrt(step)
    moved = F.zip_with("weights", "g", lambda w, g: w - eta * g / F.col("rows"))
    shrunk = F.transform(moved, lambda w, i: F.when(i < d * d, (1 - eta * reg_param) * w).otherwise(w))
    following = F.when(F.col("done"), F.col("weights")).otherwise(shrunk)
    still = norm(F.zip_with("next", "weights", lambda a, b: a - b)) < tol * F.greatest(norm(F.col("next")), F.lit(1.0))
    stepped = [
        F.col("_group"), F.col("next").alias("weights"), F.when(F.col("done"), F.col("steps")).otherwise(step).alias("steps"),
        F.coalesce("rows", "n").alias("n"), (F.col("done") | (still & (step > 1))).alias("done"),
    ]
    for t in range(1, max_iter + 1):
        found = _sums_by_group(blocks, state.where("not done"), sums).agg(*_totals(d)).withColumnRenamed("n", "rows")
        state = checkpointed(state.join(F.broadcast(found), "_group", "left").withColumn("next", following).select(*stepped), f"step {t}")
        if t % CHECK_EVERY == 0 and state.where("not done").isEmpty():
            break
    blocks.unpersist()
    return state.select("_group", "weights", "steps", F.col("n").cast("long").alias("n"))


_VECTORS = ("point", "direction", "gradient", "values", "moves", "turns")
_SEARCH = ", ".join(f"{name} array<double>" for name in _VECTORS) + (
    ", step double, low double, high double, tries int, iterations int, stop_reason string")


def quasi_newton_by_group(
    rows: DataFrame, group_col: str, d: int, max_iter: int = 400, reg_param: float = 0.1, tol: float = 1e-9,
    rows_per_block: int = ROWS_PER_GROUP,
) -> DataFrame:
    """One quasi-Newton fit per group: (``group_col``, ``weights``, ``objective``, ``iterations``, ``stop_reason``, ``n``).

    Each group's objective is that of a fit on its rows alone.  See ``Search.advance`` for the reasons to stop.
    ``weights`` holds ``A`` row by row, then ``b``.  Rows without a group are not used.
    """
    whole, divided = _group_blocks(rows, group_col, rows_per_block)
    paired = "x2" in rows.columns

    def advance(search: Search, sums: np.ndarray) -> None:
        w, n = search.trial(), sums[-1]
        penalised = np.append(w[:-1], 0.0)
        value = sums[d * d + 1] / n + reg_param / 2 * (penalised @ penalised)
        search.advance(value, sums[: d * d + 1] / n + reg_param * penalised, max_iter, tol)

    def result(search: Search, n: float) -> dict:
        return {"weights": search.point, "objective": search.values[-1], "iterations": search.iterations,
                "stop_reason": search.stop_reason, "n": int(n)}

    def fit(block: np.ndarray) -> dict:
        search = Search.start(d * d + 1)
        while not search.stop_reason:
            sums = _sums_at(block, search.trial(), d, paired)
            advance(search, sums)
        return result(search, sums[-1])

    fields = "weights array<double>, objective double, iterations int, stop_reason string, n long"
    found = _fit_whole(whole, fit, fields)
    if not divided.isEmpty():
        found = found.unionByName(_search_together(divided, block_sums(F.col("block"), F.col("weights"), d, paired), d, advance))
    return found.withColumnRenamed("_group", group_col)


def _search_together(blocks: DataFrame, sums: Column, d: int, advance: Callable[[Search, np.ndarray], None]) -> DataFrame:
    """The fits of ``quasi_newton_by_group`` for groups of several blocks: one job evaluates the trial points of all."""
    kind = blocks.schema["_group"].dataType.simpleString()
    schema = f"_group {kind}, n double, trial array<double>, {_SEARCH}"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.to_dict("records"):
                group, sums, _, n = row.pop("_group"), row.pop("sums"), row.pop("trial", None), row.pop("n", 0.0)
                search = Search(**row) if "point" in row else Search.start(d * d + 1)
                if sums is not None:
                    advance(search, np.asarray(sums))
                    n = sums[-1]
                out.append({"_group": group, "n": n, "trial": search.trial(), **asdict(search)})
            if out:
                yield pd.DataFrame(out)

    blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
    unknown = F.lit(None).cast("array<double>").alias("sums")
    state = checkpointed(blocks.select("_group").distinct().select("_group", unknown).mapInPandas(run, schema), "searches")
    total = F.array(*[F.sum(F.col("sums")[k]) for k in range(d * d + 4)]).alias("sums")
    running, passes = F.col("stop_reason").isNull(), 0
    while passes % CHECK_EVERY or not state.where(running).isEmpty():
        found = _sums_by_group(blocks, state.where(running).select("_group", F.col("trial").alias("weights")), sums).agg(total)
        passes += 1
        state = checkpointed(state.join(F.broadcast(found), "_group", "left").mapInPandas(run, schema), f"pass {passes}")
    blocks.unpersist()
    return state.select("_group", F.col("point").alias("weights"), F.element_at("values", -1).alias("objective"), "iterations",
                        "stop_reason", F.col("n").cast("long").alias("n"))
