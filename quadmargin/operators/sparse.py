"""Training passes over sparse vectors.

Rows hold the values that are not zero and their positions, as two arrays.  A batch of such arrays is a compressed
sparse block, so a row with k such values takes space for k and work for k² products, whatever the length ``d``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadmargin.batches import unpack_batches
from quadmargin.operators.hinge import DIRECT_PARTIALS_MAX, PassSums, batch_sums

DENSE_FROM = 4  # a batch is made dense when its rows are at most this many times as long as their number of values
PRODUCTS = 4_000_000  # products of two values that are held at a time


def entries(vector: Column) -> Column:
    """Struct (``size``, ``indices``, ``values``) of a Spark ML vector, without the zeros of a dense one."""
    v = F.unwrap_udt(vector)
    places = F.filter(F.sequence(F.lit(0), F.size(v["values"]) - 1), lambda i: v["values"][i] != 0.0)
    dense = F.when(F.size(v["values"]) > 0, places).otherwise(F.array().cast("array<int>"))
    return F.when(v["type"] == 0, F.struct(v["size"].alias("size"), v["indices"].alias("indices"), v["values"].alias("values"))).when(
        v["type"] == 1, F.struct(F.size(v["values"]).alias("size"), dense.alias("indices"), F.filter(v["values"], lambda x: x != 0.0).alias("values")))


def split_entries(rows: DataFrame, d: int, paired: bool) -> DataFrame:
    """Rows (``y``, ``i1``, ``v1``) from (``y``, ``x``), and ``i2``, ``v2`` when some vectors are two of length ``d``."""
    pairs = F.arrays_zip(F.col("x.indices").alias("i"), F.col("x.values").alias("v"))
    if not paired:
        return rows.select("y", F.col("x.indices").alias("i1"), F.col("x.values").alias("v1"))
    halves = rows.select("y", F.filter(pairs, lambda e: e["i"] < d).alias("a"), F.when(F.col("x.size") == d, pairs).otherwise(
        F.transform(F.filter(pairs, lambda e: e["i"] >= d), lambda e: F.struct((e["i"] - d).alias("i"), e["v"].alias("v")))).alias("b"))
    return halves.select("y", F.col("a.i").alias("i1"), F.col("a.v").alias("v1"), F.col("b.i").alias("i2"), F.col("b.v").alias("v2"))


def _products(n1: np.ndarray, n2: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For rows with ``n1`` and ``n2`` values: the row and both places of every product inside a row."""
    row = np.repeat(np.arange(len(n1)), n1)
    times = n2[row]
    left = np.repeat(np.arange(len(row)), times)
    right = np.arange(len(left)) + np.repeat((np.cumsum(n2) - n2)[row] - (np.cumsum(times) - times), times)
    return row[left], left, right


def _dense(batch: pa.RecordBatch, half: str, counts: np.ndarray, d: int) -> np.ndarray:
    x = np.zeros(len(counts) * d)
    places, values = (batch.column(c + half).flatten().to_numpy(zero_copy_only=False) for c in "iv")
    x[np.repeat(np.arange(len(counts)) * d, counts) + places] = values
    return x.reshape(-1, d)


def pass_sums(rows: DataFrame, A: np.ndarray, b: float, d: int) -> PassSums:
    """The sums of ``quadmargin.operators.hinge.pass_sums``, over sparse rows; only positions that occur are summed."""
    flat, width = np.asarray(A, dtype=float).ravel(), d * d + 4

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = np.zeros(width)
        for batch in unpack_batches(batches):
            second = ("i2", "v2") if "i2" in batch.schema.names else ("i1", "v1")
            n1, n2 = (pc.list_value_length(batch.column(c)).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("i1", second[0]))
            if d <= DENSE_FROM * n1.mean():  # then whole matrices take less time than single products
                y, x1 = batch.column("y").to_numpy(), _dense(batch, "1", n1, d)
                x2 = x1 if second[0] == "i1" else _dense(batch, "2", n2, d)
                acc += batch_sums(y, x1, x2, flat.reshape(1, d, d), np.array([b]))[0]
                continue
            part = np.cumsum(n1 * n2) // PRODUCTS
            for k in np.unique(part):
                own = np.flatnonzero(part == k)
                rows_k = batch.slice(own[0], len(own))
                i1, v1, i2, v2 = (rows_k.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("i1", "v1", *second))
                y = rows_k.column("y").to_numpy(zero_copy_only=False)
                row, left, right = _products(n1[own], n2[own])
                place, product = i1[left].astype(np.int64) * d + i2[right], v1[left] * v2[right]
                margin = y * (np.bincount(row, flat[place] * product, len(y)) + b)
                active = margin < 1.0
                w = np.where(active, -y, 0.0)
                np.add.at(acc, place, w[row] * product)
                acc[d * d :] += w.sum(), np.where(active, 1.0 - margin, 0.0).sum(), active.sum(), len(y)
        found = np.flatnonzero(acc)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(acc[found])], names=["pos", "value"])

    partials = rows.mapInArrow(partial, "pos long, value double")
    if rows.rdd.getNumPartitions() * width > DIRECT_PARTIALS_MAX:
        partials = partials.groupBy("pos").agg(F.sum("value").alias("value"))
    table, v = partials.toArrow(), np.zeros(width)
    np.add.at(v, table.column("pos").to_numpy(), table.column("value").to_numpy())
    return PassSums(int(round(v[-1])), float(v[-3]), int(round(v[-2])), v[: d * d].reshape(d, d), float(v[d * d]))
