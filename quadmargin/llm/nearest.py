"""Nearest neighbours by Euclidean distance, as a join of vector blocks.

Vectors are packed into blocks and stored a second time as int8 with one scale each.  A tile of int8 products
gives all distances between two blocks up to a known quantisation error.  Only pairs that could still be among
the nearest are computed again from the original vectors in double precision, so the result is exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1024  # vectors per block; a pair of blocks is one tile
PART = 262_144  # vectors of one side that a task compares with a part of the other side

_BLOCKS = "dim int, ids binary, vectors binary"


def _pack(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of usable vectors of one length."""
    for batch in rows:
        good: dict[int, list] = {}
        for i, v in zip(batch["id"], batch["vector"], strict=True):
            if v is not None and i == i and i is not None:
                x = np.asarray(v, np.float64)  # null components become NaN
                if len(x) and np.isfinite(x).all() and x.any():
                    good.setdefault(len(x), []).append((i, x))
        for dim, found in good.items():
            for k in range(0, len(found), BLOCK):
                ids, vectors = zip(*found[k : k + BLOCK], strict=True)
                yield pd.DataFrame({"dim": [dim], "ids": [np.array(ids, np.int64).tobytes()], "vectors": [np.stack(vectors).tobytes()]})


class _Block:
    """Vectors with their int8 form: ``vectors`` is about ``scale * codes``, and off by ``error`` in length."""

    def __init__(self, dim: int, ids: bytes, vectors: bytes):
        self.ids = np.frombuffer(ids, np.int64)
        self.vectors = np.frombuffer(vectors, np.float64).reshape(-1, dim)
        self.scale = np.abs(self.vectors).max(axis=1) / 127
        self.codes = np.rint(self.vectors / self.scale[:, None]).astype(np.int8)
        self.error = np.linalg.norm(self.vectors - self.scale[:, None] * self.codes, axis=1)
        self.square = self.scale**2 * (self.codes.astype(np.int32) ** 2).sum(axis=1)
        self.repeats = len(self.ids) - len(np.unique(self.ids))


def _distance_bounds(q: _Block, c: _Block) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bound of every distance between two blocks."""
    # sums of int8 products are exact in float32 while they stay below 2**24
    kind = np.float32 if q.codes.shape[1] * 127**2 < 2**24 else np.float64
    product = (q.codes.astype(kind) @ c.codes.astype(kind).T).astype(np.float64)
    square = q.square[:, None] + c.square - 2 * q.scale[:, None] * c.scale * product
    slack = 1e-12 * (q.square[:, None] + c.square)  # rounding of the line above
    error = q.error[:, None] + c.error
    return np.sqrt(np.maximum(square - slack, 0)) - error, np.sqrt(np.maximum(square, 0) + slack) + error


def nearest_neighbours(queries: DataFrame, candidates: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 10) -> DataFrame:
    """The ``k`` nearest candidates of each query: ``query_id``, ``rank`` from 1, ``id_col``, ``score`` (distance).

    Ties go to the smaller id.  A query is never its own neighbour.  Vectors that are null, empty, all zero or hold
    null or non-finite components take no part, nor do rows without an id; only vectors of equal length are
    compared.  A repeated id counts once, with its nearest vector.
    """
    def blocks(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).mapInPandas(_pack, _BLOCKS)

    def search(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[tuple, list] = {}  # the k nearest so far of each query seen by this task
        for batch in rows:
            for dim, q_ids, q_vectors, ids, vectors in batch.itertuples(index=False):
                q, c = _Block(dim, q_ids, q_vectors), _Block(dim, ids, vectors)
                low, high = _distance_bounds(q, c)
                own = q.ids[:, None] == c.ids
                low[own] = high[own] = np.inf
                place = min(k + c.repeats, len(c.ids)) - 1
                limit = np.partition(high, place, axis=1)[:, place]
                for i, query in enumerate(q.ids):
                    key = (query, q.vectors[i].tobytes())
                    held = best.get(key, [])
                    reach = min(limit[i], held[-1][0]) if len(held) == k else limit[i]
                    near = np.flatnonzero((low[i] <= reach) & ~own[i])
                    if not len(near):
                        continue
                    exact = np.sqrt(((c.vectors[near] - q.vectors[i]) ** 2).sum(axis=1))
                    order = np.lexsort((c.ids[near], exact))
                    merged = heapq.merge(held, zip(exact[order].tolist(), c.ids[near][order].tolist(), strict=True))
                    seen: dict[int, float] = {}
                    for distance, other in merged:
                        seen.setdefault(other, distance)
                        if len(seen) == k:
                            break
                    best[key] = [(distance, other) for other, distance in seen.items()]
        found = [(key[0], other, distance) for key, held in best.items() for distance, other in held]
        yield pd.DataFrame(found, columns=["query_id", "other", "score"])

    # a grid of parts: each part of the queries meets each part of the candidates in one place
    spark = candidates.sparkSession
    n_queries, n_candidates = queries.count(), candidates.count()
    rows = max(1, -(-n_queries // PART))
    columns = max(1, -(-n_candidates // PART), min(-(-n_candidates // (2 * BLOCK)), 2 * spark.sparkContext.defaultParallelism))

    def part(ids: str, parts: int) -> Column:
        return F.pmod(F.xxhash64(ids), F.lit(parts))

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))

    asked = blocks(queries).select("dim", F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"))
    asked = asked.withColumn("row", part("q_ids", rows)).withColumn("column", every(columns))
    offered = blocks(candidates).withColumn("column", part("ids", columns)).withColumn("row", every(rows))
    tiles = asked.join(offered, ["dim", "row", "column"]).select("dim", "q_ids", "q_vectors", "ids", "vectors")
    near = tiles.mapInPandas(search, "query_id long, other long, score double")
    near = near.groupBy("query_id", "other").agg(F.min("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy("score", "other")
    ranked = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("other").alias(id_col), "score")
