"""Groups of near duplicates by a multi-index Hamming join on b-bit MinHash signatures.

A document's set of word shingles gives ``CHUNKS * WIDTH`` MinHash values, of which one byte each is kept.  Two documents
differ in about as many values as their sets differ.  By the pigeonhole principle, signatures that differ in fewer
than ``2 * CHUNKS`` values differ in at most one value in some chunk.  So every chunk is filed under the keys that are left
when one of its values is taken out, and such signatures always meet under a key.  Documents of similarity 0.8 also
meet when they differ more, save one pair in a million.

Documents that meet are joined in two steps, each confirmed on the full sets:

1. each document with that one which most often comes first under its keys, which joins most of a group at once;
2. where different groups still meet under a key, documents of the one with those of the other, in blocks, until the
   groups are joined or all pairs are found apart.

So a group of copies costs about as many comparisons as it has documents, and only links are passed on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadmargin.llm.components import connected_components
from quadmargin.llm.rolling import mix, stretch_hashes
from quadmargin.session import checkpointed

CHUNKS, WIDTH = 16, 7
PAIRS = 1024  # pairs of one document that a task confirms
BLOCK = 2_000_000  # shingles that a task compares with one another, or with as many others

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_random = np.random.default_rng(23)
_FACTOR = _random.integers(1, 2**32, CHUNKS * WIDTH, np.uint32) | np.uint32(1)
_SHIFT = _random.integers(0, 2**32, CHUNKS * WIDTH, np.uint32)
_POWER = np.uint64(2**40 + 15) ** np.arange(1, WIDTH + 1, dtype=np.uint64)


def shingles(text: str, n: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``n`` words; fewer words are one run, a blank text has none.

    Words are runs without ASCII white space; only A-Z become small.
    """
    data = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate(([True], _SPACE[data], [True])).astype(np.int8)))
    if not len(edges):
        return np.zeros(0, np.uint64)
    words = stretch_hashes(data, edges[::2], edges[1::2])
    starts = np.arange(max(1, len(words) - n + 1))
    return np.unique(stretch_hashes(words, starts, np.minimum(starts + n, len(words))))


def signature(grams: np.ndarray) -> np.ndarray:
    """One byte of the smallest value of the set under each hash function."""
    low = np.full(len(_FACTOR), 2**32 - 1, np.uint32)
    for i in range(0, len(grams), 512):
        part = (grams[i : i + 512] >> np.uint64(32)).astype(np.uint32)
        low = np.minimum(low, (part[:, None] * _FACTOR + _SHIFT).min(axis=0))
    return (low * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)


def chunk_keys(signatures: np.ndarray) -> np.ndarray:
    """For each signature, the keys of its chunks with one value left out."""
    terms = mix((signatures.reshape(-1, CHUNKS, WIDTH).astype(np.uint64) + np.uint64(1)) * _POWER)
    rest = terms.sum(axis=2, keepdims=True) - terms
    place = np.arange(CHUNKS * WIDTH, dtype=np.uint64).reshape(CHUNKS, WIDTH)
    return mix(rest + mix(place)).reshape(len(signatures), -1).astype(np.int64)


def _sketch(n: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            nodes, sizes, signs = [], [], []
            for text in batch["text"]:
                grams = shingles(text or "", n)
                nodes.append(int(mix(grams.sum(keepdims=True) + mix(np.array([len(grams)], np.uint64)))[0].astype(np.int64)))
                sizes.append(len(grams))
                signs.append(signature(grams).tobytes())
            yield batch[["id", "row"]].assign(node=nodes, size=sizes, signature=signs)

    return run


def _keys(signatures: Column) -> Column:
    def run(values: pa.Array) -> pa.Array:
        found = chunk_keys(np.frombuffer(b"".join(values.to_pylist()), np.uint8))
        return pa.ListArray.from_arrays(np.arange(0, found.size + 1, CHUNKS * WIDTH, dtype=np.int32), found.ravel())

    run.__annotations__ = {"values": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "array<bigint>")(signatures)


def _similar(a: Column, b: Column, percent: int, n: int) -> Column:
    """Whether the full sets of two texts share at least ``percent`` of a hundred of their union."""
    def run(left: pa.Array, right: pa.Array) -> pa.Array:
        out, last, grams = [], None, None
        for x, y in zip(left, right, strict=True):
            x = x.as_py() or ""
            if x != last:  # rows come sorted by the left document
                last, grams = x, shingles(x, n)
            other = shingles(y.as_py() or "", n)
            both = len(np.intersect1d(grams, other, assume_unique=True))
            out.append(both > 0 and 100 * both >= percent * (len(grams) + len(other) - both))
        return pa.array(out, pa.bool_())

    run.__annotations__ = {"left": pa.Array, "right": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "boolean")(a, b)


def _confirmed(pairs: DataFrame, classes: DataFrame, texts: DataFrame, percent: int, n: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) of nodes whose full sets are similar.

    A node in many pairs is spread over tasks, each of which gets its text.
    """
    size = classes.select("node", "size")
    pairs = pairs.join(size.toDF("a", "size_a"), "a").join(size.toDF("b", "size_b"), "b")
    pairs = checkpointed(pairs.where(100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")).select("a", "b"), "pairs")
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / PAIRS).cast("int").alias("parts"))
    needed = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "node")
    rows = classes.join(needed, "node").select("node", F.col("first.id").alias("id"), F.col("first.row").alias("row"))
    found = checkpointed(rows.join(texts, rows["id"].eqNullSafe(texts["id"]) & (rows["row"] == texts["row"])).select("node", "text").dropDuplicates(["node"]), "texts")
    left = found.join(parts, found["node"] == parts["a"]).select("a", "parts", F.col("text").alias("left"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    placed = pairs.join(parts, "a").withColumn("part", F.pmod(F.xxhash64("b"), "parts").cast("int")).drop("parts")
    both = placed.join(found.select(F.col("node").alias("b"), F.col("text").alias("right")), "b")
    both = both.join(left.drop("parts"), ["a", "part"])
    return both.where(_similar(F.col("left"), F.col("right"), percent, n)).select("a", "b")


def most_different(percent: int) -> int:
    """Values in which the signatures of a pair at the threshold differ at most, save one pair in a billion."""
    values, chance = CHUNKS * WIDTH, 1 - percent / 100
    return int(values * chance + 6.5 * (values * chance * (1 - chance)) ** 0.5)


def _join_groups(percent: int, n: int):
    """Links between documents of different groups in one block, or across two; no more than join the groups."""
    most = most_different(percent)

    def links(block: pd.DataFrame) -> pd.DataFrame:
        signs = np.frombuffer(b"".join(block["signature"]), np.uint8).reshape(len(block), -1)
        sets = [shingles(text or "", n) for text in block["text"]]
        sizes = np.array([len(s) for s in sets])
        gram = np.split(np.unique(np.concatenate(sets), return_inverse=True)[1], np.cumsum(sizes)[:-1])
        marked = np.zeros(sizes.sum(), bool)
        node, side, group = (block[c].to_numpy().copy() for c in ("node", "side", "component"))
        across = block["x"].iloc[0] != block["y"].iloc[0]
        found = []
        for i in range(len(block) - 1):
            rest = np.flatnonzero(group[i + 1 :] != group[i]) + i + 1
            if across:
                rest = rest[side[rest] != side[i]]
            rest = rest[(signs[rest] != signs[i]).sum(axis=1) <= most]
            if not len(rest):
                continue
            marked[gram[i]] = True
            both = np.array([np.count_nonzero(marked[gram[j]]) for j in rest])
            marked[gram[i]] = False
            for j in rest[100 * both >= percent * (sizes[i] + sizes[rest] - both)]:
                if group[j] != group[i]:
                    found.append((node[i], node[j]))
                    group[group == group[j]] = group[i]
        return pd.DataFrame(found, columns=["a", "b"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []  # parts of one block
        for batch in batches:
            place = batch[["gathering", "x", "y"]].to_numpy()
            start = np.flatnonzero(np.concatenate(([True], (place[1:] != place[:-1]).any(axis=1)))) if len(place) else []
            for a, b in zip(start, [*start[1:], len(place)], strict=True):
                if held and (held[-1][["gathering", "x", "y"]].iloc[-1].to_numpy() != place[a]).any():
                    yield links(pd.concat(held, ignore_index=True))
                    held = []
                held.append(batch.iloc[a:b])
        if held:
            yield links(pd.concat(held, ignore_index=True))

    return run


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80, n: int = 2) -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked when their sets of ``n``-word shingles share at least ``percent`` of a hundred of their
    union.  ``component_id`` is the smallest id that links lead to, the document's own included, and ``kept`` marks the
    document that bears it.  A text of fewer words is one shingle.  A text without words, or null, has none and is linked
    with nothing.  Repeated rows are copies; of rows with one id, each is kept.  Other columns are ignored.  An empty table
    gives no rows.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("row"), F.col(text_col).alias("text"))
    sketches = checkpointed(texts.mapInPandas(_sketch(n), "id long, row long, node long, size long, signature binary"), "sketches")
    filled = sketches.where("size > 0")
    classes = checkpointed(filled.groupBy("node").agg(
        F.min(F.struct("id", "row")).alias("first"), F.first("size").alias("size"), F.first("signature").alias("signature")), "copies")

    keys = classes.select("node", F.explode(_keys(F.col("signature"))).alias("key"))
    shared = keys.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low <> high")
    members = checkpointed(keys.join(shared, "key").select("key", "node", "low"), "meetings")
    firsts = members.where("node <> low").groupBy("node", "low").agg(F.count("*").alias("keys"))
    stars = firsts.groupBy("node").agg(F.max(F.struct("keys", "low")).alias("most")).select(F.col("most.low").alias("a"), F.col("node").alias("b"))
    links = checkpointed(_confirmed(stars, classes, texts, percent, n), "links")
    groups = connected_components(links)

    # groups that still meet under a key form a gathering; its documents there are compared across the groups
    placed = checkpointed(members.join(groups, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component")), "places")
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    placed = checkpointed(placed.join(mixed.select("key", "low"), "key").select("node", "component", "low").distinct(), "mixed")
    gatherings = connected_components(placed.select(F.col("component").alias("a"), F.col("low").alias("b")).distinct())
    rows = placed.select("node", "component").distinct().join(gatherings.toDF("component", "gathering"), "component").join(classes, "node")
    rows = checkpointed(rows.select("gathering", "node", "component", "size", "signature", F.col("first.id").alias("id"), F.col("first.row").alias("row")), "gatherings")
    blocks = rows.groupBy("gathering").agg(F.ceil(F.sum("size") / BLOCK).cast("int").alias("blocks"))
    rows = rows.join(texts, rows["id"].eqNullSafe(texts["id"]) & (rows["row"] == texts["row"])).dropDuplicates(["node"]).join(blocks, "gathering")
    rows = rows.withColumn("side", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.select("gathering", F.least("side", "other").alias("x"), F.greatest("side", "other").alias("y"), "side", "node", "component", "signature", "text")
    rows = rows.repartition("gathering", "x", "y").sortWithinPartitions("gathering", "x", "y")
    more = checkpointed(rows.mapInPandas(_join_groups(percent, n), "a long, b long"), "more links")
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    known = classes.join(groups, "node", "left").select("node", F.col("first.id").alias("id"), F.coalesce("component", "node").alias("component"))
    known = checkpointed(known, "groups")
    firsts = known.groupBy("component").agg(F.min("id").alias("component_id"))
    known = known.join(firsts, "component").select("node", "component_id")
    found = sketches.join(known, "node", "left").select("id", "size", F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
    return found.select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
