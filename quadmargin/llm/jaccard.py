"""Near-duplicate join: documents whose sets of word n-grams have a Jaccard similarity of at least a threshold.

1. Texts with equal n-gram sets form one *copy class*; everything after works on classes.
2. MinHash bands find classes that may be similar, and linked bands form candidate groups.
3. In a group, pairs are compared by a few MinHash values at a time.  A pair is dropped as soon as the posterior
   probability of reaching the threshold falls below a tolerance.  The rest are verified on the n-gram sets.
4. Links form the final groups.

Step 3 adds up links where it finds them and passes on only each document's count and group, never the pairs.  A
large group is cut into blocks, and every pair of blocks is compared on its own.  A text is sent only to blocks that hold
another with one of its bands, so a chain of texts that share a frame costs no more than the bands they share.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadmargin.llm.components import connected_components
from quadmargin.llm.rolling import mix, stretch_hashes
from quadmargin.session import checkpointed

BANDS, ROWS = 32, 6  # pairs at 0.8 share no band with a chance of 6e-5
STEP = 32  # MinHash values compared at a time
TOLERANCE = 1e-6  # posterior probability below which a pair is dropped
BLOCK = 1024  # classes of a group that are compared with one another at a time

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_random = np.random.default_rng(11)
_FACTOR = _random.integers(1, 2**32, BANDS * ROWS, np.uint32) | np.uint32(1)
_SHIFT = _random.integers(0, 2**32, BANDS * ROWS, np.uint32)


def ngrams(text: str, n: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``n`` words; a shorter text is one run, a blank one has none.

    Words are runs without ASCII white space, in lower case.
    """
    data = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate(([True], _SPACE[data], [True])).astype(np.int8)))
    if not len(edges):
        return np.zeros(0, np.uint64)
    words = stretch_hashes(data, edges[::2], edges[1::2])
    starts = np.arange(max(1, len(words) - n + 1))
    return np.unique(stretch_hashes(words, starts, np.minimum(starts + n, len(words))))


def minhash(grams: np.ndarray) -> np.ndarray:
    """Smallest value of the set under each of ``BANDS * ROWS`` hash functions."""
    low = np.full(len(_FACTOR), 2**32 - 1, np.uint32)
    for i in range(0, len(grams), 512):
        part = (grams[i : i + 512] >> np.uint64(32)).astype(np.uint32)
        low = np.minimum(low, (part[:, None] * _FACTOR + _SHIFT).min(axis=0))
    return low


def fewest_matches(threshold: float, tolerance: float = TOLERANCE) -> list[int]:
    """After each ``STEP`` values, the matches without which reaching the threshold is too unlikely.

    With m matches in n values and a uniform prior, the similarity has a Beta(m + 1, n - m + 1) posterior; it exceeds
    t with the probability that n + 1 trials of chance t succeed at most m times.
    """
    out = []
    for n in range(STEP, BANDS * ROWS + 1, STEP):
        above, m = 0.0, -1
        while above < tolerance:
            m += 1
            above += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


def _sketch(n: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        powers = np.uint64(2**32 + 15) ** np.arange(ROWS, dtype=np.uint64)
        for batch in batches:
            nodes, bands = [], []
            for text in batch["text"]:
                grams = ngrams(text or "", n)
                nodes.append(int(mix(grams.sum(keepdims=True) + mix(np.array([len(grams)], np.uint64)))[0].astype(np.int64)))
                keys = (minhash(grams).astype(np.uint64).reshape(BANDS, ROWS) * powers).sum(axis=1)
                bands.append(mix(keys + mix(np.arange(BANDS, dtype=np.uint64))).astype(np.int64) if len(grams) else [])
            yield batch[["id", "row"]].assign(node=nodes, bands=bands)
    return run


def _compare(threshold: float, n: int):
    """Links inside blocks, or between the two blocks, of a candidate group; rows come sorted by group."""
    least = fewest_matches(threshold)

    def links(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("node").reset_index(drop=True)
        sets = [ngrams(t or "", n) for t in group["text"]]
        hashes = np.stack([minhash(s) for s in sets])
        sizes = np.array([len(s) for s in sets])
        begins = np.concatenate(([0], np.cumsum(sizes)))[:-1]
        _, gram = np.unique(np.concatenate(sets), return_inverse=True)
        marked = np.zeros(gram.max() + 1, bool)
        side, copies = group["side"].to_numpy(), group["copies"].to_numpy()
        one_block = group["x"].iloc[0] == group["y"].iloc[0]
        count, root = np.zeros(len(group), np.int64), np.arange(len(group))
        for i in range(len(group) - 1):
            rest = np.arange(i + 1, len(group))
            if not one_block:
                rest = rest[side[rest] != side[i]]
            matches = np.zeros(len(rest), np.int64)
            for k, needed in enumerate(least):  # look at more values only while the pair may still be similar
                step = slice(k * STEP, (k + 1) * STEP)
                matches += (hashes[rest, step] == hashes[i, step]).sum(axis=1)
                rest, matches = rest[matches >= needed], matches[matches >= needed]
            if not len(rest):
                continue
            own = gram[begins[i] : begins[i] + sizes[i]]
            marked[own] = True
            first, last = begins[rest[0]], begins[rest[-1]] + sizes[rest[-1]]
            both = np.add.reduceat(marked[gram[first:last]], begins[rest[0] : rest[-1] + 1] - first, dtype=np.int64)[rest - rest[0]]
            marked[own] = False
            near = rest[both / (sizes[i] + sizes[rest] - both) >= threshold]
            if len(near):
                count[near] += copies[i]
                count[i] += copies[near].sum()
                joined = np.unique(root[np.append(near, i)])
                if len(joined) > 1:
                    root[np.isin(root, joined)] = joined[0]
        node = group["node"].to_numpy()
        return pd.DataFrame({"node": node, "links": count, "root": node[root]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
            key = batch[["block_group", "x", "y"]].apply(tuple, axis=1) if len(batch) else pd.Series(dtype=object)
            last = key == key.iloc[-1] if len(batch) else key  # its group may go on in the next batch
            held = batch[last]
            done = [links(g) for _, g in batch[~last].groupby(["block_group", "x", "y"], sort=False)]
            if done:
                yield pd.concat(done)
        if held is not None and len(held):
            yield links(held)
    return run


def blocks_met(bands: DataFrame, sides: DataFrame) -> DataFrame:
    """Every block (``other``) that holds a node with one of a ``node``'s bands, its own block included.

    ``bands`` holds (``node``, ``band``) and ``sides`` the block (``side``) of each node; nodes without one are left out.
    """
    held = bands.join(sides, "node").distinct()
    blocks = held.select("band", F.col("side").alias("other")).distinct()
    return held.select("node", "band").join(blocks, "band").select("node", "other").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8, n: int = 5) -> DataFrame:
    """One row per document: ``id_col``, ``row``, ``class_id``, ``copy_id`` and ``links``.

    ``class_id`` is the smallest id of all documents connected by links, ``copy_id`` that of the documents with the
    same n-gram set, and ``links`` the number of other documents at or above ``threshold``.  ``row`` is a hash of the
    text that tells rows with the same id apart.

    A null text counts as empty, and blank texts are copies of one another.  Repeated rows are copies.  Other columns
    are ignored.  An empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("row"), F.col(text_col).alias("text"))
    sketches = checkpointed(texts.mapInPandas(_sketch(n), "id long, row long, node long, bands array<long>"), "sketches")
    classes = checkpointed(sketches.groupBy("node").agg(F.min(F.struct("id", "row")).alias("first"), F.count("*").alias("copies")), "classes")

    bands = sketches.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low <> high")
    shared = checkpointed(shared.select("band", "low"), "bands")
    groups = connected_components(bands.join(shared, "band").select(F.col("node").alias("a"), F.col("low").alias("b")))
    groups = checkpointed(groups, "groups")

    # every pair of blocks of a group is one comparison; a group of up to BLOCK classes is a single block
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    side = F.pmod(F.xxhash64("node"), "blocks")
    members = (
        groups.join(blocks, "component").join(classes, "node")
        .select(F.col("component").alias("block_group"), "node", "copies", F.col("first.id").alias("id"), F.col("first.row").alias("row"), side.alias("side"), "blocks")
    )
    members = checkpointed(members, "members")
    met = blocks_met(bands.join(shared.select("band"), "band"), members.where("blocks > 1").select("node", "side"))
    placed = members.join(texts, (members["id"].eqNullSafe(texts["id"])) & (members["row"] == texts["row"])).join(met, "node", "left").select(
        "block_group", "node", "copies", "side", "text", F.coalesce("other", "side").alias("other"))
    placed = placed.select("block_group", F.least("side", "other").alias("x"), F.greatest("side", "other").alias("y"), "side", "node", "copies", "text")
    compared = placed.repartition("block_group", "x", "y").sortWithinPartitions("block_group", "x", "y")
    found = checkpointed(compared.mapInPandas(_compare(threshold, n), "node long, links long, root long"), "links")

    joined = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = classes.join(joined, "node", "left").join(counts, "node", "left").select(
        "node", F.col("first.id").alias("copy_id"), F.coalesce("component", "node").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
    )
    known = checkpointed(known, "known")
    firsts = known.groupBy("component").agg(F.min("copy_id").alias("class_id"))
    known = checkpointed(known.join(firsts, "component").drop("component"), "known")
    return sketches.drop("bands").join(known, "node").select(F.col("id").alias(id_col), "row", "class_id", "copy_id", "links")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8, n: int = 5) -> DataFrame:
    """``docs`` with one document left of each group of near duplicates: the one with the smallest id."""
    found = near_duplicates(docs, id_col, text_col, threshold, n)
    kept = found.groupBy("class_id").agg(F.min(F.struct(id_col, "row")).alias("first")).select("first.*")
    kept = checkpointed(kept.select(F.col(id_col).alias("_id"), F.col("row").alias("_row")), "kept")
    rows = docs.withColumn("_text_row", F.xxhash64(text_col))
    rows = rows.join(kept, rows[id_col].eqNullSafe(kept["_id"]) & (rows["_text_row"] == kept["_row"]))
    return rows.dropDuplicates(["_id", "_row"]).select(*docs.columns)
