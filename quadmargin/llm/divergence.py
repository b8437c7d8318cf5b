"""How far the word use of a language's sources is apart, for audits of a corpus.

Term frequencies come from single-pass in-memory indexing:

1. Each task numbers the terms that it meets and notes them, document by document, until a block is full.
2. A full block is counted into postings (source, occurrences, documents) and leaves as one term-sorted run for each
   hash shard, through Spark's shuffle, so that runs outlive lost executors.
3. Each shard merges its runs with a heap, and keeps the terms that enough documents of a language have.

Sources are compared by smoothed shares of their terms.  A term that neither of two sources has counts alike for
all such terms, so this part is one product, and only terms that a source has are streamed as corrections to it.
"""

from __future__ import annotations

import heapq
import pickle
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadmargin.session import checkpointed

BLOCK = 3_000_000  # words that a task holds before it counts them
LEAST_DOCS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000  # shares are whole numbers of this part

# A term is a run of letters; every byte of a sign beyond ASCII counts as one.  Only A-Z become small.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


class _Block:
    """Terms of some documents, to be counted together."""

    def __init__(self) -> None:
        self.numbers: dict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.groups: dict[tuple[str, str], int] = defaultdict()
        self.groups.default_factory = self.groups.__len__
        self.terms: list[np.ndarray] = []
        self.group_of: list[int] = []
        self.size = 0

    def add(self, lang: str, source: str, text: str) -> None:
        words = text.encode("utf-8", "surrogatepass").translate(_LETTERS).split()
        self.terms.append(np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)))
        self.group_of.append(self.groups[lang, source])
        self.size += len(words)

    def runs(self, shards: int) -> Iterator[tuple[int, bytes]]:
        """For each shard its postings in the order of (language, term)."""
        if not self.size:
            return
        lengths = np.array([len(t) for t in self.terms])
        term, width = np.concatenate(self.terms), len(self.numbers)
        group = np.array(self.group_of)
        found, counts = np.unique(np.repeat(group, lengths) * width + term, return_counts=True)
        once = np.unique(np.repeat(np.arange(len(lengths)), lengths) * width + term)  # each term once a document
        docs = np.unique(group[once // width] * width + once % width, return_counts=True)[1]
        terms, names = list(self.numbers), list(self.groups)
        order = np.empty(width, np.int64)
        order[sorted(range(width), key=terms.__getitem__)] = np.arange(width)
        shard = np.fromiter(map(crc32, terms), np.int64, width) % shards
        langs = sorted({lang for lang, _ in names})
        lang = np.array([langs.index(lang) for lang, _ in names])
        group, term = found // width, found % width
        rows = np.lexsort((group, order[term], lang[group], shard[term]))
        group, term, counts, docs = group[rows], term[rows], counts[rows], docs[rows]
        edges = np.searchsorted(shard[term], np.arange(shards + 1))
        for k, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)):
            if a < b:
                key = lang[group[a:b]] * width + term[a:b]
                heads = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
                keys = [(langs[x // width], terms[x % width]) for x in key[heads].tolist()]
                yield k, pickle.dumps((keys, heads, np.add.reduceat(docs[a:b], heads), [s for _, s in names], group[a:b].astype(np.int32), counts[a:b]))


def _index(shards: int):
    schema = pa.schema([("shard", pa.int32()), ("run", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _Block()
        for batch in batches:
            for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text")), strict=True):
                block.add(lang.as_py(), source.as_py(), text.as_py())
                if block.size >= BLOCK:
                    for k, part in block.runs(shards):
                        yield pa.RecordBatch.from_pylist([{"shard": k, "run": part}], schema)
                    block = _Block()
        for k, part in block.runs(shards):
            yield pa.RecordBatch.from_pylist([{"shard": k, "run": part}], schema)

    return run


def _merge(least_docs: int):
    schema = pa.schema([("lang", pa.string()), ("term", pa.string()), ("source", pa.string()), ("n", pa.int64())])

    def read(payload: bytes) -> Iterator[tuple]:
        keys, heads, docs, sources, group, counts = pickle.loads(payload)
        ends = np.append(heads[1:], len(group)).tolist()
        for key, begin, end, in_docs in zip(keys, heads.tolist(), ends, docs.tolist(), strict=True):
            yield key, in_docs, sources, group, counts, begin, end

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = [read(value.as_py()) for batch in batches for value in batch.column("run")]
        rows: list[tuple] = []
        for (lang, term), found in groupby(heapq.merge(*runs, key=itemgetter(0)), key=itemgetter(0)):
            postings = list(found)
            if sum(p[1] for p in postings) < least_docs:
                continue
            total: dict[str, int] = defaultdict(int)
            for _, _, sources, group, counts, begin, end in postings:
                for source, count in zip(group[begin:end].tolist(), counts[begin:end].tolist(), strict=True):
                    total[sources[source]] += count
            rows += [(lang, term.decode("utf-8", "replace"), source, count) for source, count in total.items()]
            if len(rows) > 100_000:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True))), schema=schema)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True))), schema=schema)

    return run


def _plain(docs: DataFrame) -> DataFrame:
    return docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])


def term_frequencies(docs: DataFrame, least_docs: int = LEAST_DOCS) -> DataFrame:
    """Occurrences ``n`` of each term in each (``lang``, ``source``) that has it.

    Kept are the terms that at least ``least_docs`` documents of the language have.  Null texts, languages and sources
    count as empty.  There are as many shards as shuffle partitions, so their size follows that setting.
    """
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = _plain(docs).mapInArrow(_index(shards), "shard int, run binary")
    return runs.repartitionById(shards, F.col("shard")).mapInArrow(_merge(least_docs), "lang string, term string, source string, n bigint")


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term among all, as a whole number from 1; exact at any size."""
    wide = "decimal(38,0)"
    top = (count.cast("decimal(20,0)") + 2).cast("decimal(21,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", top.cast(wide), (total + 2 * terms).cast(wide)) + 1


def _gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of each language, and the terms that set a source apart.

    Rows (``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``), largest value first, ties by item:

    * part ``pair``: every other source of the language, with the sum over all kept terms of (p - q)² / (p + q), where
      p and q are the sources' shares of the term in billionths, smoothed by two occurrences;
    * part ``term``: the ``top`` terms that the source uses more than its language does, with the same measure.

    Every source that occurs takes part, also without terms.  A language without kept terms has distances of 0.
    Repeated rows count as often as they come.  An empty table gives no rows.
    """
    counts = checkpointed(term_frequencies(docs, least_docs), "term frequencies")
    groups = _plain(docs).select("lang", "source").distinct()
    sizes = counts.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = groups.join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    base = F.when(F.col("terms") > 0, _share(F.lit(0), F.coalesce("total", F.lit(0)), F.col("terms")))
    groups = checkpointed(groups.select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), "lang_total", "terms", base.alias("base")), "sources")

    shares = counts.join(groups, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("total"), F.col("terms")))
    of_lang = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    terms = shares.join(of_lang, ["lang", "term"]).withColumn("q", _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")))
    terms = terms.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _gap(F.col("p"), F.col("q")).alias("value"))

    # every source of the language with its share of each term that any of them has
    around = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "base"))).alias("sources"))
    found = shares.groupBy("lang", "term").agg(F.map_from_entries(F.collect_list(F.struct("source", "p"))).alias("p"))
    found = found.join(around, "lang").select("lang", F.transform("sources", lambda s: F.struct(
        s["source"].alias("source"), s["base"].alias("base"), F.try_element_at("p", s["source"]).alias("p"))).alias("sources"))
    left = found.select("lang", "sources", F.explode("sources").alias("a")).where("a.p is not null")
    both = left.select("lang", "a", F.explode("sources").alias("b")).where("a.source <> b.source and (b.p is null or a.source < b.source)")
    correction = _gap(F.col("a.p"), F.coalesce("b.p", "b.base")) - _gap(F.col("a.base"), F.col("b.base"))
    corrections = both.groupBy("lang", F.least("a.source", "b.source").alias("x"), F.greatest("a.source", "b.source").alias("y")).agg(F.sum(correction).alias("more"))
    a, b = groups.alias("a"), groups.alias("b")
    pairs = a.join(b, (F.col("a.lang") == F.col("b.lang")) & (F.col("a.source") < F.col("b.source"))).select(
        "a.lang", F.col("a.source").alias("x"), F.col("b.source").alias("y"), (F.col("a.terms") * _gap(F.col("a.base"), F.col("b.base"))).alias("none"))
    pairs = pairs.join(corrections, ["lang", "x", "y"], "left").withColumn("value", F.coalesce("none", F.lit(0)) + F.coalesce("more", F.lit(0)))
    ends = F.explode(F.array(F.struct(F.col("x").alias("source"), F.col("y").alias("item")), F.struct(F.col("y").alias("source"), F.col("x").alias("item"))))
    pairs = pairs.select("lang", "value", ends.alias("e")).select("lang", "e.source", F.lit("pair").alias("part"), "e.item", "value")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    terms = terms.withColumn("rank", rank).where(F.col("rank") <= top)
    return terms.unionByName(pairs.withColumn("rank", rank)).select("lang", "source", "part", "item", "value", "rank")
