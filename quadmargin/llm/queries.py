"""The operators applied to the standard corpus tables; each function takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadmargin.llm import divergence, hamming, hosts, jaccard, language, mixing, nearest, page_quality, pieces, quality, token_store
from quadmargin.session import work_folder

# Manual decisions about urls, before any reputation.
URL_RULES = [
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"),
]
GOOD_QUALITY = 0.7


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """A fixed quarter of the documents that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def predict_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    docs = _table(spark, data_dir, "documents")
    found = language.identify(F.col("text"), language.fit(docs.where(~held_out())))
    rows = docs.select("doc_id", held_out().alias("held_out"), found.alias("found"))
    return rows.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the url of every page, by rule or by the reputation of its host.

    Which pages are bad is learned from the quality labels of documents.  Without labels every host is allowed.
    """
    labelled = quality.with_labels(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels").select("doc_id", "quality"))
    weights = page_quality.fit_bad_text(labelled)
    pages = _table(spark, data_dir, "pages")
    # a column of its own, so that the text is taken from each page once and not for every share
    texts = pages.select("url", page_quality.visible_text(F.col("html")).alias("text"))
    outcomes = texts.select("url", page_quality.is_bad(F.col("text"), weights).alias("bad"))
    return hosts.judge_urls(pages.select("page_id", "url"), hosts.host_reputation(outcomes), URL_RULES).drop("url")


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group and number of links of every document."""
    return jaccard.near_duplicates(_table(spark, data_dir, "documents")).drop("row")


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as counts and digests."""
    docs = _table(spark, data_dir, "documents")
    found = docs.select("doc_id", pieces.encode_and_decode(F.col("text")).alias("found")).select("doc_id", "found.*")
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth embedding."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest.nearest_neighbours(vectors.where("vec_id % 100 = 0"), vectors)


def store_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document written to token shards and looked up again by key."""
    docs = _table(spark, data_dir, "documents")
    folder = work_folder(spark, "tokens")
    token_store.write_tokens(docs, folder)
    found = token_store.read_tokens(docs, folder)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels that are not held out."""
    docs = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").where(~held_out()).select("doc_id", "quality")
    model = quality.fit(quality.with_labels(docs, labels))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def source_weights(docs: DataFrame) -> DataFrame:
    """Weights 3, 1 and 2 in turn, over the sources in order, a null source last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    return docs.select("source").distinct().withColumn("weight", F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), (F.row_number().over(order) - 1) % 3 + 1))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    docs = _table(spark, data_dir, "documents")
    return mixing.mix_sources(docs, source_weights(docs), budget_share=1.5, max_repeats=2)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near duplicates of every document, by pairs of words, and which document of it stays."""
    return hamming.near_duplicate_groups(_table(spark, data_dir, "documents"))


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set them apart."""
    return divergence.source_divergence(_table(spark, data_dir, "documents"))
