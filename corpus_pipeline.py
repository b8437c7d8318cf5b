"""From raw documents to token ids: filter, remove near duplicates, mix the sources and encode.

Every stage takes (spark, docs, sf_dir) and returns a DataFrame; ``run`` writes each result as Parquet to a new
folder under ``spark.checkpoint.dir``, where it stays, and reads it again for the next stage.  All stages but the last
return the columns of their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadmargin.llm import jaccard, language, mixing, pieces, quality
from quadmargin.llm.queries import GOOD_QUALITY, source_weights
from quadmargin.session import checkpointed, work_folder

LEAST_LANGUAGE_SCORE = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier learned from ``labels`` scores below ``GOOD_QUALITY``.

    If ``labels`` does not have both good and bad documents among ``docs``, nothing can be learned, and all stay.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    model = quality.fit(quality.with_labels(docs, labels))
    if not model.learned:
        return docs
    return docs.where(quality.score(F.col("text"), model) >= GOOD_QUALITY)


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language stays unclear.

    If no document has a language label, no language can be learned, and all documents with letters stay.
    """
    model = language.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(F.col("text"), model)
    return docs.where(found["score"] >= LEAST_LANGUAGE_SCORE)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave the document with the smallest id of each group of near duplicates.

    Links can form chains, so a document may go that is similar to others of its group but not to the one that stays.
    """
    return jaccard.keep_one(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix does, so its row may go or come twice.

    Rows are told apart by id and content, so null and repeated ids are no obstacle.  A document without words adds
    nothing to a mix and goes.
    """
    row = F.concat_ws("/", F.col("doc_id").cast("string"), F.xxhash64(*docs.columns).cast("string"))
    keyed = docs.withColumn("_row", row)
    mixed = mixing.mix_sources(keyed, source_weights(docs), budget_share=1.5, max_repeats=2, id_col="_row")
    times = mixed.where("taken > 0").groupBy("_row").agg(F.sum(F.col("taken") / F.col("size")).cast("int").alias("_times"))
    rows = keyed.dropDuplicates(["_row"]).join(checkpointed(times, "taken"), "_row")
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``source`` and the token ids of each text, with an end id."""
    return docs.select("doc_id", "source", pieces.encode(F.col("text")).alias("ids"))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_language),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = work_folder(spark, name)
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
