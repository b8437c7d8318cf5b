"""Stages of the corpus pipeline on small made-up rows."""

from types import SimpleNamespace

from pyspark.sql import functions as F

import corpus_pipeline


def test_texts_without_any_language_label_stay(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 + 3", None), (3, "été", None)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_known_language(spark, docs, "").collect()) == [1, 3]


def test_mix_keeps_null_and_repeated_ids(spark):
    rows = [(None, "one two", "a"), (None, "three four", "a"), (7, "five six", "a"), (7, "seven eight", "a"), (8, "nine ten", "a"), (8, "nine ten", "a")]
    found = corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), "")
    assert found.count() == 9  # one and a half times the rows
    assert {tuple(r) for r in found.collect()} == set(rows)


def test_rejected_quality_is_dropped(spark, tmp_path, monkeypatch):
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr(corpus_pipeline.quality, "fit", lambda docs: SimpleNamespace(learned=True))
    monkeypatch.setattr(corpus_pipeline.quality, "score", lambda text, model: text.cast("double"))
    docs = spark.createDataFrame([(1, "0.6"), (2, "0.8")], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path)).collect()] == [2]


def test_documents_stay_where_no_quality_can_be_learned(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    for i, labels in enumerate(([], [(1, 1)], [(9, 0)], [(1, None)])):
        spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/{i}/labels.parquet")
        assert corpus_pipeline.keep_good_quality(spark, docs, f"{tmp_path}/{i}").count() == 2


def test_stages_of_an_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert all(stage(spark, docs, str(tmp_path)).count() == 0 for _, stage in corpus_pipeline.STAGES)


def test_stages_read_written_tables(spark, tmp_path, monkeypatch):
    spark.range(5).write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("first", lambda spark, docs, folder: docs.withColumn("more", F.lit(1)))])
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.count() == 5 and found.inputFiles() and all(f.endswith(".parquet") for f in found.inputFiles())
