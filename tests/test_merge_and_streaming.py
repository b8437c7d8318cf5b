"""Laws of the merges (order, repeats, batches) and of the streaming jobs (restart, retry)."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quadmargin.operators import merge
from quadmargin.plans import evaluation, examples, serving
from quadmargin.sources.tables import read_table
from quadmargin.streaming import jobs


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_current_examples_laws(spark, odd):
    raw = read_table(spark, odd, "examples")
    current, conflicts = merge.current_examples(raw)
    base = _rows(current)
    assert conflicts.count() > 0
    # order and repeated rows do not matter
    shuffled = raw.unionByName(raw.sample(0.3, seed=1)).orderBy(F.rand(7)).repartition(5)
    assert _rows(merge.current_examples(shuffled)[0]) == base
    # merging the output with itself changes nothing
    again = merge.current_examples(current.unionByName(current))[0]
    assert _rows(again) == base
    # two batches split by ingested_at, the second merged onto the first, give the same rows
    cut = raw.selectExpr("percentile_approx(unix_micros(ingested_at), 0.5)").first()[0]
    first = raw.where(F.unix_micros("ingested_at") <= cut)
    second = raw.where(F.unix_micros("ingested_at") > cut)
    state = merge.merge_example_partials(merge.example_partials(first).unionByName(merge.example_partials(second)))
    assert _rows(merge.current_from_partials(state)) == base
    short = merge.current_from_partials(merge.example_partials(raw, merge.TRAINING_PAYLOAD))
    assert "meta" not in short.columns and _rows(short) == _rows(current.drop("meta"))


def test_prediction_log_clean_ignores_repeats_and_order(spark, odd):
    log = read_table(spark, odd, "prediction_log")
    base = _rows(merge.clean_prediction_log(log))
    noisy = log.unionByName(log.sample(0.5, seed=3)).orderBy(F.rand(3))
    assert _rows(merge.clean_prediction_log(noisy)) == base


def test_split_is_disjoint_and_reproducible(spark, sf001):
    a = examples.train_test_split(spark, sf001)
    b = examples.train_test_split(spark, sf001).repartition(3)
    assert _rows(a) == _rows(b)
    assert a.select("example_id").distinct().count() == a.count()
    assert set(r[0] for r in a.select("split").distinct().collect()) == {"train", "test"}


def _stage(spark, data_dir, table, order_col, parts, root):
    """Copy a table into several files, in arrival order, and return the staging folder."""
    df = read_table(spark, data_dir, table)
    folder = f"{root}/all/{table}.parquet"
    df.repartitionByRange(parts, order_col).write.parquet(folder)
    files = sorted(spark.sparkContext._jvm.java.io.File(folder).list())
    return folder, [f for f in files if f.endswith(".parquet")]


def _link_files(src_folder, names, dst_folder):
    import os
    import shutil

    os.makedirs(dst_folder, exist_ok=True)
    for n in names:
        shutil.copy(os.path.join(src_folder, n), os.path.join(dst_folder, n))


def test_streaming_examples_restart(spark, odd):
    root = tempfile.mkdtemp(prefix="stream-ex-")
    folder, files = _stage(spark, odd, "examples", "ingested_at", 6, root)
    live = f"{root}/live"
    # first run sees the first half of the files, one file per micro-batch
    _link_files(folder, files[:3], f"{live}/examples.parquet")
    jobs.stream_examples_current(spark, live, f"{root}/state", f"{root}/ckpt", max_files_per_trigger=1)
    # later files arrive; the restarted job continues from its checkpoint
    _link_files(folder, files[3:], f"{live}/examples.parquet")
    jobs.stream_examples_current(spark, live, f"{root}/state", f"{root}/ckpt", max_files_per_trigger=1)
    got = jobs.current_examples_table(spark, f"{root}/state")
    assert _rows(got) == _rows(examples.examples_current(spark, odd))
    assert len(os.listdir(f"{root}/ckpt/commits/")) >= len(files)  # each file was a batch of its own


def test_streaming_examples_survives_a_failed_batch(spark, odd, monkeypatch):
    root = tempfile.mkdtemp(prefix="stream-fail-")
    folder, files = _stage(spark, odd, "examples", "ingested_at", 4, root)
    live = f"{root}/live"
    _link_files(folder, files, f"{live}/examples.parquet")
    run_stream = jobs.run_stream

    def flaky(changes, handle, checkpoint):
        def fail_late(df, batch_id):
            handle(df, batch_id)
            if batch_id == 2:
                raise RuntimeError("executor lost after writing")  # made up for the test

        run_stream(changes, fail_late, checkpoint)

    monkeypatch.setattr(jobs, "run_stream", flaky)
    with pytest.raises(Exception):
        jobs.stream_examples_current(spark, live, f"{root}/state", f"{root}/ckpt", max_files_per_trigger=1)
    monkeypatch.undo()
    # the restart re-runs batch 2 with the same rows and finishes the stream
    jobs.stream_examples_current(spark, live, f"{root}/state", f"{root}/ckpt", max_files_per_trigger=1)
    assert _rows(jobs.current_examples_table(spark, f"{root}/state")) == _rows(examples.examples_current(spark, odd))


def test_streaming_requests_equal_batch(spark, odd):
    root = tempfile.mkdtemp(prefix="stream-rq-")
    folder, files = _stage(spark, odd, "score_requests", "received_at", 5, root)
    live = f"{root}/live"
    _link_files(folder, files[:2], f"{live}/score_requests.parquet")
    args = (odd, f"{root}/out", f"{root}/ckpt", 1)
    jobs.stream_score_requests(spark, live, *args)
    _link_files(folder, files[2:], f"{live}/score_requests.parquet")
    jobs.stream_score_requests(spark, live, *args)
    got = jobs.scored_requests_table(spark, f"{root}/out")
    assert got.count() == got.select("request_id").distinct().count()
    want = serving.score_requests_batch(spark, odd)
    g = {r["request_id"]: r for r in got.collect()}
    w = {r["request_id"]: r for r in want.collect()}
    assert set(g) == set(w)
    for k, r in w.items():
        assert g[k]["status"] == r["status"] and g[k]["layout"] == r["layout"]
        assert (g[k]["score"] is None) == (r["score"] is None)
        if r["score"] is not None:
            assert g[k]["score"] == pytest.approx(r["score"], rel=1e-12, abs=1e-12)


def test_streaming_daily_metrics_equal_batch(spark, odd):
    root = tempfile.mkdtemp(prefix="stream-daily-")
    folder, files = _stage(spark, odd, "prediction_log", "scored_at", 4, root)
    live = f"{root}/live"
    _link_files(folder, files[:2], f"{live}/prediction_log.parquet")
    args = (f"{root}/state", f"{root}/out", f"{root}/ckpt", 1)
    jobs.stream_daily_metrics(spark, live, *args)
    _link_files(folder, files[2:], f"{live}/prediction_log.parquet")
    jobs.stream_daily_metrics(spark, live, *args)
    got = {(r[0], str(r[1])): tuple(r)[2:] for r in jobs.daily_metrics_table(spark, f"{root}/out").collect()}
    want = {(r[0], str(r[1])): tuple(r)[2:] for r in evaluation.daily_auc_by_model(spark, odd).collect()}
    assert set(got) == set(want)
    for k in want:
        assert got[k][:3] == want[k][:3]
        assert got[k][3] == pytest.approx(want[k][3], abs=1e-12)


def test_a_tie_below_the_winning_revision_is_still_a_conflict(spark):
    schema = "example_id long, source string, revision int, label double, features array<double>, " \
             "event_time timestamp, ingested_at timestamp, meta string"
    t1, t2 = "2026-07-01 00:00:00", "2026-07-02 00:00:00"
    rows = spark.createDataFrame([
        (1, "a", 1, 1.0, [1.0], None, None, None),
        (1, "b", 1, 1.0, [1.0], None, None, None),
        (1, "a", 2, 1.0, [2.0], None, None, None),
        (2, "a", 1, 1.0, [1.0], None, None, None),
        (2, "a", 1, 1.0, [1.0], None, None, None),
        (2, "a", 2, -1.0, [3.0], None, None, None),
    ], schema).withColumn("ingested_at", F.when(F.col("revision") == 1, F.lit(t1)).otherwise(F.lit(t2)).cast("timestamp"))
    current, conflicts = merge.current_examples(rows)
    assert [r["example_id"] for r in conflicts.collect()] == [1]
    assert [(r["example_id"], r["label"]) for r in current.collect()] == [(2, -1.0)]
    # the tie arriving in two different batches is found all the same
    first, second = rows.where("source = 'a'"), rows.where("source = 'b'")
    state = merge.merge_example_partials(merge.example_partials(first).unionByName(merge.example_partials(second)))
    assert [r["example_id"] for r in merge.conflicts_from_partials(state).collect()] == [1]
