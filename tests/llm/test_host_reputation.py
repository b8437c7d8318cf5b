"""Host reputation against a plain computation, and verdicts that follow from page texts alone."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quadmargin.llm import hosts, page_quality, quality, queries
from quadmargin.llm.sampling import sample_each


def test_posteriors_equal_a_plain_computation(spark):
    rng = np.random.default_rng(2)
    rates = {"a.one.com": 0.1, "b.one.com": 0.2, "c.two.com": 0.8, "d.three.org": 0.1, "e.four.co.uk": 0.5}
    rows = [(f"http://{h}/{i}", bool(rng.random() < p)) for h, p in rates.items() for i in range(int(rng.integers(3, 60)))]
    found = {r.host: r for r in hosts.host_reputation(spark.createDataFrame(rows, "url string, bad boolean")).collect()}

    overall = (sum(bad for _, bad in rows) + 0.5) / (len(rows) + 1)
    up = {h: (h, h.split(".", 1)[1], h.split(".", 2)[2]) for h in rates}  # host, registered domain, suffix
    above = dict.fromkeys(rates, overall)
    for level in (2, 1, 0):
        nodes = {}
        for url, bad in rows:
            host = url.split("/")[2]
            node = nodes.setdefault(up[host][level], [0, 0, above[host]])
            node[0], node[1] = node[0] + 1, node[1] + bad
        apart = sum(n * (k / n - m) ** 2 / (m * (1 - m)) for n, k, m in nodes.values())
        rho = min(max((apart - len(nodes)) / (len(rows) - len(nodes)), 1e-4), 0.99)
        strength = (1 - rho) / rho
        above = {h: (nodes[up[h][level]][1] + strength * nodes[up[h][level]][2]) / (nodes[up[h][level]][0] + strength) for h in rates}
    for h, rate in above.items():
        bound = max(rate - 1.645 * np.sqrt(rate * (1 - rate) / (nodes[h][0] + strength + 1)), 0)
        assert (found[h].rate, found[h].at_least) == pytest.approx((rate, bound))
        assert found[h].odds_ratio == pytest.approx(bound / (1 - bound) * (1 - overall) / overall)


def test_host_with_bad_pages_is_blocked(spark, tmp_path):
    # texts made up for this test
    good, bad = "The river runs past the old mill, and the road follows it.", "BUY### now!!! $$$ CHEAP*** %%% click### 100%%%"
    docs = [(i, f"{good if i % 2 else bad} {i}", i % 2) for i in range(60)]
    table = spark.createDataFrame(docs, "doc_id long, text string, quality int")
    page = "<html><style>p {{}}</style><p>{}</p></html>".format
    urls = [(f"http://site{k}.example.org/{i}", bad if k == 3 else good) for k in range(6) for i in range(30)]
    pages = [(n, url, page(text)) for n, (url, text) in enumerate(urls)] + [(998, None, None), (999, "http://empty.example.org/", "")]

    def write(labels, folder):
        table.drop("quality").write.parquet(f"{folder}/documents.parquet")
        labels.write.parquet(f"{folder}/labels.parquet")
        spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
        return {r.page_id: r for r in queries.judge_pages(spark, str(folder)).collect()}

    found = write(table.select("doc_id", "quality"), tmp_path / "labelled")
    assert len(found) == len(pages)
    assert {r.host for r in found.values() if r.verdict == "block"} == {"site3.example.org"}
    found = write(table.select("doc_id", "quality").where("quality = 1"), tmp_path / "one-label")
    assert {r.verdict for r in found.values()} == {"allow"}


def test_texts_are_chosen_before_labels_are_joined(spark):
    # texts made up for this test
    docs = spark.createDataFrame([(i, f"{'Quiet words, in order.' if i % 2 else 'BUY### $$$'} {i}") for i in range(40)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    labelled = quality.with_labels(docs, labels)
    assert page_quality.fit_bad_text(labelled) == pytest.approx(page_quality.fit_bad_text(docs.join(labels, "doc_id")))
    # a place beyond every share leaves a text out, so the model saw one label only
    far = F.when(F.col("quality") == 1, 1e9).otherwise(F.col(quality.PLACE))
    assert page_quality.fit_bad_text(labelled.withColumn(quality.PLACE, far)) is None


def test_only_chosen_texts_are_joined_with_labels(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(40)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 > 0).cast("int").alias("quality"))
    sample = sample_each(quality.with_labels(docs, labels), "quality", 2, 100, place=F.col(quality.PLACE))
    plan = sample._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.index("Join Inner, (doc_id") < plan.index("Join LeftSemi")
    assert 0 < sample.count() < 20
