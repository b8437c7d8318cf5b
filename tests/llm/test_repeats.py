"""Repeated runs of words against a search through all periods."""

import random

from pyspark.sql import functions as F

from quadmargin.llm import repeats


def all_runs(words, least):
    """Longest stretches with each period, without those whose stretch has a smaller period."""
    found = []
    for q in range(1, len(words) // 3 + 1):
        i = q
        while i < len(words):
            end = i
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            start, length = i - q, end - i + q
            if length >= max(least, 3 * q) and not any(all(words[x] == words[x - p] for x in range(start + p, end)) for p in range(1, q)):
                found.append((start, length, q))
            i = end + 1
    return sorted(found)


def test_runs_equal_a_search_through_all_periods():
    random.seed(1)
    for _ in range(1500):
        letters, words = "abcdefgh"[: random.choice([1, 2, 3, 5])], []
        while len(words) < random.randint(0, 120):
            phrase = [random.choice(letters) for _ in range(random.randint(1, 12))]
            words += phrase * random.randint(1, 6) + phrase[: random.randint(0, len(phrase))] if random.random() < 0.5 else [random.choice("abcdefgh")]
        words = [w.encode() for w in words]
        for least in (24, 6, 3):
            assert repeats.runs_of(words, least) == all_runs(words, least)


def test_long_runs_take_little_time():
    words = [b"%d" % (i % 7000) for i in range(100_000)]
    assert repeats.runs_of(words) == [(0, 100_000, 7000)]
    assert repeats.runs_of([b"a"] * 100_000) == [(0, 100_000, 1)]


def test_odd_texts(spark):
    texts = [None, "", " \n", "one", "a b " * 24, "x  y\tz\n" * 9 + "end"]
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "id int, text string, runs int")
    found = [r.f for r in rows.orderBy("id").select(repeats.repeated_runs(F.col("text")).alias("f")).collect()]
    assert [f.collapsed for f in found] == ["", "", "", "one", "a b", "x y z end"]
    assert [[tuple(r) for r in f.runs] for f in found] == [[], [], [], [], [(0, 24, 1)], [(0, 27, 3)]]
    assert rows.limit(0).select(repeats.repeated_runs(F.col("text"))).count() == 0
