"""Near-duplicate groups against all pairs."""

import random

import numpy as np

from quadmargin.llm import hamming

SCHEMA = "doc_id long, text string, node string, size int"  # the last two clash with names that the join uses


def plain(texts):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {(i, len(sets[i]), group[i], group[i] == i) for i in range(len(texts))}


def edited(words, times):
    out = list(words)
    for _ in range(times):
        out[random.randrange(len(out))] = f"new{random.randrange(10**6)}"
    return out


def check(spark, texts):
    found = hamming.near_duplicate_groups(spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA))
    assert {tuple(r) for r in found.collect()} == plain(texts)


def test_groups_equal_all_pairs(spark, monkeypatch):
    random.seed(3)
    monkeypatch.setattr(hamming, "BLOCK", 900)
    monkeypatch.setattr(hamming, "PAIRS", 8)
    texts = [None, "", "\n ", "one", "One", "one two", "ONE  two", "É", "é", "a b c d e", "a b c d e f"]
    for _ in range(8):  # chains of edits, so that ends of a group are not similar themselves
        base = [f"w{random.randrange(300)}" for _ in range(90)]
        for _ in range(12):
            base = edited(base, random.randint(0, 6))
            texts.append(" ".join(base))
    frame = [f"f{i}" for i in range(60)]
    texts += [" ".join(frame + [f"own{k}x{i}" for i in range(random.randint(5, 12))]) for k in range(40)]
    check(spark, texts)


def test_no_rows(spark):
    assert hamming.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_near_signatures_always_share_a_key():
    random_numbers = np.random.default_rng(4)
    for _ in range(200):
        a = random_numbers.integers(0, 256, hamming.CHUNKS * hamming.WIDTH).astype(np.uint8)
        b = a.copy()
        b[random_numbers.choice(len(b), 2 * hamming.CHUNKS - 1, replace=False)] += 1
        keys = hamming.chunk_keys(np.stack([a, b]))
        assert len(np.intersect1d(keys[0], keys[1]))
