"""Source divergence against sums over all terms in plain Python."""

import random
import re
from collections import Counter, defaultdict

from quadmargin.llm import divergence

SCHEMA = "lang string, text string, source string, value int, term string"  # the last two clash with names of the result


def plain(rows, least):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, text, source in ((a or "", b or "", c or "") for a, b, c, *_ in rows):
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))

    def gap(p, q):
        return (p - q) ** 2 // (p + q)

    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least]
        sources = sorted(s for x, s in counts if x == lang)

        def shares(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        of, whole = {s: shares(counts[lang, s]) for s in sources}, shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(gap(of[s][t], of[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-gap(of[s][t], whole[t]), t.encode()) for t in kept if counts[lang, s][t] and of[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                out |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


def test_divergence_equals_sums_over_all_terms(spark, monkeypatch):
    random.seed(2)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(80)] + ["Été", "É", "漢字", "it's", "UPPER", "x1y", "😀"]
    rows = [
        (random.choice(["a", "b", None, ""]), " ".join(random.choices(words, k=random.randint(0, 60))), random.choice(["s", "t", "é", None]), 1, "x")
        for _ in range(400)
    ] + [("c", None, "s", 1, None), ("c", "12 !", "t", 1, None), ("a", "", "empty", 1, None)]
    monkeypatch.setattr(divergence, "BLOCK", 500)  # several runs in each task
    found = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA), least_docs=5)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows, 5)
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_large_counts_stay_exact(spark):
    row = spark.range(1).select(divergence._share((10**14 + divergence.F.col("id")), divergence.F.lit(3 * 10**14), divergence.F.lit(7)).alias("p")).first()
    assert row.p == 1 + 10**9 * (10**14 + 2) // (3 * 10**14 + 14)
