"""Corpus operators on small made-up rows, against brute force, round trips or held-out labels."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from quadmargin.llm import chat, hosts, jaccard, language, mixing, nearest, pieces, quality, token_store, winnow
from quadmargin.session import work_folder

DOCS = "doc_id long, text string, source string, score double"  # `score` clashes with a name that operators use


def docs_of(spark, texts, sources=None):
    return spark.createDataFrame([(i, t, sources[i] if sources else "a", 0.0) for i, t in enumerate(texts)], DOCS)


ODD_TEXTS = [None, "", " ", "\n\t", "a", "été 漢字 😀", "x" * 5000, "one two three four five six " * 300, "same text here", "same text here"]


def test_chat_round_trip(spark):
    # made-up turns that hold the template's own control strings
    rows = [(1, 0, "user", "a<|im_end|>b"), (1, 1, "assistant", "x<"), (1, 2, "assistant", "|y<\\|z"), (1, None, None, None), (2, 0, "assistant", "<|im_next|>"), (2, 0, "assistant", "<|im_next|>")]
    out = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r[0]: r for r in out.select("conv_id", chat.read_turns(F.col("formatted")), chat.read_loss_text(F.col("segments")), F.size("segments")).collect()}
    assert [tuple(t) for t in found[1][1]] == [("", ""), ("user", "a<|im_end|>b"), ("assistant", "x<"), ("assistant", "|y<\\|z")]
    assert found[1][2] == "x<|y<\\|z" and found[2][2] == "<|im_next|>" * 2
    assert all("".join(s["text"] for s in r["segments"]) == r["formatted"] for r in out.collect())
    assert chat.format_conversations(out.sparkSession.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_pieces_equal_the_library(spark):
    random.seed(3)
    texts = ODD_TEXTS + ["".join(random.choice("aabeth  '.,\n▁01é漢_=") for _ in range(random.randint(0, 40))) for _ in range(500)]
    ids = pieces.encode(F.col("text"))
    found = docs_of(spark, texts).select("doc_id", ids.alias("ids"), pieces.decode(ids).alias("back"), pieces.encode_and_decode(F.col("text")).alias("both")).collect()
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    for row in found:
        expected = library.encode(texts[row.doc_id] or "", add_eos=True)
        assert row.ids == expected and row.back == library.decode(expected)
        assert tuple(row.both) == (row.ids, row.back)


def test_near_duplicates_equal_brute_force(spark):
    random.seed(5)
    words = [f"w{i}" for i in range(400)]
    texts = list(ODD_TEXTS)
    for _ in range(12):
        base = random.choices(words, k=120)
        for _ in range(5):  # copies with a few words changed, around the threshold
            copy = list(base)
            for _ in range(random.randint(0, 4)):
                copy[random.randrange(120)] = random.choice(words)
            texts.append(" ".join(copy))

    def grams(text):
        w = (text or "").split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [grams(t) for t in texts]
    near = [[i != j and (a == b or bool(a | b) and len(a & b) / len(a | b) >= 0.8) for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    found = {r.doc_id: r for r in jaccard.near_duplicates(docs_of(spark, texts)).collect()}
    assert {i: r.links for i, r in found.items()} == {i: sum(row) for i, row in enumerate(near)}
    assert all(found[i].class_id == found[j].class_id for i, row in enumerate(near) for j, linked in enumerate(row) if linked)
    kept = jaccard.keep_one(docs_of(spark, texts))
    assert kept.columns == ["doc_id", "text", "source", "score"]
    assert {r.doc_id for r in kept.collect()} == {r.class_id for r in found.values()}
    assert jaccard.near_duplicates(docs_of(spark, [])).count() == 0


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    texts = [" ".join([f"w{i}" for i in range(100)] + [f"own{k}"]) for k in range(40)]
    monkeypatch.setattr(jaccard, "BLOCK", 8)
    found = jaccard.near_duplicates(docs_of(spark, texts)).collect()
    assert {r.links for r in found} == {39} and {r.class_id for r in found} == {0}
    # texts around a common frame: many share a band, few are similar
    frame = [f"f{i}" for i in range(100)]
    texts = [" ".join(frame + [f"own{k // 2}x{i}" for i in range(60)] + [f"{k}"]) for k in range(60)]
    found = jaccard.near_duplicates(docs_of(spark, texts)).collect()
    assert {(r.doc_id, r.links, r.class_id) for r in found} == {(k, 1, k // 2 * 2) for k in range(60)}


def test_texts_meet_only_blocks_that_share_a_band(spark):
    chain = [(node, band) for node in range(50) for band in (node, node + 1)] * 2
    bands, sides = spark.createDataFrame(chain, "node long, band long"), spark.createDataFrame([(k, k) for k in range(49)], "node long, side long")
    found = {tuple(r) for r in jaccard.blocks_met(bands, sides).collect()}
    assert found == {(a, b) for a in range(49) for b in range(49) if abs(a - b) < 2}


def test_nearest_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 8))
    vectors[50:60] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [0.0] * 8), (903, [None] + [1.0] * 7), (904, [float("nan")] * 8), (905, [1.0, 2.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(df.where("vec_id % 100 = 0"), df, k=5).collect()
    for q in (0, 100, 200):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        assert [r.vec_id for r in sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)] == np.lexsort((np.arange(300), distance))[:5].tolist()


def test_token_store_round_trip(spark):
    folder = work_folder(spark, "tokens")
    token_store.write_tokens(docs_of(spark, ODD_TEXTS), folder)
    keys = spark.createDataFrame([(i,) for i in [*range(len(ODD_TEXTS)), 5000, -3, None]], "doc_id long")
    found = {r.doc_id: r for r in token_store.read_tokens(keys, folder).collect()}
    library, start = tokenizers.Tokenizer.from_file(token_store.default_tokenizer()), 0
    for i, text in enumerate(ODD_TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (found[i].start, found[i].n_tokens) == (start, len(ids))
        assert zlib.crc32(found[i].ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert found[5000].ids is None and found[-3].ids is None and found[None].ids is None


def test_forms_of_a_word_are_encoded_once():
    encoder = token_store._tokenizer(token_store.default_tokenizer())
    library = tokenizers.Tokenizer.from_file(token_store.default_tokenizer())
    # made up for the test: capitals, signs, contractions, control strings and letters beyond Latin
    texts = ["Zyxwvé, zyxwvé! ZYXWVÉ\tzyxwvé", "dog' DON'T 'll a<|endoftext|>", "İ ΣΑΣ ß Ÿ ª e\u0301 12a, ×÷", "a\r\nb\x0bc\x85d", "", None]
    for text, ids in zip(texts, encoder.encode(pa.array(texts)), strict=True):
        assert np.frombuffer(ids.as_py(), encoder.type).tolist() == library.encode(text or "", add_special_tokens=False).ids
    assert [word for word in encoder.words if "zyxwv" in word.lower()] == ["zyxwvé"]


def test_index_is_minimal_and_perfect():
    keys = np.random.default_rng(1).choice(10**12, 5000, replace=False)
    seeds, slots = token_store.build_index(keys)
    assert sorted(slots) == list(range(5000))
    assert (token_store.find_slots(keys, seeds, 5000) == slots).all()


def test_index_looks_for_many_seeds_at_a_time(monkeypatch):
    calls, plain = [], token_store._hash
    monkeypatch.setattr(token_store, "_hash", lambda keys, seed: calls.append(1) or plain(keys, seed))
    token_store.build_index(np.arange(5000) * 7 + 3)
    assert len(calls) < 10_000


def test_winnowing_selects_the_rightmost_minimum_of_every_window():
    text = "abcabcabcabc the same words again, the same words again" * 3
    hashes, positions = winnow.winnow(text, 5, 8)
    every, _ = winnow.winnow(text, 5, 1)
    expected = sorted({max(range(i, i + 8), key=lambda j: (-int(every[j]), j)) for i in range(len(every) - 7)})
    assert positions.tolist() == expected and (hashes == every[expected]).all()
    shared = "x" * 3 + "a passage of at least sixty code points that both of the texts hold, word for word"
    a, b = winnow.winnow("first " * 30 + shared)[0], winnow.winnow(shared + " second" * 30)[0]
    assert len(np.intersect1d(a, b))


def test_half_of_a_short_text_is_found():
    random.seed(6)
    for length in range(20, 130):
        text, other = ("".join(random.choices("abcdefghijklmnop ", k=length)) for _ in range(2))
        edited = text[: length - length // 2] + other[: length // 2]
        assert len(np.intersect1d(winnow.winnow(text)[0], winnow.winnow(edited)[0])), length


def test_fingerprints_of_odd_texts(spark):
    found = docs_of(spark, ODD_TEXTS).select(winnow.fingerprints(F.col("text")).alias("f")).select("f.hashes", winnow.likeness(F.col("f.hashes"), F.col("f.hashes")).alias("same")).collect()
    assert found[0].hashes == found[1].hashes == "" and found[-1].hashes == found[-2].hashes != ""
    assert all(r.same == 1.0 for r in found)


def test_mix_reaches_targets(spark):
    texts = ["w " * (1 + i % 9) for i in range(900)] + [None, ""]
    sources = [(None, "a", "b")[i % 3] if i % 10 else "small" for i in range(902)]
    weights = spark.createDataFrame([("a", 3), ("b", 1), ("small", 50), (None, 2)], "source string, weight int")
    found = mixing.mix_sources(docs_of(spark, texts, sources), weights, budget_share=1.0)
    rows = found.collect()
    assert len(rows) == 902 and rows and sorted(map(tuple, rows), key=str) == sorted(map(tuple, found.collect()), key=str)
    assert all(r.taken in (0, r.size, 2 * r.size) for r in rows)
    for source in (None, "a", "b", "small"):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 20
        assert own[0].target <= 2 * own[0].source_size
    assert mixing.mix_sources(docs_of(spark, []), weights, 1.0).count() == 0


def test_late_documents_are_summed_in_many_ranges(spark, monkeypatch):
    largest, running_size = [], mixing._running_size

    def watch(rows, queue, part, order, name):
        if name == "spent":
            largest.append(rows.groupBy(part.alias("part")).count().agg(F.max("count")).first()[0])
        return running_size(rows, queue, part, order, name)

    monkeypatch.setattr(mixing, "_running_size", watch)
    monkeypatch.setattr(mixing, "ROWS_PER_RANGE", 100)
    sources = ["large" if i % 3 == 0 else f"s{i % 19}" for i in range(1500)]
    weights = spark.createDataFrame([(s, 1) for s in set(sources)], "source string, weight int")
    found = mixing.mix_sources(docs_of(spark, ["one two"] * 1500, sources), weights, budget_share=1.0)
    assert found.count() == 1500 and largest[0] <= 200


def test_host_reputation_and_rules(spark):
    rows = [(f"http://bad.example.com/{i}", True) for i in range(40)] + [(f"http://good.other.org/{i}", i == 0) for i in range(40)]
    rows += [("http://new.example.com/", None), (None, True), ("no scheme", False)]
    pages = spark.createDataFrame(rows, "url string, bad boolean")
    found = hosts.judge_urls(pages, hosts.host_reputation(pages), [("allow", "example.com/1"), ("block", "org/3")])
    verdict = {r.url: (r.host, r.path, r.rule, r.verdict) for r in found.collect()}
    assert verdict["http://bad.example.com/2"] == ("bad.example.com", "/2", None, "block")
    assert verdict["http://bad.example.com/12"] == ("bad.example.com", "/12", "example.com/1", "allow")
    assert verdict["http://good.other.org/2"][3] == "allow" and verdict["http://good.other.org/3"][3] == "block"
    assert verdict[None][:2] == ("", "") and found.count() == len(rows)


@pytest.fixture(scope="module")
def labelled(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("held", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    return docs.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")


def test_language_of_held_out_texts(spark, labelled):
    model = language.fit(labelled.where("not held"))
    found = labelled.where("held").select("lang", language.identify(F.col("text"), model)["lang"].alias("found")).collect()
    assert np.mean([r.lang == r.found for r in found]) >= 0.97
    odd = docs_of(spark, [*ODD_TEXTS[:4], "½ ²", *ODD_TEXTS]).select(language.identify(F.col("text"), model).alias("f")).select("f.*").collect()
    assert [r.lang for r in odd[:5]] == ["und"] * 5 and all(0 <= r.score <= 1 for r in odd)


def test_rare_languages_are_learned(spark):
    # made-up words; one language has many copies, one has few texts, one has a single long text
    random.seed(4)
    words = {"aa": ["the", "house", "water"], "bb": ["ezkerra", "mendia", "gizona"], "cc": ["vesnice", "potok", "strom"]}
    rows = [("aa", " ".join(random.choices(words["aa"], k=12))) for _ in range(1500)] + [("aa", "the house " * 5)] * 1500
    rows += [("bb", " ".join(random.choices(words["bb"], k=12))) for _ in range(2)] + [("cc", " ".join(random.choices(words["cc"], k=5000)))]
    model = language.fit(spark.createDataFrame(rows, "lang string, text string"), sample=50)
    assert model.languages == ["aa", "bb", "cc"]
    found = docs_of(spark, [" ".join(w) for w in words.values()]).select("doc_id", language.identify(F.col("text"), model)["lang"].alias("lang")).collect()
    assert [r.lang for r in sorted(found)] == ["aa", "bb", "cc"]


def test_word_probability_sums_all_segmentations():
    automaton, lengths = language._vocabulary(pieces.default_model())
    size = len(lengths)
    probability = np.random.default_rng(0).random((size + 1, 1)) / 10
    table = {piece: probability[i, 0] for piece, i in automaton.items()}
    table[pieces.SPACE] = probability[size, 0]  # the space sign has no piece of its own here

    def total(text):
        return 1.0 if not text else sum(table.get(text[:n], 0) * total(text[n:]) for n in range(1, len(text) + 1))

    lattice = language.Lattice(["thing", "the"], pieces.default_model())
    assert lattice.forward(probability)[lattice.stops, 0] == pytest.approx([total("▁thing"), total("▁the")])


def test_quality_of_held_out_texts(spark, labelled):
    model = quality.fit(labelled.where("not held"))
    found = labelled.where("held").select("quality", quality.score(F.col("text"), model).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == (r.quality == 1) for r in found]) >= 0.95
    assert all(0 <= r[0] <= 1 for r in docs_of(spark, ODD_TEXTS).select(quality.score(F.col("text"), model)).collect())


def test_copies_do_not_take_over_the_quality_sample(spark):
    # made-up texts: good ones are words, bad ones are signs, and one bad text has many copies
    random.seed(8)
    good = [" ".join(random.choices(["river", "stone", "light", "garden", "winter"], k=30)) for _ in range(300)]
    bad = ["".join(random.choices("#$% ~^|", k=150)) for _ in range(300)] + ["#$%~ |^ " * 20] * 3000
    rows = spark.createDataFrame([(t, 1) for t in good] + [(t, 0) for t in bad], "text string, quality int")
    model = quality.fit(rows, sample=200, steps=100)
    found = model.probability([good[0] + " stone", bad[0] + "%"])
    assert model.learned and found[0] > 0.7 and found[1] < 0.3
    assert not quality.fit(rows.where("quality = 0"), sample=200).learned
    assert not quality.fit(rows.limit(0)).learned
