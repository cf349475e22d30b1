"""Quality, language, toxicity, URL and fingerprint operators."""

from __future__ import annotations

import hashlib
import os
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roomatlas.llm import boosted_trees, language, queries, toxicity, urls
from roomatlas.llm.fingerprints import add, fingerprint_edits, in_ranges, subtract, with_fingerprint
from roomatlas.llm.quality import judge_quality
from roomatlas.llm.textblocks import blocks

SCHEMA = "doc_id bigint, text string"
FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
WORD = re.compile("[^\x20\x09-\x0d]+")


def base_statistics(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if seen[w] > 1:
            covered.update(range(i, i + 8))
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered), len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_statistics_equal_a_plain_count(spark):
    texts = [None, "", " \n\n ", "a b\na b\n a b\na b", "é ß ☃ #*", "one two three four five six seven eight " * 3,
             "x\u00a0y\x1cz \x0b w", "w " * 30, "\n".join(["same line here"] * 5) + "\nother"]
    rows = [(r.doc_id, r.text) for r in queries.read(spark, FOLDER, "documents").limit(200).collect()]
    rows += [(10_000 + i, t) for i, t in enumerate(texts)]
    got = {r[0]: tuple(r)[1:] for r in judge_quality(spark.createDataFrame(rows, SCHEMA), None).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()}
    assert got == {i: base_statistics(t) for i, t in rows}


def test_trees_learn_and_keep_the_order_of_monotonic_features():
    rng = np.random.default_rng(2)
    x = rng.random((4000, 3))
    y = ((x[:, 0] < 0.5) ^ (rng.random(4000) < 0.1)).astype(float)
    model = boosted_trees.fit(x, y, np.array([-1, 1, 0]))
    assert ((model.score(x) > 0.5) == (y > 0)).mean() > 0.87
    grid = np.repeat(rng.random((50, 1, 3)), 40, axis=1)
    grid[:, :, 0] = np.linspace(0, 1, 40)
    assert (np.diff(model.score(grid.reshape(-1, 3)).reshape(50, 40), axis=1) <= 1e-12).all()


def test_held_out_accuracy(spark):
    labels = queries.read(spark, FOLDER, "labels")
    docs = queries.read(spark, FOLDER, "documents")
    larger = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")  # the smaller table labels some 50 texts as toxic
    toxic = queries.document_toxicity(spark, larger).where("held_out").join(queries.read(spark, larger, "labels"), "doc_id")
    assert toxic.select(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()[0] > 0.97
    named = queries.document_languages(spark, FOLDER).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert named.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    good = queries.document_quality(spark, FOLDER).where("not base_failed").join(labels, "doc_id")
    assert good.select(F.avg(((F.col("quality") == 1) == F.col("kept")).cast("int"))).first()[0] > 0.95


def test_mixed_languages_and_texts_without_letters(spark):
    model = language.fit_languages(queries.read(spark, FOLDER, "documents"))
    texts = {r.lang: r.text for r in queries.read(spark, FOLDER, "documents").where("length(text) > 2000")
             .select("lang", "text").dropDuplicates(["lang"]).collect()}
    rows = [(0, None), (1, ""), (2, "12 %%"), (3, texts["en"][:1500] + " " + texts["de"][:600])]
    got = {r.doc_id: r for r in language.identify_languages(spark.createDataFrame(rows, SCHEMA), model).collect()}
    assert [(got[i].lang_pred, got[i].score, got[i].n_spans) for i in range(3)] == [("und", 0.0, 0)] * 3
    assert got[3].lang_pred == "en" and 0.5 < got[3].score < 0.9 and got[3].n_spans >= 2


def test_best_labels_equal_a_search_over_all_labellings():
    rng = np.random.default_rng(7)
    sizes = rng.integers(0, 7, 60)
    first = np.concatenate([[0], np.cumsum(sizes)])
    scores = rng.normal(0, 2, (first[-1], 2))
    labels = language.best_labels(scores, first, 1.5)
    for a, b in zip(first[:-1], first[1:]):
        def value(found):
            return scores[np.arange(a, b), found].sum() - 1.5 * (np.diff(found) != 0).sum()
        every = [np.array([k >> i & 1 for i in range(b - a)], dtype=int) for k in range(1 << (b - a))]
        assert np.isclose(value(labels[a:b]), max(map(value, every)))


def test_best_labels_split_a_text_between_two_labels_that_each_gain_little():
    # Made-up scores: each half gains 2 under its own label, and one switch costs 3.
    scores = np.array([[0.0, 1, -9], [0, 1, -9], [0, -9, 1], [0, -9, 1]])
    assert language.best_labels(scores, np.array([0, 4]), 3.0).tolist() == [1, 1, 2, 2]


def test_scoring_words_takes_little_memory_with_many_languages():
    rng = np.random.default_rng(4)
    names = [f"l{i}" for i in range(50)]
    model = language.LanguageModel(names, rng.normal(size=(language.SLOTS, 50)), np.zeros((len(language.SCRIPTS), 50)))
    letters = rng.integers(97, 123, 400_000, dtype=np.uint8)
    letters[::25] = 32
    rows = pa.RecordBatch.from_arrays([pa.array([letters.tobytes().decode()])], names=["text"])
    data, starts, ends, _ = language._words(next(blocks(iter([rows]), "text")))
    tracemalloc.start()
    scores = language.word_scores(model, data, starts, ends)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 80e6  # the scores of all trigrams at once take 160 MB
    slots = language.gram_slots(data, language.ORDER, language.SLOTS)
    for i in range(0, len(starts), 97):
        whole = model.gram[slots[starts[i] - 2:ends[i] - 1]].sum(axis=0)
        assert np.allclose(scores[i], whole)


def test_language_spans_cover_their_words(spark):
    # Made-up training texts and a made-up mixed one.
    known = [("a", "the cat sat on the mat and that was that " * 20), ("b", "žluťoučký kůň úpěl ďábelské ódy " * 20)]
    model = language.fit_languages(spark.createDataFrame(known, "lang string, text string"))
    one, two = "the cat sat on the mat and that was that", "žluťoučký kůň úpěl ďábelské ódy"
    rows = [(0, None), (1, "12 %"), (2, f"({one}) 1 {two}!"), (3, two)]
    got = {r.doc_id: r for r in language.identify_languages(spark.createDataFrame(rows, SCHEMA), model)
           .repartition(1).collect()}
    found = {i: [(rows[i][1].encode()[s.start:s.end].decode(), s.lang) for s in got[i].spans] for i in (2, 3)}
    assert found == {2: [(one, "a"), (two, "b")], 3: [(two, "b")]}
    assert [got[i].spans for i in (0, 1)] == [[], []]
    assert [got[i].n_spans for i in range(4)] == [0, 0, 2, 1]


def test_classifiers_without_labels(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], SCHEMA)
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, none)).collect()
    assert [r.predicted for r in scored] == [0, 0]
    unnamed = language.fit_languages(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in language.identify_languages(docs, unnamed).collect()} == {"und"}


def test_url_rules(spark):
    cases = [("http://Shop.COM/x", "shop.com", "/x", "com/", "allow"), ("http://com", "com", "", None, None),
             ("https://www.example.com/en/1?q#f", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
             ("https://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
             ("x://a.net/es/", "a.net", "/es/", "net/es/", "block"), ("//a.com/", "", "", None, "block"),
             (None, "", "", None, "block"), ("http://notcom/?a=/en/", "notcom", "/", None, None)]
    df = spark.createDataFrame([(i, c[0], "x") for i, c in enumerate(cases)], "page_id int, url string, rule string")
    for r in urls.filter_urls(df, queries.URL_RULES).collect():
        _, host, path, rule, verdict = cases[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict in ("allow", "block")
        assert verdict is None or r.verdict == verdict


def test_url_models_tell_accepted_from_rejected(spark):
    rows = [(i, f"http://{'shop' if i % 2 else 'spam'}{i % 50}.org/{'good' if i % 2 else 'pills'}/{i}") for i in range(600)]
    rules = {f"{'shop' if i % 2 else 'spam'}{i}.org/": "allow" if i % 2 else "block" for i in range(40)}
    found = urls.filter_urls(spark.createDataFrame(rows, "page_id int, url string"), rules).where("rule is null")
    assert found.where((F.col("verdict") == "allow") != (F.col("page_id") % 2 == 1)).count() == 0


def test_fingerprints_add_up_in_any_order(spark):
    df = spark.createDataFrame([("a.\nb, c\nd", "d\na.\nb, c", "a.", "b, c\nd")], "x string, y string, p string, q string")
    for c in df.columns:
        df = with_fingerprint(df, c, f"f{c}")
    row = df.select("fx", "fy", "fp", "fq", add(F.col("fp"), F.col("fq")), subtract(F.col("fx"), F.col("fp"))).first()
    assert row[0] == row[1] == row[4] and row[5] == row[3] and row[0] != row[2]


@pytest.mark.parametrize("rows", [
    [(5, "abcdé"), (3, "xy"), (9, "123456789"), (3, "xy"), (None, None), (1, "")], [(1, "alone")], []])
def test_edited_texts(spark, rows):
    df = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA + ", n_chars int")
    ordered = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0)))
    want = []
    for (i, text), (_, other) in zip(ordered, ordered[1:] + ordered[:1]):
        text, half = text or "", len(text or "") // 2
        edited = text[:len(text) - half] + (other or "")[:half]
        want.append((i, len(text), hashlib.sha256(edited.encode()).hexdigest()))
    got = fingerprint_edits(df).collect()
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.n_chars, r.edited_sha256)) for r in got)
    assert all(0 <= x <= 1 for r in got for x in (r.near_edited, r.near_next))
    assert len({r.fingerprint for r in got}) == len({t or "" for _, t in rows})


def test_ranges_stay_even_with_an_outlying_id_and_many_missing_ones(spark):
    ids = F.when(F.col("id") < 4000, F.lit(None)).when(F.col("id") < 7000, F.lit(5)).otherwise(F.col("id"))
    rows = spark.range(9999).select(ids.alias("doc_id"), F.col("id").cast("string").alias("text"))
    rows = rows.unionByName(spark.createDataFrame([(1 << 60, "far away")], SCHEMA))
    sizes = [r["count"] for r in in_ranges(rows, "doc_id", "text").groupBy("_range").count().collect()]
    assert sum(sizes) == 10_000 and max(sizes) < 2 * 10_000 / 8


def test_likeness_does_not_depend_on_length(spark):
    rows = [(i, "the same line again\n" * n) for i, n in enumerate([900, 1100, 5000, 70000])]
    df = spark.createDataFrame([row for i, text in rows for row in ((2 * i + 1, text), (2 * i, "a, b, c"))], SCHEMA)
    got = {r.doc_id: r.near_edited for r in fingerprint_edits(df).collect()}
    assert all(got[2 * i + 1] > 0.99 for i, _ in rows)


def test_pipeline_keeps_columns_and_clean_documents(spark):
    import corpus_pipeline
    docs = queries.read(spark, FOLDER, "documents").withColumn("score", F.col("doc_id"))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, FOLDER).checkpoint()
        assert docs.columns == columns, name
        assert docs.where("score <> doc_id").isEmpty()
    assert docs.count() > 600
    empty = queries.read(spark, FOLDER, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, FOLDER).count() == 0


def test_pipeline_drops_copies_from_80_percent_on(spark):
    import corpus_pipeline
    words = [f"w{i}" for i in range(100)]
    edited = [f"new{i}" if i in (30, 60) else w for i, w in enumerate(words)]  # 86 of 106 shingles are shared
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited))], SCHEMA)
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, FOLDER).collect()] == [1]


def test_pipeline_keeps_one_row_of_each_group_of_copies(spark):
    import corpus_pipeline
    a, b, c, d, e, f = (" ".join(f"{name}{i}" for i in range(100)) for name in "abcdef")
    rows = [(1, a), (None, a), (None, b), (2, c), (2, a), (3, d), (3, d), (None, e), (None, e), (None, f), (4, f)]
    docs = spark.createDataFrame([(*r, len(r[1])) for r in rows], SCHEMA + ", n_chars int")
    want = sorted([(1, a), (0, b), (2, c), (3, d), (0, e), (4, f)])
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.cut_passages):
        docs = stage(spark, docs, FOLDER).checkpoint()
        assert sorted((r.doc_id or 0, r.text) for r in docs.collect()) == want
