"""Ranked search against a plain count over every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from roomatlas.llm import ranked_search
from roomatlas.llm.ranked_search import build_index, search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(docs: list[tuple], queries: list[tuple], count: int) -> list[tuple]:
    terms = lambda text: TERM.findall((text or "").translate(LOWER))
    found = [(i, Counter(terms(text))) for i, text in docs]
    total = sum(sum(c.values()) for _, c in found)
    filled = sum(1 for _, c in found if c)
    holders = Counter(t for _, c in found for t in c)
    out = []
    for query, text in queries:
        scores = []
        for doc, have in found:
            m = 75 + 25 * sum(have.values()) * filled // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * holders[t] + 1)))
                        * (10 ** 9 * have[t] // (1000 * have[t] + 12 * m)) for t in terms(text) if have[t])
            scores.append((-score, doc is None, doc or 0, doc))
        out += [(query, rank, doc, -s) for rank, (s, _, _, doc) in enumerate(sorted(x for x in scores if x[0] < 0)[:count], 1)]
    return sorted(out, key=str)


def invented_texts(seed: int, n: int) -> list[str | None]:
    """Made-up documents of 0 to 400 words, with copies and odd characters."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(["ka", "LO", "mé", "7", "tu", "ß"], k=rng.randint(1, 3))) for _ in range(300)]
    texts: list[str | None] = [None, "", " ... ", "\x00\x7f", "don't_stop e-mail É É é"]
    for _ in range(n):
        texts.append(rng.choice([" ", ", ", "\n"]).join(rng.choices(words, [1 / (i + 1) for i in range(300)], k=rng.randint(1, 400))))
    return texts + texts[5:25] + [texts[9]] * 30


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_brute_force(spark, seed, monkeypatch):
    monkeypatch.setattr(ranked_search, "_QUERY_TERMS", 150)
    texts = invented_texts(seed, 400)
    docs = [(None if i % 50 == 7 else i // 2 if i % 9 == 0 else i, t) for i, t in enumerate(texts)]
    rng = random.Random(seed)
    queries = _queries(rng, texts)
    frame = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(6)
    asked = spark.createDataFrame(queries, "item_id bigint, text string")
    for count in (3, 20):
        got = sorted((tuple(r) for r in search(frame, asked, count).collect()), key=str)
        assert got == brute_force(docs, queries, count)


def _queries(rng: random.Random, texts: list[str | None]) -> list[tuple]:
    some = [" ".join(t.split()[:30]) for t in rng.sample(texts[5:], 12)]
    return list(enumerate([None, "", "?", "lo lo KA tu7", "unheard of", *some])) + [(3, "lo lo KA tu7")]


def test_one_very_long_text(spark):
    """A text of 200,000 different words is found, and its length counts against it."""
    docs = [(1, " ".join(f"w{i}" for i in range(200_000))), (2, "w5 w6"), (3, "other")]
    queries = [(1, "w5"), (2, "w199999")]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    got = search(frame, spark.createDataFrame(queries, "item_id bigint, text string"), index=build_index(frame)).collect()
    assert sorted((tuple(r) for r in got), key=str) == brute_force(docs, queries, 20)


def test_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame([("b", "red fox", 1, 2), ("a", "red fox", 1, 2)], "name string, body string, query int, rank int")
    queries = spark.createDataFrame([("q", "Fox!", "x")], "key string, words string, score string")
    columns = {"id_col": "name", "text_col": "body", "query_id_col": "key", "query_text_col": "words"}
    assert [(r.key, r.rank, r.name) for r in search(docs, queries, **columns).orderBy("rank").collect()] == [("q", 1, "a"), ("q", 2, "b")]
    assert search(docs, queries.limit(0), **columns).collect() == []
    assert search(docs.limit(0), queries, **columns).collect() == []
