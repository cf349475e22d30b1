"""Periodic runs against a search over every start and period."""

from __future__ import annotations

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roomatlas.llm.periodic_runs import REPEATS, SHORTEST, collapse_runs, runs_of, summarize_runs


def brute_force(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // REPEATS + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(SHORTEST, REPEATS * period):
                found.setdefault((start, end - start), period)
            start = end - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words: list[str]) -> str:
    gone = {i for start, length, period in brute_force(words) for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=6), st.integers(1, 9)), max_size=6))
def test_automaton_finds_every_run(parts):
    words = [w for unit, times in parts for w in unit * times]
    assert runs_of(words) == brute_force(words)


def invented_texts() -> list[str | None]:
    """Made-up texts: prose, periodic stretches with exact and broken repeats, and odd white space."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices(["la", "né", "tor", "日本", "s"], k=rng.randint(1, 3)))
    prose = lambda n: [word() for _ in range(n)]
    texts: list[str | None] = [None, "", " \n\t ", "one", "a a a a a", "a a a a a a", "a\x0ba\ta\x0ca\na\r\na b"]
    for _ in range(60):
        unit = prose(rng.choice([1, 2, 3, 7, 40, 170]))
        length = int(len(unit) * rng.choice([2.5, 3.9, 4, 4.1, 6, 11])) + rng.randint(0, 3)
        words = prose(rng.randint(0, 90)) + (unit * 12)[:length] + prose(rng.randint(0, 90))
        if rng.random() < 0.3:
            words[rng.randrange(len(words))] = "typo"
        texts.append(rng.choice([" ", "  ", "\n"]).join(words))
    texts.append(" ".join(["ja", "nein"] * 30 + ["ja", "ja"] * 20 + ["nein", "ja", "ja"] * 9))
    texts.append(" ".join(rng.choices("ab", k=3000)))
    return texts + texts[-3:]


def test_matches_brute_force(spark):
    texts = invented_texts()
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id bigint, text string, Runs string")
    got = collapse_runs(docs.repartition(5)).collect()
    assert len(got) == len(texts)
    for row in got:
        words = (texts[row.doc_id] or "").split()
        assert [tuple(r) for r in row.runs] == brute_force(words)
        assert row.collapsed == collapsed(words)


def test_a_very_long_text(spark):
    """A phrase of 700 words, repeated 100 times after 30,000 different words."""
    words = [f"w{i}" for i in range(30_000)] + [f"w{i}" for i in range(700)] * 100
    docs = spark.createDataFrame([(1, " ".join(words))], "doc_id bigint, text string")
    row = collapse_runs(docs).first()
    assert [tuple(r) for r in row.runs] == [(30_000, 70_000, 700)]
    assert row.collapsed == " ".join(words[:30_700])


@pytest.mark.parametrize("schema", ["text string", "text string, runs int"])
def test_empty_table(spark, schema):
    assert collapse_runs(spark.createDataFrame([], schema)).collect() == []


def test_summary_names_the_longest_run(spark):
    texts = ["a a a a a a b", "a a a a a a b b b b b b", "x y x y x y x y x", "a b c", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r for r in summarize_runs(docs).collect()}
    assert [tuple(got[i])[1:6] for i in range(5)] == [
        (1, 0, 6, 1, 6000), (2, 0, 6, 1, 6000), (1, 0, 9, 2, 4500), (0, None, None, None, None), (0, None, None, None, None)]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert (got[1].runs_sha256, got[1].collapsed_sha256) == (digest("0,6,1\n6,6,1\n"), digest("a b"))
    assert (got[4].runs_sha256, got[4].collapsed_sha256) == (digest(""), digest(""))
