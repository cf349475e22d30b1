"""Near-duplicate components against all pairs compared by brute force."""

from __future__ import annotations

import random

import numpy as np

from roomatlas.llm import near_duplicates as nd

SCHEMA = "doc_id bigint, text string"


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    if 0 < len(words) < width:
        return {tuple(words)}
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def brute_force(texts: list[str | None], threshold: int) -> list[tuple[int, int, bool]]:
    sets = [shingles(t) for t in texts]
    label = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, x in enumerate(sets):
            for j, y in enumerate(sets[:i]):
                if x and y and label[i] != label[j] and 100 * len(x & y) >= threshold * len(x | y):
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return [(len(s), c, i == c) for i, (s, c) in enumerate(zip(sets, label))]


def invented_corpus(groups: int, copies: int, seed: int = 5) -> list[str | None]:
    """Made-up documents: copies of some texts with a few words changed, at all similarities."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    texts: list[str | None] = [None, "", " \n ", "one", "One", "one two three", "one two three four five"]
    for _ in range(groups):
        base = [word() for _ in range(rng.choice([8, 60, 200]))]
        for _ in range(copies):
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return texts


def check(spark, texts, threshold):
    df = spark.createDataFrame(list(enumerate(texts)), SCHEMA).repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
           for r in nd.near_duplicates(df, threshold=threshold).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts, threshold)


def test_components_match_brute_force(spark):
    check(spark, invented_corpus(groups=25, copies=8), 85)


def test_crowded_buckets_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", 5)
    monkeypatch.setattr(nd, "WIDE_BLOCK", 16)
    check(spark, invented_corpus(groups=3, copies=70, seed=8), 80)


def test_unlinked_near_copies_make_no_row_for_each_pair(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", 5)
    monkeypatch.setattr(nd, "WIDE_BLOCK", 40)
    confirmed, counts = nd._confirmed, []

    def counted(pairs, *args):
        counts.append(pairs.count())
        return confirmed(pairs, *args)

    monkeypatch.setattr(nd, "_confirmed", counted)
    # Made-up copies of one text with ten words changed: most pairs have a similarity of 0.80.
    rng, texts = random.Random(3), []
    for k in range(110):
        copy = [f"w{i}" for i in range(900)]
        for place in rng.sample(range(180), 10):
            copy[5 * place + 2] = f"x{k}"
        texts.append(" ".join(copy))
    check(spark, texts, 85)
    assert sum(counts) < 20 * len(texts)


def test_copies_that_cannot_be_linked_are_not_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", 5)
    monkeypatch.setattr(nd, "WIDE_BLOCK", 16)
    by_block, counts = nd._by_block, []

    def counted(rows, *keys):
        if "asked" in keys:
            counts.append(rows.count())
        return by_block(rows, *keys)

    monkeypatch.setattr(nd, "_by_block", counted)
    # Made-up copies of one text, each with an ending of its own: all pairs have a similarity of 0.76.
    texts = [" ".join([f"w{i}" for i in range(260)] + [f"x{k}y{i}" for i in range(40)]) for k in range(100)]
    # Two more that are alike, so that their links have to be found among the others.
    texts += [texts[0] + " one", texts[1] + " two"]
    check(spark, texts, 85)
    assert len(counts) == 1 and counts[0] < 5 * len(texts)


def test_odd_rows(spark):
    rows = [(None, "a b c d e f", 1), (None, "A b c d e f", 2), (7, "x y z", 3), (7, "x y z", 3), (8, "x  y z", 4),
            (9, None, 5)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, node int")
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id, r.kept) for r in nd.near_duplicates(df).collect())
    assert got == [(0, 2, None, True), (0, 2, None, True), (7, 1, 7, True), (7, 1, 7, True), (8, 1, 7, False),
                   (9, 0, 9, True)]


def test_empty_table(spark):
    assert nd.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_estimates_are_near_the_truth():
    rng = np.random.default_rng(3)
    for shared in (100, 600, 900):
        pool = rng.integers(0, 2 ** 63, 2000 - shared, dtype=np.uint64) * np.uint64(2)
        a, b = np.sort(pool[:1000]), np.sort(pool[1000 - shared:])
        regs = [nd.registers(x, np.array([0])) for x in (a, b)]
        size = np.array([1000.0])
        assert abs(nd.estimate(*regs, size, size)[0] - shared / (2000 - shared)) < 0.17
