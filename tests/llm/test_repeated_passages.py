"""Passages repeated across a corpus, against a brute-force search over every string."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest

from roomatlas.llm.repeated_passages import cut_repeated_passages, remove_repeated_passages

SCHEMA = "doc_id bigint, text string"


def brute_force(texts: list[str | None], length: int) -> list[tuple[int, int, int, str]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(d, gone) if not g)
        runs = len([r for r in bytes(gone).split(b"\0") if r])
        out.append((len(d), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


def invented_corpus(seed: int) -> list[str | None]:
    """Made-up prose with copies, edited copies, shared passages and runs of one word."""
    rng = random.Random(seed)
    syllables = ["th", "er", "on", "an", "ré", "ción", "ß", "in", "ed", "st"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 4)))
    prose = lambda n: " ".join(word() for _ in range(n))
    texts: list[str | None] = [None, "", "short", prose(300), prose(40)]
    shared = prose(70)
    for _ in range(6):
        texts.append(prose(rng.randint(0, 60)) + " " + shared + " " + prose(rng.randint(0, 60)))
    base = prose(250).split(" ")
    texts += [" ".join(base)] * 2
    for _ in range(8):
        copy = list(base)
        for _ in range(rng.randint(1, 6)):
            copy[rng.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    texts += ["la " * 400, "x" * 900, "x" * 401, "ab" * 300 + prose(20), prose(90) + "\n" + "x" * 500]
    texts += [shared[3:], shared[:-1]]
    return texts


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_brute_force(spark, seed):
    texts = invented_corpus(seed)
    for length in (250, 400):
        df = spark.createDataFrame(list(enumerate(texts)), SCHEMA).repartition(5)
        got = {r.doc_id: (r.n_bytes, r.n_removed, len(r.spans), r.kept_sha256)
               for r in remove_repeated_passages(df, length=length).collect()}
        assert [got[i] for i in range(len(texts))] == brute_force(texts, length)


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    text = " ".join(str(i) for i in range(200))
    rows = [(1, text, "a"), (1, text, "a"), (None, text + "!", "b"), (None, "other", "b"), (2, None, None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, core string")
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in remove_repeated_passages(df).collect())
    n = len(text)
    assert got == [(0, 5, 0), (0, n + 1, n), (1, n, n), (1, n, n), (2, 0, 0)]


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def without_repeated_words(texts: list[str | None], n: int) -> list[str | None]:
    words = [[m.span() for m in re.finditer("[\u3040-\u9fff]|[^\\s\u3040-\u9fff]+", t or "")] for t in texts]
    strings = [[tuple((t or "")[a:b] for a, b in w[i:i + n]) for i in range(len(w) - n + 1)] for t, w in zip(texts, words)]
    seen = Counter(s for found in strings for s in found)
    out = []
    for text, spans, found in zip(texts, words, strings):
        gone = {at for i, s in enumerate(found) if seen[s] > 1 for at in range(spans[i][0], spans[i + n - 1][1])}
        out.append(None if text is None else "".join(c for at, c in enumerate(text) if at not in gone))
    return out


def test_passages_of_over_50_words_go(spark):
    short = [" ".join(f"{chr(97 + i % 26)}{k}" for i in range(n)) for k, n in ((1, 50), (2, 51), (3, 60))]
    chinese = "".join(chr(0x4e00 + 7 * i) for i in range(60))
    texts = [*(f"{side} {s} {side}" for s in short for side in ("left", "right")), f"one {chinese}x", f"{chinese[5:]} two",
             *invented_corpus(4)]
    df = spark.createDataFrame([*enumerate(texts)], SCHEMA).repartition(5)
    got = {r.doc_id: r.text for r in cut_repeated_passages(df).collect()}
    assert [got[i] for i in range(len(texts))] == without_repeated_words(texts, 51)
    assert got[0] == texts[0] and got[2] == "left  left"


def with_equal_checksums(one: str, two: str) -> tuple[str, str]:
    """The two texts, each with a made-up ending that gives both the same CRC-32."""
    rng = random.Random(1)
    start, other = zlib.crc32(one.encode()), zlib.crc32(two.encode())
    endings = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(400_000)]
    seen = {zlib.crc32(e.encode(), start): e for e in endings}
    ending = next(e for e in endings if zlib.crc32(e.encode(), other) in seen)
    return one + seen[zlib.crc32(ending.encode(), other)], two + ending


def test_rows_without_an_id_keep_their_own_bytes(spark):
    """The first text repeats a passage; the second repeats nothing, but has the first one's checksum."""
    rng = random.Random(2)
    prose = lambda n: " ".join("".join(rng.choices("aeioulnrst", k=6)) for _ in range(n))
    shared = prose(100)
    repeats, unique = with_equal_checksums(shared, prose(90))
    assert zlib.crc32(repeats.encode()) == zlib.crc32(unique.encode())
    texts = [repeats, prose(10) + shared, unique, *[prose(70)] * 40]
    want = brute_force(texts, 400)
    assert want[2][1] == 0
    got = remove_repeated_passages(spark.createDataFrame([(None, t) for t in texts], SCHEMA)).collect()
    assert sorted((r.n_bytes, r.n_removed, len(r.spans), r.kept_sha256) for r in got) == sorted(want)
