"""Exact duplicates in arriving files against groups made in plain Python."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from roomatlas.llm import exact_duplicates
from roomatlas.llm.exact_duplicates import find_exact_duplicates

SCHEMA = "doc_id bigint, text string"


def expected(docs: list[tuple]) -> list[tuple]:
    groups: dict[str, list] = {}
    for i, text in docs:
        groups.setdefault(re.sub("[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i is None, i or 0, i))
    out = []
    for squeezed, rows in groups.items():
        digest = hashlib.sha256(squeezed.encode()).hexdigest()
        rows.sort(key=lambda r: r[:3])
        out += [(r[3], rows[0][3], len(rows), at == 0, digest) for at, r in enumerate(rows)]
    return sorted(out, key=str)


def found(df) -> list[tuple]:
    assert df.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    return sorted((tuple(r) for r in df.collect()), key=str)


def invented_docs(seed: int) -> list[tuple]:
    """Made-up documents: many copies, copies with other white space, nulls, and rows without an id."""
    rng = random.Random(seed)
    words = ["uno", "dos", "tr es", "cuatro\n", "日本", " ", "x" * 5000]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 3))) for _ in range(150)]
    texts += [None, "", " \t", None] + ["same text"] * 80 + ["same  text", "sametext"]
    docs = [(i if i % 17 else None, t) for i, t in enumerate(texts)]
    return docs + docs[:20]


def test_copies_are_found_across_runs(spark, tmp_path):
    docs = invented_docs(1)
    source, work = f"{tmp_path}/docs", f"{tmp_path}/work"
    for until in (60, 150, len(docs)):
        before = {60: 0, 150: 60}.get(until, 150)
        spark.createDataFrame(docs[before:until], SCHEMA).repartition(3).write.mode("append").parquet(source)
        assert found(find_exact_duplicates(spark, source, work, max_files=2)) == expected(docs[:until])


def test_texts_that_share_a_digest_stay_apart(spark, tmp_path, monkeypatch):
    """With a digest of one character, most groups hold several texts."""
    monkeypatch.setattr(exact_duplicates, "_digest", lambda text: F.substring(F.sha2(text, 256), 1, 1))
    docs = invented_docs(2)
    spark.createDataFrame(docs, SCHEMA).repartition(4).write.parquet(f"{tmp_path}/docs")
    got = found(find_exact_duplicates(spark, f"{tmp_path}/docs"))
    assert sorted((r[:4] for r in got), key=str) == sorted((r[:4] for r in expected(docs)), key=str)


def test_single_files_empty_tables_and_clashing_columns(spark, tmp_path):
    rows = spark.createDataFrame([("b", "x y", 1, 2), ("a", "xy ", 1, 2)], "name string, body string, digest int, n int")
    for folder, table in (("some", rows), ("none", rows.limit(0))):
        table.coalesce(1).write.parquet(f"{tmp_path}/{folder}")
    part = next((tmp_path / "some").glob("*.parquet"))
    digest = hashlib.sha256(b"xy").hexdigest()
    want = [("a", "a", 2, True, digest), ("b", "a", 2, False, digest)]
    for source in (f"{tmp_path}/some", str(part)):
        got = find_exact_duplicates(spark, source, id_col="name", text_col="body").collect()
        assert sorted(map(tuple, got)) == want
    assert find_exact_duplicates(spark, f"{tmp_path}/none", id_col="name", text_col="body").collect() == []
