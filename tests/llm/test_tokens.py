"""Encoding, section counts and packing against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from roomatlas.llm import bpe, lexicon, packing
from roomatlas.llm.bpe import Encoder, Vocabulary, encode_texts
from roomatlas.llm.lexicon import Lexicon, encode_and_decode, frequent_words, token_ids
from roomatlas.llm.packing import pack_documents
from roomatlas.llm.token_counts import attribute, count_section_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id bigint, text string"
TEXTS = ["", "a  b", "a   b", "a \n b", "x\n\n  y\n", " lead", "trail  ", "it's we'll 'd", "x" * 3000, "a\tb\r\n c",
         "<|endoftext|>a <|endoftext|>", "é 👩‍👩‍👧 한국어 中文字", "٣ ²½ Ⅷ\x1c\x85", "the cat sat on the mat. " * 9, "aaaa bbbb" * 50]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(PATH)


@pytest.fixture(scope="module")
def expected():
    library = Tokenizer.from_file(PATH)
    return [library.encode(t, add_special_tokens=False).ids for t in TEXTS]


def test_ids_equal_the_library(vocabulary, expected):
    assert [ids.tolist() for ids in Encoder(vocabulary).encode(TEXTS)] == expected
    assert [ids.tolist() for ids in encode_texts(vocabulary, TEXTS)] == expected
    assert [vocabulary.decode(np.array(ids, dtype=int)) for ids in expected] == TEXTS


def test_short_rare_words_are_merged_together(vocabulary, monkeypatch):
    merge, alone = Vocabulary.merge, []

    def counted(self, words):
        alone.extend(words)
        return merge(self, words)

    monkeypatch.setattr(Vocabulary, "merge", counted)
    # Made-up words of letters, signs, digits and line breaks.
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choices("abcdeé한'.,-7\n", k=rng.randint(1, 12))).strip() or "x" for _ in range(200))
             for _ in range(20)]
    library = Tokenizer.from_file(PATH)
    assert [ids.tolist() for ids in Encoder(vocabulary).encode(texts)] == \
        [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert len(alone) < 10 * len(texts)


def test_texts_are_encoded_by_their_distinct_words(vocabulary, monkeypatch):
    seen, library = [], bpe._library_encoder(vocabulary)

    class Counted:
        def encode_to_numpy(self, text, **options):
            seen.append(text)
            return library.encode_to_numpy(text, **options)

    monkeypatch.setattr(bpe, "_library_encoder", lambda _: Counted())
    # Made-up texts with all kinds of white space between and around words.
    rng = random.Random(7)
    texts = ["".join(rng.choices(["a", "'s", "é7", "-", " ", " b", " the", "\n", "\t", "\u00a0", "\x1c"], k=rng.randint(0, 9)))
             for _ in range(2000)]
    reference = Tokenizer.from_file(PATH)
    assert [ids.tolist() for ids in encode_texts(vocabulary, texts)] == \
        [reference.encode(t, add_special_tokens=False).ids for t in texts]
    seen.clear()
    assert len(encode_texts(vocabulary, ["one and two and three\n and four"] * 100)) == 100
    assert sum(map(len, seen)) < 400
    assert encode_texts(vocabulary, []) == []


def test_each_distinct_word_is_looked_up_once(vocabulary):
    asked = []

    def counted(words):
        asked.extend(words)
        return [None] * len(words)

    texts = ["the cat sat on the mat", "the cat", "", " the  end "] * 50
    library = Tokenizer.from_file(PATH)
    got = Encoder(vocabulary, counted).encode(texts)
    assert [ids.tolist() for ids in got] == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert len(asked) == len(set(asked)) and {b"the", b"cat", b"mat"} <= set(asked)
    assert vocabulary.decode_all(got) == texts
    assert Encoder(vocabulary, counted).encode([]) == []


def test_lexicon_finds_its_words_only():
    words = {w.encode(): np.arange(i, i + i % 4, dtype=np.int32).tobytes()
             for i, w in enumerate(["", "a", "ab", "abs", "tab", "tabs", "stab", "stabs", "x" * 64])}
    lexicon = Lexicon.build(words)
    asked = [*words, b"b", b"st", b"absx", b"x" * 65, b"\xff"]
    assert lexicon(asked) == [words.get(w) for w in asked]
    assert len(lexicon.final) < 64 + 9


def test_words_are_counted_in_several_parts(monkeypatch):
    rows = pa.RecordBatch.from_pydict({"_text": ["a b b", "a c"]})
    monkeypatch.setattr(lexicon, "_COUNTED_AT_ONCE", 1)
    parts = list(lexicon._count_words(iter([rows])))
    assert {str(part.schema) for part in parts} == {"word: string\nn: int64"}
    assert [part.to_pydict() for part in parts] == [{"word": ["b", "c"], "n": [2, 1]}, {"word": [], "n": []}]


def test_encoding_a_table(spark, vocabulary, expected):
    rows = [*enumerate(TEXTS), (99, None), (0, "")]
    df = spark.createDataFrame([(i, t, "kept?") for i, t in rows], SCHEMA + ", N_TOKENS string")
    got = {r.doc_id: tuple(r)[1:] for r in encode_and_decode(df, vocabulary, words=5).drop("text").collect()}
    for i, text in enumerate(TEXTS):
        ids = np.array(expected[i], dtype="<u4").tobytes()
        assert got[i] == (len(expected[i]), hashlib.sha256(ids).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
    assert got[99] == got[0]
    assert {r.doc_id: r.ids for r in token_ids(df, vocabulary).collect()}[4] == expected[4]
    assert encode_and_decode(df.limit(0), vocabulary).count() == 0


def test_sections_add_up_to_the_document(spark, vocabulary, expected):
    df = spark.createDataFrame([*enumerate(TEXTS), (99, None)], SCHEMA)
    sections = defaultdict(list)
    for r in count_section_tokens(df, vocabulary).orderBy("doc_id", "section").collect():
        sections[r.doc_id].append(r)
    assert {i: sum(r.n_tokens for r in found) for i, found in sections.items()} == \
        {**{i: len(ids) for i, ids in enumerate(expected)}, 99: 0}
    assert [TEXTS[4][r.char_start:r.char_end] for r in sections[4]] == ["x\n", "\n", "  y\n"]


def test_a_crossing_token_goes_where_most_of_it_lies():
    owner, crosses = attribute(np.array([2, 6, 8, 12]), np.array([3, 7, 9, 12]))
    assert owner.tolist() == [0, 1, 1, 3] and crosses.tolist() == [False, True, True, True]


@pytest.mark.parametrize("length", [16, 2048])
def test_every_token_is_packed_once(spark, vocabulary, expected, length):
    rows = [*enumerate(TEXTS), (99, None)]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(2), vocabulary, length=length).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc, ids in [*enumerate(expected), (99, [])]:
        at, whole = 0, np.array([*ids, 1], dtype="<u4")
        for r in sorted(pieces[doc], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(whole)
            assert r.ids_crc32 == zlib.crc32(whole[at:at + r.length].tobytes())
            at += r.length
        assert at == len(whole)
    for found in sequences.values():
        at = 0
        for r in sorted(found, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at == length or at & (at - 1) == 0
    assert pack_documents(spark.createDataFrame([], SCHEMA), vocabulary).count() == 0


def test_similar_documents_of_all_partitions_share_sequences(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_TOKENS", 5000)
    topics = [" ".join(f"{i}x{n}" for n in range(50)) for i in range(100, 180)]  # made-up texts
    df = spark.createDataFrame([*enumerate(topics * 2)], SCHEMA)  # the second half lies in other partitions
    sequences = defaultdict(set)
    for r in pack_documents(df, vocabulary, length=128).collect():
        sequences[r.doc_id].add(r.sequence_id)
    assert sum(bool(sequences[i] & sequences[i + 80]) for i in range(80)) > 60


def test_neighbours_share_common_tokens_only(spark, vocabulary):
    numbers = [" ".join(str(n) for n in range(a, a + 40)) for a in (100, 200, 300, 400, 500, 600)]
    shared = "the cat sat on a mat and saw how many birds were in the old tree by our house"
    texts = [numbers[0] + shared, *numbers[1:5], numbers[5] + shared]  # each has many tokens of its own
    df = spark.createDataFrame([*enumerate(texts)], SCHEMA).coalesce(1)
    placed = {(r.doc_id, r.start): (r.sequence_id, r.offset) for r in pack_documents(df, vocabulary, length=128).collect()}
    order = [doc for (doc, _), _ in sorted(placed.items(), key=lambda x: x[1])]
    assert list(dict.fromkeys(order))[:2] == [0, 5]


def test_neighbours_are_ranked_by_their_whole_score():
    """Against BM25 summed token by token, with some documents already used."""
    rng = np.random.default_rng(4)
    ids = [rng.zipf(1.4, rng.integers(0, 60)) % 50 for _ in range(80)]
    rarity, mean = rng.random(50), float(np.mean([len(i) for i in ids]))
    used = np.zeros(80, dtype=bool)
    index = packing.Index(ids, rarity, mean)
    for seed in range(0, 80, 3):
        used[seed] = used[rng.integers(0, 80)] = True
        scores = {}
        for doc in np.flatnonzero(~used):
            length = 1.2 * (0.25 + 0.75 * len(ids[doc]) / mean)
            score = sum(rarity[t] * n * 2.2 / (n + length) for t in set(ids[seed].tolist()) if (n := np.count_nonzero(ids[doc] == t)))
            if score:
                scores[doc] = score
        found = index.neighbours(seed, used)
        assert sorted(found) == sorted(scores)
        assert np.all(np.diff([scores[d] for d in found]) < 1e-5)


def test_frequent_words_are_about_as_many_as_asked(spark):
    counts = spark.range(1, 5001).selectExpr("concat('w', id) word", "cast(60000 / id as bigint) n")
    assert set(frequent_words(counts, 10_000)) == {f"w{i}" for i in range(1, 5001)}
    some = frequent_words(counts, 300)
    assert 270 < len(some) < 330 and {f"w{i}" for i in range(1, 250)} <= set(some)
    assert frequent_words(counts.limit(0), 5) == []
