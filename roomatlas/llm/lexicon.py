"""Byte-level BPE encoding of a corpus through a lexicon of its frequent words.

The lexicon is a minimal acyclic transducer.  Words share prefixes and suffixes, and numbers on
the transitions add up to a word's place in a table of token ids.  It is kept as one flat file
that Spark hands to every executor and that all Python workers there map into memory.  Words
that it lacks are merged exactly.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from roomatlas.llm.bpe import Encoder, Vocabulary
from roomatlas.llm.stored import stored
from roomatlas.llm.textblocks import blocks, extended, with_columns

#: Frequent words in the lexicon.
WORDS = 1 << 16
_COUNTED_AT_ONCE = 300_000


@dataclass
class Lexicon:
    """Transitions sorted by ``state << 8 | byte``; a word's place is the sum of its ``skip`` numbers."""

    key: np.ndarray
    target: np.ndarray
    skip: np.ndarray
    final: np.ndarray
    ends: np.ndarray  # where each word's ids end
    ids: np.ndarray

    @classmethod
    def build(cls, words: dict[bytes, bytes]) -> Lexicon:
        """``words`` maps each word to the bytes of its 32-bit ids.

        Words are added in order.  Once a word leaves a branch, the branch's states can't change
        any more, and each is replaced by an equal one if there is one.
        """
        known: dict[tuple, int] = {}
        states: list[tuple[bool, list[tuple[int, int]]]] = []
        reach: list[int] = []  # words that can still follow from a state
        open_path: list[list] = [[False, []]]

        def close(depth: int) -> None:
            while len(open_path) > depth + 1:
                final, edges = open_path.pop()
                shape = (final, tuple(edges))
                if shape not in known:
                    known[shape] = len(states)
                    states.append((final, edges))
                    reach.append(final + sum(reach[t] for _, t in edges))
                open_path[-1][1][-1] = (open_path[-1][1][-1][0], known[shape])

        ordered, last = sorted(words), b""
        for word in ordered:
            shared = len(os.path.commonprefix([word, last]))
            close(shared)
            for byte in word[shared:]:
                open_path[-1][1].append((byte, -1))
                open_path.append([False, []])
            open_path[-1][0] = True
            last = word
        close(0)
        states.append(tuple(open_path[0]))
        root = len(states) - 1
        rows = []
        for state, (final, edges) in enumerate(states):
            before = int(final)
            for byte, target in edges:
                rows.append(((root - state) << 8 | byte, root - target, before))
                before += reach[target]
        key, target, skip = np.array(sorted(rows), dtype=np.int32).reshape(-1, 3).T
        ids = [words[w] for w in ordered]
        return cls(key.copy(), target.copy(), skip.copy(),
                   np.array([final for final, _ in reversed(states)], dtype=np.int32),
                   np.cumsum([len(i) // 4 for i in ids], dtype=np.int32), np.frombuffer(b"".join(ids), np.int32))

    def save(self, path: str) -> None:
        parts = [self.key, self.target, self.skip, self.final, self.ends, self.ids]
        np.save(path, np.concatenate([np.array([len(p) for p in parts], np.int32), *parts]))

    @classmethod
    def open(cls, path: str) -> Lexicon:
        flat = np.load(path, mmap_mode="r")
        ends = 6 + np.cumsum(flat[:6])
        return cls(*(flat[a:b] for a, b in zip([6, *ends], ends)))

    @cached_property
    def ids_of(self) -> pa.Array:
        """The bytes of each word's ids, by its place."""
        flat, ends = self.ids.tobytes(), (4 * self.ends).tolist()
        return pa.array([flat[a:b] for a, b in zip([0, *ends], ends)], pa.large_binary())

    def __call__(self, words: list[bytes]) -> list[bytes | None]:
        """The ids of each word, or None; all words walk the transducer together."""
        out: list[bytes | None] = [None] * len(words)
        if not len(self.key) or not words:
            return out
        sizes = np.array([len(word) for word in words])
        longest = min(max(int(sizes.max()), 1), 64)
        raw = np.array(words, f"S{longest}").view(np.uint8).reshape(len(words), longest)
        state, place = np.where(sizes > longest, -1, 0).astype(np.int32), np.zeros(len(words), np.int32)
        on = np.flatnonzero(state == 0)
        for step in range(longest):
            on = on[sizes[on] > step]
            if not len(on):
                break
            key = state[on] << 8 | raw[on, step]
            at = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
            known = self.key[at] == key
            state[on] = np.where(known, self.target[at], -1)
            place[on] += self.skip[at]
            on = on[known]
        found = np.flatnonzero((state >= 0) & (self.final[state] > 0))
        for i, ids in zip(found.tolist(), self.ids_of.take(place[found]).to_numpy(zero_copy_only=False)):
            out[i] = ids
        return out


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with the space before them, counted within the task."""
    counts: Counter[str] = Counter()

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()),
                                           pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    for block in blocks(batches, "_text"):
        for text in block.rows.column("_text").drop_null().to_pylist():
            counts.update(text.split(" ")[1:])
        if len(counts) > _COUNTED_AT_ONCE:
            yield rows()
            counts.clear()
    yield rows()


def frequent_words(counts: DataFrame, words: int) -> list[str]:
    """About the ``words`` most frequent of the words counted in ``counts`` (word, n).

    A histogram of the counts gives the least count that a word needs, so only about ``words`` words
    leave the executors, however many there are.  Where too many words share the least count, a
    share of them is taken by hash.
    """
    size = F.floor(8 * F.log2("n")).cast("int")
    room, least, share = words, 0, 1.0
    for size_of, n in counts.groupBy(size.alias("size")).agg(F.count(F.lit(1))).orderBy(F.desc("size")).collect():
        if n > room:
            least, share = size_of, room / n
            break
        room -= n
    chosen = F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < share * (1 << 20)
    return [r["word"] for r in counts.where((size > least) | (size == least) & chosen).select("word").collect()]


def build_lexicon(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text", words: int = WORDS) -> Lexicon:
    """About the ``words`` most frequent words of all of ``docs``, with their ids after a space."""
    counts = stored(docs.select(F.col(text_col).alias("_text")).mapInArrow(_count_words, "word string, n bigint")
                    .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    frequent = frequent_words(counts, words)
    encoder = Encoder(vocabulary)
    found = encoder.encode([" " + word for word in frequent])
    return Lexicon.build({word.encode(): ids.tobytes() for word, ids in zip(frequent, found)})


def share_lexicon(spark: SparkSession, lexicon: Lexicon) -> str:
    """Hand the lexicon's file to all executors, now and later; returns the name to find it by.

    Spark's driver serves the file, so an executor that joins after a loss gets it too.
    """
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    path = os.path.join(tempfile.mkdtemp(prefix="roomatlas-lexicon-"), name)
    lexicon.save(path)
    spark.sparkContext.addFile(path)
    return name


ADDED = StructType([StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()),
                    StructField("decoded_sha256", StringType())])
_encoders: dict[str, Encoder] = {}


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text",
                      words: int = WORDS) -> DataFrame:
    """Every row of ``docs`` with ``n_tokens`` and the digests of its ids and of the decoded text.

    Ids are digested as little-endian 32-bit numbers.  A null text counts as empty.  Input
    columns named like an added one are replaced.  ``token_ids`` gives the ids themselves.
    """
    def digests(ids: np.ndarray, text: str) -> tuple[int, str, str]:
        return len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()

    spark = docs.sparkSession
    name = share_lexicon(spark, build_lexicon(docs, vocabulary, text_col, words))
    vocabulary_of = spark.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text_col):
            ids = _encoded(block, text_col, name, vocabulary_of)
            found = list(map(digests, ids, vocabulary_of.value.decode_all(ids)))
            yield with_columns(block.rows, {f.name: pa.array([row[i] for row in found]) for i, f in enumerate(ADDED)})

    return docs.mapInArrow(run, extended(docs.schema, ADDED))


def token_ids(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text", words: int = WORDS) -> DataFrame:
    """Every row of ``docs`` with ``ids``, the token ids of its text."""
    spark = docs.sparkSession
    name = share_lexicon(spark, build_lexicon(docs, vocabulary, text_col, words))
    vocabulary_of = spark.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text_col):
            yield with_columns(block.rows, {"ids": pa.array(_encoded(block, text_col, name, vocabulary_of),
                                                            pa.list_(pa.int32()))})

    return docs.mapInArrow(run, extended(docs.schema, StructType([StructField("ids", ArrayType(IntegerType()))])))


def _encoded(block, text_col: str, name: str, vocabulary) -> list[np.ndarray]:
    """Ids of a block's texts, by the encoder that this process keeps for the lexicon."""
    if name not in _encoders:
        _encoders.clear()
        _encoders[name] = Encoder(vocabulary.value, Lexicon.open(SparkFiles.get(name)))
    texts = block.rows.column(block.rows.schema.get_field_index(text_col)).fill_null("").to_pylist()
    return _encoders[name].encode(texts)
