"""Packs documents into training sequences next to lexically similar documents.

Documents are tokenized once and then brought together with similar ones from the whole corpus:
a tree, fitted on a sample, deals them out to groups of bounded size by the tokens they hold.  A
group has a BM25 index over token ids, weighted by document frequencies of the whole corpus.  A
seed document opens a sequence, its best unused neighbours fill it, and the last one is cut to
fit; what is left of it opens the next sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomatlas.llm.bpe import Vocabulary, encode_texts
from roomatlas.llm.similar_groups import SIZE, Groups
from roomatlas.llm.stored import stored
from roomatlas.llm.textblocks import blocks, mix

LENGTH = 2048
#: Tokens that a group of similar documents is meant to have, and the most that are indexed at once.
GROUP_TOKENS = 1_200_000
SHARD_TOKENS = 3_000_000
#: Documents that the groups are fitted on: so many for each group, and at most.
SAMPLE, LARGEST_SAMPLE = 64, 100_000
_K, _B = 1.2, 0.75
#: A token is common if more than one in so many documents of a group holds it.
_COMMON = 8


def _id_type(vocabulary_size: int) -> np.dtype:
    """The type that ids are stored and shuffled in: two bytes if they fit."""
    return np.dtype(np.uint16 if vocabulary_size <= 1 << 16 else np.int32)


def _distinct_terms(ids: list[np.ndarray], vocabulary_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, token and count of every distinct token of each document."""
    doc = np.repeat(np.arange(len(ids)), [len(i) for i in ids])
    both, counts = np.unique(doc * vocabulary_size + np.concatenate(ids), return_counts=True)
    return both // vocabulary_size, both % vocabulary_size, counts


def _tokenize(vocabulary, end_id: int):
    """Each document's ids, and one row per task with the number of documents that hold each token."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(vocabulary.value.token_bytes)
        holders, documents = np.zeros(size, dtype=np.int64), 0
        schema = None
        for block in blocks(batches, "_text"):
            texts = block.rows.column("_text").fill_null("").to_pylist()
            ids = [np.append(i, np.int32(end_id)) for i in encode_texts(vocabulary.value, texts)]
            holders += np.bincount(_distinct_terms(ids, size)[1], minlength=size)
            documents += len(ids)
            rows = pa.RecordBatch.from_arrays(
                [block.rows.column("_id"), pa.array([i.astype(_id_type(size)).tobytes() for i in ids], pa.binary()),
                 pa.nulls(len(ids), pa.list_(pa.int64())), pa.nulls(len(ids), pa.int64())],
                names=["_id", "ids", "holders", "documents"])
            schema = rows.schema
            yield rows
        if schema is not None:
            yield pa.RecordBatch.from_arrays([pa.nulls(1, schema.field("_id").type), pa.nulls(1, pa.binary()),
                                              pa.array([holders]), pa.array([documents])],
                                             schema=schema)
    return run


def _weights(ids: list[np.ndarray], rarity: np.ndarray, mean_length: float) -> tuple[np.ndarray, ...]:
    """Document, token and BM25 weight of every distinct token of each document."""
    doc, term, count = _distinct_terms(ids, len(rarity))
    length = np.array([len(i) for i in ids])[doc]
    return doc, term, rarity[term] * count * (_K + 1) / (count + _K * (1 - _B + _B * length / mean_length))


def _vectors(ids: list[np.ndarray], rarity: np.ndarray, mean_length: float) -> np.ndarray:
    """Unit vectors whose products follow the BM25 scores of the documents for each other.

    Every token adds to one of ``SIZE`` numbers or subtracts from it.
    """
    doc, term, weight = _weights(ids, rarity, mean_length)
    place = mix(np.arange(len(rarity), dtype=np.uint64))
    sign = np.where(place >> np.uint64(63), 1.0, -1.0)
    at = doc * SIZE + (place % np.uint64(SIZE)).astype(np.int64)[term]
    found = np.bincount(at, np.sqrt(weight) * sign[term], len(ids) * SIZE).reshape(-1, SIZE)
    return (found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def _token_lists(batches: Iterator[pa.RecordBatch], id_type: np.dtype) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Slices of batches, of about half a million tokens each, with their documents' ids."""
    for batch in batches:
        ids = [np.frombuffer(raw.as_buffer(), id_type) for raw in batch.column("ids")]
        part = np.cumsum([len(i) for i in ids]) // 500_000
        bounds = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield batch.slice(a, b - a), ids[a:b]


def _sampled(rarity, mean_length: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, ids in _token_lists(batches, _id_type(len(rarity.value))):
            found = _vectors(ids, rarity.value, mean_length).astype(np.float16)
            yield pa.RecordBatch.from_arrays([pa.array([v.tobytes() for v in found], pa.binary()),
                                              pa.array([len(i) for i in ids], pa.int64())], names=["vector", "n"])
    return run


def _grouped(groups, rarity, mean_length: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for rows, ids in _token_lists(batches, _id_type(len(rarity.value))):
            found = groups.value.of(_vectors(ids, rarity.value, mean_length), seen)
            seen += len(ids)
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(found, pa.int32())], names=["_id", "ids", "_group"])
    return run


def _beside_similar(tokens: DataFrame, documents: int, rarity, mean_length: float) -> DataFrame:
    """``tokens`` with the column ``_group``; a group lies in one partition, next to groups like it."""
    spark = tokens.sparkSession
    wanted = min(LARGEST_SAMPLE, SAMPLE * (1 + int(documents * mean_length / GROUP_TOKENS)))
    share = min(1.0, wanted / max(documents, 1))
    some = (tokens.sample(share, seed=1) if share < 1 else tokens).mapInArrow(
        _sampled(rarity, mean_length), "vector binary, n bigint").toArrow()
    vectors = np.frombuffer(b"".join(some.column("vector").to_pylist()), np.float16).reshape(-1, SIZE)
    sizes = some.column("n").to_numpy().astype(float)
    groups = Groups.fit(vectors.astype(np.float32), sizes * (documents * mean_length / max(sizes.sum(), 1)), GROUP_TOKENS)
    id_type = tokens.schema["_id"].dataType.simpleString()
    tasks = min(int(spark.conf.get("spark.sql.shuffle.partitions")), groups.count)
    return (tokens.mapInArrow(_grouped(spark.sparkContext.broadcast(groups), rarity, mean_length),
                              f"_id {id_type}, ids binary, _group int")
            .repartitionById(tasks, F.floor(F.col("_group").cast("bigint") * tasks / groups.count).cast("int"))
            .sortWithinPartitions("_group"))


class Index:
    """An inverted index of a group: for each token, the documents that hold it and their BM25 weights.

    The postings of a common token are a row with a weight for every document, those of the others
    lists.
    """

    def __init__(self, ids: list[np.ndarray], rarity: np.ndarray, mean_length: float):
        doc, self.terms, weight = _weights(ids, rarity, mean_length)
        self.bounds = np.searchsorted(doc, np.arange(len(ids) + 1))
        holders = np.bincount(self.terms, minlength=len(rarity))
        common = holders > len(ids) // _COMMON
        self.row = np.where(common, np.cumsum(common) - 1, -1)
        self.rows = np.zeros((np.count_nonzero(common), len(ids)), dtype=np.float32)
        some = common[self.terms]
        self.rows[self.row[self.terms[some]], doc[some]] = weight[some]
        order = np.flatnonzero(~some)
        order = order[np.argsort(self.terms[order], kind="stable")]
        self.doc, self.weight = doc[order], weight[order]
        self.first = np.concatenate([[0], np.cumsum(np.where(common, 0, holders))])

    def neighbours(self, seed: int, used: np.ndarray) -> np.ndarray:
        """Unused documents that share a token with the seed, best first; all its distinct tokens count."""
        own = self.terms[self.bounds[seed]:self.bounds[seed + 1]]
        start, size = self.first[own], self.first[own + 1] - self.first[own]
        at = np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)
        rows = self.row[own]
        score = self.rows[rows[rows >= 0]].sum(axis=0) + np.bincount(self.doc[at], self.weight[at], len(used))
        score[used] = 0
        found = np.flatnonzero(score)
        return found[np.argsort(-score[found], kind="stable")]


class _Sequences:
    """Pieces in the order they are packed; sequences close when they are full."""

    def __init__(self, length: int, first_id: int):
        self.length, self.sequence, self.filled = length, first_id, 0
        self.rows: list[tuple] = []

    def add(self, key, ids: np.ndarray, start: int) -> int:
        """Put as much of a document as fits, from token ``start`` on; returns where it stopped."""
        n = min(len(ids) - start, self.length - self.filled)
        self.rows.append((key, start, n, ids[start:start + n], len(ids), self.sequence, self.filled))
        self.filled += n
        if self.filled == self.length:
            self.sequence, self.filled = self.sequence + 1, 0
        return start + n

    def take(self, everything: bool = False) -> list[tuple]:
        """Pieces of full sequences.  At the end, the open one is cut into powers of two, largest first."""
        ready = [r for r in self.rows if r[5] < self.sequence]
        rest = self.rows[len(ready):]
        self.rows = [] if everything else rest
        if everything:
            room = 0
            for key, start, n, ids, total, _, _ in rest:
                done = 0
                while done < n:
                    if not room:
                        room = size = 1 << (self.filled.bit_length() - 1)
                        self.filled -= size
                        self.sequence += 1
                    part = min(n - done, room)
                    ready.append((key, start + done, part, ids[done:done + part], total, self.sequence, size - room))
                    room, done = room - part, done + part
        return ready


def _pack_shard(keys: list, ids: list[np.ndarray], out: _Sequences, rarity: np.ndarray, mean_length: float) -> None:
    index = Index(ids, rarity, mean_length)
    used = np.zeros(len(ids), dtype=bool)
    for seed in range(len(ids)):
        if used[seed]:
            continue
        at, now = 0, seed
        used[seed] = True
        while True:
            while at < len(ids[now]):
                at = out.add(keys[now], ids[now], at)
            if not out.filled:
                break
            opened = out.sequence
            for now in index.neighbours(now, used):
                used[now] = True
                at = out.add(keys[now], ids[now], 0)
                if out.sequence != opened:
                    break
            else:
                break


def _pack(rarity_of, mean_length: float, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = _Sequences(length, TaskContext.get().partitionId() << 36)
        keys, ids, size, key_type, current = [], [], 0, None, None
        id_type = _id_type(len(rarity_of.value))

        def rows(everything: bool) -> pa.RecordBatch:
            key, start, n, tokens, total, sequence, offset = zip(*found) if (found := out.take(everything)) else [()] * 7
            return pa.RecordBatch.from_arrays(
                [pa.array(key, key_type), *(pa.array(x, pa.int64()) for x in (
                    start, n, [zlib.crc32(t.tobytes()) for t in tokens], total, sequence, offset))],
                names=["_id", *PIECE])

        for batch in batches:
            key_type = batch.column(0).type
            for key, raw, group in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                if ids and (group != current or size >= SHARD_TOKENS):
                    _pack_shard(keys, ids, out, rarity_of.value, mean_length)
                    keys, ids, size = [], [], 0
                    yield rows(False)
                current = group
                keys.append(key)
                ids.append(np.frombuffer(raw.as_buffer(), id_type).astype(np.int32))
                size += len(ids[-1])
        if key_type is not None:
            if ids:
                _pack_shard(keys, ids, out, rarity_of.value, mean_length)
            yield rows(True)
    return run


PIECE = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


def pack_documents(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text",
                   length: int = LENGTH, end_id: int = 1) -> DataFrame:
    """One row per piece: ``id_col``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id`` and ``offset``.

    A document's ids end with ``end_id``; every id lies in exactly one piece.  All sequences
    hold ``length`` ids, except those at the end of a task, whose lengths are smaller powers of
    two, so nothing is padded.  A null text counts as empty and leaves only ``end_id``.  Repeated
    rows are packed separately.
    """
    spark = docs.sparkSession
    named = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    id_type = named.schema["_id"].dataType.simpleString()
    tokens = stored(named.mapInArrow(_tokenize(spark.sparkContext.broadcast(vocabulary), end_id),
                                     f"_id {id_type}, ids binary, holders array<bigint>, documents bigint"), "token-ids")
    holders = np.zeros(len(vocabulary.token_bytes))
    for token, n in (tokens.where("holders is not null").select(F.posexplode("holders").alias("token", "n"))
                     .groupBy("token").agg(F.sum("n")).collect()):
        holders[token] = n
    documents = tokens.agg(F.sum("documents")).first()[0] or 0
    mean = tokens.where("ids is not null").select(F.avg(F.length("ids") / _id_type(len(holders)).itemsize)).first()[0] or 1.0
    weights = np.log1p((documents - holders + 0.5) / (holders + 0.5))
    weights[end_id] = 0  # all documents have it
    rarity = spark.sparkContext.broadcast(weights)
    tokens = tokens.where("ids is not null").select("_id", "ids")
    return (_beside_similar(tokens, documents, rarity, float(mean))
            .mapInArrow(_pack(rarity, float(mean), length), f"_id {id_type}, " + ", ".join(f"{c} bigint" for c in PIECE))
            .withColumnRenamed("_id", id_col))
