"""Ranked lexical search over bit-sliced signatures of the documents.

The index holds a Bloom filter for every document, cut the other way round: one bitmap over
documents for each bit of the filters.  The intersection of a term's few bitmaps has all documents
that hold the term, and some that don't.  Filters also hold every term once more for each of
``FREQUENCIES`` that it reaches, so the bitmaps bound how often a term occurs.  Weighted and summed
over a query's terms, they bound every document's score from above.

A search has two steps.  The documents with the highest bounds are scored on their texts, which
gives a score that the last place of a query takes at least.  Then every document whose bound
reaches that score is scored on its text.  No other document can be among the best.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomatlas.llm.stored import stored
from roomatlas.llm.textblocks import FOLDED_SYMBOLS, Block, blocks, mix, prefix_hash, span_hash, word_spans

#: Bytes that end a term: all of ASCII but letters and digits.
BREAKS = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
#: A filter tells apart terms that occur at least this often.
FREQUENCIES = np.array([1, 2, 3, 5, 9, 17, 33, 65, 129, 257])
#: Bitmaps for each term, and least number of bits in a filter for each term that it holds.
_PROBES, _BITS = 4, 8
#: A filter has no more bits than this; longer texts are excluded less often.
_MOST_BITS = 1 << 22
_INDEXED_BYTES = 8 << 20
#: Terms of the queries that are searched for together.
_QUERY_TERMS = 200_000
#: Entries of a table of terms and documents that are held at once.
_CELLS = 4_000_000


def _term_counts(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and frequency of every distinct term of each text, and each text's number of terms."""
    starts, ends = word_spans(block, BREAKS)
    terms = span_hash(prefix_hash(block.data, FOLDED_SYMBOLS), starts, ends)
    text = block.owner(starts)
    _, first, count = np.unique(mix(terms + mix(text.astype(np.uint64))), return_index=True, return_counts=True)
    return text[first], terms[first], count, np.bincount(text, minlength=len(block))


def _bitmaps(terms: np.ndarray, level: int, bits: int) -> np.ndarray:
    """Numbers of the bitmaps that hold terms of a frequency, one row per term; ``bits`` is a power of two."""
    hashes = mix(terms + np.uint64(level))
    step = hashes >> np.uint64(32) | np.uint64(1)
    return ((hashes[:, None] + step[:, None] * np.arange(_PROBES, dtype=np.uint64)) % np.uint64(bits)).astype(np.int64)


def _list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.array([0, len(values)], np.int32), values)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bitmaps over the documents of a block whose filters have the same size."""
    for block in blocks(batches, "_text", _INDEXED_BYTES):
        text, terms, count, lengths = _term_counts(block)
        levels = np.searchsorted(FREQUENCIES, count, side="right")
        held = np.bincount(text, levels, len(block))
        size = np.minimum(1 << np.ceil(np.log2(np.maximum(held * _BITS, 64))).astype(int), _MOST_BITS)
        for bits in np.unique(size):
            docs = np.flatnonzero(size == bits)
            own = size[text] == bits
            place, own_terms, own_levels = np.searchsorted(docs, text[own]), terms[own], levels[own]
            table = np.zeros((bits, len(docs)), dtype=bool)
            for level in range(own_levels.max(initial=0)):
                some = own_levels > level
                table[_bitmaps(own_terms[some], level, bits), place[some, None]] = True
            known, holders = np.unique(own_terms, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [_list(block.rows.column("_id").take(pa.array(docs))), _list(block.rows.column("_mark").take(pa.array(docs))),
                 _list(pa.array(lengths[docs])), pa.array([np.packbits(table, axis=1).tobytes()], pa.binary()),
                 pa.array([known.tobytes()], pa.binary()), pa.array([holders.tobytes()], pa.binary())],
                names=["ids", "marks", "lengths", "bitmaps", "terms", "holders"])


def _marked(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_mark"), F.col(text_col).alias("_text"))


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A stored index of all of ``docs``: bitmaps, lengths, and how many documents hold each term."""
    named = _marked(docs, id_col, text_col)
    id_type = named.schema["_id"].dataType.simpleString()
    return stored(named.mapInArrow(_index, f"ids array<{id_type}>, marks array<bigint>, lengths array<bigint>, "
                                           "bitmaps binary, terms binary, holders binary"), "search-index")


@dataclass
class _Queries:
    """Queries that are searched for together.  ``wanted`` has places in ``terms`` and repeats for each."""

    ids: list
    terms: np.ndarray
    wanted: list[tuple[np.ndarray, np.ndarray]]
    weights: np.ndarray | None = None
    documents: int = 0
    words: int = 0
    least: np.ndarray | None = None

    @classmethod
    def of(cls, rows: list[tuple]) -> _Queries:
        texts = pa.RecordBatch.from_arrays([pa.array([text for _, text in rows], pa.string())], names=["_text"])
        text, terms, count, _ = _term_counts(next(blocks(iter([texts]), "_text", 1 << 62)))
        known, place = np.unique(terms, return_inverse=True)
        return cls([i for i, _ in rows], known, [(place[text == i], count[text == i]) for i in range(len(rows))])

    def scores(self, term: np.ndarray, doc: np.ndarray, frequency: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Score of every document (column) for every query (row), in whole numbers."""
        size = 75 + 25 * lengths * self.documents // self.words
        part = np.zeros((len(self.terms), len(lengths)), dtype=np.int64)
        part[term, doc] = self.weights[term] * (10 ** 9 * frequency // (1000 * frequency + 12 * size[doc]))
        return np.stack([repeats @ part[terms] for terms, repeats in self.wanted])


def _highest_scores(queries: _Queries, row: dict) -> Iterator[tuple[int, np.ndarray]]:
    """Upper bounds of the scores of an index row's documents: first document, and bounds by query."""
    lengths = np.array(row["lengths"])
    bitmaps = np.frombuffer(row["bitmaps"], np.uint8).reshape(-1, -(-len(lengths) // 8))
    step = max(1, _CELLS // 8 // max(len(queries.terms), 1))
    for start in range(0, bitmaps.shape[1], step):
        part, own = bitmaps[:, start:start + step], lengths[8 * start:8 * (start + step)]
        frequency = np.zeros((len(queries.terms), len(own)), dtype=np.int64)
        left, above = np.arange(len(queries.terms)), np.uint8(255)
        for level in range(len(FREQUENCIES)):
            found = np.bitwise_and.reduce(part[_bitmaps(queries.terms[left], level, len(bitmaps))], axis=1) & above
            some = found.any(axis=1)
            left, above = left[some], found[some]
            if not len(left):
                break
            at, doc = np.nonzero(np.unpackbits(above, axis=1, count=len(own)))
            most = FREQUENCIES[level + 1] - 1 if level + 1 < len(FREQUENCIES) else own[doc]
            frequency[left[at], doc] = np.minimum(most, own[doc])
        term, doc = np.nonzero(frequency)
        yield 8 * start, queries.scores(term, doc, frequency[term, doc], own)


def _leaders(scores: np.ndarray, count: int, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Query and document of the ``count`` best scores of each query, the first of equal ones.

    Scores below ``floor`` are left out, and ``floor`` rises to the last of the best.
    """
    best = np.argsort(-scores, axis=1, kind="stable")[:, :count]
    found = np.take_along_axis(scores, best, axis=1)
    query, at = np.nonzero((found > 0) & (found >= floor[:, None]))
    if best.shape[1] == count:
        np.maximum(floor, found[:, -1], out=floor)
    return query, best[query, at]


def _first_guesses(queries, count: int):
    """The documents of a task with the highest bounds for each query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floor = np.zeros(len(queries.value.wanted), dtype=np.int64)
        for batch in batches:
            for i, row in enumerate(batch.select(["lengths", "bitmaps"]).to_pylist()):
                ids, marks = batch.column("ids")[i].values, batch.column("marks")[i].values
                for start, bounds in _highest_scores(queries.value, row):
                    query, doc = _leaders(bounds, count, floor)
                    at = pa.array(doc + start)
                    yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(bounds[query, doc]), ids.take(at), marks.take(at)],
                                                     names=["query", "score", "_id", "_mark"])
    return run


def _not_excluded(queries):
    """The documents that can reach the least score of some query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.select(["lengths", "bitmaps"]).to_pylist()):
                ids, marks = batch.column("ids")[i].values, batch.column("marks")[i].values
                for start, bounds in _highest_scores(queries.value, row):
                    at = pa.array(start + np.flatnonzero((bounds >= queries.value.least[:, None]).any(axis=0)))
                    yield pa.RecordBatch.from_arrays([ids.take(at), marks.take(at)], names=["_id", "_mark"])
    return run


def _exact_scores(queries, count: int):
    """The best documents of a task for each query, scored on their texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = queries.value
        floor = np.zeros(len(asked.wanted), dtype=np.int64)
        for block in blocks(batches, "_text"):
            text, terms, frequency, lengths = _term_counts(block)
            place = np.minimum(np.searchsorted(asked.terms, terms), len(asked.terms) - 1)
            known = asked.terms[place] == terms
            text, place, frequency = text[known], place[known], frequency[known]
            ids = block.rows.column("_id")
            order = np.asarray(pa.compute.sort_indices(ids), dtype=np.int64)  # missing ids come last
            rank = np.argsort(order)
            step = max(1, _CELLS // len(asked.terms))
            for start in range(0, len(block), step):
                docs = order[start:start + step]
                own = (rank[text] >= start) & (rank[text] < start + step)
                scores = asked.scores(place[own], rank[text[own]] - start, frequency[own], lengths[docs])
                query, doc = _leaders(scores, count, floor)
                yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(scores[query, doc]), ids.take(pa.array(docs[doc]))],
                                                 names=["query", "score", "_id"])
    return run


def _holders(queries):
    """How many documents of each index row hold each query term, summed over the task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = queries.value.terms
        total = np.zeros(len(asked), dtype=np.int64)
        for batch in batches:
            for terms, holders in zip(batch.column("terms"), batch.column("holders")):
                known, count = (np.frombuffer(part.as_buffer(), kind) for part, kind in ((terms, np.uint64), (holders, np.int64)))
                if len(known):
                    place = np.minimum(np.searchsorted(known, asked), len(known) - 1)
                    total += np.where(known[place] == asked, count[place], 0)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["term", "n"])
    return run


def _best(found: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _search_together(named: DataFrame, index: DataFrame, queries: _Queries, count: int) -> DataFrame:
    """``query`` (its place among the queries), ``rank``, ``_id`` and ``score``."""
    context = named.sparkSession.sparkContext
    id_type = named.schema["_id"].dataType.simpleString()
    scored = f"query bigint, score bigint, _id {id_type}"
    holders = np.zeros(len(queries.terms), dtype=np.int64)
    for term, n in (index.select("terms", "holders").mapInArrow(_holders(context.broadcast(queries)), "term bigint, n bigint")
                    .groupBy("term").agg(F.sum("n")).collect()):
        holders[term] = n
    documents, words = index.select(F.explode("lengths").alias("n")).where("n > 0").agg(F.count("n"), F.sum("n")).first()
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()]
    queries = replace(queries, documents=documents, words=words or 1, weights=np.array(weights, dtype=np.int64))

    def scored_exactly(wanted: DataFrame, asked) -> DataFrame:
        wanted = stored(wanted.select(F.col("_id").alias("_id2"), F.col("_mark").alias("_mark2")).distinct(), "search-candidates")
        same = F.col("_id").eqNullSafe(F.col("_id2")) & (F.col("_mark") == F.col("_mark2"))
        return _best(named.join(wanted, same, "left_semi").mapInArrow(_exact_scores(asked, count), scored), count)

    shared = context.broadcast(queries)
    bitmaps = index.select("ids", "marks", "lengths", "bitmaps")
    guesses = _best(bitmaps.mapInArrow(_first_guesses(shared, count), f"{scored}, _mark bigint"), count)
    least = np.ones(len(queries.ids), dtype=np.int64)
    for query, score in scored_exactly(guesses, shared).where(F.col("rank") == count).select("query", "score").collect():
        least[query] = score
    shared = context.broadcast(replace(queries, least=least))
    return scored_exactly(bitmaps.mapInArrow(_not_excluded(shared), f"_id {id_type}, _mark bigint"), shared)


def search(docs: DataFrame, queries: DataFrame, count: int = 20, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id", query_text_col: str = "text", index: DataFrame | None = None) -> DataFrame:
    """The ``count`` best documents for each row of ``queries``: ``query_id_col``, ``rank``, ``id_col``, ``score``.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z lower-cased.  A term
    weighs more the fewer documents hold it, and counts for more the more often it occurs in a
    document and the shorter the document is.  Scores are whole numbers above 0, so a query may
    have fewer documents, or none.  Of equal scores the smaller id comes first, a missing id last.

    Null and empty texts have no terms.  Repeated documents are ranked one after another, and each
    repeated query has its own ranks.  ``index`` is a stored index of the same documents
    (``build_index``); without it, one is built.  Queries pass through Spark's driver in parts of
    bounded size, and each part is searched for at once.
    """
    named = _marked(docs, id_col, text_col)
    if index is None:
        index = build_index(docs, id_col, text_col)
    spark = docs.sparkSession
    asked = queries.select(F.col(query_id_col).alias("id"), F.col(query_text_col).alias("text"))
    id_type = asked.schema["id"].dataType.simpleString()
    results = []
    for rows in _parts(asked):
        part = _Queries.of(rows)
        if len(part.terms):
            ids = F.broadcast(spark.createDataFrame([(i, query) for i, query in enumerate(part.ids)], f"query bigint, _query {id_type}"))
            results.append(_search_together(named, index, part, count).join(ids, "query")
                           .select(F.col("_query").alias(query_id_col), "rank", F.col("_id").alias(id_col), "score"))
    if not results:
        return named.limit(0).select(F.lit(None).cast(id_type).alias(query_id_col), F.lit(0).alias("rank"),
                                     F.col("_id").alias(id_col), F.lit(0).cast("bigint").alias("score"))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found


def _parts(asked: DataFrame) -> Iterator[list[tuple]]:
    """Queries in parts of bounded size, by an estimate of four characters a term."""
    rows, size = [], 0
    for row in asked.toLocalIterator():
        rows.append(tuple(row))
        size += 1 + len(row.text or "") // 4
        if size > _QUERY_TERMS:
            yield rows
            rows, size = [], 0
    if rows:
        yield rows
