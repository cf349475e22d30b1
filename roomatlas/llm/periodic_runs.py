"""Finds stretches in which words repeat periodically, and collapses each to its first period.

A run is a stretch of words that all equal the word one period before them, as long as possible,
with the smallest such period and at least ``REPEATS`` times its length.  Runs are found with a
suffix automaton.  Its suffix links form a tree; the way from the state of a prefix to the root
passes all suffixes of that prefix, longest first.  Words are appended one by one, and each time
that way is given the new end as its colour, the last place where its suffixes ended.  It is made
of few segments of one colour each, which a link-cut tree finds and joins.  A segment of suffixes
up to ``length`` words that last ended ``period`` words earlier shows that the last
``length + period`` words have that period.

Most text has no runs, and building an automaton costs far more than reading words.  Every word of
a run but the first period has an equal word at most one period before it.  Stretches without so
many close repeats cannot hold a run and are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomatlas.llm.textblocks import (SYMBOLS, Block, blocks, extended, prefix_hash, span_hash, with_columns,
                                      word_spans)

#: A run is at least so many periods and so many words long.
REPEATS = 4
SHORTEST = 6

_RUN = ["start", "length", "period"]
ADDED = T.StructType([
    T.StructField("runs", T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in _RUN]))),
    T.StructField("collapsed", T.StringType())])


def _suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Longest suffix and suffix link of every state, and the state of every prefix; 0 is the root."""
    longest, link, after, prefixes = [0], [-1], [{}], []
    last = 0
    for n, word in enumerate(words, 1):
        state = len(longest)
        longest.append(n)
        link.append(0)
        after.append({})
        prefixes.append(state)
        at, last = last, state
        while at >= 0 and word not in after[at]:
            after[at][word] = state
            at = link[at]
        if at < 0:
            continue
        target = after[at][word]
        if longest[target] != longest[at] + 1:
            # Only the shorter suffixes of the target also end here: they get a state of their own.
            shorter = len(longest)
            longest.append(longest[at] + 1)
            link.append(link[target])
            after.append(dict(after[target]))
            link[target] = shorter
            while at >= 0 and after[at].get(word) == target:
                after[at][word] = shorter
                at = link[at]
            target = shorter
        link[state] = target
    return longest, link, prefixes


class _LastEnds:
    """Where the suffixes of every state last ended, kept by segments of the ways to the root.

    Every segment is a splay tree ordered by depth.  Its root carries the segment's colour, and
    the root's ``up`` leads to the state above the segment.
    """

    def __init__(self, link: list[int]):
        self.up = [parent if parent > 0 else -1 for parent in link]
        self.above, self.below, self.end = [-1] * len(link), [-1] * len(link), [-1] * len(link)

    def _rotate(self, x: int) -> None:
        up, above, below = self.up, self.above, self.below
        parent = up[x]
        top = up[parent]
        if above[parent] == x:
            inner = above[parent] = below[x]
            below[x] = parent
        else:
            inner = below[parent] = above[x]
            above[x] = parent
        if inner >= 0:
            up[inner] = parent
        up[parent], up[x] = x, top
        if top >= 0 and above[top] == parent:
            above[top] = x
        elif top >= 0 and below[top] == parent:
            below[top] = x
        else:
            self.end[x] = self.end[parent]

    def _inside(self, x: int) -> bool:
        """Whether a state is not the root of its splay tree."""
        parent = self.up[x]
        return parent >= 0 and (self.above[parent] == x or self.below[parent] == x)

    def _splay(self, x: int) -> None:
        while self._inside(x):
            parent = self.up[x]
            if self._inside(parent):
                same_side = (self.above[parent] == x) == (self.above[self.up[parent]] == parent)
                self._rotate(parent if same_side else x)
            self._rotate(x)

    def append(self, state: int, end: int) -> Iterator[tuple[int, int]]:
        """Colour the way from ``state`` to the root with ``end``.

        Yields the lowest state and the old colour of every segment on it that had one.
        """
        lower, x = -1, state
        while x >= 0:
            self._splay(x)
            if self.end[x] >= 0:
                yield x, self.end[x]
            if self.below[x] >= 0:
                self.end[self.below[x]] = self.end[x]
            self.below[x] = lower
            lower, x = x, self.up[x]
        self.end[lower] = end
        self._splay(state)


def runs_of(words: list[int]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, in order."""
    longest, link, prefixes = _suffix_automaton(words)
    ends = _LastEnds(link)
    found = {}
    for end, state in enumerate(prefixes, 1):
        for suffix, before in ends.append(state, end):
            period = end - before
            if longest[suffix] >= (REPEATS - 1) * period:
                found[end - longest[suffix] - period, period] = end
    return sorted((start, end - start, period) for (start, period), end in found.items() if end - start >= SHORTEST)


def _since_equal(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How many words ago the same word stood in the same text; a large number if it never did."""
    order = np.argsort(words, kind="stable")
    before, after = order[:-1], order[1:]
    equal = (words[before] == words[after]) & (text[before] == text[after])
    found = np.full(len(words), np.iinfo(np.int64).max)
    found[after[equal]] = (after - before)[equal]
    return found


def _stretches(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First position of every stretch of true values, and the position after its last."""
    edges = np.flatnonzero(np.diff(mask.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def _possible(words: np.ndarray, text: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of words that hold every run whole.

    They are looked for by doubling bounds on the period: a run with a period of over half the
    bound has ``REPEATS - 1`` periods of words that equal one within the bound.
    """
    since = _since_equal(words, text)
    cover = np.zeros(len(words) + 1, dtype=np.int32)
    bound, most = 1, int(np.diff(first).max(initial=0)) // REPEATS
    while bound // 2 < most:
        start, end = _stretches(since <= bound)
        long = end - start >= max((REPEATS - 1) * (bound // 2 + 1), SHORTEST - bound)
        start, end = start[long], end[long]
        np.add.at(cover, np.maximum(start - bound, first[text[start]]), 1)
        np.add.at(cover, end, -1)
        bound *= 2
    return _stretches(np.cumsum(cover)[:-1] > 0)


def _block_runs(words: np.ndarray, text: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Start (counted within the block), length and period of the runs of all texts of a block."""
    found: list[tuple[int, int, int]] = []
    for start, end in zip(*_possible(words, text, first)):
        codes = np.unique(words[start:end], return_inverse=True)[1].tolist()
        found += [(start + at, length, period) for at, length, period in runs_of(codes)]
    return np.array(found, dtype=np.int64).reshape(-1, 3)


def _joined(block: Block, starts: np.ndarray, ends: np.ndarray, text: np.ndarray) -> pa.Array:
    """The given words of every text with one space between them."""
    inner = text[:-1] == text[1:]
    data = block.data.copy()
    data[ends[:-1][inner]] = ord(" ")
    cover = np.zeros(len(data) + 1, dtype=np.int8)
    cover[starts] += 1
    stop = ends.copy()
    stop[:-1] += inner
    np.subtract.at(cover, stop, 1)
    kept = np.cumsum(cover, dtype=np.int8)[:-1].astype(bool)
    bounds = np.concatenate([[0], np.cumsum(kept)])[block.offsets]
    return pa.Array.from_buffers(pa.large_string(), len(block), [
        None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data[kept])]).cast(pa.string())


def _collapse(text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text_col):
            starts, ends = word_spans(block)
            words = span_hash(prefix_hash(block.data, SYMBOLS), starts, ends)
            text = block.owner(starts)
            first = np.searchsorted(text, np.arange(len(block) + 1))
            at, length, period = _block_runs(words, text, first).T
            cover = np.zeros(len(words) + 1, dtype=np.int32)
            np.add.at(cover, at + period, 1)
            np.add.at(cover, at + length, -1)
            left = np.cumsum(cover)[:-1] == 0
            fields = [pa.array(at - first[text[at]]), pa.array(length), pa.array(period)]
            runs = pa.ListArray.from_arrays(np.searchsorted(at, first).astype(np.int32),
                                            pa.StructArray.from_arrays(fields, _RUN))
            yield with_columns(block.rows, {"runs": runs, "collapsed": _joined(block, starts[left], ends[left], text[left])})
    return run


def collapse_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with its ``runs`` and its ``collapsed`` text.

    ``runs`` lists ``start`` (counted in words from 0), ``length`` and ``period``, ordered by start
    and period.  ``collapsed`` holds the words that no run contains after its first period, with
    one space between them.  Words are the stretches between white space, compared exactly.

    A null or empty text has no runs and collapses to an empty one.  Repeated rows are treated
    alike, an empty table stays empty, and columns of ``docs`` named like an added one are replaced.
    Memory grows with the longest stretch of close repeats in one text, by about a kilobyte a word.
    """
    return docs.mapInArrow(_collapse(text_col), extended(docs.schema, ADDED))


def summarize_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``n_runs``, the longest run and digests.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths of periods) describe the
    longest run, of equally long ones that with the smallest start, then period; they are null if
    there is none.  ``runs_sha256`` digests one line ``start,length,period`` for every run,
    ``collapsed_sha256`` the collapsed text.  Otherwise the rules are those of ``collapse_runs``.
    """
    found = collapse_runs(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")), "_text")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"),
                                                                 (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("_top", longest).select(
        F.col("_id").alias(id_col), F.size("runs").cast("bigint").alias("n_runs"), (-F.col("_top.start")).alias("start"),
        F.col("_top.length").alias("length"), (-F.col("_top.period")).alias("period"),
        F.floor(1000 * F.col("_top.length") / -F.col("_top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
