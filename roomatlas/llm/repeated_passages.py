"""Removes passages that occur more than once in a corpus, to the byte.

A byte goes when some string of ``length`` bytes that covers it also starts anywhere else, in
the same document or another.  The method follows a suffix array built by prefix doubling:
positions are ranked by longer and longer strings, and drop out once their string is unique.
Two things keep it small enough for large corpora:

- Ranks only have to tell equal from unequal, so 64-bit hashes take their place and no global
  sort is needed.  Every decision rests on two independent hashes (128 bits).
- Neighbouring positions are ranked together.  Anchors, chosen by the text around them alone,
  cut the positions into ranges in the same way wherever a passage occurs.

Three rounds of counting then settle every position of a range:

1. the *core*, the part that all strings starting in the range share.  If it is unique, none
   of them repeats;
2. the *whole*, from the first start to the last end.  If it repeats, all of them do;
3. otherwise each single string, compared among one member of every distinct whole.

Lengths are counted in bytes or in words.  Everything above holds for either unit.

The rows between rounds are counts and byte ranges.  A passage that a third of all documents
share is counted within each task before its rows meet, and joins on it can be split.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomatlas.llm.stored import stored, text_mark
from roomatlas.llm.textblocks import SYMBOLS, Block, blocks, prefix_hash, span_hash, window_hash, word_spans

_GRAM = 8

_RANGES = "_id {id}, _mark binary, first int, n int, core bigint, whole bigint"


def _gram_ranks(data: np.ndarray) -> np.ndarray:
    """A pseudo-random 32-bit rank of the 8 bytes at each position."""
    out = np.empty(max(len(data) - _GRAM + 1, 0), dtype=np.uint32)
    for k in range(min(_GRAM, len(out))):
        grams = data[k:k + (len(data) - k) // _GRAM * _GRAM].view(np.uint64)
        out[k::_GRAM] = (grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32))[:len(out[k::_GRAM])]
    return out


class _Bytes:
    """The bytes of a block as units that passages are made of."""

    #: An anchor is the smallest gram among this many on either side.
    reach = 40
    #: Most positions in one range.
    range = 80
    gram = _GRAM
    #: Strings of so many units can hold an anchor with its surroundings.
    shortest = 250

    def __init__(self, block: Block):
        self.offsets = block.offsets
        self.prefix = prefix_hash(block.data, SYMBOLS)
        self.data = block.data

    def ranks(self) -> np.ndarray:
        return _gram_ranks(self.data)

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The text that holds each unit."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def span(self, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First byte, and the byte after the last, of units ``first`` to ``end - 1``."""
        return first, end


class _Words(_Bytes):
    """The words of a block: runs of other characters than white space.

    In scripts that put no spaces between words, every character counts as one.
    """

    reach, range, gram, shortest = 6, 16, 2, 40

    def __init__(self, block: Block):
        self.starts, self.ends = _single_characters(block.data, *word_spans(block))
        self.offsets = np.searchsorted(self.starts, block.offsets)
        self.data = span_hash(prefix_hash(block.data, SYMBOLS), self.starts, self.ends)
        self.prefix = prefix_hash(np.arange(len(self.data)), self.data)

    def ranks(self) -> np.ndarray:
        return (window_hash(self.data, self.gram) >> np.uint64(32)).astype(np.uint32)

    def span(self, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.starts[first], self.ends[end - 1]


def _single_characters(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word spans with every character of Thai, Lao, Burmese, Khmer, Chinese and Japanese on its own."""
    lead = np.flatnonzero((data >= 0xE0) & (data <= 0xE9))
    after = data[lead + 1]
    lone = lead[(data[lead] >= 0xE3) | (data[lead] == 0xE0) & (after >= 0xB8) & (after <= 0xBB)
                | (data[lead] == 0xE1) & ((after <= 0x82) | (after >= 0x9E) & (after <= 0x9F))]
    if not len(lone):
        return starts, ends
    rest = lone + 3
    rest = rest[rest < ends[np.searchsorted(starts, lone, side="right") - 1]]
    every = np.union1d(starts, np.concatenate([lone, rest]))
    word = np.searchsorted(starts, every, side="right") - 1
    return every, np.minimum(np.append(every[1:], len(data)), ends[word])


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def _anchors(units: _Bytes) -> np.ndarray:
    """Positions whose gram is smallest within ``reach``, with that whole stretch inside one text."""
    ranks = units.ranks()
    if len(ranks) <= 2 * units.reach:
        return np.zeros(0, dtype=np.int64)
    found = np.flatnonzero(_sliding_min(ranks, 2 * units.reach + 1) == ranks[units.reach:-units.reach]) + units.reach
    text = units.owner(found)
    return found[(found - units.reach >= units.offsets[text]) & (found + units.reach + units.gram <= units.offsets[text + 1])]


def _position_ranges(units: _Bytes, length: int) -> tuple[np.ndarray, ...]:
    """Every start of a string of ``length`` units, in ranges: first and last start, core and whole hash.

    A start belongs to the first anchor whose surroundings lie inside its string, and to the
    ``range``-sized stretch before that anchor.  Both follow from the string alone.  Starts
    without such an anchor form ranges of their own.
    """
    prefix = units.prefix
    anchor = _anchors(units)
    text = units.owner(anchor)
    begin, end = units.offsets[text], units.offsets[text + 1]
    follows = np.zeros(len(anchor), dtype=bool)
    follows[1:] = text[1:] == text[:-1]
    low = np.where(follows, np.roll(anchor, 1) - units.reach + 1, begin)
    low = np.maximum(np.maximum(low, anchor + units.reach + units.gram - length), begin)
    high = np.minimum(anchor - units.reach, end - length)
    some = high >= low
    anchor, low, high = anchor[some], low[some], high[some]

    owned = np.zeros(len(units.data) + 1, dtype=np.int32)
    np.add.at(owned, low, 1)
    np.add.at(owned, high + 1, -1)
    long = np.flatnonzero(np.diff(units.offsets) >= length)
    np.add.at(owned, units.offsets[long], 2)
    np.add.at(owned, units.offsets[long + 1] - length + 1, -2)
    alone = np.flatnonzero(np.cumsum(owned)[:-1] == 2)
    parts = [(alone, alone, span_hash(prefix, alone, alone + length),
              span_hash(prefix, alone, alone + length // 2))]
    top = anchor - units.reach
    while len(top):
        lowest = top - units.range + 1
        first, last = np.maximum(low, lowest), np.minimum(high, top)
        some = last >= first
        first, last = first[some], last[some]
        parts.append((first, last, span_hash(prefix, top[some], lowest[some] + length),
                      span_hash(prefix, first, last + length)))
        more = low < lowest
        top, low, high = top[more] - units.range, low[more], high[more]
    return tuple(np.concatenate(column) for column in zip(*parts))


def _ids(block: Block, text: np.ndarray) -> list[pa.Array]:
    return [block.rows.column(name).take(pa.array(text)) for name in ("_id", "_mark")]


def _emit_ranges(length: int, kind: type[_Bytes]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "_text"):
            units = kind(block)
            first, last, core, whole = _position_ranges(units, length)
            text = units.owner(first)
            yield pa.RecordBatch.from_arrays(
                [*_ids(block, text), pa.array((first - units.offsets[text]).astype(np.int32)),
                 pa.array((last - first + 1).astype(np.int32)), pa.array(core.view(np.int64)),
                 pa.array(whole.view(np.int64))], names=["_id", "_mark", "first", "n", "core", "whole"])
    return run


def _listed(block: Block, column: str) -> tuple[np.ndarray, pa.StructArray]:
    """The text and the fields of every entry of a list column (null lists have none)."""
    lists = block.rows.column(column)
    sizes = np.diff(lists.offsets.to_numpy())
    sizes[lists.is_null().to_numpy(zero_copy_only=False)] = 0
    return np.repeat(np.arange(len(block)), sizes), lists.flatten()


def _emit_strings(length: int, kind: type[_Bytes]):
    """Every single string of the listed ranges, with its hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "_text"):
            text, entry = _listed(block, "ranges")
            n = entry.field("n").to_numpy()
            each = np.repeat(np.arange(len(n)), n)
            start = entry.field("first").to_numpy()[each] + np.arange(len(each)) - np.repeat(np.cumsum(n) - n, n)
            units = kind(block)
            at = units.offsets[text[each]] + start
            hashes = span_hash(units.prefix, at, at + length)
            yield pa.RecordBatch.from_arrays(
                [*_ids(block, text[each]), pa.array(start.astype(np.int32)), entry.field("core").take(pa.array(each)),
                 pa.array(hashes.view(np.int64)), entry.field("only").take(pa.array(each))],
                names=["_id", "_mark", "first", "core", "string", "only"])
    return run


def _removed(block: Block, length: int, kind: type[_Bytes] = _Bytes) -> np.ndarray:
    """Which bytes of a block lie in a repeated string."""
    text, entry = _listed(block, "ranges")
    units = kind(block)
    first = units.offsets[text] + entry.field("first").to_numpy()
    start, end = units.span(first, first + entry.field("n").to_numpy() - 1 + length)
    cover = np.zeros(len(block.data) + 1, dtype=np.int32)
    np.add.at(cover, start, 1)
    np.add.at(cover, end, -1)
    return np.cumsum(cover)[:-1] > 0


def _kept(block: Block, gone: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """The remaining bytes of each text, and how many there are."""
    bounds = np.concatenate([[0], np.cumsum(~gone)])[block.offsets]
    rest = block.data[~gone].tobytes()
    return [rest[a:b] for a, b in zip(bounds[:-1], bounds[1:])], np.diff(bounds)


def _emit_result(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "_text"):
            gone = _removed(block, length)
            filled = np.flatnonzero(np.diff(block.offsets) > 0)
            before, after = np.roll(gone, 1), np.roll(gone, -1)
            before[block.offsets[filled]] = after[block.offsets[filled + 1] - 1] = False
            starts, ends = np.flatnonzero(gone & ~before), np.flatnonzero(gone & ~after) + 1
            owner = block.owner(starts)
            base = block.offsets[owner]
            spans = pa.StructArray.from_arrays([pa.array(starts - base), pa.array(ends - base)], ["start", "end"])
            first = np.searchsorted(owner, np.arange(len(block) + 1)).astype(np.int32)
            kept, sizes = _kept(block, gone)
            whole = np.diff(block.offsets)
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("_id"), pa.array(whole), pa.array(whole - sizes),
                 pa.ListArray.from_arrays(pa.array(first), spans),
                 pa.array([hashlib.sha256(k).hexdigest() for k in kept]), pa.array(kept, pa.binary())],
                names=["_id", "n_bytes", "n_removed", "spans", "kept_sha256", "kept"])
    return run


def _emit_texts(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "_text"):
            kept, _ = _kept(block, _removed(block, length, _Words))
            texts = [None if null else k.decode() for k, null in zip(kept, block.is_null)]
            yield pa.RecordBatch.from_arrays([block.rows.column("_row"), pa.array(texts, pa.string())],
                                             names=["_row", "_text"])
    return run


def _repeated_positions(named: DataFrame, length: int, kind: type[_Bytes] = _Bytes) -> DataFrame:
    """For each text with repeated strings, the ranges of positions where they start.

    Rows with the same id and text count as separate documents, but share one row of the result.
    """
    if length < kind.shortest:
        raise ValueError(f"length must be at least {kind.shortest}")
    id_type = named.schema["_id"].dataType.simpleString()
    ranges = named.mapInArrow(_emit_ranges(length, kind), _RANGES.format(id=id_type))
    # Counts are stored before they are joined: a join with its counts in the same stage cannot be split.
    repeated = stored(ranges.groupBy("core").agg(F.count(F.lit(1)).alias("c")).where("c > 1").select("core"),
                      "repeated-cores")
    ranges = stored(ranges.join(repeated, "core", "left_semi").select("_id", "_mark", "first", "n", "core", "whole"),
                    "repeated-ranges")

    place = F.struct("_id", "_mark", "first", "n")
    wholes = stored(ranges.groupBy("core", "whole").agg(F.count(F.lit(1)).alias("c"), F.min(place).alias("at")),
                    "repeated-wholes")
    full = ranges.join(wholes.where("c > 1"), ["core", "whole"], "left_semi").select("_id", "_mark", "first", "n")

    differing = wholes.groupBy("core").agg(F.count(F.lit(1)).alias("v")).where("v > 1").select("core")
    members = (wholes.join(differing, "core", "left_semi")
               .groupBy(F.col("at._id").alias("_id"), F.col("at._mark").alias("_mark"))
               .agg(F.collect_list(F.struct("at.first", "at.n", "core", (F.col("c") == 1).alias("only")))
                    .alias("ranges")))
    strings = stored(_beside(named, members, "inner").mapInArrow(
        _emit_strings(length, kind), f"_id {id_type}, _mark binary, first int, core bigint, string bigint, only boolean"),
        "repeated-strings")
    twice = stored(strings.groupBy("core", "string").agg(F.count(F.lit(1)).alias("c")).where("c > 1"),
                   "repeated-twice")
    single = (strings.where("only").join(twice, ["core", "string"], "left_semi")
              .select("_id", "_mark", "first", F.lit(1).alias("n")))
    return (full.unionByName(single).distinct()
            .groupBy("_id", "_mark").agg(F.collect_list(F.struct("first", "n")).alias("ranges")))


def _named(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.col(text_col)
    return docs.select(F.col(id_col).alias("_id"), text_mark(text).alias("_mark"), text.alias("_text"))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             length: int = 400) -> DataFrame:
    """One row per document: ``id_col``, ``n_bytes``, ``n_removed``, the removed ``spans``
    (start and end byte), ``kept_sha256`` and ``kept``, the bytes that are left.

    Matches never cross documents.  All occurrences of a passage go, not all but one.  A null
    text counts as empty and loses nothing.  Repeated rows are separate documents, so a text of
    ``length`` bytes or more that occurs twice is removed from both.  Rows that share an id, or
    have none, are told apart by their text.  Cutting can split a multi-byte character, which is
    why ``kept`` is binary.

    ``length`` must be at least 250, so that every string can hold an anchor with its surroundings.
    """
    named = _named(docs, id_col, text_col)
    id_type = named.schema["_id"].dataType.simpleString()
    return _beside(named, _repeated_positions(named, length), "left").mapInArrow(
        _emit_result(length), f"_id {id_type}, n_bytes bigint, n_removed bigint, "
        "spans array<struct<start: bigint, end: bigint>>, kept_sha256 string, kept binary"
    ).withColumnRenamed("_id", id_col)


def cut_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          words: int = 51) -> DataFrame:
    """``docs`` without passages of ``words`` words or more that occur more than once.

    Words are compared exactly, whatever white space lies between them; otherwise the rules are
    those of ``remove_repeated_passages``.  ``words`` must be at least 40.
    """
    named = _named(docs, id_col, text_col)
    others = [c for c in docs.columns if c != text_col]
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"),
                       text_mark(F.col(text_col)).alias("_mark"),
                       F.struct(*others).alias("_row"))
    joined = _beside(rows, _repeated_positions(named, words, _Words), "left", "_row")
    row_type = joined.schema["_row"].dataType.simpleString()
    return joined.mapInArrow(_emit_texts(words), f"_row {row_type}, _text string").select(
        *(F.col("_text").alias(c) if c == text_col else F.col("_row")[c].alias(c) for c in docs.columns))


def _beside(named: DataFrame, per_text: DataFrame, how: str, *more: str) -> DataFrame:
    """Texts with the ranges listed for them; ids may be null."""
    other = per_text.withColumnsRenamed({"_id": "_id2", "_mark": "_mark2"})
    return (named.join(other, F.col("_id").eqNullSafe(F.col("_id2")) & (F.col("_mark") == F.col("_mark2")), how)
            .select("_id", "_mark", "_text", "ranges", *more))
