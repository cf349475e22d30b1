"""Document quality: fixed rules on text statistics, then boosted trees fitted to labels."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from roomatlas.llm.boosted_trees import Trees, fit
from roomatlas.llm.textblocks import (SMALL_BLOCK_BYTES, SYMBOLS, Block, blocks, extended, per_text, prefix_hash, span_hash,
                                      window_hash, with_columns, word_spans)

WINDOW = 8
#: Statistics in whole numbers, in the order of the output columns.
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_letters", "n_marks",
          "n_lines", "n_echoes"]
#: How each feature may move the score: -1 only down, 0 freely.
DIRECTION = np.array([-1, -1, -1, -1, -1, -1, 0, 0])
#: Labelled documents that the trees are fitted to, at most.
TRAIN_ROWS = 20_000


def _bytes(chars: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(chars.encode())] = True
    return table


_SYMBOL = _bytes("#*$%&|<>")
_MARK = _bytes("!?|~^=_+/\\{}[]@")
_UPPER = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTER = _UPPER | _bytes("abcdefghijklmnopqrstuvwxyz")


def statistics(block: Block) -> dict[str, np.ndarray]:
    """The counts named in ``COUNTS`` for each text of a block."""
    data, prefix = block.data, prefix_hash(block.data, SYMBOLS)
    starts, ends = word_spans(block)
    first = np.searchsorted(starts, block.offsets)
    before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = np.concatenate([[0], np.cumsum(before[ends] - before[starts])])

    text = np.repeat(np.arange(len(block)), np.diff(first))
    words = span_hash(prefix, starts, ends)
    echo = np.flatnonzero((words[1:] == words[:-1]) & (text[1:] == text[:-1])) + 1
    windows = window_hash(words, WINDOW)
    at = np.flatnonzero(np.arange(len(windows)) + WINDOW <= first[text[:len(windows)] + 1])
    again = at[_repeated(text[at], windows[at])]
    cover = np.zeros(len(starts) + 1, dtype=np.int32)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + WINDOW, -1)

    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([block.offsets[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.minimum(np.append(line_starts[1:], len(data)), block.offsets[block.owner(line_starts) + 1])
    line_ends = line_ends - (data[np.maximum(line_ends - 1, 0)] == 10)
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    owner = block.owner(line_starts)
    repeats = _repeated(owner, span_hash(prefix, line_starts, line_ends), later_only=True)

    def count(table: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(table[data])])[block.offsets])

    return dict(zip(COUNTS, [
        np.diff(first), np.diff(chars[first]), count(_SYMBOL), np.bincount(owner[repeats], minlength=len(block)),
        per_text(block, starts[np.cumsum(cover)[:-1] > 0]), count(_UPPER), count(_LETTER), count(_MARK),
        np.bincount(owner, minlength=len(block)), np.bincount(text[echo], minlength=len(block))]))


def _repeated(text: np.ndarray, value: np.ndarray, later_only: bool = False) -> np.ndarray:
    """Indices of values found twice or more in their text; ``later_only`` leaves out the first."""
    order = np.lexsort((value, text))
    same = (text[order][1:] == text[order][:-1]) & (value[order][1:] == value[order][:-1])
    hit = np.zeros(len(order), dtype=bool)
    hit[1:] = same
    if not later_only:
        hit[:-1] |= same
    return order[hit]


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    words = np.maximum(counts["n_words"], 1)
    return np.stack([counts["n_symbols"] / words, counts["n_marks"] / words,
                     counts["n_upper"] / np.maximum(counts["n_letters"], 1), counts["n_repeat_words"] / words,
                     counts["n_echoes"] / words, counts["n_dup_lines"] / np.maximum(counts["n_lines"], 1), counts["word_chars"] / words,
                     np.log1p(counts["n_words"])], 1).astype(np.float64)


def base_failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Too short (under 20 words), or over 30% of its words in repeated windows."""
    return (counts["n_words"] < 20) | (100 * counts["n_repeat_words"] > 30 * counts["n_words"])


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", train_rows: int = TRAIN_ROWS) -> Trees | None:
    """Trees fitted to at most ``train_rows`` labelled documents, picked by a hash of their id.

    Without labels there is no model, and the fixed rules decide alone.
    """
    sample = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(train_rows))
    rows = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
            .join(F.broadcast(sample), "_id").select("label", "_text")
            .mapInArrow(_labelled_counts, "label double, " + ", ".join(f"{c} bigint" for c in COUNTS)).toPandas())
    if not len(rows):
        return None
    counts = {c: rows[c].to_numpy() for c in COUNTS}
    usable = ~base_failed(counts)
    x, y = features(counts)[usable], rows["label"].to_numpy()[usable]
    order = np.lexsort((y, *x.T))
    return fit(x[order], y[order], DIRECTION) if len(order) else None


def _labelled_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "_text", SMALL_BLOCK_BYTES):
        found = statistics(block)
        yield pa.RecordBatch.from_arrays([block.rows.column("label"), *(pa.array(found[c]) for c in COUNTS)],
                                         names=["label", *COUNTS])


ADDED = StructType([StructField(c, LongType()) for c in COUNTS]
                   + [StructField("base_failed", BooleanType()), StructField("quality_score", DoubleType()),
                      StructField("kept", BooleanType())])


def judge_quality(docs: DataFrame, model: Trees | None, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """Every row of ``docs`` with its statistics, ``base_failed``, ``quality_score`` and ``kept``.

    A null text counts as empty, and so fails the base rules.  Input columns named like an added
    one are replaced.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text_col, SMALL_BLOCK_BYTES):
            found = statistics(block)
            failed = base_failed(found)
            score = model.score(features(found)) if model else np.ones(len(block))
            yield with_columns(block.rows, {**found, "base_failed": failed, "quality_score": score,
                                            "kept": ~failed & (score >= least)})

    return docs.mapInArrow(run, extended(docs.schema, ADDED))
