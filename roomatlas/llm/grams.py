"""Byte n-grams hashed to a fixed number of slots, and their counts per label over a table."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomatlas.llm.textblocks import SMALL_BLOCK_BYTES, Block, blocks

SPACE = 32
_LETTER = np.zeros(256, dtype=np.uint8)
_LETTER[128:] = np.arange(128, 256)
for _byte in b"abcdefghijklmnopqrstuvwxyz":
    _LETTER[_byte] = _LETTER[_byte - 32] = _byte


def padded(block: Block, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """The block's bytes with ``gap`` spaces before each text, and where each text's gap begins."""
    sizes = np.diff(block.offsets)
    begin = block.offsets + gap * np.arange(len(block) + 1)
    out = np.full(begin[-1], SPACE, dtype=np.uint8)
    out[np.arange(len(block.data)) + np.repeat(gap * np.arange(1, len(block) + 1), sizes)] = block.data
    return out, begin


def letters_only(data: np.ndarray) -> np.ndarray:
    """Lower-case letters; every other ASCII byte becomes a space.  Accented Latin-1 capitals fold too."""
    out = _LETTER[data]
    capital = (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3) & (data[1:] != 0x97)
    out[1:][capital] += 0x20
    out[out == 0] = SPACE
    return out


def gram_slots(data: np.ndarray, order: int, slots: int) -> np.ndarray:
    """The slot of the ``order`` bytes that end at each position, from position ``order - 1`` on."""
    n = len(data) - order + 1
    value = np.zeros(max(n, 0), dtype=np.uint64)
    for k in range(order if n > 0 else 0):
        value = (value << np.uint64(8)) | data[k:k + n]
    value = (value + np.uint64(order)) * np.uint64(0x9E3779B97F4A7C15)
    return ((value ^ (value >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(40)).astype(
        np.int32) & np.int32(slots - 1)


def slot_counts(labelled: DataFrame, slots_of, slots: int) -> dict[str, np.ndarray]:
    """How often each slot occurs in the texts of each label, over all rows.

    ``labelled`` has the columns ``label`` and ``_text``; ``slots_of`` gives the slots of a
    block with the text of each.  A task adds up its own texts first and sends one row per label
    and slot, so the driver receives at most labels times slots numbers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(slots, dtype=np.int64))
        for block in blocks(batches, "_text", SMALL_BLOCK_BYTES):
            labels = block.rows.column("label").dictionary_encode()
            code = labels.indices.to_numpy()
            slot, text = slots_of(block)
            both = np.bincount(code[text] * slots + slot, minlength=len(labels.dictionary) * slots)
            for i, label in enumerate(labels.dictionary.to_pylist()):
                totals[label] += both[i * slots:(i + 1) * slots]
        for label, total in totals.items():
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([label] * len(some), pa.string()), pa.array(some),
                                              pa.array(total[some])], names=["label", "slot", "n"])

    rows = (labelled.select("label", "_text").mapInArrow(run, "label string, slot bigint, n bigint")
            .groupBy("label", "slot").agg(F.sum("n").alias("n")).toArrow())
    out: dict[str, np.ndarray] = {}
    names = rows.column("label").to_numpy()
    for label in sorted(set(names)):
        out[label] = np.zeros(slots)
        mine = names == label
        out[label][rows.column("slot").to_numpy()[mine]] = rows.column("n").to_numpy()[mine]
    return out
