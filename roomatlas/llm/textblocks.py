"""Vectorised access to the texts of an Arrow batch: blocks of bytes, word spans and hashes.

Operators that need Python read texts as UTF-8 bytes in blocks of a few megabytes, so a
task's memory is bounded by the block size (or by its longest single text) and every step is
a numpy pass over the block rather than a loop over rows.

Hashes are 64-bit polynomials of the bytes, the same on every machine and in every process.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BLOCK_BYTES = 2 << 20
#: For steps that hold dozens of bytes of numbers for every byte of text.
SMALL_BLOCK_BYTES = 1 << 19
_RADIX = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_RADIX, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_RADIX))
#: The same, with A-Z counted as a-z.
FOLDED_SYMBOLS = SYMBOLS.copy()
FOLDED_SYMBOLS[65:91] = SYMBOLS[97:123]
#: The six characters that end a word: space and code points 9 to 13.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64; the longest table asked for is kept."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[base] = table
    return table[:n]


class Block:
    """Consecutive texts of a batch: ``data`` holds their bytes, text i is data[offsets[i]:offsets[i+1]].

    Null texts count as empty; ``is_null`` tells them apart.
    """

    def __init__(self, rows: pa.RecordBatch, texts: pa.Array):
        self.rows = rows
        self.is_null = texts.is_null().to_numpy(zero_copy_only=False)
        filled = texts.fill_null("") if texts.null_count else texts
        filled = filled.cast(pa.large_string())
        _, offsets, data = filled.buffers()
        bounds = np.frombuffer(offsets, dtype=np.int64)[filled.offset:filled.offset + len(filled) + 1]
        raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        self.data = raw[bounds[0]:bounds[-1]]
        self.offsets = bounds - bounds[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The text that holds each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()


def blocks(batches: Iterator[pa.RecordBatch], text_col: str, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut batches into blocks of about ``size`` bytes of text; a longer text gets its own block."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(batch.schema.get_field_index(text_col))
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield Block(batch.slice(start, stop - start), texts.slice(start, stop - start))
            start = stop


def prefix_hash(data: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Running polynomial sums; ``span_hash`` turns two of them into the hash of the bytes between."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(symbols[data] * powers(_RADIX, len(data)), out=out[1:])
    return out


def span_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte span; equal bytes give equal hashes wherever they stand."""
    shift = powers(_INVERSE, len(prefix))
    return mix((prefix[ends] - prefix[starts]) * shift[starts] + (ends - starts).astype(np.uint64))


def word_spans(block: Block, breaks: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word (run of bytes other than ``breaks``); words never cross texts."""
    if not len(block.data):
        none = np.zeros(0, dtype=np.int64)
        return none, none
    inside = ~breaks[block.data]
    cuts = np.zeros(len(inside) + 1, dtype=bool)
    cuts[block.offsets] = True
    opens = inside.copy()
    opens[1:] &= ~inside[:-1] | cuts[1:-1]
    closes = inside
    closes[:-1] &= ~inside[1:] | cuts[1:-1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def per_text(block: Block, positions: np.ndarray) -> np.ndarray:
    """How many of the sorted byte positions lie in each text."""
    return np.diff(np.searchsorted(positions, block.offsets))


def window_hash(items: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive 64-bit items, by its first item."""
    n = len(items) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        total = total * np.uint64(_RADIX) + items[k:k + n]
    return mix(total)


def map_blocks(df: DataFrame, schema: StructType | str, fn: Callable[[Iterator[Block]], Iterator[pa.RecordBatch]],
               text_col: str = "text") -> DataFrame:
    """Run ``fn`` over the blocks of every partition; it yields record batches of ``schema``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return fn(blocks(batches, text_col))

    return df.mapInArrow(run, schema)


def with_columns(rows: pa.RecordBatch, added: dict[str, pa.Array | np.ndarray]) -> pa.RecordBatch:
    """``rows`` without the columns named like an added one (ignoring case), then the added columns."""
    taken = {name.lower() for name in added}
    kept = [(f.name, rows.column(i)) for i, f in enumerate(rows.schema) if f.name.lower() not in taken]
    columns = kept + [(k, v if isinstance(v, pa.Array) else pa.array(v)) for k, v in added.items()]
    return pa.RecordBatch.from_arrays([c for _, c in columns], names=[n for n, _ in columns])


def extended(schema: StructType, added: StructType) -> StructType:
    """The schema that ``with_columns`` gives."""
    taken = {f.name.lower() for f in added}
    return StructType([f for f in schema if f.name.lower() not in taken] + list(added))
