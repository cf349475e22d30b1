"""Token counts of the sections of documents that are encoded as a whole.

Encoding a section on its own gives other tokens at its edges than encoding the whole document,
so counts of sections would not add up to the document's.  Here each document is encoded once,
and its tokens are joined to the sections by position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomatlas.llm.bpe import Vocabulary, encode_texts
from roomatlas.llm.textblocks import blocks

_COLUMNS = ["section", "char_start", "char_end", "n_tokens", "n_crossing"]


def attribute(token_ends: np.ndarray, section_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token the section that gets it, and whether it crosses a boundary.

    Tokens and sections both cover the text without gaps, so one search per token end joins
    them.  A token goes to the section that holds most of it, and of equal parts to the first.
    """
    starts = np.concatenate([[0], token_ends])[:-1]
    first = np.searchsorted(section_ends, starts, side="right")
    last = np.searchsorted(section_ends, token_ends, side="left")
    owner = first.copy()
    for i in np.flatnonzero(last > first):
        cuts = np.concatenate([[starts[i]], section_ends[first[i]:last[i]], [token_ends[i]]])
        owner[i] += np.argmax(np.diff(cuts))
    return owner, last > first


def count_section_tokens(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """One row per section of every document: ``id_col``, ``section`` (from 0), ``char_start``,
    ``char_end``, ``n_tokens`` and ``n_crossing``, those of its tokens that reach into another.

    Sections are lines with their line break.  A document's counts add up to the tokens of its
    whole text.  A null or empty text is one empty section without tokens.  Repeated rows give
    repeated sections.
    """
    vocabulary_of = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.array([len(t) for t in vocabulary_of.value.token_bytes])
        for block in blocks(batches, "_text"):
            texts = block.rows.column("_text").fill_null("").to_pylist()
            found: list[np.ndarray] = []
            owner: list[int] = []
            for i, ids in enumerate(encode_texts(vocabulary_of.value, texts)):
                data = block.data[block.offsets[i]:block.offsets[i + 1]]
                ends = np.flatnonzero(data == 10) + 1
                if not len(ends) or ends[-1] < len(data):
                    ends = np.append(ends, len(data))
                chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[ends]
                section, crosses = attribute(np.cumsum(sizes[ids]), ends)
                n = len(ends)
                found.append(np.stack([np.arange(n), np.concatenate([[0], chars[:-1]]), chars,
                                       np.bincount(section, minlength=n), np.bincount(section, crosses, n)]))
                owner += [i] * n
            table = np.concatenate(found, axis=1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([block.rows.column("_id").take(pa.array(owner)), *map(pa.array, table)],
                                             names=["_id", *_COLUMNS])

    named = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    id_type = named.schema["_id"].dataType.simpleString()
    return named.mapInArrow(run, f"_id {id_type}, " + ", ".join(f"{c} bigint" for c in _COLUMNS)) \
        .withColumnRenamed("_id", id_col)
