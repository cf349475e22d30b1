"""Toxicity: a linear classifier on character n-grams weighted by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from roomatlas.llm.grams import gram_slots, letters_only, padded
from roomatlas.llm.textblocks import Block, blocks, extended, with_columns

ORDERS = (4, 5, 6)
SLOTS = 1 << 20
#: Labelled documents of each class that the classifier is fitted to, at most.
TRAIN_ROWS = 3_000
#: N-grams that keep a weight.
FEATURES = 4_096


@dataclass
class ToxicityModel:
    weight: np.ndarray  # by feature; 0 is no feature
    bias: float
    feature: np.ndarray  # by slot, 0 for slots without a weight


def _features(block: Block, feature: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text, as sorted pairs of text and feature (or slot)."""
    data, begin = padded(block, max(ORDERS))
    data = letters_only(data)
    pairs = []
    for order in ORDERS:
        slots = gram_slots(data, order, SLOTS)
        found = slots if feature is None else feature[slots]
        at = np.flatnonzero(found)
        text = np.searchsorted(begin, at + order - 1, side="right") - 1
        pairs.append(text.astype(np.int64) << 32 | found[at])
    both = np.unique(np.concatenate(pairs))
    return both >> 32, both & 0xFFFFFFFF


def _slots_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "_text"):
        text, slot = _features(block, None)
        ends = np.searchsorted(text, np.arange(len(block) + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [block.rows.column("label"), pa.ListArray.from_arrays(pa.array(ends), pa.array(slot.astype(np.int32)))],
            names=["label", "slots"])


def _pairs(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text and slot of all n-grams, a few hundred texts at a time to bound the memory."""
    start = 0
    for batch in rows.to_batches(max_chunksize=256):
        lists = batch.column("slots")
        text = np.repeat(np.arange(start, start + len(lists), dtype=np.int32), lists.value_lengths().to_numpy())
        yield text, lists.flatten().to_numpy()
        start += len(lists)


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", train_rows: int = TRAIN_ROWS) -> ToxicityModel:
    """Fit to at most ``train_rows`` labelled documents of each class, picked by a hash of their id.

    The ``FEATURES`` n-grams whose document shares differ most between the classes keep a
    weight.  Without documents of both classes every text scores near 0.
    """
    known = labels.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("_id"),
                                                          F.col(label_col).cast("int").alias("label"))
    picked = [known.where(F.col("label") == value).orderBy(F.xxhash64("_id"), "_id").limit(train_rows)
              for value in (0, 1)]
    rows = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
            .join(F.broadcast(picked[0].unionByName(picked[1])), "_id").select("label", "_text")
            .mapInArrow(_slots_of_texts, "label int, slots array<int>").toArrow())
    feature = np.zeros(SLOTS, dtype=np.int32)
    if len(set(rows.column("label").to_pylist())) < 2:
        return ToxicityModel(np.zeros(1), -6.0, feature)
    y = rows.column("label").to_numpy().astype(float)
    yes, no = np.zeros(SLOTS), np.zeros(SLOTS)
    for text, slot in _pairs(rows):
        toxic = y[text] > 0
        yes += np.bincount(slot[toxic], minlength=SLOTS)
        no += np.bincount(slot[~toxic], minlength=SLOTS)
    ratio = np.log((yes + 1) / (y.sum() + 2)) - np.log((no + 1) / (len(y) - y.sum() + 2))
    p, q = yes / y.sum(), no / (len(y) - y.sum())
    apart = np.abs(p - q) / np.sqrt(p * (1 - p) + q * (1 - q) + 1 / len(y))
    apart[0] = 0
    chosen = np.argsort(-apart, kind="stable")[:FEATURES]
    feature[chosen] = np.arange(1, len(chosen) + 1)
    scale = np.concatenate([[0.0], ratio[chosen]])
    kept = [(text[some], feature[slot[some]]) for text, slot in _pairs(rows) for some in [feature[slot] > 0]]
    del rows
    text, column = (np.concatenate(part) for part in zip(*kept))
    weight, bias = _logistic(text, column, scale, y)
    return ToxicityModel(weight * scale, bias, feature)


def _logistic(row: np.ndarray, column: np.ndarray, scale: np.ndarray, y: np.ndarray, steps: int = 300,
              penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Logistic regression on rows of 0/1 features times ``scale``, both classes weighing the same."""
    share = np.where(y > 0, 0.5 / y.sum(), 0.5 / (len(y) - y.sum()))
    value = scale[column]
    weight, bias = np.zeros(len(scale)), 0.0
    mean, square = np.zeros(len(scale) + 1), np.zeros(len(scale) + 1)
    for step in range(1, steps + 1):
        margin = np.bincount(row, weight[column] * value, len(y)) + bias
        error = (1 / (1 + np.exp(-np.clip(margin, -40, 40))) - y) * share
        gradient = np.append(np.bincount(column, error[row] * value, len(scale)) + penalty * weight, error.sum())
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        move = 0.02 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        weight, bias = weight - move[:-1], bias - move[-1]
    return weight, float(bias)


ADDED = StructType([StructField("score", DoubleType()), StructField("predicted", IntegerType())])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``score`` (0 to 1, higher is more likely toxic) and ``predicted``.

    A null text counts as empty, and an empty text has the score of a text without any weighted
    n-gram.  Input columns named like an added one are replaced.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text_col):
            text, found = _features(block, model.feature)
            margin = np.bincount(text, model.weight[found], len(block)) + model.bias
            score = 1 / (1 + np.exp(-np.clip(margin, -40, 40)))
            yield with_columns(block.rows, {"score": score, "predicted": (score >= 0.5).astype(np.int32)})

    return docs.mapInArrow(run, extended(docs.schema, ADDED))
