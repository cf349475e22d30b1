"""Language identification of whole and mixed-language texts.

Each word scores every language by its letter trigrams.  The script of its letters first
narrows the candidates to languages written in it.  The best sequence of labels over a text's
words, with a penalty for every switch, then gives spans of one language each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from roomatlas.llm.grams import SPACE, gram_slots, letters_only, padded, slot_counts
from roomatlas.llm.textblocks import Block, blocks, extended, with_columns

ORDER = 3
SLOTS = 1 << 16
UNKNOWN = "und"
#: Log-likelihood that a run of words must gain over its surroundings to be labelled on its own.
SWITCH = 15.0
#: Trigram scores held at a time, over all languages.
SCORES = 1 << 20

#: First UTF-8 bytes of each script's letters: first, last, script.
SCRIPT_RANGES = [
    (0x61, 0x7A, "latin"), (0xC3, 0xC9, "latin"), (0xCE, 0xCF, "greek"), (0xD0, 0xD4, "cyrillic"),
    (0xD6, 0xD7, "hebrew"), (0xD8, 0xDB, "arabic"), (0xE0, 0xE0, "indic"), (0xE3, 0xE3, "kana"),
    (0xE4, 0xE9, "han"), (0xEA, 0xED, "hangul"),
]
SCRIPTS = ["other", *dict.fromkeys(name for _, _, name in SCRIPT_RANGES)]
_SCRIPT = np.zeros(256, dtype=np.int8)
for _first, _last, _name in SCRIPT_RANGES:
    _SCRIPT[_first:_last + 1] = SCRIPTS.index(_name)


@dataclass
class LanguageModel:
    languages: list[str]
    gram: np.ndarray  # slots x languages, log probabilities
    script: np.ndarray  # scripts x languages, 0 for a candidate and a large penalty otherwise


def _words(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Folded bytes, word starts and ends in them, and the text of each word."""
    data, begin = padded(block, ORDER)
    data = np.append(letters_only(data), np.uint8(SPACE))
    letter = data != SPACE
    starts = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
    ends = np.flatnonzero(letter[:-1] & ~letter[1:]) + 1
    return data, starts, ends, np.searchsorted(begin, starts, side="right") - 1


def _word_scripts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.maximum.reduceat(_SCRIPT[data], starts) if len(starts) else np.zeros(0, np.int8)


def _training_slots(block: Block) -> tuple[np.ndarray, np.ndarray]:
    data, starts, ends, text = _words(block)
    slots = gram_slots(data, ORDER, SLOTS)
    inside = np.zeros(len(data) + 1, dtype=np.int32)
    inside[starts] += 1
    inside[ends + 1] -= 1
    at = np.flatnonzero(np.cumsum(inside)[:len(data)] > 0)
    owner = text[np.searchsorted(starts, at, side="right") - 1]
    scripts = SLOTS + _word_scripts(data, starts).astype(np.int64)
    return np.concatenate([slots[at - ORDER + 1].astype(np.int64), scripts]), np.concatenate([owner, text])


def fit_languages(docs: DataFrame, text_col: str = "text", label_col: str = "lang") -> LanguageModel:
    """Trigram and script counts of each label over all of ``docs``; rows without label or text are left out."""
    labelled = docs.select(F.col(label_col).cast("string").alias("label"), F.col(text_col).alias("_text")).dropna()
    counts = slot_counts(labelled, _training_slots, 2 * SLOTS)
    languages = sorted(counts)
    table = np.stack([counts[x] for x in languages], 1) if languages else np.zeros((2 * SLOTS, 0))
    grams, scripts = table[:SLOTS], table[SLOTS:SLOTS + len(SCRIPTS)]
    gram = np.log(grams + 0.5) - np.log(grams.sum(axis=0) + 0.5 * SLOTS)
    written = scripts >= 0.01 * np.maximum(scripts.sum(axis=0), 1)
    return LanguageModel(languages, gram, np.where(written | ~written.any(axis=1, keepdims=True), 0.0, -50.0))


def word_scores(model: LanguageModel, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Log-likelihood of each word under each language.

    The trigrams are scored for a few words at a time: their scores take many times the memory of
    the text, and more with every language.
    """
    n = len(model.languages)
    scores = np.empty((len(starts), n))
    slots = gram_slots(data, ORDER, SLOTS)
    cuts = np.unique(np.searchsorted(starts, np.arange(0, len(data), max(SCORES // n, 1))))
    for i, j in zip(cuts, np.append(cuts[1:], len(starts))):
        if i < j:
            begin = starts[i] - ORDER + 1
            total = np.zeros((ends[j - 1] - ORDER + 2 - begin + 1, n))
            np.cumsum(model.gram[slots[begin:begin + len(total) - 1]], axis=0, out=total[1:])
            scores[i:j] = total[ends[i:j] - ORDER + 2 - begin] - total[starts[i:j] - ORDER + 1 - begin]
    return scores + model.script[_word_scripts(data, starts)]


def best_labels(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The label of every item that maximises the text's total score less ``penalty`` per switch.

    ``scores`` holds the items of all texts, text i at first[i]:first[i+1].  Most texts keep one
    label: that is certain when no run of items gains more than half the penalty under another,
    as two runs that fill a text share one switch.  The rest go through the Viterbi recursion
    together, one item of every text at a time.
    """
    sizes = np.diff(first)
    text = np.repeat(np.arange(len(sizes)), sizes)
    running = np.concatenate([np.zeros((1, scores.shape[1])), np.cumsum(scores, axis=0)])
    main = np.argmax(running[first[1:]] - running[first[:-1]], axis=1)
    labels = main[text]
    gain = np.zeros(len(sizes))
    for other in range(scores.shape[1]):
        total = np.cumsum(scores[:, other] - scores[np.arange(len(text)), labels])
        shift = 1e6 * text
        start = np.concatenate([[0.0], total])[:-1] - shift
        best = total - shift - np.minimum.accumulate(start)
        np.maximum.at(gain, text, best)
    mixed = np.flatnonzero(gain > penalty / 2)
    mixed = mixed[np.argsort(-sizes[mixed], kind="stable")]
    if not len(mixed):
        return labels
    at, longest = first[mixed], sizes[mixed[0]]
    active = np.searchsorted(-sizes[mixed], -np.arange(longest), side="left")
    came = np.zeros((len(text), scores.shape[1]), dtype=np.int16)
    value = np.zeros((len(mixed), scores.shape[1]))
    own = np.arange(scores.shape[1])
    for step in range(longest):
        n = active[step]
        now = value[:n]
        top = now.argmax(axis=1)
        switched = now[np.arange(n), top][:, None] - penalty
        stay = now >= switched
        came[at[:n] + step] = np.where(stay, own, top[:, None])
        value[:n] = np.where(stay, now, switched) + scores[at[:n] + step]
    label = value.argmax(axis=1)
    for step in range(longest - 1, -1, -1):
        n = active[step]
        labels[at[:n] + step] = label[:n]
        label[:n] = came[at[:n] + step, label[:n]]
    return labels


SPANS = ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType()),
                              StructField("lang", StringType())]))
ADDED = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                    StructField("n_spans", LongType()), StructField("spans", SPANS)])


def _spans(block: Block, starts: np.ndarray, ends: np.ndarray, text: np.ndarray, langs: np.ndarray) -> pa.ListArray:
    """The spans of each text in bytes of its own, from their places in the padded block."""
    before = block.offsets[text] + ORDER * (text + 1)
    fields = [pa.array(starts - before, pa.int64()), pa.array(ends - before, pa.int64()), pa.array(langs, pa.string())]
    first = np.searchsorted(text, np.arange(len(block) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(first), pa.StructArray.from_arrays(fields, ["start", "end", "lang"]))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                       penalty: float = SWITCH) -> DataFrame:
    """Every row of ``docs`` with ``lang_pred``, ``score``, ``n_spans`` and ``spans``.

    ``lang_pred`` labels most of the text's letters and ``score`` is their share.  ``spans`` are
    the runs of words of one language, in order: ``start`` and ``end`` in UTF-8 bytes of the text,
    and ``lang``; ``n_spans`` counts them.  A null text, or one without a letter, is ``und`` with
    score 0 and no span.  Input columns named like an added one are replaced.
    """
    names = np.array([*model.languages, UNKNOWN], dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text_col):
            n = max(len(model.languages), 1)
            size = np.zeros((len(block), n))
            opens = closes = np.zeros(0, dtype=np.int64)
            labels = opens
            data, starts, ends, text = _words(block)
            if len(starts) and model.languages:
                scores = word_scores(model, data, starts, ends)
                labels = best_labels(scores, np.searchsorted(text, np.arange(len(block) + 1)), penalty)
                np.add.at(size, (text, labels), ends - starts)
                new = np.ones(len(text), dtype=bool)
                new[1:] = (text[1:] != text[:-1]) | (labels[1:] != labels[:-1])
                opens, closes = np.flatnonzero(new), np.flatnonzero(np.append(new[1:], True))
            whole = size.sum(axis=1)
            best = np.where(whole > 0, size.argmax(axis=1), len(names) - 1)
            yield with_columns(block.rows, {
                "lang_pred": pa.array(names[best], pa.string()),
                "score": size.max(axis=1) / np.maximum(whole, 1),
                "n_spans": np.bincount(text[opens], minlength=len(block)),
                "spans": _spans(block, starts[opens], ends[closes], text[opens], names[labels[opens]])})

    found = docs.mapInArrow(run, extended(docs.schema, ADDED))
    lettered = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    return found.withColumns({"lang_pred": F.when(lettered, F.col("lang_pred")).otherwise(UNKNOWN),
                              "score": F.when(lettered, F.col("score")).otherwise(0.0),
                              "n_spans": F.when(lettered, F.col("n_spans")).otherwise(0),
                              "spans": F.when(lettered, F.col("spans")).otherwise(F.array().cast(SPANS))})
