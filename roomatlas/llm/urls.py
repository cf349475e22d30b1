"""URL filter: explicit host and path rules, then a comparison of two character language models."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from roomatlas.llm.grams import gram_slots, padded, slot_counts
from roomatlas.llm.textblocks import Block, blocks, extended, with_columns

LONGEST = 6
SLOTS = 1 << 18
ALLOW, BLOCK = "allow", "block"
#: Weight of the shorter context when a longer one has been seen this often.
BACKOFF = 4.0
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null or a text without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, _UPPER, _UPPER.lower()), path


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none does.

    A rule like ``example.com/en/`` fits the host and all its subdomains where the path starts
    with ``/en/``.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), r)):
        domain, _, rest = text.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{rest}")
        rule = F.when(fits, F.lit(text)).otherwise(rule)
        verdict = F.when(fits, F.lit(rules[text])).otherwise(verdict)
    return rule, verdict


@dataclass
class UrlModel:
    counts: bytes  # see ``packed``
    cut: float


def packed(counts: np.ndarray) -> bytes:
    """Counts of accepted and of rejected URLs by table and slot, compressed: most slots are empty,
    and every task gets a copy."""
    return zlib.compress(counts.astype(np.float32).tobytes(), 1)


def unpacked(counts: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(counts), dtype=np.float32).reshape(2 * LONGEST, SLOTS, 2)


def _grams(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Padded bytes, the position of every byte of a text in them, and its text."""
    data, _ = padded(block, LONGEST)
    text = np.repeat(np.arange(len(block)), np.diff(block.offsets))
    return data, np.arange(len(block.data)) + LONGEST * (text + 1), text


def _context_slots(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """A slot for each byte with its context, and for each context alone, at every length."""
    data, at, text = _grams(block)
    slots = []
    for order in range(1, LONGEST + 1):
        found = gram_slots(data, order, SLOTS).astype(np.int64)
        slots += [found[at - order + 1] + (2 * order - 2) * SLOTS, found[at - order] + (2 * order - 1) * SLOTS]
    return np.concatenate(slots), np.tile(text, 2 * LONGEST)


def _log_ratio(block: Block, counts: np.ndarray) -> np.ndarray:
    """Log-likelihood of each text as accepted less that as rejected, per byte."""
    data, at, text = _grams(block)
    chance = np.full((len(at), 2), 1 / 256)
    for order in range(1, LONGEST + 1):
        whole = gram_slots(data, order, SLOTS)
        seen = counts[2 * order - 2][whole[at - order + 1]]
        context = counts[2 * order - 3][gram_slots(data, order - 1, SLOTS)[at - order + 1]] if order > 1 else \
            counts[1].sum(axis=0, keepdims=True)
        chance = (seen + BACKOFF * chance) / (context + BACKOFF)
    ratio = np.log(chance[:, 0]) - np.log(chance[:, 1])
    return np.bincount(text, ratio, len(block)) / np.maximum(np.diff(block.offsets), 1)


SCORED = StructType([StructField("url_score", DoubleType())])


def score_urls(urls: DataFrame, model: UrlModel, text_col: str) -> DataFrame:
    """Every row with ``url_score``; at ``model.cut`` or above the URL looks like an accepted one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = unpacked(model.counts)
        for block in blocks(batches, text_col):
            yield with_columns(block.rows, {"url_score": _log_ratio(block, counts)})

    return urls.mapInArrow(run, extended(urls.schema, SCORED))


def fit_urls(judged: DataFrame, text_col: str, verdict_col: str) -> UrlModel:
    """Models of accepted and of rejected URLs over all rows with a verdict.

    A fifth of the rows, picked by a hash of the text, is left out of the counts.  The cut is
    the middle of the gap that tells these apart with the least error, both classes weighing the same.
    """
    rows = judged.where(F.col(verdict_col).isin(ALLOW, BLOCK)).select(
        F.col(verdict_col).alias("label"), F.col(text_col).alias("_text")).dropna()
    held_out = F.pmod(F.xxhash64("_text"), F.lit(5)) == 0
    counts = slot_counts(rows.where(~held_out), _context_slots, 2 * LONGEST * SLOTS)
    none = np.zeros(2 * LONGEST * SLOTS)
    table = np.stack([counts.get(ALLOW, none), counts.get(BLOCK, none)], 1).reshape(2 * LONGEST, SLOTS, 2)
    model = UrlModel(packed(table), 0.0)
    width = 0.01
    scored = (score_urls(rows.where(held_out), model, "_text")
              .groupBy("label", F.floor(F.col("url_score") / width).alias("bin")).count().collect())
    bins = sorted({r["bin"] for r in scored})
    sizes = {x: np.array([sum(r["count"] for r in scored if r["label"] == x and r["bin"] == b) for b in bins])
             for x in (ALLOW, BLOCK)}
    if all(s.sum() for s in sizes.values()):
        lost = np.concatenate([[0], np.cumsum(sizes[ALLOW])]) / sizes[ALLOW].sum()
        caught = np.concatenate([[0], np.cumsum(sizes[BLOCK])]) / sizes[BLOCK].sum()
        best = np.flatnonzero(np.isclose(lost - caught, (lost - caught).min()))
        below, above = np.array([bins[0], *(b + 1 for b in bins)]), np.array([*bins, bins[-1] + 1])
        middle = best[len(best) // 2]
        model.cut = float(below[middle] + above[middle]) / 2 * width
    return model


def filter_urls(urls: DataFrame, rules: dict[str, str], url_col: str = "url") -> DataFrame:
    """Every row with ``host``, ``path``, ``rule``, ``verdict`` and ``url_score``.

    The longest fitting rule decides.  Other URLs are judged by which of the two models, fitted
    to the URLs that rules decide, explains host and path better.  Without a host there is
    nothing to score, and the URL is blocked.  Input columns with these names are replaced.
    """
    host, path = split_url(F.col(url_col))
    split = urls.withColumns({"host": host, "path": path})
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    ruled = split.withColumns({"rule": rule, "verdict": verdict}).withColumn("_address", F.concat("host", "path"))
    model = fit_urls(ruled, "_address", "verdict")
    modelled = F.when((F.col("host") != "") & (F.col("url_score") >= model.cut), ALLOW).otherwise(BLOCK)
    return (score_urls(ruled, model, "_address").drop("_address")
            .withColumn("verdict", F.coalesce("verdict", modelled)))
