"""Document fingerprints: a homomorphic hash of the multiset of a text's paragraphs.

Every paragraph (line) is hashed to a vector of numbers, and a text's fingerprint is the sum of
its paragraphs' vectors modulo 2**62.  Order does not matter, and a paragraph is inserted or
deleted by adding or subtracting its vector.

The first ``EXACT`` numbers are hashes of whole paragraphs: 248 bits that tell texts apart.
The others are a sketch of the paragraphs' phrases.  One number counts them; the rest count,
two counters to a number, how many phrases have each bit of their hash set.  A counter has 31
bits, more than any text has phrases.  Two texts' counters correlate as far as their phrases agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EXACT = 4
HASHES = 2
_MODULUS = (1 << 62) - 1
_COUNTER = 31  # bits
_PACKED = 2
_SPREAD = sum(1 << _COUNTER * k for k in range(_PACKED))
_PHRASE_END = r"[\n.,;:!?|]+"


def _sum(items: Column, number) -> Column:
    return F.aggregate(items, F.lit(0).cast("bigint"),
                       lambda total, item: (total + number(item)).bitwiseAND(F.lit(_MODULUS)))


def _hash(seed: int):
    return lambda text: F.xxhash64(F.lit(seed), text)


def with_fingerprint(rows: DataFrame, text_col: str, name: str) -> DataFrame:
    """``rows`` with the column ``name``, the fingerprint as an array of numbers."""
    rows = rows.withColumns({
        "_lines": F.split(text_col, "\n"),
        "_phrases": F.filter(F.split(text_col, _PHRASE_END), lambda p: p != "")})
    rows = rows.withColumns({f"_h{k}": F.transform("_phrases", _hash(k)) for k in range(HASHES)})
    exact = [_sum(F.col("_lines"), lambda line, k=k: F.xxhash64(F.lit(k), line).bitwiseAND(F.lit(_MODULUS)))
             for k in range(EXACT)]
    counters = [_sum(F.col(f"_h{k}"), lambda h, bit=bit: F.shiftrightunsigned(h, bit).bitwiseAND(F.lit(_SPREAD)))
                for k in range(HASHES) for bit in range(_COUNTER)]
    return (rows.withColumn(name, F.array(*exact, F.size("_phrases").cast("bigint"), *counters))
            .drop("_lines", "_phrases", *(f"_h{k}" for k in range(HASHES))))


def add(one: Column, other: Column) -> Column:
    """Fingerprint of the paragraphs of both texts together."""
    return F.zip_with(one, other, lambda a, b: (a + b).bitwiseAND(F.lit(_MODULUS)))


def subtract(one: Column, other: Column) -> Column:
    """Fingerprint of the first text without the paragraphs of the second."""
    return F.zip_with(one, other, lambda a, b: (a - b).bitwiseAND(F.lit(_MODULUS)))


def _balance(fingerprint: Column) -> Column:
    """Each counter less half the number of phrases."""
    half = F.shiftright(F.element_at(fingerprint, EXACT + 1), 1)
    top = 1 << _COUNTER - 1
    return F.flatten(F.transform(F.slice(fingerprint, EXACT + 2, HASHES * _COUNTER), lambda x: F.array(*(
        ((F.shiftright(x, _COUNTER * k) - half + top).bitwiseAND(F.lit(2 * top - 1)) - top).cast("double")
        for k in range(_PACKED)))))


def _dot(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def with_likeness(rows: DataFrame, fingerprint: str, others: dict[str, str]) -> DataFrame:
    """``rows`` with the likeness of ``fingerprint`` to other fingerprint columns, by new name.

    It runs from 0 to 1: the correlation of the two sketches, and 1 for equal fingerprints.
    """
    rows = rows.withColumns({"_b": _balance(F.col(fingerprint)), **{f"_b_{new}": _balance(F.col(old))
                                                                    for new, old in others.items()}})
    rows = rows.withColumns({"_s": _dot("_b", "_b"), **{f"_s_{new}": _dot(f"_b_{new}", f"_b_{new}") for new in others},
                             **{f"_d_{new}": _dot("_b", f"_b_{new}") for new in others}})
    for new, old in others.items():
        size = F.sqrt(F.col("_s") * F.col(f"_s_{new}"))
        rows = rows.withColumn(new, F.when(F.col(fingerprint) == F.col(old), 1.0).when(
            size > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col(f"_d_{new}") / size))).otherwise(0.0))
    return rows.drop("_b", "_s", *(f"{p}_{new}" for p in ("_b", "_s", "_d") for new in others))


def as_text(fingerprint: Column) -> Column:
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def _count_below(bounds: list[int], key: Column, equal: bool) -> Column:
    """How many of the sorted ``bounds`` lie below ``key`` (or at it, if ``equal``), by halving steps."""
    known = F.array(*map(F.lit, bounds))

    def step(found: Column, size: Column) -> Column:
        at = found + size
        bound = F.when(at <= len(bounds), F.get(known, at - 1))
        return F.when(bound <= key if equal else bound < key, at).otherwise(found)

    return F.aggregate(F.array(*(F.lit(1 << k) for k in reversed(range(len(bounds).bit_length())))), F.lit(0), step)


def in_ranges(rows: DataFrame, id_col: str, tie: str) -> DataFrame:
    """``rows`` with ``_range``, which deals them out evenly by descending id, and what they are ordered by.

    Ranges lie between quantiles of the ids.  An id that many rows share, or a missing one, takes
    several ranges, by a hash of ``tie``.
    """
    count = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumns({"_key": F.coalesce(-F.col(id_col).cast("bigint"), F.lit((1 << 63) - 1)),
                             "_part": F.shiftrightunsigned(F.xxhash64(tie), 11) / (1 << 53)})
    quantiles = [i / count for i in range(1, count)] or [0.5]
    bounds = rows.select(F.percentile_approx("_key", quantiles, 10 * count + 10_000)).first()[0] or [0]
    rows = rows.withColumns({"_below": _count_below(bounds, F.col("_key"), False),
                             "_upto": _count_below(bounds, F.col("_key"), True)})
    own = F.col("_below") + F.floor(F.col("_part") * (F.col("_upto") - F.col("_below") + 1))
    return rows.withColumn("_range", own.cast("int")).drop("_below", "_upto")


def with_next(rows: DataFrame, id_col: str, columns: dict[str, str], tie: str) -> DataFrame:
    """``rows`` with columns of the next row by descending id; the first row follows the last.

    ``columns`` names the new column for each column that is looked up.  Ids are whole numbers.
    Rows without an id come last, and rows that share one are ordered by a hash of ``tie``.

    Neighbours meet in ranges of about equal size, not by a global sort in one task.  Only the
    first row of each range is copied, to the range before it.
    """
    rows = in_ranges(rows, id_col, tie)
    heads = sorted(rows.groupBy("_range").agg(F.min(F.struct("_key", "_part")).alias("head")).collect())
    copies = [(r["_range"], *r["head"], heads[i - 1]["_range"]) for i, r in enumerate(heads)]
    placed = rows.join(F.broadcast(rows.sparkSession.createDataFrame(
        copies, "_range int, _head bigint, _head_part double, _before int")), "_range")
    own = F.struct(F.col("_range").alias("range"), F.lit(False).alias("copy"))
    copy = F.struct(F.col("_before").alias("range"), F.lit(True).alias("copy"))
    is_head = (F.col("_key") == F.col("_head")) & (F.col("_part") == F.col("_head_part"))
    placed = placed.withColumn("_at", F.explode(F.when(is_head, F.array(own, copy)).otherwise(F.array(own))))
    order = Window.partitionBy("_at.range").orderBy("_at.copy", "_key", "_part")
    return (placed.withColumns({new: F.lead(old).over(order) for old, new in columns.items()}).where("not _at.copy")
            .drop("_key", "_part", "_range", "_head", "_head_part", "_before", "_at"))


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of the text with its second half overwritten.

    The last half of the characters (rounded down) is replaced by as many from the start of the
    next document in descending order of id, or by all of them if there are fewer.  Columns:
    ``id_col``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``, the likeness of the text's fingerprint to that of the
    edited text and of the next document.

    A null text counts as empty.  Repeated rows follow one another.
    """
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    texts = with_next(with_fingerprint(texts, "_text", "_own"), "_id", {"_text": "_other", "_own": "_next"}, "_text")
    length = F.length("_text")
    half = F.floor(length / 2).cast("int")
    texts = texts.select("_id", "_own", "_next", length.cast("bigint").alias("n_chars"), F.concat(
        F.substring("_text", F.lit(1), length - half), F.substring("_other", F.lit(1), half)).alias("_edited"))
    texts = with_likeness(with_fingerprint(texts, "_edited", "_changed"), "_own",
                          {"near_edited": "_changed", "near_next": "_next"})
    return texts.select(
        F.col("_id").alias(id_col), "n_chars", F.sha2("_edited", 256).alias("edited_sha256"),
        as_text(F.col("_own")).alias("fingerprint"), as_text(F.col("_changed")).alias("edited_fingerprint"),
        "near_edited", "near_next")
