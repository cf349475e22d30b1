"""Prepares the table ``documents`` for language-model training, stage by stage.

Each stage takes the documents that the stage before it kept and is written as Parquet before
the next one reads it:

1. ``quality`` drops short, repetitive and badly formatted documents;
2. ``language`` drops documents without a recognisable main language;
3. ``near_duplicates`` keeps one document of each group of near copies;
4. ``repeated_passages`` cuts passages of over 50 words that occur more than once;
5. ``packing`` places the documents' tokens in training sequences.

All but the last return the columns of ``documents``.  Columns whose content changes with the
text (``text``, ``n_chars``) are kept up to date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomatlas.llm import queries
from roomatlas.llm.language import UNKNOWN, fit_languages, identify_languages
from roomatlas.llm.near_duplicates import near_duplicates
from roomatlas.llm.packing import pack_documents
from roomatlas.llm.quality import fit_quality, judge_quality
from roomatlas.llm.repeated_passages import cut_repeated_passages
from roomatlas.llm.stored import stored

#: Least share of a document's letters in its main language.
MAIN_LANGUAGE = 0.5
#: Repeated passages of over 50 words are cut.
PASSAGE_WORDS = 51


def beside_text(docs: DataFrame) -> DataFrame:
    """The text, and everything else in one column, so that no operator's column clashes with theirs."""
    return docs.select("text", F.struct(*(c for c in docs.columns if c != "text")).alias("_row"))


def restored(found: DataFrame, columns: list[str]) -> DataFrame:
    return found.select(*(F.col("text") if c == "text" else F.col("_row")[c].alias(c) for c in columns))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and the quality model; null texts go."""
    model = fit_quality(docs, queries.read(spark, sf_dir, "labels"))
    return restored(judge_quality(beside_text(docs), model).where("kept"), docs.columns)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents mostly written in one language that the labels know; without labels, all of them."""
    model = fit_languages(docs)
    if not model.languages:
        return docs
    found = identify_languages(beside_text(docs), model)
    return restored(found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MAIN_LANGUAGE)), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the first row with the smallest id.

    Ids may be missing or shared, so every row gets a key of its own.  It is stored, because a
    number given to rows can change when they are read again.
    """
    key = F.struct(F.col("_row.doc_id").isNull().alias("no_id"), F.col("_row.doc_id").alias("id"),
                   F.monotonically_increasing_id().alias("row"))
    keyed = stored(beside_text(docs).withColumn("_key", key), "keyed-documents")
    dropped = near_duplicates(keyed, id_col="_key").where("not kept").select(F.col("_key.row").alias("_dropped"))
    return restored(keyed.join(dropped, F.col("_key.row") == F.col("_dropped"), "left_anti"), docs.columns)


def cut_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of over 50 words that occur more than once; a text may end up empty."""
    found = cut_repeated_passages(docs, words=PASSAGE_WORDS)
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents' tokens and their places in training sequences."""
    return pack_documents(docs, queries.vocabulary())


STAGES = [
    ("quality", drop_low_quality),
    ("language", drop_unknown_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of the last stage over the table ``documents`` in ``sf_dir``."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
