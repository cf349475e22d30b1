"""One job per corpus operator, each a function of a session and a folder of tables.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``pages`` (page_id, url, html) and ``benchmark`` (item_id, text) as Parquet.  Jobs that tokenize read the
vocabulary from the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomatlas.llm.bpe import Vocabulary
from roomatlas.llm.exact_duplicates import find_exact_duplicates
from roomatlas.llm.fingerprints import fingerprint_edits
from roomatlas.llm.language import fit_languages, identify_languages
from roomatlas.llm.lexicon import encode_and_decode
from roomatlas.llm.near_duplicates import near_duplicates
from roomatlas.llm.packing import pack_documents
from roomatlas.llm.quality import fit_quality, judge_quality
from roomatlas.llm.ranked_search import search
from roomatlas.llm.repeated_passages import remove_repeated_passages
from roomatlas.llm.token_counts import count_section_tokens
from roomatlas.llm.toxicity import fit_toxicity, score_toxicity
from roomatlas.llm.urls import filter_urls

URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block",
             "net/fr/": "block"}
#: Documents are near duplicates from this similarity on, in percent.
NEAR_PERCENT = 85
PASSAGE_BYTES = 400


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def vocabulary() -> Vocabulary:
    return Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def fold(folds: int) -> Column:
    """A document's fold, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text decoded from them."""
    return encode_and_decode(read(spark, folder, "documents").select("doc_id", "text"), vocabulary()).drop("text")


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, counted on the document encoded as a whole."""
    return count_section_tokens(read(spark, folder, "documents"), vocabulary())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it is good enough to train on."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return judge_quality(docs, fit_quality(docs, read(spark, folder, "labels"))).drop("text")


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that occur more than once.

    ``text`` is the rest itself; a character that was cut in two is replaced by a question mark sign.
    """
    found = remove_repeated_passages(read(spark, folder, "documents"), length=PASSAGE_BYTES)
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("bigint").alias("n_spans"),
                        "kept_sha256", F.make_valid_utf8("kept").alias("text"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL allowed or blocked, by rule or by how it is written."""
    return filter_urls(read(spark, folder, "pages").select("page_id", "url"), URL_RULES).drop("url")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out from fitting."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read(spark, folder, "labels").where(fold(5) != 0))
    return score_toxicity(docs, model).select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    return pack_documents(read(spark, folder, "documents"), vocabulary())


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document before and after an edit of its second half."""
    return fingerprint_edits(read(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the labels is held out from fitting."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    found = identify_languages(docs.drop("lang"), fit_languages(docs.where(fold(4) != 2)))
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "n_spans")


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicate documents that every document belongs to."""
    return near_duplicates(read(spark, folder, "documents"), threshold=NEAR_PERCENT)


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents most like each benchmark item, to find items that leaked into the corpus."""
    return search(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of exact copies that every document belongs to, and which of them stays."""
    return find_exact_duplicates(spark, table_path(folder, "documents"))
