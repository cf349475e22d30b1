"""Intermediate tables of the corpus operators, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomatlas.session import new_output_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder under the shared working folder and read it back.

    Later steps then start from the files: a lost executor costs them a reread, not the work
    that made the table.
    """
    path = new_output_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_mark(text: Column) -> Column:
    """128 bits of a text's digest, null counting as empty.

    Beside an id that may be missing or shared, it tells rows apart: rows that agree in both are
    the same document.
    """
    return F.substring(F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)), 1, 16)
