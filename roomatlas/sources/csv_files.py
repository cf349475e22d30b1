"""CSV interchange files: bulk loads read by column position, and report exports.

Files have one header line, ``"`` quoting with doubled quotes inside, and ``\\n`` line ends.
A null is an empty unquoted field and the empty string is ``""``; both survive a round trip
because the reader's null marker is a character that never occurs in the data.  Values are
never trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomatlas.functions.dates import parse_fecha
from roomatlas.functions.geo import parse_point

_COMMON = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False,
           "ignoreTrailingWhiteSpace": False, "lineSep": "\n"}
_READ = dict(_COMMON, mode="PERMISSIVE", enforceSchema=True, nullValue="\u0001", emptyValue="")
_WRITE = dict(_COMMON, nullValue="", emptyValue='""')


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


LISTINGS_FILE = T.StructType([
    T.StructField("link", T.StringType()), T.StructField("id_apto", T.LongType()),
    T.StructField("precio", T.IntegerType()), T.StructField("cant_h", T.IntegerType()),
    T.StructField("coord", T.StringType()), T.StructField("hab_disponibles", T.IntegerType()),
    T.StructField("id_arrendador", T.LongType())])
USERS_FILE = T.StructType(_strings("cc", "nombre", "email", "password", "celular", "rol"))
APPLICATIONS_FILE = T.StructType([T.StructField("id_apto", T.LongType())]
                                 + _strings("cc_postulado", "fecha", "ocupacion", "interes", "estado"))
SITES_FILE = T.StructType(_strings("nombre", "coord"))


def read_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
             multi_line: bool = False) -> DataFrame:
    """Read by column position with a declared schema, skipping each file's header line.

    ``multi_line`` admits quoted line breaks; it makes each file a single task, so keep it for
    files whose text may hold them.
    """
    return spark.read.schema(schema).options(**_READ, sep=sep, multiLine=multi_line).csv(path)


def load_listings_csv(spark: SparkSession, path: str) -> DataFrame:
    """The ``;``-separated listing file, point text parsed into lat and lon."""
    raw = read_csv(spark, path, LISTINGS_FILE, sep=";")
    lat, lon = parse_point(F.col("coord"))
    return raw.select("id_apto", "link", "precio", "cant_h", lat.alias("lat"), lon.alias("lon"),
                      "hab_disponibles", "id_arrendador")


def load_users_csv(spark: SparkSession, path: str) -> DataFrame:
    """The user file without its clear-text password column; text kept exactly."""
    return read_csv(spark, path, USERS_FILE, multi_line=True).drop("password")


def load_applications_csv(spark: SparkSession, path: str) -> DataFrame:
    """The application file with ``fecha`` parsed as a year-month-day date."""
    raw = read_csv(spark, path, APPLICATIONS_FILE)
    return raw.withColumn("fecha", parse_fecha(F.col("fecha")))


def load_sites_csv(spark: SparkSession, path: str) -> DataFrame:
    """The campus file with its point text parsed; repeated lines stay repeated."""
    raw = read_csv(spark, path, SITES_FILE)
    lat, lon = parse_point(F.col("coord"))
    return raw.select("nombre", lat.alias("lat"), lon.alias("lon"))


def write_csv(df: DataFrame, path: str, sep: str = ",", single_file: bool = False) -> str:
    """Write CSV with a header line per file; ``single_file`` only for small reports."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").options(**_WRITE, sep=sep).csv(path)
    return path


def header_line(df: DataFrame, sep: str = ",") -> str:
    """The header ``write_csv`` writes for ``df``."""
    return sep.join(df.columns)


def read_lines(spark: SparkSession, path: str, header: str) -> DataFrame:
    """The data lines of CSV files written by ``write_csv``: every line but the headers."""
    text = spark.read.option("lineSep", "\n").text(path)
    return text.where(F.col("value") != header).select(F.col("value").alias("line"))
