"""Saved responses of the listing, application and site services, turned into tables.

Bodies are JSON text stored one per row, so parsing is spread over the row partitions.  Each
body is first read as an array of raw element texts, which tells valid arrays from anything
else; each element is then read with a declared record schema whose fields are text, so a
bad field turns null on its own instead of voiding the record.  Nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomatlas.functions.dates import parse_fecha

LISTINGS_ENDPOINT = "/apartamentos"
APPLICATIONS_ENDPOINT = "/postu"
SITES_ENDPOINT = "/universidades"

_RAW_ARRAY = T.ArrayType(T.StringType())
_WRAPPED = T.StructType([T.StructField("v", _RAW_ARRAY), T.StructField("_bad", T.StringType())])
_RAW_POINT = T.StructType([T.StructField("x", T.StringType()), T.StructField("y", T.StringType())])


def _text_record(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


LISTING_RECORD = _text_record("id_apto", "link", "precio", "cant_h", "coord", "hab_disponibles", "id_arrendador")
APPLICATION_RECORD = _text_record("id_apto", "cc_postulado", "fecha", "ocupacion", "interes", "estado")
SITE_RECORD = _text_record("nombre", "coord")


def _integer(text: Column, kind: str) -> Column:
    """A JSON integer, or a string of digits, as ``kind``; anything else null."""
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast(kind))


def _double(text: Column) -> Column:
    return F.when(text.rlike(r"^-?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"), text.try_cast("double"))


def _point(text: Column) -> tuple[Column, Column]:
    p = F.from_json(text, _RAW_POINT)
    return _double(p["x"]), _double(p["y"])


def _json_array(text: Column) -> Column:
    """The raw texts of a JSON array's elements; null for anything but exactly one array.

    The parser ignores what follows a complete value, so the text is read as the value of an
    object and as the only element of an array: no trailing text is valid in both places.
    """
    strict = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_bad"}
    field = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), _WRAPPED, strict)
    element = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(_RAW_ARRAY), strict)
    return F.when(field["_bad"].isNull() & (F.size(element) == 1) & element[0].isNotNull(), field["v"])


def _string(element: Column, record: Column, name: str) -> Column:
    """A text field; null unless its JSON value is a string."""
    value = F.try_variant_get(F.try_parse_json(element), f"$.{name}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", record[name]).alias(name)


def parse_bodies(bodies: DataFrame, endpoint: str) -> DataFrame:
    """The endpoint's bodies as (body_id, fetched_at, _arr): the raw texts of the rows, or a
    null ``_arr`` when the body is not a valid response."""
    raw = _json_array(F.col("body"))
    rows = bodies.where(F.col("endpoint") == endpoint).select("body_id", "fetched_at", raw.alias("_arr"))
    if endpoint == APPLICATIONS_ENDPOINT:
        # The first element holds the rows; later elements describe columns and are ignored.
        first = F.when(F.size("_arr") == 0, F.array()).otherwise(F.from_json(F.col("_arr")[0], _RAW_ARRAY))
        rows = rows.withColumn("_arr", F.when(F.col("_arr").isNotNull(), first))
    return rows


def _reason(endpoint: str) -> str:
    return "not_an_array_of_rows" if endpoint == APPLICATIONS_ENDPOINT else "not_a_json_array"


def quarantined(parsed: DataFrame, endpoint: str) -> DataFrame:
    """(body_id, endpoint, reason) of the bodies that are not valid responses."""
    return parsed.where(F.col("_arr").isNull()).select(
        "body_id", F.lit(endpoint).alias("endpoint"), F.lit(_reason(endpoint)).alias("reason"))


def latest_valid_body(bodies: DataFrame, endpoint: str) -> DataFrame:
    """The raw row of the endpoint's newest valid body (greatest fetched_at, then body_id).

    Validity needs one parse of every body; the chosen body is then picked from the raw
    rows, so only its records are parsed afterwards.
    """
    valid = parse_bodies(bodies, endpoint).where(F.col("_arr").isNotNull())
    newest = valid.agg(F.max(F.struct("fetched_at", "body_id")).alias("_m")).select(
        F.col("_m.body_id").alias("body_id"))
    return bodies.where(F.col("endpoint") == endpoint).join(F.broadcast(newest), "body_id", "left_semi")


def _listing_fields(el: Column) -> list[Column]:
    r = F.from_json(el, LISTING_RECORD)
    lat, lon = _point(r["coord"])
    return [_integer(r["id_apto"], "bigint").alias("id_apto"), _string(el, r, "link"),
            _integer(r["precio"], "int").alias("precio"), _integer(r["cant_h"], "int").alias("cant_h"),
            lat.alias("lat"), lon.alias("lon"),
            _integer(r["hab_disponibles"], "int").alias("hab_disponibles"),
            _integer(r["id_arrendador"], "bigint").alias("id_arrendador")]


def _application_fields(el: Column) -> list[Column]:
    r = F.from_json(el, APPLICATION_RECORD)
    return [_integer(r["id_apto"], "bigint").alias("id_apto"), _string(el, r, "cc_postulado"),
            parse_fecha(r["fecha"]).alias("fecha"), _string(el, r, "ocupacion"),
            _string(el, r, "interes"), _string(el, r, "estado")]


def _site_fields(el: Column) -> list[Column]:
    r = F.from_json(el, SITE_RECORD)
    lat, lon = _point(r["coord"])
    return [_string(el, r, "nombre"), lat.alias("lat"), lon.alias("lon")]


FIELDS = {LISTINGS_ENDPOINT: _listing_fields, APPLICATIONS_ENDPOINT: _application_fields,
          SITES_ENDPOINT: _site_fields}


def records(parsed: DataFrame, endpoint: str) -> DataFrame:
    """One row per record of the valid bodies of ``parse_bodies`` output."""
    elements = parsed.where(F.col("_arr").isNotNull()).select(
        "body_id", "fetched_at", F.posexplode("_arr").alias("pos", "_el"))
    return elements.select("body_id", "fetched_at", "pos", *FIELDS[endpoint](F.col("_el")))


def records_and_quarantine(bodies: DataFrame, endpoint: str) -> DataFrame:
    """Records and quarantined bodies in one pass over the bodies.

    An invalid body becomes a single row with ``reason`` set and null fields; a record has a
    null ``reason``.  Writing this once, split on ``reason``, parses every body once.
    """
    parsed = parse_bodies(bodies, endpoint)
    items = F.when(F.col("_arr").isNull(), F.array(F.lit(None).cast("string"))).otherwise(F.col("_arr"))
    exploded = parsed.select("body_id", "fetched_at", F.col("_arr").isNull().alias("_bad"),
                             F.posexplode(items).alias("pos", "_el"))
    return exploded.select("body_id", "fetched_at", "pos",
                           F.when(F.col("_bad"), F.lit(_reason(endpoint))).alias("reason"),
                           *FIELDS[endpoint](F.col("_el")))


def _responses(bodies: DataFrame, endpoint: str) -> tuple[DataFrame, DataFrame]:
    parsed = parse_bodies(bodies, endpoint)
    return records(parsed, endpoint), quarantined(parsed, endpoint)


def listing_responses(bodies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per listing record of every valid body, quarantined bodies)."""
    return _responses(bodies, LISTINGS_ENDPOINT)


def application_responses(bodies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per application of every valid envelope, quarantined bodies)."""
    return _responses(bodies, APPLICATIONS_ENDPOINT)


def site_responses(bodies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per site record of every valid body, quarantined bodies)."""
    return _responses(bodies, SITES_ENDPOINT)
