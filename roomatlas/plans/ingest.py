"""Jobs that turn saved service responses into tables, and the batch job that runs on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomatlas.operators import bands, history, nearest
from roomatlas.operators.partitioning import spread
from roomatlas.operators import reports as rep
from roomatlas.session import new_output_dir
from roomatlas.sources import responses
from roomatlas.sources.sinks import write_new
from roomatlas.sources.tables import open_snapshot


def _ingest(spark: SparkSession, root: str, endpoint: str, name: str, columns: list[str],
            out: str | None) -> DataFrame:
    """Parse the endpoint's bodies once; write records and quarantined bodies; return the records."""
    out = out or new_output_dir(spark, name)
    both = responses.records_and_quarantine(spread(open_snapshot(spark, root).response_bodies()), endpoint)
    kind = F.when(F.col("reason").isNull(), "records").otherwise("quarantine")
    both = both.withColumn("kind", kind)
    both.write.mode("errorifexists").partitionBy("kind").parquet(out)
    return spark.read.schema(both.schema).parquet(out).where(F.col("kind") == "records").select(*columns)


def ingest_listing_responses(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Listing records of every saved listing-service response; bad bodies quarantined."""
    return _ingest(spark, root, responses.LISTINGS_ENDPOINT, "ingest_listing_responses",
                   ["body_id", "pos", "id_apto", "link", "precio", "cant_h", "lat", "lon", "hab_disponibles",
                    "id_arrendador"], out)


def ingest_application_envelopes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Application rows of every saved envelope, column descriptors dropped."""
    return _ingest(spark, root, responses.APPLICATIONS_ENDPOINT, "ingest_application_envelopes",
                   ["body_id", "pos", "id_apto", "cc_postulado", "fecha", "ocupacion", "interes", "estado"], out)


def ingest_site_responses(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Site records of every saved site-service response, points flattened."""
    return _ingest(spark, root, responses.SITES_ENDPOINT, "ingest_site_responses",
                   ["body_id", "pos", "nombre", "lat", "lon"], out)


def listing_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every listing's rents and free rooms over time, from all saved listing responses; bad bodies quarantined."""
    records = _ingest(spark, root, responses.LISTINGS_ENDPOINT, "listing_history",
                      ["id_apto", "fetched_at", "body_id", "pos", "precio", "hab_disponibles"], out)
    return history.listing_versions(records)


def site_report_from_responses(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The batch job on the newest valid response of each service.

    Every body is parsed once to find the newest valid one per endpoint; only that body's
    records are parsed and written as a snapshot table, so the reports below read plain
    columns instead of parsing JSON again.  Writes the occupation and
    price-band reports of the same snapshot beside the site report, which it returns.

    A listing record that stands twice in its body counts as two listings throughout: an
    application to it counts twice as well.
    """
    bodies = spread(open_snapshot(spark, root).response_bodies())
    out = out or new_output_dir(spark, "site_report_from_responses")
    snaps = {}
    for endpoint in (responses.LISTINGS_ENDPOINT, responses.APPLICATIONS_ENDPOINT, responses.SITES_ENDPOINT):
        chosen = responses.latest_valid_body(bodies, endpoint)
        rows = responses.records(responses.parse_bodies(chosen, endpoint), endpoint)
        snaps[endpoint] = spark.read.parquet(write_new(rows, f"{out}/snapshot/{endpoint.strip('/')}"))
    located = spread(snaps[responses.LISTINGS_ENDPOINT].where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
                     .select("id_apto", "precio", "cant_h", "lat", "lon", "hab_disponibles"))
    apps = snaps[responses.APPLICATIONS_ENDPOINT]
    sites = (snaps[responses.SITES_ENDPOINT].where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
             .select("nombre", "lat", "lon").distinct())
    per_listing = rep.counts_per_listing(apps)
    enriched = nearest.nearest_site(located, sites)
    write_new(rep.occupation_counts(apps), f"{out}/ocupacion")
    write_new(rep.price_band_report(bands.with_price_band(located), per_listing), f"{out}/aptos_precio")
    report = rep.site_report(enriched, per_listing, sites)
    return spark.read.parquet(write_new(report, f"{out}/universidades_report"))
