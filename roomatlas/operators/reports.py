"""The batch reports: supply and demand per campus, per price band and per occupation.

Applications are first reduced to one count per listing (and per extra key, such as day or
occupation) with map-side partial aggregation, so a listing that draws even a third of all
applications costs one row per map task.  Only then are they joined to the listings, and
every listing mean weighs each listing once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomatlas.functions.dates import parse_fecha
from roomatlas.functions.geo import format_point
from roomatlas.operators.listings import is_located

SITE = "nearest_university"


def counts_per_listing(applications: DataFrame, *keys: str, name: str = "n_apps") -> DataFrame:
    """Application rows per listing (and per extra key); repeated rows count."""
    return applications.groupBy("id_apto", *keys).agg(F.count(F.lit(1)).alias(name))


def dated_applications(applications: DataFrame, *keep: str) -> DataFrame:
    """``id_apto``, the ``keep`` columns and ``day``, the parsed date; rows with no date are dropped."""
    rows = applications.select("id_apto", "fecha", *keep)
    return rows.withColumn("day", parse_fecha(F.col("fecha"))).where(F.col("day").isNotNull()).drop("fecha")


def occupation_counts(applications: DataFrame) -> DataFrame:
    """Rows per exact ``ocupacion`` value (null and empty are groups of their own)."""
    return applications.groupBy("ocupacion").agg(F.count(F.lit(1)).alias("count"))


SITE_REPORT_COLUMNS = ["nombre", "coord", "avg_precio_apto", "num_aptos", "num_postulaciones_X_universidad",
                       "promedio_habitacion_X_universidad"]


def _site_measures(located: DataFrame, per_listing: DataFrame) -> DataFrame:
    """One aggregate over listings left-joined to their application counts."""
    return (located.join(per_listing, "id_apto", "left")
            .groupBy(F.col(SITE).alias("nombre"))
            .agg(F.round(F.avg("precio"), 1).alias("avg_precio_apto"),
                 F.count(F.lit(1)).alias("num_aptos"),
                 F.round(F.avg("cant_h"), 1).alias("promedio_habitacion_X_universidad"),
                 F.coalesce(F.sum("n_apps"), F.lit(0)).cast("bigint").alias("num_postulaciones_X_universidad")))


def site_report(enriched: DataFrame, per_listing: DataFrame, sites: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Per site: mean rent, listings, applications and mean rooms of its nearest listings.

    ``per_listing`` holds application rows per listing (``counts_per_listing``).  By default
    a site without listings or without applications is absent, as in the published report;
    ``keep_empty`` reports it with zero counts and null means.  Means weigh each listing once.
    A listing row that repeats counts each time, and so do its applications.
    """
    measures = _site_measures(enriched.where(F.col(SITE).isNotNull()), per_listing)
    points = sites.select("nombre", format_point(F.col("lat"), F.col("lon")).alias("coord"))
    if keep_empty:
        report = (points.join(measures, "nombre", "left")
                  .withColumn("num_aptos", F.coalesce("num_aptos", F.lit(0).cast("bigint")))
                  .withColumn("num_postulaciones_X_universidad",
                              F.coalesce("num_postulaciones_X_universidad", F.lit(0).cast("bigint"))))
    else:
        report = points.join(measures, "nombre").where(F.col("num_postulaciones_X_universidad") > 0)
    return report.select(*SITE_REPORT_COLUMNS)


def site_supply(enriched: DataFrame) -> DataFrame:
    """Per site nearest to some listing: listing count and mean rent (1 decimal)."""
    return (enriched.where(F.col(SITE).isNotNull())
            .groupBy(F.col(SITE).alias("nombre"))
            .agg(F.round(F.avg("precio"), 1).alias("avg_precio_apto"), F.count(F.lit(1)).alias("num_aptos")))


BAND_REPORT_COLUMNS = ["rango_precio", "num_postulaciones_X_precio", "promedio_habitacion_X_rango_precio"]


def price_band_report(banded: DataFrame, per_listing: DataFrame) -> DataFrame:
    """Per band with applications: application rows and mean rooms (1 decimal)."""
    return (banded.join(per_listing, "id_apto", "left").groupBy("rango_precio")
            .agg(F.round(F.avg("cant_h"), 1).alias("promedio_habitacion_X_rango_precio"),
                 F.coalesce(F.sum("n_apps"), F.lit(0)).cast("bigint").alias("num_postulaciones_X_precio"))
            .where(F.col("num_postulaciones_X_precio") > 0)
            .select(*BAND_REPORT_COLUMNS))


def site_breakdown(enriched: DataFrame, applications: DataFrame, key: str) -> DataFrame:
    """Application rows per (site, key); only applications to located listings count."""
    return (counts_per_listing(applications, key)
            .join(enriched.where(F.col(SITE).isNotNull()).select("id_apto", SITE), "id_apto")
            .groupBy(F.col(SITE).alias("nombre"), key)
            .agg(F.sum("n_apps").cast("bigint").alias("count")))


def band_breakdown(banded: DataFrame, applications: DataFrame, key: str) -> DataFrame:
    """Application rows per (band, key); only applications to located listings count."""
    return (counts_per_listing(applications, key)
            .join(banded.select("id_apto", "rango_precio"), "id_apto")
            .groupBy("rango_precio", key)
            .agg(F.sum("n_apps").cast("bigint").alias("count")))


def site_occupancy_rates(enriched: DataFrame) -> DataFrame:
    """Per site: total rooms, free rooms (as stored) and free / total."""
    return (enriched.where(F.col(SITE).isNotNull())
            .groupBy(F.col(SITE).alias("nombre"))
            .agg(F.sum("cant_h").cast("bigint").alias("rooms"),
                 F.sum("hab_disponibles").cast("bigint").alias("free_rooms"))
            .withColumn("vacancy_rate",
                        F.when(F.col("rooms") != 0, F.col("free_rooms") / F.col("rooms"))))


def top_listings_by_site(enriched: DataFrame, applications: DataFrame, k: int = 10) -> DataFrame:
    """Each site's k listings with the most applications (ties by id)."""
    w = Window.partitionBy("nombre").orderBy(F.desc("applications"), "id_apto")
    return (counts_per_listing(applications, name="applications")
            .join(enriched.where(F.col(SITE).isNotNull()).select("id_apto", F.col(SITE).alias("nombre")),
                  "id_apto")
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("nombre", "rank", "id_apto", "applications"))


def listings_without_applications(enriched: DataFrame, applications: DataFrame) -> DataFrame:
    """Vacant located listings with no application row, with their site."""
    applied = applications.select("id_apto").distinct()
    return (enriched.where(F.col("hab_disponibles") > 0)
            .join(applied, "id_apto", "left_anti")
            .select("id_apto", SITE, "precio", "hab_disponibles"))


def price_per_room_by_site(enriched: DataFrame) -> DataFrame:
    """Per site: mean of precio / cant_h over its listings with a price and rooms > 0."""
    return (enriched.where(F.col(SITE).isNotNull() & F.col("precio").isNotNull() & (F.col("cant_h") > 0))
            .groupBy(F.col(SITE).alias("nombre"))
            .agg(F.avg(F.col("precio") / F.col("cant_h")).alias("avg_precio_por_habitacion"),
                 F.count(F.lit(1)).alias("n")))


def landlord_performance(listings: DataFrame, applications: DataFrame) -> DataFrame:
    """Per owner id: listings, located listings, rooms, free rooms, applications, mean rent."""
    located = is_located()
    return (listings.where(F.col("id_arrendador").isNotNull())
            .select("id_apto", "id_arrendador", "precio", "cant_h", "hab_disponibles",
                    located.alias("_located"))
            .join(counts_per_listing(applications), "id_apto", "left")
            .groupBy("id_arrendador")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.count_if(F.col("_located")).alias("located"),
                 F.sum("cant_h").cast("bigint").alias("rooms"),
                 F.sum("hab_disponibles").cast("bigint").alias("free_rooms"),
                 F.coalesce(F.sum("n_apps"), F.lit(0)).cast("bigint").alias("applications"),
                 F.avg("precio").alias("avg_precio")))


def approx_distinct_applicants_by_site(enriched: DataFrame, applications: DataFrame,
                                       lg_k: int = 14) -> DataFrame:
    """Estimated distinct applicants per site, from mergeable HLL sketches.

    One sketch per listing is built with partial aggregation, the sketches of a site's
    listings are unioned and the union is estimated, so no task sees all applicants of a
    crowded listing.  lg_k = 14 gives a relative standard error near 0.8%.
    """
    sketches = (applications.groupBy("id_apto").agg(F.hll_sketch_agg("cc_postulado", lg_k).alias("_sk")))
    return (sketches.join(enriched.where(F.col(SITE).isNotNull()).select("id_apto", SITE), "id_apto")
            .groupBy(F.col(SITE).alias("nombre"))
            .agg(F.hll_sketch_estimate(F.hll_union_agg("_sk", True)).alias("applicants")))


def site_band_mix(enriched_banded: DataFrame, per_listing: DataFrame) -> DataFrame:
    """Per (site, price band): listings, applications and mean rent of the site's listings.

    Shows where each campus's supply sits on the price scale and where its demand goes.
    """
    return (enriched_banded.where(F.col(SITE).isNotNull())
            .join(per_listing, "id_apto", "left")
            .groupBy(F.col(SITE).alias("nombre"), "rango_precio")
            .agg(F.count(F.lit(1)).alias("num_aptos"),
                 F.coalesce(F.sum("n_apps"), F.lit(0)).cast("bigint").alias("num_postulaciones"),
                 F.round(F.avg("precio"), 1).alias("avg_precio_apto")))
