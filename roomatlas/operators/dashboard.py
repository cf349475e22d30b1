"""The admin dashboard as one record, and the site report formatted for display."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomatlas.functions.text import role_is
from roomatlas.operators.bands import COSTOSO, ECONOMICO, MEDIO


def _site_extremes(site_report: DataFrame) -> DataFrame:
    """One row: the unweighted mean of the site means and the cheapest and dearest site."""
    priced = F.col("avg_precio_apto").isNotNull()
    entry = F.struct(F.col("nombre"), F.col("avg_precio_apto").alias("Minimo_Precio_Apto"))
    low = F.struct(F.col("avg_precio_apto"), F.col("nombre"))
    high = F.struct(-F.col("avg_precio_apto"), F.col("nombre"))
    return site_report.agg(F.struct(
        F.round(F.avg("avg_precio_apto"), 1).alias("promedio_apto"),
        F.min_by(F.when(priced, entry), F.when(priced, low)).alias("universidad_barata"),
        F.min_by(F.when(priced, entry), F.when(priced, high)).alias("universidad_cara")))


def dashboard_metrics(listings: DataFrame, application_rows: DataFrame, users: DataFrame,
                      radius_counts: DataFrame, site_report: DataFrame, occupation_counts: DataFrame,
                      band_report: DataFrame) -> DataFrame:
    """One row of market totals, 2 km counts, site price extremes and band and occupation
    figures.  ``application_rows`` is a one-row table with ``num_postu``, the application row
    count, which the report pass has already counted.  A missing figure is null.

    Each source contributes one aggregate, entering as one scalar subquery whose fields are
    read out, so every source is evaluated once.
    """
    totals = listings.agg(F.count(F.lit(1)).alias("num_aptos"),
                          F.count_if(F.col("hab_disponibles") > 2).alias("aptos_over_2_hab_dispo"))

    def occ(name: str):
        return F.sum(F.when(role_is(F.col("ocupacion"), name), F.col("count"))).cast("bigint")

    def band(name: str, measure: str):
        return F.max(F.when(F.col("rango_precio") == name, F.col(measure)))

    sites = _site_extremes(site_report).scalar()
    occupations = occupation_counts.agg(F.struct(occ("Estudiante").alias("s"), occ("Docente").alias("p"))).scalar()
    n, rooms = "num_postulaciones_X_precio", "promedio_habitacion_X_rango_precio"
    bands = band_report.agg(F.struct(
        band(ECONOMICO, n).cast("bigint").alias("pb"), band(MEDIO, n).cast("bigint").alias("pm"),
        band(COSTOSO, n).cast("bigint").alias("pc"), band(ECONOMICO, rooms).alias("hb"),
        band(MEDIO, rooms).alias("hm"), band(COSTOSO, rooms).alias("hc"))).scalar()
    # One entry per site: the site table's size is checked before the radius join broadcasts it.
    near = radius_counts.agg(F.map_from_entries(F.collect_list(F.struct("nombre", "aptos_cerca")))).scalar()
    parts = totals.select(
        "num_aptos", "aptos_over_2_hab_dispo",
        application_rows.select("num_postu").scalar().alias("num_postu"),
        users.agg(F.count_if(role_is(F.col("rol"), "arrendador"))).scalar().alias("arrendadores"),
        near.alias("aptos_cerca"), sites.alias("_sites"), occupations.alias("_occ"), bands.alias("_bands"))
    return parts.select(
        "num_aptos", "num_postu", "aptos_over_2_hab_dispo", "arrendadores", "aptos_cerca",
        F.col("_sites.promedio_apto").alias("promedio_apto"),
        F.col("_sites.universidad_barata").alias("universidad_barata"),
        F.col("_sites.universidad_cara").alias("universidad_cara"),
        F.col("_occ.s").alias("post_student"), F.col("_occ.p").alias("post_profe"),
        F.col("_bands.pb").alias("postu_barato"), F.col("_bands.pm").alias("postu_medio"),
        F.col("_bands.pc").alias("postu_caro"), F.col("_bands.hb").alias("habitacion_barato"),
        F.col("_bands.hm").alias("habitacion_medio"), F.col("_bands.hc").alias("habitacion_caro"))


def format_site_report(site_report: DataFrame) -> DataFrame:
    """Readable names and numbers: pesos and counts with thousands separators, rooms to 1 decimal."""
    def whole(c: str):
        return F.format_number(F.round(F.col(c), 0), 0)

    return site_report.select(
        F.translate("nombre", "_", " ").alias("nombre"),
        whole("avg_precio_apto").alias("precio"),
        whole("num_aptos").alias("aptos"),
        whole("num_postulaciones_X_universidad").alias("postulaciones"),
        F.when(F.col("promedio_habitacion_X_universidad").isNotNull(),
               F.format_string("%.1f", F.col("promedio_habitacion_X_universidad"))).alias("habitaciones"))


def format_search_results(results: DataFrame) -> DataFrame:
    """Search results as the listing pages show them.

    Rent with thousands separators, distance with a ``Km`` suffix and rooms as
    ``free / total``; other columns are kept.  Null stays null.
    """
    return (results
            .withColumn("precio", F.format_number(F.col("precio"), 0))
            .withColumn("distance_km", F.when(F.col("distance_km").isNotNull(),
                                              F.concat(F.format_string("%.2f", F.col("distance_km")), F.lit(" Km"))))
            .withColumn("habitaciones", F.concat_ws(" / ", F.col("hab_disponibles").cast("string"),
                                                    F.col("cant_h").cast("string")))
            .withColumn("habitaciones", F.when(F.col("hab_disponibles").isNotNull() & F.col("cant_h").isNotNull(),
                                               F.col("habitaciones"))))
