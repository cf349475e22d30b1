"""The batch entry points: the reports from one snapshot, published, exported, shown, and refreshed nightly."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomatlas.functions.geo import GEOGRAPHIC
from roomatlas.operators import bands, changes, dashboard, radius
from roomatlas.operators import reports as rep
from roomatlas.plans.market import Market
from roomatlas.session import new_output_dir, work_dir
from roomatlas.sources.csv_files import header_line, read_lines, write_csv
from roomatlas.sources.sinks import publish_version
from roomatlas.sources.tables import ChangedSnapshot, open_snapshot

# Published table names of the three reports, as the dashboard reads them.
REPORT_TABLES = {"ocupacion": "occupation_counts", "universidades_report": "site_report",
                 "aptos_precio": "price_band_report"}
# File names of the exported reports.
REPORT_FILES = {"ocupacionCount": "occupation_counts", "universidades": "site_report",
                "aptosPrecio": "price_band_report"}


def three_reports(m: Market) -> dict[str, DataFrame]:
    """occupation_counts, site_report, price_band_report, the application row count
    (``application_rows``) and the listings behind them (``located``), from one pass over
    applications and one over listings.

    Applications are reduced once to rows per (listing, occupation) and checkpointed; the
    occupation report sums that over listings and the listing reports over occupations.  The
    located listings with their site are checkpointed too, and both listing reports start
    from them.
    """
    work_dir(m.spark)
    by_listing_occupation = (m.applications.groupBy("id_apto", "ocupacion")
                             .agg(F.count(F.lit(1)).alias("n_apps")).checkpoint())
    occupation = by_listing_occupation.groupBy("ocupacion").agg(F.sum("n_apps").cast("bigint").alias("count"))
    per_listing = by_listing_occupation.groupBy("id_apto").agg(F.sum("n_apps").alias("n_apps"))
    located = m.enriched.checkpoint()
    return {
        "application_rows": per_listing.agg(F.coalesce(F.sum("n_apps"), F.lit(0)).cast("bigint").alias("num_postu")),
        "occupation_counts": occupation,
        "site_report": rep.site_report(located, per_listing, m.sites),
        "price_band_report": rep.price_band_report(bands.with_price_band(located), per_listing),
        "located": located,
    }


def _publish(spark: SparkSession, reports: dict[str, DataFrame], target: str | None) -> dict[str, str]:
    target = target or f"{work_dir(spark)}/published_reports"
    return publish_version(spark, target, {table: reports[name] for table, name in REPORT_TABLES.items()})


def publish_reports(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the three reports as one committed version under ``target``.

    Readers take the newest committed version, so a rerun replaces the earlier output as a
    whole and a failed run leaves it untouched.  Returns (report, row_count) per table.
    """
    paths = _publish(spark, three_reports(Market(spark, root)), target)
    counts = [(table, spark.read.parquet(path).count()) for table, path in paths.items()]
    return spark.createDataFrame(counts, "report string, row_count bigint")


def export_reports_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the three reports as CSV files with a header; return their data lines."""
    reports = three_reports(Market(spark, root))
    out = out or new_output_dir(spark, "export_reports_csv")
    lines = None
    for file_name, name in REPORT_FILES.items():
        df = reports[name]
        path = write_csv(df, f"{out}/{file_name}", single_file=True)
        part = read_lines(spark, path, header_line(df)).select(F.lit(file_name).alias("report"), "line")
        lines = part if lines is None else lines.unionByName(part)
    return lines


def dashboard_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The admin dashboard's one record over one snapshot."""
    m = Market(spark, root)
    return _dashboard(m, three_reports(m))


def _dashboard(m: Market, reports: dict[str, DataFrame]) -> DataFrame:
    near = radius.radius_counts(reports["located"], m.sites, radius.SEARCH_RADIUS_M, GEOGRAPHIC)
    return dashboard.dashboard_metrics(m.listings, reports["application_rows"], m.users, near, reports["site_report"],
                                       reports["occupation_counts"], reports["price_band_report"])


def nightly_refresh(spark: SparkSession, root: str, as_of: dt.date = changes.DEFAULT_AS_OF,
                    out: str | None = None, target: str | None = None) -> DataFrame:
    """Apply all waiting changes, republish the reports, and return the new dashboard record.

    New landlords, new applicants, web forms, free rooms, deleted users and deleted listings are
    applied in this order, each to the tables as the one before left them.  The new users,
    listings and applications become visible together, as one version under ``out``, with what
    was refused and why.  The input tables are only read.

    Users and listings are sorted by their key.  Applications, the largest table, have none and
    stream through in the order they are read, so no task holds more than a few of them.
    """
    s = open_snapshot(spark, root)
    out = out or new_output_dir(spark, "nightly_refresh")
    users, refused = s.users(), []
    for role in (changes.LANDLORD, changes.APPLICANT):
        users, not_added = changes.register_users(users, changes.signups_for_role(s.signups(), role), role)
        refused.append(not_added.withColumn("source", F.lit(role)))
    users, not_added, applications = changes.intake_submissions(users, s.applications(), s.form_submissions(), as_of)
    refused.append(not_added.withColumn("source", F.lit("form")))
    listings, rejected = changes.update_availability(s.listings(), s.room_updates())
    users, listings = changes.delete_users_cascade(users, listings, s.removals())
    listings = changes.delete_listings(listings, s.removals())
    paths = publish_version(spark, out, {
        "app_users": users, "listings": listings, "applications": applications,
        "refused_users": reduce(DataFrame.unionByName, refused), "rejected_changes": rejected,
    }, {"app_users": ["cc"], "listings": ["id_apto"]})
    m = Market(spark, ChangedSnapshot(s, {name: paths[name] for name in ("app_users", "listings", "applications")}))
    reports = three_reports(m)
    _publish(spark, reports, target)
    return _dashboard(m, reports)


def format_site_report(spark: SparkSession, root: str) -> DataFrame:
    """The site report as the admin pages display it."""
    m = Market(spark, root)
    return dashboard.format_site_report(rep.site_report(m.enriched, rep.counts_per_listing(m.applications), m.sites))
