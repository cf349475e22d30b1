"""Every query with a SQL statement returns the statement's rows.

Runs on the smallest snapshot and on the odd snapshot, whose tables carry nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest

from roomatlas.plans import changes, conform, lookups, publish, quality, reports, search
from roomatlas.plans.sql import all_statements
from roomatlas.streaming import jobs as streams
from tests.support import assert_same_rows, data_dir, duck, duck_rows, spark_rows

JOBS = {
    "located_listings": reports.located_listings, "site_points": reports.site_points,
    "nearest_site": reports.nearest_site, "distance_matrix": reports.distance_matrix,
    "price_quartiles": reports.price_quartiles, "price_bands": reports.price_bands,
    "price_bands_monotone": reports.price_bands_monotone, "site_report": reports.site_report,
    "site_report_with_empty_sites": reports.site_report_with_empty_sites, "site_supply": reports.site_supply,
    "price_band_report": reports.price_band_report, "occupation_counts": reports.occupation_counts,
    "site_band_mix": reports.site_band_mix,
    "site_demand_by_occupation": reports.site_demand_by_occupation,
    "band_interest_mix": reports.band_interest_mix,
    "daily_applications_by_site": reports.daily_applications_by_site,
    "monthly_applications_by_band": reports.monthly_applications_by_band,
    "site_vacancy_by_month": reports.site_vacancy_by_month,
    "site_occupancy_rates": reports.site_occupancy_rates, "top_listings_by_site": reports.top_listings_by_site,
    "listings_without_applications": reports.listings_without_applications,
    "price_per_room_by_site": reports.price_per_room_by_site,
    "landlord_performance": reports.landlord_performance,
    "within_radius": search.within_radius, "radius_counts": search.radius_counts,
    "radius_counts_swapped": search.radius_counts_swapped, "nearby_listings": search.nearby_listings,
    "nearby_listings_by_site": search.nearby_listings_by_site,
    "nearby_listings_swapped": search.nearby_listings_swapped,
    "shared_catchment_listings": search.shared_catchment_listings,
    "rent_by_distance_ring": search.rent_by_distance_ring,
    "vacant_listings": lookups.vacant_listings, "listings_by_id": lookups.listings_by_id,
    "landlord_listings": lookups.landlord_listings, "landlord_portfolio": lookups.landlord_portfolio,
    "applications_by_listing": lookups.applications_by_listing,
    "applicants_for_listing": lookups.applicants_for_listing,
    "landlord_directory": lookups.landlord_directory, "users_by_id": lookups.users_by_id,
    "fill_contact_details": lookups.fill_contact_details, "match_users": lookups.match_users,
    "free_rooms_at_submission": lookups.free_rooms_at_submission,
    "classify_roles": lookups.classify_roles, "number_listings": lookups.number_listings,
    "orphan_applications": quality.orphan_applications,
    "repeated_applications": quality.repeated_applications,
    "applicant_activity": quality.applicant_activity,
    "repeated_link_listings": quality.repeated_link_listings,
    "conform_listings": conform.conform_listings, "conform_users": conform.conform_users,
    "conform_applications": conform.conform_applications,
    "price_per_room_model": conform.price_per_room_model,
    "update_availability": changes.update_availability, "register_landlords": changes.register_landlords,
    "register_applicants": changes.register_applicants, "append_applications": changes.append_applications,
    "intake_submissions": changes.intake_submissions, "delete_users_cascade": changes.delete_users_cascade,
    "delete_listings": changes.delete_listings, "format_site_report": publish.format_site_report,
    "publish_reports": publish.publish_reports, "dashboard_metrics": publish.dashboard_metrics,
    "stream_site_application_counts": streams.stream_site_application_counts,
    "stream_daily_applications": streams.stream_daily_applications,
    "stream_availability_updates": streams.stream_availability_updates,
    "stream_form_intake": streams.stream_form_intake,
}
SQL = all_statements()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_statement(spark, name, folder):
    root = data_dir(folder)
    df = JOBS[name](spark, root)
    got = spark_rows(df)
    want = duck_rows(duck(root), SQL[name], df.columns)
    assert_same_rows(got, want)
