"""Physical plans: native expressions only, no cartesian products, pushed-down filters."""

from __future__ import annotations

import contextlib
import io

import pytest

from roomatlas.operators import changes
from roomatlas.plans import lookups, quality, reports, search
from roomatlas.sources.tables import Snapshot
from tests.support import data_dir

JOBS = [reports.site_report, reports.price_band_report, reports.nearest_site, reports.price_bands,
        reports.site_demand_by_occupation, reports.daily_applications_by_site, reports.top_listings_by_site,
        reports.listings_without_applications, reports.landlord_performance,
        reports.approx_distinct_applicants_by_site, search.within_radius, search.radius_counts,
        search.nearby_listings, search.nearby_listings_by_site, search.shared_catchment_listings,
        search.rent_by_distance_ring,
        lookups.applicants_for_listing, lookups.fill_contact_details, lookups.landlord_listings,
        lookups.number_listings, quality.orphan_applications, quality.applicant_activity,
        quality.repeated_link_listings]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plans_stay_native_and_never_cartesian(spark, job):
    text = plan(job(spark, data_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)
    assert "CartesianProduct" not in text


def test_single_point_search_is_a_pushed_down_top_k(spark):
    text = plan(search.nearby_listings(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in text
    assert "GreaterThanOrEqual(coord.x" in text and "LessThanOrEqual(coord.y" in text


def test_per_site_rankings_limit_before_the_shuffle(spark):
    for job in (search.nearby_listings_by_site, reports.top_listings_by_site):
        assert "WindowGroupLimit" in plan(job(spark, data_dir("sf0.001")))


def test_site_report_reads_only_the_columns_it_needs(spark):
    text = plan(reports.site_report(spark, data_dir("sf0.001")))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert "ReadSchema: struct<id_apto:bigint>" in schemas
    assert "IsNotNull(coord.x)" in text
    assert schemas and not any("link" in s or "password" in s for s in schemas)


@pytest.mark.parametrize("job", [reports.site_report, reports.site_demand_by_occupation,
                                 reports.daily_applications_by_site, reports.top_listings_by_site,
                                 reports.landlord_performance, reports.approx_distinct_applicants_by_site],
                         ids=lambda j: j.__name__)
def test_applications_are_combined_map_side_before_any_join(spark, job):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        job(spark, data_dir("sf0.001")).explain()
    text = out.getvalue()
    assert "partial_count(1)" in text or "partial_hll_sketch_agg" in text


def test_applications_are_shuffled_before_repeats_are_counted(spark):
    tree = plan(quality.repeated_applications(spark, data_dir("sf0.001"))).split("\n\n")[0]
    assert tree.count("Exchange") == 1 and tree.rindex("Aggregate") < tree.index("Exchange")


def test_applications_are_not_sorted_to_find_orphans(spark):
    tree = plan(quality.orphan_applications(spark, data_dir("sf0.001"))).split("\n\n")[0]
    assert tree.count("ShuffledHashJoin") == 2 and "Sort" not in tree


def test_small_centre_tables_are_broadcast_into_the_cube_join(spark):
    text = plan(search.within_radius(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_nearest_site_streams_listings_past_one_site_array(spark):
    text = plan(reports.nearest_site(spark, data_dir("sf0.001"))).split("== Physical Plan ==")[1]
    tree = text.split("\n\n")[0]
    assert "Join" not in tree and "Subquery" in text


def test_change_jobs_validate_once_and_group_stored_rows(spark):
    def joins(df) -> int:
        return plan(df).split("\n\n")[0].count("Join")

    tables = Snapshot(spark, data_dir("sf0.001"))
    snapshot, rejected = changes.update_availability(tables.listings(), tables.room_updates())
    assert (joins(snapshot), joins(rejected)) == (1, 0)
    people, refused = changes.register_users(tables.users(), tables.signups(), changes.LANDLORD)
    assert (joins(people), joins(refused)) == (0, 0)
