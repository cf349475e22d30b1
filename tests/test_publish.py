"""Publishing: each run commits a whole new version; readers take the newest committed one."""

from __future__ import annotations

import os
import tempfile

from roomatlas.plans import publish, reports
from roomatlas.sources.sinks import latest_version, publish_version
from tests.support import data_dir


def test_rerun_replaces_the_published_reports_as_a_whole(spark):
    root = data_dir("sf0.001")
    target = os.path.join(tempfile.mkdtemp(), "published")
    first = {r["report"]: r["row_count"] for r in publish.publish_reports(spark, root, target).collect()}
    before = latest_version(spark, target)
    second = {r["report"]: r["row_count"] for r in publish.publish_reports(spark, root, target).collect()}
    after = latest_version(spark, target)
    assert first == second and set(first) == {"ocupacion", "universidades_report", "aptos_precio"}
    assert before != after and set(after) == set(before)
    site = spark.read.parquet(after["universidades_report"])
    assert sorted(map(tuple, site.collect())) == sorted(map(tuple, reports.site_report(spark, root).collect()))


def test_a_version_without_its_commit_marker_is_invisible(spark):
    target = os.path.join(tempfile.mkdtemp(), "published")
    df = spark.createDataFrame([(1,)], "x int")
    publish_version(spark, target, {"t": df})
    committed = latest_version(spark, target)
    # A later run that wrote its table but died before committing.
    df.write.parquet(os.path.join(target, "v-99999999T999999999999-crashed", "t"))
    assert latest_version(spark, target) == committed
