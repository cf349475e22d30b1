"""A local session without a checkpoint setting still gets a working folder for jobs."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
from pathlib import Path

from tests.support import data_dir

SCRIPT = """
import sys
from pyspark.sql import SparkSession
from roomatlas.plans import changes, lookups
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
assert spark.conf.get("spark.checkpoint.dir", None) is None
print(changes.delete_listings(spark, sys.argv[1]).count(), lookups.number_listings(spark, sys.argv[1]).count())
"""


def test_jobs_run_without_a_checkpoint_setting():
    env = dict(os.environ, SPARK_CONF_DIR=tempfile.mkdtemp(),
               PYTHONPATH=str(Path(__file__).resolve().parent.parent))
    done = subprocess.run([sys.executable, "-c", SCRIPT, data_dir("sf0.001")], env=env, capture_output=True,
                          text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    deleted, numbered = map(int, done.stdout.split()[-2:])
    assert numbered > deleted > 0


def test_command_line_runs_a_job_by_name(tmp_path):
    env = dict(os.environ, PYTHONPATH=str(Path(__file__).resolve().parent.parent))
    out = tmp_path / "report"
    done = subprocess.run([sys.executable, "-m", "roomatlas", "site_supply", data_dir("sf0.001"), "--out", str(out),
                           "--master", "local[2]"], env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert any(p.suffix == ".parquet" for p in out.iterdir())


def test_every_registered_job_is_reachable_by_name():
    from roomatlas.__main__ import jobs
    names = set(jobs())
    assert {"site_report", "publish_reports", "stream_form_intake", "nearby_listings", "dashboard_metrics",
            "user_identity_groups", "ingest_listing_responses", "site_band_mix"} <= names
    assert len(names) >= 70
