"""roomatlas: a Spark-native analytics engine for a student-housing rental market.

Listings are matched to the campuses near them, priced into bands, counted into supply and
demand reports and kept up to date from batches or streams of changes.  Every job is a
declarative DataFrame plan over Parquet snapshots, so Spark's optimizer prunes columns, pushes
filters into the scan and chooses the join strategy.
"""

from roomatlas.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
