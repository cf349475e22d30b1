"""Run one job from the command line.

    python -m roomatlas JOB FOLDER [--out PATH] [--show N] [--master MASTER]
    spark-submit -m roomatlas ... (or pass this file to spark-submit)

JOB is a job name such as ``site_report`` or ``publish_reports``; FOLDER is the snapshot
folder.  With ``--out`` the result is written there as Parquet (the folder must not exist);
otherwise the first N rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from roomatlas.plans import changes, conform, ingest, lookups, publish, quality, reports, search
from roomatlas.session import build_session
from roomatlas.streaming import jobs as streams

_MODULES = (reports, search, lookups, quality, conform, changes, ingest, publish, streams)


def jobs() -> dict[str, object]:
    """Every job: public functions of the plan modules taking ``spark`` and ``root`` and
    nothing else without a default."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            runnable = ([p.name for p in params[:2]] == ["spark", "root"]
                        and all(p.default is not inspect.Parameter.empty for p in params[2:]))
            if fn.__module__ == module.__name__ and not name.startswith("_") and runnable:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="roomatlas", description="Run one roomatlas job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder", help="snapshot folder with one <table>.parquet per table")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--cluster", action="store_true", help="use the sizing for a large cluster")
    args = parser.parse_args(argv)
    spark = build_session(args.master, app_name=f"roomatlas {args.job}", cluster=args.cluster)
    result = available[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
