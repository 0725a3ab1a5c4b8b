"""Run one job over a data folder and write its result.

    python -m roadflow JOB DATA_DIR OUTPUT [--format parquet] [--master local[8]]
    python -m roadflow --list

The output folder must not exist yet; nothing is overwritten.
"""

from __future__ import annotations

import argparse
import sys

from roadflow.plans.tables import all_jobs
from roadflow.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="roadflow", description="Run a roadflow job over a data folder.")
    parser.add_argument("job", nargs="?", help="job name, e.g. zone_kpis_5min")
    parser.add_argument("data_dir", nargs="?", help="folder with camera_readings, reading_lines, cameras")
    parser.add_argument("output", nargs="?", help="new folder for the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from the environment")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = all_jobs()
    if args.list:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:38s} {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.data_dir and args.output):
        parser.error("JOB, DATA_DIR and OUTPUT are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(f"roadflow-{args.job}", master=args.master)
    result = jobs[args.job](spark, args.data_dir)
    writer = result.write.mode("errorifexists").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
