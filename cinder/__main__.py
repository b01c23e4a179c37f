"""Command line: list the jobs, or run one and write its result as Parquet.

    python -m cinder list
    python -m cinder run price_holdout_windows /data/tables /data/out/holdout_windows
"""

from __future__ import annotations

import argparse
import sys

from cinder.jobs import registry


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="cinder")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="print every job with its one-line description")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    run.add_argument("out", help="output folder (overwritten)")
    run.add_argument("--master", default=None, help="Spark master for a new session, e.g. local[8]")
    args = parser.parse_args(argv)
    jobs = registry()
    if args.command == "list":
        for name, fn in jobs.items():
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job}; see `python -m cinder list`", file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    from cinder.session import apply_defaults, local_session

    if args.master and args.master.startswith("local"):
        spark = local_session(cores=args.master[6:-1] or "*")
    else:
        builder = SparkSession.builder.appName(f"cinder-{args.job}")
        spark = (builder.master(args.master) if args.master else builder).getOrCreate()
        apply_defaults(spark)
    jobs[args.job](spark, args.data_dir).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
