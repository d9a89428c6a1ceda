"""Command line: list the jobs, or run one over a folder of tables.

    python -m tiffin list
    python -m tiffin run customer_points /data/orders --show 20
    python -m tiffin run driver_scorecard /data/orders --out /data/reports/scorecard

``--out`` writes the result as Parquet to a new location (an existing one is
never overwritten). ``--master`` sets the Spark master when no cluster
launcher provides one.
"""

from __future__ import annotations

import argparse
import sys

from tiffin.jobs.catalog import all_jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tiffin", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    run = commands.add_parser("run", help="run one job")
    run.add_argument("job", help="job name, see 'list'")
    run.add_argument("data_dir", help="folder holding one <table>.parquet per table")
    run.add_argument("--out", help="write the result as Parquet to this new location")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[*]")
    args = parser.parse_args(argv)

    jobs = all_jobs()
    if args.command == "list":
        for name, job in jobs.items():
            summary = (job.__doc__ or "").strip().splitlines()
            print(f"{name:34s} {summary[0] if summary else ''}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'python -m tiffin list'")

    from pyspark.sql import SparkSession

    from tiffin.session import RECOMMENDED_CONF, build_session

    if args.master:
        spark = build_session(master=args.master, app_name=f"tiffin {args.job}")
    else:
        builder = SparkSession.builder.appName(f"tiffin {args.job}")
        for key, value in RECOMMENDED_CONF.items():
            builder = builder.config(key, value)
        spark = builder.getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
