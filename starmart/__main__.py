"""Command-line entry point.

    python -m starmart build-star --input RAW --output OUT
    python -m starmart run QUERY --input RAW --output OUT [--show N]

``build-star`` loads (or resumes loading) the star from the raw tables in RAW
into OUT and prints the table row counts; it exits with status 0 once the
build is published.  ``run`` runs any job of :mod:`starmart.plans.jobs`.
The checkpoint directory comes from ``spark.checkpoint.dir`` when set.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from starmart.plans import jobs
from starmart.plans.strict import LoadRejected
from starmart.runtime import OUTPUT_DIR_CONF


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starmart")
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build-star", help="load the star from the raw tables")
    run = sub.add_parser("run", help="run one job and print its result")
    run.add_argument("query")
    run.add_argument("--show", type=int, default=20)
    for p in (build, run):
        p.add_argument("--input", required=True, help="folder holding <table>.parquet")
        p.add_argument("--output", required=True, help="folder for the stored tables")
    args = parser.parse_args(argv)

    spark = (SparkSession.builder.appName(f"starmart {args.command}")
             .config(OUTPUT_DIR_CONF, args.output).getOrCreate())
    try:
        if args.command == "build-star":
            jobs.build_star(spark, args.input).show(truncate=False)
            return 0
        job = getattr(jobs, args.query, None)
        if job is None or args.query.startswith("_"):
            parser.error(f"unknown query {args.query!r}")
        result = job(spark, args.input)
        result.show(args.show, truncate=False)
        # A strict load that found faults has written nothing.
        rejected = args.query == "load_fact_vote" and not result.where("flagged_rows > 0").isEmpty()
        return 2 if rejected else 0
    except LoadRejected as rejected:
        print(rejected, file=sys.stderr)
        return 2
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
