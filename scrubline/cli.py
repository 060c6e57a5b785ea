"""Command line: run a full refresh or any single job with spark-submit.

    spark-submit --py-files scrubline.zip scrubline/cli.py refresh \
        --source /data/credit --run-dir /shared/runs/r1 --namespace credit_wh [--audit]
    spark-submit --py-files scrubline.zip scrubline/cli.py run quality_suite \
        --source /data/credit [--output /shared/reports/qs]

(``python -m scrubline ...`` does the same with a local session.) The
session's ``spark.checkpoint.dir`` should name a folder every executor reaches.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from scrubline.plans import jobs, loading_jobs, refresh
from scrubline.plans import recipes as R
from scrubline.sources.tables import specs_in
from scrubline.sources.warehouse import CatalogTarget


def _job(name: str):
    for module in (jobs, loading_jobs):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="scrubline", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    ref = sub.add_parser("refresh", help="stage, clean and reload the warehouse")
    ref.add_argument("--source", required=True, help="folder holding <table>.parquet")
    ref.add_argument("--run-dir", required=True, help="a new folder for this run's zones and reports")
    ref.add_argument("--namespace", required=True, help="catalog namespace of the warehouse")
    ref.add_argument("--location", default=None, help="location for a namespace that does not exist yet")
    ref.add_argument("--audit", action="store_true", help="quality suite before, key check after")

    run = sub.add_parser("run", help="run one report or cleaning job")
    run.add_argument("job", help="job name, e.g. quality_suite or clean_application_train")
    run.add_argument("--source", required=True, help="folder holding <table>.parquet")
    run.add_argument("--output", default=None, help="write the result as Parquet here instead of showing it")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"scrubline-{args.command}").getOrCreate()
    if args.command == "refresh":
        result = refresh.full_refresh(
            spark,
            specs_in(args.source, R.SOURCE_TABLES),
            args.run_dir,
            CatalogTarget(args.namespace, args.location),
            audit=args.audit,
            rules=jobs.category_rules(spark, args.source) if args.audit else None,
        )
        result.show(truncate=False)
        return 0
    result = _job(args.job)(spark, args.source)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
