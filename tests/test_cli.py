"""The command line runs single jobs and refreshes with the current session."""

import os

from scrubline import cli
from scrubline.plans import jobs
from scrubline.sources.warehouse import CatalogTarget, read_table
from tests.conftest import data_dir


def test_run_writes_the_job_result(spark, scratch):
    out = os.path.join(scratch, "out")
    assert cli.main(["run", "sentinel_row_counts", "--source", data_dir("odd"), "--output", out]) == 0
    written = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert written == sorted(tuple(r) for r in jobs.sentinel_row_counts(spark, data_dir("odd")).collect())


def test_refresh_loads_the_warehouse(spark, scratch):
    args = ["refresh", "--source", data_dir("odd"), "--run-dir", os.path.join(scratch, "run")]
    args += ["--namespace", "cli_refresh_test", "--location", os.path.join(scratch, "wh"), "--audit"]
    assert cli.main(args) == 0
    target = CatalogTarget("cli_refresh_test")
    assert read_table(spark, target, "bureau").count() == spark.read.parquet(f"{data_dir('odd')}/bureau.parquet").count()
