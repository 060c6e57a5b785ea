"""Plan shape: no Python UDFs, deduplication trims before its shuffle, one scan per report."""

import threading

from scrubline.operators import clean, quality
from scrubline.plans import jobs
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_plans_use_no_python(spark):
    folder = data_dir("odd")
    for df in (
        jobs.clean_application_train(spark, folder),
        jobs.clean_bureau(spark, folder),
        jobs.clean_bureau_balance(spark, folder),
        jobs.missing_report(spark, folder),
        jobs.primary_key_violations(spark, folder),
    ):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dedup_limits_rows_before_the_shuffle(spark):
    df = spark.read.parquet(f"{data_dir('odd')}/application_train.parquet")
    plan = clean.dedup_keep_first(df, ["SK_ID_CURR"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") >= 2


def test_missing_report_scans_once_whatever_the_width(spark):
    df = spark.read.parquet(f"{data_dir('odd')}/application_train.parquet")
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    narrow = quality.missing_report(df.select(df.columns[:3]), "t")._jdf.queryExecution().optimizedPlan().toString()
    wide = quality.missing_report(df, "t")._jdf.queryExecution().optimizedPlan().toString()
    assert narrow.count("Relation") == wide.count("Relation") == plan.count("Relation") == 1


def _windows_without_partition(plan: str) -> list[str]:
    """Window operators whose spec has no partition key (it starts with an ordering or the frame)."""
    import re

    unpartitioned = re.compile(r"windowspecdefinition\((specifiedwindowframe|[^,()]*\b(ASC|DESC)\b)")
    return [line for line in plan.splitlines() if "Window [" in line and unpartitioned.search(line)]


def test_detects_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert _windows_without_partition(_plan(df))
    keyed = spark.range(10).withColumn("r", F.row_number().over(Window.partitionBy(F.col("id") % 2).orderBy("id")))
    assert not _windows_without_partition(_plan(keyed))


def test_no_window_spans_a_whole_table(spark):
    folder = data_dir("odd")
    for name in (
        "clean_application_train",
        "clean_application_test",
        "dedup_applications",
        "top_missing_columns",
        "preview_cleaned_rows",
        "primary_key_summary",
        "foreign_key_orphan_counts",
        "load_batch_ledger",
    ):
        plan = _plan(getattr(jobs, name)(spark, folder))
        assert _windows_without_partition(plan) == [], name


def test_quality_suite_fits_the_fences_of_its_tables_side_by_side(spark, monkeypatch):
    both, fit = threading.Barrier(2, timeout=20), quality.iqr_fence_rows

    def meet(df, **options):
        both.wait()
        return fit(df, **options)

    monkeypatch.setattr(quality, "iqr_fence_rows", meet)
    values = spark.range(20).selectExpr("CASE WHEN id = 19 THEN 900 ELSE id END AS v")
    report = quality.quality_suite({"a": values, "b": values}, {})
    assert sorted(tuple(r) for r in report.collect()) == [(t, "iqr_outliers", "v", 1, "info") for t in ("a", "b")]
