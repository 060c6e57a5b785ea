"""Jobs that write: staging, CSV sink, warehouse loads and full refreshes.

Each job takes a Spark session and the folder holding the source tables. It
works in a fresh run folder under the session's shared scratch folder and a
fresh catalog namespace located there, so runs never see each other's files.
Results are row counts or the rows read back from what was written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from scrubline.plans import jobs, refresh
from scrubline.plans import recipes as R
from scrubline.scratch import new_run_dir
from scrubline.sources import csv as csv_source
from scrubline.sources import staging, warehouse
from scrubline.sources.tables import specs_in


def new_target(spark: SparkSession, run_dir: str) -> warehouse.CatalogTarget:
    """A fresh namespace whose tables live under ``run_dir``."""
    return warehouse.CatalogTarget(f"scrubline_{uuid.uuid4().hex[:12]}", f"{run_dir}/warehouse")


def extract_to_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the four source tables unchanged into a raw zone; rows and columns written."""
    run_dir = new_run_dir(spark, "extract")
    return staging.extract_to_staging(spark, specs_in(source_dir, R.SOURCE_TABLES), run_dir)


def transform_staged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the four tables, then clean the raw zone into the transformed zone."""
    run_dir = new_run_dir(spark, "transform")
    staging.extract_to_staging(spark, specs_in(source_dir, R.SOURCE_TABLES), run_dir)
    return refresh.transform_staged(spark, run_dir)


def csv_sink_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the cleaned training table as a headed CSV and read it back with its types."""
    cleaned = jobs.clean_application_train(spark, source_dir)
    path = f"{new_run_dir(spark, 'csv')}/application_train_csv"
    csv_source.write_csv(cleaned, path)
    return csv_source.read_csv(spark, path, schema=cleaned.schema, row_order=None)


def load_replace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace a warehouse table with the cleaned balances and read it back."""
    target = new_target(spark, new_run_dir(spark, "load"))
    warehouse.ensure_namespace(spark, target)
    warehouse.load_replace(jobs.clean_bureau_balance(spark, source_dir), target, R.BUREAU_BALANCE, R.LOAD_BATCH_ROWS)
    return warehouse.read_table(spark, target, R.BUREAU_BALANCE)


def load_append_batched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the cleaned bureau table in 10,000-row batches to a new table and read it back."""
    target = new_target(spark, new_run_dir(spark, "append"))
    warehouse.ensure_namespace(spark, target)
    warehouse.load_append_batched(jobs.clean_bureau(spark, source_dir), target, R.BUREAU, R.LOAD_BATCH_ROWS)
    return warehouse.read_table(spark, target, R.BUREAU)


def warehouse_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the four warehouse tables with the cleaned tables; rows read back."""
    target = new_target(spark, new_run_dir(spark, "reload"))
    tables = jobs.cleaned_tables(spark, source_dir)
    return warehouse.warehouse_reload(spark, tables, target, R.LOAD_BATCH_ROWS)


def keyed_warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the cleaned tables with keys that hold, and set aside the rows that break them; rows per table."""
    run_dir = new_run_dir(spark, "keyed")
    return refresh.keyed_load(spark, jobs.cleaned_tables(spark, source_dir), run_dir, new_target(spark, run_dir))


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage, clean and reload the four tables; raw, clean and loaded rows per table."""
    run_dir = new_run_dir(spark, "refresh")
    return refresh.full_refresh(spark, specs_in(source_dir, R.SOURCE_TABLES), run_dir, new_target(spark, run_dir))


def full_refresh_audited(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh with the raw quality suite before and the key check after loading."""
    run_dir = new_run_dir(spark, "audited")
    return refresh.full_refresh(
        spark,
        specs_in(source_dir, R.SOURCE_TABLES),
        run_dir,
        new_target(spark, run_dir),
        audit=True,
        rules=jobs.category_rules(spark, source_dir),
    )


def warehouse_verify(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a full refresh, then confirm each expected warehouse table and its row count."""
    run_dir = new_run_dir(spark, "verify")
    target = new_target(spark, run_dir)
    refresh.full_refresh(spark, specs_in(source_dir, R.SOURCE_TABLES), run_dir, target)
    return warehouse.warehouse_verify(spark, target, list(R.SOURCE_TABLES))
