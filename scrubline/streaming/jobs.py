"""The credit-table streams: each starts (or resumes) from its checkpoint and runs.

Every function processes the files that have arrived in ``incoming`` and stops
(``availableNow``); calling it again with the same folders resumes where the
last run stopped. Pass ``interval`` to keep the query running instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrubline.functions.columns import ROW_ORDER, data_columns
from scrubline.operators import clean, quality
from scrubline.plans import cleaning, refresh
from scrubline.plans import recipes as R
from scrubline.sources import staging, warehouse
from scrubline.streaming import streams


def _finish(query, interval: str | None):
    if interval is None:
        streams.run_to_completion(query)
    return query


def clean_bureau_balance_stream(
    spark: SparkSession, incoming: str, schema: T.StructType, sink: str, checkpoint: str, interval: str | None = None
):
    """Clean arriving balance rows and append them to the table at ``sink``."""
    cleaned = cleaning.clean_bureau_balance(streams.read_arrivals(spark, incoming, schema))
    return _finish(streams.start_append(cleaned, sink, checkpoint, interval is None, interval), interval)


def clean_bureau_stream(
    spark: SparkSession, incoming: str, schema: T.StructType, sink: str, checkpoint: str, interval: str | None = None
):
    """Fill arriving bureau rows and append them to the table at ``sink``."""
    cleaned = cleaning.clean_bureau(streams.read_arrivals(spark, incoming, schema))
    return _finish(streams.start_append(cleaned, sink, checkpoint, interval is None, interval), interval)


def dedup_applications_stream(
    spark: SparkSession, incoming: str, schema: T.StructType, log: str, checkpoint: str, interval: str | None = None
):
    """Keep the earliest arrived row per applicant; later-arriving earlier rows take over."""
    stream = streams.read_arrivals(spark, incoming, schema).select(ROW_ORDER, R.APPLICANT_KEY)
    query = streams.start_keep_first(stream, [R.APPLICANT_KEY], ROW_ORDER, log, checkpoint, interval is None, interval)
    return _finish(query, interval)


def read_dedup_applications(spark: SparkSession, log: str) -> DataFrame:
    return streams.read_keep_first(spark, log, [R.APPLICANT_KEY], [ROW_ORDER, R.APPLICANT_KEY])


def clean_application_test_stream(
    spark: SparkSession,
    caps: Mapping[str, float],
    incoming: str,
    schema: T.StructType,
    log: str,
    checkpoint: str,
    interval: str | None = None,
):
    """Clean arriving test rows with fixed training caps, keeping the earliest row per applicant.

    Row-wise steps (gender, sentinel, caps) run as rows arrive; the kept row per
    applicant lives in the state store; zero-filling, which would merge a
    missing id with id 0, is applied when the result is read.
    """
    stream = streams.read_arrivals(spark, incoming, schema)
    prepared = clean.apply_caps(cleaning.prepare_application(stream), caps)
    query = streams.start_keep_first(prepared, [R.APPLICANT_KEY], ROW_ORDER, log, checkpoint, interval is None, interval)
    return _finish(query, interval)


def read_clean_application_test(spark: SparkSession, log: str, schema: T.StructType) -> DataFrame:
    columns = [f.name for f in schema.fields if f.name != ROW_ORDER] + [R.NOT_EMPLOYED_FLAG]
    kept = streams.read_keep_first(spark, log, [R.APPLICANT_KEY], columns)
    return clean.fill_numeric(kept, 0)


def missing_report_stream(
    spark: SparkSession,
    incoming: str,
    schema: T.StructType,
    log: str,
    checkpoint: str,
    interval: str | None = None,
):
    """Keep the per-column missing counts of one table current as rows arrive."""
    stream = streams.read_arrivals(spark, incoming, schema)
    aggs = quality.missing_count_aggs(stream, data_columns(stream))
    return _finish(streams.start_running_aggregate(stream, aggs, log, checkpoint, interval is None, interval), interval)


def read_missing_report(spark: SparkSession, log: str, schema: T.StructType, table_name: str) -> DataFrame:
    columns = [f.name for f in schema.fields if f.name != ROW_ORDER]
    return quality.finish_missing_report(streams.read_latest(spark, log), columns, table_name)


def invalid_categories_stream(
    spark: SparkSession,
    rules: Mapping[str, Sequence[str]],
    incoming: str,
    schema: T.StructType,
    log: str,
    checkpoint: str,
    interval: str | None = None,
):
    """Keep the invalid-category counts of one table current as rows arrive."""
    stream = streams.read_arrivals(spark, incoming, schema)
    checked = quality.checked_columns(stream, {c: a for c, a in rules.items() if a})
    aggs = quality.invalid_count_aggs(checked) or [F.count(F.lit(1)).alias("__rows")]
    return _finish(streams.start_running_aggregate(stream, aggs, log, checkpoint, interval is None, interval), interval)


def read_invalid_categories(
    spark: SparkSession, log: str, rules: Mapping[str, Sequence[str]], schema: T.StructType, table_name: str
) -> DataFrame:
    checked = [c for c, a in rules.items() if a and c in schema.fieldNames()]
    if not checked:
        return spark.createDataFrame([], quality.INVALID_SCHEMA)
    return quality.finish_invalid_categories(streams.read_latest(spark, log), checked, table_name)


def stage_arrivals(
    spark: SparkSession,
    incoming: Mapping[str, str],
    schemas: Mapping[str, T.StructType],
    run_dir: str,
    interval: str | None = None,
) -> list:
    """Append the arriving raw rows of every table to the run's raw zone (exactly once)."""
    queries = []
    for name, path in incoming.items():
        stream = streams.read_arrivals(spark, path, schemas[name])
        query = streams.start_append(
            stream,
            staging.zone_path(run_dir, "raw", name),
            f"{run_dir}/checkpoints/raw_{name}",
            interval is None,
            interval,
        )
        queries.append(_finish(query, interval))
    return queries


ROW_WISE_CLEANING = {R.BUREAU: cleaning.clean_bureau, R.BUREAU_BALANCE: cleaning.clean_bureau_balance}


def append_cleaned_to_warehouse(
    spark: SparkSession,
    incoming: Mapping[str, str],
    schemas: Mapping[str, T.StructType],
    run_dir: str,
    target: warehouse.CatalogTarget,
    interval: str | None = None,
) -> list:
    """Clean arriving rows of the row-wise tables and append them to their warehouse tables.

    Each table is the folder of a file sink, exposed as a catalog table over
    that folder; Spark reads such a folder through the sink's commit log, so
    readers see whole committed micro-batches only, and a restart neither
    loses nor repeats rows.
    """
    warehouse.ensure_namespace(spark, target)
    queries = []
    for name, path in incoming.items():
        cleaned = ROW_WISE_CLEANING[name](streams.read_arrivals(spark, path, schemas[name]))
        location = f"{target.location}/{name}"
        query = streams.start_append(cleaned, location, f"{run_dir}/checkpoints/wh_{name}", interval is None, interval)
        queries.append(_finish(query, interval))
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cleaned.schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {target.table(name)} ({columns}) USING parquet LOCATION '{location}'")
        # The session caches a table's file listing; new committed batches need a refresh.
        spark.catalog.refreshTable(target.table(name))
    return queries


def refresh_keyed_tables(
    spark: SparkSession, run_dir: str, target, names: Sequence[str] = (R.TRAIN, R.TEST)
) -> dict[str, tuple[int, int, int]]:
    """Recompute the application tables from the raw zone and replace them in the warehouse.

    Returns ``{table: (rows_raw, rows_clean, rows_loaded)}``.
    """
    raw = staging.read_zone(spark, run_dir, "raw", names)
    transformed = {t: (n_raw, n_clean) for t, n_raw, n_clean, _c in refresh.transform_tables(spark, raw, run_dir)}
    cleaned = staging.read_zone(spark, run_dir, "transformed", names)
    out = {}
    for name in names:
        warehouse.load_replace(cleaned[name], target, name)
        out[name] = (*transformed[name], warehouse.read_table(spark, target, name).count())
    return out


def continuous_refresh(
    spark: SparkSession,
    incoming: Mapping[str, str],
    schemas: Mapping[str, T.StructType],
    run_dir: str,
    target: warehouse.CatalogTarget,
) -> DataFrame:
    """Bring the warehouse up to date with every row arrived so far; counts per table.

    Row-wise tables are appended incrementally (each raw row is cleaned once);
    the application tables, whose caps and kept rows depend on all training
    rows, are recomputed from the raw zone and replaced.
    """
    keyed = {n: p for n, p in incoming.items() if n not in ROW_WISE_CLEANING}
    row_wise = {n: p for n, p in incoming.items() if n in ROW_WISE_CLEANING}
    stage_arrivals(spark, keyed, schemas, run_dir)
    append_cleaned_to_warehouse(spark, row_wise, schemas, run_dir, target)
    counts = refresh_keyed_tables(spark, run_dir, target, list(keyed))
    for name in row_wise:
        n_raw = spark.read.parquet(incoming[name]).count()
        n_loaded = warehouse.read_table(spark, target, name).count()
        counts[name] = (n_raw, n_loaded, n_loaded)
    rows = [(t, *counts[t]) for t in R.SOURCE_TABLES if t in counts]
    return spark.createDataFrame(rows, refresh.REFRESH_SCHEMA)
