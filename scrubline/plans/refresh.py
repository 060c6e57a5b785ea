"""The refresh pipeline: stage, clean, load, verify, optionally audit.

One run works in its own folder (``run_dir``): ``raw/`` and ``transformed/``
zones and ``reports/``. Every input is checked before anything is written, all
staging finishes before the warehouse is touched, and warehouse tables are
replaced, so a rerun after a stop reaches the same warehouse as one clean run.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.concurrent import concurrent_map
from scrubline.operators import keys, quality
from scrubline.plans import cleaning
from scrubline.plans import recipes as R
from scrubline.sources import staging, warehouse
from scrubline.sources.tables import TableSpec, require_paths

TRANSFORM_SCHEMA = "table_name string, rows_raw bigint, rows_clean bigint, n_cols_clean bigint"
REFRESH_SCHEMA = "table_name string, rows_raw bigint, rows_clean bigint, rows_loaded bigint"
KEYED_SCHEMA = "table_name string, rows_clean bigint, rows_repeated bigint, rows_quarantined bigint, rows_loaded bigint"
AUDITED_SCHEMA = (
    "table_name string, rows_raw bigint, rows_clean bigint, rows_loaded bigint, "
    "n_quality_warnings bigint, n_key_violations bigint"
)


def clean_all(raw: Mapping[str, DataFrame]) -> tuple[dict[str, DataFrame], dict[str, float]]:
    """Clean the given tables: training first, so its caps serve the test table.

    Any subset of the four tables may be given, but the test table needs the
    training table, whose caps it reuses.
    """
    if R.TEST in raw and R.TRAIN not in raw:
        raise ValueError("cleaning the test table needs the training table for its caps")
    caps: dict[str, float] = {}
    cleaned: dict[str, DataFrame] = {}
    if R.TRAIN in raw:
        cleaned[R.TRAIN], caps = cleaning.clean_application_train(raw[R.TRAIN])
    if R.TEST in raw:
        cleaned[R.TEST] = cleaning.clean_application_test(raw[R.TEST], caps)
    if R.BUREAU in raw:
        cleaned[R.BUREAU] = cleaning.clean_bureau(raw[R.BUREAU])
    if R.BUREAU_BALANCE in raw:
        cleaned[R.BUREAU_BALANCE] = cleaning.clean_bureau_balance(raw[R.BUREAU_BALANCE])
    return cleaned, caps


def transform_tables(
    spark: SparkSession, raw: Mapping[str, DataFrame], staging_dir: str
) -> list[tuple[str, int, int, int]]:
    """Clean raw tables into the transformed zone; ``[(table, rows_raw, rows_clean, n_cols_clean)]``.

    The caps are fitted first (on the training table); the four cleaned tables
    are then written side by side. The raw tables are staged Parquet, so their
    row counts come from file footers; cleaned counts are read back the same
    way after each write.
    """
    cleaned, _caps = clean_all(raw)

    def write(name: str) -> tuple[str, int, int, int]:
        n_clean = staging.write_counted(cleaned[name], staging.zone_path(staging_dir, "transformed", name))
        n_cols = len([c for c in cleaned[name].columns if c != "_row_order"])
        return name, int(raw[name].count()), n_clean, n_cols

    return concurrent_map(write, list(raw))


def transform_staged(spark: SparkSession, staging_dir: str, tables: Sequence[str] = R.SOURCE_TABLES) -> DataFrame:
    """Clean the staged raw tables into the transformed zone and report rows before and after."""
    raw = staging.read_zone(spark, staging_dir, "raw", tables)
    return spark.createDataFrame(transform_tables(spark, raw, staging_dir), TRANSFORM_SCHEMA)


def _write_report(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def full_refresh(
    spark: SparkSession,
    specs: Sequence[TableSpec],
    run_dir: str,
    target,
    audit: bool = False,
    rules: Mapping[str, Mapping[str, Sequence[str]]] | None = None,
    batch_rows: int = R.LOAD_BATCH_ROWS,
) -> DataFrame:
    """Extract, clean and reload the warehouse; one row per table with its row counts.

    With ``audit`` the quality suite runs on the raw zone before cleaning and
    the key check on the loaded tables after loading; both are written under
    ``run_dir/reports`` and counted per table. Findings never stop the load.
    """
    require_paths(spark, specs)
    names = [s.name for s in specs]
    staged = {r["table_name"]: r["n_rows"] for r in staging.extract_to_staging(spark, specs, run_dir).collect()}
    raw = staging.read_zone(spark, run_dir, "raw", names)

    warnings: dict[str, int] = {}
    if audit:
        suite = _write_report(quality.quality_suite(raw, rules or {}), f"{run_dir}/reports/quality_suite")
        warnings = {
            r["table_name"]: r["n"]
            for r in suite.filter(F.col("severity") == "warning").groupBy("table_name").agg(F.count("*").alias("n")).collect()
        }

    transformed = {t: (n_raw, n_clean) for t, n_raw, n_clean, _c in transform_tables(spark, raw, run_dir)}
    cleaned = staging.read_zone(spark, run_dir, "transformed", names)
    loaded = {r["table_name"]: r["n_rows"] for r in warehouse.warehouse_reload(spark, cleaned, target, batch_rows).collect()}

    rows = [(t, staged[t], transformed[t][1], loaded[t]) for t in names]
    if not audit:
        return spark.createDataFrame(rows, REFRESH_SCHEMA)

    key_frames = [
        keys.primary_key_violations(warehouse.read_table(spark, target, spec.table), spec.table, list(spec.columns))
        for spec in R.PRIMARY_KEYS
        if spec.table in names
    ]
    key_report = key_frames[0]
    for frame in key_frames[1:]:
        key_report = key_report.unionByName(frame)
    key_report = _write_report(key_report, f"{run_dir}/reports/key_check")
    violations = {r["table_name"]: r["n"] for r in key_report.groupBy("table_name").agg(F.count("*").alias("n")).collect()}
    audited = [(*row, warnings.get(row[0], 0), violations.get(row[0], 0)) for row in rows]
    return spark.createDataFrame(audited, AUDITED_SCHEMA)


def keyed_load(spark: SparkSession, cleaned: Mapping[str, DataFrame], run_dir: str, target) -> DataFrame:
    """Load cleaned tables so that their declared keys hold; ``(table_name, rows_clean, rows_repeated, rows_quarantined, rows_loaded)``.

    Of equal rows one stays. Rows with a missing key part, and all rows that share their key with another one, go to
    ``<table>_quarantine`` with all their columns; which of them is right is not decided here. The others replace the
    table.
    """
    warehouse.ensure_namespace(spark, target)
    declared = {spec.table: list(spec.columns) for spec in R.PRIMARY_KEYS}

    def settle(name: str) -> tuple[DataFrame, DataFrame, int, int]:
        """Rows to load, rows to set aside, all rows, repeats."""
        df, key = cleaned[name], declared[name]
        path = staging.zone_path(run_dir, "marked", name)
        keys.shared_keys(df, key).write.parquet(path)
        rows = spark.read.parquet(path)
        alone, shared = (rows.where(c).drop("__shared") for c in ("NOT __shared", "__shared"))
        path = staging.zone_path(run_dir, "distinct", name)
        keys.broken_keys(shared.distinct(), key).write.parquet(path)
        distinct = spark.read.parquet(path)
        whole, broken = (distinct.where(c).drop("__broken") for c in ("NOT __broken", "__broken"))
        return alone.unionByName(whole), broken, rows.count(), shared.count() - distinct.count()

    settled = dict(zip(cleaned, concurrent_map(settle, cleaned), strict=True))
    tables: dict[str, DataFrame] = {}
    for name, (whole, broken, _, _) in settled.items():
        tables |= {name: whole, f"{name}_quarantine": broken}
    loaded = {r["table_name"]: r["n_rows"] for r in warehouse.warehouse_reload(spark, tables, target).collect()}
    rows = [(name, n, repeats, loaded[f"{name}_quarantine"], loaded[name]) for name, (_, _, n, repeats) in settled.items()]
    return spark.createDataFrame(rows, KEYED_SCHEMA)


def csv_full_refresh(spark: SparkSession, files, run_dir: str, target) -> DataFrame:
    """The refresh from incoming CSV files: parse, stage, clean with the recipes, load.

    Files of the same table are combined (columns a file lacks are NULL), the
    cleaning recipes skip steps whose columns are absent, and the warehouse
    tables are replaced. One row per table: ``(table_name, rows_raw, rows_clean, rows_loaded)``.
    """
    manifest, staged = staging.extract_csv_files(spark, files, run_dir)
    counts = {r["file_id"]: r["n_records"] for r in manifest.collect()}
    tables = staging.combine_files_by_table(spark, files, staged, counts)
    names = [t for t in R.SOURCE_TABLES if t in tables] + [t for t in tables if t not in R.SOURCE_TABLES]
    raw = {t: tables[t] for t in names}
    known = [t for t in names if t in R.SOURCE_TABLES]
    if set(known) != set(R.SOURCE_TABLES):
        missing = sorted(set(R.SOURCE_TABLES) - set(known))
        raise FileNotFoundError(f"no incoming file for tables: {', '.join(missing)}")
    for name in known:
        staging.write_counted(raw[name], staging.zone_path(run_dir, "raw", name))
    staged_raw = staging.read_zone(spark, run_dir, "raw", known)
    transformed = {t: (n_raw, n_clean) for t, n_raw, n_clean, _c in transform_tables(spark, staged_raw, run_dir)}
    cleaned = staging.read_zone(spark, run_dir, "transformed", known)
    loaded = {r["table_name"]: r["n_rows"] for r in warehouse.warehouse_reload(spark, cleaned, target).collect()}
    rows = [(t, transformed[t][0], transformed[t][1], loaded[t]) for t in known]
    return spark.createDataFrame(rows, REFRESH_SCHEMA)


def warehouse_contents(spark: SparkSession, target, names: Sequence[str]) -> DataFrame:
    """``(table_name, n_rows, n_distinct_rows)`` of warehouse tables, read back."""
    rows = []
    for name in names:
        df = warehouse.read_table(spark, target, name)
        counts = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n")).agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("distinct")
        ).first()
        rows.append((name, int(counts["rows"]), int(counts["distinct"])))
    return spark.createDataFrame(rows, "table_name string, n_rows bigint, n_distinct_rows bigint")
