"""Keep the cleaned warehouse tables current as raw rows arrive in waves.

After every wave each table equals what a full refresh over all rows arrived so
far would load, but only rows that the wave affects are written:

* Every wave adds one folder of rows to a table. Earlier folders stay as they are.
* An applicant's earliest row may arrive after a later one. The new row then
  names the row that it replaces.
* Amounts are stored uncapped. The tables are views that leave out replaced rows
  and apply the caps of the latest wave, so a moved cap rewrites nothing.

A wave reads its own rows, the keys and amounts of the current table, and the
three amount columns of all training rows, as the caps are exact.

Each wave also stores which rows its users see appear and disappear. A wave
counts once its line is in the ``refresh_progress`` table; what a stopped wave
wrote before that is never read, and the wave can be run again.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from scrubline.concurrent import concurrent_map
from scrubline.functions.columns import ROW_ORDER, missing_value_free
from scrubline.operators import clean
from scrubline.plans import cleaning
from scrubline.plans import recipes as R
from scrubline.sources import warehouse

PROGRESS = "refresh_progress"
WAVE_SCHEMA = "wave bigint, table_name string, rows_arrived bigint, rows_added bigint, rows_removed bigint, rows_total bigint"
PROGRESS_SCHEMA = f"{WAVE_SCHEMA}, folder string, caps map<string,double>"

#: Kept beside an applicant's cleaned row: its raw key, whether it replaces a row, and that row's order.
KEY, REPLACES, REPLACED = "__key", "__replaces", "__replaced"
#: Kept beside a changed row: ``added`` or ``removed``, and how many copies of it.
CHANGE, COPIES = "__change", "__copies"
APPLICATIONS = (R.TRAIN, R.TEST)


def _union_sql(folders: Sequence[str]) -> str:
    return " UNION ALL ".join(f"SELECT * FROM parquet.`{folder}/rows`" for folder in folders)


def _current_sql(table: str, folders: Sequence[str]) -> str:
    """The stored rows of a table that no later row replaces."""
    rows = _union_sql(folders)
    if table not in APPLICATIONS:
        return rows
    replaced = f"SELECT {KEY} AS k, {REPLACED} AS o FROM ({rows}) WHERE {REPLACES}"
    return f"SELECT r.* FROM ({rows}) r LEFT ANTI JOIN ({replaced}) d ON r.{KEY} <=> d.k AND r.{ROW_ORDER} <=> d.o"


def _visible(columns: Sequence[str], caps: Mapping[str, float]) -> list[str]:
    """What users see of stored application rows: amounts capped, then missing ones zero."""
    shown = []
    for name in columns:
        if name in (KEY, REPLACES, REPLACED, ROW_ORDER):
            continue
        value = f"`{name}`"
        if name in R.AMOUNT_CAP_COLUMNS:
            value = f"coalesce({value}, 0D)"
            if name in caps:
                cap = f"CAST('{caps[name]!r}' AS DOUBLE)"
                value = f"CASE WHEN `{name}` > {cap} THEN {cap} ELSE {value} END"
        shown.append(f"{value} AS `{name}`")
    return shown


def _stored_application(raw: DataFrame, table: str) -> DataFrame:
    """The earliest arrived row of each applicant, cleaned except for its amounts."""
    first = clean.dedup_keep_first(raw, [R.APPLICANT_KEY], ROW_ORDER)
    amounts = [c for c in R.AMOUNT_CAP_COLUMNS if c in raw.columns]
    ready = cleaning.prepare_application(first.withColumn(KEY, F.col(R.APPLICANT_KEY)))
    ready = ready.withColumns({c: missing_value_free(ready, c).cast("double") for c in amounts})
    return clean.fill_numeric(ready, 0, exclude=(KEY, *amounts, *((R.LABEL,) if table == R.TRAIN else ())))


def _place(column: str):
    """Row orders as keeping the first row compares them: a missing one comes first."""
    return F.coalesce(F.col(column), F.lit(-(1 << 63)))


def _add_applications(spark: SparkSession, raw: DataFrame, table: str, earlier: Row | None, folders: list[str], folder: str, caps: dict) -> None:
    """Write the applicants' rows that count from now on, and the rows that appear and disappear by them or by moved caps."""
    arrived = _stored_application(raw, table)
    if earlier is None:
        arrived.withColumns({REPLACES: F.lit(False), REPLACED: F.lit(None).cast("long")}).write.parquet(f"{folder}/rows")
        new = spark.read.parquet(f"{folder}/rows")
        added = new.selectExpr(*_visible(new.columns, caps))
        added.groupBy(*added.columns).agg(F.count("*").alias(COPIES)).withColumn(CHANGE, F.lit("added")).write.parquet(f"{folder}/changes")
        return

    current = spark.sql(_current_sql(table, folders))
    known = current.select(F.col(KEY).alias("__known_key"), F.lit(True).alias(REPLACES), F.col(ROW_ORDER).alias(REPLACED))
    met = arrived.join(known, F.col(KEY).eqNullSafe(F.col("__known_key")), "left").drop("__known_key")
    counts = F.col(REPLACES).isNull() | (_place(ROW_ORDER) < _place(REPLACED))
    met.where(counts).withColumn(REPLACES, F.col(REPLACES).isNotNull()).write.parquet(f"{folder}/rows")
    new = spark.read.parquet(f"{folder}/rows")

    old_caps = dict(earlier.caps)
    # Caps that differ by rounding only change no row.
    shown_caps = {c: old_caps[c] if c in old_caps and math.isclose(cap, old_caps[c], rel_tol=1e-9) else cap for c, cap in caps.items()}
    moved = F.lit(False)
    for name in sorted(old_caps.keys() | shown_caps.keys()):
        before, after = old_caps.get(name, math.inf), shown_caps.get(name, math.inf)
        if before != after and name in current.columns:
            moved |= F.coalesce(F.col(name) > min(before, after), F.lit(False))
    gone = new.where(REPLACES).select(F.col(KEY).alias("__gone_key"), F.col(REPLACED).alias("__gone_order"), F.lit(True).alias("__gone"))
    same = F.col(KEY).eqNullSafe(F.col("__gone_key")) & F.col(ROW_ORDER).eqNullSafe(F.col("__gone_order"))
    touched = current.join(gone, same, "left").where(F.col("__gone").isNotNull() | moved)

    def seen(rows: DataFrame, with_caps: Mapping[str, float], side: int) -> DataFrame:
        return rows.selectExpr(*_visible(new.columns, with_caps), f"{side} AS __side")

    both = seen(touched, old_caps, -1).unionByName(seen(touched.where("__gone IS NULL"), shown_caps, 1)).unionByName(seen(new, shown_caps, 1))
    net = both.groupBy(*[c for c in both.columns if c != "__side"]).agg(F.sum("__side").alias("__net")).where("__net <> 0")
    change = F.when(F.col("__net") > 0, "added").otherwise("removed")
    net.withColumns({COPIES: F.abs("__net"), CHANGE: change}).drop("__net").write.parquet(f"{folder}/changes")


def _progress(spark: SparkSession, target: warehouse.CatalogTarget) -> list[Row]:
    if not warehouse.table_exists(spark, target, PROGRESS):
        return []
    return warehouse.read_table(spark, target, PROGRESS).orderBy("wave").collect()


def refresh_wave(spark: SparkSession, arrived: Mapping[str, DataFrame], state_dir: str, target: warehouse.CatalogTarget) -> DataFrame:
    """Take in one wave of raw rows of the four source tables; one row per table with its counts.

    ``(wave, table_name, rows_arrived, rows_added, rows_removed, rows_total)``: a changed row counts as one removed and
    one added, and rows are compared whole. Waves are numbered from 1. ``state_dir`` and the namespace of ``target``
    belong to these refreshes alone. Waves must not run at the same time, and all bring the same columns.
    """
    warehouse.ensure_namespace(spark, target)
    done = _progress(spark, target)
    latest = {row.table_name: row for row in done}
    wave = 1 + max((row.wave for row in done), default=0)
    root = f"{state_dir}/wave-{wave}-{uuid.uuid4().hex[:12]}"

    folders = {name: [row.folder for row in done if row.table_name == name] for name in R.SOURCE_TABLES}
    train = arrived[R.TRAIN]
    train.select(*[c for c in R.AMOUNT_CAP_COLUMNS if c in train.columns]).write.parquet(f"{root}/{R.TRAIN}/amounts")
    amounts = spark.read.parquet(*[f"{folder}/amounts" for folder in (*folders[R.TRAIN], f"{root}/{R.TRAIN}")])
    caps = cleaning.fit_amount_caps(amounts)

    def add(name: str) -> tuple:
        raw, folder, earlier = arrived[name], f"{root}/{name}", latest.get(name)
        if name in APPLICATIONS:
            _add_applications(spark, raw, name, earlier, folders[name], folder, caps)
            sums = spark.read.parquet(f"{folder}/changes").groupBy(CHANGE).agg(F.sum(COPIES).alias("n")).collect()
            by_change = {row[CHANGE]: row.n for row in sums}
            n_arrived, added, removed = raw.count(), by_change.get("added", 0), by_change.get("removed", 0)
        else:
            # These tables are cleaned row by row, so what arrives is what appears.
            cleaned = cleaning.clean_bureau(raw) if name == R.BUREAU else cleaning.clean_bureau_balance(raw)
            clean.without_row_order(cleaned).write.parquet(f"{folder}/rows")
            n_arrived = added = spark.read.parquet(f"{folder}/rows").count()
            removed = 0
        total = (earlier.rows_total if earlier else 0) + added - removed
        return wave, name, n_arrived, added, removed, total, folder, caps if name in APPLICATIONS else {}

    rows = concurrent_map(add, R.SOURCE_TABLES)
    warehouse.load_append_batched(spark.createDataFrame(rows, PROGRESS_SCHEMA), target, PROGRESS, max_writers=1)
    publish(spark, target)
    return spark.createDataFrame([row[:6] for row in rows], WAVE_SCHEMA)


def publish(spark: SparkSession, target: warehouse.CatalogTarget) -> None:
    """Point the warehouse tables at all waves taken in; needed by itself only after a wave that stopped at its very end."""
    done = _progress(spark, target)
    for name in R.SOURCE_TABLES:
        waves = [row for row in done if row.table_name == name]
        rows = _current_sql(name, [row.folder for row in waves])
        if name in APPLICATIONS:
            columns = spark.read.parquet(f"{waves[-1].folder}/rows").columns
            rows = f"SELECT {', '.join(_visible(columns, waves[-1].caps))} FROM ({rows})"
        spark.sql(f"CREATE OR REPLACE VIEW {target.table(name)} AS {rows}")


def changed_rows(spark: SparkSession, target: warehouse.CatalogTarget, wave: int, table: str) -> DataFrame:
    """The rows of a table that a wave added or removed, with ``__change`` and their number of ``__copies``."""
    (folder,) = (row.folder for row in _progress(spark, target) if (row.wave, row.table_name) == (wave, table))
    if table in APPLICATIONS:
        return spark.read.parquet(f"{folder}/changes")
    return spark.read.parquet(f"{folder}/rows").withColumns({COPIES: F.lit(1).cast("long"), CHANGE: F.lit("added")})
