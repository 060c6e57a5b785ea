"""Warehouse targets: a catalog namespace (default) or a JDBC database.

Every catalog load writes to a folder of its own and then points the table at
it. A load that fails or is killed leaves the earlier table, and what it left
behind never stands in the way of the next load. Folders of earlier loads are
not deleted here, so a reader of the old table can finish; clear them with the
catalog's own housekeeping.

JDBC loads use Spark's JDBC writer with ``batchsize`` rows per insert batch and
``numPartitions`` concurrent connections. A database must already exist, or be
created by its URL. JDBC appends are not transactional across tasks, so a
refresh overwrites tables and then verifies the counts it reads back.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from scrubline.concurrent import concurrent_map
from scrubline.functions.columns import ROW_ORDER

LOADED_SCHEMA = "table_name string, n_rows bigint"
VERIFY_SCHEMA = "table_name string, present boolean, n_rows bigint"


@dataclass(frozen=True)
class CatalogTarget:
    """Tables in a catalog namespace, optionally created at a given location."""

    namespace: str
    location: str | None = None

    def table(self, name: str) -> str:
        return f"{self.namespace}.{name}"


@dataclass(frozen=True)
class JdbcTarget:
    """Tables in a relational database reached through Spark's JDBC source."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict)
    max_writers: int = 8


def _without_row_order(df: DataFrame) -> DataFrame:
    return df.select(*[c for c in df.columns if c != ROW_ORDER])


def ensure_namespace(spark: SparkSession, target: CatalogTarget) -> None:
    location = f" LOCATION '{target.location}'" if target.location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {target.namespace}{location}")


def table_exists(spark: SparkSession, target: CatalogTarget, name: str) -> bool:
    return bool(spark.catalog.tableExists(target.table(name)))


def _new_folder(spark: SparkSession, target: CatalogTarget, name: str) -> str:
    """A fresh folder for one load of a table, under the namespace's location."""
    location = target.location or spark.catalog.getDatabase(target.namespace).locationUri
    return f"{location.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def _drop(spark: SparkSession, target: CatalogTarget, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {target.table(name)}")


def _register(spark: SparkSession, target: CatalogTarget, name: str, folder: str) -> None:
    spark.catalog.createTable(target.table(name), path=folder, source="parquet")


def replace_tables(tables: Mapping[str, DataFrame], target, batch_rows: int = 10_000) -> None:
    """Replace every table completely; ``tables`` is ordered parents first, and an empty frame still creates its table.

    All data is written before any table is touched, so a load that fails leaves the old tables. Then existing tables
    are dropped, children first, and the new ones take their place, parents first. Database targets replace one table
    after another, in insert batches of ``batch_rows``.
    """
    tables = {name: _without_row_order(df) for name, df in tables.items()}
    if isinstance(target, JdbcTarget):
        for name, df in tables.items():
            writer = df.repartition(target.max_writers).write.mode("overwrite").option("batchsize", int(batch_rows))
            writer.option("truncate", False).jdbc(target.url, name, properties=dict(target.properties))
        return

    def write(name: str) -> str:
        folder = _new_folder(tables[name].sparkSession, target, name)
        tables[name].write.parquet(folder)
        return folder

    folders = dict(zip(tables, concurrent_map(write, tables), strict=True))
    for name in reversed(folders):
        _drop(tables[name].sparkSession, target, name)
    for name, folder in folders.items():
        _register(tables[name].sparkSession, target, name, folder)


def load_replace(df: DataFrame, target, table: str, batch_rows: int = 10_000) -> None:
    """Replace one table completely with ``df``."""
    replace_tables({table: df}, target, batch_rows)


def load_append_batched(
    df: DataFrame, target, table: str, batch_rows: int = 10_000, max_writers: int = 8
) -> None:
    """Append ``df`` in batches of at most ``batch_rows`` rows, creating the table if absent.

    At most ``max_writers`` tasks write at once; the rows are dealt out to them
    after ``df`` is computed, which uses the whole cluster. Catalog appends are
    one committed job: every row lands exactly once or the job fails as a whole.
    """
    df = _without_row_order(df)
    writers = max(1, int(max_writers))
    if isinstance(target, JdbcTarget):
        (
            df.write.mode("append")
            .option("batchsize", int(batch_rows))
            .option("numPartitions", writers)
            .jdbc(target.url, table, properties=dict(target.properties))
        )
        return
    spark = df.sparkSession
    if not table_exists(spark, target, table):
        folder = _new_folder(spark, target, table)
        df.limit(0).write.parquet(folder)
        _register(spark, target, table, folder)
    df.repartition(writers).write.mode("append").option("maxRecordsPerFile", int(batch_rows)).saveAsTable(target.table(table))


def read_table(spark: SparkSession, target, table: str) -> DataFrame:
    if isinstance(target, JdbcTarget):
        return spark.read.jdbc(target.url, table, properties=dict(target.properties))
    return spark.table(target.table(table))


def warehouse_reload(
    spark: SparkSession, tables: Mapping[str, DataFrame], target, batch_rows: int = 10_000
) -> DataFrame:
    """Replace the warehouse tables; ``(table_name, n_rows)`` read back from the target.

    ``tables`` is ordered parents first. The namespace is created if absent;
    tables are loaded without the row-order column.
    """
    if isinstance(target, CatalogTarget):
        ensure_namespace(spark, target)
    replace_tables(tables, target, batch_rows)
    counts = [(name, read_table(spark, target, name).count()) for name in tables]
    return spark.createDataFrame(counts, LOADED_SCHEMA)


def warehouse_verify(spark: SparkSession, target: CatalogTarget, names: Sequence[str]) -> DataFrame:
    """``(table_name, present, n_rows)`` for each expected table; ``n_rows`` is NULL when absent."""
    rows = []
    for name in names:
        present = table_exists(spark, target, name)
        rows.append((name, present, spark.table(target.table(name)).count() if present else None))
    return spark.createDataFrame(rows, VERIFY_SCHEMA)
