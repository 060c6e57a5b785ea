"""Locating and reading source tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from scrubline.concurrent import concurrent_map


@dataclass(frozen=True)
class TableSpec:
    """A named source table and where its Parquet data lives."""

    name: str
    path: str


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def specs_in(folder: str, names: Iterable[str]) -> list[TableSpec]:
    """Specs for tables stored as ``<folder>/<name>.parquet``."""
    return [TableSpec(n, table_path(folder, n)) for n in names]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


@lru_cache(maxsize=1)
def _path_class(jvm):
    """Hadoop's path class; finding it by its package takes longer than most uses of it."""
    return jvm.org.apache.hadoop.fs.Path


def hadoop_path(spark: SparkSession, path: str):
    """``path`` as a Hadoop path, and its file system."""
    where = _path_class(spark.sparkContext._jvm)(path)
    return where, where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on its (Hadoop-compatible) file system."""
    where, fs = hadoop_path(spark, path)
    return bool(fs.exists(where))


def missing_paths(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Those of ``paths`` that do not exist; many are looked up side by side."""
    paths = list(paths)
    found = concurrent_map(lambda path: path_exists(spark, path), paths)
    return [path for path, there in zip(paths, found, strict=True) if not there]


def move_folder(spark: SparkSession, path: str, target: str) -> None:
    """Give the folder ``path`` the new name ``target``, which must be free."""
    (source, fs), (goal, _) = hadoop_path(spark, path), hadoop_path(spark, target)
    fs.mkdirs(goal.getParent())
    if fs.exists(goal) or not fs.rename(source, goal):
        raise FileExistsError(f"cannot move {path} to {target}")


def require_paths(spark: SparkSession, specs: Iterable[TableSpec]) -> None:
    """Fail before any work when an input is missing."""
    missing = missing_paths(spark, [s.path for s in specs])
    if missing:
        raise FileNotFoundError(f"missing input tables: {', '.join(missing)}")
