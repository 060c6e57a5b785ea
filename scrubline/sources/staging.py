"""Raw and transformed staging zones.

A run stages its inputs under its own folder, so reruns never read a stopped
run's partial files. Zones hold Parquet, so types survive between steps, and
each table keeps its row-order column until the warehouse load.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.concurrent import concurrent_map
from scrubline.sources import csv as csv_source
from scrubline.sources.tables import TableSpec, missing_paths, move_folder, path_exists, require_paths

MANIFEST_SCHEMA = "table_name string, n_rows bigint, n_cols bigint"
CSV_MANIFEST_SCHEMA = "file_id bigint, file_name string, n_records bigint, n_cols bigint"


def zone_path(staging_dir: str, zone: str, table: str) -> str:
    return f"{staging_dir.rstrip('/')}/{zone}/{table}"


def write_counted(df: DataFrame, path: str) -> int:
    """Overwrite ``path`` with ``df`` as Parquet and return the rows written.

    The count is read back from the written files' footers, which Parquet
    answers without scanning the data.
    """
    df.write.mode("overwrite").parquet(path)
    return int(df.sparkSession.read.parquet(path).count())


def read_zone(spark: SparkSession, staging_dir: str, zone: str, tables: Sequence[str]) -> dict[str, DataFrame]:
    """Read staged tables, failing before any work if one is missing."""
    paths = {t: zone_path(staging_dir, zone, t) for t in tables}
    missing = missing_paths(spark, paths.values())
    if missing:
        raise FileNotFoundError(f"missing staged tables: {', '.join(missing)}")
    return {t: spark.read.parquet(p) for t, p in paths.items()}


def extract_to_staging(spark: SparkSession, specs: Sequence[TableSpec], staging_dir: str) -> DataFrame:
    """Copy each source table unchanged into the raw zone; ``(table_name, n_rows, n_cols)``.

    Every input is checked before anything is written; the tables are then
    copied side by side. Columns are counted as written, the row-order column
    included.
    """
    require_paths(spark, specs)

    def copy(spec: TableSpec) -> tuple[str, int, int]:
        df = spark.read.parquet(spec.path)
        return spec.name, write_counted(df, zone_path(staging_dir, "raw", spec.name)), len(df.columns)

    return spark.createDataFrame(concurrent_map(copy, specs), MANIFEST_SCHEMA)


@dataclass(frozen=True)
class CsvFile:
    """One incoming CSV file: its id, its name and where it is."""

    file_id: int
    file_name: str
    path: str

    @property
    def table_name(self) -> str:
        return self.file_name[:-4] if self.file_name.lower().endswith(".csv") else self.file_name


def extract_csv_files(
    spark: SparkSession, files: Sequence[CsvFile], staging_dir: str, multi_line: bool = True
) -> tuple[DataFrame, list[tuple[list[int], DataFrame]]]:
    """Read each incoming CSV with the loader's rules into its own raw-zone table.

    Each file is parsed once into a Parquet copy of its text, from which its
    raw-zone table ``raw/<file_id>`` is written: the header's columns as text,
    with missing values as NULL. Files with the same header are parsed, and
    their tables written, by one job; the tables then take their places side by
    side. Types are decided later, for all files
    of a table together. Returns the manifest
    ``(file_id, file_name, n_records, n_cols)`` and the staged text, as
    ``csv.read_csv_files`` gives it. All files are checked before anything is
    read.
    """
    missing = missing_paths(spark, [f.path for f in files])
    if missing:
        raise FileNotFoundError(f"missing CSV files: {', '.join(missing)}")

    texts = csv_source.read_csv_files(
        spark, {f.file_id: f.path for f in files}, multi_line, text_path=zone_path(staging_dir, "raw_text", "files")
    )

    def stage(group: tuple[int, tuple[list[int], DataFrame]]) -> dict[int, tuple[int, int]]:
        number, (ids, text) = group
        header = [c for c in text.columns if c not in ("_file_id", "_row_order")]
        together = zone_path(staging_dir, "raw_files", str(number))
        counts = {r["_file_id"]: r["count"] for r in text.groupBy("_file_id").count().collect()}
        if counts:
            text.drop("_row_order").write.mode("overwrite").partitionBy("_file_id").parquet(together)

        def place(file_id: int) -> None:
            own, target = f"{together}/_file_id={file_id}", zone_path(staging_dir, "raw", str(file_id))
            if file_id not in counts:
                spark.createDataFrame([], text.select(header).schema).write.mode("overwrite").parquet(target)
            elif path_exists(spark, target):
                spark.read.parquet(own).write.mode("overwrite").parquet(target)
            else:
                move_folder(spark, own, target)

        concurrent_map(place, ids)
        return {file_id: (counts.get(file_id, 0), len(header)) for file_id in ids}

    sizes = {file_id: size for group in concurrent_map(stage, enumerate(texts)) for file_id, size in group.items()}
    return spark.createDataFrame([(f.file_id, f.file_name, *sizes[f.file_id]) for f in files], CSV_MANIFEST_SCHEMA), texts


def combine_files_by_table(
    spark: SparkSession, files: Iterable[CsvFile], staged: Sequence[tuple[list[int], DataFrame]], counts: dict[int, int]
) -> dict[str, DataFrame]:
    """Union the staged files of each table and type its columns from all their text at once.

    So a file without records decides nothing, and a value keeps its spelling
    in a column that another file makes text. The row order runs across files:
    a later file's records follow an earlier file's, so "first" means first
    in the order the files arrived. Columns missing from a file are NULL.
    """
    by_table: dict[str, list[CsvFile]] = {}
    for f in sorted(files, key=lambda f: f.file_id):
        by_table.setdefault(f.table_name, []).append(f)
    tables = {}
    for name, group in by_table.items():
        offset, offsets = 0, {}
        for f in group:
            offsets[f.file_id] = offset
            offset += counts[f.file_id]
        parts = []
        for ids, text in staged:
            own = [(file_id, offsets[file_id]) for file_id in ids if file_id in offsets]
            if own:
                placed = text.join(F.broadcast(spark.createDataFrame(own, "_file_id bigint, __offset bigint")), "_file_id")
                parts.append(placed.withColumn("_row_order", F.col("_row_order") + F.col("__offset")).drop("_file_id", "__offset"))
        combined = parts[0]
        for part in parts[1:]:
            combined = combined.unionByName(part, allowMissingColumns=True)
        data = [c for c in combined.columns if c != "_row_order"]
        types = {r["column_name"]: r["inferred_type"] for r in csv_source.infer_types(combined, data).collect()}
        tables[name] = csv_source.apply_types(combined.select(*data, "_row_order"), types)
    return tables
