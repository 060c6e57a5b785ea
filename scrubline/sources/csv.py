"""CSV scan and sink with the loader's missing-value and typing rules.

Reading
    Files are read by Spark's CSV reader with every column as text: the first
    line is the header, fields are comma-separated, a double-quoted field may
    hold commas, doubled quotes and (with ``multi_line``) line breaks, and
    blank lines are skipped. A field is then missing when it is empty or is
    exactly one of :data:`MISSING_TOKENS`; every other text is kept exactly,
    spaces, case and Unicode included.

Typing
    One aggregate over the text columns decides each column's type: bigint
    when every present value is a signed integer, double when every present
    value is a decimal number (or when the file has rows but no present
    value), boolean for the words true/false in three spellings, else string.
    Dates stay text, and so do codes like ``5F`` or ``Y``/``N`` flags.

Order
    ``with_file_row_order`` numbers the records of each file 1, 2, 3... in
    file order without a global sort: rows are tagged with their file split
    and position inside it, and per-split row counts give each split's offset.

Writing
    :func:`write_csv` writes a headed CSV folder (one header per part file),
    no index column, missing values as empty fields, quotes doubled, and
    leading or trailing spaces kept.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrubline.concurrent import concurrent_map
from scrubline.sources.tables import hadoop_path

# Texts read as missing, besides the empty field (the loader's standard list).
MISSING_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Spellings read as booleans.
TRUE_WORDS = ("True", "TRUE", "true")
FALSE_WORDS = ("False", "FALSE", "false")

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

_TYPE_NAMES = {"bigint": T.LongType(), "double": T.DoubleType(), "boolean": T.BooleanType(), "string": T.StringType()}


def _reader(spark: SparkSession, multi_line: bool):
    return (
        spark.read.option("header", True)
        .option("multiLine", multi_line)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("inferSchema", False)
    )


def tag_file_rows(df: DataFrame) -> DataFrame:
    """Tag rows straight from a file scan with their file, split and position."""
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__id"),
    )


def number_tagged_rows(tagged: DataFrame, column: str = "_row_order") -> DataFrame:
    """Turn :func:`tag_file_rows` tags into a 1-based record number per file.

    Only the per-split counts (one row per file split) are ordered; no window
    spans a whole file.
    """
    splits = tagged.groupBy("__file", "__block").agg(
        F.min("__id").alias("__first"), F.count(F.lit(1)).alias("__n")
    )
    earlier = Window.partitionBy("__file").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("__offset", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
    numbered = tagged.join(offsets.drop("__n"), ["__file", "__block"])
    order = (F.col("__offset") + (F.col("__id") - F.col("__first")) + F.lit(1)).cast("long")
    return numbered.withColumn(column, order).drop("__file", "__block", "__id", "__first", "__offset")


def with_file_row_order(df: DataFrame, column: str = "_row_order") -> DataFrame:
    """Add a 1-based record number per source file, in file order.

    ``df`` must come straight from a file scan. The scan is evaluated twice
    (counts, then rows); :func:`read_csv_files` with ``text_path`` avoids that by persisting the tags.
    """
    return number_tagged_rows(tag_file_rows(df), column)


def _scanned_names(spark: SparkSession, path: str) -> list[str]:
    """The names by which a scan of ``path`` calls its files."""
    where, fs = hadoop_path(spark, path)
    return [status.getPath().toUri().toString() for status in fs.listStatus(where)]


def _one_slash(name: Column) -> Column:
    """Local files are named with one slash or three."""
    return F.regexp_replace(name, "^file:/+", "file:/")


def _files_by_header(spark: SparkSession, files: Mapping[int, str], names: DataFrame) -> list[list[int]]:
    """The ids of files with equal first lines, which can be read together; lines that end within quotes stay alone."""
    lines = spark.read.text(list(files.values())).select(
        _one_slash(F.col("_metadata.file_path")).alias("__file"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("at"),
        "value",
    )
    first = lines.where("value <> ''").groupBy("__file").agg(F.min_by("value", "at").alias("line"))
    found = names.join(first, "__file", "left").groupBy("_file_id").agg(F.sort_array(F.collect_set("line")).alias("lines"))
    groups: dict[object, list[int]] = {}
    for row in found.collect():
        alone = any(line.count('"') % 2 or not line.strip() for line in row.lines)
        groups.setdefault((*row.lines, row["_file_id"] if alone else None), []).append(row["_file_id"])
    return sorted(sorted(group) for group in groups.values())


def read_csv_files(
    spark: SparkSession, files: Mapping[int, str], multi_line: bool = True, row_order: str | None = "_row_order", text_path: str | None = None
) -> list[tuple[list[int], DataFrame]]:
    """Many CSV files (id to path) as text with their id in ``_file_id``: one DataFrame, and its files' ids, per header.

    So the number of Spark jobs depends on the different headers and not on
    the files. With ``text_path``, each CSV is parsed once into a Parquet copy
    of its text there. The copy keeps every field as read (missing tokens
    become NULL on reading it back), so typing and loading work from Parquet
    instead of parsing the CSV again, and the row numbers cannot change if a
    task is recomputed.
    """
    if not files:
        return []
    scanned = concurrent_map(lambda path: _scanned_names(spark, path), files.values())
    found = [(name, file_id) for file_id, listed in zip(files, scanned, strict=True) for name in listed]
    names = spark.createDataFrame(found, "__file string, _file_id bigint").withColumn("__file", _one_slash(F.col("__file")))
    out = []
    for number, group in enumerate(_files_by_header(spark, files, names)):
        raw = _reader(spark, multi_line).csv([files[file_id] for file_id in group])
        header = list(raw.columns)
        tagged = tag_file_rows(raw)
        if text_path:
            tagged.write.mode("overwrite").parquet(f"{text_path}/{number}")
            tagged = spark.read.parquet(f"{text_path}/{number}")
        tagged = tagged.withColumn("__file", _one_slash(F.col("__file"))).join(F.broadcast(names), "__file")
        text = number_tagged_rows(tagged, row_order) if row_order else tagged.drop("__file", "__block", "__id")
        out.append((group, null_missing_tokens(text, header)))
    return out


def null_missing_tokens(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Empty fields and the standard missing tokens become NULL; other text is kept."""
    columns = columns if columns is not None else [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    tokens = list(MISSING_TOKENS)
    updates = {c: F.when((F.col(c) == F.lit("")) | F.col(c).isin(tokens), F.lit(None)).otherwise(F.col(c)) for c in columns}
    return df.withColumns(updates) if updates else df


def read_csv_text(
    spark: SparkSession, path: str, multi_line: bool = True, row_order: str | None = "_row_order"
) -> DataFrame:
    """A CSV file or folder as text columns with missing values as NULL.

    With ``row_order`` set, a 1-based record number in file order is added.
    ``multi_line`` allows quoted line breaks; it reads each file in one task,
    so turn it off for large files known to have none (they are then split).
    """
    raw = _reader(spark, multi_line).csv(path)
    header = list(raw.columns)
    if row_order:
        raw = with_file_row_order(raw, row_order)
    return null_missing_tokens(raw, header)


def infer_types(df: DataFrame, columns: list[str] | None = None, files: list[int] | None = None) -> DataFrame:
    """``(column_name, inferred_type, n_missing)`` per text column, from one aggregate.

    With ``files``, each of these ids in ``_file_id`` is typed by itself and named in a first column ``file_id``.

    Whole numbers are ``bigint`` where all fit 64 bits; otherwise the column
    stays text, because a double would change their last digits.
    """
    columns = columns if columns is not None else [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    spark = df.sparkSession
    if not columns:
        named = "file_id bigint, " if files is not None else ""
        return spark.createDataFrame([], f"{named}column_name string, inferred_type string, n_missing bigint")
    words = list(TRUE_WORDS + FALSE_WORDS)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(columns):
        v = F.col(c)
        whole = v.rlike(INTEGER_PATTERN)
        aggs += [
            F.count(v).alias(f"p{i}"),
            F.count_if(v.isNotNull() & ~whole).alias(f"i{i}"),
            F.count_if(whole & v.try_cast("bigint").isNull()).alias(f"o{i}"),
            F.count_if(v.isNotNull() & ~v.rlike(DECIMAL_PATTERN)).alias(f"d{i}"),
            F.count_if(v.isNotNull() & ~v.isin(words)).alias(f"b{i}"),
        ]
    if files is None:
        one = df.agg(*aggs)
    else:
        # Files without records have no group of their own.
        listed = spark.createDataFrame([(f,) for f in files], "_file_id bigint")
        one = listed.join(df.groupBy("_file_id").agg(*aggs), "_file_id", "left").fillna(0)
    structs = []
    for i, c in enumerate(columns):
        rows, present = F.col("__rows"), F.col(f"p{i}")
        kind = (
            F.when(rows == 0, "string")
            .when(present == 0, "double")
            .when((F.col(f"i{i}") == 0) & (F.col(f"o{i}") == 0), "bigint")
            .when(F.col(f"i{i}") == 0, "string")
            .when(F.col(f"d{i}") == 0, "double")
            .when(F.col(f"b{i}") == 0, "boolean")
            .otherwise("string")
        )
        structs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                kind.alias("inferred_type"),
                (rows - present).cast("long").alias("n_missing"),
            )
        )
    own = [] if files is None else [F.col("_file_id").alias("file_id")]
    return one.select(*own, F.inline(F.array(*structs)))


def apply_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast text columns to the given type names (bigint, double, boolean, string)."""
    updates = {c: F.col(c).cast(_TYPE_NAMES[t]) for c, t in types.items() if c in df.columns and t != "string"}
    return df.withColumns(updates) if updates else df


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    multi_line: bool = True,
    row_order: str | None = "_row_order",
) -> DataFrame:
    """Read a headed CSV with the loader's rules: missing tokens, then types.

    With ``schema``, columns are cast to its types (and ordered as it orders
    them); otherwise each column's type is inferred with one aggregate over
    the file's values.
    """
    text = read_csv_text(spark, path, multi_line, row_order)
    data = [c for c in text.columns if c != row_order]
    if schema is not None:
        cast = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields if f.name in data]
        return text.select(*cast, *([row_order] if row_order else []))
    types = {r["column_name"]: r["inferred_type"] for r in infer_types(text, data).collect()}
    return apply_types(text, types)


def records_long(df: DataFrame, record_no: str = "_row_order") -> DataFrame:
    """One row per record and header column of :func:`read_csv_files`: ``(file_id, record_no, column_name, value)``."""
    data = [c for c in df.columns if c not in ("_file_id", record_no)]
    spark = df.sparkSession
    if not data:
        return spark.createDataFrame([], "file_id bigint, record_no bigint, column_name string, value string")
    long = df.unpivot(ids=["_file_id", record_no], values=data, variableColumnName="column_name", valueColumnName="value")
    return long.select(F.col("_file_id").alias("file_id"), F.col(record_no).alias("record_no"), "column_name", "value")


def write_csv(df: DataFrame, path: str, max_records_per_file: int | None = None) -> None:
    """Overwrite ``path`` with a headed CSV folder; NULL becomes an empty field."""
    writer = (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
    )
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    writer.csv(path)
