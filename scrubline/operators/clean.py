"""Cleaning operators: each takes a DataFrame and returns a DataFrame.

They know nothing about any particular table; column names, sentinels and
allow-lists are arguments. Steps whose column is absent are skipped, so a
recipe can run on files that carry only some of the columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrubline.functions.columns import (
    ROW_ORDER,
    data_columns,
    is_float_type,
    missing_value_free,
    numeric_columns,
    typed_fill_literal,
)
from scrubline.operators.quantiles import DEFAULT_ACCURACY, quantile_rows

CAP_SCHEMA = T.StructType(
    [T.StructField("column_name", T.StringType(), False), T.StructField("cap", T.DoubleType(), False)]
)


def fill_category(df: DataFrame, column: str, value: str = "XNA") -> DataFrame:
    """Give missing values of a text column their own level; present values stay."""
    if column not in df.columns:
        return df
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(value)))


def flag_sentinel(df: DataFrame, column: str, sentinel, flag: str) -> DataFrame:
    """Append a 0/1 column marking rows whose value equals ``sentinel``; missing gives 0."""
    if column not in df.columns:
        return df
    marked = F.col(column).eqNullSafe(F.lit(sentinel).cast(df.schema[column].dataType))
    return df.withColumn(flag, marked.cast("long"))


def replace_sentinel(df: DataFrame, column: str, sentinel, value=0) -> DataFrame:
    """Replace ``sentinel`` by ``value`` in one column; missing stays missing."""
    if column not in df.columns:
        return df
    dtype = df.schema[column].dataType
    col = F.col(column)
    return df.withColumn(column, F.when(col == F.lit(sentinel).cast(dtype), F.lit(value).cast(dtype)).otherwise(col))


def flag_and_replace_sentinel(df: DataFrame, column: str, sentinel, flag: str, value=0) -> DataFrame:
    """Flag the sentinel from the raw value, then replace it; the flag comes last."""
    return replace_sentinel(flag_sentinel(df, column, sentinel, flag), column, sentinel, value)


def fit_quantile_caps(
    df: DataFrame,
    columns: Sequence[str],
    q: float = 0.99,
    method: str = "exact",
    accuracy: int = DEFAULT_ACCURACY,
) -> dict[str, float]:
    """Learn an upper cap per column as its ``q`` quantile.

    Absent columns and columns without a non-missing value get no cap. The caps
    are fitted state: a few doubles, computed once and reused on other tables.
    """
    present = [c for c in columns if c in df.columns]
    rows = quantile_rows(df, present, [q], method=method, accuracy=accuracy)
    return {name: value for name, _p, value, n in rows if n > 0 and value is not None}


def caps_frame(df_or_spark, caps: Mapping[str, float]) -> DataFrame:
    """Caps as a DataFrame ``(column_name, cap)`` in the given column order."""
    spark = getattr(df_or_spark, "sparkSession", df_or_spark)
    return spark.createDataFrame([(k, float(v)) for k, v in caps.items()], CAP_SCHEMA)


def apply_caps(df: DataFrame, caps: Mapping[str, float]) -> DataFrame:
    """Cap columns from above with caps learned elsewhere; missing stays missing.

    ``least`` is not used: it skips NULL and would turn a missing value into the
    cap. NaN is kept as NaN (it is missing, and is filled later like NULL).
    Capped columns come out as double, as a quantile is a double.
    """
    updates: dict[str, Column] = {}
    for name, cap in caps.items():
        if name not in df.columns:
            continue
        raw = F.col(name)
        value = missing_value_free(df, name).cast("double")
        capped = F.when(value > F.lit(float(cap)), F.lit(float(cap))).otherwise(raw.cast("double"))
        updates[name] = capped
    return df.withColumns(updates) if updates else df


def winsorize_upper(
    df: DataFrame, columns: Sequence[str], q: float = 0.99, method: str = "exact"
) -> tuple[DataFrame, dict[str, float]]:
    """Cap a table at its own ``q`` quantiles, upper side only; returns the caps too."""
    caps = fit_quantile_caps(df, columns, q, method=method)
    return apply_caps(df, caps), caps


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order: str = ROW_ORDER) -> DataFrame:
    """Keep, per key, the whole row with the smallest ``order``.

    Missing keys are equal to each other, so all rows with a missing key form
    one group. The plan is a ``row_number() == 1`` window, which Spark turns
    into a WindowGroupLimit on both sides of the shuffle: each map task already
    sends at most one row per key, so a key holding a third of the table costs
    no more than any other.
    """
    for key in keys:
        if key not in df.columns:
            raise ValueError(f"deduplication key {key!r} is missing")
    window = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    return df.withColumn("__rank", F.row_number().over(window)).filter(F.col("__rank") == 1).drop("__rank")


def duplicate_drop_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(rows_before, rows_after, rows_dropped)`` of :func:`dedup_keep_first`.

    One partial aggregate by key (hot keys collapse map-side), then a global sum.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    totals = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows_before"),
        F.count(F.lit(1)).cast("long").alias("rows_after"),
    )
    return totals.withColumn("rows_dropped", F.col("rows_before") - F.col("rows_after"))


def fill_numeric(df: DataFrame, value=0, exclude: Sequence[str] = ()) -> DataFrame:
    """Fill NULL and NaN with ``value`` in every numeric data column not excluded.

    Text and boolean columns keep their gaps; the row-order column is untouched.
    """
    updates = {}
    for name in numeric_columns(df, exclude=exclude):
        dtype = df.schema[name].dataType
        updates[name] = F.coalesce(missing_value_free(df, name), typed_fill_literal(dtype, value))
    return df.withColumns(updates) if updates else df


def fill_all(df: DataFrame, value=0) -> DataFrame:
    """Fill every data column: numbers with ``value``, text with ``str(value)``.

    Booleans get ``bool(value)``. Other types (dates, nested) are left as they are.
    """
    updates = {}
    for field in df.schema.fields:
        if field.name == ROW_ORDER:
            continue
        literal = typed_fill_literal(field.dataType, value)
        if literal is None:
            continue
        source = missing_value_free(df, field.name) if is_float_type(field.dataType) else F.col(field.name)
        updates[field.name] = F.coalesce(source, literal)
    return df.withColumns(updates) if updates else df


def coerce_to_domain(df: DataFrame, column: str, allowed: Sequence[str], default: str = "X") -> DataFrame:
    """Replace every value outside the allow-list, missing included, by ``default``.

    Values are compared exactly as text: no trimming, no case folding.
    """
    if column not in df.columns:
        return df
    as_text = F.col(column).cast("string")
    kept = F.when(as_text.isin(list(allowed)), as_text).otherwise(F.lit(default))
    return df.withColumn(column, kept)


def without_row_order(df: DataFrame) -> DataFrame:
    return df.select(*data_columns(df))
