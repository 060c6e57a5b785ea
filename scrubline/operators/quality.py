"""Profiling and data-quality reports.

Every report is a long-form DataFrame with one row per (table, column) finding.
Each check is a single aggregate over the table that computes all columns at
once, followed by an unpivot of that one row, so the number of scans does not
grow with the number of columns. Reports only describe data; they never change
or filter it, and they never raise on findings.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrubline.concurrent import concurrent_map
from scrubline.functions.columns import (
    ROW_ORDER,
    data_columns,
    is_missing,
    missing_value_free,
    numeric_columns,
)
from scrubline.functions.rounding import round_half_even
from scrubline.operators.quantiles import DEFAULT_ACCURACY, quantile_rows

MISSING_SCHEMA = "table_name string, column_name string, missing_count bigint, missing_pct double"
INVALID_SCHEMA = "table_name string, column_name string, invalid_count bigint"
FENCE_SCHEMA = "table_name string, column_name string, q1 double, q3 double, low double, high double"
OUTLIER_SCHEMA = "table_name string, column_name string, outlier_count bigint"
SUITE_SCHEMA = "table_name string, check_name string, column_name string, n_rows bigint, severity string"


def _union_all(frames: Sequence[DataFrame], empty: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, frames, empty)


def _empty(spark, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def _unpivot_counts(one_row: DataFrame, names: list[str], value_name: str, table_name: str) -> DataFrame:
    """Turn a one-row aggregate with one count per column into one row per column.

    The aggregate's columns are named ``c0..cN`` (positional, so any source
    column name is safe) and mapped back to ``names`` after the unpivot.
    """
    positional = [f"c{i}" for i in range(len(names))]
    long = one_row.unpivot(
        ids=[c for c in one_row.columns if c not in positional],
        values=positional,
        variableColumnName="__slot",
        valueColumnName=value_name,
    )
    lookup = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(f"c{i}"), F.lit(n))])
    return long.select(
        F.lit(table_name).alias("table_name"),
        lookup[F.col("__slot")].alias("column_name"),
        *[c for c in long.columns if c not in ("__slot",)],
    )


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, n_rows, n_cols)``; the row-order column is not counted."""
    frames = [
        df.agg(F.count(F.lit(1)).cast("long").alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(data_columns(df))).cast("long").alias("n_cols")
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, frames)


def preview_rows(df: DataFrame, n: int = 2, order: str = ROW_ORDER) -> DataFrame:
    """The first ``n`` rows in file order (a top-k, not a sort of the table)."""
    return df.orderBy(F.col(order).asc()).limit(n)


def missing_count_aggs(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Aggregates ``__rows`` and ``c0..cN`` (missing values per column) for :func:`finish_missing_report`."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(is_missing(df, c)).cast("long").alias(f"c{i}") for i, c in enumerate(columns)]
    return aggs


def finish_missing_report(counts: DataFrame, columns: Sequence[str], table_name: str) -> DataFrame:
    """Report rows from the one-row aggregate of :func:`missing_count_aggs`."""
    long = _unpivot_counts(counts, list(columns), "missing_count", table_name).filter(F.col("missing_count") > 0)
    share = F.try_divide(F.col("missing_count").cast("double"), F.col("__rows").cast("double")) * F.lit(100.0)
    return long.select("table_name", "column_name", "missing_count", round_half_even(share).alias("missing_pct"))


def missing_report(df: DataFrame, table_name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """``(table_name, column_name, missing_count, missing_pct)`` for columns with gaps.

    NULL and NaN are missing; empty strings are values. The percentage is
    rounded to 2 decimals, halves to even. Columns without gaps are left out;
    a column with a gap is kept even when its share rounds to 0.0.
    """
    columns = list(columns) if columns is not None else data_columns(df)
    if not columns:
        return _empty(df.sparkSession, MISSING_SCHEMA)
    return finish_missing_report(df.agg(*missing_count_aggs(df, columns)), columns, table_name)


def high_missing_alerts(report: DataFrame, threshold_pct: float = 50.0) -> DataFrame:
    """Rows of a missing report whose rounded share is at least the threshold."""
    return report.filter(F.col("missing_pct") >= F.lit(float(threshold_pct)))


def top_missing_columns(report: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most incomplete columns per table, ranked 1..k.

    Ties are broken by count, then by column name, so the order is total.
    """
    window = Window.partitionBy("table_name").orderBy(
        F.col("missing_pct").desc(), F.col("missing_count").desc(), F.col("column_name").asc()
    )
    ranked = report.withColumn("rank", F.row_number().over(window).cast("long"))
    return ranked.filter(F.col("rank") <= k)


def _invalid_condition(col: Column, allowed: Sequence[str]) -> Column:
    valid = col.isin(list(allowed)) if allowed else F.lit(False)
    return col.isNotNull() & ~valid


def checked_columns(df: DataFrame, rules: Mapping[str, Sequence[str]]) -> list[tuple[str, list[str]]]:
    """The rules whose column exists in ``df``, in rule order."""
    return [(c, list(a)) for c, a in rules.items() if c in df.columns]


def invalid_count_aggs(checked: Sequence[tuple[str, Sequence[str]]]) -> list[Column]:
    """Aggregates ``c0..cN`` (present values off the allow-list) for :func:`finish_invalid_categories`."""
    return [
        F.count_if(_invalid_condition(F.col(c).cast("string"), a)).cast("long").alias(f"c{i}")
        for i, (c, a) in enumerate(checked)
    ]


def finish_invalid_categories(counts: DataFrame, columns: Sequence[str], table_name: str) -> DataFrame:
    long = _unpivot_counts(counts, list(columns), "invalid_count", table_name)
    return long.filter(F.col("invalid_count") > 0).select("table_name", "column_name", "invalid_count")


def invalid_categories(df: DataFrame, table_name: str, rules: Mapping[str, Sequence[str]]) -> DataFrame:
    """``(table_name, column_name, invalid_count)``: present values off the allow-list.

    Matching is exact (case, spaces and Unicode matter) and missing values are
    valid. Rules for absent columns are skipped. An empty allow-list makes every
    present value invalid; callers that mean "unchecked" drop such rules first.
    Only columns with at least one invalid value are reported.
    """
    checked = checked_columns(df, rules)
    if not checked:
        return _empty(df.sparkSession, INVALID_SCHEMA)
    return finish_invalid_categories(df.agg(*invalid_count_aggs(checked)), [c for c, _a in checked], table_name)


def iqr_fence_rows(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    multiplier: float = 1.5,
    method: str = "exact",
    accuracy: int = DEFAULT_ACCURACY,
) -> list[tuple[str, float, float, float, float]]:
    """``[(column, q1, q3, low, high)]`` for numeric columns with values and a non-zero IQR."""
    columns = [c for c in (columns if columns is not None else numeric_columns(df)) if c in df.columns]
    rows = quantile_rows(df, columns, [0.25, 0.75], method=method, accuracy=accuracy)
    by_column: dict[str, dict[float, float | None]] = {}
    for name, p, value, _n in rows:
        by_column.setdefault(name, {})[p] = value
    fences = []
    for name in columns:
        q1, q3 = by_column[name].get(0.25), by_column[name].get(0.75)
        if q1 is None or q3 is None:
            continue
        iqr = q3 - q1
        if iqr == 0:
            continue
        fences.append((name, q1, q3, q1 - multiplier * iqr, q3 + multiplier * iqr))
    return fences


def iqr_fences(
    df: DataFrame,
    table_name: str,
    columns: Sequence[str] | None = None,
    multiplier: float = 1.5,
    method: str = "exact",
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """``(table_name, column_name, q1, q3, low, high)``: quartiles and Tukey fences."""
    fences = iqr_fence_rows(df, columns, multiplier, method, accuracy)
    return df.sparkSession.createDataFrame([(table_name, *f) for f in fences], FENCE_SCHEMA)


def iqr_outlier_counts(
    df: DataFrame,
    table_name: str,
    columns: Sequence[str] | None = None,
    multiplier: float = 1.5,
    method: str = "exact",
    fences: list[tuple] | None = None,
) -> DataFrame:
    """``(table_name, column_name, outlier_count)``: values strictly outside the fences.

    A value on a fence is not an outlier and a missing value never is. Columns
    without fences (no values or zero IQR) are skipped; zero counts are left out.
    """
    spark = df.sparkSession
    if fences is None:
        fences = iqr_fence_rows(df, columns, multiplier, method)
    if not fences:
        return _empty(spark, OUTLIER_SCHEMA)
    aggs = []
    for i, (name, _q1, _q3, low, high) in enumerate(fences):
        v = missing_value_free(df, name).cast("double")
        aggs.append(F.count_if((v < F.lit(low)) | (v > F.lit(high))).cast("long").alias(f"c{i}"))
    long = _unpivot_counts(df.agg(*aggs), [f[0] for f in fences], "outlier_count", table_name)
    return long.filter(F.col("outlier_count") > 0).select("table_name", "column_name", "outlier_count")


def numeric_columns_with_missing(df: DataFrame, table_name: str, exclude: Sequence[str] = ()) -> DataFrame:
    """``(table_name, column_name)`` of numeric columns that hold a NULL or NaN."""
    report = missing_report(df, table_name, numeric_columns(df, exclude=exclude))
    return report.select("table_name", "column_name")


def quality_suite(
    tables: Mapping[str, DataFrame],
    rules: Mapping[str, Mapping[str, Sequence[str]]],
    threshold_pct: float = 50.0,
    multiplier: float = 1.5,
    method: str = "exact",
    fences: Mapping[str, list[tuple]] | None = None,
) -> DataFrame:
    """Missing values, invalid categories and IQR outliers of every table, in one report.

    Two passes per table: the quantile pass that fixes the fences, then one
    aggregate that counts missing values, invalid codes and outliers of every
    column together. Missing shares at or above the threshold and invalid
    categories are warnings; the rest is information. Empty allow-lists mean
    "unchecked". The suite only reports; it never fails on findings.
    """
    if not tables:
        raise ValueError("the quality suite needs at least one table")
    if fences is None:
        fitted = concurrent_map(lambda df: iqr_fence_rows(df, multiplier=multiplier, method=method), tables.values())
        fences = dict(zip(tables, fitted, strict=True))
    frames = []
    for name, df in tables.items():
        checked = checked_columns(df, {c: a for c, a in rules.get(name, {}).items() if a})
        table_fences = fences[name]
        columns = data_columns(df)
        aggs = [F.count(F.lit(1)).alias("__rows")]
        entries = []
        for i, c in enumerate(columns):
            aggs.append(F.count_if(is_missing(df, c)).cast("long").alias(f"m{i}"))
            entries.append(("missing", c, f"m{i}"))
        for i, (c, allowed) in enumerate(checked):
            aggs.append(F.count_if(_invalid_condition(F.col(c).cast("string"), allowed)).cast("long").alias(f"v{i}"))
            entries.append(("invalid_category", c, f"v{i}"))
        for i, (c, _q1, _q3, low, high) in enumerate(table_fences):
            v = missing_value_free(df, c).cast("double")
            aggs.append(F.count_if((v < F.lit(low)) | (v > F.lit(high))).cast("long").alias(f"o{i}"))
            entries.append(("iqr_outliers", c, f"o{i}"))
        slots = [slot for _k, _c, slot in entries]
        long = df.agg(*aggs).unpivot(ids=["__rows"], values=slots, variableColumnName="__slot", valueColumnName="n_rows")
        check = F.create_map(*[x for k, _c, slot in entries for x in (F.lit(slot), F.lit(k))])
        column = F.create_map(*[x for _k, c, slot in entries for x in (F.lit(slot), F.lit(c))])
        share = round_half_even(
            F.try_divide(F.col("n_rows").cast("double"), F.col("__rows").cast("double")) * F.lit(100.0)
        )
        severity = (
            F.when(F.col("check_name") == "invalid_category", "warning")
            .when((F.col("check_name") == "missing") & (share >= F.lit(float(threshold_pct))), "warning")
            .otherwise("info")
        )
        frames.append(
            long.filter(F.col("n_rows") > 0)
            .select(
                F.lit(name).alias("table_name"),
                check[F.col("__slot")].alias("check_name"),
                column[F.col("__slot")].alias("column_name"),
                "n_rows",
                "__rows",
            )
            .select("table_name", "check_name", "column_name", "n_rows", severity.alias("severity"))
        )
    spark = next(iter(tables.values())).sparkSession
    return _union_all(frames, _empty(spark, SUITE_SCHEMA)).select(
        "table_name", "check_name", "column_name", F.col("n_rows").cast("long"), "severity"
    )


def rules_from_table(rules_df: DataFrame) -> dict[str, dict[str, list[str]]]:
    """Allow-lists ``{table: {column: [codes]}}`` from a rules table.

    The rules table is configuration of fixed size (one row per checked column),
    so it is read to the driver to build the check expressions.
    """
    out: dict[str, dict[str, list[str]]] = {}
    for row in rules_df.select("rule_id", "table_name", "column_name", "allowed").orderBy("rule_id").collect():
        out.setdefault(row["table_name"], {})[row["column_name"]] = list(row["allowed"] or [])
    return out
