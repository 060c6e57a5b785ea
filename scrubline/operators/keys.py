"""Key integrity checks: primary keys that repeat or are missing, and orphans.

Keys are never enforced on load; these reports find every violation instead of
stopping at the first one. Each check first aggregates the rows by key, so a
key held by a third of the table becomes one row on the map side before any
shuffle or join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of one key are dealt to so many groups when they look up whether the key repeats.
SALTS = 32

VIOLATION_SCHEMA = "table_name string, key_1 bigint, key_2 bigint, n_rows bigint, reason string"


def _key_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per key value; NULL parts are equal to each other (one group)."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return df.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("n_rows")).withColumn("__missing", any_null)


def primary_key_violations(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """One row per violating key value: ``missing`` if a part is NULL, else ``duplicate``.

    Output columns: table_name, key_1, key_2 (second key part or NULL), n_rows, reason.
    """
    if not 1 <= len(keys) <= 2:
        raise ValueError("keys must have one or two parts")
    groups = _key_groups(df, keys)
    bad = groups.filter(F.col("__missing") | (F.col("n_rows") > 1))
    key_2 = F.col(keys[1]).cast("long") if len(keys) == 2 else F.lit(None).cast("long")
    return bad.select(
        F.lit(table_name).alias("table_name"),
        F.col(keys[0]).cast("long").alias("key_1"),
        key_2.alias("key_2"),
        "n_rows",
        F.when(F.col("__missing"), "missing").otherwise("duplicate").alias("reason"),
    )


def primary_key_summary(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """Counts of rows, distinct keys, repeated keys, rows in repeats and rows missing a part."""
    groups = _key_groups(df, keys)
    repeated = ~F.col("__missing") & (F.col("n_rows") > 1)
    return groups.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_distinct_keys"),
        F.count_if(repeated).cast("long").alias("n_duplicate_keys"),
        F.coalesce(F.sum(F.when(repeated, F.col("n_rows"))), F.lit(0)).cast("long").alias("n_rows_in_duplicates"),
        F.coalesce(F.sum(F.when(F.col("__missing"), F.col("n_rows"))), F.lit(0))
        .cast("long")
        .alias("n_missing_key_rows"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def shared_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` with ``__shared``: true if a key part is NULL or another row, equal or not, has the same key.

    Only these rows can be repeats or break a key, so the others need no further comparison.
    """
    groups = _key_groups(df, keys)
    repeated = groups.where("NOT __missing AND n_rows > 1").select(*keys, F.lit(True).alias("__repeated"))
    missing = reduce(Column.__or__, [F.col(k).isNull() for k in keys])
    looked_up = df.join(repeated, list(keys), "left")
    return looked_up.select(*df.columns, (missing | F.col("__repeated").isNotNull()).alias("__shared"))


def broken_keys(distinct_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``distinct_rows`` with ``__broken``: true if a key part is NULL or another row has the same key.

    Rows are dealt out before they meet the repeated keys, so the rows of one key never fill a task by themselves.
    """
    missing = F.lit(False)
    for key in keys:
        missing = missing | F.col(key).isNull()
    repeated = distinct_rows.groupBy(*keys).agg(F.count("*").alias("__rows")).where("__rows > 1")
    salted = repeated.select(*keys, F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("__salt"))
    dealt = distinct_rows.withColumn("__salt", F.pmod(F.xxhash64(*distinct_rows.columns), F.lit(SALTS)).cast("int"))
    looked_up = dealt.join(salted.withColumn("__repeated", F.lit(True)), [*keys, "__salt"], "left")
    return looked_up.select(*distinct_rows.columns, (missing | F.col("__repeated").isNotNull()).alias("__broken"))


def _child_groups(child: DataFrame, child_column: str) -> DataFrame:
    return (
        child.filter(F.col(child_column).isNotNull())
        .groupBy(F.col(child_column).alias("child_key"))
        .agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
    )


def _parent_keys(parent: DataFrame, parent_column: str) -> DataFrame:
    return parent.filter(F.col(parent_column).isNotNull()).select(F.col(parent_column).alias("child_key")).distinct()


def _unmatched(groups: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Child key groups with ``__has_parent`` true where a parent exists, NULL otherwise."""
    return groups.join(parent_keys.withColumn("__has_parent", F.lit(True)), "child_key", "left")


def foreign_key_orphans(
    child: DataFrame, child_column: str, parent: DataFrame, parent_column: str, relation: str
) -> DataFrame:
    """``(relation, child_key, n_rows)`` for present child keys that match no present parent key.

    Child rows are counted per key before the join, and parent keys are made
    distinct, so both join inputs hold one row per key however skewed the
    child is. A left join keeps the count below the join (an anti join would
    be pushed beneath the aggregate and meet the raw, skewed child rows).
    """
    orphans = _unmatched(_child_groups(child, child_column), _parent_keys(parent, parent_column))
    return orphans.filter(F.col("__has_parent").isNull()).select(
        F.lit(relation).alias("relation"), F.col("child_key").cast("long"), "n_rows"
    )


def foreign_key_orphan_counts(
    child: DataFrame, child_column: str, parent: DataFrame, parent_column: str, relation: str
) -> DataFrame:
    """``(relation, child_rows, orphan_rows, orphan_keys)``; NULL child keys count in neither."""
    marked = _unmatched(_child_groups(child, child_column), _parent_keys(parent, parent_column))
    orphan = F.col("__has_parent").isNull()
    return marked.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("long").alias("child_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("n_rows"))), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count_if(orphan).cast("long").alias("orphan_keys"),
    ).select(F.lit(relation).alias("relation"), "*")
