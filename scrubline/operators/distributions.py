"""How values are distributed: drift between two tables, and how well a column separates two classes.

All columns are looked at together. Their rows are first counted by column and
value, which folds repeated values before anything is moved. The counts are
then sorted into ranges over the whole cluster. A range keeps running counts of
its own values and passes on a few totals for each column, so no task sees a
column as a whole, however large it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrubline.functions.columns import missing_value_free, numeric_columns, string_columns

DRIFT_SCHEMA = "column_name string, drift double, unseen_rows bigint"


def _counts(df: DataFrame, columns: Sequence[str], kind: str, one: Column, two: Column) -> DataFrame:
    """``(column_name, value, one, two)``: the sums of ``one`` and ``two`` over the rows with each value."""
    if not columns:
        return df.sparkSession.createDataFrame([], f"column_name string, value {kind}, one bigint, two bigint")
    entries = [F.struct(F.lit(c).alias("column_name"), missing_value_free(df, c).cast(kind).alias("value")) for c in columns]
    rows = df.select(F.explode(F.array(*entries)).alias("entry"), one.cast("long").alias("one"), two.cast("long").alias("two"))
    return _summed(rows.select("entry.*", "one", "two"))


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("column_name", "value").agg(F.sum("one").alias("one"), F.sum("two").alias("two"))


def _in_ranges(counts: DataFrame) -> DataFrame:
    """Counts in ranges of ascending values, each row with the running sums ``one_until`` and ``two_until`` of its range."""
    ranged = counts.repartitionByRange("column_name", "value").withColumn("range", F.spark_partition_id())
    inside = Window.partitionBy("range", "column_name").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    return ranged.withColumns({"one_until": F.sum("one").over(inside), "two_until": F.sum("two").over(inside)})


def _before(total: str) -> Column:
    """The sum of a column's ``total`` over the ranges below."""
    earlier = Window.partitionBy("column_name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(total).over(earlier), F.lit(0))


def drift(old: DataFrame, new: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """``(column_name, drift, unseen_rows)`` for every column that both tables have, from 0 (alike) to 1.

    Numeric columns: the largest gap between the shares of rows up to a value; missing values are above all others.
    Text columns: half the sum of all differences between a text's shares, where missing is a text of its own, and
    how many rows of ``new`` have a text that ``old`` lacks. An empty table gives no rows.
    """
    n_old, n_new = old.count(), new.count()
    if not n_old or not n_new:
        return old.sparkSession.createDataFrame([], DRIFT_SCHEMA)

    def counts(columns: Sequence[str], kind: str) -> DataFrame:
        sides = _counts(old, columns, kind, F.lit(1), F.lit(0)).unionByName(_counts(new, columns, kind, F.lit(0), F.lit(1)))
        return _summed(sides)

    def shared(columns_of) -> list[str]:
        return [c for c in columns_of(old) if c in columns_of(new) and c not in exclude]

    gap = F.col("one_until") / n_old - F.col("two_until") / n_new
    ranges = (
        _in_ranges(counts(shared(numeric_columns), "double").where("value IS NOT NULL"))
        .groupBy("column_name", "range")
        .agg(F.sum("one").alias("one"), F.sum("two").alias("two"), F.max(gap).alias("highest"), F.min(gap).alias("lowest"))
    )
    start = _before("one") / n_old - _before("two") / n_new
    reached = ranges.select("column_name", F.greatest(F.abs(start + F.col("highest")), F.abs(start + F.col("lowest"))).alias("gap"))
    present = reached.groupBy("column_name").agg(F.max("gap").alias("gap"))
    names = old.sparkSession.createDataFrame([(c,) for c in shared(numeric_columns)], "column_name string")
    # A column without any value is equal on both sides.
    numeric = names.join(present, "column_name", "left").select(
        "column_name", F.coalesce("gap", F.lit(0.0)).alias("drift"), F.lit(None).cast("long").alias("unseen_rows")
    )
    text = (
        counts(shared(string_columns), "string")
        .groupBy("column_name")
        .agg(
            (F.sum(F.abs(F.col("one") / n_old - F.col("two") / n_new)) / 2).alias("drift"),
            F.sum(F.when(F.col("one") == 0, F.col("two")).otherwise(0)).alias("unseen_rows"),
        )
    )
    return numeric.unionByName(text)


def separation(df: DataFrame, label: str, exclude: Sequence[str] = ()) -> DataFrame:
    """``(column_name, auc, strength)``: how often a row labelled 1 has a larger value than one labelled 0, ties half.

    A text counts as the share of 1 among its rows, missing being a text of its own; a missing number is below all
    others. Other labels are left out. Without rows of both labels there is no output. ``strength`` is 0 for a
    column that tells nothing and 1 for one that separates the labels.
    """
    labelled = df.where(F.col(label).isin(0, 1))
    skip = {label, *exclude}
    sides = (F.col(label) == 1, F.col(label) == 0)
    numeric = _counts(labelled, numeric_columns(df, exclude=tuple(skip)), "double", *sides)
    text = _counts(labelled, [c for c in string_columns(df) if c not in skip], "string", *sides)
    shares = text.withColumn("value", F.col("one") / (F.col("one") + F.col("two")))
    # Pairs within a range, then pairs of its ones with the zeros of the ranges below.
    won = F.col("one") * (F.col("two_until") - F.col("two") / 2)
    ranges = (
        _in_ranges(numeric.unionByName(_summed(shares)))
        .groupBy("column_name", "range")
        .agg(F.sum("one").alias("one"), F.sum("two").alias("two"), F.sum(won).alias("won"))
        .withColumn("below", _before("two").cast("double"))
    )
    sums = ranges.groupBy("column_name").agg(
        F.sum(F.col("won") + F.col("one") * F.col("below")).alias("won"), (F.sum("one").cast("double") * F.sum("two")).alias("pairs")
    )
    auc = F.col("won") / F.col("pairs")
    return sums.where("pairs > 0").select("column_name", auc.alias("auc"), F.abs(2 * auc - 1).alias("strength"))
