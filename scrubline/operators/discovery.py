"""Which columns refer to which, found from their values alone.

Every value is looked at once: an aggregate notes in which columns it occurs,
one bit for each column. Values with the same columns are then counted
together, and only those few counts are turned into pairs of columns. So no
two columns are ever joined, however many there are.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.concurrent import concurrent_map
from scrubline.functions.columns import missing_value_free, numeric_columns, string_columns

#: Columns noted in one number.
WORD = 63


def _shared_values(tables: Mapping[str, DataFrame], columns: list[tuple[str, str]], kind: str) -> DataFrame:
    """``(child, parent, n)``: distinct values that two columns share, by their places; with itself, all of its values."""
    words = range(-(-len(columns) // WORD))
    parts = []
    for table, df in tables.items():
        entries = [
            F.struct(F.lit(place).alias("place"), missing_value_free(df, name).cast(kind).alias("value"))
            for place, (owner, name) in enumerate(columns)
            if owner == table
        ]
        if entries:
            parts.append(df.select(F.explode(F.array(*entries)).alias("entry")).select("entry.*").where("value IS NOT NULL"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place") % WORD)
    holders = [F.coalesce(F.bit_or(F.when(F.floor(F.col("place") / WORD) == w, bit)), F.lit(0)).alias(f"w{w}") for w in words]
    alike = reduce(DataFrame.unionByName, parts).groupBy("value").agg(*holders).groupBy(*(f"w{w}" for w in words)).agg(F.count("*").alias("n"))
    places = F.array_compact(F.array(*(F.when(F.getbit(F.col(f"w{p // WORD}"), F.lit(p % WORD)) == 1, p) for p in range(len(columns)))))
    pairs = alike.select("n", places.alias("places")).select("n", "places", F.explode("places").alias("child"))
    return pairs.select("n", "child", F.explode("places").alias("parent")).groupBy("child", "parent").agg(F.sum("n").alias("n"))


def references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row for each pair of columns of different tables that share a value.

    ``coverage`` is the part of the child's distinct values that the parent has too, and ``parent_uniqueness`` the
    parent's distinct values per row with a value. A sound reference has 1 in both; orphans lower the first, repeated
    keys the second. Numbers are compared with numbers, by value, and texts exactly with texts. Missing values refer
    to nothing.
    """
    counts = concurrent_map(lambda df: df.agg(*(F.count(missing_value_free(df, c)).alias(c) for c in df.columns)).first().asDict(), tables.values())
    filled = dict(zip(tables, counts, strict=True))
    frames = []
    for columns_of, kind in ((numeric_columns, "double"), (string_columns, "string")):
        columns = [(table, c) for table, df in tables.items() for c in columns_of(df)]
        if not columns:
            continue
        spark = next(iter(tables.values())).sparkSession
        named = [(place, table, c, filled[table][c]) for place, (table, c) in enumerate(columns)]
        names = spark.createDataFrame(named, "place int, table string, column string, filled long")
        pairs = _shared_values(tables, columns, kind)
        own = pairs.where("child = parent").select(F.col("child").alias("place"), F.col("n").alias("distinct_values")).join(names, "place")
        child, parent = (
            own.select(*(F.col(c).alias(f"{side}_{c}") for c in own.columns)).withColumnRenamed(f"{side}_place", side) for side in ("child", "parent")
        )
        frames.append(pairs.join(child, "child").join(parent, "parent").where("child_table <> parent_table"))
    return reduce(DataFrame.unionByName, frames).select(
        "child_table",
        "child_column",
        "parent_table",
        "parent_column",
        F.col("child_distinct_values").alias("child_values"),
        F.col("n").alias("shared_values"),
        (F.col("n") / F.col("child_distinct_values")).alias("coverage"),
        (F.col("parent_distinct_values") / F.col("parent_filled")).alias("parent_uniqueness"),
    )
