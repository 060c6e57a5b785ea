"""Find the keys whose rows differ between two copies of a table.

Rows are first summed up as checksums of groups of keys, which takes one pass
over each copy and no shuffle of rows. Checksums do not depend on the order of
rows. Only rows of groups that differ are compared whole, so equal tables cost
that one pass, and a few changes little more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups of keys. Their checksums are small enough to be sent to every task.
GROUPS = 1 << 14


def _group(keys: Sequence[str]):
    return F.pmod(F.xxhash64(*keys), F.lit(GROUPS)).cast("int")


def _checksums(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(_group(keys).alias("group")).agg(F.count("*").alias("rows"), F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)")).alias("checksum"))


def table_difference(original: DataFrame, copy: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(*keys, rows_missing, rows_extra, change)`` for every key whose rows differ; repeats count.

    ``change`` is ``lost`` if the copy only lacks rows, ``added`` if it only has more, else ``changed``. Missing values
    are equal to each other, in keys as well. Both copies need the same columns.
    """
    copy = copy.select(*original.columns)
    sums = _checksums(original, keys).withColumn("side", F.lit(1)).unionByName(_checksums(copy, keys).withColumn("side", F.lit(-1)))
    per_group = sums.groupBy("group").agg(F.sum(F.col("rows") * F.col("side")).alias("rows"), F.sum(F.col("checksum") * F.col("side")).alias("checksum"))
    differing = F.broadcast(per_group.where("rows <> 0 OR checksum <> 0").select(F.col("group").alias("__group")))

    def opened(df: DataFrame, side: int) -> DataFrame:
        return df.withColumn("__group", _group(keys)).join(differing, "__group", "left_semi").drop("__group").withColumn("__side", F.lit(side))

    rows = opened(original, 1).unionByName(opened(copy, -1)).groupBy(*original.columns).agg(F.sum("__side").alias("__more"))
    missing, extra = F.sum(F.greatest(F.col("__more"), F.lit(0))), F.sum(F.greatest(-F.col("__more"), F.lit(0)))
    found = rows.where("__more <> 0").groupBy(*keys).agg(missing.alias("rows_missing"), extra.alias("rows_extra"))
    change = F.when(F.col("rows_extra") == 0, "lost").when(F.col("rows_missing") == 0, "added").otherwise("changed")
    return found.withColumn("change", change)
