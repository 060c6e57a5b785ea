"""The batch ledger of a load: which batch carries how many rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def load_batch_ledger(df: DataFrame, table_name: str, batch_size: int = 10_000) -> DataFrame:
    """``(table_name, batch_no, n_batches, batch_rows, rows_so_far, total_rows)``.

    A table of ``n`` rows loads in ``ceil(n / batch_size)`` full batches except
    the last. The ledger depends only on the row count, so it is derived from
    one count and never needs a global ordering of the rows; the batch numbers
    are generated by ``spark.range``, spread over the cluster however many
    there are. An empty table has no batches.
    """
    spark = df.sparkSession
    total = int(df.count())
    size = int(batch_size)
    n_batches = (total + size - 1) // size
    batches = spark.range(1, n_batches + 1).withColumnRenamed("id", "batch_no")
    rows_so_far = F.least(F.col("batch_no") * F.lit(size), F.lit(total)).cast("long")
    return batches.select(
        F.lit(table_name).alias("table_name"),
        F.col("batch_no").cast("long"),
        F.lit(n_batches).cast("long").alias("n_batches"),
        (rows_so_far - (F.col("batch_no") - F.lit(1)) * F.lit(size)).cast("long").alias("batch_rows"),
        rows_so_far.alias("rows_so_far"),
        F.lit(total).cast("long").alias("total_rows"),
    )
