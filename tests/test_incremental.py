"""Refreshing by waves must give the tables of a full refresh, and report exactly what changed."""

from collections import Counter

import pytest
from tests.conftest import data_dir
from pyspark.sql import functions as F

from scrubline.operators import clean
from scrubline.plans import incremental, jobs, refresh
from scrubline.plans import recipes as R
from scrubline.sources.warehouse import CatalogTarget


def counted(df, columns):
    """Rows as a multiset; numbers are rounded, as caps may differ in their last bits."""
    return Counter(tuple(float(f"{v:.9g}") if isinstance(v, (int, float)) else v for v in row) for row in df.select(*columns).collect())


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_every_wave_equals_a_full_refresh(spark, scratch, folder):
    raw = jobs.raw_tables(spark, data_dir(folder))
    # Late rows come first, so that earlier rows of an applicant replace them in a later wave.
    wave_of = {name: F.when(F.col("_row_order") % 4 == 0, 2).otherwise(F.when(F.col("_row_order") % 4 == 1, 1).otherwise(0)) for name in (R.TRAIN, R.TEST)}
    wave_of |= {name: F.pmod(F.xxhash64("SK_ID_BUREAU"), F.lit(2)) for name in (R.BUREAU, R.BUREAU_BALANCE)}
    raw = {name: df.withColumn("__wave", F.coalesce(wave_of[name], F.lit(0))) for name, df in raw.items()}
    target = CatalogTarget(f"waves_{folder.replace('.', '_')}", f"{scratch}/warehouse")
    before = {name: Counter() for name in R.SOURCE_TABLES}
    replaced = 0
    for wave in (0, 1, 2):
        arrived = {name: df.where(F.col("__wave") == wave).drop("__wave") for name, df in raw.items()}
        report = {row.table_name: row for row in incremental.refresh_wave(spark, arrived, f"{scratch}/state", target).collect()}
        expected, _ = refresh.clean_all({name: df.where(F.col("__wave") <= wave).drop("__wave") for name, df in raw.items()})
        for name in R.SOURCE_TABLES:
            whole = clean.without_row_order(expected[name])
            table = spark.table(target.table(name))
            assert table.columns == whole.columns
            after = counted(table, whole.columns)
            assert after == counted(whole, whole.columns)
            added, removed = after - before[name], before[name] - after
            found = report[name]
            assert (found.wave, found.rows_arrived) == (wave + 1, arrived[name].count())
            assert (found.rows_added, found.rows_removed, found.rows_total) == (added.total(), removed.total(), after.total())
            changes = incremental.changed_rows(spark, target, wave + 1, name)
            for change, rows in (("added", added), ("removed", removed)):
                copies = changes.where(F.col("__change") == change).withColumn("__n", F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int"))))
                assert counted(copies, whole.columns) == rows
            before[name], replaced = after, replaced + removed.total()
    assert replaced
