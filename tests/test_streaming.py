"""Streams reach the batch results whatever the arrival order, across a restart."""

import os

from pyspark.sql import functions as F

from scrubline.plans import cleaning, jobs
from scrubline.plans import recipes as R
from scrubline.streaming import jobs as sj
from tests.conftest import data_dir


def _arrive(df, incoming, wave, seed=3):
    """Write one wave of ``df`` (rows picked by a seeded coin) as new files in ``incoming``."""
    tagged = df.withColumn("__w", (F.rand(seed) < 0.5).cast("int"))
    tagged.filter(F.col("__w") == wave).drop("__w").repartition(3).write.mode("append").parquet(incoming)


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _two_waves(spark, df, scratch, run):
    staged = os.path.join(scratch, "all")
    df.write.parquet(staged)
    fixed = spark.read.parquet(staged)
    incoming = os.path.join(scratch, "incoming")
    for wave in (1, 0):
        _arrive(fixed, incoming, wave)
        run(incoming)


def test_balance_stream_appends_each_row_once(spark, scratch):
    raw = spark.read.parquet(f"{data_dir('odd')}/bureau_balance.parquet")
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    _two_waves(spark, raw, scratch, lambda inc: sj.clean_bureau_balance_stream(spark, inc, raw.schema, sink, ckpt))
    assert _multiset(spark.read.parquet(sink)) == _multiset(cleaning.clean_bureau_balance(raw))


def test_dedup_stream_corrects_late_earlier_rows(spark, scratch):
    # Made-up rows: the earliest row of key 1 arrives in the second wave.
    schema = "SK_ID_CURR bigint, _row_order bigint, x string"
    first = spark.createDataFrame([(1, 5, "late"), (2, 2, "b"), (None, 9, "n")], schema)
    second = spark.createDataFrame([(1, 1, "early"), (None, 4, "n2"), (2, 3, "b2")], schema)
    incoming, log, ckpt = (os.path.join(scratch, p) for p in ("in", "log", "ckpt"))
    first.write.parquet(incoming + "/a")
    sj.dedup_applications_stream(spark, incoming + "/*", first.schema, log, ckpt)
    assert sorted(tuple(r) for r in sj.read_dedup_applications(spark, log).collect()) == [(2, 2), (5, 1), (9, None)]
    second.write.parquet(incoming + "/b")
    sj.dedup_applications_stream(spark, incoming + "/*", first.schema, log, ckpt)
    assert sorted(tuple(r) for r in sj.read_dedup_applications(spark, log).collect()) == [(1, 1), (2, 2), (4, None)]


def test_test_stream_equals_batch_cleaning(spark, scratch):
    folder = data_dir("odd")
    caps = cleaning.fit_amount_caps(spark.read.parquet(f"{folder}/application_train.parquet"))
    raw = spark.read.parquet(f"{folder}/application_test.parquet")
    log, ckpt = os.path.join(scratch, "log"), os.path.join(scratch, "ckpt")
    _two_waves(
        spark, raw, scratch, lambda inc: sj.clean_application_test_stream(spark, caps, inc, raw.schema, log, ckpt)
    )
    streamed = sj.read_clean_application_test(spark, log, raw.schema)
    batch = jobs.clean_application_test(spark, folder)
    assert streamed.columns == batch.columns
    assert _multiset(streamed) == _multiset(batch)


def test_running_reports_equal_batch_reports(spark, scratch):
    folder = data_dir("odd")
    raw = spark.read.parquet(f"{folder}/bureau.parquet")
    rules = jobs.category_rules(spark, folder)[R.BUREAU]
    log_m, log_i = os.path.join(scratch, "m"), os.path.join(scratch, "i")

    def run(inc):
        sj.missing_report_stream(spark, inc, raw.schema, log_m, os.path.join(scratch, "cm"))
        sj.invalid_categories_stream(spark, rules, inc, raw.schema, log_i, os.path.join(scratch, "ci"))

    _two_waves(spark, raw, scratch, run)
    from scrubline.operators import quality

    assert _multiset(sj.read_missing_report(spark, log_m, raw.schema, R.BUREAU)) == _multiset(
        quality.missing_report(raw, R.BUREAU)
    )
    expected = quality.invalid_categories(raw, R.BUREAU, {c: a for c, a in rules.items() if a})
    assert _multiset(sj.read_invalid_categories(spark, log_i, rules, raw.schema, R.BUREAU)) == _multiset(expected)


def test_continuous_refresh_ends_at_the_full_refresh(spark, scratch):
    from scrubline.sources import warehouse

    folder = data_dir("odd")
    raws = {name: spark.read.parquet(f"{folder}/{name}.parquet") for name in R.SOURCE_TABLES}
    incoming = {name: os.path.join(scratch, "in", name) for name in raws}
    schemas = {name: df.schema for name, df in raws.items()}
    target = warehouse.CatalogTarget("continuous_test", os.path.join(scratch, "wh"))
    for wave in (0, 1):
        for name, df in raws.items():
            _arrive(df, incoming[name], wave)
        counts = sj.continuous_refresh(spark, incoming, schemas, os.path.join(scratch, "run"), target)
    expected = jobs.cleaned_tables(spark, folder)
    final = {r["table_name"]: r for r in counts.collect()}
    for name in R.SOURCE_TABLES:
        loaded = warehouse.read_table(spark, target, name)
        assert loaded.columns == expected[name].columns
        assert _multiset(loaded) == _multiset(expected[name]), name
        assert final[name]["rows_loaded"] == final[name]["rows_clean"] == expected[name].count()


def test_compacted_log_reads_the_same(spark, scratch):
    from scrubline.streaming import streams

    folder = data_dir("odd")
    raw = spark.read.parquet(f"{folder}/application_train.parquet")
    log, ckpt = os.path.join(scratch, "log"), os.path.join(scratch, "ckpt")
    staged = os.path.join(scratch, "all")
    raw.write.parquet(staged)
    fixed = spark.read.parquet(staged)
    incoming = os.path.join(scratch, "incoming")
    _arrive(fixed, incoming, 1)
    sj.dedup_applications_stream(spark, incoming, raw.schema, log, ckpt)
    snapshot = streams.compact_keep_first(spark, log, [R.APPLICANT_KEY])
    assert os.path.isdir(snapshot)
    _arrive(fixed, incoming, 0)
    sj.dedup_applications_stream(spark, incoming, raw.schema, log, ckpt)
    expected = jobs.dedup_applications(spark, folder).filter(F.col("table_name") == R.TRAIN).drop("table_name")
    assert _multiset(sj.read_dedup_applications(spark, log)) == _multiset(expected)
    again = streams.compact_keep_first(spark, log, [R.APPLICANT_KEY])
    assert streams.compact_keep_first(spark, log, [R.APPLICANT_KEY]) == again
    assert _multiset(sj.read_dedup_applications(spark, log)) == _multiset(expected)
