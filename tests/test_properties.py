"""Properties: results do not depend on partitioning, and test data never moves the caps."""

from pyspark.sql import functions as F

from scrubline.operators import clean
from scrubline.plans import cleaning
from tests.conftest import data_dir


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_cleaning_is_independent_of_partitioning(spark):
    raw = spark.read.parquet(f"{data_dir('odd')}/application_train.parquet")
    reference, caps = cleaning.clean_application_train(raw)
    for n in (1, 7, 23):
        shuffled = raw.repartition(n, F.rand(n))
        again, caps_again = cleaning.clean_application_train(shuffled)
        assert caps_again == caps
        assert _multiset(again) == _multiset(reference)


def test_changing_test_rows_never_changes_the_caps(spark):
    folder = data_dir("odd")
    train = spark.read.parquet(f"{folder}/application_train.parquet")
    test = spark.read.parquet(f"{folder}/application_test.parquet")
    caps = cleaning.fit_amount_caps(train)
    inflated = test.withColumn("AMT_INCOME_TOTAL", F.col("AMT_INCOME_TOTAL") * 100)
    for variant in (test, inflated):
        cleaned = cleaning.clean_application_test(variant, caps)
        top = cleaned.agg(F.max("AMT_INCOME_TOTAL")).first()[0]
        assert top <= caps["AMT_INCOME_TOTAL"]
    assert cleaning.fit_amount_caps(train) == caps


def test_keys_are_unique_after_dedup(spark):
    raw = spark.read.parquet(f"{data_dir('odd')}/application_train.parquet")
    kept = clean.dedup_keep_first(raw, ["SK_ID_CURR"])
    dupes = kept.groupBy("SK_ID_CURR").count().filter(F.col("count") > 1).count()
    assert dupes == 0
    assert kept.count() == raw.select("SK_ID_CURR").distinct().count()
