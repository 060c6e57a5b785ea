"""Hand-worked cases for the cleaning, quality, key and ledger rules."""

import math

import pytest
from pyspark.sql import functions as F

from scrubline.operators import clean, keys, ledger, quality
from scrubline.operators.quantiles import quantile_rows
from scrubline.plans import cleaning

TRAIN_SCHEMA = (
    "SK_ID_CURR bigint, TARGET bigint, CODE_GENDER string, DAYS_EMPLOYED bigint, "
    "AMT_INCOME_TOTAL double, _row_order bigint"
)


@pytest.fixture()
def train(spark):
    # Made-up applications for the test, worked by hand below.
    rows = [
        (1, 0, "M", -100, 100.0, 1),
        (2, 1, None, 365243, 200.0, 2),
        (2, 0, "F", -5, 1000.0, 3),
        (3, None, "F", None, None, 4),
        (4, 0, "U", -20, 300.0, 5),
    ]
    return spark.createDataFrame(rows, TRAIN_SCHEMA)


def test_train_cleaning_golden(train):
    cleaned, caps = cleaning.clean_application_train(train)
    assert math.isclose(caps["AMT_INCOME_TOTAL"], 979.0, rel_tol=1e-12)
    assert set(caps) == {"AMT_INCOME_TOTAL"}
    rows = {r["SK_ID_CURR"]: r for r in clean.without_row_order(cleaned).collect()}
    assert set(rows) == {1, 2, 3, 4}
    assert tuple(rows[1]) == (1, 0, "M", -100, 100.0, 0)
    r2 = rows[2]
    assert (r2["TARGET"], r2["CODE_GENDER"], r2["DAYS_EMPLOYED"], r2["FLAG_UNEMPLOYED"]) == (1, "XNA", 0, 1)
    assert r2["AMT_INCOME_TOTAL"] == 200.0
    r3 = rows[3]
    assert (r3["TARGET"], r3["CODE_GENDER"], r3["DAYS_EMPLOYED"], r3["AMT_INCOME_TOTAL"], r3["FLAG_UNEMPLOYED"]) == (
        None,
        "F",
        0,
        0.0,
        0,
    )
    assert rows[4]["CODE_GENDER"] == "U" and rows[4]["AMT_INCOME_TOTAL"] == 300.0
    assert cleaned.columns[-1] == "FLAG_UNEMPLOYED"


def test_test_caps_come_from_train(spark):
    test = spark.createDataFrame([(5000.0, 1), (979.0, 2), (None, 3)], "AMT_INCOME_TOTAL double, _row_order bigint")
    capped = clean.apply_caps(test, {"AMT_INCOME_TOTAL": 979.0}).orderBy("_row_order").collect()
    assert [r[0] for r in capped] == [979.0, 979.0, None]
    filled = clean.fill_numeric(clean.apply_caps(test, {"AMT_INCOME_TOTAL": 979.0}), 0)
    assert [r[0] for r in filled.orderBy("_row_order").collect()] == [979.0, 979.0, 0.0]


def test_all_missing_column_gets_no_cap(spark):
    df = spark.createDataFrame([(None,), (None,)], "AMT_CREDIT double")
    assert clean.fit_quantile_caps(df, ["AMT_CREDIT", "AMT_ANNUITY"]) == {}
    test = spark.createDataFrame([(5000.0,)], "AMT_CREDIT double")
    assert clean.apply_caps(test, {}).first()[0] == 5000.0


def test_missing_keys_form_one_group_then_become_zero(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), (1, 3)], "SK_ID_CURR bigint, _row_order bigint")
    kept = clean.fill_numeric(clean.dedup_keep_first(df, ["SK_ID_CURR"]), 0)
    assert sorted(tuple(r) for r in kept.collect()) == [(0, 1), (1, 3)]


def test_fill_all_uses_each_columns_type(spark):
    df = spark.createDataFrame([(None, None, None)], "a string, b double, c bigint")
    assert tuple(clean.fill_all(df, 0).first()) == ("0", 0.0, 0)


def test_coerce_status(spark):
    df = spark.createDataFrame([("C",), ("5",), ("6",), ("c",), (None,)], "STATUS string")
    out = [r[0] for r in cleaning.clean_bureau_balance(df).collect()]
    assert out == ["C", "5", "X", "X", "X"]


def test_missing_percentage_rounds_half_to_even(spark):
    df = spark.createDataFrame([(None,)] + [(1,)] * 31, "x bigint")
    row = quality.missing_report(df, "t").first()
    assert row["missing_count"] == 1 and row["missing_pct"] == 3.12


def test_tiny_share_is_still_reported(spark):
    df = spark.range(100_000).select(F.when(F.col("id") == 7, None).otherwise(F.col("id")).alias("x"))
    rows = quality.missing_report(df, "t").collect()
    assert len(rows) == 1 and rows[0]["missing_pct"] == 0.0


def test_empty_table_gives_empty_report(spark):
    df = spark.createDataFrame([], "x bigint, y string")
    assert quality.missing_report(df, "t").count() == 0


def test_alert_at_threshold(spark):
    df = spark.createDataFrame([(None,), (None,), (1,), (2,)], "x bigint")
    alerts = quality.high_missing_alerts(quality.missing_report(df, "t"), 50.0).collect()
    assert [(r["column_name"], r["missing_pct"]) for r in alerts] == [("x", 50.0)]


def test_invalid_categories_exact_match(spark):
    df = spark.createDataFrame([("M",), ("m",), (None,), ("U",)], "CODE_GENDER string")
    rows = quality.invalid_categories(df, "t", {"CODE_GENDER": ["M", "F", "XNA"]}).collect()
    assert [(r["column_name"], r["invalid_count"]) for r in rows] == [("CODE_GENDER", 2)]


def test_empty_allow_list(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "OCCUPATION_TYPE string")
    direct = quality.invalid_categories(df, "t", {"OCCUPATION_TYPE": []}).collect()
    assert direct[0]["invalid_count"] == 2
    suite = quality.quality_suite({"t": df}, {"t": {"OCCUPATION_TYPE": []}})
    assert suite.filter(F.col("check_name") == "invalid_category").count() == 0


@pytest.mark.parametrize(
    "values, expected_outliers",
    [([1, 2, 3, 4, 100], 1), ([1, 2, 3, 4, 7], 0), ([0, 0, 0, 0, 9], 0)],
)
def test_tukey_fences(spark, values, expected_outliers):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    fences = quality.iqr_fence_rows(df)
    if values == [0, 0, 0, 0, 9]:
        assert fences == []
    else:
        assert fences[0][1:] == (2.0, 4.0, -1.0, 7.0)
    assert quality.iqr_outlier_counts(df, "t").agg(F.coalesce(F.sum("outlier_count"), F.lit(0))).first()[0] == (
        expected_outliers
    )


def test_interpolated_quantile(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 100]], "x double")
    for method in ("percentile", "exact"):
        ((_, _, value, n),) = quantile_rows(df, ["x"], [0.99], method=method)
        assert n == 5 and math.isclose(value, 96.16, rel_tol=1e-12)


def test_primary_key_composite(spark):
    df = spark.createDataFrame([(1, 0), (1, -1), (1, -1), (None, 0)], "a bigint, b bigint")
    rows = sorted(
        (r["key_1"] is None, r["reason"], r["n_rows"]) for r in keys.primary_key_violations(df, "t", ["a", "b"]).collect()
    )
    assert rows == [(False, "duplicate", 2), (True, "missing", 1)]
    summary = keys.primary_key_summary(df, "t", ["a", "b"]).first()
    assert (summary["n_distinct_keys"], summary["n_duplicate_keys"], summary["n_missing_key_rows"]) == (3, 1, 1)


def test_orphans(spark):
    child = spark.createDataFrame([(1,), (2,), (2,), (None,), (9,)], "k bigint")
    parent = spark.createDataFrame([(1,), (None,)], "k bigint")
    orphans = sorted(tuple(r)[1:] for r in keys.foreign_key_orphans(child, "k", parent, "k", "r").collect())
    assert orphans == [(2, 2), (9, 1)]
    counts = keys.foreign_key_orphan_counts(child, "k", parent, "k", "r").first()
    assert tuple(counts)[1:] == (4, 3, 2)


def test_batch_ledger(spark):
    df = spark.range(25_000)
    rows = [tuple(r)[1:] for r in ledger.load_batch_ledger(df, "t", 10_000).orderBy("batch_no").collect()]
    assert rows == [(1, 3, 10_000, 10_000, 25_000), (2, 3, 10_000, 20_000, 25_000), (3, 3, 5_000, 25_000, 25_000)]
    assert ledger.load_batch_ledger(spark.range(0), "t").count() == 0


def test_suite_needs_a_table():
    with pytest.raises(ValueError):
        quality.quality_suite({}, {})
