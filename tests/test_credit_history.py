"""Credit history of applicants, on a few made-up rows."""

import re

from scrubline.plans import jobs


def test_history_counts_each_month_of_a_credit_once(spark, scratch):
    # Made up: applicant 1 has a restated month, months on both sides of 0, -64 and -128, a re-reported credit and missing ids.
    months = [(10, 0, "C"), (10, 0, "1"), (10, 0, None), (10, -1, "X"), (10, -64, "5"), (10, -65, "0"), (10, -128, "2"), (10, -129, "C")]
    months += [(10, 63, "3"), (10, 64, None), (10, None, "1"), (None, 0, "1"), (11, -3, "0"), (12, -3, "4")]
    credits = [(10, 1, "Active", 5.0, 1.0, 0, -9), (10, 1, "Closed", 7.0, 2.0, 3, -1), (11, 1, "Active", 1.0, None, 0, -5), (12, None, "Active", 1.0, 1.0, 9, -5)]
    facts = "CREDIT_ACTIVE string, AMT_CREDIT_SUM double, AMT_CREDIT_SUM_DEBT double, CREDIT_DAY_OVERDUE bigint, DAYS_CREDIT_UPDATE bigint"
    tables = {
        "application_train": (([1], [2], [None]), "SK_ID_CURR bigint"),
        "application_test": (([1],), "SK_ID_CURR bigint"),
        "bureau": (credits, f"SK_ID_BUREAU bigint, SK_ID_CURR bigint, {facts}"),
        "bureau_balance": (months, "SK_ID_BUREAU bigint, MONTHS_BALANCE bigint, STATUS string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    history = jobs.applicant_credit_history(spark, scratch)
    assert sorted(tuple(r) for r in history.collect()) == [(1, 2, 1, 8.0, 2.0, 3, 9, 4), (2, 0, 0, 0.0, 0.0, 0, 0, 0)]
    # A task holds its credits, not a row for each of their months.
    plan = history._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(SK_ID_BUREAU" in plan
    assert not re.search(r"hashpartitioning\(SK_ID_BUREAU#\d+L?, MONTHS_BALANCE", plan)
