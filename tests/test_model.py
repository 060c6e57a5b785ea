"""The risk model: scores in [0, 1], repeatable, and better than chance on held-out applicants."""

from pyspark.sql import functions as F

from scrubline.plans import jobs
from tests.conftest import data_dir


def test_scores_are_probabilities_and_repeatable(spark):
    folder = data_dir("sf0.01")
    first = jobs.default_risk_model(spark, folder)
    stats = first.agg(F.count("*"), F.min("score"), F.max("score"), F.countDistinct("SK_ID_CURR")).first()
    assert stats[0] == stats[3] == jobs.clean_application_test(spark, folder).count()
    assert 0.0 <= stats[1] <= stats[2] <= 1.0
    second = jobs.default_risk_model(spark, folder)
    diff = first.join(second.withColumnRenamed("score", "s2"), "SK_ID_CURR").filter(
        F.abs(F.col("score") - F.col("s2")) > 1e-9
    )
    assert diff.count() == 0


def test_held_out_area_under_roc(spark):
    folder = data_dir("sf0.1")
    positives = (
        jobs.clean_application_train(spark, folder).filter((F.col("SK_ID_CURR") % 2 == 1) & (F.col("TARGET") == 1)).count()
    )
    assert positives >= 500
    assert jobs.default_risk_holdout_auc(spark, folder) >= 0.62
