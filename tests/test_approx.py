"""The approximate statistics stay within their stated error of the exact answer."""

import duckdb
import pytest

from scrubline.plans import jobs
from tests.conftest import data_dir

DATASETS = ["odd", "sf0.001", "sf0.01"]


def _sorted_values(folder, table, column):
    con = duckdb.connect()
    rows = con.execute(
        f'SELECT "{column}" FROM read_parquet(\'{folder}/{table}.parquet\') WHERE "{column}" IS NOT NULL '
        f'AND NOT isnan(CAST("{column}" AS DOUBLE)) ORDER BY 1'
    ).fetchall()
    return [float(r[0]) for r in rows]


def _rank_ok(values, reported, target_pos, slack):
    """Whether a position within ``slack`` of the target holds the value; the nearest one where there is none."""
    allowed = [i for i in range(len(values)) if abs(i - target_pos) <= slack] or [round(target_pos)]
    return any(values[i] == reported for i in allowed)


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_caps_rank_error(spark, dataset):
    folder = data_dir(dataset)
    for row in jobs.approx_amount_caps(spark, folder).collect():
        values = _sorted_values(folder, "application_train", row["column_name"])
        n = len(values)
        assert _rank_ok(values, row["cap"], (n - 1) * 0.99, 0.001 * n), row


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_fences_rank_error(spark, dataset):
    folder = data_dir(dataset)
    for row in jobs.approx_iqr_fences(spark, folder).collect():
        values = _sorted_values(folder, row["table_name"], row["column_name"])
        n = len(values)
        assert _rank_ok(values, row["q1"], (n - 1) * 0.25, 0.01 * n), row
        assert _rank_ok(values, row["q3"], (n - 1) * 0.75, 0.01 * n), row
        iqr = row["q3"] - row["q1"]
        assert iqr != 0
        assert row["low"] == row["q1"] - 1.5 * iqr and row["high"] == row["q3"] + 1.5 * iqr


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_distinct_within_two_percent(spark, dataset):
    folder = data_dir(dataset)
    exact = {r["table_name"]: r for r in jobs.duplicate_drop_count(spark, folder).collect()}
    for row in jobs.approx_duplicate_drop_count(spark, folder).collect():
        truth = exact[row["table_name"]]
        assert row["rows_before"] == truth["rows_before"]
        assert abs(row["rows_after"] - truth["rows_after"]) <= 0.02 * truth["rows_after"]
        assert row["rows_dropped"] == row["rows_before"] - row["rows_after"]
