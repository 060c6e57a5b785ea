"""The exact quantile equals Spark's percentile, skewed data included."""

import math
import time

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scrubline.operators.quantiles import interpolate, quantile_rows


def _reference(values, p):
    xs = sorted(v for v in values if v is not None)
    pos = (len(xs) - 1) * p
    return interpolate(xs[math.floor(pos)], xs[math.ceil(pos)], pos)


def test_bracketed_matches_percentile_with_a_hot_value(spark):
    # A third of the rows hold one value, the rest are spread out; nulls mixed in.
    df = spark.range(60_000).select(
        F.when(F.col("id") % 3 == 0, F.lit(42.0))
        .when(F.col("id") % 97 == 0, F.lit(None))
        .otherwise((F.col("id") * 7919 % 100_003).cast("double"))
        .alias("x"),
        (F.col("id") % 5).cast("long").alias("y"),
    )
    probs = [0.0, 0.25, 0.5, 0.75, 0.99, 1.0]
    exact = quantile_rows(df, ["x", "y"], probs, method="percentile")
    bracketed = quantile_rows(
        df, ["x", "y"], probs, method="exact"
    )
    for (c1, p1, v1, n1), (c2, p2, v2, n2) in zip(exact, bracketed):
        assert (c1, p1, n1) == (c2, p2, n2)
        assert v1 == v2, (c1, p1, v1, v2)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-50, 50)), min_size=1, max_size=40), st.sampled_from([0.25, 0.75, 0.99]))
def test_bracketed_matches_sorted_interpolation(spark, values, p):
    df = spark.createDataFrame([(None if v is None else float(v),) for v in values], "x double")
    ((_, _, value, n),) = quantile_rows(
        df, ["x"], [p], method="exact"
    )
    present = [v for v in values if v is not None]
    assert n == len(present)
    if present:
        assert math.isclose(value, _reference([float(v) for v in present], p), rel_tol=1e-12, abs_tol=1e-12)
    else:
        assert value is None


def test_nan_is_missing(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (3.0,)], "x double")
    ((_, _, value, n),) = quantile_rows(df, ["x"], [0.5])
    assert n == 2 and value == 2.0


def test_extreme_ranges_and_infinities(spark):
    values = [float("-inf"), -1e308, -1e-300, 0.0, 5e-324, 1e-323, 1.0, 1.0 + 2**-52, 1e308, 1.7e308, float("inf")]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    probs = [k / 10 for k in range(11)]
    assert [r[2] for r in quantile_rows(df, ["x"], probs)] == values


def test_many_partitions_of_shuffled_values(spark):
    # 400 map tasks with values in no order: each sends a row per bin at most.
    df = spark.range(0, 800_000, 1, 400).select((F.col("id") * 104_729 % 800_011).cast("double").alias("x"))
    expected = sorted(i * 104_729 % 800_011 for i in range(800_000))
    start = time.monotonic()
    ((_, _, value, n),) = quantile_rows(df, ["x"], [0.99])
    assert n == 800_000 and math.isclose(value, interpolate(expected[791999], expected[792000], (n - 1) * 0.99), rel_tol=1e-12)
    assert time.monotonic() - start < 60


def test_approx_is_a_value_near_the_rank(spark):
    df = spark.range(50_000).select((F.col("id") * 7919 % 50_021).cast("double").alias("x"))
    values = sorted(i * 7919 % 50_021 for i in range(50_000))
    ((_, _, value, _),) = quantile_rows(df, ["x"], [0.3], method="approx", accuracy=1_000)
    assert abs(values.index(value) - 49_999 * 0.3) <= 50
