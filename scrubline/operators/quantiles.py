"""Exact and approximate column quantiles.

Every quantile here uses linear interpolation at position ``(n - 1) * p`` over
the sorted non-missing values (NaN counts as missing), the rule that the caps
and the Tukey fences are defined by.

``"exact"`` (default)
    A sketch of each column gives a narrow range around the wanted rank. The
    values below the range are then counted as a whole, and those inside it in
    bins. If a bin with the rank holds several values, it is cut into bins again;
    if the sketch missed the rank, the whole column is. Each task sends at most
    one row per bin, however many rows, tasks or copies of a value there are.
    Columns take two passes and a count, at every table size.

``"approx"``
    The sketch alone. The result is a value of the column at most
    ``n / accuracy`` ranks from the wanted one.

``"percentile"``
    Spark's ``percentile`` aggregate. Its final step holds every distinct value
    of a column in one task, so it serves as a check on small tables only.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrubline.functions.columns import missing_value_free

QUANTILE_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType(), False),
        T.StructField("prob", T.DoubleType(), False),
        T.StructField("value", T.DoubleType(), True),
        T.StructField("n", T.LongType(), False),
    ]
)

DEFAULT_ACCURACY = 10_000
BINS = 1_024
#: Share of a column's values in the range that is looked into around a rank.
RANGE = 0.004


@dataclass
class _Rank:
    """A wanted rank among the values of a column, looked for in ``low..high``."""

    column: str
    rank: int
    low: float
    high: float
    found: bool = False

    @property
    def value(self) -> float:
        return _infinite(self.low)


def _infinite(value: float) -> float:
    """Undo what :func:`_values` does to infinities."""
    return math.copysign(math.inf, value) if abs(value) == sys.float_info.max else value


def interpolate(lower_value: float, higher_value: float, position: float) -> float:
    """Linear interpolation between the values at floor and ceil of ``position``.

    Written in the same arithmetic as Spark's ``percentile`` so that both exact
    methods return bit-identical doubles.
    """
    lower = math.floor(position)
    higher = math.ceil(position)
    if higher == lower or higher_value == lower_value:
        return float(lower_value)
    return (higher - position) * lower_value + (position - lower) * higher_value


def _as_double(df: DataFrame, name: str):
    return missing_value_free(df, name).cast("double")


def _percentile_rows(df: DataFrame, columns: list[str], probs: list[float]) -> list[tuple]:
    aggs = []
    for j, name in enumerate(columns):
        aggs.append(F.count(_as_double(df, name)).alias(f"n{j}"))
        aggs.append(F.percentile(_as_double(df, name), F.array(*[F.lit(p) for p in probs])).alias(f"q{j}"))
    row = df.agg(*aggs).first()
    out = []
    for j, name in enumerate(columns):
        n = int(row[f"n{j}"])
        values = row[f"q{j}"]
        for k, p in enumerate(probs):
            out.append((name, p, None if n == 0 or values is None else float(values[k]), n))
    return out


def _values(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(c, v)``: every value with its column's place in ``columns``, so that one expression serves all columns."""
    entries = [F.struct(F.lit(c).alias("c"), missing_value_free(df, name).cast("double").alias("v")) for c, name in enumerate(columns)]
    rows = df.select(F.explode(F.array(*entries)).alias("x")).select("x.c", "x.v").where("v IS NOT NULL")
    most = F.lit(sys.float_info.max)
    # Infinities become the largest doubles, so that ranges can be cut into bins.
    return rows.withColumn("v", F.greatest(F.least("v", most), -most))


def _bins(df: DataFrame, ranges: list[tuple[str, float, float]]) -> dict[tuple, list]:
    """Bins of each range ``(column, low, high)``: count, smallest and largest value; the values under it are the first bin.

    The smallest and largest value of a range fall into different bins, so a
    bin of a range with two values or more is always narrower than the range.
    """
    columns = sorted({name for name, _, _ in ranges})
    of_column: list[list] = [[] for _ in columns]
    for k, (name, low, high) in enumerate(ranges):
        of_column[columns.index(name)].append(F.struct(F.lit(k).alias("range"), F.lit(low).alias("low"), F.lit(high).alias("high")))
    looked_for = F.get(F.array(*(F.array(*r) for r in of_column)), F.col("c"))
    rows = _values(df, columns).select("v", F.explode(looked_for).alias("r")).where("v <= r.high")
    # Halves keep the width of a range finite.
    share = (F.col("v") / 2 - F.col("r.low") / 2) / (F.col("r.high") / 2 - F.col("r.low") / 2)
    number = F.when(F.col("v") < F.col("r.low"), -1).when(F.col("v") == F.col("r.low"), 0).otherwise(F.floor(share * (BINS - 1)).cast("int"))
    counted = rows.groupBy("r.range", number.alias("bin")).agg(F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
    found: dict[tuple, list] = {key: [] for key in ranges}
    for row in sorted(counted.collect(), key=lambda r: r.low):
        found[ranges[row.range]].append(row)
    return found


def _sketched(df: DataFrame, ranks: set[tuple[str, int]], counts: dict[str, int], accuracy: int) -> dict[tuple[str, int], float]:
    """The values near the given ranks of columns, at most ``n / accuracy`` ranks away; the first and last are exact."""
    if not ranks:
        return {}
    shares = {(name, rank): (rank + 0.5) / counts[name] for name, rank in ranks}
    points = sorted({0.0, 1.0, *shares.values()})
    for name, rank in ranks:
        if rank in (0, counts[name] - 1):
            shares[(name, rank)] = float(rank > 0)
    columns = sorted({name for name, _ in ranks})
    rows = _values(df, columns).groupBy("c").agg(F.percentile_approx("v", points, accuracy).alias("values")).collect()
    values = {columns[row.c]: dict(zip(points, row["values"], strict=True)) for row in rows}
    return {(name, rank): values[name][share] for (name, rank), share in shares.items()}


def _find(df: DataFrame, wanted: list[_Rank], whole: dict[str, tuple[float, float]]) -> None:
    """Find the value at every rank, starting from the ranges that a sketch gave."""
    while left := [r for r in wanted if not r.found]:
        bins = _bins(df, sorted({(r.column, r.low, r.high) for r in left}))
        for r in left:
            below = 0
            for row in bins[(r.column, r.low, r.high)]:
                if below + row.n > r.rank:
                    break
                below += row.n
            # Outside its range, a rank is looked for in the whole column.
            inside = below <= r.rank < below + row.n and row.bin >= 0
            r.low, r.high = (row.low, row.high) if inside else whole[r.column]
            r.found = inside and row.low == row.high


def quantile_rows(
    df: DataFrame,
    columns: list[str],
    probs: list[float],
    method: str = "exact",
    accuracy: int = DEFAULT_ACCURACY,
) -> list[tuple]:
    """``(column_name, prob, value, n)`` for every column and probability.

    ``value`` is None for a column with no non-missing value. The statistics are
    computed eagerly, like any fitted state; at most ``BINS`` rows for each
    range looked into reach the driver.
    """
    columns, probs = list(columns), [float(p) for p in probs]
    if not columns:
        return []
    if method == "percentile":
        return _percentile_rows(df, columns, probs)
    if method not in ("exact", "approx"):
        raise ValueError(f"unknown quantile method {method!r}")

    row = df.agg(*(F.count(missing_value_free(df, name)).alias(f"n{c}") for c, name in enumerate(columns))).first()
    counts = dict(zip(columns, row, strict=True))
    present = [name for name in columns if counts[name]]
    if method == "approx":
        nearest = {(name, p): round((counts[name] - 1) * p) for name in present for p in probs}
        at = _sketched(df, {(name, rank) for (name, _), rank in nearest.items()}, counts, accuracy)
        return [(name, p, _infinite(at[(name, nearest[(name, p)])]) if counts[name] else None, counts[name]) for name in columns for p in probs]

    # The sketch may be off by a quarter of the range, so the rank is inside.
    ranks = {(name, place((counts[name] - 1) * p)) for name in present for p in probs for place in (math.floor, math.ceil)}
    around = {}
    for name, rank in ranks:
        aside = int(counts[name] * RANGE / 2)
        around[(name, rank)] = max(rank - aside, 0), min(rank + aside, counts[name] - 1)
    ends = {(name, end) for (name, _), both in around.items() for end in both} | {(name, end) for name in present for end in (0, counts[name] - 1)}
    at = _sketched(df, ends, counts, round(4 / RANGE))
    wanted = {(name, rank): _Rank(name, rank, at[(name, low)], at[(name, high)]) for (name, rank), (low, high) in around.items()}
    _find(df, list(wanted.values()), {name: (at[(name, 0)], at[(name, counts[name] - 1)]) for name in present})

    rows = []
    for name in columns:
        n = counts[name]
        for p in probs:
            position = (n - 1) * p
            value = None
            if n:
                low, high = wanted[(name, math.floor(position))], wanted[(name, math.ceil(position))]
                value = interpolate(low.value, high.value, position)
            rows.append((name, p, value, n))
    return rows


def quantile_table(
    spark: SparkSession,
    df: DataFrame,
    columns: list[str],
    probs: list[float],
    method: str = "exact",
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """:func:`quantile_rows` as a small DataFrame ``(column_name, prob, value, n)``."""
    return spark.createDataFrame(quantile_rows(df, columns, probs, method, accuracy), QUANTILE_SCHEMA)
