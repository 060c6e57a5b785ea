"""Score documents by quality, learnt from pairs of which one is better.

A Bradley-Terry model: the chance that document a is preferred to b is the
logistic function of ``score(a) - score(b)``, so logistic regression without
intercept on feature differences gives the weights of a linear score. The
threshold is the quantile of the training scores that matches the share of bad
documents; scores are then mapped to 0..1 with the threshold at 0.7.

Features are ratios of kinds of characters in the text alone, counted for a
whole Arrow batch at once.

Defined results: NULL and empty texts have all features 0 and one fixed score.
Repeated rows get equal scores. With labels of one class only, the score is
that class for every text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from scrubline.llm.text_arrays import slices
from scrubline.scratch import new_run_dir

#: Rows of the rarer label that are paired within one group, about.
GROUPED = 100
#: Quantiles of the scores are right to one rank in so many.
RANKS = 100_000
#: Better documents that every worse one is paired with.
PAIRS = 4
PASS_SCORE = 0.7


@dataclass(frozen=True)
class QualityModel:
    weights: tuple[float, ...]
    threshold: float
    scale: float


def _classes() -> np.ndarray:
    """Which of the counted kinds each byte value belongs to, one row per kind."""
    kinds = [b"#*$%&<>{}\\^~=", b"|", bytes(range(65, 91)), b"!?", b".", b"0123456789", b" \t\n\v\f\r", bytes([*range(128), *range(192, 256)])]
    return np.array([np.isin(np.arange(256), list(kind)) for kind in kinds])


CLASSES = _classes()


def text_features(texts: pa.Array) -> np.ndarray:
    """Bounded ratios of each text, one row per text; all 0 for NULL or empty text."""
    rows = [np.zeros((0, 7))]
    for _, _, data, bounds in slices(texts):
        counts = []
        for members in CLASSES:
            sums = np.zeros(len(data) + 1, np.int32)
            np.cumsum(members[data], out=sums[1:])
            counts.append(np.diff(sums[bounds]).astype(float))
        symbols, bars, capitals, shouts, stops, digits, white, chars = counts
        words, chars = white + 1, np.maximum(chars, 1)
        per_word = [symbols / words, bars / words, shouts / words, 5 * stops / words, chars / words / 20]
        ratios = np.stack([*(np.minimum(x, 1) for x in per_word), capitals / chars, digits / chars], axis=1)
        rows.append(ratios * (np.diff(bounds) > 0)[:, None])
    return np.concatenate(rows)


def features(text: Column) -> Column:
    """The ratios of a text column as an array column."""

    def measure(texts: pa.Array) -> pa.Array:
        return pa.array(text_features(texts).tolist(), pa.list_(pa.float64()))

    return F.arrow_udf(measure, "array<double>")(text)


def _pairs(rows: DataFrame, together: int) -> DataFrame:
    """Differences of features between better and worse rows; pairs are made in groups, so that no task needs all rows.

    Equal rows are paired once, with their numbers as weight.
    """
    keys = Window.partitionBy("group", "label").orderBy(F.xxhash64("x"), "x")
    placed = (
        rows.groupBy("label", "x").agg(F.count("*").alias("n"))
        .withColumn("group", F.pmod(F.xxhash64("x", "label"), F.lit(together)))
        .withColumn("place", F.row_number().over(keys) - 1)
    )
    sizes = placed.groupBy("group").agg(F.count_if(F.col("label") == 1).alias("g"), F.count_if(F.col("label") == 0).alias("w")).where("g > 0 AND w > 0")
    matched = sizes.select("*", F.explode(F.sequence(F.lit(0), PAIRS * F.greatest("g", "w") - 1)).alias("m")).selectExpr(
        "group", "m % g AS better_place", "(m * 7 + m DIV w) % w AS worse_place", "IF(m % 2 = 0, 1D, -1D) AS sign"
    )
    side = lambda label, name: placed.where(F.col("label") == label).select("group", F.col("place").cast("long").alias(f"{name}_place"), F.col("x").alias(name), F.col("n").alias(f"{name}_n"))
    return matched.join(side(1, "better"), ["group", "better_place"]).join(side(0, "worse"), ["group", "worse_place"]).select(
        (F.col("sign") > 0).cast("double").alias("label"),
        (F.col("better_n") * F.col("worse_n")).cast("double").alias("weight"),
        array_to_vector(F.expr("zip_with(better, worse, (a, b) -> (a - b) * sign)")).alias("features"),
    )


def fit(labelled: DataFrame, text_col: str, label_col: str) -> QualityModel:
    """Fit on all rows labelled 1 (better) or 0 (worse).

    ``text_col`` may also hold the texts' :func:`features`, so that texts need not travel to meet their labels.
    """
    spark = labelled.sparkSession
    path = new_run_dir(spark, "quality-features")
    measured = isinstance(labelled.schema[text_col].dataType, ArrayType)
    labelled.where(F.col(label_col).isin(0, 1)).select(
        F.col(label_col).cast("int").alias("label"), (F.col(text_col) if measured else features(F.col(text_col))).alias("x")
    ).write.parquet(path)
    rows = spark.read.parquet(path)
    good, bad = rows.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    if not good or not bad:
        return QualityModel((), 0.0, 1.0 if good else -1.0)
    pairs = _pairs(rows, max(1, min(good, bad) // GROUPED))
    fitted = LogisticRegression(fitIntercept=False, regParam=1e-4, maxIter=50, weightCol="weight").fit(pairs)
    weights = [float(w) for w in fitted.coefficients.toArray()]
    total = sum((F.col("x")[k] * w for k, w in enumerate(weights)), F.lit(0.0))
    scored = rows.select("label", total.alias("score"))
    of = lambda label: F.when(F.col("label") == label, F.col("score"))
    low, high, below = scored.agg(
        F.percentile_approx(of(0), 0.5, RANKS), F.percentile_approx(of(1), 0.5, RANKS), F.percentile_approx("score", bad / (good + bad), RANKS)
    ).first()
    above = scored.where(F.col("score") > below).agg(F.min("score")).first()[0]
    threshold = below if above is None else (below + above) / 2
    return QualityModel(tuple(weights), threshold, 4 / max(high - low, 1e-6))


def score(text: Column, model: QualityModel) -> Column:
    """The quality of a text from 0 to 1; ``PASS_SCORE`` is the model's quantile threshold."""
    offset = math.log(PASS_SCORE / (1 - PASS_SCORE))

    def rate(texts: pa.Array) -> pa.Array:
        if not model.weights:
            return pa.array(np.full(len(texts), float(model.scale > 0)))
        total = text_features(texts) @ np.array(model.weights)
        return pa.array(1 / (1 + np.exp(-np.clip((total - model.threshold) * model.scale + offset, -500, 500))))

    return F.arrow_udf(rate, "double")(text)
