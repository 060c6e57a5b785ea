"""A binary classifier over a cleaned table, trained and scored with Spark ML.

Numeric columns go in as they are (they are zero-filled by cleaning; any
remaining gap becomes 0 here); text columns are hashed into a vector of fixed
width, so free text needs no dictionary and new codes need no refit; a missing
code adds nothing. A logistic regression
with standardised features is fitted by Spark's distributed L-BFGS, so the
training data never leaves the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrubline.functions.columns import ROW_ORDER, missing_value_free

#: Width of the vector that all text codes are hashed into.
HASHED_CODES = 1 << 12


def feature_columns(df: DataFrame, exclude: Sequence[str]) -> tuple[list[str], list[str]]:
    skip = set(exclude) | {ROW_ORDER}
    numeric, text = [], []
    for f in df.schema.fields:
        if f.name in skip:
            continue
        if isinstance(f.dataType, T.StringType):
            text.append(f.name)
        elif isinstance(f.dataType, (T.LongType, T.IntegerType, T.DoubleType, T.FloatType, T.ShortType)):
            numeric.append(f.name)
    return numeric, text


def _prepared(df: DataFrame, numeric: Sequence[str]) -> DataFrame:
    """Numbers as doubles, each with a 0/1 companion marking a zero.

    Cleaning writes 0 into gaps, so "is zero" carries the missing-value signal
    a linear model cannot see in the value itself.
    """
    values = {c: F.coalesce(missing_value_free(df, c).cast("double"), F.lit(0.0)) for c in numeric}
    zeros = {f"{c}__zero": (values[c] == F.lit(0.0)).cast("double") for c in numeric}
    return df.withColumns({**values, **zeros})


def fit_binary_classifier(
    train: DataFrame,
    label: str,
    exclude: Sequence[str] = (),
    reg_param: float = 0.03,
    max_iter: int = 100,
) -> PipelineModel:
    """Fit on the rows whose ``label`` is present; ``exclude`` lists columns never used as features."""
    numeric, text = feature_columns(train, [label, *exclude])
    stages = []
    encoded = []
    if text:
        stages.append(FeatureHasher(inputCols=text, outputCol="__codes__vec", numFeatures=HASHED_CODES))
        encoded.append("__codes__vec")
    zero_flags = [f"{c}__zero" for c in numeric]
    stages.append(
        VectorAssembler(inputCols=[*numeric, *zero_flags, *encoded], outputCol="__features", handleInvalid="keep")
    )
    stages.append(
        LogisticRegression(
            featuresCol="__features",
            labelCol="__label",
            probabilityCol="__probability",
            rawPredictionCol="__raw",
            predictionCol="__prediction",
            regParam=reg_param,
            elasticNetParam=0.0,
            maxIter=max_iter,
            standardization=True,
        )
    )
    labelled = _prepared(train, numeric).filter(F.col(label).isNotNull()).withColumn("__label", F.col(label).cast("double"))
    return Pipeline(stages=stages).fit(labelled)


def score(model: PipelineModel, df: DataFrame, id_column: str, exclude: Sequence[str] = ()) -> DataFrame:
    """``(id_column, score)``: the predicted probability of the positive class, in [0, 1]."""
    numeric = [c for c in model.stages[-2].getInputCols() if not c.endswith(("__vec", "__zero"))]
    scored = model.transform(_prepared(df, [c for c in numeric if c in df.columns]))
    return scored.select(id_column, vector_to_array(F.col("__probability"))[1].alias("score"))


def area_under_roc(scored: DataFrame, labels: DataFrame, id_column: str, label: str) -> float:
    """Area under the ROC curve of ``score`` against ``label``, joined on ``id_column``."""
    joined = scored.join(labels.select(id_column, F.col(label).cast("double").alias("__label")), id_column)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="__label", metricName="areaUnderROC")
    return float(evaluator.evaluate(joined.filter(F.col("__label").isNotNull())))
