"""Predict how long a newly reported accident will disrupt traffic, in minutes."""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, exp, ln, when

from kerbline.functions.clock import MINUTE, micros_between
from kerbline.models.features import band, categorical_features
from kerbline.operators.reshape import union_all
from kerbline.sources.inputs import create_local_dataframe
from kerbline.sources.scratch import staged

# Default prediction when there is no training data.
_PRIOR_MINUTES = 45.0


def _actual_minutes() -> Column:
    start = col("start_time")
    end = col("end_time")
    return when(end > start, micros_between(start, end) / MINUTE).alias(
        "actual_minutes"
    )


def _features() -> dict[str, Column]:
    return {
        **categorical_features(),
        "severity": col("severity").cast("string"),
        "stretch": band("distance_mi", 0.01, 0.25, 1),
    }


def train(accidents: DataFrame, model_path: str) -> None:
    """Fit and save a linear regression on log duration, using only positive durations."""
    features = _features()
    patterns = (
        accidents.filter("end_time > start_time")
        .withColumns(features)
        .groupBy(*features)
        .agg(avg(ln(_actual_minutes())).alias("label"), count("*").alias("count"))
    )
    prior = create_local_dataframe(
        accidents.sparkSession,
        [(math.log(_PRIOR_MINUTES), 1)],
        {"label": "double", "count": "bigint"},
    )
    stages = [
        FeatureHasher(inputCols=list(features), outputCol="features", numFeatures=1024),
        LinearRegression(weightCol="count", solver="normal", regParam=0.01),
    ]
    with staged(union_all([patterns, prior])) as training_data:
        Pipeline(stages=stages).fit(training_data).save(model_path)


def score(accidents: DataFrame, model_path: str) -> DataFrame:
    """Return each record's ``actual_minutes`` and the saved model's ``predicted_minutes``."""
    scored = PipelineModel.load(model_path).transform(
        accidents.withColumns(_features())
    )
    predicted = exp("prediction").alias("predicted_minutes")
    return scored.select("record_id", _actual_minutes(), predicted)
