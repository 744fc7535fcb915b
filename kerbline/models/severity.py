"""Predict whether an accident is severe from the features in its first report."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from kerbline.functions.accident import has_valid_severity, is_severe
from kerbline.models.features import categorical_features
from kerbline.operators.aggregates import count_by_key
from kerbline.operators.reshape import union_all
from kerbline.sources.inputs import create_local_dataframe
from kerbline.sources.scratch import staged


def _severe_label() -> Column:
    return when(has_valid_severity(), is_severe()).alias("severe")


def train(accidents: DataFrame, model_path: str) -> None:
    """Fit and save a logistic regression on accidents with a severity of 1 to 4."""
    features = categorical_features()
    labelled = accidents.filter(has_valid_severity()).withColumns(features)
    patterns = count_by_key(
        labelled, *features, _severe_label().cast("double").alias("label")
    )
    # One pseudo-observation per class keeps the coefficients finite if only one class is present.
    prior = create_local_dataframe(
        accidents.sparkSession,
        [(0.0, 1), (1.0, 1)],
        {"label": "double", "count": "bigint"},
    )
    stages = [
        FeatureHasher(inputCols=list(features), outputCol="features", numFeatures=4096),
        LogisticRegression(weightCol="count", regParam=0.005, maxIter=50, tol=1e-3),
    ]
    with staged(union_all([patterns, prior])) as training_data:
        Pipeline(stages=stages).fit(training_data).save(model_path)


def score(accidents: DataFrame, model_path: str) -> DataFrame:
    """Return each record's ``severe`` label and the saved model's predicted ``probability``."""
    scored = PipelineModel.load(model_path).transform(
        accidents.withColumns(categorical_features())
    )
    probability = vector_to_array(col("probability"))[1]
    return scored.select("record_id", _severe_label(), probability.alias("probability"))
