"""Glue between named feature columns and MLlib's linear models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def feature_array(features: Sequence[Column]) -> Column:
    """The features as an array of doubles, with an unknown one as 0."""
    return F.array(
        *(F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features)
    )


def build_training_set(rows: DataFrame, label: str, *kept: str) -> DataFrame:
    """Rows with a ``features`` array, in the form that MLlib trains on."""
    features = array_to_vector("features").alias("features")
    return rows.select(features, F.col(label).cast("double").alias("label"), *kept)


def linear_score(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """The model's weighted sum of the ``features`` array, as plain generated arithmetic."""
    terms = (
        F.col("features")[at] * weight for at, weight in enumerate(model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))
