"""Logistic regression and user profile features shared by the prediction models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import sum_columns, zero_if_null


def profile_features() -> list[Column]:
    """Return indicator columns for age band and sex. None is set if the profile is missing."""
    age, sex = F.col("age"), F.col("sex")
    bands = [
        age.between(low, high) for low, high in ((1, 19), (20, 34), (35, 50), (51, 100))
    ]
    return [*bands, sex == "female", sex == "male"]


def fit_and_score(
    training: DataFrame, label: Column, scoring: DataFrame, features: Sequence[Column]
) -> DataFrame:
    """Fit on ``training`` and add the predicted ``label`` probability to ``scoring`` as ``score``.

    Null features are treated as 0. Empty or single-class training data yields a smoothed base rate.
    """
    values = [zero_if_null(value.cast("double")) for value in features]
    vector = array_to_vector(F.array(*values))
    examples = training.select(
        vector.alias("features"), label.cast("double").alias("label")
    )
    total, positives = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if positives in (0, total):
        return scoring.withColumn("score", F.lit((positives + 1) / (total + 2)))
    model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(examples)
    # Avoid model.transform: it serializes the training summary and with it the Spark session,
    # which is not serializable once any query has observed metrics.
    terms = [
        value * weight
        for value, weight in zip(values, model.coefficients.toArray().tolist())
    ]
    return scoring.withColumn(
        "score", 1 / (1 + F.exp(-(sum_columns(terms) + model.intercept)))
    )
