"""Tests for scoring with the classifier shared by the prediction models."""

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import Observation
from pyspark.sql import functions as F

from shoptrail.models.classifier import fit_and_score
from tests.shops import make_df, collect_sorted


def test_scores_match_model_probabilities_after_observing_metrics(spark, monkeypatch):
    original_fit, models = LogisticRegression.fit, []
    monkeypatch.setattr(
        LogisticRegression,
        "fit",
        lambda *args: models.append(original_fit(*args)) or models[0],
    )
    spark.range(3).observe(Observation(), F.count("*")).collect()
    training_df = make_df(spark, "x double, y double", [(x, x % 3) for x in range(20)])
    rows = [(None, 1.0), (-1e6, 0.0), (4.0, 2.0), (12.0, 0.0), (1e6, 1.0)]
    scoring_df = make_df(spark, "x double, y double", rows).repartition(2)
    result_df = fit_and_score(
        training_df, F.col("x") > 9, scoring_df, [F.col("x"), F.col("y")]
    )
    expected = [
        models[0].predictProbability(Vectors.dense(x or 0, y))[1] for x, y in rows
    ]
    assert [score for *_, score in collect_sorted(result_df)] == pytest.approx(
        expected, rel=1e-12
    )
