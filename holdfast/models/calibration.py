"""Calibrate priority scores to churn probabilities while preserving their order."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count

from holdfast.operators.ranking import SCORE


def fit_calibration(scored: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic regression of churn on the score. Its `transform` adds `churn_probability`.

    Members are aggregated by score first. This gives the same fit, and a score shared by millions
    of members reaches the solver as one weighted point.
    """
    per_score = scored.groupBy(SCORE).agg(
        avg("churn").alias("churn_rate"), count("*").alias("members")
    )
    estimator = IsotonicRegression(
        featuresCol=SCORE,
        labelCol="churn_rate",
        weightCol="members",
        predictionCol="churn_probability",
    )
    return estimator.fit(per_score)
