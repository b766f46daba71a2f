"""Two-model (T-learner) uplift estimation, with one churn model per outreach arm.

The highest-risk members are not always the ones outreach would retain. The estimate assumes
unconfoundedness: outreach was randomly assigned among members with the same features.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import asinh, col, transform

from holdfast.models.training import TrainingSet, as_vectors, with_probability
from holdfast.runtime import run_concurrently

# The ridge penalty acts as a prior with this sample size, so it weakens as an arm grows. The
# difference of two high-variance models is mostly noise, so linear models are used, not trees.
_PRIOR_MEMBERS = 500
_MIN_PENALTY = 1e-3


@dataclass(frozen=True)
class UpliftModel:
    """Logistic regressions of churn without and with outreach. Neither is class-weighted."""

    without_outreach: LogisticRegressionModel
    with_outreach: LogisticRegressionModel

    @classmethod
    def fit(cls, labelled_df: DataFrame) -> UpliftModel:
        """Fit on materialized, labelled model input. Each arm must contain both classes."""
        training_set = TrainingSet.of(_log_scale_features(labelled_df))

        def fit_arm(outreach: int) -> LogisticRegressionModel:
            arm = training_set.where(col("outreach") == outreach, fits=2)
            penalty = max(_PRIOR_MEMBERS / (arm.churners + arm.stayers), _MIN_PENALTY)
            return LogisticRegression(labelCol="churn", regParam=penalty, tol=1e-4).fit(
                arm.rows()
            )

        fits = [partial(fit_arm, outreach) for outreach in (0, 1)]
        return cls(*run_concurrently(labelled_df.sparkSession, *fits))

    def estimate(self, df: DataFrame) -> DataFrame:
        """Replace `features` with `risk_without`, `risk_with` and their difference, `uplift`."""
        risks_df = with_probability(
            as_vectors(_log_scale_features(df)), self.without_outreach, "risk_without"
        )
        risks_df = with_probability(risks_df, self.with_outreach, "risk_with").drop(
            "features"
        )
        return risks_df.withColumn("uplift", col("risk_without") - col("risk_with"))


def _log_scale_features(df: DataFrame) -> DataFrame:
    """Log-scale counts and gaps (asinh) so outliers such as kiosks don't skew a linear model."""
    return df.withColumn("features", transform("features", lambda value: asinh(value)))
