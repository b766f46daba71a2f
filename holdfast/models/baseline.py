"""A small, explainable churn model: the odds of churn by outreach, activity and diagnosis."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, log1p, when, zeroifnull

from holdfast.dataset import Dataset
from holdfast.functions.numbers import sum_or_zero
from holdfast.models.training import as_vectors, require_both_classes
from holdfast.operators.diagnoses import with_code_flags
from holdfast.operators.members import rows_per_member
from holdfast.programme import PRIORITY_CONDITIONS
from holdfast.runtime import create_local_dataframe, materialize

L2_PENALTY = 0.0005


def adjusted_odds_ratios(dataset: Dataset, penalty: float = L2_PENALTY) -> DataFrame:
    """Fit a logistic regression on labelled members and return its coefficients and odds ratios.

    Minimises the mean log-loss plus `penalty` times the squared coefficients, which are not
    standardised. Members with identical features are aggregated into weighted rows first, so the
    solver iterates over far fewer rows than there are members.
    """
    activity_tables = dict(
        zip(("log_visits", "log_sessions", "log_claims"), dataset.activity.values())
    )
    terms = {
        "outreach": col("outreach"),
        **{name: log1p(zeroifnull(name)) for name in activity_tables},
        **{code: col(condition) for code, condition in PRIORITY_CONDITIONS.items()},
    }
    members = dataset.churn_labels.join(
        rows_per_member(activity_tables), "member_id", "left"
    )
    features = array(*[term.cast("double") for term in terms.values()])
    weighted_rows = materialize(
        with_code_flags(members, dataset.claims, PRIORITY_CONDITIONS)
        .groupBy("churn", "outreach", *activity_tables, *PRIORITY_CONDITIONS.values())
        .agg(count("*").alias("members"))
        .select("churn", "members", features.alias("features"))
    )
    class_sizes = [sum_or_zero(when(col("churn") == c, col("members"))) for c in (1, 0)]
    require_both_classes(*weighted_rows.agg(*class_sizes).first())

    model = LogisticRegression(
        labelCol="churn",
        weightCol="members",
        regParam=2 * penalty,
        standardization=False,
        tol=1e-8,
        maxIter=500,
    ).fit(as_vectors(weighted_rows))
    coefficients = {
        "intercept": model.intercept,
        **dict(zip(terms, model.coefficients.toArray())),
    }
    return create_local_dataframe(
        weighted_rows.sparkSession,
        [(term, value, math.exp(value)) for term, value in coefficients.items()],
        "term string, coefficient double, odds_ratio double",
    )
