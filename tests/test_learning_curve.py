"""Test that the learning curve matches MLlib and, for stumps, reads only the split features."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, lit

from holdfast.models.boosting import BoostingParams, learning_curve
from holdfast.models.training import TrainingSet
from holdfast.runtime import create_local_dataframe
from tests.support import collect


@pytest.mark.parametrize(("depth", "unused"), [(1, float("nan")), (2, 0.0)])
def test_learning_curve_matches_mllib_and_ignores_unused_features(spark, depth, unused):
    rows = [(m, int(m % 7 + m % 3 > 5), [m % 7 / 10, m % 3, 0]) for m in range(80)]
    input_df = create_local_dataframe(
        spark, rows, "member_id bigint, churn int, features array<float>"
    )
    training_set = TrainingSet.of(input_df)
    model = BoostingParams(depth, trees=4).fit(training_set)
    features = array_append(F.slice("features", 1, 2), lit(unused).cast("float"))
    holdout_df = input_df.withColumn("features", features)
    curve = collect(learning_curve(model, training_set, holdout_df), "trees")
    expected = np.array(model.evaluateEachIteration(training_set.rows())) / 2
    np.testing.assert_allclose(curve.train_loss, expected, rtol=1e-12)
    np.testing.assert_allclose(curve.holdout_loss, expected, rtol=1e-12)
