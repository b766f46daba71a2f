"""Shared classifier utilities: input preparation, class weighting and scoring."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from threading import Semaphore
from typing import Any

from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, lit, try_divide, when

from holdfast.dataset import Dataset
from holdfast.functions.draws import member_draw
from holdfast.operators.basis import DIMENSIONS
from holdfast.operators.encoders import TextEncoder
from holdfast.operators.features import (
    Activity,
    FeatureLayout,
    feature_array,
    label_columns,
)
from holdfast.operators.ordering import OrderedRows
from holdfast.operators.ranking import SCORE
from holdfast.programme import SEED
from holdfast.runtime import run_concurrently, materialize

# Maps members per task to the maximum number of tasks of that size. Training runs every task once
# per tree, so task size grows with task count to limit scheduling overhead.
_TASK_SIZES = {5_000: 8, 50_000: 4_096, 500_000: math.inf}

# Each concurrent fit caches its own copy of the training data. If the copies exceed memory, they
# spill to disk and are re-read for every tree.
MEMBERS_FITTED_AT_ONCE = 4_000_000


class SingleClassError(ValueError):
    """Raised when the training data has no churners or no non-churners."""


def model_input(features_df: DataFrame) -> DataFrame:
    """Convert a feature table to `member_id`, its label columns and one `features` array.

    Single precision halves the shuffle size during training and prevents trees from splitting
    between values that differ only by floating-point noise.
    """
    features_col = feature_array().cast("array<float>").alias("features")
    return features_df.select("member_id", *label_columns(features_df), features_col)


def select_features(df: DataFrame, indices: Sequence[int]) -> DataFrame:
    """Keep only the given indices of the `features` array."""
    return df.withColumn("features", array(*[col("features")[i] for i in indices]))


def as_vectors(df: DataFrame) -> DataFrame:
    """Convert the `features` array to an MLlib vector."""
    return df.withColumn("features", array_to_vector(col("features")))


def materialize_in_stable_order(
    members: DataFrame, count: int, fits: int = 1
) -> DataFrame:
    """Materialize one row per member with deterministic partitioning and sort order.

    MLlib samples by partition and row position, so this layout makes a seed produce the same model
    regardless of input files, row order or cluster size. The task limit is divided among the number
    of `fits` that will run in parallel.
    """
    target = max(
        min(count / size, max_tasks / fits) for size, max_tasks in _TASK_SIZES.items()
    )
    partitions = max(math.ceil(target), 2)
    return materialize(
        members.repartition(partitions, "member_id").sortWithinPartitions("member_id")
    )


def fit_in_parallel(
    spark: SparkSession, members: int, *fits: Callable[[], Any]
) -> list[Any]:
    """Run fits concurrently and return their results. More `members` per fit lowers concurrency."""
    semaphore = Semaphore(max(MEMBERS_FITTED_AT_ONCE // max(members, 1), 1))

    def run_throttled(fit: Callable[[], Any]) -> Any:
        with semaphore:
            return fit()

    return run_concurrently(spark, *[partial(run_throttled, fit) for fit in fits])


def require_both_classes(churners: int, stayers: int) -> None:
    """Raise `SingleClassError` if either class is empty."""
    if not churners or not stayers:
        raise SingleClassError(
            f"Training needs both classes, but has {churners} churners and {stayers} other members"
        )


def class_weight(churners: int, stayers: int) -> Column:
    """Return a `weight` column that gives both classes the same total weight."""
    churner_weight = try_divide(lit(stayers), lit(churners))
    return when(col("churn") == 1, churner_weight).otherwise(1.0).alias("weight")


@dataclass(frozen=True)
class TrainingSet:
    """Model input materialized in a stable order and validated to contain both classes."""

    inputs: DataFrame
    churners: int
    stayers: int

    def __post_init__(self) -> None:
        require_both_classes(self.churners, self.stayers)

    @classmethod
    def of(cls, materialized_df: DataFrame) -> TrainingSet:
        """Count and validate the classes in the output of `materialize_in_stable_order`."""
        return cls(materialized_df, *_count_classes(materialized_df))

    def where(self, condition: Column, fits: int = 1) -> TrainingSet:
        """Return a subset with its own class weights, partitioned for `fits` parallel fits."""
        subset_df = self.inputs.where(condition)
        class_counts = _count_classes(subset_df)
        return TrainingSet(
            materialize_in_stable_order(subset_df, sum(class_counts), fits),
            *class_counts,
        )

    def side_by_side(self, *fits: Callable[[], Any]) -> list[Any]:
        """Run `fits` with `fit_in_parallel`, limiting concurrency by this training set's size."""
        return fit_in_parallel(
            self.inputs.sparkSession, self.churners + self.stayers, *fits
        )

    def rows(self) -> DataFrame:
        """Return the weighted, vectorized rows for fitting an MLlib estimator."""
        return self.weighted(self.inputs)

    def weighted(self, df: DataFrame) -> DataFrame:
        """Convert any model input to vectors and add this training set's class `weight`."""
        return as_vectors(df).select("*", class_weight(self.churners, self.stayers))


def prepare_training(
    dataset: Dataset,
    encoder: TextEncoder,
    dimensions: int = DIMENSIONS,
    activity: Callable[[], Activity] | None = None,
) -> tuple[FeatureLayout, TrainingSet]:
    """Fit the feature layout on a labelled dataset and materialize all members as model input.

    The label count approximates the member count, so the feature matrix is written only once.
    """
    layout, features_df = FeatureLayout.fit_transform(
        dataset, encoder, dimensions, activity=activity
    )
    materialized_df = materialize_in_stable_order(
        model_input(features_df), dataset.churn_labels.count()
    )
    return layout, TrainingSet.of(materialized_df)


def with_probability(
    df: DataFrame, classifier: ProbabilisticClassificationModel, output_col: str
) -> DataFrame:
    """Add the predicted churn probability. The `features` column must already be a vector."""
    probability = vector_to_array(col(classifier.getProbabilityCol()))[1]
    return classifier.transform(df).select(*df.columns, probability.alias(output_col))


def score(df: DataFrame, classifier: ProbabilisticClassificationModel) -> DataFrame:
    """Return each member's `prioritization_score` and any label columns in the input."""
    label_cols = [
        c for c in ("churn", "outreach", "signup_date", "subset") if c in df.columns
    ]
    scored_df = with_probability(as_vectors(df), classifier, SCORE)
    return scored_df.select("member_id", SCORE, *label_cols)


def shuffled_matrix(features_df: DataFrame, seed: int = SEED) -> DataFrame:
    """Return labelled, weighted feature arrays with a seeded random order for external trainers."""
    df = materialize(
        features_df.select("member_id", "churn", feature_array().alias("features"))
    )
    sort_keys = [member_draw("shuffle", seed), "member_id"]
    shuffled = OrderedRows(df, sort_keys, sums={"churners": "churn"})
    churners = shuffled.total("churners")
    weight = class_weight(churners, shuffled.total() - churners)
    position = col("rank").alias("shuffle_position")
    return shuffled.rows().select("member_id", position, "churn", weight, "features")


def _count_classes(members: DataFrame) -> tuple[int, int]:
    churn = col("churn")
    return members.agg(count_if(churn == 1), count_if(churn == 0)).first()
