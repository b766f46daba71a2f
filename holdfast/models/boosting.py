"""Class-weighted gradient-boosted trees for churn scoring, with model inspection utilities."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    exp,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from holdfast.functions.vectors import to_matrix
from holdfast.models.training import (
    TrainingSet,
    as_vectors,
    class_weight,
    select_features,
)
from holdfast.operators.ranking import SCORE
from holdfast.programme import SEED
from holdfast.runtime import run_concurrently, typed_literal, create_local_dataframe

_CANDIDATE_SPLITS = 64

# MLlib's margin is half the log-odds, and its logistic loss is twice the usual log-loss.
_MLLIB_SCALE = 2


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters of the boosted model. Defaults to 50 decision stumps."""

    max_depth: int = 1
    learning_rate: float = 0.2
    trees: int = 50

    def fit(self, training: TrainingSet) -> GBTClassificationModel:
        """Fit with logistic loss. MLlib truncates lineage using the session's checkpoint dir."""
        estimator = GBTClassifier(
            labelCol="churn",
            weightCol="weight",
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            maxIter=self.trees,
            maxBins=_CANDIDATE_SPLITS,
            seed=SEED,
        )
        return estimator.fit(training.rows())


@dataclass(frozen=True)
class Tree:
    """A tree's splits, as (feature index, threshold) pairs, and its leaf log-odds, in order."""

    tests: list[tuple[int, float]]
    leaves: list[float]


def read_trees(classifier: GBTClassificationModel) -> list[Tree]:
    """Parse the trees in boosting order. PySpark only exposes their nodes as a debug string."""
    descriptions = re.split(r"Tree \d+ \(weight .*\):", classifier.toDebugString)[1:]
    return [
        Tree(
            [
                (int(i), float(x))
                for i, x in re.findall(r"If \(feature (\d+) <= (\S+)\)", text)
            ],
            [
                _MLLIB_SCALE * weight * float(x)
                for x in re.findall(r"Predict: (\S+)", text)
            ],
        )
        for text, weight in zip(descriptions, classifier.treeWeights, strict=True)
    ]


def stumps(classifier: GBTClassificationModel) -> list[tuple[int, float, float, float]]:
    """Return each depth-one tree as (feature index, threshold, left log-odds, right log-odds)."""
    trees = read_trees(classifier)
    if any(len(tree.tests) > 1 for tree in trees):
        raise ValueError("Only trees of depth one can be written as single rules")
    return [
        (*(tree.tests or [(0, 0.0)])[0], tree.leaves[0], tree.leaves[-1])
        for tree in trees
    ]


def rule_table(spark: SparkSession, classifier: GBTClassificationModel) -> DataFrame:
    """Return one rule per stump. A member's score is the sigmoid of their summed leaf values."""
    return create_local_dataframe(
        spark,
        [
            (tree_number, *stump)
            for tree_number, stump in enumerate(stumps(classifier), start=1)
        ],
        "tree int, feature_index int, threshold double, left_value double, right_value double",
    )


def top_risk_contributions(
    inputs: DataFrame,
    classifier: GBTClassificationModel,
    feature_names: Sequence[str],
    background: DataFrame,
    count: int,
) -> DataFrame:
    """Return up to `count` features per member that most raise log-odds over the `background` mean.

    A stump ensemble is a sum of one step function per feature, so these contributions are exact.
    """
    rules = defaultdict(list)
    for feature_index, *rule in stumps(classifier):
        rules[feature_index].append(rule)
    values = {idx: col("features")[idx].cast("double") for idx in rules}
    effects = {idx: _step_function(values[idx], rules[idx]) for idx in rules}
    means = background.agg(
        Summarizer.mean(array_to_vector(array(*effects.values())))
    ).first()[0]
    contributions = [
        struct(
            (effects[idx] - mean).alias("added_log_odds"),
            lit(feature_names[idx]).alias("feature"),
            values[idx].alias("value"),
        )
        for idx, mean in zip(rules, means.toArray().tolist())
    ]
    top_contributions = F.slice(sort_array(array(*contributions), asc=False), 1, count)
    return (
        inputs.select("member_id", posexplode(top_contributions))
        .where(col("col.added_log_odds") > 0)
        .withColumn("reason", col("pos") + 1)
        .select("member_id", "reason", "col.feature", "col.value", "col.added_log_odds")
    )


def _step_function(value: Column, rules: Sequence[Sequence[float]]) -> Column:
    """Build the sum of one feature's rules as a CASE WHEN over precomputed totals.

    Spark generates code for CASE WHEN, whereas it interprets a lambda for every rule and row.
    """

    def sum_rules_at(point: float) -> float:
        total = 0.0
        for threshold, left, right in rules:
            total += left if point <= threshold else right
        return total

    first, *rest = sorted({threshold for threshold, _, _ in rules})
    case_expr = when(value <= first, sum_rules_at(first))
    for threshold in rest:
        case_expr = case_expr.when(value <= threshold, sum_rules_at(threshold))
    return case_expr.otherwise(sum_rules_at(math.inf))


def staged_scores(
    inputs: DataFrame, classifier: GBTClassificationModel, tree_counts: Sequence[int]
) -> DataFrame:
    """Score each member using the first n trees, for each n in `tree_counts`."""
    leaves = typed_literal(
        [tree.leaves for tree in read_trees(classifier)], "array<array<double>>"
    )
    values = transform(
        vector_to_array(col("leaves")),
        lambda leaf, tree: leaves[tree][leaf.cast("int")],
    )
    log_odds = aggregate(
        F.slice("values", 1, col("trees")), lit(0.0), lambda acc, x: acc + x
    )
    return (
        classifier.transform(as_vectors(inputs), {classifier.leafCol: "leaves"})
        .withColumn("values", values)
        .withColumn("trees", explode(lit(list(tree_counts))))
        .select("member_id", "churn", "trees", (1 / (1 + exp(-log_odds))).alias(SCORE))
    )


def learning_curve(
    classifier: GBTClassificationModel, training: TrainingSet, holdout: DataFrame
) -> DataFrame:
    """Compute mean log-loss after each tree, with training class weights, in one pass per set."""
    only_stumps = all(len(tree.tests) <= 1 for tree in read_trees(classifier))
    weight = class_weight(training.churners, training.stayers)

    def compute_losses(inputs: DataFrame) -> list[float | None]:
        if only_stumps:
            return _stump_losses(inputs.select("*", weight), stumps(classifier))
        mllib_losses = classifier.evaluateEachIteration(training.weighted(inputs))
        return [loss / _MLLIB_SCALE for loss in mllib_losses]

    spark = holdout.sparkSession
    curves = run_concurrently(
        spark, lambda: compute_losses(training.inputs), lambda: compute_losses(holdout)
    )
    rows = [
        (num_trees, *losses) for num_trees, losses in enumerate(zip(*curves), start=1)
    ]
    return create_local_dataframe(
        spark, rows, "trees int, train_loss double, holdout_loss double"
    )


def _stump_losses(
    weighted_inputs: DataFrame, rules: Sequence[tuple[int, float, float, float]]
) -> list[float | None]:
    """Return the mean loss after each stump. Each loss is None if the input is empty.

    Reads only the features that the stumps split on. MLlib would convert and validate all of them.
    """
    split_features = sorted({feature_index for feature_index, *_ in rules})

    def sum_partition_losses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        losses, weights = np.zeros((2, len(rules)))
        for batch in filter(len, batches):
            values = dict(
                zip(
                    split_features,
                    to_matrix(batch["features"]).T.astype(np.float64, order="C"),
                )
            )
            signs = 1 - 2 * batch["churn"].to_numpy()
            weight = batch["weight"].to_numpy()
            log_odds = np.zeros(len(batch))
            for tree, (feature_index, threshold, left, right) in enumerate(rules):
                log_odds += np.where(values[feature_index] <= threshold, left, right)
                losses[tree] += (weight * np.logaddexp(0, signs * log_odds)).sum()
            weights += weight.sum()
        yield pa.record_batch(
            {"tree": np.arange(len(rules)), "loss": losses, "weight": weights}
        )

    mean_losses = dict(
        select_features(
            weighted_inputs.select("churn", "weight", "features"), split_features
        )
        .mapInArrow(sum_partition_losses, "tree bigint, loss double, weight double")
        .groupBy("tree")
        .agg(try_divide(F.sum("loss"), F.sum("weight")))
        .collect()
    )
    return [mean_losses.get(tree) for tree in range(len(rules))]
