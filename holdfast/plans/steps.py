"""Pipeline steps shared by multiple jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from holdfast.models.boosting import BoostingParams
from holdfast.models.churn import ChurnModel
from holdfast.models.experiments import Experiment, Model
from holdfast.models.training import TrainingSet
from holdfast.operators.encoders import TextEncoder, word_encoder
from holdfast.sources.tables import read_dataset, read_table


def choose_encoder(
    spark: SparkSession, data_dir: str, encoder: TextEncoder | None
) -> TextEncoder:
    """Return the given encoder, or build a default one from the `word_vectors` table."""
    return (
        word_encoder(read_table(spark, data_dir, "word_vectors"))
        if encoder is None
        else encoder
    )


def read_event_tables(
    spark: SparkSession, data_dir: str, dataset: str = "train"
) -> dict[str, DataFrame]:
    """Read the web visit and app usage tables, keyed by their feature name prefixes."""
    return {
        "visits": read_table(spark, data_dir, "web_visits", dataset),
        "usage": read_table(spark, data_dir, "app_usage", dataset),
    }


def build_holdout_experiment(
    spark: SparkSession,
    data_dir: str,
    encoder: TextEncoder | None,
    fit_model: Callable[[TrainingSet], Model] = BoostingParams().fit,
) -> Experiment[Model]:
    """Fit a model on the full training set and prepare the full holdout set for scoring."""
    train = read_dataset(spark, data_dir)
    holdout = read_dataset(spark, data_dir, "test")
    return Experiment.run(
        train, holdout, choose_encoder(spark, data_dir, encoder), fit_model
    )


def train_and_save(
    spark: SparkSession, data_dir: str, model_dir: str, encoder: TextEncoder | None
) -> ChurnModel:
    """Train the churn model on the full training set and save it."""
    encoder = choose_encoder(spark, data_dir, encoder)
    model = ChurnModel.train(read_dataset(spark, data_dir), encoder)
    model.save(spark, model_dir)
    return model
