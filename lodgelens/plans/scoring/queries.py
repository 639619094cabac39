"""Queries that score the requests in a data directory, using its train and test examples as reference listings."""

from pyspark.sql import DataFrame, SparkSession

from lodgelens.models import families
from lodgelens.models.encoding import TrainingSet
from lodgelens.models.scoring import read_market
from lodgelens.models.trained import ModelStore, TrainedModel
from lodgelens.plans.scoring.job import score_requests
from lodgelens.sources.tables import load, table_path
from lodgelens.sources.workspace import new_folder


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model features for each distinct request, with fallbacks for unseen locations and room types."""
    return read_market(spark, known_homes_paths(data_dir)).features(
        load(spark, data_dir, "score_requests").distinct()
    )


def score_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring job with a newly published model and return each request's predicted class and probabilities."""
    scores = score_requests(
        spark,
        table_path(data_dir, "score_requests"),
        known_homes_paths(data_dir),
        publish_default_model(spark, data_dir, new_folder(spark, "models")),
        new_folder(spark, "scores"),
    )
    return scores.select(
        "request_id", "status", "predicted", "classes", "probabilities"
    )


def known_homes_paths(data_dir: str) -> list[str]:
    return [
        table_path(data_dir, "train_examples"),
        table_path(data_dir, "test_examples"),
    ]


def publish_default_model(spark: SparkSession, data_dir: str, models_dir: str) -> str:
    """Fit a logistic regression on the training examples and publish it as the default model in ``models_dir``."""
    model = TrainedModel.fit(
        families.LOGISTIC_REGRESSION,
        TrainingSet.of(load(spark, data_dir, "train_examples")),
    )
    store = ModelStore(spark, models_dir)
    store.publish(store.save(model))
    return models_dir
