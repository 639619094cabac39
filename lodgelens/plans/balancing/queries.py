"""Queries that weight and resample the training examples in a data directory to handle class imbalance."""

from pyspark.sql import DataFrame, SparkSession
from lodgelens.models.encoding import LABEL, TrainingSet
from lodgelens.operators import weights
from lodgelens.plans.balancing.job import balance_examples
from lodgelens.sources.tables import load, table_path
from lodgelens.sources.workspace import new_folder


def sample_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``balanced`` and ``sqrt`` sample weights for each labelled example."""
    examples = (
        load(spark, data_dir, "train_examples").select("example_id", LABEL).dropna()
    )
    for strategy in ("balanced", "sqrt"):
        examples = weights.with_sample_weight(
            examples, LABEL, strategy, f"{strategy}_weight"
        )
    return examples


def oversampling_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of rows each class needs to reach 50%, 60% and 100% of the majority class size."""
    return weights.oversampling_targets(
        load(spark, data_dir, "train_examples"), LABEL, (50, 60, 100)
    )


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample every class to the majority class size with SMOTE and return the synthetic examples."""
    return _generate_synthetic_examples(spark, data_dir, "smote")


def borderline_smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample to 60% of the majority class size with Borderline-SMOTE and return the synthetic examples."""
    return _generate_synthetic_examples(spark, data_dir, "borderline")


def smote_tomek_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample to 60% of the majority class size and return all examples, flagging Tomek link removals."""
    examples = _members(spark, data_dir, "smote_tomek")
    return examples.select(
        LABEL, "member_no", "is_synthetic", "base_id", "neighbour_id", "gap", "removed"
    )


def _members(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    balanced = balance_examples(
        spark,
        table_path(data_dir, "train_examples"),
        new_folder(spark, "balanced"),
        method,
    )
    return balanced.members.withColumn(LABEL, balanced.training.encoding.class_of())


def _generate_synthetic_examples(
    spark: SparkSession, data_dir: str, method: str
) -> DataFrame:
    synthetic = _members(spark, data_dir, method).filter("is_synthetic")
    return synthetic.select(
        LABEL, "serial_no", "base_id", "neighbour_id", "gap", "scaled"
    )
