"""Evaluation metrics for the runs logged in a data directory. Predictions are deduplicated before counting."""

from pyspark.sql import DataFrame, SparkSession

from lodgelens.operators import metrics
from lodgelens.sources.tables import load

_RUN_KEYS = ("run_id",)
_RUN_SPLIT_KEYS = ("run_id", "split_name")
_SEGMENT_COLUMNS = ("city", "room_type")


def standard_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, balanced accuracy, precision, recall and F1 per run and split."""
    return metrics.standard_metrics(_counts_by_split(spark, data_dir), _RUN_SPLIT_KEYS)


def business_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rates of overprediction (misleads guests) and underprediction (undersells hosts) per run and split."""
    return metrics.business_metrics(_counts_by_split(spark, data_dir), _RUN_SPLIT_KEYS)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each run's square confusion matrix on the test split, with its error count and rate."""
    return metrics.confusion_matrix(_test_counts(spark, data_dir), _RUN_KEYS)


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's per-class test metrics, with macro and weighted averages."""
    return metrics.class_report(_test_counts(spark, data_dir), _RUN_KEYS)


def overfitting_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap between train and test performance for each run."""
    return metrics.compute_overfitting_gap(_counts_by_split(spark, data_dir), _RUN_KEYS)


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the runs in each experiment, ranking finished runs by test macro F1."""
    test_metrics = metrics.standard_metrics(_test_counts(spark, data_dir), _RUN_KEYS)
    runs = load(spark, data_dir, "model_runs").join(test_metrics, "run_id", "left")
    return metrics.leaderboard(
        runs.selectExpr(
            "run_id",
            "experiment",
            "model_name",
            "run_status",
            "coalesce(n, 0) AS test_rows",
            "accuracy AS test_accuracy",
            "f1_macro AS test_f1_macro",
        )
    )


def errors_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities and room types in which each run misclassifies most often."""
    return metrics.errors_by_segment(
        _test_counts(spark, data_dir, *_SEGMENT_COLUMNS), _RUN_KEYS, _SEGMENT_COLUMNS
    )


def _counts_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(
        load(spark, data_dir, "predictions"), _RUN_SPLIT_KEYS, key="prediction_id"
    )


def _test_counts(
    spark: SparkSession, data_dir: str, *segment_columns: str
) -> DataFrame:
    test_predictions = load(spark, data_dir, "predictions").filter(
        "split_name = 'test'"
    )
    return metrics.confusion_counts(
        test_predictions, (*_RUN_KEYS, *segment_columns), key="prediction_id"
    )
