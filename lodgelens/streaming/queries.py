"""Queries that run a streaming job on all available input in a data directory and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from lodgelens.plans.scoring.queries import known_homes_paths, publish_default_model
from lodgelens.sources.tables import table_path
from lodgelens.sources.workspace import new_folder
from lodgelens.streaming import jobs


def stream_page_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert fetched pages and return the latest details of each listing."""
    return jobs.upsert_pages(
        spark, table_path(data_dir, "listing_pages"), new_folder(spark, "details")
    ).result()


def stream_merge_scraped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming scraped records to the merged table and return it."""
    return jobs.append_scraped(
        spark, table_path(data_dir, "scraped_listings"), new_folder(spark, "merged")
    ).result()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running per-city counts of incoming listings with missing critical values or range violations."""
    inputs = table_path(data_dir, "listings"), table_path(data_dir, "city_aliases")
    return jobs.monitor_quality(
        spark, *inputs, new_folder(spark, "quality-monitor")
    ).result()


def stream_prediction_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate incoming predictions into daily accuracy, over-promise and undersell rates per run."""
    predictions_path = table_path(data_dir, "predictions")
    return jobs.monitor_predictions(
        spark, predictions_path, new_folder(spark, "prediction-monitor")
    ).result()


def stream_request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the default model and use it to score each incoming request once."""
    models_dir = publish_default_model(spark, data_dir, new_folder(spark, "models"))
    inputs = (
        table_path(data_dir, "score_requests"),
        known_homes_paths(data_dir),
        models_dir,
    )
    scores = jobs.score_arrivals(spark, *inputs, new_folder(spark, "scores")).result()
    return scores.selectExpr(
        "request_id",
        "listing_density",
        "price_relative_to_room_type",
        "status",
        "predicted",
        "probabilities[0] AS probability",
    )
