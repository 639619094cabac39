"""Full pipeline refresh from the pages and sources in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lodgelens.plans.refresh.job import RefreshPipeline
from lodgelens.sources.workspace import new_folder


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages through model training and return each output table's row count, mean price and mean rating."""
    pipeline = RefreshPipeline(spark, data_dir, new_folder(spark, "refresh"))
    pipeline.run()
    return pipeline.summary()
