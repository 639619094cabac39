"""Queries that clean the listings in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lodgelens.operators import cleaning, merging
from lodgelens.plans.cleaning.job import clean_table, learn_cleaning
from lodgelens.sources.tables import load, table_path
from lodgelens.sources.workspace import new_folder


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job and return the cleaned table."""
    listings_path = table_path(data_dir, "listings")
    aliases_path = table_path(data_dir, "city_aliases")
    return clean_table(
        spark, listings_path, new_folder(spark, "cleaning"), aliases_path
    ).table


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-column counts of rows dropped, values imputed and values capped when cleaning the listings."""
    listings = load(spark, data_dir, "listings")
    return cleaning.audit(
        listings,
        cleaning.fit_cleaning_statistics(
            listings, load(spark, data_dir, "city_aliases")
        ),
    )


def clean_new_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the bulk and scraped listings, then clean them with statistics saved from the existing listings."""
    statistics_dir = new_folder(spark, "cleaning-statistics")
    learn_cleaning(
        spark,
        table_path(data_dir, "listings"),
        statistics_dir,
        table_path(data_dir, "city_aliases"),
    )
    batch = merging.merge(
        load(spark, data_dir, "bulk_listings"),
        load(spark, data_dir, "scraped_listings"),
    )
    return cleaning.clean(
        batch, cleaning.CleaningStatistics.load(spark, statistics_dir)
    )


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``clean_listings`` rows without writing them, so downstream queries benefit from column pruning."""
    listings = load(spark, data_dir, "listings")
    return cleaning.clean(
        listings,
        cleaning.fit_cleaning_statistics(
            listings, load(spark, data_dir, "city_aliases")
        ),
    )
