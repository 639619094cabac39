"""Queries that ingest and compare the bulk and scraped sources in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lodgelens.operators import merging, profiles
from lodgelens.plans.merge.job import ingest_exports, merge_tables
from lodgelens.sources.tables import load, table_path, write_table
from lodgelens.sources.workspace import new_folder


def merge_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the merge job and return the merged table."""
    input_paths = table_path(data_dir, "bulk_listings"), table_path(
        data_dir, "scraped_listings"
    )
    return merge_tables(spark, *input_paths, new_folder(spark, "merged")).table


def export_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the bulk export CSV files and return the well-formed records with typed columns."""
    return ingest_exports(
        spark, table_path(data_dir, "export_files"), new_folder(spark, "exports")
    ).records


def export_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records quarantined for an incorrect field count, to send back to the supplier."""
    return ingest_exports(
        spark, table_path(data_dir, "export_files"), new_folder(spark, "exports")
    ).quarantine


def stage_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bulk export as CSV files and read it back."""
    return write_table(
        load(spark, data_dir, "bulk_listings"), new_folder(spark, "handover") + ".csv"
    )


def source_value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare distinct room type, city and verification values across sources to inform cleaning rules."""
    sources = {
        "bulk": load(spark, data_dir, "bulk_listings"),
        "scraped": load(spark, data_dir, "scraped_listings"),
    }
    return profiles.compare_domains(
        sources, ("room_type", "city", "host_identity_verified")
    ).selectExpr(
        "*",
        "CASE WHEN scraped_rows = 0 THEN 'bulk' WHEN bulk_rows = 0 THEN 'scraped' ELSE 'both' END AS found_in",
    )


def cross_source_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings that appear in both sources and are therefore duplicated in the merged table."""
    return merging.find_cross_source_duplicates(
        load(spark, data_dir, "bulk_listings"),
        load(spark, data_dir, "scraped_listings"),
    )
