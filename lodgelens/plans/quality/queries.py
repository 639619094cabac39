"""Data quality queries over the listings in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lodgelens.concurrency import run_concurrently
from lodgelens.operators.quality import QualityChecks, QualityReport
from lodgelens.plans.cleaning.queries import cleaned
from lodgelens.plans.quality.job import validate_table
from lodgelens.sources.tables import load, table_path
from lodgelens.sources.workspace import new_folder


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the validation job and return the per-dimension and overall results."""
    return validate_table(
        spark, table_path(data_dir, "listings"), new_folder(spark, "quality")
    ).verdict_table()


def quality_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare validation results before and after cleaning to show which issues cleaning fixes."""

    def summarise_quality(listings: DataFrame, prefix: str) -> DataFrame:
        alias_exprs = (
            f"{name} AS {prefix}_{name}" for name in ("passed", "failed", "status")
        )
        return (
            QualityReport.of(listings, describe=False)
            .verdict_table()
            .selectExpr("dimension", *alias_exprs)
        )

    raw_results, cleaned_results = run_concurrently(
        spark,
        lambda: summarise_quality(load(spark, data_dir, "listings"), "raw"),
        lambda: summarise_quality(cleaned(spark, data_dir), "cleaned"),
    )
    return raw_results.join(cleaned_results, "dimension")


def quality_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each numeric column is within its valid range."""
    return _build_checks(spark, data_dir).ranges()


def quality_value_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that categorical columns contain only allowed values, and report examples of invalid values."""
    return _build_checks(spark, data_dir).value_sets()


def quality_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that required columns are present and populated, and that the minimum row count is met."""
    return _build_checks(spark, data_dir).completeness()


def quality_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check cross-column consistency, data types and coordinate bounds."""
    return _build_checks(spark, data_dir).consistency()


def quality_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate listings by full row, by coordinates and by fingerprint."""
    return _build_checks(spark, data_dir).duplicates()


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers using the IQR and z-score methods."""
    return _build_checks(spark, data_dir).outliers()


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric column's counts, central tendency, dispersion, quartiles and distribution shape."""
    return _build_checks(spark, data_dir).numeric_profile()


def categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each categorical column and the dominance of the top value."""
    return _build_checks(spark, data_dir).categorical_profile()


def quality_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the typical rating, price, capacity and room type against business expectations."""
    return _build_checks(spark, data_dir).expectations()


def quality_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations and their significance for the expected column pairs and each column against the rating."""
    return _build_checks(spark, data_dir).relationships()


def _build_checks(spark: SparkSession, data_dir: str) -> QualityChecks:
    return QualityChecks(load(spark, data_dir, "listings"))
