"""Batch jobs that fit cleaning statistics and apply them to the merged table or to later batches."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lodgelens import schemas
from lodgelens.concurrency import run_concurrently
from lodgelens.operators import cleaning
from lodgelens.sources import files
from lodgelens.sources.tables import read_table, write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningResult:
    table: DataFrame
    audit: DataFrame


def clean_table(
    spark: SparkSession,
    merged_path: str,
    output_dir: str,
    aliases_path: str | None = None,
) -> CleaningResult:
    """Write the ``cleaned`` table, its ``audit`` and the fitted ``statistics`` to ``output_dir``."""
    listings = _read_merged(spark, merged_path)
    statistics = cleaning.fit_cleaning_statistics(
        listings, _read_aliases(spark, aliases_path)
    )
    cleaned_df, audit_df, _ = run_concurrently(
        spark,
        lambda: write_table(
            cleaning.clean(listings, statistics), files.join(output_dir, "cleaned")
        ),
        lambda: write_table(
            cleaning.audit(listings, statistics), files.join(output_dir, "audit")
        ),
        lambda: statistics.save(files.join(output_dir, "statistics")),
    )
    if log.isEnabledFor(logging.INFO):
        for row in audit_df.filter("affected > 0").collect():
            log.info("%s %s: %d", row.action, row.column_name, row.affected)
    return CleaningResult(cleaned_df, audit_df)


def learn_cleaning(
    spark: SparkSession,
    merged_path: str,
    statistics_dir: str,
    aliases_path: str | None = None,
) -> None:
    """Fit and save the imputation values and outlier caps for a merged table without cleaning it."""
    cleaning.fit_cleaning_statistics(
        _read_merged(spark, merged_path), _read_aliases(spark, aliases_path)
    ).save(statistics_dir)


def clean_batch(
    spark: SparkSession, batch_path: str, statistics_dir: str, output_path: str
) -> DataFrame:
    """Clean a merged batch using only saved statistics, so it cannot affect the imputation values or outlier caps."""
    statistics = cleaning.CleaningStatistics.load(spark, statistics_dir)
    return write_table(
        cleaning.clean(_read_merged(spark, batch_path), statistics), output_path
    )


def _read_merged(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.LISTINGS, required=(), keep_extra=True)


def _read_aliases(spark: SparkSession, path: str | None) -> DataFrame | None:
    return read_table(spark, path, schemas.CITY_ALIASES) if path else None
