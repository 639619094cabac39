"""Ingestion jobs for the bulk and scraped sources."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lodgelens import schemas
from lodgelens.operators import merging
from lodgelens.operators.ranking import with_row_key
from lodgelens.sources import deliveries, files
from lodgelens.sources.tables import read_table, write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeResult:
    table: DataFrame
    bulk_rows: int
    scraped_rows: int

    @property
    def total_rows(self) -> int:
        return self.bulk_rows + self.scraped_rows


@dataclass(frozen=True)
class IngestResult:
    records: DataFrame
    quarantine: DataFrame


def merge_tables(
    spark: SparkSession,
    bulk_path: str,
    scraped_path: str,
    output_path: str,
    add_row_key: bool = False,
) -> MergeResult:
    """Replace the merged table by both sources stacked, and report their rows in ``_report.json`` beside it."""
    bulk_observation = Observation()
    scraped_observation = Observation()
    bulk = read_table(spark, bulk_path, schemas.BULK).observe(
        bulk_observation, F.count("*").alias("rows")
    )
    scraped = read_table(spark, scraped_path, schemas.SCRAPED).observe(
        scraped_observation, F.count("*").alias("rows")
    )
    merged = merging.merge(bulk, scraped)
    written_df = write_table(
        with_row_key(merged, schemas.ROW_KEY) if add_row_key else merged, output_path
    )

    result = MergeResult(
        written_df, bulk_observation.get["rows"], scraped_observation.get["rows"]
    )
    report = {
        "bulk_rows": result.bulk_rows,
        "scraped_rows": result.scraped_rows,
        "total_rows": result.total_rows,
    }
    files.write_json(spark, files.join(output_path, "_report.json"), report)
    log.info(
        "merged %(bulk_rows)d bulk and %(scraped_rows)d scraped rows into %(total_rows)d",
        report,
    )
    return result


def ingest_exports(
    spark: SparkSession, deliveries_path: str, output_dir: str
) -> IngestResult:
    """Ingest CSV export files into the typed table ``parsed``, parsing and writing each record once.

    Well-formed records go to the ``status=accepted`` partition and malformed records to ``status=quarantined``.
    """
    export_files = read_table(
        spark, deliveries_path, schemas.EXPORT_FILES, required=("file_id", "content")
    )
    parsed = deliveries.parse_deliveries(export_files, schemas.BULK)
    written_df = write_table(
        parsed, files.join(output_dir, "parsed"), partition_by=deliveries.STATUS
    )
    return IngestResult(*deliveries.split_by_status(written_df))
