"""Data quality validation job."""

import json
import logging

from pyspark.sql import SparkSession

from lodgelens import schemas
from lodgelens.operators.quality import QualityReport, Standards
from lodgelens.sources import files
from lodgelens.sources.tables import read_table

log = logging.getLogger(__name__)

REPORT_FILE = "quality_report.json"


def validate_table(
    spark: SparkSession,
    input_path: str,
    report_dir: str,
    standards: Standards | None = None,
) -> QualityReport:
    """Validate a merged or cleaned table and write a JSON report. Failed checks are reported and do not raise."""
    listings = read_table(
        spark, input_path, schemas.LISTINGS, required=(), keep_extra=True
    )
    report = QualityReport.of(listings, standards)
    # JSON does not support infinity or NaN, so overflowed statistics are written as strings.
    document = json.loads(
        json.dumps(report.document(str(input_path))), parse_constant=str
    )
    files.write_json(spark, files.join(report_dir, REPORT_FILE), document)
    for result in report.verdicts():
        log.info(
            "%s: %s (%d of %d)",
            result.dimension,
            result.status,
            result.passed,
            result.total_checks,
        )
    return report
