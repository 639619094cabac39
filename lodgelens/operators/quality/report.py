"""Data quality report that rolls up a table's check results into seven dimensions."""

from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from lodgelens import presets
from lodgelens.concurrency import map_concurrently, run_concurrently
from lodgelens.operators.quality.checks import EXPECTATION_MEASURES, QualityChecks
from lodgelens.operators.quality.standards import Standards
from lodgelens.sources.tables import literal_table
from lodgelens.sources.workspace import checkpoint

Finding = dict[str, Any]

OVERALL = "overall"

_DESCRIPTIVE_SECTIONS = ("numeric_profile", "categorical_profile", "correlation_matrix")
_VERDICT_SCHEMA = {
    "dimension": "string",
    "total_checks": "int",
    "passed": "int",
    "failed": "int",
    "status": "string",
}


class Verdict(NamedTuple):
    dimension: str
    total_checks: int
    passed: int
    failed: int
    status: str


@dataclass(frozen=True)
class QualityReport:
    """Collected results of all checks. Holds only a few rows per column, regardless of table size."""

    checks: QualityChecks
    findings: Mapping[str, list[Finding]]

    @classmethod
    def of(
        cls,
        listings: DataFrame,
        standards: Standards | None = None,
        describe: bool = True,
    ) -> "QualityReport":
        """Run the checks concurrently. If ``describe`` is false, skip statistics that do not affect a verdict."""
        spark = listings.sparkSession
        checks = QualityChecks(listings, standards)
        limits = checks.standards

        def collect_sections(
            **sections: Callable[[], DataFrame],
        ) -> dict[str, list[Finding]]:
            names = [
                name
                for name in sections
                if describe or name not in _DESCRIPTIVE_SECTIONS
            ]
            findings = map_concurrently(
                spark,
                lambda name: [row.asDict() for row in sections[name]().collect()],
                names,
            )
            return {name: [] for name in sections} | dict(
                zip(names, findings, strict=True)
            )

        def run_rule_checks() -> dict[str, list[Finding]]:
            counts = checkpoint(checks.count_rules())
            return collect_sections(
                ranges=lambda: checks.ranges(counts),
                completeness=lambda: checks.completeness(counts),
                consistency=lambda: checks.consistency(counts),
            )

        def run_value_checks() -> dict[str, list[Finding]]:
            numeric_cols = presets.NUMERIC_COLUMNS if describe else EXPECTATION_MEASURES
            categorical_cols = (
                presets.CATEGORICAL_COLUMNS if describe else ("room_type",)
            )
            numeric_counts, text_counts = run_concurrently(
                spark,
                lambda: checks.count_numbers(
                    list(dict.fromkeys([*numeric_cols, *limits.outlier_columns]))
                ),
                lambda: checks.count_texts(
                    list(dict.fromkeys([*categorical_cols, *limits.allowed_values]))
                ),
            )
            return collect_sections(
                outliers=lambda: checks.outliers(numeric_counts),
                value_sets=lambda: checks.value_sets(text_counts),
                expectations=lambda: checks.expectations(numeric_counts, text_counts),
                numeric_profile=lambda: checks.numeric_profile(numeric_counts),
                categorical_profile=lambda: checks.categorical_profile(text_counts),
            )

        def run_correlation_checks() -> dict[str, list[Finding]]:
            relationships = collect_sections(
                relationships=lambda: checks.relationships(with_ranks=describe)
            )
            return relationships | collect_sections(
                correlation_matrix=checks.correlation_matrix
            )

        scans = (
            run_correlation_checks,
            run_value_checks,
            run_rule_checks,
            lambda: collect_sections(duplicates=checks.duplicates),
        )
        return cls(checks, ChainMap(*run_concurrently(spark, *scans)))

    def dimensions(self) -> dict[str, dict[str, Any]]:
        """Group findings by dimension: the ``checks`` that determine its status, plus supporting details."""
        findings = self.findings
        standards = self.checks.standards
        null_limits = standards.null_limits_pct
        completeness = {
            check["check_name"]: check for check in findings["completeness"]
        }
        schema_diff = {
            "missing_columns": self.checks.absent_columns,
            "extra_columns": [
                name for name in self.checks.columns if name not in null_limits
            ],
        }
        outliers = {check["column_name"]: check for check in findings["outliers"]}
        iqr_fields = ("lower_fence", "upper_fence", "iqr_outliers", "iqr_pct")
        return {
            "1_accuracy": {"checks": [*findings["ranges"], *findings["value_sets"]]},
            "2_completeness": {
                "checks": [
                    completeness[name]
                    | {"limit_pct": limit, "criticality": _criticality(limit)}
                    for name, limit in null_limits.items()
                ],
                "preconditions": [
                    completeness["row_count"],
                    completeness["schema"] | schema_diff,
                ],
                "missing_cells": completeness["missing_cells"],
            },
            "3_consistency": {"checks": findings["consistency"]},
            "4_uniqueness": {"checks": findings["duplicates"]},
            "5_outlier_detection": {
                "checks": [
                    outliers[name]
                    for name in standards.outlier_columns
                    if name in outliers
                ]
            },
            "7_distribution_profile": {
                "checks": findings["expectations"],
                "numeric_profile": [
                    profile
                    | {
                        name: outliers[profile["column_name"]][name]
                        for name in iqr_fields
                    }
                    for profile in findings["numeric_profile"]
                ],
                "categorical_profile": findings["categorical_profile"],
            },
            "8_relationships": {
                "checks": [
                    pair
                    for pair in findings["relationships"]
                    if pair["pair_kind"] == "expected"
                ],
                "is_applicable": bool(findings["relationships"]),
                "target_correlations": [
                    pair | {"direction": _correlation_direction(pair["pearson_r"])}
                    for pair in findings["relationships"]
                    if pair["pair_kind"] == "target"
                ],
                "correlation_matrix": findings["correlation_matrix"],
            },
        }

    def verdicts(self) -> list[Verdict]:
        """Return one verdict per dimension, then an overall verdict that counts dimensions instead of checks."""
        verdicts = []
        for name, dimension in self.dimensions().items():
            verdict = _build_verdict(
                name, [check["status"] for check in dimension["checks"]]
            )
            if not dimension.get("is_applicable", True):
                verdict = verdict._replace(status="N/A")
            elif any(
                check["status"] != "PASS"
                for check in dimension.get("preconditions", ())
            ):
                verdict = verdict._replace(status="FAIL")
            verdicts.append(verdict)
        return [
            *verdicts,
            _build_verdict(OVERALL, [verdict.status for verdict in verdicts]),
        ]

    def verdict_table(self) -> DataFrame:
        return literal_table(
            self.checks.table.sparkSession, self.verdicts(), _VERDICT_SCHEMA
        )

    def document(self, dataset_path: str) -> dict[str, Any]:
        """Return the full report as a JSON-serialisable dict. ``dataset_path`` identifies the checked table."""
        *verdicts, overall = self.verdicts()
        dimensions = self.dimensions()
        return {
            "metadata": {
                "generated_at": datetime.now(UTC).isoformat(),
                "dataset_path": dataset_path,
                "total_rows": dimensions["2_completeness"]["preconditions"][0][
                    "observed"
                ],
                "total_columns": len(self.checks.columns),
                "columns": self.checks.columns,
            },
            "summary": overall._asdict()
            | {"statuses": {v.dimension: v.status for v in verdicts}},
            "dimensions": {
                v.dimension: v._asdict() | dimensions[v.dimension] for v in verdicts
            },
        }


def _build_verdict(name: str, statuses: Sequence[str]) -> Verdict:
    passed = statuses.count("PASS")
    return Verdict(
        name,
        len(statuses),
        passed,
        len(statuses) - passed,
        "PASS" if passed == len(statuses) else "FAIL",
    )


def _criticality(null_limit_pct: float) -> str:
    if null_limit_pct > 5:
        return "medium"
    return "high" if null_limit_pct else "critical"


def _correlation_direction(r: float | None) -> str | None:
    if r is None:
        return None
    return "positive" if r > 0 else "negative"
