"""Data quality checks for merged or cleaned listings. Checks never modify rows or fail the job."""

from lodgelens.operators.quality.checks import QualityChecks
from lodgelens.operators.quality.report import QualityReport
from lodgelens.operators.quality.standards import RowRule, Standards

__all__ = ["QualityChecks", "QualityReport", "RowRule", "Standards"]
