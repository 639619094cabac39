"""Tests for classification metrics, using inputs small enough to verify by hand."""

import pytest

from lodgelens.operators import metrics
from tests.support.frames import index_by_key, table

LABELS = {
    "L": "Low Rating",
    "M": "Medium Rating",
    "H": "High Rating",
    "V": "Very High Rating",
    "-": None,
}


def counts(spark, actual_codes, predicted_codes):
    rows = [
        (LABELS[actual], LABELS[predicted])
        for actual, predicted in zip(actual_codes, predicted_codes, strict=True)
    ]
    return metrics.confusion_counts(
        table(spark, "actual string, predicted string", rows)
    )


def test_metrics_for_mostly_correct_predictions(spark):
    counts_df = counts(spark, "MHVHMVHHV-H", "MHHHMVMHVH-")
    summary = metrics.standard_metrics(counts_df).first()
    scores = (
        summary.n,
        summary.accuracy,
        summary.balanced_accuracy,
        summary.f1_macro,
        summary.f1_weighted,
    )
    assert scores == pytest.approx((9, 7 / 9, 0.805556, 0.783333, 7 / 9), abs=1e-6)
    assert tuple(metrics.business_metrics(counts_df).first()) == pytest.approx(
        (9, 0, 2 / 9, 0, 2 / 3, 7 / 9)
    )
    cells = sorted(metrics.confusion_matrix(counts_df).collect())
    assert [cell.row_count for cell in cells] == [3, 1, 0, 0, 2, 0, 1, 0, 2]
    assert {cell.total_errors for cell in cells} == {2}


def test_metrics_for_predicted_class_with_zero_support(spark):
    counts_df = counts(spark, "MMMM", "MLVV")
    summary = metrics.standard_metrics(counts_df).first()
    assert (summary.balanced_accuracy, summary.recall_macro) == pytest.approx(
        (1 / 4, 1 / 12)
    )
    assert tuple(metrics.business_metrics(counts_df).first()) == (4, 0.5, 0, 0.5, 0, 1)
    report = index_by_key(metrics.class_report(counts_df), "row_kind", "label")
    assert tuple(report["class", "Low Rating"])[2:] == (0, 0, 0, 0)
    assert (report["macro", None].f1, report["weighted", None].f1) == pytest.approx(
        (0.4 / 3, 0.4)
    )
