"""Tests for data quality checks on valid and invalid tables, and for the quality report."""

import json
import math
import random
from dataclasses import replace

import pytest

from lodgelens.definitions import load_sql_definition
from lodgelens.operators.quality import QualityChecks, QualityReport, Standards
from lodgelens.plans.quality import queries
from lodgelens.plans.quality.job import REPORT_FILE, validate_table
from lodgelens.sources.tables import write_table
from tests.support.frames import assert_same_rows, index_by_key, listings

SMALL_TABLE_STANDARDS = replace(Standards(), min_rows=10)

DIMENSION_CHECKS = {
    "1_accuracy": ["quality_ranges", "quality_value_sets"],
    "3_consistency": ["quality_consistency"],
    "4_uniqueness": ["quality_duplicates"],
    "5_outlier_detection": ["quality_outliers"],
    "7_distribution_profile": ["quality_expectations"],
}


def make_valid_listings(count=40):
    rng = random.Random(5)
    capacity_columns = ("accommodates", "bathrooms", "bedrooms", "beds")
    return [
        dict.fromkeys(capacity_columns, 1.0 + i % 3)
        | {"price": 80.0 + 40 * (i % 3), "latitude": 42 + rng.random()}
        for i in range(count)
    ]


def query_dimension_results(duck, source_sql):
    """Return (passed, failed, status) for each quality dimension, using `source_sql` as the listings table."""

    def run_query(name):
        sql = f"WITH checked AS MATERIALIZED ({source_sql}), listings AS (FROM checked) FROM ({load_sql_definition(name)})"
        return duck.sql(sql).df()

    statuses = {
        key: [s for name in names for s in run_query(name).status]
        for key, names in DIMENSION_CHECKS.items()
    }
    completeness = run_query("quality_completeness").set_index("check_name").status
    statuses["2_completeness"] = list(
        completeness.drop(["row_count", "schema", "missing_cells"])
    )
    corr = (
        run_query("typed_listings")
        .drop(columns=["row_id", "id"])
        .select_dtypes("number")
        .dropna()
        .corr()
    )
    statuses["8_relationships"] = [
        "PASS" if corr.loc[pair] > 0 else "FAIL"
        for pair in Standards().expected_correlations
    ]
    verdicts = {
        key: (values.count("PASS"), values.count("FAIL"), min(values))
        for key, values in statuses.items()
    }
    verdicts["2_completeness"] = (
        *verdicts["2_completeness"][:2],
        min(completeness.dropna()),
    )
    overall = [status for *_, status in verdicts.values()]
    return verdicts | {
        "overall": (overall.count("PASS"), overall.count("FAIL"), min(overall))
    }


def test_valid_listings_pass_and_report_includes_all_sections(spark, tmp_path):
    write_table(listings(spark, *make_valid_listings()), tmp_path / "merged")
    report = validate_table(
        spark, tmp_path / "merged", tmp_path / "reports", SMALL_TABLE_STANDARDS
    )
    assert [(verdict.passed, verdict.status) for verdict in report.verdicts()] == [
        (count, "PASS") for count in (14, 16, 14, 3, 8, 5, 6, 7)
    ]
    document = json.loads((tmp_path / "reports" / REPORT_FILE).read_text())
    metadata = document["metadata"]
    dimensions = document["dimensions"]
    assert metadata["dataset_path"] == str(tmp_path / "merged")
    assert (metadata["total_rows"], len(metadata["columns"])) == (40, 17)
    assert document["summary"]["status"] == "PASS"
    assert len(dimensions["7_distribution_profile"]["numeric_profile"]) == 10
    assert len(dimensions["7_distribution_profile"]["categorical_profile"]) == 5
    assert len(dimensions["8_relationships"]["target_correlations"]) == 9
    assert len(dimensions["8_relationships"]["correlation_matrix"]) == 45


def test_infinite_price_fails_accuracy_and_report_stays_valid_json(spark, tmp_path):
    write_table(
        listings(spark, *make_valid_listings(), {"price": math.inf}),
        tmp_path / "merged",
    )
    validate_table(spark, tmp_path / "merged", tmp_path)
    document = json.loads(
        (tmp_path / REPORT_FILE).read_text(), parse_constant=pytest.fail
    )
    assert document["dimensions"]["1_accuracy"]["failed"] == 1


def test_each_data_defect_fails_the_corresponding_check(spark):
    rows = [row | {"room_type": "Shared room"} for row in make_valid_listings()]
    rows[0] |= {"price": -1.0, "city": "boston"}
    rows[1] |= {"beds": 0.0, "longitude": math.nan, "property_type": "\tLoft\xa0"}
    rows[2:5] = [rows[2] | {"number_of_reviews": 9000.0}] * 3
    dimensions = QualityReport.of(
        listings(spark, *rows), SMALL_TABLE_STANDARDS, describe=False
    ).dimensions()
    failed = {
        key: {
            row.get("check_name") or row.get("column_name")
            for row in dimension["checks"]
            if row["status"] != "PASS"
        }
        for key, dimension in dimensions.items()
    }
    assert failed == {
        "1_accuracy": {"price", "city"},
        "2_completeness": {"longitude"},
        "3_consistency": {
            "price_positive",
            "beds_cover_bedrooms",
            "inside_bounding_box",
        },
        "4_uniqueness": {"whole_row", "coordinates", "fingerprint"},
        "5_outlier_detection": {"number_of_reviews"},
        "7_distribution_profile": {"modal_room_type"},
        "8_relationships": set(),
    }


def test_missing_column_fails_completeness_and_is_skipped_by_other_checks(spark):
    report = QualityReport.of(
        listings(spark, *make_valid_listings()).drop("beds", "room_type"),
        SMALL_TABLE_STANDARDS,
    )
    assert [(verdict.passed, verdict.failed) for verdict in report.verdicts()] == [
        (12, 0),
        (14, 2),
        (11, 0),
        (2, 0),
        (7, 0),
        (4, 0),
        (4, 0),
        (6, 1),
    ]


def test_empty_table_skips_relationship_checks_and_fails_all_expectations(spark):
    verdicts = QualityReport.of(listings(spark, price=[])).verdicts()
    assert [tuple(verdict[1:]) for verdict in verdicts[4:]] == [
        (0, 0, 0, "PASS"),
        (5, 0, 5, "FAIL"),
        (0, 0, 0, "N/A"),
        (7, 4, 3, "FAIL"),
    ]


def test_moments_are_bias_corrected_and_require_minimum_sample_size(spark):
    beds = [1.0, 2.0, 4.0] + [None] * 3
    bedrooms = [3.0] + [None] * 5
    df = listings(
        spark, price=[1.0, 2.0, 3.0, 4.0, 5.0, 100.0], beds=beds, bedrooms=bedrooms
    )
    profile = index_by_key(QualityChecks(df).numeric_profile(), "column_name")
    price = profile["price"]
    assert (price.q1, price.q3, price.skewness, price.kurtosis) == pytest.approx(
        (2.25, 4.75, 2.4425, 5.9733), abs=1e-4
    )
    assert price.shape == "heavily_right_skewed"
    assert (
        profile["latitude"].sd,
        profile["latitude"].skewness,
        profile["latitude"].kurtosis,
    ) == (0, 0, 0)
    assert (profile["beds"].null_count, profile["beds"].kurtosis) == (3, None)
    assert (profile["bedrooms"].sd, profile["bedrooms"].shape) == (
        None,
        "approximately_symmetric",
    )


def test_quality_report_matches_duckdb_before_and_after_cleaning(spark, data_dir, duck):
    merged_projection = """SELECT * EXCLUDE (has_response_rate) REPLACE (
        if(host_identity_verified, 'True', 'False') AS host_identity_verified,
        host_response_rate::VARCHAR AS host_response_rate)"""
    before = query_dimension_results(duck, "FROM main.listings")
    after = query_dimension_results(
        duck, f"{merged_projection} FROM ({load_sql_definition('clean_listings')})"
    )
    expected = [
        (key, passed + failed, passed, failed, status)
        for key, (passed, failed, status) in before.items()
    ]
    assert_same_rows(queries.quality_report(spark, data_dir), expected)
    expected = [(key, *before[key], *after[key]) for key in before]
    assert_same_rows(queries.quality_after_cleaning(spark, data_dir), expected)
