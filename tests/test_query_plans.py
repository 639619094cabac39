"""Tests that physical query plans scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from lodgelens.operators import features, merging
from lodgelens.plans.cleaning.queries import cleaned
from lodgelens.plans.crawl.queries import first_seen_cards
from lodgelens.plans.evaluation.queries import standard_metrics
from lodgelens.plans.exploration.queries import dashboard_refresh
from lodgelens.plans.features.queries import stratified_split
from lodgelens.plans.quality.queries import quality_ranges, quality_report
from lodgelens.sources import tables
from lodgelens.sources.tables import load
from tests.support.frames import read_stored_rows

SHUFFLE_PATTERN = r"(?<!Broadcast)Exchange "


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_merge_avoids_shuffle_and_prunes_dropped_columns(spark, tiny_dir, plan):
    plan_text = plan(
        merging.merge(
            load(spark, tiny_dir, "bulk_listings"),
            load(spark, tiny_dir, "scraped_listings"),
        )
    )
    assert "Exchange" not in plan_text and "description" not in plan_text


def test_cleaning_features_and_split_avoid_shuffles_udfs_and_cross_joins(
    spark, tiny_dir, plan
):
    for df in (
        features.featured(cleaned(spark, tiny_dir)),
        stratified_split(spark, tiny_dir),
    ):
        assert not re.search(f"{SHUFFLE_PATTERN}|Python|NestedLoop|Cartesian", plan(df))


def test_range_checks_share_one_column_pruned_scan(spark, tiny_dir, plan):
    [read_schema] = re.findall(
        r"ReadSchema: struct<(.*)>", plan(quality_ranges(spark, tiny_dir))
    )
    assert read_schema.count(":") == 10


def test_first_seen_cards_applies_window_limit_before_shuffle(spark, tiny_dir, plan):
    assert "row_number(), 200, Partial" in plan(first_seen_cards(spark, tiny_dir))


def test_metrics_use_hash_aggregates_only(spark, tiny_dir, plan):
    assert not re.search("Sort|Window|Join", plan(standard_metrics(spark, tiny_dir)))


@pytest.mark.parametrize(
    ("query", "most"), [(quality_report, 5), (dashboard_refresh, 5)]
)
def test_reports_stay_within_listings_scan_limit(
    spark, tiny_dir, monkeypatch, query, most
):
    rows_read = spark.sparkContext.accumulator(0)
    open_table = tables._open
    count_row_udf = F.udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()

    def open_with_row_counter(spark, path, infer_types):
        df = open_table(spark, path, infer_types)
        return df.filter(count_row_udf()) if path.endswith("/listings.parquet") else df

    monkeypatch.setattr(tables, "_open", open_with_row_counter)
    query(spark, tiny_dir).collect()
    assert 0 < rows_read.value <= most * len(read_stored_rows(tiny_dir, "listings"))
