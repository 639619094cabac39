"""Tests for exploration queries that cannot be expressed in SQL, run against the stored listings."""

import math

import numpy as np
import pandas as pd
import pytest

from lodgelens import presets
from lodgelens.definitions import load_sql_definition
from lodgelens.operators import charts, profiles
from lodgelens.plans.cleaning.queries import cleaned
from lodgelens.plans.exploration import job, queries
from lodgelens.plans.quality.queries import quality_relationships
from lodgelens.sources.tables import load, table_path
from lodgelens.sources.workspace import checkpoint
from tests.support.frames import assert_same_rows, index_by_key


@pytest.fixture(scope="module")
def stored(data_dir):
    return pd.read_parquet(table_path(data_dir, "listings")).set_index("row_id")


@pytest.fixture(scope="module")
def numbers(duck):
    return duck.sql(load_sql_definition("typed_listings")).df()[
        list(presets.NUMERIC_COLUMNS)
    ]


def assert_density_matches(curve, data):
    unique_values, counts = np.unique(data, return_counts=True)
    bandwidth = data.std() * len(data) ** -0.2
    expected = np.array(
        [
            np.exp(-0.5 * ((x - unique_values) / bandwidth) ** 2) @ counts
            for x in curve.x
        ]
    )
    expected /= len(data) * bandwidth * math.tau**0.5
    np.testing.assert_allclose(curve.bandwidth, bandwidth)
    assert (
        curve.density.min() >= 0
        and np.abs(curve.density - expected).max() <= 1e-3 * expected.max()
    )


def test_density_curves(spark, data_dir, numbers):
    curves = queries.density_curves(spark, data_dir).toPandas().groupby("column_name")
    assert curves.size().to_dict() == dict.fromkeys(numbers, 1000)
    for name, curve in curves:
        assert_density_matches(curve, numbers[name].dropna())


def test_violin_densities(spark, data_dir, duck):
    prices = (
        duck.sql(load_sql_definition("clean_listings")).df().groupby("room_type").price
    )
    curves = (
        queries.violin_densities(spark, data_dir)
        .toPandas()
        .sort_values("point_no")
        .groupby("room_type")
    )
    assert set(curves.groups) == {
        room_type for room_type, group_prices in prices if group_prices.nunique() > 1
    }
    for room_type, curve in curves:
        data = np.log1p(prices.get_group(room_type))
        margin = 2 * curve.bandwidth.max()
        np.testing.assert_allclose(
            curve.x, np.linspace(data.min() - margin, data.max() + margin, 100)
        )
        assert_density_matches(curve, data)


def test_dashboard_violins(spark, data_dir, duck):
    listings = duck.sql(load_sql_definition("clean_listings")).df()
    keys = ["group_kind", "group_value", "measure"]
    expected = {
        (group_column, group_value, measure): rows[measure].dropna()
        for group_column in job.GROUP_COLUMNS
        for group_value, rows in listings.groupby(group_column)
        for measure in job.BOX_MEASURES
        if rows[measure].nunique() > 1
    }
    result_df = queries.dashboard_violins(spark, data_dir)
    assert result_df.columns == [
        *keys,
        "point_no",
        "value_count",
        "x",
        "bandwidth",
        "density",
    ]
    curves = result_df.toPandas().sort_values("point_no").groupby(keys)
    assert set(curves.groups) == set(expected)
    for key, curve in curves:
        data = expected[key]
        margin = 2 * curve.bandwidth.max()
        np.testing.assert_allclose(
            curve.x,
            np.linspace(data.min() - margin, data.max() + margin, 100),
            atol=1e-9,
        )
        assert set(curve.value_count) == {len(data)}
        assert_density_matches(curve, data)


def test_dashboard_tables_match_directly_computed_statistics(
    spark, data_dir, duck, tmp_path
):
    listings_df = checkpoint(cleaned(spark, data_dir))
    listings_pdf = duck.sql(load_sql_definition("clean_listings")).df()
    dashboard = job.write_dashboard(listings_df, str(tmp_path))
    for column in job.GROUP_COLUMNS:
        assert_same_rows(
            dashboard[f"boxes_by_{column}"],
            charts.box_statistics(listings_df, job.BOX_MEASURES, [column]),
        )
    assert_same_rows(
        dashboard["rating_histogram"],
        charts.histograms(listings_df, {presets.RATING: 50}),
    )
    for pair in dashboard["correlation_matrix"].collect():
        assert pair.r == pytest.approx(
            listings_pdf[pair.column_a].corr(listings_pdf[pair.column_b])
        )


def test_kendall_matrix(spark, data_dir, numbers):
    pairs = queries.kendall_matrix(spark, data_dir).collect()
    assert len(pairs) == 45
    for pair in pairs:
        rows = numbers[[pair.column_a, pair.column_b]].dropna()
        x, y = sorted(
            (np.unique(rows[name], return_inverse=True)[1] for name in rows), key=np.max
        )
        score, prior_y_counts = 0, np.zeros(y.max() + 1)
        for y_ranks in np.split(y[np.argsort(x)], np.cumsum(np.bincount(x))[:-1]):
            cumulative_counts = prior_y_counts.cumsum()
            score += (
                2 * cumulative_counts[y_ranks]
                - prior_y_counts[y_ranks]
                - cumulative_counts[-1]
            ).sum()
            np.add.at(prior_y_counts, y_ranks, 1)
        untied_pairs = [
            (len(rows) ** 2 - np.square(np.bincount(ranks)).sum()) / 2
            for ranks in (x, y)
        ]
        assert (pair.n, pair.tau) == (
            len(rows),
            pytest.approx(score / math.sqrt(math.prod(untied_pairs)), abs=1e-12),
        )


def test_relationships(spark, data_dir, numbers):
    complete_rows = numbers.dropna()
    pearson = complete_rows.corr()
    spearman = complete_rows.rank().corr()
    pairs = quality_relationships(spark, data_dir).collect()
    assert sorted(pair.pair_kind for pair in pairs) == ["expected"] * 6 + ["target"] * 9
    for pair in pairs:
        key = pair.column_a, pair.column_b
        assert pair.n == len(complete_rows)
        assert (pair.pearson_r, pair.spearman_r) == pytest.approx(
            (pearson.loc[key], spearman.loc[key])
        )
        for r, p in (
            (pair.pearson_r, pair.pearson_p),
            (pair.spearman_r, pair.spearman_p),
        ):
            assert p == pytest.approx(
                math.erfc(abs(r) * math.sqrt((pair.n - 2) / (1 - r * r) / 2)), abs=1e-3
            )
        assert pair.significant == (pair.pearson_p < 0.05)
        assert pair.status == ("PASS" if pair.pair_kind == "expected" else None)


def test_missing_pattern_sample_is_deterministic_and_uniform(spark, data_dir, stored):
    sample_df = queries.missing_pattern_sample(spark, data_dir)
    rows = index_by_key(sample_df, "row_id")
    null_mask = stored.isna().loc[list(rows)]
    assert len(rows) == 1000
    assert all(
        row.missing_columns == sorted(null_mask.columns[null_mask.loc[row_id]])
        for row_id, row in rows.items()
    )
    assert (null_mask.mean() - stored.isna().mean()).abs().max() < 0.08
    assert np.mean(null_mask.index < np.median(stored.index)) == pytest.approx(
        0.5, abs=0.08
    )
    assert_same_rows(
        sample_df,
        profiles.sample_missing_patterns(
            load(spark, data_dir, "listings").repartition(5), "row_id"
        ),
    )


def test_approximate_cardinality(spark, data_dir, duck, stored):
    exact_counts = {
        row[0]: row[1]
        for row in duck.sql(load_sql_definition("cardinality_profile")).fetchall()
    }
    actual = index_by_key(queries.approx_cardinality(spark, data_dir), "column_name")
    assert {
        name: row.filled_rows for name, row in actual.items()
    } == stored.count().to_dict()
    assert {
        name: row.distinct_estimate for name, row in actual.items()
    } == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_approximate_quantiles(spark, data_dir, numbers):
    quantiles = queries.approx_quantile_profile(spark, data_dir).collect()
    assert len(quantiles) == 50
    for row in quantiles:
        data = numbers[row.column_name].dropna()
        probability = row.percent / 100
        assert row.value_count == len(data)
        assert (data < row.estimate).sum() <= (probability + 0.001) * len(data) + 1
        assert (data <= row.estimate).sum() >= (probability - 0.001) * len(data) - 1


def test_quantile_sketches_stay_within_rank_error_after_two_level_merge(
    spark, monkeypatch
):
    monkeypatch.setattr(profiles, "_SKETCHES_PER_MERGE", 4)
    row_count = 1_000_000
    columns = (
        "id AS rising",
        "IF(id = 7, 1.5D, double('NaN')) AS lone",
        "double(NULL) AS empty",
    )
    df = spark.range(row_count, numPartitions=16).selectExpr(*columns)
    quantiles = profiles.approx_quantiles(df, df.columns).collect()

    assert {(row.column_name, row.value_count) for row in quantiles} == {
        ("rising", row_count),
        ("lone", 1),
    }
    assert [row.estimate for row in quantiles if row.column_name == "lone"] == [1.5] * 5
    ranks = {
        row.percent: row.estimate / row_count
        for row in quantiles
        if row.column_name == "rising"
    }
    assert ranks == pytest.approx(
        {percent: percent / 100 for percent in (1, 25, 50, 75, 99)}, abs=0.001
    )
    assert profiles.approx_quantiles(df.limit(0), df.columns).count() == 0
