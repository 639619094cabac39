"""Compare ranks, lookups, quantiles, correlations and chart tables with pandas and brute-force results."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lodgelens.operators import charts, correlation, findings, ranking
from lodgelens.operators.correlation import correlation_matrix
from lodgelens.operators.joins import join_lookup
from tests.support.frames import (
    assert_same_rows,
    index_by_key,
    override_size_limits,
    table,
    values,
)


@pytest.fixture(scope="module")
def skewed():
    """Build skewed data with a hot key, a null key and a single-row group, plus ties, missing values and outliers."""
    rng, n_rows = np.random.default_rng(3), 600
    pdf = pd.DataFrame({"key": range(n_rows)})
    pdf["group"] = rng.choice(["hot", "a", "b", None], n_rows, p=[0.7, 0.1, 0.1, 0.1])
    pdf.loc[0, "group"] = "single"
    pdf["smooth"] = 1e6 + rng.normal(size=n_rows)
    pdf["tied"] = np.where(
        rng.random(n_rows) < 0.4,
        -0.0,
        (pdf.smooth - 1e6 + rng.normal(size=n_rows)).round(),
    )
    pdf["gappy"] = np.where(
        rng.random(n_rows) < 0.3, np.nan, rng.lognormal(0, 3, n_rows).round(1)
    )
    pdf["constant"] = 0.1
    return pdf


@pytest.fixture(scope="module")
def skewed_table(spark, skewed):
    schema = "key bigint, group string, smooth double, tied double, gappy double, constant double"
    return table(spark, schema, replace_nan_with_none(skewed.itertuples(index=False)))


def replace_nan_with_none(rows):
    return [[None if pd.isna(value) else value for value in row] for row in rows]


def test_running_totals_and_row_numbers(skewed, skewed_table, either_size):
    sorted_pdf = skewed.sort_values("key", ascending=False)
    groups = sorted_pdf.groupby("group", dropna=False).key
    totals_df = ranking.with_running_totals(
        skewed_table, ["group"], [F.desc("key")], ["key"]
    )
    expected = zip(
        sorted_pdf.key, groups.cumsum() - sorted_pdf.key, groups.transform("sum")
    )
    assert_same_rows(totals_df.select("key", "key_before", "key_total"), expected)
    numbered_df = ranking.with_row_number(
        skewed_table, ["group"], [F.desc("key")], "place", size="rows"
    )
    expected = zip(sorted_pdf.key, groups.cumcount() + 1, groups.transform("size"))
    assert_same_rows(numbered_df.select("key", "place", "rows"), expected)


def test_row_keys_are_independent_of_partitioning(skewed_table, as_if_large):
    duplicates_df = skewed_table.select("group", "tied")
    keyed_df = ranking.with_row_key(duplicates_df, "row_id")
    assert values(keyed_df, "row_id") == list(range(1, 601))
    assert_same_rows(
        keyed_df, ranking.with_row_key(duplicates_df.repartition(3, "tied"), "row_id")
    )


def test_large_lookup_join_distributes_hot_key_and_preserves_rows(
    spark, skewed, skewed_table, as_if_large
):
    codes = {"hot": 1, "a": 2, "unused": 3}
    joined_df = join_lookup(
        skewed_table, table(spark, "group string, code int", codes.items()), ["group"]
    )
    assert values(joined_df, "code", key="key") == [
        codes.get(group) for group in skewed.group
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        partition_sizes = [
            row[1]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(partition_sizes) < (skewed.group == "hot").sum()


@pytest.mark.parametrize("small_table_rows", [10**5, 100, 2])
def test_describe(spark, skewed, skewed_table, small_table_rows):
    measures = ["smooth", "tied", "gappy", "constant"]
    expected = [
        (
            group,
            name,
            int(group_pdf[name].count()),
            *group_pdf[name].describe().iloc[1:].tolist(),
        )
        for group, group_pdf in skewed.groupby("group", dropna=False)
        for name in measures
        if group_pdf[name].count()
    ]
    with override_size_limits(spark, small_table_rows, rows_per_task=100):
        assert_same_rows(
            findings.describe(skewed_table, measures, by=["group"]),
            replace_nan_with_none(expected),
        )


@pytest.mark.filterwarnings("ignore:invalid value")
@pytest.mark.parametrize("method", ["pearson", "spearman", "kendall"])
def test_correlations(skewed, skewed_table, method, either_size):
    def compute_correlation(x, y):
        if min(x.nunique(), y.nunique()) < 2:
            return None
        if method != "kendall":
            return float(x.corr(y) if method == "pearson" else x.rank().corr(y.rank()))
        signs = [
            np.sign(np.subtract.outer(series.to_numpy(), series.to_numpy()))
            for series in (x, y)
        ]
        return float(
            (signs[0] * signs[1]).sum()
            / math.sqrt(np.abs(signs[0]).sum() * np.abs(signs[1]).sum())
        )

    pdf = skewed.assign(empty=np.nan)
    columns = ["tied", "smooth", "gappy", "constant", "empty"]
    pairs = [
        (a, b, pdf[[a, b]].dropna()) for a, b in itertools.combinations(columns, 2)
    ]
    expected = [
        (a, b, len(pair_pdf), compute_correlation(pair_pdf[a], pair_pdf[b]))
        for a, b, pair_pdf in pairs
    ]
    actual_df = correlation_matrix(
        skewed_table.withColumn("empty", F.lit(math.nan)), columns, method
    )
    assert_same_rows(actual_df, expected)


def test_kendall_task_sizing_accounts_for_all_shuffled_columns(spark, monkeypatch):
    partition_counts = []
    original_within_stripes = correlation._within_stripes

    def within_stripes_spy(*args):
        scores_df = original_within_stripes(*args)
        partition_counts.extend(
            scores_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return scores_df

    monkeypatch.setattr(correlation, "_within_stripes", within_stripes_spy)
    with override_size_limits(spark, small_table_rows=1000, rows_per_task=1024):
        monotonic_df = spark.range(0, 8192, 1, 2).selectExpr(
            *(f"id * {i + 1} AS c{i}" for i in range(4))
        )
        assert [
            row.r
            for row in correlation_matrix(monotonic_df, method="kendall").collect()
        ] == [1.0] * 6
    assert len(partition_counts) >= 4 * 8192 / 1024
    # Each of the 64 stripes emits one score for each of the three columns it is paired with.
    assert max(row["count"] for row in partition_counts) <= 2 * 3


def test_unknown_correlation_method(skewed_table):
    with pytest.raises(ValueError, match="unknown correlation method"):
        correlation_matrix(skewed_table, method="distance")


def test_histogram_edges_and_constant_columns(spark):
    df = table(
        spark,
        "x double, same double, none double",
        [(x, 7.0, None) for x in (0.0, 0.1, 0.3, 0.3, 0.4)],
    )
    actual_df = charts.histograms(df, {"x": 4, "same": 2, "none": 3}).drop(
        "bin_no", "upper_edge"
    )
    expected = [
        ("x", 0.0, 1, 2.0),
        ("x", 0.1, 1, 2.0),
        ("x", 0.2, 0, 0.0),
        ("x", 0.3, 3, 6.0),
    ]
    assert_same_rows(
        actual_df, [*expected, ("same", 6.5, 0, 0.0), ("same", 7.0, 5, 2.0)]
    )


@pytest.mark.parametrize("points", [7, 1000])
def test_density_curves_approximate_exact_kde(skewed, skewed_table, points):
    actual_pdf = charts.density_curves(
        skewed_table, ["smooth", "tied", "gappy", "constant"], points=points
    ).toPandas()
    assert set(actual_pdf.column_name) == {"smooth", "tied", "gappy"}
    for name, curve in actual_pdf.sort_values("point_no").groupby("column_name"):
        data = skewed[name].dropna().to_numpy()
        bandwidth = data.std(ddof=1) * len(data) ** -0.2
        margin = np.ptp(data) / 2
        x = np.linspace(data.min() - margin, data.max() + margin, points)
        expected = (
            np.exp(-0.5 * (np.subtract.outer(x, data) / bandwidth) ** 2).mean(axis=1)
            / bandwidth
            / math.tau**0.5
        )
        np.testing.assert_allclose(
            curve[["x", "bandwidth"]], np.c_[x, np.full(points, bandwidth)], atol=1e-8
        )
        assert np.abs(curve.density - expected).max() <= 1e-3 * expected.max()


@pytest.mark.parametrize(
    ("xs", "counts"),
    [([0, 1, 2, 2, 3, 4], [2, 2, 1, 1]), ([5, 5], [2, 0, 0, 0]), ([None], [])],
)
def test_trend_bins_include_upper_edge(spark, xs, counts):
    df = table(spark, "x int, y double", [*((x, 1.0) for x in xs), (99, None)])
    assert (
        values(charts.binned_trend(df, "x", {"mean_y": "y"}, bins=4), "listing_count")
        == counts
    )


def test_box_plot_whiskers_are_clamped_to_quartiles(spark):
    df = table(
        spark, "group string, x double", [("a", x) for x in (1.0, 1.0, 1.0, 100.0)]
    )
    box = index_by_key(charts.box_statistics(df, ["x"], by=["group"]), "group")["a"]
    assert (box.low_whisker, box.q3, box.high_whisker, box.high_outliers) == (
        1.0,
        25.75,
        25.75,
        1,
    )
