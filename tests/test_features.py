"""Tests for feature engineering, transforms, feature selection, sample weighting and train/test splitting."""

import math
from collections import Counter

import pytest

from lodgelens import schemas
from lodgelens.operators import features, selection, splitting, transforms, weights
from lodgelens.plans.features import queries
from lodgelens.plans.features.job import STRATA
from tests.support.frames import (
    assert_same_rows,
    index_by_key,
    listings,
    records,
    table,
    values,
)


def assert_shared_by_largest_remainder(strata, test_strata):
    stratum_sizes = Counter(strata)
    test_counts = Counter(test_strata)
    total = len(strata)
    test_size = math.ceil(len(strata) / 5)
    assert len(test_strata) == test_size
    extra_rows = {
        key: test_counts[key] - size * test_size // total
        for key, size in stratum_sizes.items()
    }
    assert set(extra_rows.values()) <= {0, 1}
    by_remainder = sorted(
        (stratum_sizes[key] * test_size % total, extra)
        for key, extra in extra_rows.items()
    )
    assert [extra for _, extra in by_remainder] == sorted(extra_rows.values())


def test_group_statistics_are_computed_before_dropping_low_rated_rows(spark):
    df = listings(
        spark,
        review_scores_rating=[2.0, 4.0, 5.5, 4.95],
        price=[100.0, 200.0, 600.0, 50.0],
        room_type=["Entire home/apt"] * 3 + ["Shared room"],
        neighbourhood=["Hill", "Hill", None, "Harbour"],
        number_of_reviews=[0.0, 0.0, -1.0, 1.0],
    )
    result_df = features.featured(df).select(
        "rating_category",
        "price_relative_to_room_type",
        "listing_density",
        "is_entire_home",
        "log_number_of_reviews",
    )
    expected = [
        ("Medium Rating", 0.0, 2, 1, 0.0),
        (None, 400 / 70000**0.5, None, 1, None),
    ]
    assert_same_rows(
        result_df, [*expected, ("Very High Rating", 0.0, 1, 0, math.log(2))]
    )


def test_skips_features_with_missing_input_columns(spark):
    df = listings(spark, review_scores_rating=[1.0]).select(
        "review_scores_rating", "price", "beds"
    )
    result_df = features.featured(df, keep_low=True)
    assert result_df.columns == [
        "review_scores_rating",
        "price",
        "price_per_bed",
        "log_price",
        "rating_category",
    ]
    assert result_df.count() == 1


def test_request_features_fall_back_to_city_and_global_statistics(spark):
    listings_df = listings(
        spark,
        neighbourhood=["a", "a", None],
        room_type=["x", "x", "y"],
        price=[100.0, 100.0, 400.0],
    )
    rows = [
        ("a", "Elsewhere", "x", 0),
        (None, "Boston", "unseen", 2),
        ("unseen", None, "y", None),
    ]
    columns = ("neighbourhood", "city", "room_type", "bedrooms")
    requests = [
        dict(zip(columns, row)) | {"request_id": i, "price": 300.0}
        for i, row in enumerate(rows)
    ]
    result_df = features.Market.of(listings_df).features(
        records(spark, schemas.SCORE_REQUESTS, requests)
    )
    expected = [(2, 200.0, 300.0), (3, 200 / 30000**0.5, 150.0), (1, -100.0, 300.0)]
    assert_same_rows(
        result_df.select(
            "listing_density", "price_relative_to_room_type", "price_per_bed"
        ),
        expected,
    )


@pytest.mark.parametrize("drop_first", [False, True])
def test_one_hot_encoding(spark, drop_first):
    df = table(
        spark, "no int, city string", enumerate(["St. O'Hare `", "Boston", None])
    )
    encoded_df = transforms.one_hot_encode(df, ["city", "absent"], drop_first)
    assert encoded_df.columns == [
        "no",
        *["city_Boston", "city_St. O'Hare `"][drop_first:],
    ]
    assert_same_rows(
        encoded_df,
        [(i, *flags[drop_first:]) for i, flags in enumerate([(0, 1), (1, 0), (0, 0)])],
    )


def test_one_hot_encoding_warns_on_high_cardinality(spark):
    cardinality = transforms.WIDE_TABLE_COLUMNS + 1
    with pytest.warns(UserWarning, match="with_indicator_lists"):
        encoded_df = transforms.one_hot_encode(
            spark.range(cardinality).selectExpr("id", "id AS key"), ["id"]
        )
    row = encoded_df.filter("key = 1234").first()
    assert len(row) == cardinality + 1 and sum(row[1:]) == row.id_1234 == 1


def test_counts_amenities_in_bracketed_lists(spark):
    df = table(
        spark,
        "no int, amenities string",
        enumerate(['["TV, cable", "Wifi"]', "TV, Wifi", None]),
    )
    assert_same_rows(
        features.with_amenity_count(df, bracketed=True).drop("amenities"),
        enumerate([2, 0, 0]),
    )


@pytest.mark.parametrize(
    ("method", "expected"),
    [("standard", [-(1.5**0.5), 0.0, 1.5**0.5]), ("minmax", [0.0, 0.5, 1.0])],
)
def test_scaling(spark, method, expected):
    df = table(
        spark,
        "x double, same double",
        [(100.0, 0.1), (200.0, 0.1), (300.0, 0.1), (None, None)],
    )
    scaled_df = transforms.scale(df, ["x", "same", "absent"], method)
    assert_same_rows(scaled_df, [*((x, 0.0) for x in expected), (None, None)])


def test_selection_drops_correlated_features_and_keeps_most_informative(spark):
    rows = [(i, i % 3, i, -i, 1.0, None, "a" if i < 10 else "b") for i in range(20)]
    df = table(
        spark,
        "key int, noise int, x int, mirror int, same double, none double, label string",
        rows,
    )
    outcomes_df = selection.choose_features(df.drop("key"), "label", top=2)
    assert {
        row.feature: (row.outcome, row.feature_rank) for row in outcomes_df.collect()
    } == {
        "x": ("selected", 1),
        "noise": ("selected", 2),
        "none": ("uninformative", 3),
        "same": ("uninformative", 4),
        "mirror": ("correlated", None),
    }
    assert index_by_key(outcomes_df, "feature")[
        "x"
    ].mutual_information == pytest.approx(math.log(2))
    assert selection.project_selected_features(
        df, outcomes_df, "label", keys=["key"]
    ).columns == ["key", "x", "noise", "label"]


def test_sample_weights_and_oversampling_targets(spark):
    df = table(
        spark,
        "label int",
        [(label,) for label, size in enumerate([455, 208, 337]) for _ in range(size)],
    )

    def get_class_weights(strategy):
        return values(
            weights.with_sample_weight(df, "label", strategy).distinct(), "weight"
        )

    assert get_class_weights("balanced") == pytest.approx(
        [0.732601, 1.602564, 0.989120], abs=1e-6
    )
    assert get_class_weights({0: 1.0, 1: 3.0}) == [1.0, 3.0, None]
    assert weights.with_sample_weight(df.limit(0), "label").collect() == []
    assert values(weights.oversampling_targets(df, "label", [60]), "target_rows") == [
        455,
        273,
        337,
    ]


@pytest.mark.parametrize(
    ("misuse", "message"),
    [
        (lambda df: transforms.scale(df, ["id"], "robust"), "unknown scaling method"),
        (
            lambda df: weights.with_sample_weight(df, "id", "log"),
            "unknown weighting strategy",
        ),
        (lambda df: selection.choose_features(df, "target"), "lacks the column"),
        (lambda df: splitting.stratified_split(df, "id", [], 0.7, 0.2), "sum to 1"),
        (lambda df: splitting.stratified_folds(df, "id", "id", 1), "at least 2 folds"),
    ],
)
def test_rejects_invalid_arguments(spark, misuse, message):
    with pytest.raises(ValueError, match=message):
        misuse(spark.range(3))


def test_split_is_exact_for_many_small_strata_and_independent_of_partitioning(
    spark, either_size
):
    strata = [None] * 40 + [f"kind {i % 23}" for i in range(61)]
    df = table(spark, "key int, kind string", enumerate(strata))
    splits = values(
        splitting.stratified_split(df, "key", ["kind", "absent"]), "split_name"
    )
    assert_shared_by_largest_remainder(
        strata, [stratum for stratum, split in zip(strata, splits) if split == "test"]
    )
    assert (
        values(
            splitting.stratified_split(df.repartition(3), "key", ["kind"]), "split_name"
        )
        == splits
    )


@pytest.mark.parametrize(("rows", "tests"), [(0, 0), (1, 1), (15, 3)])
def test_split_handles_empty_and_small_tables(spark, rows, tests):
    assert (
        values(
            splitting.stratified_split(spark.range(rows), "id", []), "split_name"
        ).count("test")
        == tests
    )


def test_split_of_stored_listings_is_proportional(spark, data_dir):
    rows = index_by_key(queries.stratified_split(spark, data_dir), "row_id")
    test_rows = [row for row in rows.values() if row.split_name == "test"]
    assert_shared_by_largest_remainder(
        [row[1:3] for row in rows.values()], [row[1:3] for row in test_rows]
    )
    median_row_id = sorted(rows)[len(rows) // 2]
    assert sum(row.row_id < median_row_id for row in test_rows) / len(
        test_rows
    ) == pytest.approx(0.5, abs=0.05)

    split_sizes = Counter(row.split_name for row in rows.values())
    counts = Counter(
        (row.split_name, name, row[name]) for row in rows.values() for name in STRATA
    )
    expected = [
        (*key, count, 100 * count / split_sizes[key[0]])
        for key, count in counts.items()
    ]
    assert_same_rows(queries.split_shares(spark, data_dir), expected)
