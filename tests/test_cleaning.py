"""Test the cleaning rules, their order of application, and reuse of fitted statistics."""

import math

import pytest

from lodgelens import schemas
from lodgelens.definitions import load_sql_definition
from lodgelens.operators import cleaning
from lodgelens.plans.cleaning.queries import clean_new_batch
from tests.support.frames import assert_same_rows, index_by_key, listings, values


def cleaned(df):
    return sorted(cleaning.clean(df, cleaning.fit_cleaning_statistics(df)).collect())


def test_aliases_match_exactly_and_nulls_are_imputed(spark):
    rows = cleaned(
        listings(
            spark,
            city=["NYC", "nyc", "Washington, DC, USA", "Chicago"],
            room_type=["Shared room", None, "Entire loft", "Hotel room"],
            neighbourhood=["Harbour", None, "", "Hill"],
            host_response_rate=["95%", None, "100.0", "N/A"],
            host_identity_verified=["f", None, "junk", "0"],
            price=[5.0, 50.0, 5000.0, 15000.0],
        )
    )
    assert [row.city for row in rows] == ["New York", "nyc", "Washington DC", "Chicago"]
    assert rows[1].room_type == "Entire home/apt"
    assert [row.neighbourhood for row in rows] == ["Harbour", "Unknown", "", "Hill"]
    assert [row.host_response_rate for row in rows] == [95, 97.5, 100, 97.5]
    assert [row.has_response_rate for row in rows] == [1, 0, 1, 0]
    assert [row.host_identity_verified for row in rows] == [False, True, True, False]
    assert [row.price for row in rows] == [10, 50, 5000, 10000]


def test_all_null_group_uses_global_median_after_group_imputation(spark, either_size):
    df = listings(
        spark,
        room_type=list("aaaabbc"),
        beds=[4.0, None, math.nan, None, 1.0, 2.0, None],
    )
    assert [row.beds for row in cleaned(df)] == [4, 4, 4, 4, 1.5, 2, 4]


def test_unrated_rows_affect_medians_but_not_outlier_bounds(spark):
    rated = [{"number_of_reviews": count} for count in (1.0, 2.0, 3.0, 4.0, 5.0, 100.0)]
    rated += [{"number_of_reviews": None, "host_response_rate": None}]
    unrated = [
        {
            "review_scores_rating": None,
            "number_of_reviews": 900.0,
            "host_response_rate": "10%",
        }
    ] * 7
    unpriced = [{"price": None, "city": None, "host_response_rate": "50%"}] * 20
    df = listings(spark, *rated, *unrated, *unpriced)
    statistics = cleaning.fit_cleaning_statistics(df)
    rows = sorted(cleaning.clean(df, statistics).collect())
    assert [row.number_of_reviews for row in rows] == [1, 2, 3, 4, 5, 8.5, None]
    assert rows[-1].host_response_rate == 10

    audit = index_by_key(cleaning.audit(df, statistics), "action", "column_name")
    assert {key: row.affected for key, row in audit.items() if row.affected} == {
        ("drop", "price"): 20,
        ("drop", "review_scores_rating"): 7,
        ("fill", "host_response_rate"): 1,
        ("clip", "number_of_reviews"): 1,
    }
    assert (
        audit["clip", "number_of_reviews"].lower_bound,
        audit["clip", "beds"].lower_bound,
    ) == (-1.5, None)


def test_skips_rules_for_missing_columns(spark):
    df = listings(spark, bedrooms=[2.0, None, 4.0]).select("row_id", "bedrooms")
    assert [tuple(row) for row in cleaned(df)] == [(0, 2), (1, 3), (2, 4)]


def test_all_rows_dropped_and_all_null_columns(spark):
    assert cleaned(listings(spark, price=[None])) == []
    [row] = cleaned(
        listings(spark, room_type=[None], beds=[None], host_response_rate=[None])
    )
    assert (row.room_type, row.beds, row.host_response_rate) == ("Unknown", None, None)


def test_cleans_batch_using_only_saved_statistics(spark, tmp_path):
    reference = listings(spark, room_type=list("aaabb"), beds=[1.0, 1.0, 2.0, 3.0, 5.0])
    cleaning.fit_cleaning_statistics(reference).save(tmp_path)
    batch = listings(
        spark, room_type=[None, "b", "unseen", "a"], beds=[None, None, None, 50.0]
    )
    assert values(
        cleaning.clean(batch, cleaning.CleaningStatistics.load(spark, tmp_path)), "beds"
    ) == [1, 4, 2, 6]
    with pytest.raises(FileNotFoundError, match="no cleaning statistics"):
        cleaning.CleaningStatistics.load(spark, tmp_path / "absent")


def test_cleans_stored_sources_using_listings_statistics(spark, data_dir, duck):
    def load_normalised(source):
        sql = load_sql_definition("normalised_listings").replace(
            "FROM listings\n", f"FROM ({source})\n"
        )
        return (
            duck.sql(f"SELECT * REPLACE (id::VARCHAR AS id) FROM ({sql})")
            .df()
            .dropna(subset=cleaning.CRITICAL_COLUMNS)
        )

    reference = load_normalised("FROM listings")
    batch = load_normalised(load_sql_definition("merge_sources"))
    fill_values = {
        "room_type": reference.room_type.mode().min(),
        "neighbourhood": "Unknown",
    }
    reference = reference.fillna(fill_values)
    batch = batch.fillna(fill_values).dropna(subset=cleaning.REQUIRED_COLUMNS)
    batch["has_response_rate"] = batch.host_response_rate.notna().astype(int)
    batch["host_response_rate"] = batch.host_response_rate.fillna(
        reference.host_response_rate.median()
    )
    for column in cleaning.CAPACITY_COLUMNS:
        group_medians = reference.groupby("room_type")[column].median()
        global_median = (
            reference[column].fillna(reference.room_type.map(group_medians)).median()
        )
        batch[column] = (
            batch[column]
            .fillna(batch.room_type.map(group_medians))
            .fillna(global_median)
        )
    for _, column, _, low, high in (
        duck.sql(load_sql_definition("cleaning_audit"))
        .filter("action = 'clip'")
        .fetchall()
    ):
        batch[column] = batch[column].clip(low, high)

    actual = clean_new_batch(spark, data_dir)
    assert actual.dtypes == list(schemas.CLEANED.items())[1:]
    expected = batch.astype(object).where(batch.notna(), None).itertuples(index=False)
    assert_same_rows(actual.withColumn("id", actual.id.cast("string")), expected)
