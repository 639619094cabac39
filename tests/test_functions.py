"""Tests for column expressions on typical values and edge cases."""

import itertools
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lodgelens.functions import listings, numbers, text
from lodgelens.functions.concordance import concordance
from tests.support.frames import table, values


def assert_expression_results(spark, data_type, expression, cases):
    df = table(spark, f"no int, given {data_type}", enumerate(cases))
    assert values(df.withColumn("found", expression(F.col("given"))), "found") == list(
        cases.values()
    )


def test_standardizes_room_types(spark):
    cases = {
        "Entire condo": "Entire home/apt",
        "\tENTIRE private barn": "Entire home/apt",
        "Shared room, private locker": "Private room",
        " room\xa0": "Private room",
        "shared Room": "Shared room",
        "Hotel room\xa0": "Hotel room",
        "Not entire": "Not entire",
        None: None,
    }
    assert_expression_results(spark, "string", listings.standard_room_type, cases)


def test_rating_class_lower_bounds_are_inclusive(spark):
    cases = {
        -0.01: None,
        0.0: "Low Rating",
        3.0: "Medium Rating",
        4.5: "Medium Rating",
        4.51: "High Rating",
    }
    cases |= {
        4.91: "Very High Rating",
        5.0: "Very High Rating",
        5.01: None,
        None: None,
        math.nan: None,
    }
    assert_expression_results(spark, "double", listings.rating_class, cases)


def test_listing_ids_preserve_64_bit_precision(spark):
    cases = {
        f"/rooms/{2**63 - 1}?a=1": 2**63 - 1,
        f"/rooms/{2**63}": None,
        "/rooms/plus/7": None,
        None: None,
    }
    assert_expression_results(
        spark, "string", listings.listing_id, cases | {"/rooms/plus/rooms/08": 8}
    )


def test_parses_percentages(spark):
    cases = {"95%": 95.0, "\t97.5 %\xa0": 97.5, "100.0": 100.0, "-1e1": -10.0}
    assert_expression_results(
        spark,
        "string",
        text.parse_percent,
        cases | dict.fromkeys(["N/A", "nan", "inf", "9f", "%", "", None]),
    )


@pytest.mark.parametrize("default", [True, None])
def test_parses_booleans(spark, default):
    cases = {"t": True, "f": False, "True": True, "False": False, "1": True, "0": False}
    assert_expression_results(
        spark,
        "string",
        lambda flag: text.parse_boolean(flag, default),
        cases | {"false": default, None: default},
    )


def test_counts_items_for_all_short_strings(spark):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product("{},\xa0a", repeat=length)
    ]
    texts += ['{"WiFi","Kitchen","TV"}', '{TV,"Pots, pans"}', "TV, \t,Hot water\n"]
    cases = {
        value: sum(bool(item.strip()) for item in value.strip("{}").split(","))
        for value in texts
    }
    assert_expression_results(spark, "string", text.count_items, cases | {None: 0})


def test_bracketed_lists_are_parsed_and_never_evaluated(spark):
    assert_expression_results(
        spark,
        "string",
        text.count_bracketed_items,
        {"""["a", 'b, c']""": 2, "[]": 0, "[1/0]": 0, "{a}": 0, None: 0},
    )


def test_clip_preserves_nulls(spark):
    assert_expression_results(
        spark,
        "double",
        lambda price: numbers.clip(price, 10.0, 1e4),
        {5.0: 10.0, 50.0: 50.0, 2e4: 1e4, None: None},
    )


def test_per_unit_divides_only_by_positive_values(spark):
    cases = {4.0: 25.0, 0.0: 100.0, -1.0: 100.0, None: 100.0}
    assert_expression_results(
        spark, "double", lambda beds: numbers.per_unit(F.lit(100.0), beds), cases
    )


def test_p_values_match_null_distribution_tail_probabilities(spark):
    def compute_tail_probability(r, n):
        angles = (np.arange(10**6) + 0.5) * math.pi / 2e6
        density = np.cos(angles) ** (n - 3)
        return (
            np.interp(
                math.asin(abs(r)), angles - math.pi / 4e6, density[::-1].cumsum()[::-1]
            )
            / density.sum()
        )

    cases = [(0.5, 3), (-0.3, 20), (0.02, 5000), (1e-3, 10**7), (0.0, 10), (1.0, 10)]
    df = table(spark, "r double, n bigint", [*cases, (0.5, 2), (None, 9)])
    p_values = [
        row[0]
        for row in df.select(
            numbers.correlation_p_value(F.col("r"), F.col("n"))
        ).collect()
    ]
    assert p_values == [
        *(pytest.approx(compute_tail_probability(*case), abs=1e-6) for case in cases),
        None,
        None,
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 9), st.integers(0, 40), st.integers(1, 3)), max_size=30
    )
)
def test_concordance_matches_brute_force_pairwise_sum(points):
    pairs = itertools.combinations(points, 2)
    expected = sum(
        np.sign((a[0] - b[0]) * (a[1] - b[1])) * a[2] * b[2] for a, b in pairs
    )
    assert concordance(*np.array([*points, (1, math.nan, 5)]).T) == expected
