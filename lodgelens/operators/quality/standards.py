"""Data quality rules and thresholds for listings. Pass a custom ``Standards`` to the checks to override them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from lodgelens import presets, schemas

# Allowed values for each categorical column.
ALLOWED_VALUES = {
    "room_type": presets.ROOM_TYPES,
    "city": (
        "New York",
        "Los Angeles",
        "San Francisco",
        "Washington DC",
        "Chicago",
        "Boston",
    ),
    "host_identity_verified": ("True", "False"),
    "property_type": (
        "Apartment",
        "House",
        "Condo",
        "Townhouse",
        "Loft",
        "Guesthouse",
        "Hotel",
        "Shared Room",
        "Unique Stay",
    ),
}

# Column pairs expected to be positively correlated.
EXPECTED_CORRELATIONS = (
    ("bedrooms", "accommodates"),
    ("beds", "accommodates"),
    ("beds", "bedrooms"),
    ("price", "accommodates"),
    ("price", "bedrooms"),
    ("bathrooms", "bedrooms"),
)


@dataclass(frozen=True)
class RowRule:
    """A row-level rule in Spark SQL. It passes if at most ``limit_pct`` percent of the checked rows violate it."""

    name: str
    columns: Sequence[str]
    broken_when: str
    checked_when: str = "true"
    limit_pct: float = 0.0


def out_of_range_sql(name: str, bounds: Sequence[float] | None = None) -> str:
    """Build a SQL predicate for values outside the inclusive bounds, which default to the column's valid range."""
    low, high = bounds or presets.VALID_RANGES[name]
    return f"{name} NOT BETWEEN {low}D AND {high}D"


def _at_least_rule(
    name: str, larger_col: str, smaller_col: str, limit_pct: float
) -> RowRule:
    both_not_null = f"{larger_col} IS NOT NULL AND {smaller_col} IS NOT NULL"
    return RowRule(
        name,
        (larger_col, smaller_col),
        f"{larger_col} < {smaller_col}",
        both_not_null,
        limit_pct,
    )


BEDS_COVER_BEDROOMS = _at_least_rule(
    "beds_cover_bedrooms", "beds", "bedrooms", limit_pct=2.0
)
INSIDE_BOUNDING_BOX = RowRule(
    "inside_bounding_box",
    ("latitude", "longitude"),
    f"coalesce({out_of_range_sql('latitude')} OR {out_of_range_sql('longitude')}, true)",
    limit_pct=1.0,
)
CONSISTENCY_RULES = (
    BEDS_COVER_BEDROOMS,
    _at_least_rule("guests_cover_beds", "accommodates", "beds", limit_pct=5.0),
    RowRule("reviews_not_negative", ("number_of_reviews",), "number_of_reviews < 0"),
    RowRule("price_positive", ("price",), "price <= 0"),
    RowRule(
        "response_in_range",
        ("host_response_rate",),
        out_of_range_sql("host_response_rate"),
    ),
    INSIDE_BOUNDING_BOX,
)


def _numeric_columns_except(*excluded: str) -> tuple[str, ...]:
    return tuple(name for name in presets.NUMERIC_COLUMNS if name not in excluded)


@dataclass(frozen=True)
class Standards:
    """Thresholds for all checks. Percentages are rounded to three decimal places before comparison."""

    ranges: Mapping[str, Sequence[float]] = field(
        default_factory=presets.VALID_RANGES.copy
    )
    allowed_values: Mapping[str, Sequence[str]] = field(
        default_factory=ALLOWED_VALUES.copy
    )
    invalid_limit_pct: float = 0.0

    # Required columns, mapped to their maximum null percentage.
    null_limits_pct: Mapping[str, float] = field(
        default_factory=lambda: {name: 0.0 for name in schemas.MERGED if name != "id"}
    )
    min_rows: int = 70_000

    rules: Sequence[RowRule] = CONSISTENCY_RULES
    typed_columns: Sequence[str] = _numeric_columns_except(
        "host_response_rate", presets.RATING
    )

    # Key columns and maximum duplicate percentage per check. Full-row duplicates are always checked as well.
    duplicate_keys: Mapping[str, tuple[Sequence[str], float]] = field(
        default_factory=lambda: {
            "coordinates": (("latitude", "longitude"), 1.0),
            "fingerprint": (("latitude", "longitude", "price", "room_type"), 0.5),
        }
    )

    outlier_columns: Sequence[str] = _numeric_columns_except("latitude", "longitude")
    outlier_deviations: float = 3.0
    outlier_limit_pct: float = 5.0

    median_rating: tuple[float, float] = (4.0, 5.0)
    good_rating: float = 3.5
    min_good_rating_pct: float = 85.0
    median_price: tuple[float, float] = (50.0, 300.0)
    modal_accommodates: tuple[float, float] = (1.0, 4.0)
    modal_room_types: Sequence[str] = (presets.ENTIRE_HOME, presets.PRIVATE_ROOM)

    expected_correlations: Sequence[tuple[str, str]] = EXPECTED_CORRELATIONS
