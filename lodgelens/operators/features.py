"""Model features and the rating class, for cleaned listings and for scoring requests.

Features whose source columns are missing are skipped.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens import presets, schemas
from lodgelens.concurrency import map_concurrently, run_concurrently
from lodgelens.functions.columns import existing_columns, quoted, require_columns
from lodgelens.functions.listings import rating_class
from lodgelens.functions.numbers import per_unit
from lodgelens.functions.text import count_bracketed_items, count_items
from lodgelens.operators.joins import join_lookup
from lodgelens.operators.tally import Tally
from lodgelens.sources.tables import conform_to_schema
from lodgelens.sources.workspace import Staged, stage

# Columns that a derived feature replaces in the featured table.
SUPERSEDED_COLUMNS = ("beds", "number_of_reviews")


def with_amenity_count(df: DataFrame, bracketed: bool = False) -> DataFrame:
    """Add ``amenity_count``. Set ``bracketed`` if the source formats lists as ``["a", "b"]``."""
    count_fn = count_bracketed_items if bracketed else count_items
    return (
        df.withColumn("amenity_count", count_fn(F.col("amenities")))
        if "amenities" in df.columns
        else df
    )


def with_price_ratios(df: DataFrame) -> DataFrame:
    """Add the price per bed and per guest."""
    ratio_cols = {"beds": "price_per_bed", "accommodates": "price_per_guest"}
    divisors = existing_columns(df, ratio_cols) if "price" in df.columns else []
    return df.withColumns(
        {
            ratio_cols[divisor]: per_unit(F.col("price"), F.col(divisor))
            for divisor in divisors
        }
    )


def with_entire_home_flag(df: DataFrame) -> DataFrame:
    if "room_type" not in df.columns:
        return df
    return df.withColumn(
        "is_entire_home", F.col("room_type").eqNullSafe(presets.ENTIRE_HOME).cast("int")
    )


def with_log1p(
    df: DataFrame, columns: Sequence[str], prefix: str = "log_"
) -> DataFrame:
    """Add ln(1 + x) for each column, or null where x <= -1. An empty prefix overwrites the source columns."""
    return df.withColumns(
        {prefix + name: F.log1p(quoted(name)) for name in existing_columns(df, columns)}
    )


def group_sizes(df: DataFrame, key: str, output_col: str) -> Staged:
    """Count the rows for each value of ``key``, as ``output_col``."""
    return stage(df.groupBy(key).agg(F.count("*").alias(output_col)))


def with_group_size(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add the number of rows that share each row's ``key``; null for a null key."""
    return join_lookup(df, group_sizes(df, key, output_col), [key]).selectExpr(
        *map(quoted, [*df.columns, output_col])
    )


def compute_group_stats(
    df: DataFrame, measure: str, keys: Sequence[str]
) -> dict[str, Staged]:
    """Compute the median and standard deviation of a measure grouped by each key separately, in a single scan."""
    if not keys:
        return {}
    tally = Tally.of(df, [measure], by=keys)
    return dict(
        zip(
            keys,
            map_concurrently(df.sparkSession, lambda key: _levels(tally, [key]), keys),
            strict=True,
        )
    )


def with_relative_value(
    df: DataFrame, measure: str, group_stats: Mapping[str, Staged]
) -> DataFrame:
    """Add ``<measure>_relative_to_<key>``, a median-centred z-score based on ``compute_group_stats``."""
    for key, stats in group_stats.items():
        relative_sql = (
            f"({quoted(measure)} - _median) / _spread AS {measure}_relative_to_{key}"
        )
        df = join_lookup(df, stats, [key]).selectExpr(
            *map(quoted, df.columns), relative_sql
        )
    return df


def engineer_features(cleaned: DataFrame) -> DataFrame:
    """Add every derived feature. Group statistics are computed over all input rows."""
    df = with_entire_home_flag(with_price_ratios(with_amenity_count(cleaned)))
    group_keys = (
        existing_columns(cleaned, ("room_type", "city"))
        if "price" in cleaned.columns
        else []
    )
    with_density, price_stats = run_concurrently(
        cleaned.sparkSession,
        lambda: (
            with_group_size(df, "neighbourhood", "listing_density")
            if "neighbourhood" in df.columns
            else df
        ),
        lambda: compute_group_stats(cleaned, "price", group_keys),
    )
    return with_log1p(
        with_relative_value(with_density, "price", price_stats),
        ("price", "number_of_reviews"),
    )


def with_rating_class(
    df: DataFrame, thresholds: Sequence[float] = presets.RATING_THRESHOLDS
) -> DataFrame:
    require_columns(df, [presets.RATING])
    return df.withColumn(
        presets.RATING_CLASS, rating_class(F.col(presets.RATING), thresholds)
    )


def featured(
    cleaned: DataFrame,
    keep_low: bool = False,
    thresholds: Sequence[float] = presets.RATING_THRESHOLDS,
) -> DataFrame:
    """Add features and the rating class. Drop the rare lowest class unless ``keep_low``; keep unlabelled rows."""
    labelled = with_rating_class(engineer_features(cleaned), thresholds).drop(
        *SUPERSEDED_COLUMNS
    )
    return (
        labelled
        if keep_low
        else labelled.filter(~F.col(presets.RATING_CLASS).eqNullSafe(presets.LOW))
    )


def ready(features_df: DataFrame, key: str = schemas.ROW_KEY) -> DataFrame:
    """Select the training columns: the row key as ``example_id``, the model features and the class label."""
    return conform_to_schema(
        features_df.withColumnRenamed(key, "example_id"), schemas.EXAMPLES
    )


@dataclass(frozen=True)
class Market:
    """Location and price statistics from reference listings, used to compute features for unseen listings."""

    neighbourhood_sizes: Staged
    city_sizes: Staged
    room_type_prices: Staged
    overall_median: float | None
    overall_spread: float | None

    @classmethod
    def of(cls, reference_df: DataFrame) -> "Market":
        """Fit the statistics on listings with a ``price``, or on training examples with a ``log_price``."""
        if "price" not in reference_df.columns:
            reference_df = reference_df.withColumn(
                "price", F.round(F.expm1("log_price"), 2)
            )
        spark = reference_df.sparkSession
        neighbourhood_sizes, city_sizes, price_tally = run_concurrently(
            spark,
            lambda: group_sizes(reference_df, "neighbourhood", "_in_neighbourhood"),
            lambda: group_sizes(reference_df, "city", "_in_city"),
            lambda: Tally.of(reference_df, ["price"], by=["room_type"]),
        )
        by_room_type, overall = map_concurrently(
            spark, lambda by: _levels(price_tally, by), [["room_type"], []]
        )
        return cls(
            neighbourhood_sizes,
            city_sizes,
            by_room_type,
            *(overall.frame.first() or (None, None)),
        )

    def features(self, requests: DataFrame, key: str = "request_id") -> DataFrame:
        """Compute the model features for each request.

        An unseen neighbourhood falls back to its city's listing count, and an unseen room type to the overall
        price statistics. If there is no ``beds`` column, ``price_per_bed`` uses ``bedrooms`` instead.
        """
        joined = join_lookup(requests, self.neighbourhood_sizes, ["neighbourhood"])
        joined = join_lookup(joined, self.city_sizes, ["city"])
        joined = join_lookup(joined, self.room_type_prices, ["room_type"])
        price = F.col("price")
        derived = {
            "listing_density": F.coalesce("_in_neighbourhood", "_in_city", F.lit(1)),
            "price_per_bed": per_unit(
                price, F.col("beds" if "beds" in requests.columns else "bedrooms")
            ),
            "price_relative_to_room_type": (
                (price - _fill_null("_median", self.overall_median))
                / _fill_null("_spread", self.overall_spread)
            ),
        }
        features_df = with_log1p(
            joined.withColumns(derived), ("price", "number_of_reviews")
        )
        return conform_to_schema(features_df, {key: "bigint", **schemas.MODEL_FEATURES})


def _levels(tally: Tally, by: Sequence[str]) -> Staged:
    """Compute each group's median and sample standard deviation, replacing a zero or undefined deviation with 1."""
    summary = tally.regrouped(by).describe()
    return stage(
        summary.selectExpr(
            *by, "median AS _median", "coalesce(nullif(sd, 0), 1) AS _spread"
        )
    )


def _fill_null(col_name: str, fallback: float | None) -> Column:
    return F.coalesce(col_name, F.lit(fallback))
