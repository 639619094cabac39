"""Exploratory analysis queries over the listings in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens import presets, schemas
from lodgelens.operators import charts, features, findings, profiles
from lodgelens.operators.cleaning import replace_aliases, with_numeric_response_rate
from lodgelens.operators.correlation import correlation_matrix
from lodgelens.operators.tally import Tally, melt
from lodgelens.plans.cleaning.queries import cleaned
from lodgelens.plans.exploration.job import (
    BOX_MEASURES,
    GROUP_COLUMNS,
    RATING_BINS,
    map_points,
    violins,
    write_dashboard,
)
from lodgelens.sources.tables import load
from lodgelens.sources.workspace import new_folder

HISTOGRAM_BINS = 30
MIN_DENSITY_VALUES = 11


def room_type_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise price and rating by room type, the primary analysis of the cleaned listings."""
    return findings.summarise_price_and_rating_by(cleaned(spark, data_dir), "room_type")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard tables for the cleaned listings and return the headline metrics."""
    return write_dashboard(cleaned(spark, data_dir), new_folder(spark, "dashboard"))[
        "headline"
    ]


def cleaned_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and quartiles for each numeric column after cleaning."""
    return findings.describe(cleaned(spark, data_dir), presets.NUMERIC_COLUMNS)


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value frequencies for the main categorical columns and the rating class."""
    columns = (
        "room_type",
        "city",
        "neighbourhood",
        "host_identity_verified",
        "host_response_rate",
    )
    listings = features.with_rating_class(load(spark, data_dir, "listings"))
    return profiles.value_frequencies(listings, (*columns, presets.RATING_CLASS))


def price_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise uncapped prices per city and rank cities by median price."""
    return findings.summarise_prices_by(
        _load_with_normalized_cities(spark, data_dir), "city"
    )


def box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for price, rating and review count per city."""
    return charts.box_statistics(
        _load_with_normalized_cities(spark, data_dir), BOX_MEASURES, by=["city"]
    )


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram for each numeric column, using more bins for the rating."""
    bins = dict.fromkeys(presets.NUMERIC_COLUMNS, HISTOGRAM_BINS) | {
        presets.RATING: RATING_BINS
    }
    return charts.histograms(_load_numeric_columns(spark, data_dir), bins)


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a density curve for each numeric column with at least ``MIN_DENSITY_VALUES`` values."""
    curves = charts.density_curves(
        _load_numeric_columns(spark, data_dir),
        presets.NUMERIC_COLUMNS,
        min_values=MIN_DENSITY_VALUES,
    )
    return curves.drop("value_count")


def violin_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of log price per room type for the cleaned listings."""
    listings = features.with_log1p(cleaned(spark, data_dir), ["price"])
    return charts.violins(listings, ["log_price"], by=["room_type"]).drop(
        "column_name", "value_count"
    )


def dashboard_violins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price, rating and review count densities per room type and per city for the cleaned listings."""
    return violins(Tally.of(cleaned(spark, data_dir), BOX_MEASURES, by=GROUP_COLUMNS))


def rating_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating box plot statistics for each property type, room type, city and neighbourhood after cleaning."""
    unpivoted = melt(
        cleaned(spark, data_dir),
        presets.TEXT_FEATURES,
        by=[presets.RATING],
        kind="string",
    )
    unpivoted = unpivoted.toDF(presets.RATING, "feature", "value_text")
    return charts.box_statistics(
        unpivoted, [presets.RATING], by=["feature", "value_text"]
    ).drop("measure")


def rating_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating class distribution for each property type, room type, city and neighbourhood."""
    listings = features.with_rating_class(load(spark, data_dir, "listings"))
    return profiles.crosstab(
        listings, presets.TEXT_FEATURES, presets.RATING_CLASS, presets.CLASS_STEMS
    )


def amenity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean rating and price by binned amenity count."""
    listings = features.with_amenity_count(load(spark, data_dir, "listings"))
    return charts.binned_trend(
        listings,
        "amenity_count",
        {"mean_rating": presets.RATING, "mean_price": "price"},
    )


def map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return map points coloured by rating class or by a price scale that is robust to outliers."""
    return map_points(_load_with_normalized_cities(spark, data_dir)).select(
        schemas.ROW_KEY,
        "city",
        "latitude",
        "longitude",
        "city_listings",
        "price_shade",
        presets.RATING_CLASS,
        "class_code",
    )


def reviews_vs_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weighted scatter plot points of review count against rating, with their correlation."""
    points = charts.scatter_points(
        load(spark, data_dir, "listings"), "number_of_reviews", presets.RATING
    )
    return points.withColumnRenamed("log10_x", "log10_reviews")


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for every pair of numeric columns."""
    return correlation_matrix(_load_numeric_columns(spark, data_dir), method="pearson")


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman rank correlation for every pair of numeric columns."""
    return correlation_matrix(
        _load_numeric_columns(spark, data_dir), method="spearman"
    ).withColumnRenamed("r", "rho")


def kendall_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Kendall's tau-b for every pair of numeric columns."""
    return correlation_matrix(
        _load_numeric_columns(spark, data_dir), method="kendall"
    ).withColumnRenamed("r", "tau")


def missing_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns with missing values in descending order of missing count."""
    return profiles.missing_summary(load(spark, data_dir, "listings"))


def missing_pattern_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing-value patterns for a deterministic sample of 1,000 listings."""
    return profiles.sample_missing_patterns(
        load(spark, data_dir, "listings"), schemas.ROW_KEY
    )


def cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts per column to detect identifiers and near-constant features."""
    return profiles.cardinality(load(spark, data_dir, "listings"), list(schemas.MERGED))


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts per column, as a cheaper alternative to exact counts."""
    return profiles.approx_cardinality(
        load(spark, data_dir, "listings"), list(schemas.MERGED)
    )


def approx_quantile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail percentiles per numeric column, as a cheaper alternative to exact quantiles."""
    return profiles.approx_quantiles(
        _load_numeric_columns(spark, data_dir), presets.NUMERIC_COLUMNS
    )


def _load_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_numeric_response_rate(
        load(spark, data_dir, "listings").select(*presets.NUMERIC_COLUMNS)
    )


def _load_with_normalized_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    listings = load(spark, data_dir, "listings").filter(F.col("city").isNotNull())
    return replace_aliases(listings, "city", load(spark, data_dir, "city_aliases"))
