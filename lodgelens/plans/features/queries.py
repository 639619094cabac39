"""Feature engineering, feature selection and train/test split queries over the listings in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lodgelens import presets, schemas
from lodgelens.operators import features, selection, splitting, transforms
from lodgelens.plans.cleaning.queries import cleaned
from lodgelens.plans.features.job import (
    STRATA,
    feature_names,
    write_feature_tables,
    write_selected_features,
)
from lodgelens.sources.tables import load
from lodgelens.sources.workspace import checkpoint, new_folder


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job on the cleaned listings and return the feature table."""
    return write_feature_tables(
        cleaned(spark, data_dir), new_folder(spark, "features")
    ).featured


def dummy_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode property type, room type, city and neighbourhood as lists of active names and positions."""
    encoded = transforms.with_indicator_lists(
        load(spark, data_dir, "listings"), presets.TEXT_FEATURES
    )
    return encoded.select(schemas.ROW_KEY, "width", "hot_names", "hot_positions")


def scale_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply standard (z-score) and min-max scaling to price, capacity and review count."""
    columns = ("price", "accommodates", "reviews")
    methods = ("standard", "minmax")
    listings = load(spark, data_dir, "listings").withColumnRenamed(
        "number_of_reviews", "reviews"
    )
    for method in methods:
        listings = transforms.scale(listings, columns, method, suffix=f"_{method}")
    return listings.select(
        schemas.ROW_KEY, *(f"{name}_{method}" for name in columns for method in methods)
    )


def tertile_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label rated listings by rating tertile, which gives more balanced classes than the fixed thresholds."""
    rated_listings = (
        load(spark, data_dir, "listings")
        .select(schemas.ROW_KEY, presets.RATING)
        .dropna()
    )
    return transforms.with_tertile(rated_listings, presets.RATING)


def strong_feature_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated feature pairs in which one feature may be redundant."""
    features_df = _load_features(spark, data_dir)
    return selection.find_correlated_pairs(features_df, feature_names(features_df))


def target_correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their Pearson correlation with the rating."""
    features_df = _load_features(spark, data_dir)
    return selection.rank_by_correlation(
        features_df, feature_names(features_df), presets.RATING
    )


def correlation_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify features that can be dropped because they are highly correlated with an earlier feature."""
    features_df = _load_features(spark, data_dir)
    return selection.correlation_filter(features_df, feature_names(features_df))


def mutual_information_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the model's numeric features by mutual information with the class, which captures nonlinear dependence."""
    examples = load(spark, data_dir, "train_examples")
    return selection.mutual_information(
        examples, presets.NUMERIC_FEATURES, presets.RATING_CLASS
    )


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the selection job to drop redundant features and keep the 15 most informative, and return its results."""
    features_df = _load_features(spark, data_dir)
    candidates_df = checkpoint(
        features_df.select(
            schemas.ROW_KEY, *feature_names(features_df), presets.RATING_CLASS
        )
    )
    return write_selected_features(candidates_df, new_folder(spark, "selected"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each listing to train or test in an exact 80/20 split stratified by rating class and room type."""
    return _plan_listing_split(spark, data_dir).rows


def split_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating class and room type distribution of each split to verify the stratification."""
    return _plan_listing_split(spark, data_dir).shares()


def _plan_listing_split(spark: SparkSession, data_dir: str) -> splitting.Split:
    listings = features.with_rating_class(load(spark, data_dir, "listings")).select(
        schemas.ROW_KEY, *STRATA
    )
    return splitting.plan_split(listings, schemas.ROW_KEY, STRATA)


def _load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.featured(cleaned(spark, data_dir))
