"""Feature engineering and feature selection jobs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lodgelens import presets, schemas
from lodgelens.concurrency import map_concurrently
from lodgelens.functions.columns import numeric_columns, existing_columns
from lodgelens.operators import features, selection, splitting
from lodgelens.operators.ranking import with_row_key
from lodgelens.sources import files
from lodgelens.sources.tables import read_table, write_table

STRATA = (presets.RATING_CLASS, "room_type")

# Numeric columns excluded from the features: the keys, and the rating from which the target class is derived.
KEYS = (schemas.ROW_KEY, "example_id")
NON_FEATURE_COLUMNS = (*KEYS, "id", presets.RATING)


@dataclass(frozen=True)
class FeatureTables:
    featured: DataFrame
    ready: DataFrame
    train: DataFrame
    test: DataFrame
    shares: DataFrame


def build_feature_tables(
    spark: SparkSession,
    cleaned_path: str,
    output_dir: str,
    train_ratio: float = 0.8,
    test_ratio: float = 0.2,
    keep_low: bool = False,
) -> FeatureTables:
    """Run ``write_feature_tables`` on the cleaned table at ``cleaned_path``."""
    splitting.validate_ratios(train_ratio, test_ratio)
    cleaned = read_table(
        spark, cleaned_path, schemas.CLEANED, required=[presets.RATING], keep_extra=True
    )
    return write_feature_tables(cleaned, output_dir, train_ratio, test_ratio, keep_low)


def write_feature_tables(
    cleaned: DataFrame,
    output_dir: str,
    train_ratio: float = 0.8,
    test_ratio: float = 0.2,
    keep_low: bool = False,
) -> FeatureTables:
    """Write ``featured``, ``ready``, the stratified train and test splits and their ``split_shares``.

    The splits are named ``train_examples.parquet`` and ``test_examples.parquet`` so that the training jobs
    can use ``output_dir`` as their data directory. A row key is added if the input has none.
    """
    splitting.validate_ratios(train_ratio, test_ratio)
    if schemas.ROW_KEY not in cleaned.columns:
        cleaned = with_row_key(cleaned, schemas.ROW_KEY)
    features_df = write_table(
        features.featured(cleaned, keep_low), files.join(output_dir, "featured")
    )
    examples = features.ready(features_df)
    split = splitting.plan_split(
        examples, "example_id", STRATA, train_ratio, test_ratio
    )
    tables = {
        "ready": examples,
        "train_examples.parquet": split.rows.filter("split_name = 'train'").drop(
            "split_name"
        ),
        "test_examples.parquet": split.rows.filter("split_name = 'test'").drop(
            "split_name"
        ),
    }

    def write_output(name: str) -> DataFrame:
        df = tables[name] if name in tables else split.shares()
        return write_table(df, files.join(output_dir, name))

    return FeatureTables(
        features_df,
        *map_concurrently(cleaned.sparkSession, write_output, [*tables, "split_shares"])
    )


def feature_names(features_df: DataFrame) -> list[str]:
    """Return the numeric feature column names in schema order."""
    return numeric_columns(features_df, without=NON_FEATURE_COLUMNS)


def write_selected_features(
    features_df: DataFrame,
    output_path: str,
    target: str = presets.RATING_CLASS,
    candidates: Sequence[str] | None = None,
    max_correlation: float | None = 0.95,
    top: int | None = 15,
) -> DataFrame:
    """Write the keys, selected features and target for every row, and return each candidate's selection result."""
    candidates = candidates or [
        name for name in feature_names(features_df) if name != target
    ]
    selection_results = selection.choose_features(
        features_df, target, candidates, max_correlation, top
    )
    write_table(
        selection.project_selected_features(
            features_df,
            selection_results,
            target,
            keys=existing_columns(features_df, KEYS),
        ),
        output_path,
    )
    return selection_results
