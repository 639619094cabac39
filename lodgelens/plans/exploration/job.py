"""Refresh job for the exploration dashboard tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lodgelens import presets, schemas
from lodgelens.concurrency import map_concurrently
from lodgelens.functions.columns import existing_columns
from lodgelens.operators import charts, features, findings
from lodgelens.operators.correlation import correlation_matrix
from lodgelens.operators.tally import Tally
from lodgelens.sources import files
from lodgelens.sources.tables import read_table, write_table

RATING_BINS = 50
BOX_MEASURES = ("price", presets.RATING, "number_of_reviews")
GROUP_COLUMNS = ("room_type", "city")


def refresh_dashboard(
    spark: SparkSession,
    cleaned_path: str,
    output_dir: str,
    correlation_method: str = "pearson",
) -> dict[str, DataFrame]:
    """Write the dashboard tables from the cleaned table at ``cleaned_path`` and return them keyed by name."""
    cleaned = read_table(spark, cleaned_path, schemas.CLEANED, required=schemas.MERGED)
    return write_dashboard(cleaned, output_dir, correlation_method)


def write_dashboard(
    cleaned: DataFrame, output_dir: str, correlation_method: str = "pearson"
) -> dict[str, DataFrame]:
    """Write the headline metrics and one table per chart, and return them keyed by name."""
    spark = cleaned.sparkSession
    value_counts = Tally.of(cleaned, [*BOX_MEASURES, "accommodates"], by=GROUP_COLUMNS)
    measure_counts = value_counts.only(*BOX_MEASURES)
    overall_counts = value_counts.regrouped()
    table_builders: dict[str, Callable[[], DataFrame]] = {
        "map_points": lambda: map_points(cleaned),
        "violins": lambda: violins(measure_counts),
        "boxes_by_room_type": lambda: charts.boxes(
            measure_counts.regrouped(["room_type"])
        ),
        "boxes_by_city": lambda: charts.boxes(measure_counts.regrouped(["city"])),
        "correlation_matrix": lambda: correlation_matrix(
            cleaned, presets.NUMERIC_COLUMNS, correlation_method
        ),
        "headline": lambda: findings.headline(overall_counts),
        "rating_histogram": lambda: charts.histograms(
            overall_counts, {presets.RATING: RATING_BINS}
        ),
    }
    written_tables = map_concurrently(
        spark,
        lambda name: write_table(table_builders[name](), files.join(output_dir, name)),
        table_builders,
    )
    return dict(zip(table_builders, written_tables, strict=True))


def violins(value_counts: Tally) -> DataFrame:
    """Estimate ``BOX_MEASURES`` densities per room type and per city from value counts grouped by both columns."""
    group_columns = ["group_kind", "group_value"]
    return charts.violins(
        value_counts.by_each(*group_columns), BOX_MEASURES, group_columns
    ).withColumnRenamed("column_name", "measure")


def map_points(listings: DataFrame) -> DataFrame:
    """Return listings with non-null map columns, adding city listing counts and colours for price and rating class."""
    map_columns = ["city", "latitude", "longitude", "price", presets.RATING_CLASS]
    points = (
        features.with_rating_class(listings)
        .select(*existing_columns(listings, [schemas.ROW_KEY]), *map_columns)
        .dropna()
    )
    style_columns = ("city_listings", "price_shade", "class_code")
    return charts.with_map_styles(
        points, "city", "price", presets.RATING_CLASS, style_columns
    )
