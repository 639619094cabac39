"""Conform the bulk export and the scraped records to a common schema and units."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens import schemas
from lodgelens.functions.columns import require_columns
from lodgelens.functions.listings import listing_id, standard_room_type
from lodgelens.sources.tables import conform_to_schema

# Maps scraped column names to their names in the merged schema.
SCRAPED_COLUMN_MAPPING = {
    "guests": "accommodates",
    "rating": "review_scores_rating",
    "review_count": "number_of_reviews",
    "price_per_night": "price",
}

# Ratings in the bulk export use a 0-100 scale.
BULK_POINTS_PER_STAR = 20

FINGERPRINT_COLUMNS = ("latitude", "longitude", "price", "room_type")


def conform_bulk(bulk: DataFrame) -> DataFrame:
    """Conform the bulk export to the merged schema, converting price to dollars and rating to stars."""
    converted_cols = {
        "price": F.exp("log_price"),
        "review_scores_rating": F.col("review_scores_rating") / BULK_POINTS_PER_STAR,
    }
    return _to_merged_schema(bulk.withColumns(converted_cols), "the bulk export")


def conform_scraped(scraped: DataFrame) -> DataFrame:
    """Conform scraped records to the merged schema. This is stateless, so it also supports streaming input."""
    renamed_df = scraped.withColumnsRenamed(SCRAPED_COLUMN_MAPPING).withColumn(
        "id", listing_id(F.col("listing_url"))
    )
    return _to_merged_schema(renamed_df, "the scraped table")


def merge(bulk: DataFrame, scraped: DataFrame) -> DataFrame:
    """Union both sources without matching, deduplicating or shuffling rows."""
    return conform_bulk(bulk).unionByName(conform_scraped(scraped))


def find_cross_source_duplicates(bulk: DataFrame, scraped: DataFrame) -> DataFrame:
    """Return fingerprints (location, price, room type) found in both sources, with row and distinct id counts.

    Aggregating by fingerprint avoids the row explosion that a join would cause on frequent fingerprints.
    """
    tagged_df = conform_bulk(bulk).withColumn("is_bulk", F.lit(True))
    tagged_df = tagged_df.unionByName(
        conform_scraped(scraped).withColumn("is_bulk", F.lit(False))
    )
    return (
        tagged_df.withColumns(
            {
                "price": F.round("price", 2),
                "room_type": standard_room_type(F.col("room_type")),
            }
        )
        .dropna(subset=list(FINGERPRINT_COLUMNS))
        .groupBy(*FINGERPRINT_COLUMNS)
        .agg(
            F.expr("count_if(is_bulk) AS bulk_rows"),
            F.expr("count_if(NOT is_bulk) AS scraped_rows"),
            F.expr("count(DISTINCT id) AS distinct_ids"),
        )
        .filter("bulk_rows > 0 AND scraped_rows > 0")
    )


def _to_merged_schema(df: DataFrame, source_name: str) -> DataFrame:
    require_columns(df, schemas.MERGED, source_name)
    return conform_to_schema(df, schemas.MERGED)
