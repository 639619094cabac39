"""Column expressions for deriving and normalising listing fields."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgelens import presets
from lodgelens.functions.numbers import bucketize
from lodgelens.functions.text import trim_whitespace


def listing_id(url: Column) -> Column:
    """Extract the 64-bit id after ``/rooms/`` in a listing URL, or null if there is none."""
    return F.regexp_extract(url, r"/rooms/(\d+)", 1).try_cast("bigint")


def standard_room_type(wording: Column) -> Column:
    """Normalise free text to one of the three standard room types, falling back to the trimmed input."""
    trimmed = trim_whitespace(wording)
    return (
        F.when(trimmed.ilike("entire%"), presets.ENTIRE_HOME)
        .when(wording.ilike("%private%") | trimmed.ilike("room"), presets.PRIVATE_ROOM)
        .when(wording.ilike("%shared%"), presets.SHARED_ROOM)
        .otherwise(trimmed)
    )


def rating_class(
    rating: Column, thresholds: Sequence[float] = presets.RATING_THRESHOLDS
) -> Column:
    """Map a rating to its class, or null if it is missing or out of range."""
    in_range = rating.between(*presets.VALID_RANGES[presets.RATING])
    return F.when(in_range, bucketize(rating, thresholds, presets.RATING_CLASSES))


def quality_tier(label: Column) -> Column:
    """Map a rating class to an ordinal tier: 2 for very high, 1 for high and 0 otherwise."""
    return (
        F.when(label == presets.VERY_HIGH, 2)
        .when(label == presets.HIGH, 1)
        .otherwise(0)
    )
