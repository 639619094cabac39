"""Extract fields from stored listing pages. Fields that cannot be parsed are null, or false for boolean flags."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens import schemas
from lodgelens.functions.text import (
    extract_number,
    find_first,
    parse_number,
    trim_whitespace,
)
from lodgelens.operators.outlines import extract_page_parts

# Ordering columns used to select the latest fetch of a page.
FETCH_ORDER = ("fetched_at", "fetch_id")

_JSON_LD_SCHEMA = """`@type` string, latitude string, longitude string,
                  aggregateRating struct<ratingValue: string, ratingCount: string>"""


@dataclass(frozen=True)
class PageSection:
    """A group of related output ``fields``, their source page ``parts`` and the ``rule`` that parses them."""

    fields: tuple[str, ...]
    parts: tuple[str, ...]
    rule: Callable[[DataFrame], DataFrame]


def _parse_capacity(outlines: DataFrame) -> DataFrame:
    """Parse capacity fields. Each summary item uses the first matching rule; later items override earlier ones."""
    parsed_items_sql = """transform(
        transform(summary_items, item -> struct(
            lower(item) AS text, nullif(try_cast(regexp_extract(item, '[0-9]+', 0) AS double), 0) AS n)),
        item -> CASE
            WHEN contains(item.text, 'guest') AND item.n > 0 THEN map('guests', item.n)
            WHEN contains(item.text, 'bedroom') AND item.n > 0 THEN map('bedrooms', item.n)
            WHEN contains(item.text, 'studio') THEN map('bedrooms', 0D)
            WHEN contains(item.text, 'bed') AND item.n > 0 THEN map('beds', item.n)
            WHEN contains(item.text, 'bath')
                THEN map('bathrooms', IF(contains(item.text, 'shared'), 0.5D, coalesce(item.n, 1)))
        END)"""
    capacity_cols = {
        name: F.expr(
            f"try_element_at(array_compact(transform(settings, setting -> setting['{name}'])), -1)"
        )
        for name in ("guests", "bedrooms", "beds", "bathrooms")
    }
    bathroom_type = F.expr(
        "CASE WHEN bathrooms = 0.5 THEN 'shared' WHEN bathrooms >= 1 THEN 'private' END"
    )
    parsed_df = outlines.withColumn("settings", F.expr(parsed_items_sql))
    return parsed_df.withColumns(capacity_cols).withColumn(
        "bathroom_type", bathroom_type
    )


def _parse_room_type(outlines: DataFrame) -> DataFrame:
    prefix_pattern = "(?i)^(Entire|Private room|Shared room|Hotel room|Room in)"
    heading = find_first(F.col("headings"), lambda text: text.rlike(prefix_pattern))
    return outlines.withColumn(
        "room_type", trim_whitespace(F.get(F.split(heading, r"(?U)\sin\s", 2), 0))
    )


def _parse_location_and_rating(outlines: DataFrame) -> DataFrame:
    """Parse coordinates, rating and review count, preferring visible text over the embedded JSON-LD.

    JSON-LD numbers may be quoted, and a JSON-LD rating or review count of zero is treated as missing.
    """
    # from_json ignores content after the first value, so check that each script holds exactly one JSON value.
    valid_scripts = F.expr(
        "filter(linked_data, script -> json_array_length(concat('[', script, ']')) = 1)"
    )
    blocks = F.transform(
        valid_scripts,
        lambda script: F.from_json(
            script, _JSON_LD_SCHEMA, {"allowSingleQuotes": "false"}
        ),
    )
    rental = find_first(blocks, lambda block: block["@type"] == "VacationRental")

    def parse_rating_field(name: str) -> Column:
        return F.nullif(
            parse_number(F.col(f"rental.aggregateRating.{name}")), F.lit(0.0)
        )

    visible_rating = find_first(
        F.col("figures"), lambda text: text.rlike(r"\A[1-5]\.\d{1,2}\z")
    ).cast("double")
    review_counts = [
        extract_number(F.col("page_text"), pattern)
        for pattern in (r"(?iU)([0-9]{1,5})\s+review", r"\((\d{1,5})\)")
    ]
    return outlines.withColumn("rental", rental).withColumns(
        {
            "latitude": parse_number(F.col("rental.latitude")),
            "longitude": parse_number(F.col("rental.longitude")),
            "rating": F.coalesce(visible_rating, parse_rating_field("ratingValue")),
            "review_count": F.coalesce(
                *review_counts, parse_rating_field("ratingCount")
            ),
        }
    )


def _parse_host_signals(outlines: DataFrame) -> DataFrame:
    return outlines.withColumns(
        {
            "host_response_rate": extract_number(
                F.col("page_text"), r"(?iU)Response rate:\s*([0-9]+)%"
            ),
            "host_identity_verified": F.exists(
                "labels", lambda label: label.rlike("(?i)identity verified")
            ),
            "is_superhost": F.col("page_text").rlike("(?i)superhost"),
            "free_cancellation": F.coalesce("policy", "page_text").rlike(
                "(?i)free cancellation"
            ),
        }
    )


def _parse_amenities(outlines: DataFrame) -> DataFrame:
    return outlines.withColumn(
        "named", F.expr("filter(amenity_names, name -> length(name) > 1)")
    ).withColumns(
        {
            "amenities": F.expr("nullif(array_join(named, ', '), '')"),
            "amenity_rows": F.array_size("named"),
        }
    )


CAPACITY = PageSection(
    ("guests", "bedrooms", "beds", "bathrooms", "bathroom_type"),
    ("summary_items",),
    _parse_capacity,
)
ROOM_TYPE = PageSection(("room_type",), ("headings",), _parse_room_type)
LOCATION_AND_RATING = PageSection(
    ("latitude", "longitude", "rating", "review_count"),
    ("linked_data", "figures", "page_text"),
    _parse_location_and_rating,
)
HOST_SIGNALS = PageSection(
    (
        "host_response_rate",
        "host_identity_verified",
        "is_superhost",
        "free_cancellation",
    ),
    ("page_text", "labels", "policy"),
    _parse_host_signals,
)
AMENITIES = PageSection(
    ("amenities", "amenity_rows"), ("amenity_names",), _parse_amenities
)
ALL_SECTIONS = (CAPACITY, ROOM_TYPE, LOCATION_AND_RATING, HOST_SIGNALS, AMENITIES)


def extract_fields_per_fetch(
    pages: DataFrame, sections: Sequence[PageSection] = ALL_SECTIONS
) -> DataFrame:
    """Extract the given sections' fields for each distinct fetch, including failed fetches."""
    return _parse_sections(pages, ["fetch_id"], sections).distinct()


def extract_latest_fields(
    pages: DataFrame, by: Sequence[str], sections: Sequence[PageSection] = ALL_SECTIONS
) -> DataFrame:
    """Extract the given sections' fields from the latest successful fetch in each group."""
    fetches = _parse_sections(
        pages.filter("html IS NOT NULL"), [*by, *FETCH_ORDER], sections
    )
    latest = F.max(F.struct(*fetches.columns[len(by) :])).alias("latest")
    return fetches.groupBy(*by).agg(latest).select(*by, "latest.*")


def build_scraped_records(visits: DataFrame, pages: DataFrame) -> DataFrame:
    """Enrich each listing card in ``visits`` with its page from the same crawl, keeping unmatched cards."""
    details = extract_latest_fields(pages, ["crawl_id", "url"]).withColumnRenamed(
        "url", "listing_url"
    )
    records = visits.join(details, ["crawl_id", "listing_url"], "left")
    return records.select("crawl_id", *schemas.SCRAPED).fillna(False)


def _parse_sections(
    pages: DataFrame, passthrough_cols: Sequence[str], sections: Sequence[PageSection]
) -> DataFrame:
    df = extract_page_parts(
        pages,
        passthrough_cols,
        [part for section in sections for part in section.parts],
    )
    for section in sections:
        df = section.rule(df)
    return df.select(
        *passthrough_cols, *(name for section in sections for name in section.fields)
    )
