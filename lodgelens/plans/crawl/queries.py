"""Queries over the stored search and listing pages in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lodgelens.operators import listing_pages, search_pages
from lodgelens.plans.crawl.job import extract_listings
from lodgelens.sources.tables import load, table_path
from lodgelens.sources.workspace import new_folder


def crawl_extract_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extraction job and return one record per listing found in each crawl."""
    input_paths = table_path(data_dir, "search_pages"), table_path(
        data_dir, "listing_pages"
    )
    return extract_listings(spark, *input_paths, new_folder(spark, "crawl")).records


def search_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the URL, nightly price, type and neighbourhood of every listing card on the search pages."""
    return search_pages.cards(load(spark, data_dir, "search_pages"))


def first_seen_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each crawl's visit list, keeping the earliest card for each of its first 200 listings."""
    return search_pages.build_visit_list(load(spark, data_dir, "search_pages"))


def next_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the next-page link from each search page."""
    return search_pages.extract_next_links(load(spark, data_dir, "search_pages"))


def pagination_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pagination depth and stop reason for each crawl."""
    return search_pages.follow_pagination(load(spark, data_dir, "search_pages"))


def page_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract guest, bedroom, bed and bathroom counts from each listing page's summary."""
    return _extract_section(spark, data_dir, listing_pages.CAPACITY)


def page_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw room type text from each listing page."""
    return _extract_section(spark, data_dir, listing_pages.ROOM_TYPE)


def page_location_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract coordinates, rating and review count from each listing page."""
    return _extract_section(spark, data_dir, listing_pages.LOCATION_AND_RATING)


def page_host_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response rate, verification, top-host status and free cancellation from each listing page."""
    return _extract_section(spark, data_dir, listing_pages.HOST_SIGNALS)


def page_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the list of amenities from each listing page."""
    return _extract_section(spark, data_dir, listing_pages.AMENITIES)


def _extract_section(
    spark: SparkSession, data_dir: str, section: listing_pages.PageSection
) -> DataFrame:
    return listing_pages.extract_fields_per_fetch(
        load(spark, data_dir, "listing_pages"), [section]
    )
