"""Extraction job that produces one scraped record per listing in each stored crawl."""

import logging
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens import presets, schemas
from lodgelens.concurrency import run_concurrently
from lodgelens.operators import listing_pages, profiles, search_pages
from lodgelens.sources import files
from lodgelens.sources.tables import (
    fingerprint,
    list_committed_parts,
    literal_table,
    read_table,
    write_part,
    write_table,
)
from lodgelens.sources.workspace import Staged, stage

log = logging.getLogger(__name__)

PART_BYTES = 16 * 2**30

_KEY_COLUMNS = ["crawl_id", "listing_url"]
_RECORD_SCHEMA = {"crawl_id": "bigint", **schemas.SCRAPED}


@dataclass(frozen=True)
class ExtractionResult:
    records: DataFrame
    listings_per_city: DataFrame
    missing_values: DataFrame


def extract_listings(
    spark: SparkSession,
    search_pages_path: str,
    listing_pages_path: str,
    output_dir: str,
    listings_per_crawl: int = presets.LISTINGS_PER_CRAWL,
    site_root: str = presets.SITE_ROOT,
    part_bytes: int = PART_BYTES,
) -> ExtractionResult:
    """Write ``scraped.csv`` and the ``listings_per_city`` and ``missing_values`` reports to ``output_dir``.

    Records are first written under ``records`` in parts, each covering a range of crawls with about ``part_bytes``
    of stored listing pages. A rerun with the same input files and settings reuses the committed parts and extracts
    only the remaining listings. Changing the files, ``listings_per_crawl`` or ``site_root`` forces a full extraction.
    """
    search_pages_df = read_table(spark, search_pages_path, schemas.SEARCH_PAGES)
    listing_pages_df = read_table(spark, listing_pages_path, schemas.LISTING_PAGES)
    visits = stage(
        search_pages.build_visit_list(search_pages_df, listings_per_crawl, site_root)
    )

    input_fingerprint = fingerprint(
        spark, [search_pages_path, listing_pages_path], listings_per_crawl, site_root
    )
    parts_dir = files.join(output_dir, "records", input_fingerprint)
    records_per_part = (
        visits.rows * part_bytes // max(1, files.total_bytes(spark, listing_pages_path))
        + 1
    )
    num_committed_parts = len(list_committed_parts(spark, parts_dir))
    pending = (
        stage(
            visits.frame.join(
                _read_committed_records(spark, parts_dir), _KEY_COLUMNS, "anti"
            )
        )
        if num_committed_parts
        else visits
    )
    log.info("%d listings found, %d still to extract", visits.rows, pending.rows)
    for part_index, range_filter in enumerate(
        _crawl_range_filters(pending, records_per_part), start=num_committed_parts
    ):
        part_df = listing_pages.build_scraped_records(
            pending.frame.filter(range_filter), listing_pages_df.filter(range_filter)
        )
        write_part(part_df, parts_dir, f"part-{part_index:06d}")

    records = _read_committed_records(spark, parts_dir)
    scraped = records.drop("crawl_id")
    city_counts = scraped.groupBy("city").agg(F.count("*").alias("listing_count"))
    _, city_counts, missing_counts = run_concurrently(
        spark,
        lambda: write_table(scraped, files.join(output_dir, "scraped.csv")),
        lambda: write_table(city_counts, files.join(output_dir, "listings_per_city")),
        lambda: write_table(
            profiles.missing_counts(scraped), files.join(output_dir, "missing_values")
        ),
    )
    return ExtractionResult(records, city_counts, missing_counts)


def _read_committed_records(spark: SparkSession, parts_dir: str) -> DataFrame:
    paths = [
        files.join(parts_dir, name) for name in list_committed_parts(spark, parts_dir)
    ]
    return (
        spark.read.schema(schemas.to_ddl(_RECORD_SCHEMA)).parquet(*paths)
        if paths
        else literal_table(spark, [], _RECORD_SCHEMA)
    )


def _crawl_range_filters(visits: Staged, records_per_part: int) -> list[Column]:
    """Build filters that split visits into parts of about the given size. Range predicates allow row group pruning."""
    num_parts = math.ceil(visits.rows / records_per_part)
    if num_parts <= 1:
        return [F.lit(True)] * num_parts
    quantile_levels = [i / num_parts for i in range(num_parts + 1)]
    min_crawl_id, *upper_bounds = visits.frame.agg(
        F.percentile_approx("crawl_id", quantile_levels)
    ).first()[0]
    bounds = sorted(set(upper_bounds[:-1]) - {min_crawl_id})
    crawl_id = F.col("crawl_id")
    lower_filters = [F.lit(True), *(crawl_id >= bound for bound in bounds)]
    upper_filters = [*(crawl_id < bound for bound in bounds), F.lit(True)]
    return [
        lower & upper for lower, upper in zip(lower_filters, upper_filters, strict=True)
    ]
