"""Extract listing cards, visit lists and pagination links from stored search result pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens import presets
from lodgelens.functions.text import extract_number, find_first, trim_whitespace
from lodgelens.operators.joins import join_lookup
from lodgelens.operators.outlines import extract_page_parts
from lodgelens.operators.ranking import top_n_per_group
from lodgelens.sources.workspace import Staged, stage

LISTING_PATH = "/rooms/"

# Currency pattern used to detect prices, and next-page link labels in priority order.
CURRENCY = "[€$£¥]|EGP|AED"
NEXT_LABELS = ("Next", "Next page", "next")

_CARD_ORDER = ("page_num", "page_id", "card_position")
_CARD_FIELDS = ("city", "price_per_night", "property_type", "neighbourhood")


def cards(pages: DataFrame, site_root: str = presets.SITE_ROOT) -> DataFrame:
    """Return one row per listing card on each distinct page, with its URL, nightly price, type and location."""
    return _extract_cards_per_row(pages, site_root).distinct()


def build_visit_list(
    pages: DataFrame,
    max_per_crawl: int = presets.LISTINGS_PER_CRAWL,
    site_root: str = presets.SITE_ROOT,
) -> DataFrame:
    """Return the earliest card for each of a crawl's first ``max_per_crawl`` listings, ranked by ``seen_order``."""
    first_cards = (
        _extract_cards_per_row(pages, site_root)
        .groupBy("crawl_id", "listing_url")
        .agg(F.min(F.struct(*_CARD_ORDER, *_CARD_FIELDS)).alias("card"))
        .select("crawl_id", "listing_url", "card.*")
    )
    visits = top_n_per_group(
        first_cards, ["crawl_id"], _CARD_ORDER, max_per_crawl, "seen_order"
    )
    return visits.select("crawl_id", "listing_url", "seen_order", *_CARD_FIELDS)


def extract_next_links(
    pages: DataFrame, site_root: str = presets.SITE_ROOT
) -> DataFrame:
    """Return each distinct page's ``next_url`` and the ``link_rule`` that matched: label, text or offset."""
    return _extract_next_link_per_row(
        pages, ["page_id", "crawl_id", "url"], site_root
    ).distinct()


def follow_pagination(
    pages: DataFrame, site_root: str = presets.SITE_ROOT
) -> DataFrame:
    """Follow next-page links from each crawl's first page, setting ``stop_reason`` on the last page reached."""
    stored_pages = pages.filter("html IS NOT NULL")
    links = stage(
        _extract_next_link_per_row(
            stored_pages, ["page_id", "crawl_id", "url", "page_num"], site_root
        )
        .groupBy("crawl_id", "url")
        .agg(F.expr("max(struct(page_id, page_num, next_url)) AS latest"))
        .select("crawl_id", "url", "latest.*")
    )
    depths = _compute_page_depths(links)
    next_depths = depths.reduced_to(
        depths.frame.toDF("crawl_id", "next_url", "next_step")
    )
    visited = join_lookup(links.frame, depths, ["crawl_id", "url"], "inner")
    return join_lookup(visited, next_depths, ["crawl_id", "next_url"]).selectExpr(
        "crawl_id",
        "int(step) AS step",
        "page_id",
        "url",
        """CASE WHEN next_url IS NULL THEN 'no_link'
                WHEN next_step IS NULL THEN 'not_stored'
                WHEN next_step <= step THEN 'revisit' END AS stop_reason""",
    )


def parse_nightly_price(text: Column) -> Column:
    """The whole price per night in text such as ``$1,250 for 5 nights``. Currencies are not converted."""
    amount = F.replace(
        F.regexp_extract(text, r"\d[\d,]*(?:\.\d{1,2})?", 0), F.lit(",")
    ).try_cast("double")
    nights = extract_number(text, r"(?iU)for\s+([0-9]+)\s+night")
    return F.rint(F.coalesce(F.try_divide(amount, nights), amount))


def _extract_cards_per_row(pages: DataFrame, site_root: str) -> DataFrame:
    page_columns = ["page_id", "crawl_id", "city", "page_num"]
    is_listing = f"href -> startswith(href, '{LISTING_PATH}')"
    listing_cards = extract_page_parts(pages, page_columns, ["cards"]).selectExpr(
        *page_columns,
        f"posexplode(filter(cards, card -> exists(card.hrefs, {is_listing}))) AS (offset, card)",
    )
    raw_fields = listing_cards.select(
        *page_columns,
        "offset",
        F.expr(f"filter(card.hrefs, {is_listing})[0] AS href"),
        find_first(
            F.col("card.spans"), lambda span: span.rlike(CURRENCY) & span.rlike(r"\d")
        ).alias("price"),
        F.split(F.get("card.titles", 0), "(?i) in ", 2).alias("title"),
    )
    return raw_fields.select(
        "page_id",
        F.expr("offset + 1 AS card_position"),
        *page_columns[1:],
        F.concat(F.lit(site_root), F.substring_index("href", "?", 1)).alias(
            "listing_url"
        ),
        parse_nightly_price(F.col("price")).alias("price_per_night"),
        F.nullif(trim_whitespace(F.get("title", 0)), F.lit("")).alias("property_type"),
        trim_whitespace(F.get("title", 1)).alias("neighbourhood"),
    )


def _extract_next_link_per_row(
    pages: DataFrame, page_columns: list[str], site_root: str
) -> DataFrame:
    rules = [
        *(("label", f"link.label = '{label}'") for label in NEXT_LABELS),
        (
            "text",
            "array_size(link.pieces) = 1 AND contains(lower(get(link.pieces, 0)), 'next')",
        ),
        ("offset", "link.href RLIKE 'items_offset=[0-9]'"),
    ]
    matches_sql = ", ".join(
        f"get(transform(filter(links, link -> {predicate}), link -> struct('{rule}' AS rule, link.href AS href)), 0)"
        for rule, predicate in rules
    )
    return (
        extract_page_parts(pages, page_columns, ["links"])
        .selectExpr(*page_columns, f"coalesce({matches_sql}) AS chosen")
        .select(
            *page_columns,
            F.col("chosen.rule").alias("link_rule"),
            F.concat(F.lit(site_root), F.nullif("chosen.href", F.lit(""))).alias(
                "next_url"
            ),
        )
    )


def _compute_page_depths(links: Staged) -> Staged:
    """Compute the ``step`` at which each URL is first reached in its crawl, using pointer doubling.

    For each page, ``ahead`` points to the page ``stride`` links later. Each iteration propagates the known depths
    along these pointers and doubles the stride, so the iteration count is logarithmic in the longest chain.
    """
    start_pages = (
        links.gathered()
        .groupBy("crawl_id")
        .agg(F.expr("min(struct(page_num, page_id)).page_id AS start"))
    )
    pages = join_lookup(links.frame, links.reduced_to(start_pages), ["crawl_id"])
    pages = links.reduced_to(
        pages.selectExpr(
            "crawl_id",
            "url",
            "next_url AS ahead",
            "IF(page_id = start, 1L, NULL) AS step",
        )
    )
    stride = 1
    while not pages.frame.filter(f"step = {stride}").isEmpty():
        visited = pages.gathered().filter("step IS NOT NULL AND ahead IS NOT NULL")
        depths = visited.groupBy("crawl_id", F.expr("ahead AS url")).agg(
            F.expr(f"min(step) + {stride} AS arrival")
        )
        pointers = pages.frame.selectExpr("crawl_id", "url AS ahead", "ahead AS beyond")
        joined = join_lookup(
            pages.frame, pages.reduced_to(pointers), ["crawl_id", "ahead"]
        )
        joined = join_lookup(joined, pages.reduced_to(depths), ["crawl_id", "url"])
        pages = stage(
            joined.selectExpr(
                "crawl_id", "url", "beyond AS ahead", "coalesce(step, arrival) AS step"
            )
        )
        stride *= 2
    return pages.reduced_to(
        pages.frame.filter("step IS NOT NULL").select("crawl_id", "url", "step")
    )
