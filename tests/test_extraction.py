"""Tests for extracting data from stored HTML pages. The markup in these tests is synthetic."""

import itertools
from collections import defaultdict
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from lodgelens import schemas
from lodgelens.concurrency import map_concurrently
from lodgelens.functions.markup import Page
from lodgelens.operators import listing_pages, outlines, search_pages
from lodgelens.plans.crawl import job, queries
from lodgelens.sources import files
from lodgelens.sources.tables import read_table, table_path
from tests.support import pages
from tests.support.frames import (
    assert_same_rows,
    index_by_key,
    records,
    read_stored_rows,
)
from tests.support.pages import SITE

CHAIN_LENGTHS = (1000, 12, *range(1, 10))
STOP_REASONS = ("no_link", "not_stored", "revisit")


def card(path="/rooms/1", title="Loft in Harbour", price="$100"):
    return (
        f'<div data-testid="card-container"><a href="{path}"></a>'
        f'<div data-testid="listing-card-title">{title}</div><span>2 beds</span><span>{price}</span></div>'
    )


def searches(spark, *rows):
    defaults = {"crawl_id": 1, "city": "Boston", "page_num": 1, "url": SITE}
    return records(
        spark,
        schemas.SEARCH_PAGES,
        [{"page_id": i, **defaults, **row} for i, row in enumerate(rows)],
    )


def extract_page_fields(spark, *html_pages):
    fetches_df = records(
        spark,
        schemas.LISTING_PAGES,
        [{"fetch_id": i, "html": html} for i, html in enumerate(html_pages)],
    )
    return sorted(listing_pages.extract_fields_per_fetch(fetches_df).collect())


def read_deduplicated_rows(data_dir, table_name, key):
    return list(
        {row[key]: row for row in read_stored_rows(data_dir, table_name)}.values()
    )


@pytest.fixture(scope="module")
def stored_searches(data_dir):
    return read_deduplicated_rows(data_dir, "search_pages", "page_id")


@pytest.fixture(scope="module")
def stored_details(data_dir):
    return [
        row | pages.details(row["html"])
        for row in read_deduplicated_rows(data_dir, "listing_pages", "fetch_id")
    ]


@pytest.fixture(scope="module")
def stored_visits(stored_searches):
    cards_by_crawl = defaultdict(dict)
    for page in sorted(
        stored_searches, key=lambda page: (page["page_num"], page["page_id"])
    ):
        for url, *fields in pages.cards(page["html"]):
            cards_by_crawl[page["crawl_id"]].setdefault(url, (page["city"], *fields))
    return [
        (crawl_id, url, order, *fields)
        for crawl_id, cards_by_url in cards_by_crawl.items()
        for order, (url, fields) in enumerate(list(cards_by_url.items())[:200], start=1)
    ]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p> a <b>b</b>\xa0c&amp;d&nbsp;</p>", ["a", "b", "c&d"]),
        ("a<!-- <p>b</p> -->c<script>'</p>'</script><STYLE>d</STYLE>", ["a", "c"]),
        ('<p title="1 > 0 <!--">a</p><p title=\'"\'>1 < 2</p>', ["a", "1 < 2"]),
        ("<div><p>a</div></span>b<br>c<a href='", ["a", "b", "c"]),
        ("a<!-- never closed <p>b", ["a"]),
    ],
)
def test_extracts_text_nodes(html, expected):
    assert Page(html).pieces == expected


def test_elements_end_at_own_or_ancestor_closing_tag():
    page = Page(
        "<div id=a><div ID='b&amp;'>1<img src=x>2</div><p>3</div>4" + "<i>" * 5000
    )
    actual = [
        (element.get("id"), page.text_of(element)) for element in page.find("div", "p")
    ]
    assert actual == [("a", "123"), ("b&", "12"), ("", "3")]


def test_parses_card_prices_and_titles(spark):
    cases = [
        (card(price="$1,250 for 5 nights"), (250.0, "Loft", "Harbour")),
        (
            card(price="$5 FOR&nbsp;2&nbsp;nights", title="Room IN Inn in Town"),
            (2.0, "Room", "Inn in Town"),
        ),
        (card(price="EGP 7.509 for 0 nights", title="Cabin"), (8.0, "Cabin", None)),
        (card(price="$ on request", title=""), (None, None, None)),
    ]
    html = card(path="/adverts/1") + "".join(markup for markup, _ in cases)
    rows = sorted(
        search_pages.cards(searches(spark, {"html": html}, {"html": None})).collect()
    )
    assert [row.card_position for row in rows] == [1, 2, 3, 4]
    assert [tuple(row)[-3:] for row in rows] == [expected for _, expected in cases]


@pytest.mark.parametrize("per_crawl", [2, 5000])
def test_visit_list_keeps_first_card_per_listing_in_page_order(spark, per_crawl):
    second_page = {
        "page_num": 2,
        "html": card("/rooms/1", price="$9") + card("/rooms/3"),
    }
    first_page = {
        "page_id": 7,
        "html": card("/rooms/1?a=b", price="") + card("/rooms/2"),
    }
    visits_df = search_pages.build_visit_list(
        searches(spark, second_page, first_page, first_page), per_crawl
    )
    expected = [
        (f"{SITE}/rooms/1", 1, None),
        (f"{SITE}/rooms/2", 2, 100.0),
        (f"{SITE}/rooms/3", 3, 100.0),
    ]
    assert_same_rows(
        visits_df.select("listing_url", "seen_order", "price_per_night"),
        expected[:per_crawl],
    )


def make_linked_page(crawl_id, page_num, next_page_num):
    link = (
        f'<a aria-label="Next" href="/{next_page_num}">x</a>' if next_page_num else ""
    )
    return {
        "crawl_id": crawl_id,
        "page_num": page_num,
        "url": f"{SITE}/{page_num}",
        "html": link,
    }


def check_single_chain(spark, length, stop_reason):
    """Check one pagination chain in isolation, since a longer chain in the same table would keep the traversal running."""
    last_page = make_linked_page(
        1,
        length,
        {"no_link": None, "not_stored": length + 1, "revisit": (length + 1) // 2}[
            stop_reason
        ],
    )
    steps_df = search_pages.follow_pagination(
        searches(
            spark,
            *(
                make_linked_page(1, page_num, page_num + 1)
                for page_num in range(1, length)
            ),
            last_page,
        )
    )
    expected = [
        (step, f"{SITE}/{step}", stop_reason if step == length else None)
        for step in range(1, length + 1)
    ]
    assert_same_rows(steps_df.select("step", "url", "stop_reason"), expected)


def test_pagination_reaches_last_page_for_any_chain_length(spark):
    cases = [(length, STOP_REASONS[i % 3]) for i, length in enumerate(CHAIN_LENGTHS)]
    map_concurrently(spark, lambda case: check_single_chain(spark, *case), cases)


def test_pagination_reports_each_stop_reason_on_large_table_path(spark, as_if_large):
    map_concurrently(
        spark,
        lambda case: check_single_chain(spark, *case),
        zip((3, 5, 7), STOP_REASONS),
    )


@pytest.mark.slow
def test_pagination_with_all_chain_lengths_and_stop_reasons(spark, either_size):
    map_concurrently(
        spark,
        lambda case: check_single_chain(spark, *case),
        itertools.product(CHAIN_LENGTHS, STOP_REASONS),
    )


def test_pagination_follows_long_chains_and_reports_stop_reasons(spark):
    cyclic_pages = [
        make_linked_page(1, page_num, page_num + 1 if page_num < 37 else 20)
        for page_num in range(1, 40)
    ]
    other_pages = [
        make_linked_page(2, 1, None),
        make_linked_page(3, 1, 2),
        make_linked_page(3, 2, 3) | {"html": None},
        make_linked_page(4, 1, 1),
    ]
    steps = index_by_key(
        search_pages.follow_pagination(searches(spark, *cyclic_pages, *other_pages)),
        "crawl_id",
        "step",
    )
    assert [steps[1, step].url for step in range(1, 38)] == [
        row["url"] for row in cyclic_pages[:37]
    ]
    stop_reasons = {
        key: row.stop_reason for key, row in steps.items() if row.stop_reason
    }
    assert stop_reasons == {
        (1, 37): "revisit",
        (2, 1): "no_link",
        (3, 1): "not_stored",
        (4, 1): "revisit",
    }
    assert len(steps) == 40


def test_parses_capacity_fields(spark):
    def make_summary_html(*items):
        return (
            '<ol class="x lgx66tx">'
            + "".join(f'<li class="l7n4lsf">{item}</li>' for item in items)
            + "</ol>"
        )

    rows = extract_page_fields(
        spark,
        make_summary_html(
            '<span aria-hidden="true">9</span>4 Guests',
            "Studio",
            "2 beds",
            "1.5 baths",
            "3 beds",
        ),
        make_summary_html("0 guests", "0 bedrooms", "2 shared baths")
        + make_summary_html("5 guests"),
        make_summary_html("Half-bath"),
        None,
    )
    assert [
        tuple(row[name] for name in listing_pages.CAPACITY.fields) for row in rows
    ] == [
        (4.0, 0.0, 3.0, 1.0, "private"),
        (None, None, None, 0.5, "shared"),
        (None, None, None, 1.0, "private"),
        (None, None, None, None, None),
    ]


def test_parses_only_complete_valid_json_objects(spark):
    rental_template = (
        '{"@type": "VacationRental", "latitude": %s, "aggregateRating": %s}'
    )
    base_json = rental_template % (1, "null")
    invalid_blocks = [
        base_json[:-1],
        base_json + " trailing",
        f"[{base_json}]",
        base_json.replace('"', "'"),
        f"{base_json},{base_json}",
        "",
    ]
    valid_block = rental_template % (
        '"2.5"',
        '{"ratingValue": "4.5", "ratingCount": 0}',
    )

    def make_scripts(*blocks):
        return "".join(
            f'<script type="application/ld+json">{block}</script>' for block in blocks
        )

    rating_html = "<h2>3.1</h2><div> 4.75 </div><p>(9) 1,204&nbsp;Reviews</p>"
    rows = extract_page_fields(
        spark,
        make_scripts(*invalid_blocks, valid_block),
        make_scripts(valid_block) + rating_html,
        make_scripts(rental_template % (3, '"none"')),
    )
    expected = [(2.5, 4.5, None), (2.5, 4.75, 204.0), (3.0, None, None)]
    assert [(row.latitude, row.rating, row.review_count) for row in rows] == expected


def test_cancellation_policy_section_overrides_page_text(spark):
    rows = extract_page_fields(
        spark, "Free cancellation", 'Free cancellation<div class="t789gv3"></div>', None
    )
    assert [row.free_cancellation for row in rows] == [True, False, False]


def test_card_joins_to_latest_successful_fetch_in_same_crawl(spark):
    def make_fetch(fetch_id, day, html, crawl_id=1):
        fetched_at = datetime(2025, 3, day, tzinfo=UTC)
        return {
            "fetch_id": fetch_id,
            "crawl_id": crawl_id,
            "url": f"{SITE}/rooms/1",
            "fetched_at": fetched_at,
            "html": html,
        }

    fetches = [
        make_fetch(9, 1, "<h2>Entire a</h2>"),
        make_fetch(1, 2, "<h2>Entire b</h2>"),
        make_fetch(2, 2, "<h2>Entire c</h2>"),
    ]
    fetches += [
        make_fetch(3, 3, None),
        make_fetch(4, 4, "<h2>Entire d</h2>", crawl_id=2),
    ]
    visits_df = search_pages.build_visit_list(
        searches(spark, {"html": card("/rooms/1") + card("/rooms/2")})
    )
    result_df = listing_pages.build_scraped_records(
        visits_df, records(spark, schemas.LISTING_PAGES, fetches)
    )
    assert_same_rows(
        result_df.select("room_type", "is_superhost"),
        [("Entire c", False), (None, False)],
    )


def test_search_cards_match_reference(spark, data_dir, stored_searches, stored_visits):
    expected = [
        (
            page["page_id"],
            position,
            page["crawl_id"],
            page["city"],
            page["page_num"],
            *fields,
        )
        for page in stored_searches
        for position, fields in enumerate(pages.cards(page["html"]), start=1)
    ]
    assert_same_rows(queries.search_cards(spark, data_dir), expected)
    assert_same_rows(queries.first_seen_cards(spark, data_dir), stored_visits)


def test_next_page_links_match_reference(spark, data_dir, stored_searches):
    expected = [
        (
            page["page_id"],
            page["crawl_id"],
            page["url"],
            *pages.find_next_link(page["html"]),
        )
        for page in stored_searches
    ]
    assert_same_rows(queries.next_page_links(spark, data_dir), expected)


def test_pagination_matches_reference(spark, data_dir, stored_searches, either_size):
    pages_by_crawl = defaultdict(dict)
    for page in sorted(stored_searches, key=lambda page: page["page_id"]):
        if page["html"] is not None:
            pages_by_crawl[page["crawl_id"]][page["url"]] = page
    expected = []
    for crawl_id, pages_by_url in pages_by_crawl.items():
        page, visited, stop_reason = (
            min(
                pages_by_url.values(),
                key=lambda page: (page["page_num"], page["page_id"]),
            ),
            set(),
            None,
        )
        while not stop_reason:
            visited.add(page["url"])
            url = pages.find_next_link(page["html"])[1]
            stop_reason = (
                "no_link"
                if not url
                else (
                    "not_stored"
                    if url not in pages_by_url
                    else "revisit" if url in visited else None
                )
            )
            expected.append(
                (crawl_id, len(visited), page["page_id"], page["url"], stop_reason)
            )
            page = pages_by_url.get(url)
    assert_same_rows(queries.pagination_walk(spark, data_dir), expected)


@pytest.mark.parametrize(
    "name", ["capacity", "room_type", "location_rating", "host_signals", "amenities"]
)
def test_listing_page_fields_match_reference(spark, data_dir, stored_details, name):
    result_df = getattr(queries, f"page_{name}")(spark, data_dir)
    assert_same_rows(
        result_df,
        [[page[column] for column in result_df.columns] for page in stored_details],
    )


def test_extracted_listings_match_reference(
    spark, data_dir, stored_visits, stored_details
):
    sorted_fetches = sorted(
        stored_details, key=lambda page: (page["fetched_at"], page["fetch_id"])
    )
    latest_fetches = {
        (page["crawl_id"], page["url"]): page
        for page in sorted_fetches
        if page["html"] is not None
    }
    visit_columns = (
        "crawl_id",
        "listing_url",
        "seen_order",
        "city",
        "price_per_night",
        "property_type",
        "neighbourhood",
    )
    expected = [
        latest_fetches.get(visit[:2], pages.details(None))
        | dict(zip(visit_columns, visit))
        for visit in stored_visits
    ]
    columns = ["crawl_id", *schemas.SCRAPED]
    result_df = queries.crawl_extract_listings(spark, data_dir)
    assert result_df.columns == columns
    assert_same_rows(
        result_df, [[record[column] for column in columns] for record in expected]
    )


def test_extraction_resumes_after_interruption_without_duplicates(
    spark, data_dir, stored_visits, tmp_path, monkeypatch
):
    input_paths = table_path(data_dir, "search_pages"), table_path(
        data_dir, "listing_pages"
    )
    original_write_part = job.write_part

    def fail_during_second_part(part_df, output_dir, part_name):
        if part_name.endswith("0"):
            return original_write_part(part_df, output_dir, part_name)
        part_df.limit(3).write.parquet(f"{output_dir}/{part_name}")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(job, "write_part", fail_during_second_part)
        job.extract_listings(
            spark,
            *input_paths,
            str(tmp_path),
            part_bytes=files.total_bytes(spark, input_paths[1]) // 3,
        )
    committed_files = sorted(tmp_path.glob("records/*/part-000000/*"))

    resumed = job.extract_listings(spark, *input_paths, str(tmp_path))
    assert (
        committed_files
        and sorted(tmp_path.glob("records/*/part-000000/*")) == committed_files
    )
    assert_same_rows(
        resumed.records.select("crawl_id", "listing_url"),
        [visit[:2] for visit in stored_visits],
    )
    assert_same_rows(
        read_table(spark, tmp_path / "scraped.csv", schemas.SCRAPED),
        resumed.records.drop("crawl_id"),
    )
    assert sum(row.listing_count for row in resumed.listings_per_city.collect()) == len(
        stored_visits
    )
    assert set(index_by_key(resumed.missing_values, "column_name")) == set(
        schemas.SCRAPED
    )


def test_extraction_rerun_picks_up_updated_pages_late_arrivals_and_new_settings(
    spark, tmp_path
):
    paths = (
        str(tmp_path / "searches"),
        str(tmp_path / "pages"),
        str(tmp_path / "output"),
    )
    searches(spark, {"html": card("/rooms/1") + card("/rooms/2")}).write.parquet(
        paths[0]
    )

    def append_fetch(day, room_id, heading):
        fetch = {
            "fetch_id": day,
            "crawl_id": 1,
            "url": f"{SITE}/rooms/{room_id}",
            "html": f"<h2>{heading} in Boston</h2>",
        }
        fetch_df = records(
            spark,
            schemas.LISTING_PAGES,
            [fetch | {"fetched_at": datetime(2025, 3, day, tzinfo=UTC)}],
        )
        fetch_df.write.parquet(paths[1], mode="append")

    def extract_room_types(**settings):
        return [
            row.room_type
            for row in sorted(
                job.extract_listings(spark, *paths, **settings).records.collect()
            )
        ]

    append_fetch(1, 1, "Private room")
    assert extract_room_types() == ["Private room", None]
    append_fetch(2, 1, "Entire home")
    append_fetch(3, 2, "Shared room")
    assert extract_room_types() == ["Entire home", "Shared room"]
    assert extract_room_types(listings_per_crawl=1) == ["Entire home"]


def test_large_page_batch_is_parsed_in_one_megabyte_chunks():
    texts = [f"{i} {'x' * 100_000}" for i in range(50)] + ["y" * 2**21, "", "last"]
    html = [f"<p>{text}</p>" if text else None for text in texts]
    batch = pa.record_batch({"no": range(len(texts)), "html": html})
    chunks = list(
        outlines._parse_batches(
            ["no"], {"page_text": pa.string()}, iter([batch, batch[:0]])
        )
    )
    assert pa.Table.from_batches(chunks).to_pydict() == {
        "no": list(range(len(texts))),
        "page_text": texts,
    }
    assert [len(chunk) for chunk in chunks] == [11, 11, 11, 11, 7, 2]
