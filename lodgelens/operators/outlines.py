"""Parse stored HTML pages into outlines: the text fragments that the extraction rules need.

This is the only pass over the HTML. It runs in the scan stage so that only outlines are shuffled. It contains
no business logic: the rules are native Spark expressions in ``search_pages`` and ``listing_pages``.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import chain
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lodgelens.functions.markup import Element, Page
from lodgelens.sources.workspace import ship_package, repartition_scan

# HTML attribute values that identify the parts of the site's pages.
CARD_TEST_ID = "card-container"
TITLE_TEST_ID = "listing-card-title"
SUMMARY_CLASS = "lgx66tx"
SUMMARY_ITEM_CLASS = "l7n4lsf"
POLICY_CLASS = "t789gv3"
AMENITY_CLASS = "twad414"
AMENITY_ID_SUFFIX = "-row-title"

# Exclusive upper bounds on the text length of a heading and of a rating such as 4.75.
HEADING_LENGTH = 80
FIGURE_LENGTH = 5

# Bytes of HTML to parse at a time. As Python objects, outlines use many times the memory of the raw HTML.
_SLICE_BYTES = 2**20


def extract_page_parts(
    pages: DataFrame, keep: Sequence[str], parts: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns and the ``parts`` extracted from ``html``. Null HTML is parsed as an empty page."""
    ship_package(pages.sparkSession)
    keep, parts = list(keep), list(dict.fromkeys(parts))
    schema = pages.select(keep).schema
    for name in parts:
        schema.add(name, DataType.fromDDL(_PART_EXTRACTORS[name][0]))
    arrow_types = {name: to_arrow_type(schema[name].dataType) for name in parts}
    return repartition_scan(pages.select(*keep, "html")).mapInArrow(
        partial(_parse_batches, keep, arrow_types), schema
    )


def _parse_batches(
    keep: Sequence[str],
    kinds: Mapping[str, pa.DataType],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    extractors = [_PART_EXTRACTORS[name][1] for name in kinds]
    for batch in chain.from_iterable(map(_slice_batch, batches)):
        pages = (Page(html or "") for html in batch["html"].to_pylist())
        rows = [[extractor(page) for extractor in extractors] for page in pages]
        part_arrays = [
            pa.array([row[index] for row in rows], dtype)
            for index, dtype in enumerate(kinds.values())
        ]
        yield pa.record_batch(
            [*batch.select(keep).columns, *part_arrays], names=[*keep, *kinds]
        )


def _slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of whole pages, ending each slice once its HTML reaches ``_SLICE_BYTES``."""
    start = total_bytes = 0
    for end, page_bytes in enumerate(
        pc.binary_length(batch["html"]).to_pylist(), start=1
    ):
        total_bytes += page_bytes or 0
        if total_bytes >= _SLICE_BYTES or end == len(batch):
            yield batch[start:end]
            start, total_bytes = end, 0


def _extract_cards(page: Page) -> list[dict[str, list[str]]]:
    return [
        {
            "hrefs": [link.get("href") for link in page.find("a", within=card)],
            "titles": [
                page.text_of(title)
                for title in _filter_by_test_id(page.find(within=card), TITLE_TEST_ID)
            ],
            "spans": [page.text_of(span) for span in page.find("span", within=card)],
        }
        for card in _filter_by_test_id(page.find("div"), CARD_TEST_ID)
    ]


def _extract_links(page: Page) -> list[dict[str, Any]]:
    return [
        {
            "href": link.get("href"),
            "label": link.get("aria-label"),
            "pieces": page.pieces_of(link),
        }
        for link in page.find("a")
    ]


def _extract_summary_items(page: Page) -> list[str]:
    return [
        _get_visible_text(page, item)
        for summary in _filter_by_class(page.find("ol"), SUMMARY_CLASS)[:1]
        for item in _filter_by_class(
            page.find("li", within=summary), SUMMARY_ITEM_CLASS
        )
    ]


def _extract_headings(page: Page) -> list[str]:
    return _get_short_texts(page, page.find("h2", "span", "div"), HEADING_LENGTH)


def _extract_figures(page: Page) -> list[str]:
    return _get_short_texts(page, page.find("span", "div"), FIGURE_LENGTH)


def _extract_json_ld(page: Page) -> list[str]:
    return [
        script.source
        for script in page.find("script")
        if script.get("type") == "application/ld+json"
    ]


def _extract_aria_labels(page: Page) -> list[str]:
    return [
        element.get("aria-label")
        for element in page.find()
        if "aria-label" in element.attributes
    ]


def _extract_policy(page: Page) -> str | None:
    return next(
        map(page.text_of, _filter_by_class(page.find("div"), POLICY_CLASS)), None
    )


def _extract_amenity_names(page: Page) -> list[str]:
    rows = _filter_by_class(page.find("div"), AMENITY_CLASS)
    return [
        page.text_of(row) for row in rows if row.get("id").endswith(AMENITY_ID_SUFFIX)
    ]


def _filter_by_test_id(elements: list[Element], test_id: str) -> list[Element]:
    return [element for element in elements if element.get("data-testid") == test_id]


def _filter_by_class(elements: list[Element], class_name: str) -> list[Element]:
    return [element for element in elements if class_name in element.get("class")]


def _get_visible_text(page: Page, element: Element) -> str:
    hidden_indices = set()
    for span in page.find("span", within=element):
        if span.get("aria-hidden") == "true":
            hidden_indices.update(range(span.first_piece, span.end_piece))
    visible_indices = (
        index
        for index in range(element.first_piece, element.end_piece)
        if index not in hidden_indices
    )
    return " ".join(page.pieces[index] for index in visible_indices)


def _get_short_texts(
    page: Page, elements: list[Element], length_limit: int
) -> list[str]:
    texts = [
        page.text_of(element)
        for element in elements
        if 0 < element.end_piece - element.first_piece < length_limit
    ]
    return [text for text in texts if len(text) < length_limit]


_PART_EXTRACTORS: dict[str, tuple[str, Callable[[Page], Any]]] = {
    "cards": (
        "array<struct<hrefs: array<string>, titles: array<string>, spans: array<string>>>",
        _extract_cards,
    ),
    "links": (
        "array<struct<href: string, label: string, pieces: array<string>>>",
        _extract_links,
    ),
    "page_text": ("string", lambda page: " ".join(page.pieces)),
    "summary_items": ("array<string>", _extract_summary_items),
    "headings": ("array<string>", _extract_headings),
    "figures": ("array<string>", _extract_figures),
    "linked_data": ("array<string>", _extract_json_ld),
    "labels": ("array<string>", _extract_aria_labels),
    "policy": ("string", _extract_policy),
    "amenity_names": ("array<string>", _extract_amenity_names),
}
