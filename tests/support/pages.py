"""Slow reference implementation of HTML extraction, using a full standard-library element tree and plain Python."""

import json
import re
from html.parser import HTMLParser
from typing import Any
from xml.etree.ElementTree import Element, TreeBuilder

SITE = "https://stays.example"


class _HTMLTreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.tree = TreeBuilder()
        self.path = [self.tree.start("page", {})]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.path.append(
            self.tree.start(tag, {name: value or "" for name, value in attrs})
        )
        if tag in ("br", "img", "meta"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self.tree.end(self.path.pop().tag)

    def handle_data(self, data: str) -> None:
        if self.path[-1].tag in ("script", "style"):
            self.path[-1].set("source", data)
        elif data.strip():
            self.tree.start("piece", {"text": data.strip()})
            self.tree.end("piece")


def tree(html: str | None) -> Element:
    builder = _HTMLTreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.path[0]


def pieces(element: Element) -> list[str]:
    return [node.get("text") for node in element.iter("piece")]


def text(element: Element) -> str:
    return "".join(pieces(element))


def cards(html: str | None) -> list[tuple]:
    """Extract the URL, price, property type and neighbourhood from each listing card."""
    rows = []
    for card in tree(html).findall(".//div[@data-testid='card-container']"):
        paths = [
            link.get("href")
            for link in card.iter("a")
            if link.get("href", "").startswith("/rooms/")
        ]
        price_texts = [
            t
            for t in map(text, card.iter("span"))
            if re.search(r"\d", t) and re.search("[€$£¥]|EGP|AED", t)
        ]
        titles = [
            text(title)
            for title in card.findall(".//*[@data-testid='listing-card-title']")
        ]
        parts = [
            part.strip() or None
            for part in re.split("(?i) in ", "".join(titles[:1]), maxsplit=1)
        ]
        if paths:
            price = _parse_nightly_price(price_texts[0]) if price_texts else None
            rows.append(
                (
                    SITE + paths[0].partition("?")[0],
                    price,
                    parts[0],
                    _first_non_null(parts[1:]),
                )
            )
    return rows


def find_next_link(html: str | None) -> tuple[str | None, str | None]:
    """Return the name of the matching pagination rule and the next page's URL."""
    candidates = []
    for position, link in enumerate(tree(html).iter("a")):
        matches = [
            link.get("aria-label") == label for label in ("Next", "Next page", "next")
        ]
        matches.append(len(pieces(link)) == 1 and "next" in text(link).lower())
        matches.append(bool(re.search(r"items_offset=\d", link.get("href", ""))))
        candidates += [
            (rule, position, link.get("href"))
            for rule, is_match in enumerate(matches)
            if is_match
        ]
    if not candidates:
        return None, None
    rule, _, href = min(candidates)
    return ("label", "label", "label", "text", "offset")[rule], (
        SITE + href if href else None
    )


def details(html: str | None) -> dict[str, Any]:
    """Extract all fields from a listing page."""
    page = tree(html)
    page_text = " ".join(pieces(page))
    snippets = [
        (e.tag, text(e))
        for e in page.iter()
        if e.tag in ("h2", "span", "div") and len(text(e)) < 80
    ]
    prefixes = ("entire", "private room", "shared room", "hotel room", "room in")
    headings = [
        re.split(r"\sin\s", value)[0].strip()
        for _, value in snippets
        if value.lower().startswith(prefixes)
    ]
    ratings = [
        float(value)
        for tag, value in snippets
        if tag != "h2" and re.fullmatch(r"[1-5]\.\d\d?", value)
    ]
    rental = _extract_vacation_rental(page)
    json_ld_rating = {
        name: float(value) or None
        for name, value in rental.get("aggregateRating", {}).items()
        if value
    }
    counts = [
        _number(r"(?i)(\d{1,5})\s+review", page_text),
        _number(r"\((\d{1,5})\)", page_text),
        json_ld_rating.get("ratingCount"),
    ]
    rows = [
        text(row)
        for row in _find_by_class(page, "div", "twad414")
        if row.get("id", "").endswith("-row-title")
    ]
    amenities = [name for name in rows if len(name) > 1]
    return _extract_capacity(page) | {
        "room_type": _first_non_null(headings),
        "latitude": (
            None if rental.get("latitude") is None else float(rental["latitude"])
        ),
        "longitude": (
            None if rental.get("longitude") is None else float(rental["longitude"])
        ),
        "rating": _first_non_null([*ratings, json_ld_rating.get("ratingValue")]),
        "review_count": _first_non_null(counts),
        "host_response_rate": _number(r"(?i)response rate:\s*(\d+)%", page_text),
        "host_identity_verified": any(
            "identity verified" in e.get("aria-label", "").lower() for e in page.iter()
        ),
        "is_superhost": "superhost" in page_text.lower(),
        "free_cancellation": "free cancellation"
        in [*map(text, _find_by_class(page, "div", "t789gv3")), page_text][0].lower(),
        "amenities": ", ".join(amenities) or None,
        "amenity_rows": len(amenities),
    }


def _first_non_null(candidates: list) -> Any:
    return next((value for value in candidates if value is not None), None)


def _number(pattern: str, content: str) -> float | None:
    return _first_non_null(
        [float(digits.replace(",", "")) for digits in re.findall(pattern, content)]
    )


def _parse_nightly_price(price_text: str) -> float:
    return float(
        round(
            _number(r"\d[\d,]*(?:\.\d\d?)?", price_text)
            / (_number(r"(?i)for\s+(\d+)\s+night", price_text) or 1)
        )
    )


def _find_by_class(parent: Element, tag: str, class_name: str) -> list[Element]:
    return [
        element
        for element in parent.iter(tag)
        if class_name in element.get("class", "")
    ]


def _extract_vacation_rental(page: Element) -> dict:
    blocks = []
    for script in page.findall(".//script[@type='application/ld+json']"):
        try:
            blocks.append(json.loads(script.get("source", "")))
        except ValueError:
            continue
    objects = [block for block in blocks if isinstance(block, dict)]
    return (
        _first_non_null(
            [obj for obj in objects if obj.get("@type") == "VacationRental"]
        )
        or {}
    )


def _extract_capacity(page: Element) -> dict[str, Any]:
    fields = dict.fromkeys(("guests", "bedrooms", "beds", "bathrooms", "bathroom_type"))
    summary, *_ = *_find_by_class(page, "ol", "lgx66tx"), Element("ol")
    for item in _find_by_class(summary, "li", "l7n4lsf"):
        hidden_nodes = item.findall(".//span[@aria-hidden='true']//piece")
        item_text = " ".join(
            node.get("text") for node in item.iter("piece") if node not in hidden_nodes
        ).lower()
        n = _number(r"\d+", item_text)
        rules = [
            (["guest"], n and {"guests": n}),
            (["bedroom"], n and {"bedrooms": n}),
            (["studio"], {"bedrooms": 0.0}),
            (["bed"], n and {"beds": n}),
            (["shared", "bath"], {"bathrooms": 0.5, "bathroom_type": "shared"}),
            (["bath"], {"bathrooms": n or 1.0, "bathroom_type": "private"}),
        ]
        fields |= next(
            (
                updates
                for keywords, updates in rules
                if updates and all(word in item_text for word in keywords)
            ),
            {},
        )
    return fields
