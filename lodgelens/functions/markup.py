"""Lightweight HTML parser for stored pages, the only extraction step that Spark SQL cannot express.

Pages are stored as browser-serialised HTML, so matching each end tag to the nearest open tag is sufficient.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    rf"""(<(?: (?i:script)(?=[\s/>]) .*? (?:</(?i:script)\s*>|\Z)
             | (?i:style)(?=[\s/>]) .*? (?:</(?i:style)\s*>|\Z)
             | [a-zA-Z] {_ATTRIBUTES} >?
             | !-- .*? (?:-->|\Z)
             | [/!?] [^>]*+ >?))""",
    re.DOTALL | re.VERBOSE | re.ASCII,
)
_TAG = re.compile(
    rf"<(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES})>?(.*?)(?:</\w+\s*>)?",
    re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)

# HTML void elements (no end tag), plus the raw text elements script and style.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta source track wbr script style".split()
)

# Short tags repeat heavily across a site's pages, so their parse results are cached.
_MAX_CACHED_TAG_LENGTH = 256


@dataclass(slots=True)
class Element:
    """An element's index ranges into a page's text nodes and elements. ``source`` holds script or style content."""

    tag: str
    attributes: Mapping[str, str]
    source: str
    first_piece: int
    end_piece: int
    first_child: int
    end_child: int

    def get(self, attribute: str) -> str:
        return self.attributes.get(attribute, "")


class Page:
    """A parsed page. ``pieces`` holds the trimmed, non-empty text nodes outside comments, scripts and styles."""

    def __init__(self, html: str):
        self.elements = elements = []
        self.pieces = text_nodes = []
        open_elements: list[Element] = []
        tokens = iter([*_MARKUP.split(html), ""])
        for text, markup in zip(tokens, tokens, strict=True):
            if text and (text_node := unescape(text).strip()):
                text_nodes.append(text_node)
            parse = (
                _parse_tag_cached
                if len(markup) < _MAX_CACHED_TAG_LENGTH
                else _parse_tag
            )
            kind, tag, attributes, source = parse(markup)
            if kind == "end":
                depth = len(open_elements) - 1
                while depth >= 0 and open_elements[depth].tag != tag:
                    depth -= 1
                while 0 <= depth < len(open_elements):
                    closed = open_elements.pop()
                    closed.end_piece, closed.end_child = len(text_nodes), len(elements)
            elif kind:
                text_idx = len(text_nodes)
                child_idx = len(elements) + 1
                elements.append(
                    Element(
                        tag,
                        attributes,
                        source,
                        text_idx,
                        text_idx,
                        child_idx,
                        child_idx,
                    )
                )
                if kind == "start":
                    open_elements.append(elements[-1])
        for unclosed in open_elements:
            unclosed.end_piece, unclosed.end_child = len(text_nodes), len(elements)

    def find(self, *tags: str, within: Element | None = None) -> list[Element]:
        """Return the elements matching any of ``tags`` (all elements if none are given), in document order."""
        elements = (
            self.elements[within.first_child : within.end_child]
            if within
            else self.elements
        )
        return (
            [element for element in elements if element.tag in tags]
            if tags
            else elements
        )

    def pieces_of(self, element: Element) -> list[str]:
        return self.pieces[element.first_piece : element.end_piece]

    def text_of(self, element: Element) -> str:
        return "".join(self.pieces[element.first_piece : element.end_piece])


def _parse_tag(markup: str) -> tuple[str | None, str, Mapping[str, str], str]:
    """Parse a tag into its kind (``start``, ``end`` or ``whole`` element), name, attributes and raw content."""
    if not (match := _TAG.fullmatch(markup)):
        return None, "", {}, ""
    slash, tag, raw_attributes, source = match.groups()
    attributes = {
        name.lower(): unescape("".join(value))
        for name, *value in _ATTRIBUTE.findall(raw_attributes)
    }
    is_self_contained = tag.lower() in _VOID_ELEMENTS or raw_attributes.endswith("/")
    return (
        "end" if slash else "whole" if is_self_contained else "start",
        tag.lower(),
        attributes,
        source,
    )


_parse_tag_cached = lru_cache(maxsize=4096)(_parse_tag)
