"""Linear-time extraction of the visible text, title, links and meta tags from an HTML page."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

# Elements that begin or end a line of text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption dd details div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary
    table td th tr ul""".split()
)
# Elements that link to another resource, mapped to the attribute that holds its URL.
LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "iframe": "src",
    "img": "src",
}

# Unclosed markup extends to the end of the page, as in a browser, so nothing is scanned twice.
_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
          |(script|style|title)(?=[\s/>]){_ATTRIBUTE_LIST_PATTERN}>?(.*?)(?:</\1(?=[\s/>])[^>]*+>?|\Z)
          |(/?)([a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})>?
          |[!?/][^>]*+>?)""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
# Python refuses to parse integers with thousands of digits, and no code point needs more than seven.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass
class ParsedPage:
    """Extracted page content. ``text`` has one line per block and no scripts, styles or comments."""

    title: str | None = None
    text: str = ""
    links: list[dict[str, str]] = field(default_factory=list)
    metas: list[dict[str, str]] = field(default_factory=list)


def parse_html(html: str) -> ParsedPage:
    """Parse an HTML page. Malformed markup is parsed on a best-effort basis and never raises."""
    page = ParsedPage()
    parts = _MARKUP_PATTERN.split(html.replace("\0", ""))
    visible_parts = [parts[0]]
    for i in range(1, len(parts), 6):
        raw_text_tag, content, closing_slash, tag, attributes, tail_text = parts[
            i : i + 6
        ]
        if tag:
            tag = tag.lower()
            if tag in BLOCK_TAGS:
                visible_parts.append("\0")
            elif tag in LINK_ATTRIBUTES and not closing_slash:
                if url := _parse_attributes(attributes).get(LINK_ATTRIBUTES[tag]):
                    page.links.append(
                        {"path": f"{tag.upper()}@/{LINK_ATTRIBUTES[tag]}", "url": url}
                    )
            elif tag == "meta" and not closing_slash:
                page.metas.append(_parse_attributes(attributes))
        elif raw_text_tag and raw_text_tag.lower() == "title" and page.title is None:
            page.title = _normalize_line(content)
        visible_parts.append(tail_text)
    lines = (
        _normalize_line(block) for block in "".join(visible_parts).split("\0") if block
    )
    page.text = "\n".join(filter(None, lines))
    return page


def _normalize_line(text: str) -> str:
    return " ".join(_unescape_html(text).split())


def _unescape_html(text: str) -> str:
    return unescape(_OVERLONG_CHARREF_PATTERN.sub("�", text)) if "&" in text else text


def _parse_attributes(text: str) -> dict[str, str]:
    attributes = {}
    for name, *value_groups in _ATTRIBUTE_PATTERN.findall(text):
        attributes.setdefault(name.lower(), _unescape_html("".join(value_groups)))
    return attributes
