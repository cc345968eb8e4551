"""Tokenize HTML into tags and text in linear time, even for malformed input.

The standard library's parser rescans the rest of the page for every unclosed tag, so one such page
can stall a task for hours. Here, as in browsers, an unclosed tag or comment extends to the end of
the page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

_VALUE = r"""=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)"""
_TAG = rf"(/?)([a-zA-Z][^\s/>]*+)((?:[^>=/]++|{_VALUE}|/(?!>))*+)(/?>)?"
_COMMENT = r"!--(?:-?>|.*?(?:--!?>|\Z))"
_DECLARATION = r"[!?/][^>]*+>?"
_MARKUP = re.compile(f"<(?:{_TAG}|{_COMMENT}|{_DECLARATION})", re.ASCII | re.DOTALL)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", re.ASCII
)
# Raw text elements, whose content is neither parsed as markup nor included in the page's text.
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}[\s/>]|\Z", re.ASCII | re.IGNORECASE)
    for name in ("script", "style", "textarea", "title")
}
# Eight digits already exceed the Unicode range, and thousands hit Python's int conversion limit.
_DECIMAL_CODE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Tag(NamedTuple):
    """A start tag, or an end tag if ``attributes`` is ``None``. Names are lowercase."""

    name: str
    attributes: dict[str, str] | None


def tokenize_html(html: str) -> Iterator[Tag | str]:
    """Yield tags and decoded text in order. A self-closing tag yields a start and an end tag."""
    pos = 0
    while match := _MARKUP.search(html, pos):
        if match.start() > pos:
            yield _decode_entities(html[pos : match.start()])
        is_end, name, raw_attrs, terminator = match.groups()
        pos = match.end()
        if not terminator:
            continue
        name = name.lower()
        if not is_end:
            yield Tag(name, _parse_attributes(raw_attrs) if raw_attrs else {})
        if is_end or terminator == "/>":
            yield Tag(name, None)
        elif name in _RAW_TEXT_END_PATTERNS:
            pos = _RAW_TEXT_END_PATTERNS[name].search(html, pos).start()
    if pos < len(html):
        yield _decode_entities(html[pos:])


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return {
        name.lower(): _decode_entities(double_quoted or single_quoted or unquoted)
        for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(
            raw_attrs
        )
    }


def _decode_entities(text: str) -> str:
    return unescape(_DECIMAL_CODE.sub(r"&#\1", text)) if "&" in text else text
