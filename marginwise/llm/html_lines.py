"""Parse HTML into lines of text, one per block."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from typing import NamedTuple

from marginwise.llm.html_tokens import tokenize_html

# HTML elements, grouped by how they affect the extracted text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    "address article aside body center details dialog div dl fieldset figure footer form header hr "
    "html main menu nav ol section summary table tbody tfoot thead tr ul".split()
)
# Elements with optional end tags, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Tags, ARIA roles and class name keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies share sidebar social sponsor sponsored subscribe".split()
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LAYOUT_MODIFIER = re.compile(r"(?:^|[-_])(?:has|with|no|tag|category)[-_]")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_PAGE, _MAIN, _ARTICLE = range(3)
_MENU_LINK_DENSITY = 0.8
_MIN_MAIN_CONTENT_RATIO = 0.2


class Line(NamedTuple):
    """A block's text and its position in the DOM.

    ``depth`` is the number of ancestors shared with the previous line. ``path`` is a hash that is
    equal for lines whose containers have the same tags and classes. ``is_prose`` marks a
    paragraph, heading, list item or table cell in a declared article.
    """

    text: str
    depth: int
    path: int
    is_title: bool
    is_prose: bool


class Page(NamedTuple):
    lines: list[Line]
    declared_language: str | None


class _Scope(NamedTuple):
    """Parser state for an open element; ``block`` is the depth of the innermost open block."""

    tag: str = ""
    block: int = 0
    path: int = 0
    region: int = _PAGE
    unseen: bool = False
    aside: bool = False
    prose: bool = False
    link: bool = False


def parse_page(html: str, trust_markup: bool = True) -> Page:
    """Extract visible blocks in document order, decoding entities and collapsing whitespace.

    With ``trust_markup``, elements marked up as boilerplate (navigation, adverts, forms, comments
    and so on) are dropped. Content outside the ``article`` or ``main`` element is also dropped if
    that element contains the title or enough of the text. Missing end tags are tolerated. A single
    ``<br>`` becomes a space, and two in a row end a block.
    """
    parser = _LineParser(trust_markup)
    for token in tokenize_html(html.removeprefix("\ufeff")):
        if isinstance(token, str):
            parser.add_text(token)
        elif token.attributes is None:
            parser.end_element(token.name)
        else:
            parser.start_element(*token)
    parser.end_line()
    total_length = sum(len(line.text) for line, _ in parser.lines)
    for min_region in (_ARTICLE, _MAIN, _PAGE):
        lines = [line for line, region in parser.lines if region >= min_region]
        has_title = any(line.is_title for line in lines)
        if (
            has_title
            or sum(len(line.text) for line in lines)
            >= _MIN_MAIN_CONTENT_RATIO * total_length
        ):
            break
    return Page(lines, parser.language)


class _LineParser:
    def __init__(self, trust_markup: bool) -> None:
        self.lines: list[tuple[Line, int]] = []
        self.language: str | None = None
        self._trust_markup = trust_markup
        self._scopes = [_Scope()]
        self._open = Counter[str]()
        self._parts: list[str] = []
        self._linked, self._after_break = 0, False
        self._open_since_line = 0

    def start_element(self, tag: str, attrs: dict[str, str]) -> None:
        if tag == "html":
            self.language = attrs.get("lang") or attrs.get("xml:lang") or self.language
        elif (
            tag == "meta" and attrs.get("http-equiv", "").lower() == "content-language"
        ):
            self.language = self.language or attrs.get("content")
        elif tag == "br":
            if self._after_break:
                self.end_line()
            self._parts.append(" ")
            self._after_break = True
        if tag in _BLOCK_TAGS and not self._within_unseen_inline():
            self.end_line()
            while tag in _IMPLICITLY_CLOSED_BY.get(
                self._scopes[self._scopes[-1].block].tag, ()
            ):
                self._close_from(self._scopes[-1].block)
        if tag not in _VOID_TAGS:
            self._scopes.append(self._scope_of(tag, attrs))
            self._open[tag] += 1

    def end_element(self, tag: str) -> None:
        if self._open[tag]:
            depth = len(self._scopes) - 1
            while self._scopes[depth].tag != tag:
                depth -= 1
            if self._scopes[-1].block >= depth and not self._scopes[depth].unseen:
                self.end_line()
            self._close_from(depth)

    def add_text(self, data: str) -> None:
        scope = self._scopes[-1]
        if not scope.unseen and not scope.aside:
            self._parts.append(data)
            self._linked += scope.link and len(data.strip()) + 1
            self._after_break = self._after_break and data.isspace()

    def end_line(self) -> None:
        scope = self._scopes[self._scopes[-1].block]
        text = " ".join("".join(self._parts).split())
        is_menu = self._linked >= _MENU_LINK_DENSITY * len(text)
        is_title = scope.tag == "h1"
        is_prose = scope.prose and scope.region == _ARTICLE
        if text and (is_prose or not is_menu):
            line = Line(text, self._open_since_line, scope.path, is_title, is_prose)
            self.lines.append((line, scope.region))
            self._open_since_line = self._scopes[-1].block
        self._parts, self._linked, self._after_break = [], 0, False

    def _within_unseen_inline(self) -> bool:
        scope = self._scopes[-1]
        return scope.unseen and not self._scopes[scope.block].unseen

    def _close_from(self, depth: int) -> None:
        while len(self._scopes) > depth:
            self._open[self._scopes.pop().tag] -= 1
        self._open_since_line = min(self._open_since_line, depth - 1)

    def _scope_of(self, tag: str, attrs: dict[str, str]) -> _Scope:
        parent = self._scopes[-1]
        block = len(self._scopes) if tag in _BLOCK_TAGS else parent.block
        path = parent.path
        if tag in _BLOCK_TAGS and tag not in _PROSE_TAGS:
            path = zlib.crc32(f"{tag}.{attrs.get('class', '')}".encode(), path)
        is_hidden = parent.unseen or tag in _HIDDEN_TAGS or "hidden" in attrs
        is_hidden = is_hidden or (
            "style" in attrs and bool(_INVISIBLE_STYLE.search(attrs["style"]))
        )
        if not self._trust_markup:
            return _Scope(tag, block, path, unseen=is_hidden)
        region = parent.region
        in_boilerplate = parent.aside or _is_boilerplate(tag, attrs, parent.region)
        if tag == "article" or attrs.get("itemprop") == "articleBody":
            region = _ARTICLE
        elif "main" in (tag, attrs.get("role")):
            region, in_boilerplate = max(region, _MAIN), False
        in_link = parent.link or (tag == "a" and "href" in attrs)
        return _Scope(
            tag,
            block,
            path,
            region,
            is_hidden,
            in_boilerplate,
            parent.prose or tag in _PROSE_TAGS,
            in_link,
        )


def _is_boilerplate(tag: str, attrs: dict[str, str], region: int) -> bool:
    if tag in _BOILERPLATE_TAGS or attrs.get("role") in _BOILERPLATE_ROLES:
        return True
    if tag in ("html", "body"):
        return False
    # A heading's id is usually a slug of its text and does not indicate its purpose.
    names = f"{attrs.get('class', '')} {'' if tag in _PROSE_TAGS else attrs.get('id', '')}".split()
    if region == _PAGE and (
        tag == "header" or {"header", "site-header"}.intersection(names)
    ):
        return True
    return any(
        word.lower() in _BOILERPLATE_KEYWORDS
        for name in names
        if not _LAYOUT_MODIFIER.search(name)
        for word in _NAME_WORD.findall(name)
    )
