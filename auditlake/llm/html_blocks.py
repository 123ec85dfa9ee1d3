"""Parse an HTML page into text blocks and the element tree that contains them."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# HTML tag categories.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i img ins kbd label mark nobr q rp rt"
    " ruby s samp small span strike strong sub sup svg time tt u var wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer header menu nav object select svg template video".split()
)
#: Maps a start tag to the open elements it implicitly closes, where HTML makes their end tags optional.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in class, id and role attributes that mark an element as boilerplate or content.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"\b(?:ads?|adsense|adverti?s?\w*|alert|banner|breadcrumbs?|comments?|commentlist|complementary|consent"
    r"|contentinfo|cookies?|copyright|dialog|discussion|disqus|foot|footer|gdpr|header|masthead|menu\w*|modal"
    r"|nav|navbar|navigation|newsletter|notices?|pager|pagination|popup|promo\w*|related|replies|reply|share"
    r"|sharing|side|sidebar|social|sponsor\w*|subscribe|toolbar|topbar|widgets?)\b"
)
_CONTENT_NAME_PATTERN = re.compile(
    r"\b(?:article|blog|body|content|entry|main|post|story|text)\b"
)
_LAYOUT_NAME_PATTERN = re.compile(r"\b(?:and|layout|page)\b")
_STATE_CLASS_PATTERN = re.compile(r"\b(?:has|with|without|no|category|tag)[-_]\S+")

_ATTRIBUTE_LIST_PATTERN = (
    r"""((?:[^<>=]+(?![^<>=])|=\s*"[^"]*"|=\s*'[^']*'|=(?!\s*["']))*|[^<>]*)"""
)
_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^<>]*>"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s>])(?![^<>]*/>).*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/<>]*)(?![^\s/<>]){_ATTRIBUTE_LIST_PATTERN}(?:>|\Z)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

#: Hints derived from an element's tag and attributes. FURNITURE is a boilerplate tag or a hidden element.
#: UNLIKELY matches a boilerplate keyword. SUSPECT looks like boilerplate but may wrap the whole page:
#: a form, or an element that matches both a boilerplate keyword and a content or layout keyword.
FURNITURE, UNLIKELY, SUSPECT, PLAIN, CONTENT = range(5)


class Element(NamedTuple):
    """A node in the element tree. ``parent`` indexes an earlier element in the list; index 0 is the page root."""

    parent: int
    tag: str
    hint: int


class Block(NamedTuple):
    """Whitespace-normalized text between block-level tags. ``element`` indexes the enclosing element."""

    element: int
    text: str
    link_chars: int


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Parse a page into its block-level elements and text blocks, both in document order.

    Comments, scripts, styles, and hidden or boilerplate inline elements are skipped. An end tag also
    closes any unclosed descendants of its element, and unmatched end tags are ignored.
    """
    parser = _PageParser()
    parts = _MARKUP_PATTERN.split(html)
    parser.text(parts[0])
    for closing_slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing_slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if text:
            parser.text(text)
    parser.end_block()
    return parser.elements, parser.blocks


class _OpenElement(NamedTuple):
    tag: str
    element: int
    linked: bool
    muted: bool


class _PageParser:
    def __init__(self) -> None:
        self.elements = [Element(-1, "", PLAIN)]
        self.blocks: list[Block] = []
        self._stack = [_OpenElement("", 0, False, False)]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or attributes.endswith("/") and tag != "a":
            if tag not in _INLINE_TAGS:
                self.end_block()
            return
        hint = _classify_element(tag, attributes)
        if tag in _INLINE_TAGS:
            top = self._stack[-1]
            open_element = _OpenElement(
                tag,
                top.element,
                top.linked or tag == "a",
                top.muted or hint == FURNITURE,
            )
        else:
            self.end_block()
            while (current_tag := self.elements[self._stack[-1].element].tag) in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self.end(current_tag)
            top = self._stack[-1]
            open_element = _OpenElement(tag, len(self.elements), top.linked, top.muted)
            self.elements.append(Element(top.element, tag, hint))
        self._stack.append(open_element)
        self._open[tag] += 1

    def end(self, tag: str) -> None:
        if tag not in _INLINE_TAGS:
            self.end_block()
        while self._open[tag] and (
            tag not in _INLINE_TAGS or self._stack[-1].tag in _INLINE_TAGS
        ):
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def text(self, raw_text: str) -> None:
        top = self._stack[-1]
        if not top.muted:
            self._pieces.append(text := unescape(raw_text))
            if top.linked:
                self._link_chars += len(" ".join(text.split()))

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(self._stack[-1].element, text, self._link_chars)
                )
            self._pieces, self._link_chars = [], 0


def _classify_element(tag: str, attributes: str) -> int:
    if tag in _BOILERPLATE_TAGS:
        return FURNITURE
    keywords = ""
    if attributes and tag not in ("html", "body"):
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        if (
            "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
        ):
            return FURNITURE
        if tag not in _INLINE_TAGS:
            keywords = _STATE_CLASS_PATTERN.sub(
                "", " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
            )
            keywords = re.sub(r"[\d_]|(?<=[a-z])(?=[A-Z])", " ", keywords).lower()
    if _BOILERPLATE_NAME_PATTERN.search(keywords):
        return (
            SUSPECT
            if _CONTENT_NAME_PATTERN.search(keywords)
            or _LAYOUT_NAME_PATTERN.search(keywords)
            else UNLIKELY
        )
    if tag == "form":
        return SUSPECT
    return (
        CONTENT
        if tag in ("article", "main") or _CONTENT_NAME_PATTERN.search(keywords)
        else PLAIN
    )
