"""Parse web pages into trees of block elements whose leaves are blocks of visible text."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

# HTML elements grouped by role.
TEXT_TAGS = "p pre address figcaption caption summary legend"
HEADING_TAGS = "h1 h2 h3 h4 h5 h6"
ITEM_TAGS = "li dt dd td th"
LIST_TAGS = "ul ol dl menu table thead tbody tfoot tr"
CONTAINER_TAGS = "div section article main header footer nav aside form fieldset blockquote figure details dialog center"
IGNORED_TAGS = "script style title template noscript svg canvas iframe object audio video select textarea button"
VOID_TAGS = "area base br col embed hr img input link meta param source track wbr"
CONTROL_TAGS = "input select textarea button"

# Keywords in tag names, classes, ids and roles that indicate boilerplate or article content.
BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager toolbar topbar skip"
    " header masthead banner footer foot contentinfo copyright legal colophon"
    " aside sidebar side rail complementary widget widgets related recommended popular trending teaser tags"
    " notice alert cookie cookies consent gdpr popup modal overlay dialog paywall disclaimer"
    " ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion"
    " form search login signup subscribe newsletter share sharing social"
    " comment comments reply replies respond responses discussion disqus".split()
)
ARTICLE_WORDS = frozenset(
    "article main content entry post story body text prose".split()
)
ARTICLE_HINT, FURNITURE_HINT = 1, 2

PAGE, TEXT = "#page", "#text"
BLOCK_TAGS = frozenset(
    " ".join([TEXT_TAGS, HEADING_TAGS, ITEM_TAGS, LIST_TAGS, CONTAINER_TAGS]).split()
)

_UNSEEN, _VOID, _CONTROLS = (
    frozenset(tags.split()) for tags in (IGNORED_TAGS, VOID_TAGS, CONTROL_TAGS)
)
_HEADINGS = frozenset(HEADING_TAGS.split())
_BOXES = frozenset(CONTAINER_TAGS.split())
# Maps a start tag to the open elements it implicitly closes. Every block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS |= {"tr": ("td", "th", "tr")} | {
    heading: _HEADINGS for heading in _HEADINGS
}
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as has-sidebar, tag-social or ad-free do not describe the element's own role.
_QUALIFIER_RE = re.compile(
    r"\b(?:(?:has|with|without|no|tag|category)-\S+|[a-z]+-free\b)"
)
_OVERLONG_CHARREF_RE = re.compile("&#[0-9]{100,};?")


class FlatDom(HTMLParser):
    """HTML parser that stores the nodes of all added pages as parallel lists in document order.

    Each subtree is a contiguous range of nodes. Inline markup is flattened, hidden elements are skipped, and
    missing or unmatched end tags are tolerated.
    """

    def __init__(self) -> None:
        super().__init__()
        self.tags: list[str] = []
        self.names: list[tuple[str, ...]] = []
        self.hints: list[int] = []
        self.parents: list[int] = []
        self.depths: list[int] = []
        self.texts: dict[int, str] = {}
        self.link_chars: dict[int, int] = {}
        self.with_controls: list[int] = []
        self.ends: list[int] = []

    def add_page(self, html: str) -> None:
        """Parse a complete page into a tree rooted at a new ``#page`` node."""
        self.reset()
        self._open, self._open_tags = [], Counter()
        self._pending, self._pending_link_chars = [], 0
        self._link_level = self._hidden_level = None
        self._push(PAGE, self._add_node(PAGE))
        # HTMLParser raises on unknown marked sections (which browsers treat as comments) and on overlong
        # numeric character references, so sanitize both.
        self.feed(
            _OVERLONG_CHARREF_RE.sub(
                "\ufffd", html.removeprefix("\ufeff").replace("<![", "<! [")
            )
        )
        self.close()
        while self._open:
            self._pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """Open a node for a block element, or start skipping a hidden or ignored element."""
        if tag in BLOCK_TAGS:
            while (
                current_tag := self._open[-1][0]
            ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
        if self._hidden_level is not None:
            if tag not in _VOID:
                self._push(tag, None)
            return
        if tag in _CONTROLS:
            self.with_controls.append(self._open[-1][1])
        name_tokens, is_hidden = _parse_attributes(attrs) if attrs else ((), False)
        if tag in _VOID or tag in ("html", "head", "body"):
            if tag in ("br", "hr"):
                self._end_block()
        elif is_hidden or tag in _UNSEEN:
            self._hidden_level = len(self._open)
            self._push(tag, None)
        elif tag in BLOCK_TAGS or (
            _content_hint(tag, name_tokens) & FURNITURE_HINT and self._between_blocks()
        ):
            self._end_block()
            self._push(
                tag, self._add_node(tag if tag in BLOCK_TAGS else "div", name_tokens)
            )
        if tag == "a" and any(name == "href" for name, _ in attrs):
            self._link_level = len(self._open)

    def handle_endtag(self, tag: str) -> None:
        """Close an element and any unclosed descendants."""
        if tag == "a":
            self._link_level = None
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag == "p" and self._hidden_level is None:
            self._end_block()

    def handle_data(self, data: str) -> None:
        """Buffer visible text. Character references are already decoded."""
        if self._hidden_level is None:
            self._pending.append(data)
            if self._link_level is not None:
                self._pending_link_chars += len(data.strip())

    def _between_blocks(self) -> bool:
        return (len(self._open) == 1 or self._open[-1][0] in _BOXES) and not any(
            map(str.strip, self._pending)
        )

    def _add_node(self, tag: str, name_tokens: tuple[str, ...] = ()) -> int:
        self.tags.append(tag)
        self.names.append(name_tokens)
        self.hints.append(0 if tag == TEXT else _content_hint(tag, name_tokens))
        self.parents.append(self._open[-1][1] if self._open else -1)
        self.depths.append(len(self._open))
        self.ends.append(len(self.tags))
        return len(self.tags) - 1

    def _end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                node = self._add_node(TEXT)
                self.texts[node], self.link_chars[node] = text, min(
                    self._pending_link_chars, len(text)
                )
            self._pending, self._pending_link_chars = [], 0

    def _push(self, tag: str, node: int | None) -> None:
        self._open.append((tag, node))
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        tag, node = self._open[-1]
        if node is not None:
            self._end_block()
            self.ends[node] = len(self.tags)
        self._open.pop()
        self._open_tags[tag] -= 1
        if self._hidden_level == len(self._open):
            self._hidden_level = None
        if self._link_level is not None and self._link_level > len(self._open):
            self._link_level = None
        return tag


def _parse_attributes(
    attrs: list[tuple[str, str | None]],
) -> tuple[tuple[str, ...], bool]:
    """Return the tokens in an element's class, id, role and itemprop attributes, and whether it is hidden."""
    name_tokens, is_hidden = (), False
    for name, value in attrs:
        if name in ("class", "id", "role", "itemprop") and value:
            name_tokens += tuple(
                word.lower()
                for word in _NAME_WORD_RE.findall(_QUALIFIER_RE.sub("", value))
            )
        elif name == "hidden" or (
            name == "style" and value and _HIDDEN_STYLE_RE.search(value)
        ):
            is_hidden = True
    return name_tokens, is_hidden


def _content_hint(tag: str, name_tokens: tuple[str, ...]) -> int:
    words = {tag, *name_tokens}
    return ARTICLE_HINT * bool(words & ARTICLE_WORDS) + FURNITURE_HINT * bool(
        words & BOILERPLATE_WORDS
    )
