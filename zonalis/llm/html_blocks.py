"""Parse HTML into text blocks in linear time, tolerating malformed markup.

Boilerplate identifiable from the markup is removed here: menus, footers, forms, ads, comments and
so on. Unmarked boilerplate is detected later, from its repetition across pages.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# A block's zone: unmarked, inside the page's main element, or inside an article.
UNMARKED, MAIN, ARTICLE = range(3)

# Block-level elements, void elements, and elements that never contain the article.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog foot footer masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related replies reply "
    "share sharing side sidebar social sponsor sponsored subscribe toolbar topbar widget".split()
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)"
    r"|[!?][^>]*+(?:>|\Z))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_LAYOUT_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
# Maps each element to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_TAGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}
_IMPLICITLY_CLOSED_TAGS |= {
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "p": BLOCK_TAGS,
}
_MAX_LINK_DENSITY = 0.7


class Block(NamedTuple):
    """A block's whitespace-normalized text, its zone, and whether it is a top-level heading."""

    text: str
    zone: int
    is_title: bool


class _Element(NamedTuple):
    tag: str = ""
    block: str = ""
    zone: int = UNMARKED
    in_link: bool = False
    in_header: bool = False
    in_furniture: bool = False
    position: int = -1


def extract_text_blocks(html: str) -> list[Block]:
    """Return the non-empty text blocks not marked up as boilerplate, in document order.

    If no title, main or article content remains, reparse the page, treating the title's enclosing
    elements as layout wrappers rather than boilerplate.
    """
    parser = _PageParser(html, wrappers=set())
    if parser.around_title and not any(
        block.zone or block.is_title for block in parser.blocks
    ):
        parser = _PageParser(html, parser.around_title)
    return parser.blocks


class _PageParser:
    """Parse a page into ``blocks``. Elements at the ``wrappers`` offsets are never boilerplate."""

    def __init__(self, html: str, wrappers: set[int]) -> None:
        self.blocks: list[Block] = []
        self.around_title: set[int] = set()
        self._wrappers = wrappers
        self._stack = [_Element()]
        self._open = Counter()
        self._pieces: list[str] = []
        self._linked = position = 0
        for markup in _MARKUP.finditer(html):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            if markup["closing"]:
                self._end(markup["tag"].lower())
            elif markup["tag"]:
                self._start(markup["tag"].lower(), markup["attributes"], position)
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, raw_text: str) -> None:
        if raw_text and not self._stack[-1].in_furniture:
            self._pieces.append(text := _unescape_html(raw_text))
            self._linked += len(text.strip()) if self._stack[-1].in_link else 0

    def _start(self, tag: str, attributes: str, position: int) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            while tag in _IMPLICITLY_CLOSED_TAGS.get(self._stack[-1].block, ()):
                self._end(self._stack[-1].block)
        if tag == "br":
            self._add_text(" ")
        if tag not in VOID_TAGS and not attributes.endswith(('"/', "'/", " /")):
            child = _make_child_element(self._stack[-1], tag, attributes, position)
            if tag == "h1" and child.in_furniture and not self.around_title:
                self.around_title = {element.position for element in self._stack}
            is_wrapper = position in self._wrappers
            self._stack.append(
                child._replace(in_furniture=False) if is_wrapper else child
            )
            self._open[tag] += 1

    def _end(self, tag: str) -> None:
        # An inline end tag never closes a block-level element opened inside it.
        while self._open[tag] and (
            tag in BLOCK_TAGS or self._stack[-1].tag not in BLOCK_TAGS
        ):
            if self._stack[-1].tag in BLOCK_TAGS:
                self._end_block()
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def _end_block(self) -> None:
        if not self._pieces:
            return
        text = " ".join("".join(self._pieces).split())
        element = self._stack[-1]
        is_prose = (
            element.block in ("h1", "h2", "h3", "h4", "h5", "h6", "p")
            and element.zone == ARTICLE
        )
        is_menu = (
            self._linked > _MAX_LINK_DENSITY * len(text.replace(" | ", ""))
            and not is_prose
        )
        if (
            text
            and not is_menu
            and (not element.in_header or (element.zone and element.block == "h1"))
        ):
            self.blocks.append(Block(text, element.zone, element.block == "h1"))
        self._pieces, self._linked = [], 0


def _unescape_html(raw_text: str) -> str:
    """Decode character references, mapping oversized numbers to the replacement character."""
    if "&#" in raw_text:
        raw_text = re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", raw_text)
    return unescape(raw_text)


def _make_child_element(
    parent: _Element, tag: str, attributes: str, position: int
) -> _Element:
    keywords, is_hidden = (
        _parse_attributes(attributes) if tag not in ("html", "body") else (set(), False)
    )
    is_article = tag == "article" or "articlebody" in keywords
    zone = (
        ARTICLE
        if is_article
        else MAIN if tag == "main" or keywords == {"main"} else UNMARKED
    )
    is_boilerplate = (
        is_hidden
        or tag in BOILERPLATE_TAGS
        or not keywords.isdisjoint(BOILERPLATE_KEYWORDS)
    )
    is_header = tag == "header" or (
        "header" in keywords and keywords.isdisjoint(("entry", "post"))
    )
    return _Element(
        tag,
        tag if tag in BLOCK_TAGS else parent.block,
        max(zone, parent.zone),
        parent.in_link or (tag == "a" and "href" in attributes.lower()),
        is_header or (parent.in_header and not zone),
        is_boilerplate or parent.in_furniture,
        position,
    )


def _parse_attributes(attributes: str) -> tuple[set[str], bool]:
    """Return an element's class, id, role and itemprop keywords, and whether it is hidden."""
    if not attributes:
        return set(), False
    parsed = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    keyword_text = " ".join(
        parsed.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    is_hidden = "hidden" in parsed or "display:none" in parsed.get("style", "").replace(
        " ", ""
    )
    return set(re.findall("[a-z]+", _LAYOUT_CLASS.sub("", keyword_text))), is_hidden
