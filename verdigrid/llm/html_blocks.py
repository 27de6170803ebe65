"""Split an HTML page into leaf text blocks, each with hashed features of its tag path."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

PATH_BITS = 256

CONTENT, FURNITURE = "content", "furniture"
_SIBLING_TOKEN = "follows a sibling"

# Block-level elements, void elements, and elements whose content is not rendered as page text.
_BLOCK_TAGS = set(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = set(
    """audio button canvas datalist iframe noscript object script select style svg template textarea
    title video""".split()
)
# Maps a start tag to the tags it implicitly closes when they are the innermost open block.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class/id/role keywords that mark an element as boilerplate or main content.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_BOILERPLATE_WORDS = set(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disqus foot footer header
    login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    related replies reply search share sharing side sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
_CONTENT_TAGS = {"article", "main"}
_CONTENT_WORDS = {"article", "content", "entry", "main", "post", "story"}


@dataclass(frozen=True)
class Block:
    """A run of text between block boundaries."""

    text: str
    path: int
    """Bitmask of the ancestor tags, attribute keywords, role and position in the DOM."""
    role: str | None
    """``CONTENT`` or ``FURNITURE`` (boilerplate) if the markup indicates either, else ``None``."""
    linked: float
    """Link density: the fraction of characters that are inside links."""


def path_bit(token: str) -> int:
    """Hash a token to its bit in the tag path bitmask. A few tokens have reserved bits."""
    reserved = {CONTENT: 0, FURNITURE: 1, _SIBLING_TOKEN: 2}
    return 1 << reserved.get(token, 3 + zlib.crc32(token.encode()) % (PATH_BITS - 3))


def extract_text_blocks(html: str) -> list[Block]:
    """Return visible text blocks in page order, with entities decoded and whitespace collapsed."""
    parser = _PageParser()
    parser.feed(html)
    if parser.rawdata.startswith("<") and len(parser.rawdata) > 1:
        parser.rawdata = ""  # The page was truncated inside a tag or a comment.
    parser.close()
    parser.end_block()

    for element in parser.elements:
        parent = element.parent
        element.path |= parent.path
        if element.role == FURNITURE and element.holds_article:
            element.role = None
        if parent.role == FURNITURE or element.role is None:
            element.role = parent.role
    containers = [pieces[0][1].box for pieces in parser.blocks]
    return list(map(_build_block, parser.blocks, containers, [None, *containers]))


class _Element:
    """A DOM node. ``box`` and ``content`` are its nearest block and content ancestor-or-self."""

    __slots__ = "tag parent box content path role unseen linked holds_article".split()

    def __init__(self, tag: str = "", parent: _Element | None = None):
        self.tag = tag
        self.parent = parent
        self.path = 0
        self.role = None
        self.box = self if parent is None or tag in _BLOCK_TAGS else parent.box
        self.unseen = self.linked = self.holds_article = False
        self.content: _Element | None = None


def _build_block(
    pieces: list[tuple[str, _Element]], box: _Element, previous: _Element | None
) -> Block:
    """Build a block from text fragments, deriving its path and role from the non-blank ones."""
    text = "".join([fragment for fragment, _ in pieces])
    path, roles, link_chars = -1, set(), 0
    for fragment, element in pieces:
        if not fragment.isspace():
            path &= element.path
            roles.add(element.role)
            link_chars += len(fragment) * element.linked
    role = CONTENT if CONTENT in roles else None if None in roles else FURNITURE
    path |= path_bit(role) if role else 0
    path |= path_bit(f"{box.parent.tag if box.parent else ''}>{box.tag}")
    if previous and previous.parent is box.parent:
        path |= path_bit(_SIBLING_TOKEN)
    return Block(" ".join(text.split()), path, role, link_chars / len(text))


class _PageParser(HTMLParser):
    """An HTML parser that tracks open elements and tolerates missing or unmatched end tags."""

    def __init__(self):
        super().__init__()
        self.current = _Element()
        self.elements: list[_Element] = []
        self.blocks: list[list[tuple[str, _Element]]] = []
        self._pieces: list[tuple[str, _Element]] = []
        self._open: Counter[str] = Counter()
        self._open_blocks = [""]

    def end_block(self) -> None:
        if self._pieces:
            self.blocks.append(self._pieces)
            self._pieces = []

    def handle_data(self, data: str) -> None:
        if data and not self.current.unseen and (self._pieces or not data.isspace()):
            self._pieces.append((data, self.current))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            if tag != "br" and self._open_blocks[-1] == "p":
                self.handle_endtag("p")
            while self._open_blocks[-1] in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self.handle_endtag(self._open_blocks[-1])
            if not self.current.unseen:
                self.end_block()
        if tag not in _VOID_TAGS:
            self.current = _create_element(tag, dict(attrs), self.current)
            self.elements.append(self.current)
            self._open[tag] += 1
            if tag in _BLOCK_TAGS or tag in _INVISIBLE_TAGS:
                self._open_blocks.append(tag)

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self._open[tag]:
            closed_tag = self.current.tag
            hidden = self.current.unseen
            self.current = self.current.parent
            self._open[closed_tag] -= 1
            if closed_tag in _BLOCK_TAGS or closed_tag in _INVISIBLE_TAGS:
                self._open_blocks.pop()
                if not hidden:
                    self.end_block()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class fails on unknown keywords."""
        return self.parse_bogus_comment(i)


def _create_element(
    tag: str, attributes: dict[str, str | None], parent: _Element
) -> _Element:
    element = _Element(tag, parent)
    words = set()
    hidden = False
    element.path = path_bit(f"<{tag}")
    if attributes:
        attr_text = " ".join(
            [attributes.get(name) or "" for name in ("class", "id", "role")]
        )
        words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", attr_text)}
        for word in words:
            element.path |= path_bit(f".{word}")
        style = (attributes.get("style") or "").replace(" ", "").lower()
        hidden = (
            "hidden" in attributes
            or "display:none" in style
            or "visibility:hidden" in style
        )
    if tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS:
        element.role = FURNITURE
    elif tag in _CONTENT_TAGS or words & _CONTENT_WORDS:
        element.role = CONTENT
    if tag in ("html", "body"):
        element.role = None
    element.unseen = parent.unseen or hidden or tag in _INVISIBLE_TAGS
    element.linked = parent.linked or tag == "a"
    element.content = element if element.role == CONTENT else parent.content

    # Ancestors of <main>, or of content with an <h1>, are never boilerplate, even if marked so.
    ancestor = {"main": element, "h1": element.content}.get(tag)
    while ancestor and not ancestor.holds_article:
        ancestor.holds_article, ancestor = True, ancestor.parent
    return element
