"""Parse the visible text of web pages into trees of block elements, tolerating unclosed and unmatched tags.

Inline markup is recorded only as counts. A block with only inline content becomes a leaf holding that text; text
next to nested blocks becomes a separate leaf, and blocks with no text are dropped.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Keywords in tag names and in class, id and role attributes that commonly indicate an element's semantic role.
ROLE_KEYWORDS = {
    "content": "article main content post entry story prose text",
    "menu": "nav menu navbar navigation breadcrumb breadcrumbs pagination pager toolbar topbar skip",
    "header": "header masthead banner logo brand",
    "footer": "footer foot copyright legal contentinfo colophon imprint",
    "sidebar": "aside sidebar side widget rail complementary related recommended popular trending teaser",
    "notice": "dialog notice cookie cookies consent gdpr alert modal popup overlay disclaimer notification",
    "advert": "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion",
    "form": "form search login signup subscribe newsletter",
    "comments": "comment comments reply replies respond responses discussion feedback",
    "meta": "share sharing social follow tags byline meta",
}
ROLE_BITS = {role: 1 << index for index, role in enumerate(ROLE_KEYWORDS)}
BOILERPLATE_BITS = sum(ROLE_BITS.values()) - ROLE_BITS["content"]
TEXT_TAG = "#text"

_KEYWORD_BITS = {
    word: ROLE_BITS[role]
    for role, words in ROLE_KEYWORDS.items()
    for word in words.split()
}
_ROLE_ATTRIBUTES = {"class", "id", "role", "itemprop", "aria-label"}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCK_TAGS = _HEADING_TAGS | set(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup hr legend li main menu nav ol p pre search section summary table td th tr ul""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_FORM_CONTROL_TAGS = {"button", "input", "label", "select", "textarea"}
_DOCUMENT_TAGS = {"html", "head", "body"}
# The open blocks that each start tag implicitly closes. Any block start tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "p": _HEADING_TAGS,
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}
# An inline end tag is treated as unmatched if its element is not within this many entries of the top of the stack.
_MAX_INLINE_SEARCH_DEPTH = 64
_ATTRIBUTE_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MARKUP_START = re.compile(r"<[A-Za-z/!?]")
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass
class Node:
    """A block node. Nodes are stored in document order, so a subtree spans from its root's index up to ``end``."""

    tag: str
    parent: int
    name: str = ""
    roles: int = 0
    end: int = 0
    text: str = ""
    link_chars: int = 0
    furniture_chars: int = (
        0  # Characters inside inline elements with a boilerplate role, such as menus or adverts.
    )
    elements: int = 1
    controls: int = 0


class Page(NamedTuple):
    title: str
    nodes: list[Node]


class _OpenElement(NamedTuple):
    tag: str
    block: int  # Node index of this element, or of its nearest enclosing block.
    block_depth: int  # Stack index of that block.
    is_hidden: bool
    is_furniture: bool


def parse_page(html: str | None) -> Page:
    """Parse HTML into a block tree. The first node is the root, which exists even for null or empty input."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHAR_REF.sub("\ufffd", html or "").removeprefix("\ufeff"))
    return parser.finish()


def _parse_role_bits(name: str) -> int:
    return sum(
        {_KEYWORD_BITS.get(word.lower(), 0) for word in _ATTRIBUTE_WORD.findall(name)}
    )


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self._nodes = [Node("body", parent=0)]
        self._stack = [_OpenElement("body", 0, 0, False, False)]
        self._open_tags = Counter()
        self._title = ""
        self._in_link = False
        self._pieces: list[str] = []
        self._link_chars = self._furniture_chars = 0

    def finish(self) -> Page:
        # Discard an unterminated tag or comment, as browsers do. Reparsing it as text would take quadratic time.
        if not _MARKUP_START.match(self.rawdata):
            self.close()
        self._close_from(0)
        return Page(" ".join(self._title.split()), self._nodes)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        return self.parse_bogus_comment(start, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        name, is_hidden = tag, tag in _SKIPPED_TAGS
        for key, value in attrs:
            if key in _ROLE_ATTRIBUTES:
                name = f"{name} {value}"
            elif key == "hidden" or (
                key == "style" and _HIDDEN_STYLE.search(value or "")
            ):
                is_hidden = True
            elif key == "href" and tag == "a":
                self._in_link = True
        is_block = tag in _BLOCK_TAGS or "-" in tag
        if is_block:
            self._end_implied(tag)

        top = self._stack[-1]
        is_hidden |= top.is_hidden
        roles = _KEYWORD_BITS.get(tag, 0) if name.isalnum() else _parse_role_bits(name)
        if is_block and not is_hidden:
            self._end_text(top.block)
            self._nodes.append(Node(tag, top.block, name, roles))
            element = _OpenElement(
                tag, len(self._nodes) - 1, len(self._stack), False, False
            )
        else:
            self._nodes[top.block].elements += 1
            self._nodes[top.block].controls += tag in _FORM_CONTROL_TAGS
            depth = (
                len(self._stack)
                if is_block or tag in _SKIPPED_TAGS
                else top.block_depth
            )
            element = _OpenElement(
                tag,
                top.block,
                depth,
                is_hidden,
                top.is_furniture or roles & BOILERPLATE_BITS > 0,
            )
        self._stack.append(element)
        self._open_tags[tag] += 1
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            self._close_from(len(self._stack) - 1)

    def handle_endtag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if not self._open_tags[tag]:
            if tag in ("p", "br"):
                self.handle_data(" ")
            return
        # An inline end tag doesn't close blocks that were opened inside its element.
        is_inline = not (tag in _BLOCK_TAGS or tag in _SKIPPED_TAGS or "-" in tag)
        stop_depth = (
            max(
                self._stack[-1].block_depth, len(self._stack) - _MAX_INLINE_SEARCH_DEPTH
            )
            if is_inline
            else 0
        )
        for depth in range(len(self._stack) - 1, stop_depth, -1):
            if self._stack[depth].tag == tag:
                self._close_from(depth)
                return

    def handle_data(self, data: str) -> None:
        top = self._stack[-1]
        if not top.is_hidden:
            self._pieces.append(data)
            if self._in_link or top.is_furniture:
                n_chars = len(" ".join(data.split()))
                self._link_chars += self._in_link * n_chars
                self._furniture_chars += top.is_furniture * n_chars
        elif top.tag == "title" and not self._title:
            self._title = data

    def _end_implied(self, tag: str) -> None:
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while (
            block := self._stack[self._stack[-1].block_depth]
        ).tag == "p" or block.tag in tags_to_close:
            self._close_from(block.block_depth)

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            element = self._stack.pop()
            self._open_tags[element.tag] -= 1
            self._in_link &= element.tag != "a"
            if element.block_depth == len(self._stack) and not element.is_hidden:
                self._close_block(element.block)

    def _close_block(self, node_index: int) -> None:
        node = self._nodes[node_index]
        self._end_text(node_index, is_whole_block=node_index == len(self._nodes) - 1)
        node.end = len(self._nodes)
        if node_index and node.end == node_index + 1 and not node.text:
            self._nodes.pop()
            self._nodes[node.parent].elements += node.elements
            self._nodes[node.parent].controls += node.controls

    def _end_text(self, node_index: int, is_whole_block: bool = False) -> None:
        if text := " ".join("".join(self._pieces).split()):
            if not is_whole_block:
                self._nodes.append(Node(TEXT_TAG, node_index, end=len(self._nodes) + 1))
            leaf = self._nodes[-1]
            leaf.text, leaf.link_chars, leaf.furniture_chars = (
                text,
                self._link_chars,
                self._furniture_chars,
            )
        self._pieces.clear()
        self._link_chars = self._furniture_chars = 0
