"""Parse possibly malformed HTML into text blocks and the tree of elements that contain them.

Each element gets a hash of its subtree: its tag, its text and the hashes of its children, without attributes,
which often vary from page to page. The parser is iterative, so nesting depth is unlimited.
"""

import re
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, field
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<(?:
      !--(?:-?>|.*?(?:-->|\Z))
    | [!?][^>]*+>?
    | (?P<closes>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?
    )""",
    re.VERBOSE | re.DOTALL,
)
# Python rejects integer strings with thousands of digits, and eight digits are more than any code point has.
_LONG_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*+", re.ASCII)
# Elements whose content is not markup, or is never rendered as text.
_HIDDEN_CONTENT = {
    tag: re.compile(rf"</{tag}(?:[\s/][^>]*+)?(?:>|\Z)", re.IGNORECASE)
    for tag in "script style title textarea noscript template iframe svg".split()
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_LEVEL = HEADINGS | frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
# For each start tag: the open elements it implicitly closes, unless one of the containers was opened after them.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
}


@dataclass(eq=False)
class Element:
    """An HTML element that spans the page's blocks from ``first`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    attributes: str
    parent: "Element | None"
    first: int
    end: int = 0
    digest: int = 0
    content: list[str] = field(default_factory=list)


class Block(NamedTuple):
    """The text between block-level tags, with whitespace collapsed, and its number of characters inside links."""

    text: str
    link_chars: int
    element: Element


class Page(NamedTuple):
    """The blocks in document order, and the non-empty block-level elements in post-order (children first)."""

    blocks: list[Block]
    elements: list[Element]


def fingerprint(text: str) -> int:
    """Return a signed 64-bit hash of ``text``."""
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), signed=True)


def parse_page(html: str, is_skipped: Callable[[str, str], bool]) -> Page:
    """Parse an HTML page. An inline element and its content are dropped if ``is_skipped(tag, attributes)``."""
    builder, position = _TreeBuilder(is_skipped), 0
    while markup := _MARKUP.search(html, position):
        builder.text(html[position : markup.start()])
        position = markup.end()
        closing_slash, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing_slash:
            builder.end_tag(tag)
        elif tag not in _HIDDEN_CONTENT:
            builder.start_tag(tag, attributes)
        elif not attributes.endswith("/"):
            end_tag = _HIDDEN_CONTENT[tag].search(html, position)
            position = end_tag.end() if end_tag else len(html)
    builder.text(html[position:])
    return builder.finish()


class _TreeBuilder:
    def __init__(self, is_skipped: Callable[[str, str], bool]):
        self._is_skipped = is_skipped
        self._page = Page([], [])
        self._block_element = Element("", "", None, 0)
        # The stack of open tags, the stack depths of each tag, and the depths of block-level and skipped elements.
        self._open = [""]
        self._depths = defaultdict(list, {"": [0]})
        self._block_depths = [0]
        self._skipped_depths = []
        self._pieces, self._link_chars = [], 0

    def text(self, raw: str) -> None:
        if raw and not self._skipped_depths:
            self._pieces.append(
                unescape(_LONG_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
            )
            if self._depths["a"]:
                self._link_chars += len(self._pieces[-1].strip())

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_LEVEL:
            self._end_block()
            if tag != "br" and self._block_element.tag == "p":
                self._close_from(self._block_depths[-1])
            tags_to_close, containers = _IMPLIED_END_TAGS.get(tag, ((), ()))
            if (
                tags_to_close
                and (depth := self._deepest(tags_to_close))
                and depth > self._deepest(containers)
            ):
                self._close_from(depth)
        if tag in _VOID_TAGS:
            return
        depth = len(self._open)
        self._open.append(tag)
        self._depths[tag].append(depth)
        if tag in _BLOCK_LEVEL:
            self._block_depths.append(depth)
            self._block_element = Element(
                tag, attributes, self._block_element, len(self._page.blocks)
            )
        elif self._is_skipped(tag, attributes) and not attributes.endswith("/"):
            self._skipped_depths.append(depth)

    def end_tag(self, tag: str) -> None:
        depth = self._depths[tag][-1] if self._depths[tag] else 0
        if tag in _BLOCK_LEVEL and (depth or tag in ("p", "br")):
            self._end_block()
        # An inline end tag cannot close a block that was opened inside its element.
        if depth and (tag in _BLOCK_LEVEL or depth > self._block_depths[-1]):
            self._close_from(depth)

    def finish(self) -> Page:
        self._end_block()
        self._close_from(0)
        return self._page

    def _deepest(self, tags: tuple[str, ...]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            self._page.blocks.append(
                Block(text, min(self._link_chars, len(text)), self._block_element)
            )
            self._block_element.content.append(text)
        self._pieces, self._link_chars = [], 0

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            closed_depth = self._depths[self._open.pop()].pop()
            if self._skipped_depths and self._skipped_depths[-1] == closed_depth:
                self._skipped_depths.pop()
            elif self._block_depths[-1] == closed_depth:
                self._block_depths.pop()
                self._close_block_element()

    def _close_block_element(self) -> None:
        element = self._block_element
        self._block_element, element.end = element.parent, len(self._page.blocks)
        if element.content:
            element.digest = fingerprint("\n".join([element.tag, *element.content]))
            self._page.elements.append(element)
            if element.parent:
                element.parent.content.append(f"\t{element.digest}")
