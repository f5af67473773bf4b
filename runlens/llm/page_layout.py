"""Extract the article blocks from a parsed page.

The host's templates are removed first. Boilerplate that frequency counts cannot detect, such as reader comments,
a new advert or anything on a single-page host, is then identified by its markup.
"""

import re
from collections import Counter
from collections.abc import Container, Iterable
from itertools import accumulate

from runlens.llm.html_tree import HEADINGS, Block, Element, Page, parse_page

_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select".split()
)
# Words in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog disclaimer footer header login masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split()
)
_BOILERPLATE_HINT_ATTRIBUTES = re.compile("class|hidden|id|role|style", re.IGNORECASE)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""")
_NAME_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z0-9]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def parse(html: str) -> Page:
    """Parse a page, skipping inline boilerplate such as buttons."""
    return parse_page(html, _is_boilerplate)


def extract_content_text(page: Page) -> str:
    """Return all non-boilerplate text, which is identical for copies of a page with different menus or adverts."""
    drop_mask = _block_mask(page, _find_boilerplate(page))
    return "\n".join(
        block.text
        for block, is_dropped in zip(page.blocks, drop_mask, strict=True)
        if not is_dropped
    )


def extract_article_text(
    page: Page, recurring: Container[int], site_wide: Container[int]
) -> tuple[str, int]:
    """Return the article's blocks joined by newlines, and the number of template blocks removed.

    Subtrees whose hash is in ``site_wide`` are removed everywhere. Those only in ``recurring`` are removed just
    outside the article body, because several articles may quote the same paragraph.
    """
    templates = [element for element in page.elements if element.digest in site_wide]
    boilerplate = _find_boilerplate(page)
    body, is_explicit = _find_article_body(
        page, _block_mask(page, templates + boilerplate)
    )
    body_range = range(body.first, body.end) if body else range(0)
    templates += [
        element
        for element in page.elements
        if element.digest in recurring
        and (element.end <= body_range.start or element.first >= body_range.stop)
    ]
    drop_mask = _block_mask(page, templates + boilerplate)
    article_texts = (
        block.text
        for index, block in enumerate(page.blocks)
        if not drop_mask[index]
        and (
            index in body_range
            if is_explicit
            else _is_prose(block, index in body_range)
        )
    )
    return "\n".join(article_texts), sum(_block_mask(page, templates))


def _is_prose(block: Block, in_body: bool) -> bool:
    """Return whether a block is prose rather than a link list entry. Used for pages without article markup."""
    return 2 * block.link_chars <= len(block.text) or block.element.tag in (
        ("h1", "p") if in_body else ("h1",)
    )


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE.findall(raw_attributes)
    }


def _is_boilerplate(tag: str, written_attributes: str) -> bool:
    if tag in _BOILERPLATE_TAGS:
        return True
    if (
        not _BOILERPLATE_HINT_ATTRIBUTES.search(written_attributes)
        or tag in ("html", "body", "main")
        or tag in HEADINGS
    ):
        return False
    attributes = _parse_attributes(written_attributes)
    names = " ".join(
        attributes[name] for name in ("class", "id", "role") if name in attributes
    )
    return (
        "hidden" in attributes
        or _INVISIBLE.search(attributes.get("style", "")) is not None
        or any(
            word.lower().rstrip("0123456789") in _BOILERPLATE_WORDS
            for word in _NAME_WORDS.findall(names)
        )
    )


def _find_boilerplate(page: Page) -> list[Element]:
    """Return the boilerplate elements, excluding the article's own header and wrappers around the article."""
    char_offsets = [0, *accumulate(len(block.text) for block in page.blocks)]
    is_landmark = [False] * len(page.blocks)
    for element in page.elements:
        is_landmark[element.first] |= element.tag in ("h1", "main")
    landmark_cumsum = [0, *accumulate(is_landmark)]

    def belongs_to_article(element: Element) -> bool:
        has_most_text = (
            2 * (char_offsets[element.end] - char_offsets[element.first])
            > char_offsets[-1]
        )
        is_wrapper = element.tag == "article" or (
            has_most_text and element.tag in ("div", "form", "section")
        )
        is_title = element.parent.tag == "article" and element.tag in ("header", "div")
        return landmark_cumsum[element.end] > landmark_cumsum[element.first] and (
            is_wrapper or is_title
        )

    candidates = (
        element
        for element in page.elements
        if _is_boilerplate(element.tag, element.attributes)
    )
    return [element for element in candidates if not belongs_to_article(element)]


def _find_article_body(
    page: Page, drop_mask: list[bool]
) -> tuple[Element | None, bool]:
    """Return the element containing the article, and whether the markup identifies it explicitly.

    Prefers the largest article element, then the main element, then the parent element with the most prose.
    """
    sizes = [
        0 if drop else len(text) - n_link
        for (text, n_link, _), drop in zip(page.blocks, drop_mask, strict=True)
    ]
    prose_offsets = [0, *accumulate(sizes)]

    def prose_size(element: Element) -> int:
        return prose_offsets[element.end] - prose_offsets[element.first]

    def is_main(element: Element) -> bool:
        role = (
            _parse_attributes(element.attributes).get("role")
            if element.attributes
            else None
        )
        return "main" in (element.tag, role)

    main = max(filter(is_main, page.elements), key=prose_size, default=None)
    article = max(
        (element for element in page.elements if element.tag == "article"),
        key=prose_size,
        default=None,
    )
    # An article that is much smaller than the main element is a teaser for another page.
    if (
        article
        and prose_size(article)
        and (not main or 4 * prose_size(article) >= prose_size(main))
    ):
        return article, True
    if main and prose_size(main):
        return main, True

    totals = Counter()
    for (_, _, element), n_chars in zip(page.blocks, sizes, strict=True):
        is_paragraph = element.end - element.first == 1 and element.parent
        totals[element.parent if is_paragraph else element] += n_chars
    return (totals.most_common(1)[0][0] if prose_offsets[-1] else None), False


def _block_mask(page: Page, elements: Iterable[Element]) -> list[bool]:
    """Return a boolean mask of the blocks inside any of the ``elements``."""
    depth_deltas = [0] * (len(page.blocks) + 1)
    for element in elements:
        depth_deltas[element.first] += 1
        depth_deltas[element.end] -= 1
    return [depth > 0 for depth in accumulate(depth_deltas[:-1])]
