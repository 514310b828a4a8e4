"""Parse HTML into blocks of visible text, annotated with tag, page zone and link density."""

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from itertools import dropwhile
from typing import NamedTuple


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML element categories.
BLOCK_TAGS = _word_set(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol p pre "
    "section summary table tbody td tfoot th thead tr ul"
)
VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
NON_CONTENT_TAGS = _word_set(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video"
)
SIBLING_CLOSED_TAGS = _word_set("a dd dt li td th tr")

# Tags, ARIA roles and class/id tokens that identify boilerplate and main content.
BOILERPLATE_TAGS = _word_set("aside dialog footer header menu nav")
BOILERPLATE_NAMES = _word_set(
    "ad ads adsense advert advertisement advertising adverts alert alertdialog banner breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies "
    "copyright dialog disclaimer discussion foot footer gdpr header login masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo related replies reply "
    "search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget"
)
CONTENT_NAMES = _word_set("article content entry main post story")

# Class names such as has-sidebar or tag-social describe an element's content, not the element.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integers with thousands of digits. Eight digits already exceed the Unicode range.
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


class Zone(IntEnum):
    """Page region inferred from the markup. Higher values are more likely to be main content."""

    UNSEEN = -3
    FURNITURE = -2
    # Unlike other boilerplate, a form may wrap the whole page, including the article.
    FORM = -1
    PLAIN = 0
    MAIN = 1
    ARTICLE = 2


class Block(NamedTuple):
    """Text between two line breaks, tagged with its innermost block element."""

    text: str
    tag: str
    zone: int
    link_density: float


class _Element(NamedTuple):
    tag: str
    block_tag: str
    zone: Zone
    in_link: bool
    place: tuple[int, int]


def parse_blocks(html: str) -> list[Block]:
    """Return a page's text blocks in document order, tolerating unclosed and unmatched tags.

    Layout names such as ``content-sidebar-wrap`` can be mistaken for boilerplate. If no article or
    title remains, reparse without the class and id of the first titled article and its ancestors.
    """
    # Browsers read "<![" as the start of a comment, whereas Python's parser may raise an error.
    html = _NUMERIC_CHARREF_PATTERN.sub(r"&#\1", html).replace("<![", "<! [")
    parser = _BlockParser()
    blocks = parser.read(html)
    is_title_or_article = (
        x.zone >= (Zone.PLAIN if x.tag == "h1" else Zone.ARTICLE) for x in blocks
    )
    if parser.wrappers and not any(is_title_or_article):
        return _BlockParser(parser.wrappers).read(html)
    return blocks


def _classify_zone(
    tag: str, attributes: dict[str, str | None], parent_zone: Zone
) -> Zone:
    if parent_zone == Zone.UNSEEN or tag in NON_CONTENT_TAGS:
        return Zone.UNSEEN
    names = {tag} & BOILERPLATE_TAGS
    if attributes and tag not in ("html", "body"):
        if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        ):
            return Zone.UNSEEN
        attr_text = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role")
        )
        names.update(
            map(
                str.lower,
                _NAME_PART_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", attr_text)),
            )
        )
    if tag == "main" or attributes.get("role") == "main":
        return max(parent_zone, Zone.MAIN)
    if parent_zone == Zone.ARTICLE:
        # A header inside an article contains its title, so it is not boilerplate.
        names.discard("header")
    if (
        parent_zone == Zone.FURNITURE
        or names & BOILERPLATE_NAMES
        or names & BOILERPLATE_TAGS
    ):
        return Zone.FURNITURE
    if tag == "form":
        return Zone.FORM if parent_zone == Zone.PLAIN else Zone.FURNITURE
    if tag == "article":
        return Zone.ARTICLE
    return (
        max(parent_zone, Zone.MAIN)
        if tag in BLOCK_TAGS and names & CONTENT_NAMES
        else parent_zone
    )


class _BlockParser(HTMLParser):
    """HTML parser that collects text blocks.

    ``wrappers`` holds the source positions of the first titled article and its ancestors.
    """

    def __init__(self, wrappers: frozenset[tuple[int, int]] = frozenset()) -> None:
        super().__init__()
        self.wrappers = wrappers
        self.blocks: list[Block] = []
        self._open = [_Element("", "", Zone.PLAIN, False, (0, 0))]
        self._open_tags: Counter[str] = Counter()
        self._container = self._open[0]
        self._parts: list[str] = []
        self._link_chars = 0

    def read(self, html: str) -> list[Block]:
        """Parse a complete page and return its blocks."""
        self.feed(html)
        self.close()
        self.end_block()
        return self.blocks

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and tag != "br" and self._open[-1].block_tag == "p":
            self._close("p")
        is_block = tag in BLOCK_TAGS and self._open[-1].zone != Zone.UNSEEN
        if tag in SIBLING_CLOSED_TAGS and tag in (
            self._open[-1].tag,
            self._open[-1].block_tag,
        ):
            self._close(tag)
        if tag == "h1" and self._open_tags["article"] and not self.wrappers:
            ancestors = dropwhile(
                lambda element: element.tag != "article", reversed(self._open)
            )
            self.wrappers = frozenset(element.place for element in ancestors)
        if tag not in VOID_TAGS:
            parent, position = self._open[-1], self.getpos()
            attributes = dict(attrs)
            if position in self.wrappers:
                attributes |= {"class": None, "id": None}
            zone = _classify_zone(tag, attributes, parent.zone)
            in_link = parent.in_link or (tag == "a" and "href" in attributes)
            block_tag = tag if is_block or tag in NON_CONTENT_TAGS else parent.block_tag
            self._open.append(_Element(tag, block_tag, zone, in_link, position))
            self._open_tags[tag] += 1
        if is_block:
            self.end_block()

    def handle_endtag(self, tag: str) -> None:
        self._close(tag)
        if tag in BLOCK_TAGS and self._open[-1].zone != Zone.UNSEEN:
            self.end_block()

    def handle_data(self, data: str) -> None:
        current = self._open[-1]
        # Skip inline boilerplate, such as an ad in a span.
        if current.zone != Zone.UNSEEN and current.zone >= self._container.zone:
            self._parts.append(data)
            if current.in_link:
                self._link_chars += sum(map(len, data.split()))

    def end_block(self) -> None:
        """Flush the current block and start a new one in the innermost open element."""
        if words := "".join(self._parts).split():
            text = " ".join(words)
            link_density = self._link_chars / (len(text) - len(words) + 1)
            tag = self._container.block_tag
            zone = self._container.zone
            self.blocks.append(Block(text, tag, int(zone), link_density))
        self._container, self._parts, self._link_chars = self._open[-1], [], 0

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element, if any, along with its open descendants."""
        remaining = self._open_tags[tag] - 1
        while 0 <= remaining < self._open_tags[tag]:
            self._open_tags[self._open.pop().tag] -= 1
