"""Parse a page into a tree of block-level elements and their text, using `html.parser`."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Standard HTML tags, grouped by how they affect text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
TABLE_HEADER_TAGS = frozenset("th thead tr".split())
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe menu nav noscript object script select style "
    "svg template textarea title video".split()
)
# Start tag -> (open tags it implicitly closes, scope boundaries that stop the search for them).
IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# Words in `class`, `id` and `role` attributes that indicate boilerplate or article content.
BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising alert alertdialog banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog discussion foot footer gdpr header login masthead menu menubar modal nav navbar "
    "navigation newsletter notice notices pager pagination popup promo related replies reply "
    "search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
ARTICLE_WORDS = frozenset("article entry post story".split())
CONTENT_WORDS = ARTICLE_WORDS | {"content", "main"}
# Classes like "has-comments" or "tag-social" describe an element's features or topic, not its role.
DESCRIPTIVE_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*"
)
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """A block-level element. `suspect` is set if its tag or attributes suggest boilerplate."""

    tag: str
    parent: Element | None
    names: frozenset[str] = frozenset()
    suspect: bool = False
    excluded: bool = False
    chars: int = 0
    link_chars: int = 0

    @property
    def is_content(self) -> bool:
        """Whether the element's tag or attributes mark it as main content."""
        return self.tag in ("article", "main") or not self.names.isdisjoint(
            CONTENT_WORDS
        )

    @property
    def link_density(self) -> float:
        """The fraction of the element's text that is inside links."""
        return self.link_chars / max(self.chars, 1)


class Block(NamedTuple):
    """A run of text between two block boundaries, and the element that directly contains it."""

    element: Element
    text: str
    link_chars: int


class OpenTag(NamedTuple):
    """An entry on the stack of open tags, recording whether its text is linked or suppressed."""

    tag: str
    element: Element
    is_link: bool
    is_silent: bool


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return the elements (parents before children) and visible text blocks in document order."""
    builder = _TreeBuilder()
    # Browsers treat "<![" as the start of a comment, whereas `html.parser` may reject it.
    builder.feed(html.removeprefix("﻿").replace("<![", "<!-["))
    builder.close()
    builder.end_block()
    return builder.elements, builder.blocks


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("html", None)]
        self.blocks: list[Block] = []
        self._open = [OpenTag("", self.elements[0], False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._text: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr") and not self._open[-1].is_silent:
            self.end_block()
        if tag in VOID or tag in ("html", "head"):
            return
        if tag in IMPLIED_END_TAGS:
            self._end_within(*IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS and self._depths["p"]:
            self._end_within(
                ("p",), ("button", "noscript", "object", "svg", "template")
            )
        _, element, is_link, is_suppressed = self._open[-1]
        attributes = dict(attrs)
        # Ignore a heading's id, which is an anchor generated from the heading text.
        is_anchor = "id" in attributes and (
            tag in HEADING_TAGS or element.tag in HEADING_TAGS
        )
        attribute_words = _extract_attribute_words(
            attributes | {"id": None} if is_anchor else attributes
        )
        is_suppressed = (
            is_suppressed or tag in NON_CONTENT_TAGS or _is_hidden(attributes)
        )
        if tag in BLOCK_TAGS:
            self.end_block()
            element = Element(
                tag, element, attribute_words, self._is_suspect(tag, attribute_words)
            )
            self.elements.append(element)
        elif self._is_suspect(tag, attribute_words) and not self._innermost(
            ("pre", "code")
        ):
            is_suppressed = True
        self._depths[tag].append(len(self._open))
        self._open.append(
            OpenTag(tag, element, is_link or "href" in attributes, is_suppressed)
        )

    def handle_endtag(self, tag: str) -> None:
        depth = self._innermost(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
        open_tag = self._open[depth]
        # A misnested formatting end tag does not close the blocks that were opened inside it.
        is_formatting = tag not in BLOCK_TAGS and tag != "a" and not open_tag.is_silent
        if depth and not (
            is_formatting and open_tag.element is not self._open[-1].element
        ):
            self._end_from(depth)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_silent:
            self._text.append(data)
            if self._open[-1].is_link:
                self._link_chars += len(data.strip())

    def end_block(self) -> None:
        if self._text:
            if text := " ".join("".join(self._text).split()):
                link_chars = min(self._link_chars, len(text))
                self.blocks.append(Block(self._open[-1].element, text, link_chars))
            self._text, self._link_chars = [], 0

    def _is_suspect(self, tag: str, attribute_words: frozenset[str]) -> bool:
        matches = (attribute_words | {tag}) & BOILERPLATE_WORDS
        # Article and table headers contain titles; any other header is site boilerplate.
        if matches and (
            self._depths["article"]
            or attribute_words & ARTICLE_WORDS
            or tag in TABLE_HEADER_TAGS
        ):
            matches -= {"header"}
        return tag == "form" or bool(matches) and tag not in ("body", "main", "h1")

    def _innermost(self, tags: frozenset[str] | tuple[str, ...]) -> int:
        """Return the depth of the innermost open element matching `tags`, or 0 if there is none."""
        return max(
            [depths[-1] for tag in tags if (depths := self._depths[tag])], default=0
        )

    def _end_within(self, tags: tuple[str, ...], scope_tags: tuple[str, ...]) -> None:
        if (depth := self._innermost(tags)) and depth > self._innermost(scope_tags):
            self._end_from(depth)

    def _end_from(self, depth: int) -> None:
        if self._open[depth - 1].element is not self._open[-1].element:
            self.end_block()
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()


def _extract_attribute_words(attributes: dict[str, str | None]) -> frozenset[str]:
    attribute_text = " ".join(
        [attributes.get(name) or "" for name in ("class", "id", "role")]
    )
    return frozenset(
        map(
            str.lower,
            NAME_WORD_PATTERN.findall(
                DESCRIPTIVE_CLASS_PATTERN.sub("", attribute_text)
            ),
        )
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    )
