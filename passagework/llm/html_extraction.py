"""Main-text extraction from web pages by scoring the element tree.

Each paragraph is scored on its length and comma count, and the score is propagated to its ancestor
containers with a weight that decays per level. A container's score is discounted by its link
density. The top-scoring container is kept, along with siblings that appear to be the same content.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagework.llm.batches import iter_text_slices
from passagework.llm.corpus import sanitize_text
from passagework.llm.html_tree import (
    ARTICLE_WORDS,
    HEADING_TAGS,
    Block,
    Element,
    parse_page,
)

CONTAINER_TAGS = frozenset("article body center div form html main section td".split())
LISTING_TAGS = CONTAINER_TAGS | {"dl", "ol", "table", "ul"}
LANDMARK_TAGS = frozenset("article h1 main".split())
# Words that identify lists which often contain `article` elements other than the main article.
SECONDARY_CONTENT_WORDS = frozenset(
    "comment comments discussion related replies reply".split()
)
COMMAS = ",،、，"
# Fraction of a paragraph's score added to each ancestor container, innermost first.
ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
FULL_PARAGRAPH_CHARS = 25
# Score multiplier and bonus for a container whose tag or attributes mark it as content.
CONTENT_FACTOR, CONTENT_BONUS = 1.5, 25
# A sibling container needs MIN_SIBLING_SHARE of the top score. If it scores below FEW_POINTS it
# needs WEAK_SIBLING_SHARE, since a notice next to a short article could otherwise qualify.
MIN_SIBLING_SHARE = 0.2
FEW_POINTS = 10
WEAK_SIBLING_SHARE = 0.75
MAX_SIBLING_LINK_DENSITY = 0.25
# A list or container above this link density is treated as a menu, regardless of its position.
MAX_LINK_DENSITY = 0.75


def extract_main_text(
    pages: DataFrame, html_col: str = "html", text_col: str = "text"
) -> DataFrame:
    """Add a column with each page's main text, one text block per line, in document order.

    Character references are decoded and whitespace within a block is collapsed to single spaces.
    Null or empty HTML and boilerplate-only pages produce an empty string. Malformed markup is
    parsed on a best-effort basis, with no length or depth limit. Rows are processed independently,
    including duplicates. Other columns pass through, and an existing `text_col` is overwritten.
    Score ties go to the first container. Empty input gives empty output. No shuffle is required.
    """

    @F.arrow_udf("string")
    def main_text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for html in batches:
            for row_slice in iter_text_slices(html):
                yield pa.array(map(main_text, html[row_slice].to_pylist()), pa.string())

    return pages.withColumn(text_col, main_text_udf(sanitize_text(html_col)))


def main_text(html: str) -> str:
    """Extract the main text of a single page."""
    elements, blocks = parse_page(html)
    blocks = _remove_boilerplate(elements, blocks)
    scores = _scores(elements, blocks)
    if not scores:
        return ""
    content_elements = _select_content_elements(
        max(scores, key=scores.get), elements, scores
    )
    for element in elements:
        if element.parent in content_elements and not _is_menu(element):
            content_elements.add(element)
    return "\n".join(
        block.text for block in blocks if block.element in content_elements
    )


def _count_element_chars(elements: list[Element], blocks: list[Block]) -> None:
    """Set each element's total and link character counts, including those of its descendants."""
    for element in elements:
        element.chars = element.link_chars = 0
    for block in blocks:
        block.element.chars += len(block.text)
        block.element.link_chars += block.link_chars
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars


def _remove_boilerplate(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Drop blocks inside suspected boilerplate and recompute character counts from the rest.

    If no landmark has any text left, a suspect element that contains a landmark and over half of
    the page's text is treated as a layout wrapper and kept, unless it is secondary content.
    """
    _count_element_chars(elements, blocks)
    landmarks = {
        element
        for element in elements
        if element.tag in LANDMARK_TAGS and element.chars
    }
    large_suspects = {
        e for e in elements if e.suspect and 2 * e.chars > elements[0].chars
    }
    remaining = _filter_suspect_blocks(elements, blocks)
    if any(landmark.chars for landmark in landmarks):
        return remaining
    landmarks_and_ancestors = set(landmarks)
    for element in reversed(elements[1:]):
        if element in landmarks_and_ancestors:
            landmarks_and_ancestors.add(element.parent)
    for wrapper in large_suspects & landmarks_and_ancestors:
        wrapper.suspect = _is_secondary_content(wrapper)
    return _filter_suspect_blocks(elements, blocks)


def _filter_suspect_blocks(elements: list[Element], blocks: list[Block]) -> list[Block]:
    for element in elements[1:]:
        element.excluded = element.suspect or element.parent.excluded
    remaining = [block for block in blocks if not block.element.excluded]
    _count_element_chars(elements, remaining)
    return remaining


def _scores(elements: list[Element], blocks: list[Block]) -> dict[Element, float]:
    nearest_container: dict[Element | None, Element | None] = {None: None}
    for element in elements:
        nearest_container[element] = (
            element
            if element.tag in CONTAINER_TAGS
            else nearest_container[element.parent]
        )
    raw_scores: dict[Element, float] = {}
    for block in blocks:
        n_chars = len(block.text)
        ancestor = nearest_container[block.element]
        block_score = min(n_chars / FULL_PARAGRAPH_CHARS, 1) + min(n_chars / 100, 3)
        block_score += sum(map(block.text.count, COMMAS))
        # A container that holds only this block is treated as the paragraph itself.
        is_only_block = ancestor is block.element and ancestor.chars == n_chars
        for weight in (
            (1, *ANCESTOR_SCORE_WEIGHTS) if is_only_block else ANCESTOR_SCORE_WEIGHTS
        ):
            raw_scores[ancestor] = raw_scores.get(ancestor, 0) + weight * block_score
            if not (ancestor := nearest_container[ancestor.parent]):
                break
    return {
        element: (
            score * CONTENT_FACTOR + CONTENT_BONUS if element.is_content else score
        )
        * (1 - element.link_density)
        for element, score in raw_scores.items()
        if not _is_menu(element)
    }


def _select_content_elements(
    best: Element, elements: list[Element], scores: dict[Element, float]
) -> set[Element]:
    """Return the enclosing `article` if any, else the best container and qualifying siblings."""
    top_score, article = scores[best], best
    min_sibling_score = max(
        MIN_SIBLING_SHARE * top_score, min(FEW_POINTS, WEAK_SIBLING_SHARE * top_score)
    )
    while article and article.tag != "article":
        article = article.parent
    if article:
        return {article}
    while best.parent and best.parent.chars == best.chars:
        best = best.parent
    # Use the highest score in each subtree, as a sibling's paragraphs may be nested in wrappers.
    subtree_max = dict(scores)
    for element in reversed(elements[1:]):
        subtree_max[element.parent] = max(
            subtree_max.get(element.parent, 0), subtree_max.get(element, 0)
        )
    return {best} | {
        sibling
        for sibling in elements
        if sibling.parent is best.parent
        and (
            sibling.link_density <= MAX_SIBLING_LINK_DENSITY
            or sibling.tag in HEADING_TAGS
        )
        and (
            sibling.tag not in CONTAINER_TAGS
            or subtree_max.get(sibling, 0) >= min_sibling_score
            or (sibling.tag == best.tag == "section")
            or (sibling.names and sibling.names == best.names)
        )
    }


def _is_menu(element: Element) -> bool:
    return element.tag in LISTING_TAGS and element.link_density > MAX_LINK_DENSITY


def _is_secondary_content(element: Element) -> bool:
    return (
        bool(element.names & SECONDARY_CONTENT_WORDS)
        and not element.names & ARTICLE_WORDS
    )
