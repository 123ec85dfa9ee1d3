"""Extract the main text of web pages by scoring their element trees.

Each paragraph is scored by length and comma count, and its score is propagated to its nearest ancestors.
Each element's score is then discounted by its link density. The top-scoring element is the article
container; siblings that score high enough relative to it, or are plain paragraphs, are also included.

Pages are processed independently in a single pass with no shuffle, in time linear in each page's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from auditlake.llm.batches import chunk_text_batches
from auditlake.llm.expressions import text_or_empty
from auditlake.llm.html_blocks import (
    CONTENT,
    FURNITURE,
    PLAIN,
    SUSPECT,
    UNLIKELY,
    Block,
    Element,
    parse_page,
)

#: Fractions of a paragraph's score added to its container and to each successive ancestor.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9)
#: Score multiplier for elements with the CONTENT hint.
CONTENT_WEIGHT = 2.0
#: Score multipliers for all text inside likely boilerplate. These scores don't propagate past the element.
HINT_WEIGHTS = {FURNITURE: 0.0, UNLIKELY: 0.001, SUSPECT: 0.1}
#: Minimum fraction of the top score that a sibling needs to be included.
SIBLING_SCORE_RATIO = 0.2
#: Link density thresholds for treating the article's descendants and siblings, respectively, as link lists.
MENU_DENSITY, SIBLING_DENSITY = 0.6, 0.25
#: Minimum length at which a sibling paragraph is included even without sentence-ending punctuation.
LONG_PARAGRAPH_CHARS = 80

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | {"p", "pre"}
#: Elements that structure an article's text and can't be its container.
_TEXT_TAGS = _PARAGRAPH_TAGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol ul".split()
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with ``text``: each page's article blocks, joined by single spaces.

    Character references are decoded. Only menus, headers, footers, sidebars, notices, ads, forms, scripts
    and user comments are removed. The text is empty if the HTML is null, empty or entirely boilerplate.
    Malformed markup and pages of any length or depth are parsed in full. Ties between containers go to the
    first in document order. Each input row produces one output row, so empty input gives an empty result.
    Other columns are unchanged, except that an existing ``text`` column is overwritten.
    """

    @arrow_udf("string")
    def extract_text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for html_batch in batches:
            chunks = chunk_text_batches([pa.record_batch({"text": html_batch})])
            yield pa.array(
                (
                    extract_page_text(html)
                    for chunk in chunks
                    for html in chunk["text"].to_pylist()
                ),
                pa.string(),
            )

    return pages.withColumn(
        "text", extract_text_udf(make_valid_utf8(text_or_empty("html")))
    ).drop("html")


def extract_page_text(html: str) -> str:
    """Extract the main text of a single page."""
    elements, blocks = parse_page(html)
    element_weights = [1.0]
    for element in elements[1:]:
        element_weights.append(
            element_weights[element.parent] * HINT_WEIGHTS.get(element.hint, 1)
        )
    blocks = [block for block in blocks if element_weights[block.element]]
    text_lengths = _compute_subtree_sums(
        elements, blocks, [len(block.text) for block in blocks]
    )
    link_lengths = _compute_subtree_sums(
        elements, blocks, [block.link_chars for block in blocks]
    )
    link_density = [
        link_length / max(text_length, 1)
        for link_length, text_length in zip(link_lengths, text_lengths)
    ]

    scores = _propagate_block_scores(elements, blocks, text_lengths, element_weights)
    for index, element in enumerate(elements):
        scores[index] *= (1 - link_density[index]) * (
            CONTENT_WEIGHT if element.hint == CONTENT else 1
        )
    best_index = max(range(len(elements)), key=scores.__getitem__)
    if scores[best_index] <= 0:
        return ""

    content_indices = _expand_to_siblings(
        best_index, elements, blocks, scores, text_lengths, link_density
    )
    for index, element in enumerate(elements):
        is_menu = (
            element.tag not in _PARAGRAPH_TAGS | {"li", "td", "th"}
            and link_density[index] > MENU_DENSITY
        )
        if element.parent in content_indices and element.hint > SUSPECT and not is_menu:
            content_indices.add(index)
    return " ".join(block.text for block in blocks if block.element in content_indices)


def _compute_subtree_sums(
    elements: list[Element], blocks: list[Block], values: list[int]
) -> list[int]:
    sums = [0] * len(elements)
    for block, value in zip(blocks, values):
        sums[block.element] += value
    for index in range(len(elements) - 1, 0, -1):
        sums[elements[index].parent] += sums[index]
    return sums


def _propagate_block_scores(
    elements: list[Element],
    blocks: list[Block],
    text_lengths: list[int],
    element_weights: list[float],
) -> list[float]:
    """Propagate each block's score to its ancestor containers, skipping plain elements that wrap a single block."""
    max_block_lengths = [0] * len(elements)
    for block in blocks:
        max_block_lengths[block.element] = max(
            max_block_lengths[block.element], len(block.text)
        )
    for index in range(len(elements) - 1, 0, -1):
        max_block_lengths[elements[index].parent] = max(
            max_block_lengths[elements[index].parent], max_block_lengths[index]
        )
    nearest_container = [0] * len(elements)
    for index, element in enumerate(elements[1:], 1):
        is_wrapper = (
            max_block_lengths[index] == text_lengths[index] and element.hint == PLAIN
        )
        nearest_container[index] = (
            nearest_container[element.parent]
            if is_wrapper or element.tag in _TEXT_TAGS
            else index
        )

    scores = [0.0] * len(elements)
    for block in blocks:
        length = len(block.text)
        comma_count = sum(map(block.text.count, ",，、،"))
        block_score = (min(length / 25, 1) + comma_count + length / 100) * (
            1 - block.link_chars / length
        )
        ancestor = nearest_container[block.element]
        for ancestor_weight in ANCESTOR_WEIGHTS:
            if element_weights[ancestor] != element_weights[block.element]:
                break
            scores[ancestor] += (
                block_score * ancestor_weight * element_weights[ancestor]
            )
            if not ancestor:
                break
            ancestor = nearest_container[elements[ancestor].parent]
    return scores


def _expand_to_siblings(
    best_index: int,
    elements: list[Element],
    blocks: list[Block],
    scores: list[float],
    text_lengths: list[int],
    link_density: list[float],
) -> set[int]:
    """Return the indices of the best container and the siblings that continue its text, skipping over wrappers."""
    content_indices, outer_index = {best_index}, best_index
    while (
        outer_index
        and text_lengths[elements[outer_index].parent] == text_lengths[best_index]
    ):
        outer_index = elements[outer_index].parent
    parent = elements[outer_index].parent
    if parent < 0:
        return content_indices
    if elements[parent].tag == "article":
        return {best_index, parent}

    max_subtree_scores = scores.copy()
    for index in range(len(elements) - 1, 0, -1):
        max_subtree_scores[elements[index].parent] = max(
            max_subtree_scores[elements[index].parent], max_subtree_scores[index]
        )
    sentence_elements = {
        block.element for block in blocks if block.text.endswith((".", "!", "?", "。"))
    }
    is_self_contained = any(
        elements[index].tag in ("article", "main")
        for index in (best_index, outer_index)
    )
    for index, element in enumerate(elements):
        if (
            element.parent != parent
            or element.hint <= SUSPECT
            or link_density[index] >= SIBLING_DENSITY
        ):
            continue
        if is_self_contained and element.tag != elements[outer_index].tag:
            continue
        is_prose = element.tag in _TEXT_TAGS and (
            text_lengths[index] >= LONG_PARAGRAPH_CHARS or index in sentence_elements
        )
        is_title = element.tag in _HEADING_TAGS and index < outer_index
        if (
            is_prose
            or is_title
            or max_subtree_scores[index] >= SIBLING_SCORE_RATIO * scores[best_index]
        ):
            content_indices.add(index)
    return content_indices
