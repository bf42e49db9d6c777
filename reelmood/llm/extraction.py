"""Main text extraction from web pages, using a minimum cut between content and boilerplate.

A linear classifier scores each text block with its log-odds of being content, which sets its edge
capacity to the source or sink. Consecutive blocks and DOM siblings are connected by smoothness
edges whose weight decreases with tree distance. As a result, a two-word paragraph inside an article
is kept, while a long sentence surrounded by links is dropped.
"""

import math
import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.llm.frames import with_fields
from reelmood.llm.mincut import solve_min_cut
from reelmood.llm.page_blocks import Element, Page
from reelmood.llm.words import apply_text_udf

# Feature weights for the log-odds that a block is content, before fitting by ``block_training``.
BLOCK_WEIGHTS = {
    "bias": -3.0,
    "in_furniture": -14.0,
    "in_main_region": 4.0,
    "outside_main_region": -2.5,
    "link_share": -5.0,
    "log_words": 0.9,
    "ends_sentence": 0.7,
    "is_headline": 5.0,
    "reads_like_notice": -2.5,
}

# Penalties, in log-odds, for assigning different labels to adjacent or sibling blocks.
ADJACENCY = 3.0
SIBLINGS = 1.0

_MAX_TREE_DISTANCE = 8
_LONG_BLOCK_WORDS = 40
_CAPACITY_PER_UNIT = 100

_NOTICE = re.compile(
    r"©|all rights reserved|cookies|privacy policy|subscribe|sign (?:in|up)|advertisement|sponsored"
)


def extract_main_text(
    pages: DataFrame, weights: Mapping[str, float] = BLOCK_WEIGHTS
) -> DataFrame:
    """Extract main ``text`` from ``html``, and add ``n_chars``, ``n_blocks`` and ``kept_blocks``.

    Removes menus, headers, footers, sidebars, notices, ads, forms, comments, scripts and markup.
    Character references are decoded, whitespace is collapsed, and blocks are joined by a space.

    Null, empty or all-boilerplate HTML yields an empty string. Pages are parsed in full regardless
    of length, depth or malformed markup. Ties between labellings favour the one with less content.
    Rows are processed independently, including duplicates, with no shuffle.
    """
    result_type = pa.struct(
        {"text": pa.string(), "n_blocks": pa.int64(), "kept_blocks": pa.int64()}
    )

    def extract(html: str | None) -> tuple[str, int, int]:
        page = Page(html or "")
        content_texts = [
            b.text
            for b, is_content in zip(page.blocks, label(page, weights))
            if is_content
        ]
        return " ".join(content_texts), len(page.blocks), len(content_texts)

    extracted = apply_text_udf(
        lambda chunk: pa.array(map(extract, chunk.to_pylist()), result_type),
        "text string, n_blocks bigint, kept_blocks bigint",
        column="html",
    )
    return with_fields(pages, extracted).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def label(page: Page, weights: Mapping[str, float] = BLOCK_WEIGHTS) -> list[bool]:
    """Label each block of a page as content (True) or boilerplate (False)."""
    log_odds = (
        sum(weights[name] * value for name, value in f.items())
        for f in extract_block_features(page)
    )
    terminal_capacities = [round(_CAPACITY_PER_UNIT * value) for value in log_odds]
    edges = (
        (a, b, round(_CAPACITY_PER_UNIT * cost))
        for a, b, cost in _build_smoothness_edges(page)
    )
    return solve_min_cut(terminal_capacities, edges)


def extract_block_features(page: Page) -> Iterator[dict[str, float]]:
    """Yield the classifier features for each block."""
    in_boilerplate = _flag_boilerplate(page)
    in_main = _flag_main_region(page, in_boilerplate)
    has_main = any(in_main)
    for block in page.blocks:
        n_words = max(block.text.count(" ") + 1, len(block.text) // 8)
        is_short = n_words < _LONG_BLOCK_WORDS
        yield {
            "bias": 1,
            "in_furniture": in_boilerplate[block.element],
            "in_main_region": in_main[block.element],
            "outside_main_region": has_main and not in_main[block.element],
            "link_share": block.link_share,
            "log_words": math.log(n_words if is_short else _LONG_BLOCK_WORDS),
            "ends_sentence": block.text[-1] in ".!?…。！？",
            "is_headline": page.elements[block.element].tag == "h1",
            "reads_like_notice": is_short and bool(_NOTICE.search(block.text.lower())),
        }


def _subtree_sums(elements: list[Element], values: list[float]) -> list[float]:
    totals = list(values)
    for index in range(len(elements) - 1, 0, -1):
        totals[elements[index].parent] += totals[index]
    return totals


def _propagate_flags(elements: list[Element], initial_flags: list[bool]) -> list[bool]:
    flags = list(initial_flags)
    for index, element in enumerate(elements):
        flags[index] = flags[index] or flags[element.parent]
    return flags


def _count_non_link_chars(page: Page, ignored: list[bool]) -> list[float]:
    """Count the non-link characters directly inside each element."""
    char_counts = [0.0] * len(page.elements)
    for block in page.blocks:
        if not ignored[block.element]:
            char_counts[block.element] += len(block.text) * (1 - block.link_share)
    return char_counts


def _flag_boilerplate(page: Page) -> list[bool]:
    """Flag elements marked as boilerplate (menus, ads, comments, etc.) and their descendants.

    The marker is ignored if the element contains the headline and is either inside the article or
    wraps most of the page, such as an article's own header or a page-wide form.
    """
    elements = page.elements
    subtree_chars = _subtree_sums(
        elements, _count_non_link_chars(page, [False] * len(elements))
    )
    headline_counts = _subtree_sums(
        elements, [element.tag in ("h1", "main") for element in elements]
    )
    in_article = _propagate_flags(
        elements, [element.role == "article" for element in elements]
    )

    def is_boilerplate(index: int, element: Element) -> bool:
        is_wrapper = 2 * subtree_chars[index] > subtree_chars[
            0
        ] and element.tag not in ("header", "nav")
        is_role_reliable = not (
            headline_counts[index] and (is_wrapper or in_article[index])
        )
        return element.role == "furniture" and is_role_reliable

    return _propagate_flags(
        elements, [is_boilerplate(*pair) for pair in enumerate(elements)]
    )


def _flag_main_region(page: Page, in_furniture: list[bool]) -> list[bool]:
    """Flag elements in the marked-up article, falling back to the most text-dense container."""
    elements = page.elements
    direct_chars = _count_non_link_chars(page, in_furniture)
    subtree_chars = _subtree_sums(elements, direct_chars)
    headline_counts = _subtree_sums(
        elements, [element.tag == "h1" for element in elements]
    )
    for role in ("article", "content"):
        candidates = [
            i
            for i, element in enumerate(elements)
            if element.role == role and subtree_chars[i]
        ]
        max_chars = max((subtree_chars[i] for i in candidates), default=0)
        selected = {i for i in candidates if headline_counts[i]}
        selected |= {
            i
            for i in candidates
            if 4 * subtree_chars[i] >= max_chars and 10 * max_chars >= subtree_chars[0]
        }
        if selected:
            return _propagate_flags(
                elements, [i in selected for i in range(len(elements))]
            )

    # Fall back to the innermost multi-block element that contains most of the non-link text.
    containers = [
        i
        for i in range(len(elements))
        if 3 * subtree_chars[i] > 2 * subtree_chars[0]
        and subtree_chars[i] > direct_chars[i]
    ]
    innermost = max(containers, default=0)
    return _propagate_flags(
        elements,
        [i == innermost and subtree_chars[0] > 0 for i in range(len(elements))],
    )


def _tree_distance(elements: list[Element], node: int, other: int) -> int:
    distance = 0
    while node != other and distance < _MAX_TREE_DISTANCE:
        node, other = min(node, other), elements[max(node, other)].parent
        distance += 1
    return distance


def _build_smoothness_edges(page: Page) -> Iterator[tuple[int, int, float]]:
    last_child: dict[int, int] = {}
    for index, block in enumerate(page.blocks):
        if index:
            distance = _tree_distance(
                page.elements, page.blocks[index - 1].element, block.element
            )
            yield index - 1, index, ADJACENCY / max(distance, 2)
        parent = page.elements[block.element].parent
        if parent in last_child:
            yield last_child[parent], index, SIBLINGS
        last_child[parent] = index
