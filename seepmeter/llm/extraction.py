"""Extract the main text of web pages using tag-path ratios (Wu et al., 2013).

An article's paragraphs share a tag path that contains long, punctuated text. Text length and
punctuation count are therefore aggregated per path, as totals and as per-block averages. These four
features are smoothed over nearby paths, so headings and short lists benefit from the surrounding
article, and then combined into one score. Blocks on paths that score close to the maximum form the
main text. Paths through boilerplate elements, such as menus and comments, are excluded.

Each page is processed independently, so the job is a single pass with no shuffle.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seepmeter.llm.batches import map_text_batches
from seepmeter.llm.html_blocks import (
    CONTAINERS,
    HEADINGS,
    ROOT,
    Block,
    TagPath,
    parse_blocks,
)

CONTENT_SCORE_THRESHOLD = 0.3
# Clause and sentence terminators in Latin, CJK, Arabic and Indic scripts.
PUNCTUATION = ".,;:!?。，、；：！？،؛؟।"
# Containers used for text structure rather than page layout.
TEXT_STRUCTURE_TAGS = frozenset(
    "section blockquote figure hgroup details ul ol dl tbody".split()
)
# Containers that some sites use to wrap the entire page.
WRAPPER_TAGS = frozenset("div form section article table".split())
# Decay factors applied when a feature propagates out of, or into, a layout container.
OUTWARD_DECAY = 0.15
INWARD_DECAY = 0.8
# Weight of paths outside the article element, if the page has one.
OUTSIDE_ARTICLE_WEIGHT = 0.05


def extract_main_text(
    pages_df: DataFrame, threshold: float = CONTENT_SCORE_THRESHOLD
) -> DataFrame:
    """Add or replace ``text`` with the main text extracted from each row's full ``html``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments
    are removed. Character references are decoded, whitespace is collapsed, and blocks are joined
    with a space in document order. A path is kept if it scores at least ``threshold`` times the
    maximum score, so tied paths are all kept.

    Null, empty and boilerplate-only pages produce an empty string. All rows are preserved,
    including duplicates, and all other columns pass through.
    """
    extract = partial(main_text, threshold=threshold)
    return pages_df.withColumn("text", map_text_batches(extract, pa.string(), "html"))


def main_text(html: bytes, threshold: float = CONTENT_SCORE_THRESHOLD) -> str:
    """Extract the main text from a single page."""
    paths, blocks = parse_blocks(html.decode())
    is_boilerplate = _flag_boilerplate_paths(paths, blocks)
    blocks = [block for block in blocks if not is_boilerplate[block.path]]
    if not blocks:
        return ""
    scores = score_paths(paths, blocks)
    is_content = (scores > 0) & (
        scores >= threshold * max(scores[block.path] for block in blocks)
    )
    return " ".join(block.text for block in blocks if is_content[block.path])


def score_paths(paths: list[TagPath], blocks: list[Block]) -> np.ndarray:
    """Score each path as the geometric mean of its smoothed features, penalised by link density."""
    totals = np.zeros((len(paths), 4))
    block_stats = [
        (1, len(text), sum(map(text.count, PUNCTUATION)), link_len)
        for _, text, link_len in blocks
    ]
    np.add.at(totals, [block.path for block in blocks], block_stats)
    block_count, text_len, punct_count, link_len = totals.T
    # Add-one smoothing, so that text without punctuation still gets a non-zero score.
    punct_count = punct_count + (block_count > 0)
    divisor = np.maximum(block_count, 1)
    features = np.column_stack(
        (text_len, punct_count, text_len / divisor, punct_count / divisor)
    )

    has_article = any(paths[block.path].in_article for block in blocks)
    outside_article = np.array([has_article and not path.in_article for path in paths])
    allows_links = [
        path.tag in HEADINGS or (path.in_article and path.tag == "p") for path in paths
    ]
    non_link_ratio = np.where(allows_links, 1, 1 - link_len / np.maximum(text_len, 1))
    weight = non_link_ratio * np.where(outside_article, OUTSIDE_ARTICLE_WEIGHT, 1)
    smoothed = _smooth_features(paths, features * weight[:, None])
    return non_link_ratio * smoothed.prod(axis=1) ** (1 / features.shape[1])


def _flag_boilerplate_paths(paths: list[TagPath], blocks: list[Block]) -> list[bool]:
    """Flag each path that passes through an element marked as boilerplate.

    A wrapper containing the headline and most of the text is treated as the page itself, even if
    it is marked as boilerplate.
    """
    text_len = [0] * len(paths)
    has_headline = [path.tag == "h1" for path in paths]
    for block in blocks:
        text_len[block.path] += len(block.text) - block.linked_length
    for path_id in range(len(paths) - 1, ROOT, -1):
        text_len[paths[path_id].parent] += text_len[path_id]
        has_headline[paths[path_id].parent] |= has_headline[path_id]
    is_boilerplate = [False] * len(paths)
    for path_id, path in enumerate(paths):
        has_most_text = 2 * text_len[path_id] > text_len[ROOT]
        is_page_wrapper = (
            path.tag in WRAPPER_TAGS and has_headline[path_id] and has_most_text
        )
        inherits_boilerplate = is_boilerplate[path.parent] and path.tag != "main"
        is_boilerplate[path_id] = inherits_boilerplate or (
            path.furniture and not is_page_wrapper
        )
    return is_boilerplate


def _smooth_features(paths: list[TagPath], features: np.ndarray) -> np.ndarray:
    """Propagate features through the path tree with decay, keeping the maximum at each path."""
    is_layout = [
        path.tag in CONTAINERS
        and path.tag not in TEXT_STRUCTURE_TAGS
        and not paths[path.parent].in_article
        for path in paths
    ]
    smoothed = features.copy()
    child_max = np.zeros_like(features)
    for path_id in range(len(paths) - 1, ROOT, -1):
        parent = paths[path_id].parent
        decay = OUTWARD_DECAY if is_layout[path_id] else 1
        smoothed[parent] = np.maximum(smoothed[parent], decay * smoothed[path_id])
        child_max[parent] = np.maximum(child_max[parent], smoothed[path_id])
    for path_id, path in enumerate(paths):
        propagated = smoothed[path.parent] * (INWARD_DECAY if is_layout[path_id] else 1)
        if path.tag == "h1":
            # A headline is often a sibling of the container that holds its paragraphs.
            propagated = np.maximum(propagated, child_max[path.parent])
        smoothed[path_id] = np.maximum(smoothed[path_id], propagated)
    return smoothed
