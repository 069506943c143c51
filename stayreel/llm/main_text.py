"""Main content extraction from web pages using tag path ratios (based on Wu, Li, Hu and Wu, 2013).

Text blocks with the same tag path serve the same role in a page. Article paths have a lot of text and punctuation
per block, while boilerplate paths such as menus and notices have little.
"""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import DataFrame

from stayreel.llm.batches import to_python_strings, add_text_udf_columns
from stayreel.llm.documents import sanitize_text
from stayreel.llm.html_blocks import HEADING_TAGS, TextBlock, Element, parse_blocks

_PUNCTUATION = ".,;:!?。，、！？"

# Tags and id/class/role tokens that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)

# Tags and tokens that mark an element as the article. A header inside one holds the title and is not boilerplate.
_ARTICLE_NAMES = frozenset({"article", "entry", "post", "story"})
_ARTICLE_TAGS = frozenset({"article", "main"})

# Page layout elements, as opposed to the paragraphs, lists and tables within the content.
_CONTAINER_TAGS = _BOILERPLATE_TAGS | {"article", "body", "div", "html", "main"}

_MAX_LINK_DENSITY = 0.5

# Gaussian kernel covering a block and its two neighbors on each side.
_SMOOTHING_KERNEL = np.exp(-0.5 * np.arange(-2, 3) ** 2)


def extract_main_text(pages: DataFrame, threshold: float = 0.25) -> DataFrame:
    """Extract the main content of each page's ``html`` into ``text``, with its length in code points as ``n_chars``.

    A block is content if its smoothed score is at least ``threshold`` times the page's highest score. If the page has
    a title, only tag paths that occur in the titled article are considered, so text-heavy sidebars and comments are
    excluded even when they are not marked as boilerplate.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with blank lines in
    document order. Pages that are null, empty or entirely boilerplate yield an empty text. Requires no shuffle.
    """

    def extract_page_text(html: str) -> tuple[str, int]:
        text = "\n\n".join(_extract_content(*parse_blocks(html), threshold))
        return text, len(text)

    output_schema = "text string, n_chars bigint"
    return add_text_udf_columns(
        pages,
        lambda htmls: list(map(extract_page_text, to_python_strings(htmls))),
        output_schema,
        sanitize_text("html"),
    )


def _extract_content(
    elements: list[Element], blocks: list[TextBlock], threshold: float
) -> list[str]:
    assignments = _assign_paths_and_containers(elements, blocks)
    blocks = [block for block in blocks if assignments[block.element]]
    if not blocks:
        return []
    path_ids, container_ids = np.array(
        [assignments[block.element] for block in blocks]
    ).T
    raw_scores = _score_blocks(blocks, path_ids)
    is_heading = np.array(
        [elements[block.element].tag in HEADING_TAGS for block in blocks]
    )
    # Treat a link-heavy path as navigation wherever it appears, unless its blocks are headings or paragraphs.
    is_prose = is_heading | np.array(
        [elements[block.element].tag == "p" for block in blocks]
    )
    scores = np.where(
        is_prose | (raw_scores > 0),
        _smooth_scores(raw_scores, container_ids, is_heading),
        0,
    )
    scores[
        ~np.isin(
            path_ids,
            path_ids[
                _compute_article_mask(
                    elements, blocks, container_ids, np.where(is_heading, 0, raw_scores)
                )
            ],
        )
    ] = 0
    is_content = (scores > 0) & (scores >= threshold * scores.max())
    return [block.text for block in itertools.compress(blocks, is_content)]


def _compute_article_mask(
    elements: list[Element],
    blocks: list[TextBlock],
    container_ids: np.ndarray,
    raw_scores: np.ndarray,
) -> np.ndarray:
    """Return a mask of the blocks under the lowest common ancestor of a title and the main container.

    The main container is the one with the most positively scored text. If the page has no title or no such text, all
    blocks are selected.
    """
    container_chars = np.bincount(
        container_ids,
        np.where(raw_scores > 0, [len(block.text) for block in blocks], 0),
    )
    title_ancestors = {
        block.element for block in blocks if elements[block.element].tag == "h1"
    }
    if not title_ancestors or not container_chars.any():
        return np.ones(len(blocks), bool)
    for idx in range(max(title_ancestors), 0, -1):
        if idx in title_ancestors:
            title_ancestors.add(elements[idx].parent)
    root = int(container_chars.argmax())
    while root not in title_ancestors:
        root = elements[root].parent
    # Elements are in pre-order, so each subtree is a contiguous range.
    end = next(
        (idx for idx in range(root + 1, len(elements)) if elements[idx].parent < root),
        len(elements),
    )
    return np.array([root <= block.element < end for block in blocks])


def _score_blocks(blocks: list[TextBlock], path_ids: np.ndarray) -> np.ndarray:
    """Score each block by its tag path: 0 if the path is mostly links, otherwise the geometric mean of four features.

    The features are the path's non-link text length and punctuation count, each as a total and as a mean per block.
    """

    def sum_by_path(values: list[int]) -> np.ndarray:
        return np.bincount(path_ids, values)[path_ids]

    block_counts = np.bincount(path_ids)[path_ids]
    chars = sum_by_path([len(block.text) for block in blocks])
    link_chars = sum_by_path([block.link_chars for block in blocks])
    punctuation_counts = 1 + sum_by_path(
        [sum(map(block.text.count, _PUNCTUATION)) for block in blocks]
    )
    features = [
        chars - link_chars,
        (chars - link_chars) / block_counts,
        punctuation_counts,
        punctuation_counts / block_counts,
    ]
    return np.where(
        link_chars > _MAX_LINK_DENSITY * chars,
        0,
        np.prod(features, axis=0) ** (1 / len(features)),
    )


def _smooth_scores(
    raw_scores: np.ndarray, container_ids: np.ndarray, is_heading: np.ndarray
) -> np.ndarray:
    """Smooth scores so that short blocks such as headings, lists and captions are kept with their article.

    Each block first takes the maximum score in its container. Headings are then raised to the weighted mean of their
    window in document order, if that is higher. Other blocks are raised the same way, but no higher than the best
    neighbor on their lower-scoring side.
    """
    container_max = np.zeros(container_ids.max() + 1)
    np.maximum.at(container_max, container_ids, raw_scores)
    pooled_scores = container_max[container_ids]
    radius = len(_SMOOTHING_KERNEL) // 2
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(pooled_scores, radius), len(_SMOOTHING_KERNEL)
    )
    weighted_mean = windows @ _SMOOTHING_KERNEL / _SMOOTHING_KERNEL.sum()
    neighbor_cap = np.minimum(
        windows[:, :radius].max(axis=1), windows[:, -radius:].max(axis=1)
    )
    return np.maximum(
        pooled_scores,
        np.where(is_heading, weighted_mean, np.minimum(weighted_mean, neighbor_cap)),
    )


def _assign_paths_and_containers(
    elements: list[Element], blocks: list[TextBlock]
) -> list[tuple[int, int] | None]:
    """For each element, the numbers of its root-to-leaf path and of its container. None within declared furniture."""
    wrappers = _find_article_wrappers(elements, blocks)
    path_ids: dict[tuple, int] = {}
    assignments: list[tuple[int, int] | None] = [(0, 0)]
    for idx, element in enumerate(elements[1:], 1):
        parent_assignment = assignments[element.parent]
        in_article = (
            parent_assignment is not None
            and elements[parent_assignment[1]].tag == "article"
        )
        boilerplate_markers = (element.names & _BOILERPLATE_NAMES) | (
            {element.tag} & _BOILERPLATE_TAGS
        )
        if parent_assignment is not None and (
            _is_article_element(element)
            or _is_article_element(elements[parent_assignment[1]])
        ):
            boilerplate_markers -= {"header"}
        if parent_assignment is None or boilerplate_markers and idx not in wrappers:
            assignments.append(None)
            continue
        path_id = path_ids.setdefault(
            (parent_assignment[0], element.tag, element.names), len(path_ids) + 1
        )
        starts_container = (
            element.tag == "article"
            or element.tag in _CONTAINER_TAGS
            and not in_article
        )
        assignments.append((path_id, idx if starts_container else parent_assignment[1]))
    return assignments


def _is_article_element(element: Element) -> bool:
    return (
        element.tag in _ARTICLE_TAGS
        or element.tag != "body"
        and not element.names.isdisjoint(_ARTICLE_NAMES)
    )


def _find_article_wrappers(
    elements: list[Element], blocks: list[TextBlock]
) -> set[int]:
    """Return the indices of the elements that wrap the article, regardless of their classes.

    ``html``, ``body`` and ``main`` always qualify. Other elements must contain an ``h1`` or ``main``, and either be an
    ``article`` or hold more than half of the page's text.
    """
    subtree_chars = [0] * len(elements)
    for block in blocks:
        subtree_chars[block.element] += len(block.text)
    has_title = [element.tag in ("h1", "main") for element in elements]
    for idx in range(len(elements) - 1, 0, -1):
        subtree_chars[elements[idx].parent] += subtree_chars[idx]
        has_title[elements[idx].parent] |= has_title[idx]
    return {
        idx
        for idx, element in enumerate(elements)
        if element.tag in ("html", "body", "main")
        or has_title[idx]
        and (element.tag == "article" or 2 * subtree_chars[idx] > subtree_chars[0])
    }
