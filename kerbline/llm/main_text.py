"""Extract a web page's main text using tag ratios (Weninger, Hsu and Han, "CETR", 2010).

Prose has a high text-to-tag ratio and boilerplate a low one. Per-line ratios are smoothed with a
Gaussian kernel, so that a short line surrounded by prose counts as prose, and then split into two
clusters by a threshold. Lines in the upper cluster are content and are grouped into regions by
container element. The region with the highest weight is the article. It is extended to its
container's boundaries, which recovers short headings and closing lines but excludes long adjacent
comments. Text in links and in elements marked as boilerplate does not count towards the ratios.
"""

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from kerbline.llm.batches import lengths_to_offsets, make_text_udf
from kerbline.llm.corpus import sanitize_text
from kerbline.llm.html_lines import Box, Line, extract_lines

SIGMA_LINES = 1.0

# Weight multiplier that favours the region following the page title.
_TITLE_BOOST = 4

# Allows a byline and a date between a headline and its article, but not a menu.
_MAX_HEADLINE_DISTANCE = 3

_SUBHEADINGS = ("h2", "h3", "h4", "h5", "h6")

# Lines in these blocks can count as prose even if they consist entirely of link text.
_PROSE_BLOCKS = ("p", "h1", *_SUBHEADINGS, "blockquote", "pre")


def extract_main_text(pages: DataFrame, sigma: float = SIGMA_LINES) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` extracted from ``html``, and ``n_chars``.

    The text has one line per block, in page order. It is empty for null, empty or boilerplate-only
    pages. Each input row produces one output row regardless of ``page_id`` and ``url``, and other
    columns are ignored. Ties between regions go to the first one. Requires no shuffle.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html, sigma) for html in htmls.to_pylist()], pa.string()
        )

    text = make_text_udf(extract_batch, "string")(sanitize_text("html"))
    extracted = pages.select("page_id", "url", text.alias("text"))
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def extract_page_text(html: str, sigma: float = SIGMA_LINES) -> str:
    """Extract the main text of a single page."""
    lines = extract_lines(html)
    wrapper_depth = _wrapper_depth(lines)
    chars = np.array(
        [
            (line.furniture <= wrapper_depth) * _count_non_link_chars(line)
            for line in lines
        ]
    )
    if not chars.any():
        return ""
    ratios = chars / np.maximum([line.tags for line in lines], 1)
    is_content = upper_cluster_mask(gaussian_smooth(np.log1p(ratios), sigma))
    article_chars = chars * [line.in_article for line in lines]
    candidate_chars = article_chars if article_chars.any() else chars
    weights = candidate_chars * is_content
    box = _find_article_container(
        lines, weights if weights.any() else candidate_chars, wrapper_depth
    )
    body_indices = [
        i
        for i, line in enumerate(lines[box.first : box.end], box.first)
        if line.furniture <= wrapper_depth
        and (
            2 * _count_non_link_chars(line) >= len(line.text)
            or _is_linked_prose(line, is_content[i])
        )
    ]
    body_indices = _trim_boilerplate(lines, body_indices, box)
    return "\n".join(
        lines[i].text
        for i in [
            *_find_headline(lines, body_indices, box, wrapper_depth),
            *body_indices,
        ]
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth the values with a normalized Gaussian kernel truncated at three sigmas."""
    radius = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    means = np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel)
    return means[radius : radius + len(values)]


def upper_cluster_mask(values: np.ndarray) -> np.ndarray:
    """Split the values by exact 2-means clustering and return a mask of the upper cluster."""
    if len(values) < 2:
        return np.ones(len(values), bool)
    sorted_values = np.sort(values)
    lower_sizes = np.arange(1, len(values))
    deviation = np.cumsum(sorted_values - sorted_values.mean())[:-1]
    between_variance = deviation**2 / (lower_sizes * (len(values) - lower_sizes))
    return values >= sorted_values[between_variance.argmax() + 1]


def _count_non_link_chars(line: Line) -> int:
    return len(line.text) - line.link_chars


def _is_linked_prose(line: Line, is_content: bool) -> bool:
    return line.block == "h1" or (is_content and line.block in _PROSE_BLOCKS)


def _wrapper_depth(lines: Sequence[Line]) -> int:
    """Count the boilerplate levels to ignore as article wrappers, such as a page-wide form."""
    titles = [line for line in lines if line.block == "h1" and line.box.tag != "header"]
    article_lines = [line for line in lines if line.in_article] + titles
    if not (
        article_lines := article_lines or list(filter(_is_form_section_heading, lines))
    ):
        return 0
    outermost = min(article_lines, key=lambda line: line.furniture)
    depth, box = outermost.furniture, outermost.box
    chars_inside = sum(
        _count_non_link_chars(line)
        for line in lines[box.first : box.end]
        if line.furniture == depth
    )
    chars_outside = sum(
        _count_non_link_chars(line) for line in lines if line.furniture < depth
    )
    return depth if chars_inside > 2 * chars_outside else 0


def _is_form_section_heading(line: Line) -> bool:
    return (
        line.block == "h2"
        and line.box.parent is not None
        and line.box.parent.tag == "form"
    )


def _find_article_container(
    lines: Sequence[Line], weights: np.ndarray, wrapper_depth: int
) -> Box:
    """Find the highest-weighted container, expanding to ancestors where the content continues."""
    box_weights = Counter()
    for line, weight in zip(lines, weights.tolist()):
        box_weights[line.box] += weight
    for title in _find_titles(lines, wrapper_depth)[-1:]:
        for first_content in np.flatnonzero(weights[title + 1 :])[:1]:
            box_weights[lines[title + 1 + first_content].box] *= _TITLE_BOOST
    article = current = max(box_weights, key=box_weights.get)
    prefix_sums = lengths_to_offsets(weights)
    children = _build_children_map(box_weights)
    while current.tag != "article" and (parent := current.parent):
        # Articles are often split across sections, same-class siblings or one container per block.
        may_be_split = (
            current.tag == "section"
            or current.classes
            or current.end - current.first == 1
        )
        siblings = [
            box
            for box in children[parent]
            if may_be_split and _has_same_tag_and_classes(box, current)
        ]
        adjacent_indices = [
            i for i in (article.first - 1, article.end) if 0 <= i < len(lines)
        ]
        paragraphs = [
            lines[i] for i in adjacent_indices if weights[i] and lines[i].block == "p"
        ]
        if (
            parent.tag == "article"
            or any(prefix_sums[box.end] > prefix_sums[box.first] for box in siblings)
            or any(parent.parent and line.box is parent for line in paragraphs)
        ):
            article = parent
        current = parent
    return article


def _has_same_tag_and_classes(box: Box, other: Box) -> bool:
    return box is not other and (box.tag, box.classes) == (other.tag, other.classes)


def _build_children_map(boxes: Sequence[Box]) -> dict[Box, set[Box]]:
    children = {}
    for box in boxes:
        while box.parent and box not in children.setdefault(box.parent, set()):
            children[box.parent].add(box)
            box = box.parent
    return children


def _find_titles(lines: Sequence[Line], wrapper_depth: int) -> list[int]:
    """Return the indices of ``h1`` lines, excluding boilerplate and link-only ones (e.g. logos)."""
    headings = [i for i, line in enumerate(lines) if line.block == "h1"]
    return [
        i
        for i in headings
        if lines[i].furniture <= wrapper_depth and _count_non_link_chars(lines[i])
    ]


def _trim_boilerplate(
    lines: Sequence[Line], body_indices: list[int], box: Box
) -> list[int]:
    """Drop divs around an article with no container, and a trailing heading for boilerplate."""
    if box.parent is None:
        prose_indices = [i for i in body_indices if lines[i].block != "div"]
        if 2 * sum(len(lines[i].text) for i in prose_indices) > sum(
            len(lines[i].text) for i in body_indices
        ):
            body_indices = [
                i for i in body_indices if prose_indices[0] <= i <= prose_indices[-1]
            ]
    if len(body_indices) > 1 and lines[body_indices[-1]].block in _SUBHEADINGS:
        if body_indices[-1] + 1 < lines[body_indices[-1]].box.end:
            return body_indices[:-1]
    return body_indices


def _find_headline(
    lines: Sequence[Line], body_indices: list[int], box: Box, wrapper_depth: int
) -> list[int]:
    """Find the headline just above the article body, unless the body already includes one."""
    for title in _find_titles(lines[: box.end], wrapper_depth)[-1:]:
        if box.first - title <= _MAX_HEADLINE_DISTANCE:
            return [title] if title < box.first else []
    if not body_indices or lines[body_indices[0]].block in ("h1", *_SUBHEADINGS):
        return []
    # Any other heading must be the first line of a post: an enclosing element other than the page.
    for post in filter(None, (box, box.parent)):
        if post.first and 0 < body_indices[0] - post.first <= _MAX_HEADLINE_DISTANCE:
            first_line = lines[post.first]
            is_direct_content = (
                first_line.furniture <= wrapper_depth and first_line.box is post
            )
            if _count_non_link_chars(first_line) and first_line.block in (
                ("h1", "h2") if is_direct_content else ("h1",)
            ):
                return [post.first]
    return []
