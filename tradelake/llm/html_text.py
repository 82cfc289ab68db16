"""Extract the main text of web pages using tag ratios (Weninger, Hsu and Han, WWW 2010).

Each line is scored by its text-to-tag ratio. The ratios are smoothed with a Gaussian kernel, and a threshold between
their two clusters selects the dense regions. The article spans the first to the last content line in those regions,
plus adjacent headings, lists and short paragraphs. Ratios cannot distinguish two dense texts, such as an article and
its comments, so extraction is limited to the element with the most content and the neighbouring containers that
continue its text.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from itertools import groupby, pairwise, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm.html_lines import Element, Line, parse_lines

SIGMA_LINES = 1.0
# Weight for text under a class or id that partially matches the boilerplate keywords.
HINT_DISCOUNT_FACTOR = 0.25
# Weight for text inside an <article>. Also applied to the container that follows the headline.
ARTICLE_BONUS = 4
# More than this many consecutive link lines are treated as a menu.
MIN_MENU_LINKS = 5

_SENTENCE_ENDS = tuple('.!?:…。"”»')


def extract_pages(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url`, the main `text` extracted from `html`, and its `n_chars`. Other columns are ignored.

    Produces one row per input row, including duplicates, so empty input returns no rows.
    """
    return pages.select(
        "page_id", "url", extract_main_text(F.col("html")).alias("text")
    ).withColumn("n_chars", F.length("text").cast("long"))


def extract_main_text(html: Column) -> Column:
    """Extract a page's article as space-joined text blocks, dropping boilerplate such as menus, ads and comments.

    Returns an empty string if the page is null or has no article text. Malformed HTML is parsed on a best-effort basis.
    """

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            (extract_article_text(page.as_py() or "") for page in pages),
            pa.string(),
            size=len(pages),
        )

    return F.arrow_udf(extract, "string")(html)


def extract_article_text(html: str) -> str:
    lines = parse_lines(html)
    indices = _filter_boilerplate(lines)
    ratios = compute_tag_ratios([lines[i] for i in indices])
    if not ratios.any():
        return ""
    dense_mask = dense_lines(ratios)
    log_ratios = np.log1p(ratios)
    # Smoothing blurs region edges and fills gaps, so content lines must also meet the threshold unsmoothed.
    content_mask = dense_mask & (
        log_ratios >= smooth_ratios(ratios)[dense_mask].min()
    ) | (log_ratios == log_ratios.max())
    content = [i for i, is_content in zip(indices, content_mask) if is_content]
    main_container = _find_main_container(lines, content)
    scope = _find_article_scope(main_container, lines, set(indices)).union(
        _find_continuation_lines(main_container, lines, indices, set(content))
    )
    dense_indices = {i for i, is_dense in zip(indices, dense_mask) if is_dense}
    selected = _select_article_lines(
        lines,
        sorted(scope),
        scope.intersection(content),
        dense_indices,
        is_marked=main_container.article is not None,
    )
    return " ".join(lines[i].text for i in selected)


def compute_tag_ratios(lines: list[Line]) -> np.ndarray:
    """Compute each line's ratio of non-link characters to tags since the previous line."""
    return np.array(
        [
            _count_non_link_chars(line)
            * HINT_DISCOUNT_FACTOR**line.block.hinted
            / max(line.tags, 1)
            for line in lines
        ]
    )


def smooth_ratios(ratios: np.ndarray, sigma: float = SIGMA_LINES) -> np.ndarray:
    """Apply Gaussian smoothing in log space, so one very long paragraph cannot push the threshold above the rest."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-(np.arange(-radius, radius + 1) ** 2) / (2 * sigma**2))
    padded = np.log1p(ratios).take(
        np.arange(-radius, len(ratios) + radius), mode="clip"
    )
    return np.convolve(padded, kernel / kernel.sum(), "valid")


def dense_lines(ratios: np.ndarray, sigma: float = SIGMA_LINES) -> np.ndarray:
    """Return a mask of the lines in the upper cluster of a minimum-variance (Otsu) split of the smoothed ratios.

    Clusters whose ratios differ by less than a factor of two are merged, so a prose-only page is entirely dense.
    """
    smoothed = smooth_ratios(ratios, sigma)
    sorted_ratios = np.sort(smoothed)
    lower_sizes = np.arange(1, len(smoothed))
    explained_variance = np.cumsum(sorted_ratios - sorted_ratios.mean())[:-1] ** 2 / (
        lower_sizes * lower_sizes[::-1]
    )
    dense_mask = (
        smoothed
        >= sorted_ratios[
            explained_variance.argmax() + 1 if len(explained_variance) else 0
        ]
    )
    return dense_mask | (
        dense_mask.all()
        or smoothed[dense_mask].mean() - smoothed[~dense_mask].mean() < np.log(2)
    )


def _count_non_link_chars(line: Line) -> int:
    return len(line.text) - line.link_chars


def _filter_boilerplate(lines: list[Line]) -> list[int]:
    """Return the indices of lines outside forms and boilerplate elements. Whole-page wrappers are not filtered out."""
    line_stats = [
        (
            _count_non_link_chars(line),
            line.is_heading,
            line.block.tag == "h1" or bool(line.block.article),
        )
        for line in lines
    ]
    prefix_sums = np.cumsum([(0, 0, 0), *line_stats], axis=0)
    total_chars, _, total_article_lines = prefix_sums[-1]

    def is_wrapper(element: Element) -> bool:
        n_chars, n_headings, n_article_lines = (
            prefix_sums[element.last] - prefix_sums[element.first]
        )
        has_most_text = (
            n_chars > total_chars / 2
            if element.tag == "form" or n_article_lines
            else n_headings and n_chars > 0.9 * total_chars
        )
        return (
            bool(has_most_text)
            and n_article_lines == total_article_lines
            and element.last - element.first > 1
        )

    is_allowed = {None: True}
    for line in lines:
        unresolved, suspect = [], line.block.suspect
        while suspect not in is_allowed:
            unresolved.append(suspect)
            suspect = suspect.parent.suspect
        for suspect in reversed(unresolved):
            is_allowed[suspect] = is_allowed[suspect.parent.suspect] and is_wrapper(
                suspect
            )
    return [i for i, line in enumerate(lines) if is_allowed[line.block.suspect]]


def _select_article_lines(
    lines: list[Line],
    reach: list[int],
    content: set[int],
    dense_indices: set[int],
    is_marked: bool,
) -> list[int]:
    """Select the `content` lines and the sparse lines in `reach` that continue them, more leniently in an <article>."""
    blocks = {lines[i].block for i in content}
    signatures = set(map(_element_signature, blocks))
    containers = {block.container for block in blocks}
    headlines = [i for i in reach if i <= min(content) and lines[i].block.tag == "h1"]
    first = max(headlines, default=min(content))
    last = max(content)
    link_groups = groupby(
        reach, lambda i: lines[i].is_link and lines[i].block.tag not in ("td", "th")
    )
    link_runs = (list(run) for is_link_run, run in link_groups if is_link_run)
    menu_indices = {i for run in link_runs if len(run) > MIN_MENU_LINKS for i in run}
    if is_marked:
        menu_indices.difference_update(range(first, last))

    def is_eligible(i: int) -> bool:
        line, block = lines[i], lines[i].block
        if i in menu_indices or (block.hinted and block.container not in containers):
            return False
        is_dense_interior = is_marked and first < i < last and i in dense_indices
        return (
            not line.is_bare
            or block in containers
            or (
                (is_dense_interior or _element_signature(block) in signatures)
                and not line.is_link
            )
        )

    def extends_article(i: int) -> bool:
        line = lines[i]
        container = lines[i].block.container
        is_near = (
            container.first <= min(max(i, first), last) < container.last
            or container.tag in ("section", "td")
            or line.is_bare
        )
        if line.is_bare or line.block.tag == "p":
            continues_text = line.text.endswith(_SENTENCE_ENDS) or (
                i in dense_indices and not line.is_bare
            )
        else:
            continues_text = line.is_heading or i > last
        return (
            is_eligible(i)
            and is_near
            and continues_text
            and (line.is_heading or container.tag == "td" or not line.is_link)
        )

    if not is_marked:
        leading = (
            []
            if headlines
            else list(takewhile(extends_article, reversed(reach[: reach.index(first)])))
        )
        trailing = list(takewhile(extends_article, reach[reach.index(last) + 1 :]))
        end = max((i for i in trailing if not lines[i].is_heading), default=last)
        reach = reach[reach.index(min(leading, default=first)) : reach.index(end) + 1]
    return [i for i in reach if i in content or i == first or is_eligible(i)]


def _element_signature(element: Element) -> tuple:
    return element.parent, element.tag, element.name


def _find_main_container(lines: list[Line], content: list[int]) -> Element:
    """Return the container with the highest weighted count of content characters."""
    scores = Counter()
    for line in (lines[i] for i in content):
        weight = (
            ARTICLE_BONUS if line.block.article else 1
        ) * HINT_DISCOUNT_FACTOR**line.block.hinted
        scores[line.block.container] += _count_non_link_chars(line) * weight
    for container in {
        next_line.block.container
        for line, next_line in pairwise(lines)
        if line.block.tag == "h1"
    }:
        scores[container] *= ARTICLE_BONUS
    return max(scores, key=scores.get)


def _find_article_scope(
    main_container: Element, lines: list[Line], indices: set[int]
) -> set[int]:
    """Return the subset of line `indices` in the article at or around `main_container`, including its headline."""
    headlines = sorted(i for i in indices if lines[i].block.tag == "h1")
    article_root = main_container.article or main_container
    scope = set(range(article_root.first, article_root.last))
    if scope.isdisjoint(headlines):
        headline = headlines[: bisect_left(headlines, article_root.first)][-1:]
        scope.update(
            headline,
            (
                ()
                if main_container.article
                else _find_sibling_section_lines(
                    main_container, lines, min(headline, default=0)
                )
            ),
        )
    return scope & indices


def _find_continuation_lines(
    main_container: Element, lines: list[Line], indices: list[int], content: set[int]
) -> list[int]:
    """Find contiguous lines that continue the content in siblings of `main_container`, such as a lead or a quotation.

    The shared parent container must be <main> or contain the headline. The search stops at a sibling with bare text,
    such as a comment's byline, or at a link between the containers.
    """
    if (
        main_container.article
        or not main_container.parent
        or main_container.tag in ("main", "td")
    ):
        return []
    parent_container = main_container.parent.container
    before = indices[
        bisect_left(indices, parent_container.first) : bisect_left(
            indices, main_container.first
        )
    ]
    after = indices[
        bisect_left(indices, main_container.last) : bisect_left(
            indices, parent_container.last
        )
    ]
    headline_positions = [
        position for position, i in enumerate(before) if lines[i].block.tag == "h1"
    ]
    has_own_headline = any(
        line.block.tag == "h1"
        for line in lines[main_container.first : main_container.last]
    )
    if parent_container.tag != "main" and (
        has_own_headline
        or not headline_positions
        or parent_container.tag in ("body", "")
    ):
        return []
    containers = {lines[i].block.container for i in content} - {
        line.block for line in lines if line.is_bare
    }
    siblings = (
        container
        for container in containers
        if container.parent and container.parent.container is parent_container
    )
    eligible_siblings = {
        sibling
        for sibling in siblings
        if not sibling.article and sibling.hinted <= main_container.hinted
    }

    def is_continuation(i: int) -> bool:
        container = lines[i].block.container
        return container in eligible_siblings or (
            container is parent_container and not lines[i].is_link
        )

    trailing = list(takewhile(is_continuation, after))
    while (
        trailing
        and lines[trailing[-1]].block.container is parent_container
        and trailing[-1] not in content
    ):
        trailing.pop()
    return [
        *takewhile(
            is_continuation, reversed(before[max(headline_positions, default=0) :])
        ),
        *trailing,
    ]


def _find_sibling_section_lines(
    main_container: Element, lines: list[Line], start: int
) -> list[int]:
    """Find lines from `start` onward in and among matching siblings, if `main_container` may be an article section."""
    if (
        not main_container.parent
        or main_container.tag == "td"
        or not (
            main_container.name
            or main_container.tag == "section"
            or main_container.last - main_container.first == 1
        )
    ):
        return []
    parent_container = main_container.parent.container
    container_by_line = {
        i: lines[i].block.container
        for i in range(max(start, parent_container.first), parent_container.last)
    }
    matching_indices = [
        i
        for i, container in container_by_line.items()
        if _element_signature(container) == _element_signature(main_container)
    ]
    end = (
        max(matching_indices)
        if parent_container.tag in ("body", "")
        else parent_container.last
    )
    return matching_indices + [
        i
        for i, container in container_by_line.items()
        if container is parent_container and i < end
    ]
