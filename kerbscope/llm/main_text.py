"""Extract the main text of web pages using line-level text density.

With the markup stripped, a page is a sequence of lines that are long and dense in the article and
short and sparse around it. The sliding-window sum of their lengths rises sharply where the article
begins and drops to zero where it ends (Chen, "General web page text extraction based on the line
block distribution function", 2010). Tags and names only affect line spacing and weights. No line is
removed by name, so an article is found regardless of how its containers are named.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from kerbscope.llm.batches import map_texts
from kerbscope.llm.inputs import with_normalized_inputs
from kerbscope.llm.line_blocks import TextRegion, find_text_regions
from kerbscope.llm.markup import TextBlock, Element, parse_text_blocks
from kerbscope.operators.frames import assign

# If another candidate is this many times longer, the selected text is only the article's intro.
_LENGTH_RATIO_THRESHOLD = 4


@dataclass(frozen=True)
class LineBlockConfig:
    """Window size in lines, and the characters per window that make a region a candidate.

    The threshold is relaxed near a title and on pages that never reach ``surge_chars``, so short
    articles are also found.
    """

    window: int = 3
    surge_chars: int = 80

    def __post_init__(self) -> None:
        if self.window < 1:
            raise ValueError("A window needs at least one line.")


def extract_main_text(
    pages: DataFrame, config: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Extract from ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars`` per row.

    HTML entities are decoded, whitespace within a block is collapsed to one space, and blocks are
    joined with newlines. Null, empty and boilerplate-only pages give an empty text, and articles
    are never truncated. Null ids and URLs stay null, duplicate rows are preserved, other columns
    are ignored, and empty input gives an empty result. No shuffle is needed.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                extract_page_text(page, config) for page in batch["text"].to_pylist()
            ]
            yield batch.set_column(2, "text", pa.array(texts, batch["text"].type))

    inputs = with_normalized_inputs(
        pages, page_id="bigint", url="string", html="string"
    )
    inputs = inputs.selectExpr("page_id", "url", "coalesce(html, '') AS text")
    return assign(
        map_texts(inputs, extract_partition, inputs.schema),
        n_chars="bigint(length(text))",
    )


def extract_page_text(page: str, config: LineBlockConfig = LineBlockConfig()) -> str:
    """Return the text of a page's highest-scoring region and the other regions of its article."""
    blocks = parse_text_blocks(page)
    regions = find_text_regions(blocks, config.window)
    if not (candidates := _find_candidate_regions(regions, config.surge_chars)):
        return ""
    first_block = next((block for block in blocks if not block.furniture), blocks[0])
    main = max(
        candidates, key=lambda candidate: _score_candidate(candidate, first_block)
    )
    if _is_title_only(main):
        main = max(
            regions[regions.index(main) + 1 :], key=lambda r: r.size, default=main
        )

    # Treat boilerplate outranked by the main region as a gap in the article, like a list of links.
    allowed_boilerplate = (None, main.longest.furniture)
    eligible = [
        region for region in regions if region.longest.furniture in allowed_boilerplate
    ]
    candidate_set = set(candidates) | {main}
    candidate_indices = {
        i for i, region in enumerate(eligible) if region in candidate_set
    }
    indices = _select_article_regions(
        eligible, candidate_indices, eligible.index(main), config.surge_chars
    )
    articles = {eligible[i].home.article for i in indices}
    selected = [
        region
        for region in eligible[indices[0] : indices[-1] + 1]
        if region.home.article in articles
    ]
    if (
        indices[0]
        and _is_title_only(eligible[indices[0] - 1])
        and not any(r.has_title for r in selected)
    ):
        selected.insert(0, eligible[indices[0] - 1])
    return "\n".join(line.text for region in selected for line in region.lines)


def _find_candidate_regions(
    regions: list[TextRegion], min_chars: int
) -> list[TextRegion]:
    """Return the regions that reach ``min_chars``, plus prominent non-boilerplate regions."""
    max_peak = max((r.peak for r in regions if not r.longest.furniture), default=0)

    def is_prominent(region: TextRegion) -> bool:
        return region.peak == max_peak or region.has_title or region.home.in_main

    return [
        region
        for region in regions
        if region.peak >= min_chars
        or (not region.longest.furniture and is_prominent(region))
    ]


def _score_candidate(
    candidate: TextRegion, first_block: TextBlock
) -> tuple[bool, float]:
    """Rank by whether the region has a title with body text, then by size, boosted in ``<main>``.

    A title with a single line at the top of the page may be just the site name and tagline.
    """
    in_main = candidate.home.in_main
    is_content = not candidate.longest.furniture
    min_lines = 3 if candidate.lines[0] is first_block and not in_main else 2
    is_titled = is_content and candidate.has_title and len(candidate.lines) >= min_lines
    return is_titled, candidate.size * (4 if in_main and is_content else 1)


def _is_title_only(region: TextRegion) -> bool:
    return all(line.is_title for line in region.lines)


def _select_article_regions(
    regions: list[TextRegion],
    candidate_indices: set[int],
    main_idx: int,
    min_chars: int,
) -> list[int]:
    """Return the sorted indices of the regions in the same article as the main region.

    These are the regions under the title's container. A candidate outside it is included if it is
    much longer, or if it has multiple paragraphs and either is in a similar container or follows
    text that is only an intro.
    """
    if len(regions) == 1:
        return [main_idx]
    anchor = regions[main_idx].home
    title_idx, title = _find_nearest_title(regions[: main_idx + 1], anchor)

    def find_related(body_idx: int) -> set[int]:
        under_title = _find_regions_under_title(regions, title, regions[body_idx].home)
        return {
            i
            for i, region in enumerate(regions)
            if i == body_idx
            or _shares_container(region, regions[body_idx].home)
            or (
                i in under_title
                and i in candidate_indices
                and (i >= title_idx or region.has_paragraphs)
            )
            or (i in under_title and i >= title_idx and region.home.in_paragraph)
        }

    def total_size(indices: set[int]) -> float:
        return sum(regions[i].size for i in indices)

    selected = find_related(main_idx) | ({title_idx} if title else set())
    size_threshold = _LENGTH_RATIO_THRESHOLD * max(total_size(selected), min_chars)
    is_intro = total_size(selected) < min_chars or not any(
        regions[i].has_paragraphs for i in selected
    )
    remaining = {
        i
        for i in candidate_indices - selected
        if regions[i].home.in_main or not anchor.in_main
    }
    for i in remaining:
        other = regions[i]
        is_continuation = i >= title_idx and (
            is_intro or _are_similar_containers(anchor.box, other.home.box)
        )
        extends_article = (
            not anchor.article
            and other.has_paragraphs
            and (is_continuation or other.has_title)
        )
        if (other.size > size_threshold or extends_article) and not other.home.article:
            selected.add(i)
    selected |= find_related(max(sorted(selected), key=lambda i: regions[i].size))
    # <article> elements that follow non-article text are teasers, unless that text is their intro.
    in_articles = {i for i in remaining if i >= title_idx and regions[i].home.article}
    return sorted(
        selected | in_articles
        if not anchor.article and total_size(in_articles) > total_size(selected)
        else selected
    )


def _are_similar_containers(left: Element, right: Element) -> bool:
    """Return whether both containers are sections or differ only by digits in their classes."""
    signatures = {(box.tag, re.sub(r"\d+", "", box.classes)) for box in (left, right)}
    return len(signatures) == 1 or left.tag == right.tag == "section"


def _find_nearest_title(
    regions: list[TextRegion], anchor: Element
) -> tuple[int, Element | None]:
    """Return the region index and element of the last title for ``anchor``, or ``(0, None)``."""
    titles = [
        (i, line.element)
        for i, region in enumerate(regions)
        for line in region.lines
        if line.is_title
        and line.element.article in (None, anchor.article)
        and (line.element.in_main or not anchor.in_main)
    ]
    return titles[-1] if titles else (0, None)


def _find_regions_under_title(
    regions: list[TextRegion], title: Element | None, anchor: Element
) -> set[int]:
    """Return the indices of regions in ``<main>`` or the common ancestor of title and anchor.

    Regions in ``<article>`` elements are excluded. The page root counts as the common ancestor only
    if it is the title's own container.
    """
    lines = [
        (i, line.element) for i, region in enumerate(regions) for line in region.lines
    ]
    lines = [(i, element) for i, element in lines if not element.article]
    if anchor.in_main and not (title or anchor).article:
        return {i for i, element in lines if element.in_main}
    if not title or title.article:
        return set()
    outer, inner = title.box, anchor.box
    while outer is not inner:
        outer, inner = sorted((outer, inner), key=lambda box: box.depth)
        inner = inner.parent.box
    is_inside = {outer: outer.depth > 0 or outer is title.box}
    for _, element in lines:
        path = [element.box]
        while path[-1] not in is_inside and path[-1].depth > outer.depth:
            path.append(path[-1].parent.box)
        is_inside.update(dict.fromkeys(path, is_inside.get(path[-1], False)))
    return {i for i, element in lines if is_inside[element.box]}


def _shares_container(region: TextRegion, anchor: Element) -> bool:
    """Return whether the region is in the same article element or container as ``anchor``.

    A list of links or a deeply nested table can interrupt an article without ending it.
    """
    if anchor.article:
        return region.home.article is anchor.article
    return anchor.depth > 0 and any(
        line.element.box is anchor.box for line in region.lines
    )
