"""Lay out a page's text as lines and segment it into regions by text density.

Pages are often served without line breaks, so lines are derived from the markup: one per text
block, plus blank lines where the container changes, as stripping the tags would leave them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby, pairwise

from kerbscope.llm.markup import TextBlock, Element

# Number of blank lines inserted between unrelated containers.
_WIDE_GAP_LINES = 3

# Text marked as boilerplate must be this many times longer to reach the density threshold.
_BOILERPLATE_DISCOUNT = 8


@dataclass(frozen=True, eq=False)
class TextRegion:
    """A run of lines over which the sliding-window sum of line lengths stays above zero.

    Attributes:
        lines: The text blocks in the region.
        peak: The maximum window sum.
        size: The total effective length of the lines.
        longest: The line with the greatest effective length.
    """

    lines: list[TextBlock]
    peak: float
    size: float
    longest: TextBlock

    @property
    def home(self) -> Element:
        """The element that contains the longest line."""
        return self.longest.element

    @property
    def has_title(self) -> bool:
        """Whether any line is a top-level heading."""
        return any(line.is_title for line in self.lines)

    @property
    def has_paragraphs(self) -> bool:
        """Whether multiple non-title lines share a container."""
        containers = [
            line.element.box
            for line in self.lines
            if _effective_length(line) and not line.is_title
        ]
        return len(set(containers)) < len(containers)


def find_text_regions(blocks: list[TextBlock], window: int) -> list[TextRegion]:
    """Group a page's text blocks into regions using a sliding window of ``window`` lines."""
    lines = _blocks_to_lines(blocks)
    lengths = list(map(_effective_length, lines))
    regions = []
    for start, stop, peak in find_region_bounds(lengths, window):
        region_lines = [line for line in lines[start:stop] if line]
        regions.append(
            TextRegion(
                region_lines,
                peak,
                sum(lengths[start:stop]),
                max(region_lines, key=_effective_length),
            )
        )
    return regions


def find_region_bounds(
    lengths: Sequence[float], window: int
) -> Iterator[tuple[int, int, float]]:
    """Yield ``(start, stop, peak)`` per run of positive window sums, trimmed to non-blank lines."""
    prefix_sums = [0, *accumulate([*lengths, *[0] * window])]
    window_sums = [
        prefix_sums[i + window] - prefix_sums[i] for i in range(len(lengths))
    ]
    for has_text, indices in groupby(
        range(len(lengths)), key=lambda i: window_sums[i] > 0
    ):
        if has_text:
            non_blank = [i for i in indices if lengths[i]]
            yield non_blank[0], non_blank[-1] + 1, max(
                window_sums[i] for i in non_blank
            )


def _effective_length(line: TextBlock | None) -> float:
    """Count the characters outside links, discounted for boilerplate.

    Lines that are mostly links count as blank. Titles and article paragraphs keep their link text.
    """
    if line is None:
        return 0
    chars = len(line.text)
    if not (line.is_title or (line.element.article and line.element.in_paragraph)):
        chars = chars - line.link_chars if 2 * line.link_chars <= chars else 0
    return chars / _BOILERPLATE_DISCOUNT if line.furniture else chars


def _blocks_to_lines(blocks: list[TextBlock]) -> list[TextBlock | None]:
    """Lay out text blocks as lines, using None for blank lines."""
    lines = blocks[:1]
    block_counts = Counter(block.element.box for block in blocks)
    for prev, block in pairwise(blocks):
        crosses_boilerplate = prev.furniture is not block.furniture
        gap = (
            _WIDE_GAP_LINES
            if crosses_boilerplate
            else _count_blank_lines(prev.element, block.element, block_counts)
        )
        lines += [None] * gap + [block]
    return lines


def _count_blank_lines(
    before: Element, after: Element, block_counts: Counter[Element]
) -> int:
    """Count one blank line per container entered or exited, or one between similar siblings."""
    if before.article is not after.article:
        return _WIDE_GAP_LINES
    outer, inner = sorted((before.box, after.box), key=lambda box: box.depth)
    if outer is inner or after.article:
        return int(outer is not inner)
    are_similar = (outer.tag, outer.classes) == (inner.tag, inner.classes)
    if are_similar and outer.parent.box is inner.parent.box:
        are_cells = block_counts[outer] == block_counts[inner] == 1 and outer.depth > 1
        are_untitled_parts = outer.classes and not (
            outer.holds_title or inner.holds_title
        )
        if are_cells or are_untitled_parts or outer.tag == "section":
            return 1
    levels = min(inner.depth - outer.depth, _WIDE_GAP_LINES)
    for _ in range(levels):
        inner = inner.parent.box
    return levels if inner is outer else _WIDE_GAP_LINES
