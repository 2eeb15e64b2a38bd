"""Main-text extraction using the line-block distribution function (Chen, 2010).

After markup is stripped, an article is a long run of long lines. In a sliding-window sum of line
lengths, it appears as a high-density region that starts with a sharp rise and ends at zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.llm.columns import as_text
from hazeline.llm.html_lines import Element, Line, extract_lines

WINDOW_LINES = 3
DENSITY_THRESHOLD_CHARS = 80


class TextRegion(NamedTuple):
    """A run of consecutive lines with non-zero text density."""

    lines: list[Line]
    peak: int
    mass: int
    home: Element

    @property
    def headline(self) -> Line | None:
        return next(
            (line for line in self.lines if line.text and line.block.tag == "h1"), None
        )

    def paragraphs(self, min_length: int) -> int:
        """Count the lines with at least `min_length` characters."""
        return sum(line.weight >= min_length for line in self.lines)


def extract_main_text(
    pages_df: DataFrame,
    html_col: str = "html",
    window_size: int = WINDOW_LINES,
    threshold: int = DENSITY_THRESHOLD_CHARS,
) -> DataFrame:
    """Add or replace a `text` column containing each page's article text.

    Blocks are joined with newlines, character references are decoded and whitespace is collapsed.
    Null and boilerplate-only pages yield an empty string. Malformed markup is repaired, and time
    and memory are linear in page length. Rows are processed independently without a shuffle:
    duplicate rows and other columns are preserved, and empty input gives empty output.
    """
    if window_size < 1:
        raise ValueError("window must be at least 1")

    @F.arrow_udf("string")
    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            (main_text(page.as_py(), window_size, threshold) for page in batch),
            pa.string(),
        )

    return pages_df.withColumn("text", extract_batch(as_text(html_col)))


def main_text(
    html: str, window_size: int = WINDOW_LINES, threshold: int = DENSITY_THRESHOLD_CHARS
) -> str:
    """Extract the text from the article's first region through its last.

    A region is dense if one of its windows reaches `threshold` characters; on pages too short for
    that, the densest window sets the threshold. The article consists of the main region, its
    continuations, dense regions in the same container, and its headline or lead section.
    """
    regions = list(_find_regions(extract_lines(html, window_size), window_size))
    if not regions:
        return ""
    regions = regions[_starts_with_site_header(regions, threshold) :]
    main_region = _select_main_region(regions, threshold)
    body = next(
        (following for region, following in pairwise(regions) if region is main_region),
        main_region,
    )
    core_regions = (
        (main_region, body)
        if _is_lead_section(main_region, body, threshold)
        else (main_region,)
    )
    threshold, container = min(threshold, main_region.peak), _find_container(
        main_region
    )
    article_indices = [
        i
        for i, region in enumerate(regions)
        if any(
            _is_continuation(core_region, region, threshold)
            for core_region in core_regions
        )
        or (container and container.holds(region.home) and region.peak >= threshold)
    ]
    article_regions = regions[article_indices[0] : article_indices[-1] + 1]
    lines = [line for region in article_regions for line in region.lines if line.text]
    if article_indices[0] and not any(region.headline for region in article_regions):
        lines[:0] = _find_headline(main_region, regions[article_indices[0] - 1])
    return "\n".join(line.text for line in lines)


def _find_regions(lines: list[Line], window_size: int) -> Iterator[TextRegion]:
    prefix_sums = [0, *accumulate(line.weight for line in lines)]
    densities = [
        prefix_sums[min(i + window_size, len(lines))] - total
        for i, total in enumerate(prefix_sums)
    ]
    start = None
    for i, density in enumerate(densities):
        if start is None and density and lines[i].weight:
            start = i
        elif start is not None and not density:
            container = max(
                lines[start:i], key=lambda line: line.weight
            ).block.container
            yield TextRegion(
                lines[start:i],
                max(densities[start:i]),
                prefix_sums[i] - prefix_sums[start],
                container,
            )
            start = None


def _starts_with_site_header(regions: list[TextRegion], threshold: int) -> bool:
    """Return whether a headline and tagline precede a longer text with its own heading."""
    first, *remaining = regions
    if not first.headline or first.home.article or first.paragraphs(threshold) > 1:
        return False
    container = _find_container(first)
    titled_regions = (
        r
        for r in remaining
        if r.lines[0].block.tag == "h2" and r.paragraphs(threshold) > 1
    )
    return any(
        not (container and container.holds(region.home)) for region in titled_regions
    )


def _find_container(region: TextRegion) -> Element | None:
    """Find the smallest element enclosing a region and its headline, or its <article> or <main>."""
    if not region.headline:
        return region.home.article
    container = region.headline.block.container
    while not container.holds(region.home):
        container = container.parent.container
    return None if container.tag == "body" else container


def _select_main_region(regions: list[TextRegion], threshold: int) -> TextRegion:
    """Select a dense region, preferring a headline, then the most text, then the earliest.

    If any regions are inside <article> or <main>, or have a headline and several paragraphs, only
    those are considered. A headline with a short text still ranks above isolated paragraphs.
    """
    preferred = [
        r
        for r in regions
        if r.home.article or r.headline and r.paragraphs(threshold) > 1
    ]
    candidates = preferred or regions
    min_peak = min(threshold, max(region.peak for region in candidates))
    all_short = all(region.paragraphs(threshold) < 2 for region in candidates)
    eligible = (
        region
        for region in candidates
        if region.peak >= min_peak
        or all_short
        and region.headline
        and region.paragraphs(1) > 1
    )
    return max(eligible, key=lambda region: (region.headline is not None, region.mass))


def _is_lead_section(lead: TextRegion, body: TextRegion, threshold: int) -> bool:
    """Return whether a headline and at most one paragraph introduce `body` in their container."""
    container = lead.headline and lead.headline.block.container
    shares_container = (
        container and container.tag != "body" and container is body.home.parent
    )
    return bool(shares_container) and lead.paragraphs(threshold) < 2 <= body.paragraphs(
        threshold
    )


def _is_continuation(
    main_region: TextRegion, other_region: TextRegion, threshold: int
) -> bool:
    """Return whether the regions form one article, split by e.g. a gallery or a new section."""
    main_elem = main_region.home
    other_elem = other_region.home
    if main_elem.article and main_elem.article.tag == "article":
        return main_elem.article is other_elem.article
    if main_elem.frame is other_elem.frame and (
        main_elem is other_elem or "section" in (main_elem.tag, other_elem.tag)
    ):
        return True
    is_similar = (main_elem.parent, main_elem.tag, main_elem.style) == (
        other_elem.parent,
        other_elem.tag,
        other_elem.style,
    )
    return is_similar and (
        bool(main_elem.style)
        or other_region.peak >= threshold
        and 2 * other_region.mass >= main_region.mass
    )


def _find_headline(main_region: TextRegion, previous_region: TextRegion) -> list[Line]:
    """Return the headline just before the article if they share a container other than <body>."""
    wrapper = main_region.home.parent and main_region.home.parent.container
    ancestor = previous_region.headline and previous_region.headline.block
    while ancestor and ancestor is not wrapper:
        ancestor = ancestor.parent
    return [previous_region.headline] if ancestor and wrapper.tag != "body" else []
