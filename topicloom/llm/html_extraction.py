"""Extract the main text of web pages using the line-block distribution function.

With the markup stripped, a page is a sequence of text lines and blank lines. The sum of text
lengths over a sliding window of lines rises sharply where an article begins (a surge) and drops to
zero where it ends (a dive). See Chen, "General web page text extraction based on the line-block
distribution function" (2010).

Each surge-to-dive span of a page is a candidate, and one of them is selected. The markup is only
used to rank the candidates and to decide how far to expand the selected one.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, compress, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame

from topicloom.llm.batches import map_texts
from topicloom.llm.html_lines import Line, Page, Zone, parse_page


@dataclass(frozen=True)
class LineBlockConfig:
    """Window size and thresholds for the line-block distribution.

    A block is ``window`` lines. A surge is a block of at least ``surge`` characters, or the zone's
    largest block if none reaches that threshold. On pages without article markup, the article's
    container is inferred from the spans that are at least ``share`` times as long as the longest.
    """

    window: int = 3
    surge: int = 80
    share: float = 0.5


def extract_main_text(
    pages: DataFrame, html: str = "html", blocks: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Replace the ``html`` column with ``text``, holding the article's text blocks, one per line.

    This is a map-only operation with no shuffle. Each row is parsed in full and independently, so
    duplicate rows are preserved. Ties go to the first span. Malformed markup is parsed on a
    best-effort basis. Null and empty pages, and those with only links or boilerplate, yield an
    empty string. Other columns pass through, nulls included, except that an existing ``text``
    column is overwritten. Empty input returns an empty DataFrame.
    """

    def extract(contents: list[bytes]) -> list[list[str]]:
        return [
            [
                main_text(content.decode(errors="replace"), blocks)
                for content in contents
            ]
        ]

    return map_texts(pages, html, "text string", lambda: extract)


def main_text(html: str, blocks: LineBlockConfig = LineBlockConfig()) -> str:
    """Return a page's main text: its top-ranked span, expanded to the enclosing article."""
    page = parse_page(html)
    contexts = _compute_zone_contexts(page)
    candidates = [
        (rank, profile)
        for zone, context in contexts.items()
        if (rank := _rank_zone(profile := _build_zone_profile(zone, blocks), context))
    ]
    if not candidates:
        return ""
    _, best = max(candidates, key=lambda candidate: candidate[0])
    article_lines = _expand_article(best, contexts, blocks)

    # A headline is often a link or in its own container, so it falls just before the span.
    if not any(line.is_title for line in article_lines):
        preceding_lines = page.lines[: article_lines[0].number][-blocks.window :]
        article_lines[:0] = [line for line in preceding_lines if line.is_title][-1:]
    return "\n".join(line.text for line in article_lines)


class _ZoneContext(NamedTuple):
    """Markup signals from a zone and its ancestors.

    ``doubt`` is 1 inside a suspect element that may wrap the content, and 2 inside boilerplate.
    """

    doubt: int
    in_main: bool
    articles: int


class _ZoneProfile(NamedTuple):
    """A zone's prose length per line, its spans, and whether it reaches the surge threshold."""

    zone: Zone
    lengths: list[int]
    stretches: list[range]
    surges: bool


def _compute_zone_contexts(page: Page) -> dict[Zone, _ZoneContext]:
    """Compute each zone's context from its own markup and that of its ancestors.

    A boilerplate-like name is ignored if the zone contains the main element or a headline, as a
    page wrapper does.
    """
    contexts: dict[Zone, _ZoneContext] = {}
    for zone in page.zones:
        penalty, in_main, article_depth = contexts.get(zone.outer, (0, False, 0))
        content_markers = {"main", "h1", "article"} if zone.may_wrap else {"main", "h1"}
        if zone.suspect and zone.holds.isdisjoint(content_markers):
            penalty = max(penalty, 1 if zone.may_wrap else 2)
        marks = in_main or zone.mark == "main", article_depth + (zone.mark == "article")
        contexts[zone] = _ZoneContext(penalty, *marks)
    return contexts


def _build_zone_profile(zone: Zone, blocks: LineBlockConfig) -> _ZoneProfile:
    """Compute a zone's prose lengths and candidate spans.

    Link text is not counted. Containers inside an article or main zone add no blank lines.
    """
    lengths = [
        line.unlinked if zone.mark or 3 * line.unlinked >= len(line.text) else 0
        for line in zone.lines
    ]
    padded: list[int] = []
    positions = []
    for line, length in zip(zone.lines, lengths):
        padded += [
            *[0] * (0 if zone.mark else min(line.blanks_before, blocks.window)),
            length,
        ]
        positions.append(len(padded) - 1)
    spans = [
        range(bisect_left(positions, span.start), bisect_left(positions, span.stop))
        for span in surges_and_dives(padded, blocks)
    ]
    return _ZoneProfile(
        zone, lengths, spans, max(block_sums(padded, blocks)) >= blocks.surge
    )


def _rank_zone(profile: _ZoneProfile, context: _ZoneContext) -> tuple | None:
    """Return a sort key for how likely the zone's longest span is article text, or None to skip it.

    Among articles, one with a headline ranks first, then the outermost: the others are comments or
    teasers. A main element with its own headline and surge ranks as an article.
    """
    zone, lengths, spans, has_surge = profile
    if not spans or context.doubt == 2 or (context.doubt and not has_surge):
        return None
    has_title = any(line.is_title for line in zone.lines)
    has_body = any(
        length and not line.is_title for line, length in zip(zone.lines, lengths)
    )
    is_article = context.articles > 0 or (
        zone.mark == "main" and has_title and has_surge
    )
    return (
        has_body and (has_surge or is_article or context.in_main),
        -context.doubt,
        context.in_main,
        is_article,
        is_article and has_title,
        -context.articles,
        max(sum(lengths[i] for i in span) for span in spans),
    )


def _expand_article(
    best: _ZoneProfile, contexts: dict[Zone, _ZoneContext], blocks: LineBlockConfig
) -> list[Line]:
    """Return the enclosing article's lines, excluding boilerplate and nested articles.

    Without article markup, fall back to the surrounding prose.
    """
    zone, lengths, spans, _ = best
    if contexts[zone].articles:
        best_context = contexts[zone]
        while zone.mark != "article":
            zone = zone.outer
        article_zones = {zone}
        for child, context in contexts.items():
            in_article = (
                context.doubt <= best_context.doubt
                and context.articles == best_context.articles
            )
            if in_article and child.outer in article_zones:
                article_zones.add(child)
        return sorted(
            line for article_zone in article_zones for line in article_zone.lines
        )
    if zone.mark:
        prose_indices = [i for i, length in enumerate(lengths) if length]
        article_range = range(prose_indices[0], prose_indices[-1] + 1)
    else:
        article_range = _find_unmarked_article(zone.lines, lengths, spans, blocks)
    content_indices = _find_lines_adjacent_to_prose(zone.lines, lengths).union(*spans)
    return [zone.lines[i] for i in article_range if i in content_indices]


def _find_unmarked_article(
    lines: list[Line], lengths: list[int], spans: list[range], blocks: LineBlockConfig
) -> range:
    """Return the line range covering all spans in the article's container, plus adjacent prose.

    That container is the smallest one holding the long spans and more than one paragraph.
    """
    totals = [sum(lengths[i] for i in span) for span in spans]
    min_length = blocks.share * max(totals)
    long_spans = [span for span, total in zip(spans, totals) if total >= min_length]
    start, stop = long_spans[0].start, long_spans[-1].stop
    while start and lines[start].continues:
        start -= 1
    while stop < len(lines) and lines[stop].continues:
        stop += 1

    # Container depth at the gap before each line, with -1 sentinels at both ends of the page.
    gap_depths = [-1, *(line.shared_boxes for line in lines[1:]), -1]
    if all(line.continues for line in lines[start + 1 : stop]):
        depth = max(gap_depths[start], gap_depths[stop], 0)
    else:
        depth = min(gap_depths[start + 1 : stop])
    while gap_depths[start] >= depth:
        start -= 1
    while gap_depths[stop] >= depth:
        stop += 1

    overlapping = [span for span in spans if span.start < stop and start < span.stop]
    first = overlapping[0].start
    last = overlapping[-1].stop
    while first > start and lengths[first - 1]:
        first -= 1
    while last < stop and lengths[last]:
        last += 1
    return range(first, last)


def _find_lines_adjacent_to_prose(lines: list[Line], lengths: list[int]) -> set[int]:
    """Return the indices of lines that are not separated from prose by a container boundary.

    Links in their own container are treated as a menu.
    """
    boundaries = (
        not prev.boxes == curr.shared_boxes == curr.boxes
        for prev, curr in pairwise(lines)
    )
    run_ids = list(accumulate(boundaries, initial=0))
    prose_run_ids = set(compress(run_ids, lengths))
    return {i for i, run_id in enumerate(run_ids) if run_id in prose_run_ids}


def block_sums(lengths: list[int], blocks: LineBlockConfig) -> list[int]:
    """Return the sliding-window sum of lengths starting at each line, plus a trailing zero."""
    return [sum(lengths[i : i + blocks.window]) for i in range(len(lengths) + 1)]


def surges_and_dives(lengths: list[int], blocks: LineBlockConfig) -> Iterator[slice]:
    """Yield each span that contains a surge, from its first text line to the next empty block."""
    sums = block_sums(lengths, blocks)
    threshold = min(blocks.surge, max(sums))
    start = None
    for i, total in enumerate(sums):
        if total and start is None and lengths[i]:
            start = i
        elif not total and start is not None:
            if max(sums[start:i]) >= threshold:
                yield slice(start, i)
            start = None
