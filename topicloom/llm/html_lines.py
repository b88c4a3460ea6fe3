"""Parse an HTML page into lines of text, with blank lines at layout boundaries.

Only elements that never hold body text, such as scripts and menus, are dropped here. An element
that is marked as an article or the main content, or whose name suggests boilerplate, gets its own
zone of lines.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags, grouped by their effect on the extracted text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
PARAGRAPH_TAGS = frozenset(
    "address blockquote br caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 header "
    "hgroup hr li ol p pre section summary ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article aside body center dialog div footer form html main menu nav td".split()
)
BLOCK_TAGS = (
    PARAGRAPH_TAGS | CONTAINER_TAGS | {"table", "tbody", "tfoot", "th", "thead", "tr"}
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe label menu nav noscript object script select "
    "style svg template textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes when their end tag is omitted.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "a": ("a",),
}
# Words that indicate boilerplate anywhere in a class or role.
STRONG_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts breadcrumb breadcrumbs comment comments "
    "complementary contentinfo cookie cookies disqus footer gdpr masthead menubar modal nav navbar "
    "newsletter pagination popup promo sidebar signup sponsored subscribe toolbar topbar "
    "widget".split()
)
# Words that indicate boilerplate if the rest of the name only describes layout. For example,
# "related-links" is boilerplate, but "related-work" is not.
BOILERPLATE_WORDS = STRONG_BOILERPLATE_WORDS | frozenset(
    "alert banner consent dialog foot menu navigation notice related replies reply share sharing "
    "side social sponsor".split()
)
CONTENT_WORDS = frozenset("article articlebody content entry post story".split())
LAYOUT_WORDS = CONTENT_WORDS | frozenset(
    "area articles bar block body bottom box buttons col column container form icons inner item "
    "items left links list main media page panel posts reader right section site slot stories text "
    "thread top unit user wrap wrapper".split()
)

_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifiers such as "has-sidebar" describe an element's surroundings or topic, not its role.
_MODIFIER_NAME_PATTERN = re.compile(
    r"(?i)(?:^|[-_])(?:has|no|with|without|tag|category)[-_]"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")


class Line(NamedTuple):
    """A block of text, with its index in the page (``number``) and non-link length (``unlinked``).

    The layout fields relate it to the previous line in its zone. ``boxes`` is its container depth,
    and ``shared_boxes`` is how many of those containers also enclose the previous line.
    ``continues`` is true if only a single line break separates the two within a paragraph.
    """

    number: int
    text: str
    unlinked: int
    is_title: bool
    blanks_before: int
    boxes: int
    shared_boxes: int
    continues: bool


@dataclass(eq=False)
class Zone:
    """The lines of a page or element, excluding those of nested zones.

    ``mark`` is ``article``, ``main`` or empty. ``suspect`` is true for a form or an element with a
    boilerplate-like name. ``may_wrap`` means it may still wrap the content, because it is a form or
    its name also has a content word. ``holds`` contains the marks of the zone and its descendants,
    plus ``h1`` if any of them has a headline.
    """

    outer: Zone | None = None
    mark: str = ""
    suspect: bool = False
    may_wrap: bool = False
    lines: list[Line] = field(default_factory=list)
    holds: set[str] = field(default_factory=set)
    boxes_in_common: int = 0
    tags_between: list[str] = field(default_factory=list)


class Page(NamedTuple):
    """All lines in document order, and the zones that partition them, parents before children."""

    lines: list[Line]
    zones: list[Zone]


class _Element(NamedTuple):
    tag: str
    hidden: bool
    in_content: bool
    boxes: int
    zone: Zone


def parse_page(html: str) -> Page:
    """Parse HTML into lines and zones, decoding character references and collapsing whitespace."""
    parser = _LineParser()
    # Marked sections have no meaning in HTML, and some parser versions raise on malformed ones.
    parser.feed(html.replace("<![", "<!_["))
    parser.close()
    for zone in reversed(parser.page.zones[1:]):
        zone.holds.add(zone.mark)
        zone.outer.holds |= zone.holds
    return parser.page


def _tokenize_attributes(
    attributes: dict[str, str | None], *keys: str
) -> list[set[str]]:
    """Split each name in the given attributes into a set of lowercase words, skipping modifiers."""
    names = " ".join(attributes.get(key) or "" for key in keys).split()
    relevant_names = (name for name in names if not _MODIFIER_NAME_PATTERN.search(name))
    return [
        {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
        for name in relevant_names
    ]


def _is_likely_boilerplate(classes: list[set[str]], ids: list[set[str]]) -> bool:
    """Return whether an element's class or id tokens suggest boilerplate.

    Ids are often generated from headings, so no word in an id is treated as a strong signal.
    """
    return any(words & STRONG_BOILERPLATE_WORDS for words in classes) or any(
        words & BOILERPLATE_WORDS and words - BOILERPLATE_WORDS <= LAYOUT_WORDS
        for words in classes + ids
    )


class _LineParser(HTMLParser):
    """Collect text lines, counting one blank line per container boundary or paragraph break."""

    def __init__(self) -> None:
        super().__init__()
        self.page = Page([], [Zone()])
        self._open = [_Element("", False, False, 0, self.page.zones[0])]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._unlinked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_line(tag)
            if tag != "br" and self._open_tags["p"]:
                self._close("p")
        while self._open[-1].tag in IMPLIED_END_TAGS.get(tag, ()):
            self._close(self._open[-1].tag)
        if tag not in VOID_TAGS:
            self._open.append(self._element(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_line(tag)
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].hidden:
            self._parts.append(data)
            if not self._open_tags["a"]:
                self._unlinked += len(data.strip())

    def close(self) -> None:
        super().close()
        self._end_line("html")

    def _element(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        _, hidden, in_content, depth, zone = self._open[-1]
        if tag in ("html", "body"):
            attributes = {}
        hidden = (
            (hidden and tag != "main")
            or tag in BOILERPLATE_TAGS
            or "hidden" in attributes
        )
        hidden = hidden or bool(
            attributes and _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        if tag in BLOCK_TAGS and not hidden:
            classes = _tokenize_attributes(attributes, "class", "role", "itemprop")
            ids = [] if tag in HEADING_TAGS else _tokenize_attributes(attributes, "id")
            words = {tag}.union(*classes, *ids)
            mark = min({tag, attributes.get("role")} & {"article", "main"}, default="")
            has_content_word = not CONTENT_WORDS.isdisjoint(words - {tag})
            hidden = "header" in words and not (in_content or has_content_word or mark)
            suspect = tag == "form" or _is_likely_boilerplate(classes, ids)
            if mark or suspect:
                zone = Zone(
                    zone, mark, suspect, may_wrap=tag == "form" or has_content_word
                )
                self.page.zones.append(zone)
            in_content = in_content or bool(mark)
        return _Element(tag, hidden, in_content, depth + (tag in CONTAINER_TAGS), zone)

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1].zone is not self._open[-2].zone:
                self._end_line(tag)
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            *_, depth, zone = self._open[-1]
            zone.boxes_in_common = min(zone.boxes_in_common, depth)

    def _end_line(self, tag: str) -> None:
        *_, depth, zone = self._open[-1]
        if text := " ".join("".join(self._parts).split()):
            n_boundaries = (
                (zone.lines[-1].boxes if zone.lines else 0)
                + depth
                - 2 * zone.boxes_in_common
            )
            line = Line(
                len(self.page.lines),
                text,
                unlinked=min(self._unlinked, len(text)),
                is_title=self._open_tags["h1"] > 0,
                blanks_before=n_boundaries
                + (not PARAGRAPH_TAGS.isdisjoint(zone.tags_between)),
                boxes=depth,
                shared_boxes=zone.boxes_in_common,
                continues=zone.tags_between == ["br"],
            )
            self.page.lines.append(line)
            zone.lines.append(line)
            if line.is_title:
                zone.holds.add("h1")
            zone.boxes_in_common, zone.tags_between = depth, []
        self._parts, self._unlinked = [], 0
        zone.tags_between.append(tag)
