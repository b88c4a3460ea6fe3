"""Tests for HTML main-text extraction. All pages here, and their user comments, are synthetic."""

import html
import re
from itertools import groupby

import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows, read_stored_rows
from topicloom.llm.__main__ import main
from topicloom.llm.html_extraction import (
    LineBlockConfig,
    extract_main_text,
    main_text,
    surges_and_dives,
)

BLOCKS = ["A title", generate_text(1, 60), "Yes.", generate_text(2, 40), "The end."]
ARTICLE_HTML = f"<h1>{BLOCKS[0]}</h1>" + "".join(
    f"<p>{block}</p>" for block in BLOCKS[1:]
)
LINK_LIST_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">{generate_text(i, 6)}</a>' for i in range(20))
    + "</ul>"
)
ASIDE_HTML = f"<p>{generate_text(3, 20)}</p>"

LAYOUTS = {
    "marked by elements": (
        f"<header><h1>Site</h1>{LINK_LIST_HTML}</header><main><div>{ASIDE_HTML}</div><article>{ARTICLE_HTML}"
        f"<footer>{ASIDE_HTML}</footer></article><aside>{ASIDE_HTML * 9}</aside></main><form>{ASIDE_HTML}</form>"
    ),
    "marked by names": (
        f'<div id="cookieNotice">{ASIDE_HTML}</div><div class="page has-sidebar"><div>{ARTICLE_HTML}</div>'
        f'<div class="ad-slot">{ASIDE_HTML}</div>'
        f'<ol class="comments"><li><article>{ASIDE_HTML * 9}</ol></div>'
    ),
    "not marked": f"<div>{LINK_LIST_HTML}</div><div>{ASIDE_HTML}</div><div>{ARTICLE_HTML}</div><div>{ASIDE_HTML}</div>",
    "title in its own box": ARTICLE_HTML.replace("<h1>", "<div><h1>").replace(
        "</h1>", "</h1></div><div>"
    ),
    "interrupted": ARTICLE_HTML.replace(
        "<p>Yes", f'<div class="ad">{ASIDE_HTML}</div><div><img></div><p>Yes'
    ),
    "a box for each paragraph": (
        "<article>" + ARTICLE_HTML.replace("<p>", "<div><p>").replace("</p>", "</div>")
    ),
    "laid out by a table": f"<table><tr><td>{LINK_LIST_HTML}<td>{ARTICLE_HTML}<td>{ASIDE_HTML}</table>",
    "with a table of data": ARTICLE_HTML.replace(
        "<p>Yes.</p>", "<table><tbody><tr><td>Yes.</table>"
    ),
    "wrapped in a form": f"<form>{ASIDE_HTML}<main>{ARTICLE_HTML}</main></form>",
    "an article in a form": f"<form><label>Name</label><article>{ARTICLE_HTML}</article></form>{ASIDE_HTML}",
    "unmarked in a form": f"<form><div>{ARTICLE_HTML}</div></form><div>{ASIDE_HTML}</div>",
    "in a box named after its sidebar": (
        f'<div class="content-sidebar-wrap"><article>{ARTICLE_HTML}</article>'
        f'<div class="sidebar">{ASIDE_HTML * 9}</div></div>'
    ),
    "open to comments": f'<main><article class="post comments-open">{ARTICLE_HTML}</article></main>',
    "a comment beside it": f"<article>{ARTICLE_HTML}</article><article>{ASIDE_HTML * 9}</article>",
    "a comment within it": f"<article>{ARTICLE_HTML}<section><article>{ASIDE_HTML * 9}</article></section>",
    "a comment in the main part": f"<main>{ARTICLE_HTML}<article>{ASIDE_HTML * 9}</article></main>",
    "a teaser": f"<article><h1>More</h1>{ASIDE_HTML * 9}</article><main><article>{ARTICLE_HTML}</main>",
    "furniture within it": (
        f'<article>{ARTICLE_HTML}<div class="share-buttons">Share</div><form>{ASIDE_HTML}</form>'
        f'<section id="comments">{ASIDE_HTML * 9}</section><p class="google-ad">{generate_text(3, 30)}</article>'
    ),
    "its headline in a banner": (
        "<article>"
        + ARTICLE_HTML.replace("<h1>", '<div class="banner"><h1>').replace(
            "</h1>", "</div>"
        )
    ),
    "hidden parts": (
        f'<title>{ASIDE_HTML}</title><script>"</p>{ASIDE_HTML}"</script><style>p {{}}</style><!-- {ASIDE_HTML} -->'
        f'<![odd]><p hidden>x<p style="display: none">y</p>{ARTICLE_HTML}'
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(f"<html><body>{LAYOUTS[layout]}") == "\n".join(BLOCKS)


@pytest.mark.parametrize("n_words", [2, 40])
@pytest.mark.parametrize("n_others", [240, 300, 30_000])
def test_extracts_short_article_regardless_of_other_text_length(n_words, n_others):
    page = f"<div><p>{generate_text(2, n_others)}</div><article><p>{generate_text(1, n_words)}</article>"
    assert main_text(page) == generate_text(1, n_words)


@pytest.mark.parametrize("inner", ["article", "div"])
@pytest.mark.parametrize("wrapper", ["form", 'div class="content-sidebar-wrap"'])
def test_extracts_wrapped_article_without_headline(wrapper, inner):
    page = f"<div>Our site</div><{wrapper}><{inner}><p>{BLOCKS[1]}<p>{BLOCKS[3]}"
    assert main_text(page) == f"{BLOCKS[1]}\n{BLOCKS[3]}"


def test_keeps_sections_and_headings_with_boilerplate_like_names():
    page = (
        f'<article><section id="social-history">{BLOCKS[1]}</section>'
        '<h2 id="side-effects">Yes.</h2><section class="related-work">Little.</section>'
        '<h2 id="cookies">Cookies</h2></article>'
    )
    assert main_text(page) == f"{BLOCKS[1]}\nYes.\nLittle.\nCookies"


def test_does_not_fall_back_to_boilerplate_when_article_is_empty():
    assert (
        main_text(
            f'<div class="ad">{ASIDE_HTML * 9}</div><article></article><form>Search'
        )
        == ""
    )


@pytest.mark.parametrize("box", ["article", "main", "div"])
def test_link_list_does_not_truncate_article(box):
    long_text = generate_text(4, 170)
    items = ["one", "two", "three"]
    short_text = generate_text(5, 60)
    items_html = "".join(f'<li><a href="/{item}">{item}</a>' for item in items)
    page = f"<div>{LINK_LIST_HTML}</div><{box}><p>{long_text}<ul>{items_html}</ul><p>{short_text}</{box}><div>{ASIDE_HTML}"
    assert main_text(page) == "\n".join([long_text, *items, short_text])


def test_keeps_links_at_article_boundaries_and_drops_link_only_article():
    page = f"<article><p><a>By us</a>{ARTICLE_HTML}<p><a>Source</a></article><article><a>Next</a>"
    assert main_text(page) == "\n".join(["By us", *BLOCKS, "Source"])


@pytest.mark.parametrize(
    "sizes", [(2, 30, 170, 3, 40, 150, 25, 2), (170, 30, 2), (2, 30, 170)]
)
@pytest.mark.parametrize("line_break", [" ", "<br>", "<br/>"])
def test_keeps_paragraphs_in_separate_divs_regardless_of_length(sizes, line_break):
    texts = [
        f"{generate_text(i, size)}{line_break}Yes." for i, size in enumerate(sizes)
    ]
    divs_html = "".join(f"<div><p>{text}</p></div>" for text in texts)
    expected = re.sub("<br/?>", "\n", "\n".join(texts))
    assert (
        main_text(f"<div>{LINK_LIST_HTML}</div>{divs_html}<div>{LINK_LIST_HTML}</div>")
        == expected
    )
    assert (
        main_text(
            f"<div>{ASIDE_HTML}</div><div>{divs_html}</div><div>{ASIDE_HTML}</div>"
        )
        == expected
    )


def test_drops_menu_between_plain_divs():
    page = f"<div>{BLOCKS[1]}</div><div>{LINK_LIST_HTML}</div><div>{BLOCKS[3]}</div>"
    assert main_text(page) == f"{BLOCKS[1]}\n{BLOCKS[3]}"


def test_text_regions_span_from_length_surge_to_next_drop():
    lengths = [9, 0, 0, 0, 5, 0, 90, 0, 0, 3, 0, 0, 0, 70, 0, 0, 0, 40, 40]
    assert list(surges_and_dives(lengths, LineBlockConfig())) == [
        slice(4, 10),
        slice(17, 19),
    ]


def test_normalizes_entities_whitespace_and_inline_markup():
    page = "<p> a&amp;b\n &lt;i&gt;&nbsp;c<b>d</b> <a href=x>e</a> &#x1F600; &amp;amp; <p>f &am"
    assert main_text(page) == "a&b <i> cd e 😀 &amp;\nf &am"


def test_handles_edge_case_rows(spark):
    paragraphs = [generate_text(i, 20) for i in range(10_000)]
    pages = [
        None,
        "",
        LINK_LIST_HTML,
        "<div>" * 50_000 + "deep",
        "<p>".join(paragraphs),
        "plain",
        "plain",
    ]
    pages_df = table(
        spark,
        [(None, page, "old") for page in pages],
        "url string, html string, text string",
    )
    expected = ["", "", "", "deep", "\n".join(paragraphs), "plain", "plain"]
    result_df = extract_main_text(with_conflicting_columns(pages_df))
    assert collect_rows(result_df) == [
        (None, *CONFLICTING_COLUMN_NAMES, text) for text in expected
    ]
    assert collect_rows(extract_main_text(table(spark, [], "html string"))) == []


def plain_longest_stretch(page):
    """Return the longest text region using only the line-block distribution method.

    Container tags are replaced with blank lines, which separate the regions.
    """
    page = re.sub(r"(?s)<head>.*</head>|<!--.*?-->|<a .*?</a>|</?b>", "", page)
    page = re.sub("<.*?>", "\0" * 4, re.sub(r"(?:</?(?:p|h1|br)>)+", "\0", page))
    lines = [" ".join(html.unescape(line).split()) for line in page.split("\0")]
    runs = groupby(range(len(lines)), lambda i: any(lines[i : i + 3]))
    regions = [[lines[i] for i in run if lines[i]] for _, run in runs]
    return "\n".join(max(regions, key=lambda region: sum(map(len, region))))


def test_line_block_distribution_locates_articles_in_shared_dataset(
    data_dir, monkeypatch
):
    pages = [page for (page,) in read_stored_rows(data_dir, "pages", "html") if page]
    baselines = list(map(plain_longest_stretch, pages))
    # The results differ only when an article is shorter than an adjacent advert or footer.
    assert all(
        baseline == text or len(text) < len(baseline)
        for baseline, text in zip(baselines, map(main_text, pages))
    )
    assert sum(map(str.__eq__, baselines, map(main_text, pages))) >= 0.9 * len(pages)
    div_only_pages = [
        re.sub(r"<(/?)(?:article|footer|nav|div)\b.*?>", r"<\1div>", page)
        for page in pages
    ]
    assert all(
        baseline in text
        for baseline, text in zip(baselines, map(main_text, div_only_pages))
    )
    monkeypatch.setattr("topicloom.llm.html_extraction.surges_and_dives", lambda *_: [])
    assert not any(map(main_text, pages))


def test_cli_extracts_article_elements_from_shared_dataset(spark, data_dir, out_dir):
    expected = []
    for page_id, url, page in read_stored_rows(
        data_dir, "pages", "page_id", "url", "html"
    ):
        article = "".join(re.findall("(?s)<article>(.*)</article>", page or ""))
        blocks = re.sub("</?b>", "", re.sub("</?(p|h1|br)>", "\0", article)).split("\0")
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    main(["page_main_texts", data_dir, out_dir])
    assert_rows_equal(spark.read.parquet(out_dir), expected)
