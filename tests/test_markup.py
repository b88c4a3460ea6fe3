import random
import time
from functools import partial

import pytest

from tests import plain_text
from tests.support import (
    apply_column_function,
    assert_rows_equal,
    name_of,
    read_stored_rows,
)
from topicloom.functions import html_markup, wiki_markup
from topicloom.functions.sections import compact_lines
from topicloom.functions.titles import redirect_target
from topicloom.plans import markup

# Synthetic fragments, concatenated at random to generate malformed markup for fuzz tests.
WIKI_FRAGMENTS = (
    "{{ }} {| |} { } | [[ ]] [ ] [[a]] [[a|b]] : & '' ''' ' \" \"\" a b_1 é 😀".split()
)
TAG_FRAGMENTS = (
    "< > / </ <!-- --> <b> </B> <big <br/> <br <a <ref> </ref> <REF <references/> <li> </li> "
    "<pre> </pre> <p re> <math> </math> <math <CODE> </code> math code x é"
).split()
TEXT_FRAGMENTS = (
    "& amp; ; &amp; &lt; &nbsp; &apos; &Eacute; &# &#x &#X 65 0 d800 FEFF 1F600 1114112 99999999 "
    "<< >> . ... , : ( ) [ ] « » a Ж"
).split()
LINE_FRAGMENTS = "== === = ++ * : { | } ( ) . - ! ? a b é".split() + [
    "\n==",
    "==\n",
    "\n",
    "\n",
]
WHITESPACE_FRAGMENTS = [" ", " ", "\n", "\t", "\r", "\u2028"]


def generate_fuzz_texts(fragments, count=1500, longest=16):
    rng = random.Random(7)
    return [
        "".join(rng.choices(fragments + WHITESPACE_FRAGMENTS, k=n % longest))
        for n in range(count)
    ]


@pytest.mark.parametrize(
    "step, plain, scraps",
    [
        (wiki_markup.drop_nested, plain_text.drop_nested, WIKI_FRAGMENTS),
        (wiki_markup.expand_links, plain_text.expand_links, WIKI_FRAGMENTS[6:]),
        (wiki_markup.strip_emphasis, plain_text.strip_emphasis, WIKI_FRAGMENTS[15:]),
        (html_markup.decode_entities, plain_text.decode_entities, TEXT_FRAGMENTS[:18]),
        (html_markup.strip_tags, plain_text.strip_tags, TAG_FRAGMENTS),
        (html_markup.discard_elements, plain_text.discard_elements, TAG_FRAGMENTS),
        (
            html_markup.number_placeholders,
            plain_text.number_placeholders,
            TAG_FRAGMENTS,
        ),
        (html_markup.tidy, plain_text.tidy, TEXT_FRAGMENTS[18:]),
        (
            partial(wiki_markup.clean_wikitext, keep_links=True),
            partial(plain_text.clean_wikitext, keep_links=True),
            WIKI_FRAGMENTS + TAG_FRAGMENTS + TEXT_FRAGMENTS,
        ),
    ],
    ids=name_of,
)
def test_cleaning_step_matches_reference_on_malformed_markup(
    spark, step, plain, scraps
):
    texts = generate_fuzz_texts(scraps, count=6000, longest=30)
    for text, cleaned in zip(texts, apply_column_function(spark, step, texts)):
        assert cleaned == plain(text), repr(text)


@pytest.mark.parametrize("as_html", [False, True])
def test_compact_lines_matches_reference(spark, as_html):
    texts = generate_fuzz_texts(LINE_FRAGMENTS, count=4000, longest=40)
    for text, lines in zip(
        texts,
        apply_column_function(spark, partial(compact_lines, as_html=as_html), texts),
    ):
        actual = [(line["kind"], line["text"]) for line in lines]
        assert actual == plain_text.compact_lines(text, as_html), repr(text)


@pytest.mark.parametrize(
    "step, cases",
    [
        (
            wiki_markup.drop_nested,
            {"{{a{{b}}c": "{{ac", "{{{1}}}": "}", "a\n b\nc": "a\n\nc"},
        ),
        (
            wiki_markup.expand_links,
            {
                "[[a|b]]s [[a|]]x [[:Cat:x]]": "bs ax :Cat:x",
                "[[File:q|see [[c]] d]]!": "!",
                "[http://e.example the site][1]": "the site",
            },
        ),
        (
            partial(wiki_markup.expand_links, namespaces=["Help"]),
            {"[[Help:Index|help]] [[Talk:Index|talk]]": "help "},
        ),
        (
            html_markup.decode_entities,
            {
                "&amp;nbsp;": "\xa0",
                "&amp;amp;deg;": "&deg;",
                "&apos;&#x1F600;": "&apos;😀",
            },
        ),
        (
            partial(html_markup.decode_entities, drop_astral=True),
            {"&#x1F600;&#65;😀": "A😀"},
        ),
        (
            html_markup.number_placeholders,
            {
                "<math>x</math><math>x</math><math>y</math>": "formula_1formula_1formula_3"
            },
        ),
        (wiki_markup.clean_wikitext, {None: None, "": "", "&lt;b&gt;''a''": '"a"'}),
    ],
    ids=name_of,
)
def test_cleaning_step_returns_expected_output(spark, step, cases):
    assert apply_column_function(spark, step, list(cases)) == list(cases.values())


def test_large_unbalanced_pages_are_cleaned_quickly_without_truncation(spark):
    # Synthetic pages made of repeated, unclosed opening delimiters.
    delimiters = [
        "{{",
        "[[",
        "[a",
        "<!--",
        "<br ",
        "<b ",
        "<ref>",
        "<math>",
        "&#",
        "a]",
        "''\"a",
    ]
    delimiters += ["<math ", "=", "#REDIRECT [["]
    pages = [delimiter * 100_000 + " end" for delimiter in delimiters]
    pages.append("{{" * 100_000 + "}}" * 100_000 + "the end")
    start_time = time.monotonic()
    cleaned = apply_column_function(spark, wiki_markup.clean_wikitext, pages)
    assert all(
        len(lines) <= 1 for lines in apply_column_function(spark, compact_lines, pages)
    )
    assert not any(apply_column_function(spark, redirect_target, pages))
    assert time.monotonic() - start_time < 60
    assert all(text.endswith("end") for text in cleaned)
    assert cleaned[-1] == "the end"


@pytest.mark.parametrize(
    "job, plain",
    [
        (markup.markup_drop_nested, plain_text.drop_nested),
        (markup.markup_expand_links, plain_text.expand_links),
        (markup.markup_strip_emphasis, plain_text.strip_emphasis),
        (markup.markup_decode_entities, plain_text.decode_entities),
        (markup.markup_strip_tags, plain_text.strip_tags),
        (markup.markup_discard_elements, plain_text.discard_elements),
        (markup.markup_number_placeholders, plain_text.number_placeholders),
        (markup.markup_tidy_text, plain_text.tidy),
        (markup.clean_page_text, plain_text.clean_wikitext),
    ],
    ids=name_of,
)
def test_job_matches_reference_on_stored_pages(spark, data_dir, job, plain):
    pages = read_stored_rows(data_dir, "wiki_pages", "page_id", "wikitext")
    assert_rows_equal(
        job(spark, data_dir),
        [(page_id, text and plain(text)) for page_id, text in pages],
    )


def test_clean_web_pages_matches_reference(spark, data_dir):
    pages = read_stored_rows(data_dir, "pages", "page_id", "html")
    expected = [
        (page_id, html and plain_text.clean_html(html)) for page_id, html in pages
    ]
    assert_rows_equal(markup.clean_web_pages(spark, data_dir), expected)


def test_compact_sections_matches_reference_on_stored_pages(spark, data_dir):
    expected = [
        (page_id, line_number, *line)
        for page_id, text in read_stored_rows(
            data_dir, "wiki_pages", "page_id", "wikitext"
        )
        for line_number, line in enumerate(
            plain_text.compact_lines(plain_text.clean_wikitext(text or "")), start=1
        )
    ]
    assert_rows_equal(markup.compact_sections(spark, data_dir), expected)
