"""Non-Spark reference implementation of fact posts, used to compute expected test results."""

import re

from tests.plain_text import KeywordExtractor, clean_wikitext
from tests.support import collect_rows, run_sql, read_stored_rows
from topicloom.plans.encyclopedia_sql import (
    FETCHED_PAGES,
    PENDING_FETCHES,
    RESOLVED_REDIRECTS,
    TOPIC_TITLES,
)
from topicloom.plans.keywords_sql import REQUEST_TOPICS

FINAL_TEXTS_SQL = f"""
SELECT list(origin.title), coalesce(reached.wikitext, '')
FROM ({RESOLVED_REDIRECTS}) JOIN wiki_pages AS origin USING (page_id)
     JOIN wiki_pages AS reached ON reached.page_id = final_page_id
GROUP BY reached.wikitext
"""

TITLE_HITS_SQL = f"""
SELECT title, count(*) FROM ({REQUEST_TOPICS}) JOIN ({TOPIC_TITLES}) USING (topic) GROUP BY title
"""


def fact_texts(folder, summarize=KeywordExtractor.top):
    """Return the fact post text for each title that resolves to a page."""
    extractor = KeywordExtractor(read_stored_rows(folder, "word_lexicon"))
    texts = {}
    for titles, wikitext in collect_rows(run_sql(folder, FINAL_TEXTS_SQL)):
        keywords = [
            entry[0] for entry in summarize(extractor, clean_wikitext(wikitext))
        ]
        texts |= {title: " ".join([title, *keywords]) for title in titles}
    return texts


def requested_facts(folder):
    """Return ``(title, post_text, from_memo, hits)`` for titles matched by the submitted texts."""
    memo = dict(read_stored_rows(folder, "title_memo"))
    texts = fact_texts(folder) | memo
    hits = collect_rows(run_sql(folder, TITLE_HITS_SQL))
    return [
        (title, texts[title], title in memo, count)
        for title, count in hits
        if title in texts
    ]


def crawled_posts(folder):
    """Return ``(title, status, final_title, word_post, phrase_post)`` for each pending fetch."""
    extractor = KeywordExtractor(read_stored_rows(folder, "word_lexicon"))
    latest_first_sql = f"""
        SELECT title, wikitext FROM ({FETCHED_PAGES}) JOIN api_replies USING (fetch_id)
        WHERE title IS NOT NULL ORDER BY fetched_at DESC, fetch_id DESC"""
    pages = dict(collect_rows(run_sql(folder, latest_first_sql)))

    def resolve_post(title, current_title, visited):
        if current_title not in pages or current_title in visited:
            return (
                title,
                "cycle" if current_title in visited else "waiting",
                None,
                None,
                None,
            )
        if redirect := re.search(r"(?ia)#REDIRECT \[\[(.*?)\]\]", pages[current_title]):
            return resolve_post(
                title,
                redirect[1].split("#")[0].replace("_", " "),
                {current_title, *visited},
            )
        text = clean_wikitext(pages[current_title])
        summaries = extractor.top(text), extractor.phrases(text)
        return (
            title,
            "ready",
            current_title,
            *(" ".join([title, *(entry[0] for entry in s)]) for s in summaries),
        )

    return [
        resolve_post(row[0], row[0], set())
        for row in collect_rows(run_sql(folder, PENDING_FETCHES))
    ]
