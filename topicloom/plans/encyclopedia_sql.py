"""DuckDB reference queries for the encyclopedia jobs."""

from string import ascii_lowercase, ascii_uppercase

from topicloom.plans.keywords_sql import REQUEST_TOPICS

CASE_FOLDING = f"'{ascii_uppercase}', '{ascii_lowercase}'"

TITLE_POSITIONS = f"""
SELECT page_id, (coalesce(strpos(wikitext, nullif(title, '')), 0) - 1)::INT AS exact_index,
       (coalesce(strpos(translate(wikitext, {CASE_FOLDING}),
                        translate(nullif(title, ''), {CASE_FOLDING})), 0) - 1)::INT AS folded_index
FROM wiki_pages
"""

NORMAL_TITLES = """
WITH spaced AS (
    SELECT raw_title, regexp_replace(trim(raw_title, ' _'), '[[:space:]_]+', ' ', 'g') AS title
    FROM (SELECT title AS raw_title FROM wiki_pages
          UNION SELECT asked FROM api_replies WHERE api_action = 'query')
), cut AS (
    SELECT *, CASE WHEN regexp_matches(title, ':.*[^ ]') THEN strpos(title, ':')
                   ELSE length(title) END AS head
    FROM spaced
), respelled AS (
    SELECT raw_title, upper(title[1]) || lower(title[2:head]) || title[head + 1:] AS normal_title
    FROM cut
)
SELECT *, count(*) OVER (PARTITION BY normal_title) AS n_spellings FROM respelled
"""

# Query template: ``pages`` can be any table or subquery of pages.
REDIRECT_ENDS = r"""
WITH RECURSIVE links AS (
    SELECT page_id, title,
           regexp_extract_all(wikitext, '(?i)#REDIRECT \[\[(.*?)\]\]', 1)[1] AS written
    FROM {pages}
), steps AS (
    SELECT links.page_id, links.written IS NOT NULL AS redirects, target.page_id AS next_id
    FROM links LEFT JOIN links AS target
         ON target.title = replace(split(links.written, '#')[1], '_', ' ')
), walks AS (
    SELECT page_id AS origin, page_id, redirects, next_id, [page_id] AS path FROM steps
    UNION ALL
    SELECT origin, steps.page_id, steps.redirects, steps.next_id, list_append(path, steps.page_id)
    FROM walks JOIN steps ON steps.page_id = walks.next_id
    WHERE NOT list_contains(path, steps.page_id)
)
SELECT origin AS page_id,
       CASE WHEN NOT redirects THEN 'resolved' WHEN next_id IS NULL THEN 'missing'
            ELSE 'cycle' END AS status,
       CASE WHEN NOT redirects THEN walks.page_id END AS final_page_id,
       CASE WHEN NOT redirects THEN len(path)::INT - 1 END AS hops
FROM walks QUALIFY len(path) = max(len(path)) OVER (PARTITION BY origin)
"""

RESOLVED_REDIRECTS = REDIRECT_ENDS.format(pages="wiki_pages")

REDIRECT_FAULTS = r"""
WITH RECURSIVE written AS (
    SELECT title, regexp_extract_all(wikitext, '(?i)#REDIRECT \[\[(.*?)\]\]', 1)[1] AS link
    FROM wiki_pages
), links AS (
    SELECT title, replace(split(link, '#')[1], '_', ' ') AS target FROM written
), walks AS (
    SELECT title AS origin, target, [title] AS path FROM links
    UNION ALL
    SELECT origin, links.target, list_append(path, title)
    FROM walks JOIN links ON title = walks.target WHERE NOT list_contains(path, title)
), ends AS (
    SELECT *, list_position(path, target) AS loop_start FROM walks
    QUALIFY len(path) = max(len(path)) OVER (PARTITION BY origin)
)
SELECT CASE WHEN loop_start > 0 THEN 'cycle' ELSE 'missing' END AS status,
       CASE WHEN loop_start > 0 THEN list_min(path[loop_start:]) ELSE target END AS culprit,
       count(*) AS n_titles, min(origin) AS first_title
FROM ends WHERE target IS NOT NULL GROUP BY ALL
"""

TOPIC_TITLES = f"""
SELECT topic, (row_number() OVER (PARTITION BY topic ORDER BY title))::INT AS title_rank,
       title, page_id
FROM (SELECT DISTINCT topic FROM ({REQUEST_TOPICS}))
     JOIN (SELECT page_id, title, translate(title, {CASE_FOLDING}) AS folded FROM wiki_pages)
     ON starts_with(folded, topic)
QUALIFY title_rank <= 10
"""

REPLY_DOCUMENTS = """
SELECT *, CASE WHEN json_valid(reply) THEN reply::JSON END AS document FROM api_replies
"""

FETCHED_PAGES = f"""
WITH first_pages AS (
    SELECT fetch_id, document, json_extract(document, '$.query.pages.*')[1] AS page
    FROM ({REPLY_DOCUMENTS}) WHERE api_action = 'query'
), texts AS (
    SELECT *, json_extract(json_extract(page, '$.revisions[#-1]'), '/*') AS body,
           json_type(body) = 'VARCHAR' AS found
    FROM first_pages
)
SELECT fetch_id,
       CASE WHEN document IS NULL THEN 'retry' WHEN found THEN 'ok' ELSE 'no_page' END AS status,
       CASE WHEN found AND json_type(page, '$.pageid') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(page ->> '$.pageid' AS BIGINT) END AS page_id,
       CASE WHEN found AND json_type(page, '$.title') = 'VARCHAR'
            THEN page ->> '$.title' END AS title,
       CASE WHEN found THEN body ->> '$' END AS wikitext
FROM texts
"""

REFRESHED_PAGES = f"""
WITH newest AS (
    SELECT title, fetched_at, wikitext AS fetched
    FROM ({FETCHED_PAGES}) JOIN api_replies USING (fetch_id) WHERE title IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY title ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT title,
       CASE WHEN page_id IS NULL THEN 'inserted'
            WHEN fetched_at > stored_at AND fetched IS DISTINCT FROM wiki_pages.wikitext
            THEN 'updated' ELSE 'kept' END AS outcome,
       CASE WHEN outcome = 'kept' THEN wiki_pages.wikitext ELSE fetched END AS wikitext
FROM wiki_pages FULL JOIN newest USING (title)
"""

PENDING_FETCHES = f"""
WITH listed AS (
    SELECT fetch_id, unnest(json_extract(document, '$[1][*]')) AS element
    FROM ({REPLY_DOCUMENTS}) WHERE api_action = 'opensearch'
), found AS (
    SELECT element ->> '$' AS title, count(DISTINCT fetch_id) AS n_searches
    FROM listed WHERE json_type(element) = 'VARCHAR' GROUP BY ALL
)
SELECT *, 'titles=' || replace(replace(url_encode(title), '%20', '+'), '~', '%7E') AS fetch_query
FROM found ANTI JOIN title_memo USING (title)
"""

PENDING_SEARCHES = f"""
SELECT topic, count(DISTINCT request_id) AS n_requests, count(DISTINCT fetch_id) AS n_attempts,
       'search=' || replace(topic, ' ', '+') AS search_query
FROM ({REQUEST_TOPICS}) LEFT JOIN ({REPLY_DOCUMENTS}) ON asked = topic AND api_action = 'opensearch'
GROUP BY topic HAVING count(*) FILTER (json_type(document, '$[1]') = 'ARRAY') = 0
"""
