"""DuckDB reference queries for the results of the page store streams."""

from topicloom.plans.encyclopedia_sql import (
    REDIRECT_ENDS,
    REFRESHED_PAGES,
    RESOLVED_REDIRECTS,
)

# Returns raw wikitext, because the markup can't be stripped in SQL.
REQUESTED_PAGES = f"""
SELECT fetch_id, asked, coalesce(status, 'no_page') AS status, reached.title AS final_title, hops,
       reached.wikitext
FROM api_replies
     LEFT JOIN wiki_pages AS named ON named.title = asked
     LEFT JOIN ({RESOLVED_REDIRECTS}) AS chains ON chains.page_id = named.page_id
     LEFT JOIN wiki_pages AS reached ON reached.page_id = final_page_id
WHERE api_action = 'query'
"""

REFRESHED_LISTING = f"""
WITH refreshed AS (SELECT title AS page_id, * FROM ({REFRESHED_PAGES}))
SELECT title, status, final_page_id AS final_title, hops, wikitext
FROM refreshed JOIN ({REDIRECT_ENDS.format(pages="refreshed")}) USING (page_id)
"""
