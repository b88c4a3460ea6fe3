"""DuckDB reference query for the archive, rebuilding each version from all posts up to its day."""

ARCHIVE_VERSIONS = """
WITH days AS (
    SELECT row_number() OVER (ORDER BY landed_day) AS version_no, landed_day,
           row_number() OVER (ORDER BY landed_day DESC) <= 3 AS is_kept
    FROM (SELECT DISTINCT landed_at::DATE AS landed_day FROM posts)
), contents AS (
    SELECT version_no, post_id, max({'at': landed_at, 'text': coalesce(text, '')}).text AS text
    FROM days JOIN posts ON landed_at::DATE <= landed_day GROUP BY version_no, post_id
), compared AS (
    SELECT *, lag(text) OVER (PARTITION BY post_id ORDER BY version_no) AS text_before FROM contents
)
SELECT version_no, landed_day, count(*) FILTER (text_before IS NULL) AS n_inserted,
       count(*) FILTER (text_before <> text) AS n_updated, is_kept,
       CASE WHEN is_kept THEN count(*) END AS n_posts,
       CASE WHEN is_kept THEN sum(strlen(text))::BIGINT END AS text_bytes
FROM compared JOIN days USING (version_no) GROUP BY version_no, landed_day, is_kept
"""
