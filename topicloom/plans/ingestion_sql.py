"""DuckDB reference queries for the ingestion jobs."""

from topicloom.plans.vocabulary_sql import LATEST_POSTS

# Adds reason, post_id and text to the ``lines`` relation, which must have raw_line and text_key.
PARSED_LINES = r"""
WITH documents AS (
    SELECT DISTINCT raw_line, text_key,
           CASE WHEN json_valid(raw_line) THEN raw_line::JSON END AS document
    FROM lines
), members AS (
    SELECT raw_line,
           arg_max(m.type, m.id) FILTER (m.key = 'id') AS id_type,
           arg_max(m.value ->> '$', m.id) FILTER (m.key = 'id') AS id_value,
           arg_max(m.type, m.id) FILTER (m.key = text_key) AS text_type,
           arg_max(m.value ->> '$', m.id) FILTER (m.key = text_key) AS text_value
    FROM documents, json_each(document) AS m
    GROUP BY raw_line
), judged AS (
    SELECT raw_line, id_value, text_value,
           CASE WHEN document IS NULL THEN 'malformed'
                WHEN json_type(document) <> 'OBJECT' THEN 'not_object'
                WHEN text_type IS NULL THEN 'no_text'
                WHEN text_type = 'NULL' THEN 'null_text'
                WHEN text_type <> 'VARCHAR' THEN 'bad_text'
                WHEN coalesce(id_type, 'NULL') = 'NULL' THEN 'no_id'
                WHEN id_type NOT IN ('BIGINT', 'UBIGINT')
                     OR TRY_CAST(id_value AS BIGINT) IS NULL THEN 'bad_id' END AS reason
    FROM documents LEFT JOIN members USING (raw_line)
)
SELECT lines.*, reason,
       CASE WHEN reason IS NULL THEN TRY_CAST(id_value AS BIGINT) END AS post_id,
       CASE WHEN reason IS NULL THEN text_value END AS text
FROM lines JOIN judged USING (raw_line)
"""

LANDED_LINES = f"""
WITH lines AS (SELECT *, 'text' AS text_key FROM post_lines)
SELECT * FROM ({PARSED_LINES})
"""

CONVERTED_POSTS = f"SELECT post_id, text FROM ({LANDED_LINES}) WHERE reason IS NULL"

QUARANTINED_LINES = f"""
SELECT file_name, line_offset, reason, raw_line FROM ({LANDED_LINES}) WHERE reason IS NOT NULL
"""

LANDING_FILE_REPORT = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY landed_at, file_name) AS delivery
    FROM ({LANDED_LINES})
)
SELECT file_name, count(*) AS n_lines, count(post_id) AS n_accepted, count(reason) AS n_rejected,
       count(DISTINCT post_id) AS n_ids, count(post_id) FILTER (delivery = 1) AS n_first_ids
FROM numbered GROUP BY file_name
"""

MERGED_POSTS = f"""
WITH archive AS ({LATEST_POSTS}), winners AS (
    SELECT post_id, text
    FROM (SELECT post_id, landed_at, text FROM archive
          UNION ALL SELECT post_id, landed_at, text FROM ({LANDED_LINES}) WHERE reason IS NULL)
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY landed_at DESC, text DESC) = 1
)
SELECT post_id, winners.text,
       CASE WHEN archive.text IS NULL THEN 'inserted'
            WHEN archive.text <> winners.text THEN 'updated' ELSE 'kept' END AS outcome
FROM winners LEFT JOIN archive USING (post_id)
"""

RECOVERED_LINES = r"""
WITH matched AS (
    SELECT file_name, line_offset,
           regexp_extract(raw_line, '^\{ ''id'' : ''(\d{1,18})'' , ''text'' : ''(.*)''\}$',
                          ['id', 'text']) AS found
    FROM post_lines
)
SELECT file_name, line_offset, found.id::BIGINT AS old_id, found.text AS text,
       count(*) OVER (PARTITION BY found.id::BIGINT) AS id_uses
FROM matched WHERE found.id <> ''
"""
