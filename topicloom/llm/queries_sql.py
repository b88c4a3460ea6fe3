"""Brute-force DuckDB reference queries for the corpus jobs. Suitable only for small tables."""

from string import ascii_lowercase, ascii_uppercase

# Connected components: label each id with the smallest id reachable from it.
# Requires ``ids`` and ``links``, with every edge listed in both directions.
_COMPONENTS_CTE = """
reached(id, other) AS (
    SELECT id, id FROM ids
    UNION SELECT reached.id, links.other FROM reached JOIN links ON reached.other = links.id),
components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)
"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE ids AS (SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM ids
    WHERE len(list_filter(vector, lambda x: isfinite(x))) = len(vector)
        AND len(list_filter(vector, lambda x: x <> 0)) > 0),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM usable a JOIN usable b ON a.id <> b.id
    WHERE CASE WHEN len(a.vector) = len(b.vector)
        THEN list_cosine_similarity(a.vector, b.vector) >= 0.95 END),
{_COMPONENTS_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE links.id = components.id) AS n_links,
    component_id, id = component_id AS kept
FROM components
"""

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

DOCUMENT_DUPLICATES = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id AS id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT id, shingle FROM (
        SELECT id, n, place, string_agg(word, ' ') OVER (
            PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
        FROM (
            SELECT id, len(words) AS n, unnest(words) AS word,
                generate_subscripts(words, 1) AS place
            FROM worded))
    WHERE place <= greatest(n - 4, 1)),
ids AS MATERIALIZED (
    SELECT id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (id) GROUP BY id),
links AS MATERIALIZED (
    SELECT pairs.id, pairs.other FROM (
        SELECT a.id, b.id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL) pairs
    JOIN ids a ON a.id = pairs.id JOIN ids b ON b.id = pairs.other
    WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)),
{_COMPONENTS_CTE}
SELECT id AS doc_id, n_shingles, component_id, id = component_id AS kept
FROM ids JOIN components USING (id)
"""

BASE_LICENSE_MENTIONS = rf"""
WITH worded AS MATERIALIZED (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
onward AS (
    SELECT doc_id, place - 1 AS place, string_agg(word || ' ', '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS ahead
    FROM (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)),
phrases(phrase, label) AS (VALUES
    ('gnu general public license ', 'gpl'), ('apache license ', 'apache'),
    ('cc by ', 'cc-by'), ('mit license ', 'mit')),
found AS (SELECT doc_id, place, label FROM onward JOIN phrases ON starts_with(ahead, phrase))
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN found USING (doc_id) GROUP BY doc_id
"""

INFILLING_ROUND_TRIPS = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
        [('0x' || substr(sha256(concat('7:', doc_id)), 8 * place + 1, 8))::BIGINT
            FOR place IN range(4)] AS draws
    FROM documents),
cut AS (
    SELECT doc_id, body, n,
        least(draws[1] % (n + 1), draws[2] % (n + 1)) AS low,
        greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS high,
        coalesce(array_to_string(lines[1:low], ''), '') AS head,
        coalesce(array_to_string(lines[low + 1:high], ''), '') AS middle,
        coalesce(array_to_string(lines[high + 1:n], ''), '') AS tail,
        CASE WHEN body = '' OR regexp_matches(body, '<[PSM]>') THEN 'plain'
            WHEN draws[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn)
SELECT doc_id, n, form,
    CASE WHEN form <> 'plain' THEN length(head) END AS prefix_chars,
    CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
        ELSE body END) AS output_sha256,
    sha256(body) AS restored_sha256
FROM cut
"""
