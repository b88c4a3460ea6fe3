"""DuckDB SQL reference queries for the keyword jobs."""

from topicloom.plans.vocabulary_sql import LATEST_POSTS

# Requires a ``texts(id, text)`` relation.
TEXT_WORDS = """
WITH cut AS (
    SELECT id, split(regexp_replace(regexp_replace(regexp_replace(
               text, '[^A-Za-z ]', '', 'g'), ' .. ', ' ', 'g'), ' . ', ' ', 'g'), ' ') AS pieces
    FROM texts
)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY place))::INT AS word_no,
       lower(piece) AS word
FROM (SELECT id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM cut)
WHERE piece <> '' AND piece NOT IN (SELECT word FROM word_lexicon WHERE is_stop)
"""

# Requires a ``texts(id, text)`` relation.
TEXT_KEYWORDS = f"""
WITH counted AS (
    SELECT id, CASE WHEN pos_tag = 'NNS' THEN regexp_replace(word, 's$', '') ELSE word END
               AS keyword,
           count(*) AS occurrences
    FROM ({TEXT_WORDS}) LEFT JOIN word_lexicon USING (word)
    WHERE NOT regexp_matches(coalesce(pos_tag, ''), '(DT|CC)$') GROUP BY ALL
)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY occurrences DESC, keyword DESC))::INT
           AS keyword_rank,
       keyword, occurrences
FROM counted QUALIFY keyword_rank <= 10
"""

KEYWORD_TOKENS = f"""
WITH texts AS (SELECT post_id AS id, text FROM ({LATEST_POSTS}))
SELECT id AS post_id, word_no, word FROM ({TEXT_WORDS})
"""

POST_KEYWORDS = f"""
WITH texts AS (SELECT post_id AS id, text FROM ({LATEST_POSTS}))
SELECT id AS post_id, keyword_rank, keyword, occurrences FROM ({TEXT_KEYWORDS})
"""

REQUEST_PARAMETERS = """
WITH pieces AS (
    SELECT request_id, endpoint, generate_subscripts(split(query_string, '&'), 1) AS place,
           regexp_extract(unnest(split(query_string, '&')), '(?s)^([^=]*)=(.+)$',
                          ['name', 'value']) AS pair
    FROM service_requests
), decoded AS (
    SELECT *, list_transform([pair.name, pair.value], lambda half: decode(unhex(array_to_string(
               list_transform(
                   regexp_extract_all(replace(half, '+', ' '), '(?s)%[[:xdigit:]]{2}|.'),
                   lambda unit: CASE WHEN length(unit) = 3 THEN unit[2:] ELSE hex(unit) END),
               '')), 'replace')) AS halves
    FROM pieces WHERE pair.value <> ''
)
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY place))::INT AS param_no,
       endpoint, halves[1] AS param_name, halves[2] AS param_value
FROM decoded
"""

REQUEST_TOPICS = f"""
WITH texts AS (
    SELECT request_id AS id,
           CASE http_method WHEN 'POST' THEN payload WHEN 'GET' THEN asked END AS text
    FROM service_requests
         LEFT JOIN (SELECT request_id, arg_min(param_value, param_no) AS asked
                    FROM ({REQUEST_PARAMETERS}) WHERE param_name = 'topic' GROUP BY request_id)
         USING (request_id)
    WHERE endpoint = '/addtopic'
)
SELECT id AS request_id, 'word' AS kind, keyword_rank AS topic_no, keyword AS topic
FROM ({TEXT_KEYWORDS})
UNION ALL
SELECT id, 'pair', word_no, word || ' ' || lead(word) OVER (PARTITION BY id ORDER BY word_no) AS two
FROM ({TEXT_WORDS}) QUALIFY two IS NOT NULL
"""

# Lexicon baseline on the held-out set: the evaluation metrics that don't depend on the tagger.
HELD_OUT_LEXICON_HITS = """
WITH tokens AS (
    SELECT unnest(tokens, recursive := true) FROM tagged_sentences
    WHERE md5(array_to_string([token.word FOR token IN tokens], ' ')) < '333'
)
SELECT tag AS pos_tag, count(*) AS n_words,
       count(*) FILTER (tag = word_lexicon.pos_tag) AS n_lexicon_right
FROM tokens LEFT JOIN word_lexicon ON word_lexicon.word = lower(tokens.word)
WHERE tag IS NOT NULL GROUP BY tag
"""
