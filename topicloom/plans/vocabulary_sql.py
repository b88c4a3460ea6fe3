"""DuckDB SQL reference queries for the vocabulary jobs."""

LATEST_POSTS = """
SELECT post_id, landed_at, coalesce(text, '') AS text,
       max(author_id) OVER (PARTITION BY post_id) AS author_id
FROM posts
QUALIFY row_number() OVER (
    PARTITION BY post_id ORDER BY landed_at DESC, coalesce(posts.text, '') DESC) = 1
"""

TRAINING_WORDS = r"regexp_extract_all(lower(text), '[\p{L}\p{N}]+')"

POST_WORDS = f"""
SELECT post_id, unnest(words) AS word, unnest(words[2:]) AS next_word
FROM (SELECT post_id, {TRAINING_WORDS} AS words FROM ({LATEST_POSTS}))
"""

POST_TERMS = f"""
SELECT post_id, term
FROM (SELECT post_id, unnest([word, word || ' ' || next_word]) AS term FROM ({POST_WORDS}))
WHERE term IS NOT NULL
"""

CORPUS_SIZE = "(SELECT count(DISTINCT post_id) FROM posts)"

POST_WORD_COUNTS = (
    f"SELECT post_id, word, count(*) AS occurrences FROM ({POST_WORDS}) GROUP BY ALL"
)

WORD_DOCUMENT_FREQUENCY = f"""
SELECT word, count(DISTINCT post_id) AS df, count(*) AS occurrences,
       CASE WHEN 100 * df > 70 * {CORPUS_SIZE} THEN 'too_common'
            WHEN df < 2 THEN 'too_rare' ELSE 'kept' END AS verdict
FROM ({POST_WORDS})
GROUP BY word
"""

BIGRAM_LIKELIHOOD = f"""
WITH pairs AS (
    SELECT word AS first_word, next_word AS second_word, count(*) AS occurrences
    FROM ({POST_WORDS}) WHERE next_word IS NOT NULL GROUP BY ALL
), margins AS (
    SELECT *, occurrences::DOUBLE AS k,
           (sum(occurrences) OVER (PARTITION BY first_word))::DOUBLE AS a,
           (sum(occurrences) OVER (PARTITION BY second_word))::DOUBLE AS b,
           (sum(occurrences) OVER ())::DOUBLE AS t
    FROM pairs
), cells AS (
    SELECT first_word, second_word, occurrences, t,
           unnest([k, a - k, b - k, t - a - b + k]) AS seen,
           unnest([a * b, a * (t - b), (t - a) * b, (t - a) * (t - b)]) AS margin
    FROM margins
)
SELECT first_word, second_word, occurrences, 2 * sum(seen * ln(seen * t / margin)) AS llr
FROM cells WHERE seen > 0
GROUP BY ALL HAVING llr >= 50
"""

DICTIONARY = f"""
WITH counted AS (SELECT term, count(DISTINCT post_id) AS df FROM ({POST_TERMS}) GROUP BY term)
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_id, df, contains(term, ' ') AS is_pair
FROM counted
WHERE df >= 2 AND 100 * df <= 70 * {CORPUS_SIZE}
  AND (NOT contains(term, ' ')
       OR term IN (SELECT first_word || ' ' || second_word FROM ({BIGRAM_LIKELIHOOD})))
"""

TRAINING_VECTORS = f"""
WITH weighted AS (
    SELECT post_id, term, term_id, sqrt(count(*)) * (1 + ln({CORPUS_SIZE} / (df + 1))) AS raw
    FROM ({POST_TERMS}) JOIN ({DICTIONARY}) USING (term)
    GROUP BY post_id, term, term_id, df
)
SELECT post_id, term, term_id, raw / sqrt(sum(raw * raw) OVER (PARTITION BY post_id)) AS weight
FROM weighted
"""
