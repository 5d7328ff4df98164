"""DuckDB reference queries for the review text jobs."""

from coursegauge.plans.course_data_sql import (
    ACADEMY_WORDS,
    IS_CONTENT_TAG,
    STOP_WORDS,
    morphemes,
)

NORMALIZED_COMMENTS = r"""
SELECT DISTINCT review_id, course_id, regexp_replace(lower(comment), '[^\p{L}\p{N}_\t-\r ]', '', 'g') AS comment
FROM market_reviews"""

MARKET_TOKENS = f"""
WITH lists AS (
    SELECT coalesce((SELECT list(term) FROM ({STOP_WORDS})), []) AS stop,
           coalesce((SELECT list(term) FROM aspect_lexicon WHERE language = 'en'), []) AS spared),
split AS (SELECT DISTINCT review_id, coalesce(string_split(comment, ' '), []) AS pieces FROM market_reviews)
SELECT review_id,
       list_filter(pieces,
                   lambda piece: NOT list_contains(stop, lower(piece)) OR list_contains(spared, piece)) AS tokens,
       (len(pieces) - len(tokens))::INT AS removed
FROM split, lists"""

KOREAN_MORPHEMES = f"""
SELECT seq, coalesce(morphemes, []) AS morphemes, coalesce(tags, []) AS tags, coalesce(content, []) AS content_morphemes
FROM academy_reviews LEFT JOIN (
    SELECT seq, list(morpheme ORDER BY place) AS morphemes, list(tag ORDER BY place) AS tags,
           list(morpheme ORDER BY place) FILTER ({IS_CONTENT_TAG}) AS content
    FROM ({morphemes("FROM academy_reviews", "comment")}) GROUP BY seq) m USING (seq)"""

COURSE_REVIEW_TERMS = f"""
WITH counts AS (
    SELECT seq, lecture_id, word, count(*) AS tf, count(*) OVER (PARTITION BY word) AS df
    FROM ({ACADEMY_WORDS}) GROUP BY seq, lecture_id, word),
best AS (
    SELECT lecture_id, word, max(tf * ln(((SELECT count(comment) FROM academy_reviews) + 1) / (df + 1))) AS tfidf_value
    FROM counts WHERE lecture_id IS NOT NULL GROUP BY lecture_id, word)
SELECT *, (row_number() OVER (PARTITION BY lecture_id ORDER BY round(tfidf_value, 9) DESC, word))::INT AS rank
FROM best"""

EXACT_WORD_COUNTS = rf"""
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(lower(comment), '\p{{L}}+')) AS word FROM market_reviews)
WHERE word NOT IN ({STOP_WORDS}) GROUP BY word"""
