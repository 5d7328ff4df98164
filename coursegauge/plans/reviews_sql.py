"""DuckDB reference queries for the review table jobs."""

from coursegauge.plans.course_data_sql import MARKET_CATALOG

REVIEW_VERDICTS = f"""
SELECT review_id, course_id, count(*) AS copies,
       CASE WHEN course_id IS NULL THEN 'no_course' WHEN id IS NULL THEN 'unknown_course'
            WHEN comment IS NULL THEN 'no_comment' ELSE 'ok' END AS verdict,
       avg_rating AS course_rating
FROM market_reviews LEFT JOIN ({MARKET_CATALOG}) c ON id = course_id GROUP BY ALL"""

UNIFIED_REVIEWS = """
SELECT 'market' AS platform, review_id, course_id, NULL::BIGINT AS user_id, display_name AS username, rate AS rating,
       created_at, comment, NULL::BOOLEAN AS is_reply
FROM market_reviews
UNION
SELECT 'academy', NULL, lecture_id, user_id, username, rating, created_at, comment, is_reply FROM academy_reviews"""

COMMENT_COUNTS_BELOW_MAX = """
SELECT lecture_id, count(*) AS comment_count FROM academy_reviews
WHERE lecture_id IS NOT NULL AND comment IS NOT NULL GROUP BY lecture_id QUALIFY count(*) < max(count(*)) OVER ()"""

COURSE_RANKING = """
SELECT course_id, count(*) AS comment_count, row_number() OVER (ORDER BY count(*) DESC, course_id) AS rank
FROM market_reviews WHERE course_id IS NOT NULL GROUP BY course_id ORDER BY rank"""

COMMENT_LISTS = """
SELECT lecture_id, count(comment) AS comment_count,
       coalesce(list(comment ORDER BY seq) FILTER (comment IS NOT NULL), []) AS comments
FROM academy_reviews WHERE lecture_id IS NOT NULL GROUP BY lecture_id"""

COMMENT_PAGES = """
SELECT lecture_id, page, count(*) AS comment_count, list(comment ORDER BY seq) AS comments
FROM (SELECT *, ((row_number() OVER (PARTITION BY lecture_id ORDER BY seq) - 1) // 167 + 1)::INT AS page
      FROM academy_reviews WHERE lecture_id IS NOT NULL AND comment IS NOT NULL)
GROUP BY lecture_id, page"""

COMMENT_VOLUMES = """
SELECT course_id, count(*) AS review_rows, count(comment) AS comments,
       coalesce(sum(length(comment)), 0)::BIGINT AS comment_chars
FROM market_reviews GROUP BY course_id"""

COURSE_CHUNKS = """
WITH RECURSIVE courses AS MATERIALIZED (
    SELECT course_id, count(*) AS review_rows, sum(count(*)) OVER (ORDER BY course_id)::BIGINT AS rows_so_far,
           coalesce(sum(length(replace(comment, ',', ''))), 0)::BIGINT AS comment_chars
    FROM market_reviews WHERE course_id IS NOT NULL GROUP BY course_id),
openings(size, number, rows_before) AS (
    SELECT unnest([500000, 250]), 1, 0::BIGINT
    UNION ALL
    SELECT size, number + 1, min(rows_so_far) FROM openings JOIN courses ON rows_so_far >= rows_before + size
    GROUP BY size, number)
SELECT course_id, max(number) FILTER (size = 500000) AS chunk, max(number) FILTER (size = 250) AS small_chunk,
       review_rows, comment_chars
FROM courses JOIN openings ON rows_before < rows_so_far GROUP BY course_id, review_rows, comment_chars"""

ACADEMY_ARCHIVE = "SELECT * FROM academy_reviews"
