"""DuckDB reference queries for the thumbnail jobs."""

from coursegauge.plans.course_data_sql import MARKET_CATALOG

_RESPONSES_WITH_DECISIONS = """
WITH parsed AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM detail_responses),
images AS (
    SELECT *, CASE WHEN status = 200 AND json_type(document, '$.image_480x270') = 'VARCHAR'
                   THEN nullif(document ->> 'image_480x270', '') END AS image
    FROM parsed)
SELECT fetch_id, course_id, fetched_at,
       CASE WHEN image IS NOT NULL THEN 'image' WHEN status IN (403, 404) THEN 'default'
            WHEN status IN (200, 429, 503) THEN 'retry' ELSE 'drop' END AS action,
       if(status IN (403, 404), 'https://market.example/static/logo.svg', image) AS thumbnail,
       CASE WHEN status = 429 THEN coalesce(retry_after, 10) WHEN status = 503 THEN 10
            WHEN status = 200 AND image IS NULL THEN 0 END AS wait_seconds
FROM images"""

FETCH_DECISIONS = f"SELECT * EXCLUDE (fetched_at) FROM ({_RESPONSES_WITH_DECISIONS})"

FIRST_THUMBNAILS = f"""
SELECT course_id AS id, action, thumbnail FROM ({_RESPONSES_WITH_DECISIONS}) WHERE thumbnail IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY course_id ORDER BY fetch_id) = 1"""

LAST_RESPONSES = f"""
SELECT course_id AS id, count(*) OVER (PARTITION BY course_id) AS attempts, action AS last_action,
       make_timestamp(epoch_us(fetched_at) + wait_seconds::BIGINT * 1000000) AS retry_at
FROM ({_RESPONSES_WITH_DECISIONS}) QUALIFY row_number() OVER (PARTITION BY course_id ORDER BY fetch_id DESC) = 1"""

COURSES_WITH_THUMBNAILS = f"""
SELECT c.* EXCLUDE (seq), thumbnail FROM ({MARKET_CATALOG}) c JOIN ({FIRST_THUMBNAILS}) t USING (id)"""

PENDING_COURSES = f"""
SELECT id, coalesce(attempts, 0) AS attempts, last_action, retry_at
FROM ({MARKET_CATALOG}) c LEFT JOIN ({LAST_RESPONSES}) r USING (id)
WHERE id NOT IN (SELECT id FROM ({FIRST_THUMBNAILS}))"""
