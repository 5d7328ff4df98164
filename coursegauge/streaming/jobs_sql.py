"""DuckDB reference queries for the final output of the streaming jobs that have no batch equivalent."""

from coursegauge.plans.course_data_sql import MARKET_CATALOG
from coursegauge.plans.ingestion_sql import ALL_CRAWLED_REVIEWS
from coursegauge.plans.thumbnails_sql import FIRST_THUMBNAILS, LAST_RESPONSES

DISTINCT_CRAWLED_REVIEWS = (
    f"SELECT DISTINCT * EXCLUDE (page, pos, fetch_id) FROM ({ALL_CRAWLED_REVIEWS})"
)

DAILY_REVIEW_COUNTS = f"""
SELECT make_timestamp(epoch_us(created_at))::DATE AS day, coalesce(category, 'Unknown') AS category,
       count(*) AS reviews, count(comment) AS with_comment, avg(rate) FILTER (rate BETWEEN 0.5 AND 5) AS mean_rate
FROM (SELECT DISTINCT * FROM market_reviews) r LEFT JOIN ({MARKET_CATALOG}) c ON id = course_id
WHERE created_at IS NOT NULL GROUP BY 1, 2"""

THUMBNAIL_STATES = f"""
SELECT id, coalesce(action, last_action) AS state, thumbnail, attempts
FROM ({LAST_RESPONSES}) r LEFT JOIN ({FIRST_THUMBNAILS}) t USING (id) WHERE id IN (SELECT id FROM market_courses)"""

HOURLY_CRAWL_HEALTH = """
SELECT source, date_trunc('hour', make_timestamp(epoch_us(fetched_at))) AS hour_start, count(*) AS responses,
       count(*) FILTER (status = 200) AS ok, count(*) FILTER (status IN (429, 503)) AS throttled,
       count(*) FILTER (status IS NULL OR status NOT IN (200, 429, 503)) AS failed,
       max(retry_after) FILTER (status IN (429, 503)) AS max_retry_after
FROM (SELECT kind AS source, fetched_at, status, retry_after FROM listing_pages
      UNION ALL SELECT 'reviews', fetched_at, status, retry_after FROM review_pages
      UNION ALL SELECT 'detail', fetched_at, status, retry_after FROM detail_responses)
GROUP BY ALL"""
