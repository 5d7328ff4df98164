"""DuckDB reference queries for the catalog jobs."""

from coursegauge.plans.course_data_sql import (
    ACADEMY_CATALOG,
    MARKET_CATALOG,
    decimal_number,
    strip_ascii_whitespace,
    whole_number,
)
from coursegauge.plans.ingestion_sql import ALL_LISTINGS


def _name_if_invalid(column: str, parse) -> str:
    return f"CASE WHEN {strip_ascii_whitespace(f'c.{column}')} NOT IN ('', 'N/A') AND {parse(f'c.{column}')} IS NULL THEN '{column}' END"


TYPED_ACADEMY_CATALOG = f"""
SELECT seq, lecture_id, nullif(title, 'N/A') AS title, nullif(level, 'N/A') AS level, nullif(skills, 'N/A') AS skills,
       {whole_number("review_count")} AS review_count, {whole_number("student_count")} AS student_count,
       {decimal_number("star_rate")} AS star_rate, {decimal_number("pay_price")} AS pay_price,
       list_filter([{_name_if_invalid("pay_price", decimal_number)}, {_name_if_invalid("review_count", whole_number)},
                    {_name_if_invalid("star_rate", decimal_number)}, {_name_if_invalid("student_count", whole_number)}],
                   lambda name: name IS NOT NULL) AS bad_columns
FROM academy_courses c"""

CATALOG_WITH_LEVELS = f"""
SELECT id, title, price, headline, last_update_date, c.category, subcategory, topic,
       'https://market.example' || course_url AS course_url, image_url, instructional_level
FROM market_courses c JOIN ({ALL_LISTINGS}) l USING (id) WHERE instructional_level IS NOT NULL"""

UNIFIED_CATALOG = f"""
SELECT 'market' AS platform, id AS course_id, title, instructor_name, avg_rating AS rating,
       num_subscribers AS students, 'https://market.example' || course_url AS url
FROM ({MARKET_CATALOG})
UNION ALL
SELECT 'academy', lecture_id, nullif(title, 'N/A'), nullif(instructor_name, 'N/A'), {decimal_number("star_rate")},
       {whole_number("student_count")}, 'https://academy.example/course/' || nullif(slug, 'N/A')
FROM ({ACADEMY_CATALOG})"""

COMMENT_RECONCILIATION = f"""
WITH counted AS (
    SELECT course_id, count(DISTINCT review_id) FILTER (comment IS NOT NULL) AS found
    FROM market_reviews WHERE course_id IS NOT NULL GROUP BY course_id)
SELECT coalesce(id, counted.course_id) AS course_id, num_comments AS claimed, coalesce(found, 0) AS collected,
       collected - claimed AS difference,
       CASE WHEN id IS NULL THEN 'uncatalogued' WHEN claimed IS NULL THEN 'no_claim'
            WHEN difference < 0 THEN 'short' WHEN difference > 0 THEN 'over' ELSE 'complete' END AS state
FROM ({MARKET_CATALOG}) c FULL JOIN counted ON id = counted.course_id"""
