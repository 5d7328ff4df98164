"""DuckDB reference queries for the ingestion jobs."""

from coursegauge.plans.course_data_sql import numbered


def _valid_pages_sql(filtered_pages_sql: str, json_path: str) -> str:
    return f"""
    SELECT * FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM {filtered_pages_sql} AND status = 200)
    WHERE json_type(document, '{json_path}') = 'ARRAY'"""


def _entries(pages_sql: str, json_path: str) -> str:
    return numbered(pages_sql, f"json_extract(document, '{json_path}[*]')", "entry")


def _join_metadata_array(field_name: str) -> str:
    return f"coalesce(array_to_string(json_extract_string(entry, '$.course.metadata.{field_name}[*]'), ', '), '')"


SEARCHED_COURSES = f"""
SELECT fetch_id, place::INT AS pos, (entry ->> '$.course.id')::BIGINT AS lecture_id,
       entry ->> '$.course.slug' AS slug, entry ->> '$.course.thumbnailUrl' AS thumbnail_url,
       entry ->> '$.course.title' AS title, entry ->> '$.course.description' AS description,
       (entry ->> '$.course.reviewCount')::BIGINT AS review_count,
       (entry ->> '$.course.studentCount')::BIGINT AS student_count,
       (entry ->> '$.course.likeCount')::BIGINT AS like_count, (entry ->> '$.course.star')::DOUBLE AS star,
       (entry ->> '$.course.isExclusive')::BOOLEAN AS is_exclusive, (entry ->> '$.course.isNew')::BOOLEAN AS is_new,
       (entry ->> '$.course.isUpdated')::BOOLEAN AS is_updated, entry ->> '$.course.updatedAt' AS updated_at,
       entry ->> '$.course.publishedAt' AS published_at, (entry ->> '$.instructor.id')::BIGINT AS instructor_id,
       entry ->> '$.instructor.name' AS instructor_name, entry ->> '$.course.metadata.level' AS level,
       {_join_metadata_array("skills")} AS skills, {_join_metadata_array("parentCategories")} AS parent_categories,
       {_join_metadata_array("childCategories")} AS child_categories, (entry ->> '$.listPrice.payPrice')::DOUBLE AS price
FROM ({_entries(_valid_pages_sql("listing_pages WHERE kind = 'search'", "$.data.items"), "$.data.items")})"""

ALL_LISTINGS = f"""
SELECT fetch_id, place::INT AS pos, category, (entry ->> 'id')::BIGINT AS id,
       nullif(entry ->> 'image_125_H', '') AS image_url,
       nullif(entry ->> 'instructional_level', '') AS instructional_level
FROM ({_entries(_valid_pages_sql("listing_pages WHERE kind = 'discovery'", "$.unit.items"), "$.unit.items")})"""

CATEGORY_LISTINGS = f"SELECT * FROM ({ALL_LISTINGS}) WHERE category != ''"

_VALID_REVIEW_PAGES = _valid_pages_sql("review_pages WHERE TRUE", "$.data.items")

_LATEST_REVIEW_PAGES = f"""
{_VALID_REVIEW_PAGES} QUALIFY row_number() OVER (PARTITION BY lecture_id, page ORDER BY fetch_id DESC) = 1"""


def _explode_reviews_sql(pages_sql: str) -> str:
    return f"""
    SELECT lecture_id, page, place::INT AS pos, fetch_id, (entry ->> 'userId')::BIGINT AS user_id,
           entry ->> 'userName' AS username, (entry ->> 'star')::DOUBLE AS rating,
           try_strptime(entry ->> 'createdAt', '%Y-%m-%dT%H:%M:%SZ') AS created_at, entry ->> 'body' AS comment,
           coalesce(json_array_length(entry, '$.comments') > 0, FALSE) AS is_reply
    FROM ({_entries(pages_sql, "$.data.items")})"""


ALL_CRAWLED_REVIEWS = _explode_reviews_sql(_VALID_REVIEW_PAGES)

LATEST_CRAWLED_REVIEWS = _explode_reviews_sql(_LATEST_REVIEW_PAGES)

REVIEW_PAGE_MANIFEST = f"""
WITH newest AS ({_LATEST_REVIEW_PAGES}),
wanted AS (
    SELECT c.lecture_id, unnest(generate_series(1, coalesce((document ->> '$.data.totalPage')::INT, 1)))::INT AS page
    FROM (SELECT DISTINCT lecture_id FROM academy_courses WHERE lecture_id IS NOT NULL) c
    LEFT JOIN newest n ON n.lecture_id = c.lecture_id AND n.page = 1)
SELECT lecture_id, page,
       'https://academy.example/reviews/' || lecture_id || '?pageSize=167&pageNumber=' || page AS url,
       fetch_id IS NOT NULL AS fetched
FROM wanted LEFT JOIN newest USING (lecture_id, page)"""
