"""DuckDB reference queries for the service tables and the records of a resumed refresh."""

from coursegauge.plans.learners_sql import (
    PROFILES_BY_CATALOG_TAGS,
    PROFILES_BY_EDITOR_TAGS,
)
from coursegauge.plans.scorecards_sql import ACADEMY_SCORECARD, MARKET_SCORECARD
from coursegauge.plans.tags_sql import ENGLISH_TAGS, KOREAN_TAGS
from coursegauge.plans.thumbnails_sql import COURSES_WITH_THUMBNAILS

_DETAIL_COLUMNS = "level, teaching_quality, reference, practice, good, bad, rating"

LECTURE_DETAILS = f"""
SELECT lecture_type, lecture_id, {_DETAIL_COLUMNS} FROM ({ACADEMY_SCORECARD})
UNION ALL SELECT 'MARKET', course_id, {_DETAIL_COLUMNS} FROM ({MARKET_SCORECARD})"""

RESUMED_REFRESH_RECORDS = f"""
SELECT 'thumbnail_enrichment' AS job, 1 AS position, count(*) AS output_rows, 1 AS finished_in_run
FROM ({COURSES_WITH_THUMBNAILS})
UNION ALL SELECT 'academy_scorecard_fixed_weights', 2, count(*), 1 FROM ({ACADEMY_SCORECARD})
UNION ALL SELECT 'market_scorecard_fixed_weights', 3, count(*), 1 FROM ({MARKET_SCORECARD})
UNION ALL SELECT 'course_tags_en', 4, count(*), 1 FROM ({ENGLISH_TAGS})
UNION ALL SELECT 'course_tags_ko', 5, count(*), 2 FROM ({KOREAN_TAGS})
UNION ALL SELECT 'learner_profiles_from_catalog', 6, count(*), 2 FROM ({PROFILES_BY_CATALOG_TAGS})"""


def _release_totals_sql(attempts: str, details: str, tags: str, profiles: str) -> str:
    non_null_tag_count = " + ".join(f"count(topword{slot})" for slot in range(1, 6))
    return f"""
    SELECT unnest([{attempts}]) AS attempt, * FROM (
        SELECT 'lecture_detail' AS table_name, count(*) AS row_count, coalesce(sum(good + bad), 0)::BIGINT AS total
        FROM ({details})
        UNION ALL SELECT 'lecture_tag', count(*), {non_null_tag_count} FROM ({tags})
        UNION ALL SELECT 'user_keyword', count(*), {non_null_tag_count} FROM ({profiles}))"""


TOTALS_AFTER_EACH_ATTEMPT = f"""
{_release_totals_sql("1, 2", MARKET_SCORECARD, ENGLISH_TAGS, PROFILES_BY_EDITOR_TAGS)}
UNION ALL
{_release_totals_sql("3", LECTURE_DETAILS, f"({ENGLISH_TAGS}) UNION ALL ({KOREAN_TAGS})", PROFILES_BY_CATALOG_TAGS)}"""
