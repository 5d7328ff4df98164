"""DuckDB reference queries for the learner jobs."""

from coursegauge.plans.course_data_sql import (
    ACADEMY_CATALOG,
    MARKET_ENROLMENTS,
    numbered,
    strip_whitespace,
)
from coursegauge.plans.scorecards_sql import MARKET_SCORECARD
from coursegauge.plans.tags_sql import ENGLISH_TAGS, KOREAN_TAGS, TAG_SLOT_COLUMNS

_TAG_LIST = "[topword1, topword2, topword3, topword4, topword5]"


def _user_tag_pairs_sql(tags_sql: str, platform: str = "market") -> str:
    return f"""
    SELECT user_id, name, seq, place, nullif(tag, '') AS tag, (3.5 - place / 2)::DOUBLE AS weight
    FROM enrolments JOIN ({numbered(tags_sql, _TAG_LIST, "tag")}) t ON id = lecture_id WHERE platform = '{platform}'"""


def _profiles_sql(tags_sql: str, platform: str = "market") -> str:
    return f"""
    WITH pairs AS (
        FROM ({_user_tag_pairs_sql(tags_sql, platform)})
        QUALIFY name IS NOT DISTINCT FROM first_value(name) OVER (PARTITION BY user_id ORDER BY seq)),
    sums AS (SELECT user_id, name, tag, sum(weight) AS weight, min([seq, place]) AS appeared FROM pairs GROUP BY ALL),
    ordered AS (
        SELECT user_id, name, list(tag ORDER BY weight DESC, appeared, tag) FILTER (tag IS NOT NULL) AS best
        FROM sums GROUP BY user_id, name)
    SELECT user_id, '{platform}' AS platform, name, {TAG_SLOT_COLUMNS} FROM ordered"""


TAG_WEIGHTS = f"""
SELECT user_id, name, tag, sum(weight) AS weight, min(seq) AS first_seq
FROM ({_user_tag_pairs_sql("FROM editor_tags")}) WHERE tag IS NOT NULL GROUP BY ALL"""

PROFILES_BY_EDITOR_TAGS = _profiles_sql("FROM editor_tags")

PROFILES_BY_CATALOG_TAGS = _profiles_sql(f"({ENGLISH_TAGS}) UNION ALL ({KOREAN_TAGS})")

_LISTED_SKILLS = numbered(
    ACADEMY_CATALOG, "string_split(lower(nullif(skills, 'N/A')), ',')", "piece"
)

_SKILLS_AS_TAGS = f"""
SELECT id, {TAG_SLOT_COLUMNS} FROM (
    SELECT lecture_id AS id, list(skill ORDER BY first_place) FILTER (skill != '') AS best
    FROM ({ACADEMY_CATALOG}) c LEFT JOIN (
        SELECT lecture_id, {strip_whitespace("piece")} AS skill, min(place) AS first_place
        FROM ({_LISTED_SKILLS}) GROUP BY ALL) s USING (lecture_id)
    GROUP BY lecture_id)"""

PROFILES_BY_SKILLS = _profiles_sql(_SKILLS_AS_TAGS, "academy")

_COURSE_TAG_PAIRS = f"""
SELECT DISTINCT * FROM (SELECT id AS course_id, unnest({_TAG_LIST}) AS tag FROM editor_tags) WHERE tag != ''"""

SUPPLY_AND_DEMAND = f"""
SELECT tag, count(DISTINCT course_id) AS courses, count(seq) AS enrolment_count, count(DISTINCT user_id) AS learners,
       learners / courses AS learners_per_course
FROM ({_COURSE_TAG_PAIRS}) t LEFT JOIN ({MARKET_ENROLMENTS}) e ON lecture_id = course_id GROUP BY tag"""

EXACT_LEARNERS_PER_TAG = f"""
SELECT tag, period, count(DISTINCT user_id) AS learners
FROM (SELECT tag, user_id, unnest([year(make_timestamp(epoch_us(enrolled_at)))::VARCHAR, 'all']) AS period
      FROM ({_COURSE_TAG_PAIRS}) t JOIN ({MARKET_ENROLMENTS}) e ON lecture_id = course_id)
WHERE period IS NOT NULL GROUP BY tag, period"""

_RANKED_PER_TAG = f"""
SELECT tag,
       (row_number() OVER (PARTITION BY tag ORDER BY round(overall, 9) DESC, reviews DESC, course_id))::INT AS rank,
       course_id, overall, reviews
FROM ({_COURSE_TAG_PAIRS}) t JOIN (
    SELECT course_id, (level + teaching_quality + reference + practice) / 4 AS overall, good + bad AS reviews
    FROM ({MARKET_SCORECARD})) s USING (course_id)"""

BEST_COURSES_PER_TAG = f"SELECT * FROM ({_RANKED_PER_TAG}) WHERE rank <= 10"

CURRICULA = f"""
SELECT user_id, place::INT AS slot, tag, course_id, overall
FROM ({numbered(PROFILES_BY_EDITOR_TAGS, _TAG_LIST, "tag")}) p JOIN ({_RANKED_PER_TAG}) r USING (tag)
WHERE NOT EXISTS ({MARKET_ENROLMENTS} AND user_id = p.user_id AND lecture_id = r.course_id)
QUALIFY row_number() OVER (PARTITION BY user_id, place ORDER BY rank) = 1"""

COURSE_PATH_RANK = f"""
WITH RECURSIVE firsts AS (
    SELECT user_id, lecture_id AS course_id, min(seq) AS seq
    FROM ({MARKET_ENROLMENTS}) WHERE lecture_id IS NOT NULL GROUP BY user_id, lecture_id),
moves AS MATERIALIZED (
    SELECT earlier, course_id, 1 / count(*) OVER (PARTITION BY earlier) AS share
    FROM (SELECT course_id, lag(course_id) OVER (PARTITION BY user_id ORDER BY seq) AS earlier FROM firsts)
    WHERE earlier IS NOT NULL),
courses AS MATERIALIZED (SELECT course_id, count(*) OVER () AS total FROM firsts GROUP BY course_id),
scores(step, course_id, total, score) AS (
    SELECT 0, course_id, total, 1 / total FROM courses
    UNION ALL
    SELECT step + 1, course_id, total, 0.15 / total + 0.85 * (received + (1 - sum(received) OVER ()) / total)
    FROM (SELECT own.step, own.course_id, own.total, coalesce(sum(giver.score * share), 0) AS received
          FROM scores own LEFT JOIN moves USING (course_id) LEFT JOIN scores giver ON giver.course_id = earlier
          WHERE own.step < 20 GROUP BY own.step, own.course_id, own.total))
SELECT course_id, (SELECT count(*) FROM moves WHERE course_id = s.course_id) AS moves_in, score
FROM scores s WHERE step = 20"""
