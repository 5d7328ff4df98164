"""DuckDB reference queries for the skill jobs."""

from coursegauge.plans.course_data_sql import (
    ACADEMY_CATALOG,
    STOP_WORDS,
    UNICODE_SPACE,
    strip_whitespace,
)

SKILL_WORD_FREQUENCIES = f"""
WITH words AS (
    SELECT unnest(regexp_extract_all(lower(regexp_replace(skills, '[^가-힣A-Za-z0-9,.{UNICODE_SPACE}]', '', 'g')),
                                     '[가-힣a-z0-9]+')) AS word
    FROM academy_courses)
SELECT word, count(*) AS frequency, (row_number() OVER (ORDER BY count(*) DESC, word))::INT AS rank
FROM words WHERE NOT regexp_full_match(word, '[0-9]+') AND word NOT IN ({STOP_WORDS})
GROUP BY word QUALIFY rank <= 200"""

SKILL_CLOUD_TERMS = f"""
WITH lists AS (
    SELECT seq, list_filter(
        regexp_extract_all(lower(regexp_replace(skills, '[^가-힣A-Za-z0-9,.{UNICODE_SPACE}]', '', 'g')), '[가-힣a-z0-9]+'),
        lambda word: NOT regexp_full_match(word, '[0-9]+')) AS words
    FROM academy_courses),
kept AS (
    FROM (SELECT seq, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM lists)
    WHERE word NOT IN ({STOP_WORDS})),
folded AS (
    SELECT seq, place, if(word LIKE '%s' AND word NOT LIKE '%ss' AND word[:-2] IN (SELECT word FROM kept),
                          word[:-2], word) AS term
    FROM kept),
sized AS (SELECT *, count(*) OVER (PARTITION BY term) AS own, count(*) OVER () AS n FROM folded),
pairs AS (
    SELECT x.term AS one, y.term AS two, count(*) AS k, x.own AS a, y.own AS b, x.n AS n
    FROM sized x JOIN sized y ON x.seq = y.seq AND x.place + 1 = y.place AND x.term != y.term GROUP BY ALL),
phrases AS (
    SELECT *, 2 * list_sum([c[1] * ln(c[1] / (c[2] * c[3] / n)) FOR c IN
        [[k, a, b], [a - k, a, n - b], [b - k, n - a, b], [n - a - b + k, n - a, n - b]] IF c[1] > 0]) AS score
    FROM pairs WHERE score > 30)
SELECT *, (row_number() OVER (ORDER BY frequency DESC, term))::INT AS rank FROM (
    SELECT one || ' ' || two AS term, k AS frequency, score FROM phrases
    UNION ALL
    SELECT term, (count(*) - coalesce((SELECT sum(k) FROM phrases WHERE term IN (one, two)), 0))::BIGINT, NULL
    FROM folded GROUP BY term)
WHERE frequency > 0"""

_COURSE_SKILLS = f"""
SELECT *, count(*) OVER (PARTITION BY skill) AS courses, count(DISTINCT lecture_id) OVER () AS total FROM (
    SELECT DISTINCT lecture_id, lower({strip_whitespace("piece")}) AS skill
    FROM (SELECT lecture_id, unnest(string_split(nullif(skills, 'N/A'), ',')) AS piece FROM ({ACADEMY_CATALOG})))
WHERE skill != ''"""

SKILL_PAIRS = f"""
WITH taught AS ({_COURSE_SKILLS})
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS courses_both, a.courses AS courses_a, b.courses AS courses_b,
       a.total * count(*) / (a.courses * b.courses) AS lift
FROM taught a JOIN taught b ON a.lecture_id = b.lecture_id AND a.skill < b.skill
GROUP BY a.skill, b.skill, a.courses, b.courses, a.total"""

SKILL_GROUPS = f"""
WITH RECURSIVE skills AS (SELECT DISTINCT skill, courses FROM ({_COURSE_SKILLS})),
links AS MATERIALIZED (
    SELECT unnest([skill_a, skill_b]) AS one, unnest([skill_b, skill_a]) AS other FROM ({SKILL_PAIRS})
    WHERE courses_both >= 2 AND 10 * courses_both >= courses_a + courses_b - courses_both),
reach(skill, reached) AS (
    SELECT skill, skill FROM skills UNION SELECT skill, other FROM reach JOIN links ON one = reached)
SELECT skill, courses, min(reached) AS group_name, count(*) AS group_size
FROM skills JOIN reach USING (skill) GROUP BY skill, courses"""
