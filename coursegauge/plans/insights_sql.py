"""DuckDB reference queries for the scorecard insight jobs."""

from coursegauge.operators.aspects import ASPECTS, ASPECT_POLARITY_PAIRS, SCORE_COLUMNS
from coursegauge.plans.course_data_sql import ACADEMY_WORDS, MARKET_CATALOG
from coursegauge.plans.scorecards_sql import (
    MARKET_SCORECARD,
    rated,
    scaled_mean,
    scored_academy_sql,
    scored_market_sql,
)


def _unpivot_scores_sql(scored_sql: str) -> str:
    structs = ", ".join(
        f"{{aspect: '{aspect}', polarity: '{polarity}', score: {aspect}_{polarity}}}"
        for aspect, polarity in ASPECT_POLARITY_PAIRS
    )
    return f"SELECT * EXCLUDE (polarity), unnest([{structs}], recursive := TRUE) FROM ({scored_sql})"


REVIEW_SCORES = f"SELECT seq, lecture_id, {', '.join(SCORE_COLUMNS)}, polarity FROM ({scored_academy_sql()})"

ASPECT_STATISTICS = f"""
SELECT course_id, aspect, polarity, count(*) AS reviews, min(score) AS min_score, max(score) AS max_score,
       avg(score) AS mean_score, {scaled_mean("score")} AS scaled_mean
FROM ({_unpivot_scores_sql(scored_market_sql())}) WHERE course_id IS NOT NULL GROUP BY ALL"""

_DEDUPLICATED_COMMENTS = """
FROM academy_reviews WHERE lecture_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lecture_id, comment ORDER BY seq) = 1"""

EVIDENCE_REVIEWS = f"""
SELECT lecture_id, aspect, polarity,
       (row_number() OVER (PARTITION BY lecture_id, aspect, polarity ORDER BY score DESC, seq))::INT AS rank,
       seq, score, comment
FROM ({_unpivot_scores_sql(scored_academy_sql(_DEDUPLICATED_COMMENTS))}) WHERE score > 0 QUALIFY rank <= 3"""

CATEGORY_ROLLUP = f"""
SELECT CASE grouping(category, subcategory) WHEN 0 THEN 'subcategory' WHEN 1 THEN 'category' ELSE 'all' END AS grain,
       category, subcategory, count(*) AS courses, sum(good + bad)::BIGINT AS reviews,
       sum(good) / sum(good + bad) AS good_share,
       {", ".join(f"sum({aspect} * (good + bad)) / sum(good + bad) AS {aspect}" for aspect in ASPECTS)}
FROM ({MARKET_SCORECARD}) s JOIN ({MARKET_CATALOG}) c ON id = course_id
GROUP BY ROLLUP (category, subcategory) HAVING count(*) > 0"""

_REVIEWS_BY_INSTRUCTOR = f"""
SELECT instructor_url, course_id, comment FROM market_reviews JOIN ({MARKET_CATALOG}) c ON id = course_id"""

INSTRUCTOR_SCORECARD = f"""
SELECT *
FROM (SELECT instructor_url, count(DISTINCT course_id) AS courses FROM ({_REVIEWS_BY_INSTRUCTOR}) GROUP BY ALL) c
JOIN ({rated(scored_market_sql(_REVIEWS_BY_INSTRUCTOR), "instructor_url")}) r USING (instructor_url)"""

MONTHLY_POLARITY = f"""
WITH months AS (
    SELECT course_id, date_trunc('month', make_timestamp(epoch_us(created_at)))::DATE AS month,
           count(*) FILTER (polarity = 1) AS good, count(*) FILTER (polarity = -1) AS bad
    FROM ({scored_market_sql("SELECT DISTINCT * FROM market_reviews")})
    WHERE course_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL)
SELECT *, sum(good) OVER so_far / sum(good + bad) OVER so_far AS good_share_to_date
FROM months WINDOW so_far AS (PARTITION BY course_id ORDER BY month)"""

STAR_AGREEMENT = f"""
SELECT platform, ceil(given)::INT AS stars, count(*) FILTER (polarity = 1) AS good,
       count(*) FILTER (polarity = -1) AS bad, count(*) FILTER (hits = 0) AS without_terms,
       avg(((polarity = 1) = (given > 3))::INT) AS agreement
FROM (SELECT 'market' AS platform, rate AS given, polarity, hits FROM ({scored_market_sql()})
      UNION ALL SELECT 'academy', rating, polarity, hits FROM ({scored_academy_sql()}))
WHERE given BETWEEN 0.5 AND 5 GROUP BY ALL"""

LEXICON_COVERAGE = f"""
WITH terms AS (SELECT DISTINCT language, term FROM aspect_lexicon),
tokens AS (
    SELECT 'en' AS language, review, course_id, rate, unnest(string_split(comment, ' ')) AS term
    FROM (SELECT *, row_number() OVER () AS review FROM market_reviews)
    UNION ALL SELECT 'ko', * FROM ({ACADEMY_WORDS})),
hits AS (SELECT language, term, review, course_id, rate, count(*) AS times FROM tokens GROUP BY ALL)
SELECT language, term, coalesce(sum(times), 0)::BIGINT AS occurrences, count(review) AS reviews,
       count(DISTINCT course_id) AS courses, avg(rate) FILTER (rate BETWEEN 0.5 AND 5) AS mean_stars
FROM terms LEFT JOIN hits USING (language, term) GROUP BY language, term"""


def _rating_over(window: str) -> str:
    def scaled_mean_sql(score_col: str) -> str:
        min_sql, max_sql, mean_sql = (
            f"{agg_func}({score_col}) OVER {window}"
            for agg_func in ("min", "max", "avg")
        )
        return f"if({max_sql} - {min_sql} < 1e-9, 0, 10 * ({mean_sql} - {min_sql}) / ({max_sql} - {min_sql}))"

    return f"least(5, greatest(1, 3 + {scaled_mean_sql('pos')} - {scaled_mean_sql('neg')}))"


_ASPECT_SCORE_STRUCTS = ", ".join(
    f"{{aspect: '{aspect}', pos: {aspect}_pos, neg: {aspect}_neg}}"
    for aspect in ASPECTS
)

REVIEW_INFLUENCE = f"""
WITH sides AS (
    SELECT course_id, review_id, unnest([{_ASPECT_SCORE_STRUCTS}], recursive := TRUE)
    FROM ({scored_market_sql()}) WHERE course_id IN (SELECT id FROM market_courses)),
ratings AS (
    SELECT *, count(*) OVER everyone AS reviews, {_rating_over("everyone")} AS value, {_rating_over("rest")} AS other
    FROM sides
    WINDOW everyone AS (PARTITION BY course_id, aspect),
           rest AS (PARTITION BY course_id, aspect
                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW))
SELECT course_id, aspect, reviews, value, min(other) OVER course AS lowest, max(other) OVER course AS highest,
       review_id, other AS value_without
FROM ratings WHERE reviews > 1 WINDOW course AS (PARTITION BY course_id, aspect)
QUALIFY row_number() OVER (course ORDER BY round(abs(other - value), 9) DESC, review_id) = 1"""
