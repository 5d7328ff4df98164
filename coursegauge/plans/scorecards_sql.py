"""DuckDB reference queries for the scorecard jobs."""

from coursegauge.operators.aspects import ASPECTS, ASPECT_POLARITY_PAIRS
from coursegauge.plans.archive_sql import MERGED_CATALOG, MERGED_REVIEWS
from coursegauge.plans.course_data_sql import (
    ACADEMY_CATALOG,
    IS_CONTENT_TAG,
    MARKET_CATALOG,
    decimal_number,
    morphemes,
)
from coursegauge.plans.vectors_sql import KEYWORD_WEIGHTS

_ENGLISH_LEXICON = "FROM aspect_lexicon WHERE language = 'en'"
_KOREAN_LEXICON = "FROM aspect_lexicon WHERE language = 'ko'"


def _score_reviews_sql(reviews: str, tokens: str, lexicon: str) -> str:
    sum_exprs = ", ".join(
        f"sum(weight) FILTER (aspect = '{a}' AND polarity = '{p}') AS {a}_{p}"
        for a, p in ASPECT_POLARITY_PAIRS
    )
    score_exprs = ", ".join(
        f"coalesce({a}_{p}, 0) AS {a}_{p}" for a, p in ASPECT_POLARITY_PAIRS
    )
    return f"""
    WITH reviews AS MATERIALIZED (SELECT *, row_number() OVER () AS review FROM ({reviews})),
    sums AS (
        SELECT review, count(*) AS hits, sum(if(polarity = 'pos', weight, -weight)) AS balance, {sum_exprs}
        FROM ({tokens}) t JOIN ({lexicon}) l ON token = term GROUP BY review)
    SELECT reviews.*, {score_exprs}, coalesce(hits, 0) AS hits, if(coalesce(balance, 0) > -1e-9, 1, -1) AS polarity
    FROM reviews LEFT JOIN sums USING (review)"""


def scored_market_sql(
    reviews: str = "FROM market_reviews", lexicon: str = _ENGLISH_LEXICON
) -> str:
    """Return a query that adds the eight aspect scores, ``hits`` and ``polarity`` to market reviews."""
    return _score_reviews_sql(
        reviews,
        "SELECT review, unnest(string_split(comment, ' ')) AS token FROM reviews",
        lexicon,
    )


def scored_academy_sql(
    reviews: str = "FROM academy_reviews", lexicon: str = _KOREAN_LEXICON
) -> str:
    """Return a query that adds the eight aspect scores, ``hits`` and ``polarity`` to academy reviews."""
    tokens = f"SELECT review, morpheme AS token FROM ({morphemes('FROM reviews', 'comment')}) WHERE {IS_CONTENT_TAG}"
    return _score_reviews_sql(reviews, tokens, lexicon)


def scaled_mean(score_col: str) -> str:
    """Return an aggregate expression for a score's mean, min-max scaled to the range 0 to 10."""
    score_range = f"(max({score_col}) - min({score_col}))"
    return f"if({score_range} < 1e-9, 0, 10 * (avg({score_col}) - min({score_col})) / {score_range})"


def rated(scored_reviews: str, key: str) -> str:
    """Return a query for the four aspect ratings and the positive and negative review counts per key."""
    rating_exprs = [
        f"least(5, greatest(1, 3 + {scaled_mean(f'{aspect}_pos')} - {scaled_mean(f'{aspect}_neg')})) AS {aspect}"
        for aspect in ASPECTS
    ]
    return f"""
    SELECT {key}, {", ".join(rating_exprs)}, count(*) FILTER (polarity = 1) AS good, count(*) FILTER (polarity = -1) AS bad
    FROM ({scored_reviews}) GROUP BY {key}"""


def market_scorecard_sql(scored_reviews: str) -> str:
    """Return a query that builds the market scorecard from scored reviews."""
    return f"""
    SELECT r.* EXCLUDE (good, bad), avg_rating AS rating, good, bad
    FROM ({rated(scored_reviews, "course_id")}) r JOIN ({MARKET_CATALOG}) c ON id = course_id"""


_ACADEMY_STARS = f"SELECT lecture_id, {decimal_number('star_rate')} AS star_rate FROM ({ACADEMY_CATALOG})"


def academy_scorecard_sql(scored_reviews: str, catalog: str = _ACADEMY_STARS) -> str:
    """Return a query that builds the academy scorecard from scored reviews."""
    return f"""
    SELECT r.*, 'ACADEMY' AS lecture_type, star_rate AS rating
    FROM ({rated(scored_reviews, "lecture_id")}) r JOIN ({catalog}) c USING (lecture_id)"""


MARKET_SCORECARD = market_scorecard_sql(scored_market_sql())

ACADEMY_SCORECARD = academy_scorecard_sql(scored_academy_sql())

_VECTOR_LEXICON = f"""
SELECT term, aspect, polarity, weight_others AS weight
FROM aspect_lexicon JOIN ({KEYWORD_WEIGHTS}) w USING (term) WHERE language = 'ko'"""

SCORECARD_BY_VECTORS = academy_scorecard_sql(
    scored_academy_sql(lexicon=_VECTOR_LEXICON)
)

SCORECARD_AFTER_CRAWL = academy_scorecard_sql(
    scored_academy_sql(MERGED_REVIEWS), MERGED_CATALOG
)
