"""DuckDB reference queries for the stored academy tables after a merge."""

from coursegauge.plans.catalogs_sql import TYPED_ACADEMY_CATALOG
from coursegauge.plans.ingestion_sql import LATEST_CRAWLED_REVIEWS, SEARCHED_COURSES


def _upsert_sql(
    target_query: str,
    source_query: str,
    key_cols: str,
    value_cols: str,
    target_order_by: str,
) -> str:
    return f"""
    SELECT {key_cols}, {value_cols},
           CASE WHEN fetch_id IS NULL THEN 'kept' WHEN count(seq) OVER (PARTITION BY {key_cols}) = 0 THEN 'inserted'
                ELSE 'updated' END AS origin
    FROM (({target_query}) UNION ALL BY NAME ({source_query})) WHERE lecture_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {key_cols} ORDER BY fetch_id DESC NULLS LAST, pos DESC, {target_order_by}) = 1"""


MERGED_CATALOG = _upsert_sql(
    TYPED_ACADEMY_CATALOG,
    f"SELECT *, star AS star_rate, price AS pay_price FROM ({SEARCHED_COURSES})",
    "lecture_id",
    "title, level, skills, review_count, student_count, star_rate, pay_price",
    "seq",
)

MERGED_REVIEWS = _upsert_sql(
    "SELECT * REPLACE (make_timestamp(epoch_us(created_at)) AS created_at) FROM academy_reviews",
    LATEST_CRAWLED_REVIEWS,
    "lecture_id, user_id, created_at",
    "username, rating, comment, is_reply",
    "seq DESC",
)
