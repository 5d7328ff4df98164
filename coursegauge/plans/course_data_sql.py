"""DuckDB SQL fragments shared by the jobs' reference queries."""

UNICODE_SPACE = r"\t-\r\x{85}\p{Z}"

MARKET_CATALOG = "SELECT * FROM market_courses QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1"

ACADEMY_CATALOG = """
SELECT * FROM academy_courses WHERE lecture_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lecture_id ORDER BY seq) = 1"""

MARKET_ENROLMENTS = "SELECT * FROM enrolments WHERE platform = 'market'"

STOP_WORDS = "SELECT term FROM word_lists WHERE list_name = 'stop'"

IS_CONTENT_TAG = "tag IN ('NNG', 'MAG', 'VV', 'VA', 'SL')"


def strip_whitespace(text: str, whitespace: str = UNICODE_SPACE) -> str:
    """Return SQL that trims leading and trailing whitespace."""
    return f"regexp_replace({text}, '^[{whitespace}]+|[{whitespace}]+$', '', 'g')"


def strip_ascii_whitespace(text: str) -> str:
    """Return SQL that trims leading and trailing ASCII whitespace from a scraped value."""
    return strip_whitespace(text, r"\t-\r ")


def decimal_number(text: str) -> str:
    """Return SQL that parses a scraped value as a double, or null if it is invalid."""
    return rf"try_cast(regexp_extract({strip_ascii_whitespace(text)}, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE)"


def whole_number(text: str) -> str:
    """Return SQL that parses a scraped value as a bigint, or null if it is invalid."""
    return rf"try_cast(regexp_extract({strip_ascii_whitespace(text)}, '^(-?[0-9]+)(\.0+)?$', 1) AS BIGINT)"


def numbered(query: str, list_expr: str, alias: str) -> str:
    """Return a query that unnests ``list_expr`` as ``alias``, with each element's 1-based index in ``place``."""
    return f"""
    SELECT * EXCLUDE (items), unnest(items) AS {alias}, generate_subscripts(items, 1) AS place
    FROM (SELECT *, {list_expr} AS items FROM ({query}))"""


def morphemes(query: str, text: str) -> str:
    """Return a query with one row per ``morpheme`` in the text, with its POS ``tag`` and index (``place``)."""
    return f"""
    WITH runs AS ({numbered(query, f"regexp_extract_all({text}, '[가-힣]+|[A-Za-z]+')", "run")}),
    stems AS (
        SELECT run, term AS stem, pos AS stem_tag
        FROM (SELECT DISTINCT run FROM runs WHERE run >= '가') JOIN word_lists
          ON list_name = 'morpheme' AND term != '' AND starts_with(run, term)
        QUALIFY row_number() OVER (PARTITION BY run ORDER BY length(term) DESC) = 1)
    SELECT runs.*, coalesce(stem, run) AS morpheme,
           CASE WHEN run < '가' THEN 'SL' WHEN stem IS NULL THEN 'NNG' ELSE stem_tag END AS tag
    FROM runs LEFT JOIN stems USING (run)"""


ACADEMY_WORDS = f"""
SELECT seq, lecture_id, rating, morpheme AS word
FROM ({morphemes("FROM academy_reviews", "comment")}) WHERE {IS_CONTENT_TAG}"""
