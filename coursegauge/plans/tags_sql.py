"""DuckDB reference queries for the keyword and tag jobs."""

from coursegauge.plans.course_data_sql import (
    IS_CONTENT_TAG,
    STOP_WORDS,
    UNICODE_SPACE,
    morphemes,
    numbered,
    strip_whitespace,
)

TAG_SLOT_COLUMNS = ", ".join(f"best[{slot}] AS topword{slot}" for slot in range(1, 6))


def _deduplicate_list_sql(list_expr: str) -> str:
    return f"list_transform([{list_expr}], lambda l: list_filter(l, lambda x, i: list_position(l, x) = i))[1]"


def _clean_keywords_sql(list_expr: str) -> str:
    cleaned_expr = strip_whitespace(
        r"regexp_replace(raw, '[0-9&()\x{600}-\x{6FF}-]', '', 'g')"
    )
    return _deduplicate_list_sql(
        f"list_filter(list_transform({list_expr}, lambda raw: {cleaned_expr}), lambda kept: kept != '')"
    )


def _term_score_ctes(documents: str) -> str:
    """Return the ``keywords`` and TF-IDF ``scores`` CTEs for a query with ``doc`` and ``keywords`` columns."""
    return rf"""
    documents AS MATERIALIZED ({documents}),
    keywords AS ({numbered("FROM documents", "keywords", "keyword")}),
    counts AS (
        SELECT doc, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
        FROM (SELECT doc, lower(unnest(regexp_extract_all(keyword, '[\p{{L}}\p{{N}}_]{{2,}}'))) AS term FROM keywords)
        GROUP BY doc, term),
    scores AS (SELECT *, tf * (ln(((SELECT count(*) FROM documents) + 1) / (df + 1)) + 1) AS score FROM counts)"""


def _tags_sql(documents: str, dictionary: str) -> str:
    return f"""
    WITH {_term_score_ctes(documents)},
    merits AS (
        SELECT k.doc, keyword, place,
               if(keyword IN (SELECT term FROM word_lists WHERE list_name = '{dictionary}'),
                  'infinity'::DOUBLE, round(coalesce(score, 0), 9)) AS merit
        FROM keywords k LEFT JOIN scores s ON s.doc = k.doc AND term = keyword),
    ordered AS (SELECT doc, list(keyword ORDER BY merit DESC, place) AS best FROM merits GROUP BY doc)
    SELECT id, {TAG_SLOT_COLUMNS} FROM documents LEFT JOIN ordered USING (doc)"""


_ENGLISH_TEXTS = r"""
SELECT id, seq, regexp_replace(lower(title || ' ' || headline), '[\t-\r ]+$', '') AS lowered
FROM market_courses WHERE language = 'English' AND lowered != ''"""

_TOKENS = r"regexp_split_to_array(lowered, '[\t-\r ]')"

ENGLISH_KEYWORDS = f"""
SELECT id, list(token ORDER BY seq, place) AS keywords
FROM ({numbered(_ENGLISH_TEXTS, _TOKENS, "token")}) WHERE token NOT IN ({STOP_WORDS}) GROUP BY id"""

_ENGLISH_DOCUMENTS = f"SELECT id AS doc, id, {_clean_keywords_sql('keywords')} AS keywords FROM ({ENGLISH_KEYWORDS})"

ENGLISH_TAGS = _tags_sql(_ENGLISH_DOCUMENTS, "tag_en")

KEYWORD_VECTORS = f"""
WITH {_term_score_ctes(_ENGLISH_DOCUMENTS)}
SELECT doc AS id, term, tf, df, score / sqrt(sum(score * score) OVER (PARTITION BY doc)) AS score FROM scores"""

SIMILAR_COURSES = f"""
WITH vectors AS ({KEYWORD_VECTORS}),
pairs AS (
    SELECT a.id, b.id AS similar_id, sum(a.score * b.score) AS similarity
    FROM vectors a JOIN vectors b ON a.term = b.term AND a.id != b.id GROUP BY ALL)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY round(similarity, 9) DESC, similar_id))::INT AS rank,
       similar_id, similarity
FROM pairs WHERE round(similarity, 9) >= 0.3 QUALIFY rank <= 5"""

_KOREAN_ROWS = "SELECT seq, id, title, headline FROM market_courses WHERE regexp_matches(title, '[가-힣]')"

_KOREAN_COURSES = (
    f"{_KOREAN_ROWS} QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1"
)


def _unpivot_fields_sql(courses: str) -> str:
    return f"""
    SELECT seq, id, unnest(['title', 'headline']) AS field, unnest([title, headline]) AS content FROM ({courses})"""


def _korean_keywords_sql(courses: str) -> str:
    words = numbered(
        _unpivot_fields_sql(courses),
        f"regexp_split_to_array(content, '[{UNICODE_SPACE}]')",
        "word",
    )
    return rf"""
    SELECT id, coalesce(found, []) AS keywords FROM ({courses}) c LEFT JOIN (
        SELECT seq, list(keyword ORDER BY field DESC, part, place) AS found FROM (
            SELECT seq, field, 1 AS part, place, morpheme AS keyword
            FROM ({morphemes(_unpivot_fields_sql(courses), "content")}) WHERE tag IN ('NNG', 'NP')
            UNION ALL SELECT seq, field, 2, place, word FROM ({words}) WHERE regexp_full_match(word, '\p{{L}}+'))
        GROUP BY seq) k USING (seq)"""


KOREAN_KEYWORDS = f"""
SELECT DISTINCT id, coalesce(array_to_string(keywords, ', '), '') AS keywords FROM ({_korean_keywords_sql(_KOREAN_ROWS)})"""

_KOREAN_DOCUMENTS = f"""
SELECT id AS doc, id, {_deduplicate_list_sql("keywords")} AS keywords FROM ({_korean_keywords_sql(_KOREAN_COURSES)})"""

KOREAN_TAGS = _tags_sql(_KOREAN_DOCUMENTS, "tag_ko")

_STEM_DOCUMENTS = f"""
SELECT id AS doc, id, {_deduplicate_list_sql("coalesce(nouns, [])")} AS keywords FROM ({_KOREAN_COURSES}) c LEFT JOIN (
    SELECT id, list(morpheme ORDER BY place) AS nouns
    FROM ({morphemes(_KOREAN_DOCUMENTS, "array_to_string(keywords, ' ')")})
    WHERE tag LIKE 'N%' GROUP BY id) s USING (id)"""

STEMMED_KOREAN_TAGS = _tags_sql(_STEM_DOCUMENTS, "tag_ko")

FIELD_SCORES = f"""
WITH counts AS (
    SELECT id, field, lower(morpheme) AS term, count(*) AS tf
    FROM ({morphemes(_unpivot_fields_sql(_KOREAN_COURSES), "content")}) WHERE {IS_CONTENT_TAG} GROUP BY ALL),
vocabulary AS (
    SELECT field, term, count(*) AS df,
           (row_number() OVER (PARTITION BY field ORDER BY sum(tf) DESC, term))::INT AS vocabulary_rank
    FROM counts GROUP BY field, term QUALIFY vocabulary_rank <= 100)
SELECT id, field, term, vocabulary_rank, tf,
       tf * ln(((SELECT count(*) FROM ({_KOREAN_COURSES})) + 1) / (df + 1)) AS score
FROM counts JOIN vocabulary USING (field, term)"""

FIELD_KEYWORDS = f"""
WITH strong AS (
    SELECT id, field, string_agg(term, ', ' ORDER BY round(score, 9) DESC, vocabulary_rank) AS terms
    FROM ({FIELD_SCORES}) WHERE score >= 1.5 GROUP BY id, field)
SELECT id, coalesce(min(terms) FILTER (field = 'title'), '') AS title_keywords,
       coalesce(min(terms) FILTER (field = 'headline'), '') AS headline_keywords
FROM ({_KOREAN_COURSES}) c LEFT JOIN strong USING (id) GROUP BY id"""

_QUOTED_STRING_PATTERN = r"""(?:''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*")"""

_LITERAL_TERMS = rf"""
list_transform(regexp_extract_all(keywords, '(?s){_QUOTED_STRING_PATTERN}'), lambda quoted: coalesce(list_aggregate(list_transform(
    regexp_extract_all(quoted[2:-2], '(?s)[^\\]+|\\(?:x[[:xdigit:]]{{2}}|u[[:xdigit:]]{{4}}|U[[:xdigit:]]{{8}}|.)'),
    lambda piece: CASE WHEN piece[1] != '\' THEN piece WHEN length(piece) > 2 THEN chr(('0x' || piece[3:])::INT)
                       WHEN piece[2] IN ('\', '''', '"') THEN piece[2] WHEN piece[2] = 'n' THEN chr(10)
                       WHEN piece[2] = 'r' THEN chr(13) WHEN piece[2] = 't' THEN chr(9) ELSE piece END),
    'string_agg', ''), ''))"""

PARSED_KEYWORD_LISTS = rf"""
WITH forms AS (
    SELECT id, keywords,
           CASE WHEN keywords IS NULL THEN 'missing' WHEN NOT starts_with(keywords, '[') THEN 'joined'
                WHEN regexp_full_match(keywords, '(?s)\[ *({_QUOTED_STRING_PATTERN}( *, *{_QUOTED_STRING_PATTERN})*)? *\]') THEN 'literal'
                ELSE 'broken' END AS form
    FROM editor_tags),
parsed AS (
    SELECT id, form,
           CASE form WHEN 'literal' THEN {_LITERAL_TERMS} WHEN 'joined' THEN list_filter(
               list_transform(string_split(keywords, ','), lambda piece: {strip_whitespace("piece")}), lambda kept: kept != '')
           END AS terms
    FROM forms)
SELECT *, {_clean_keywords_sql("terms")} AS cleaned FROM parsed"""

TAGS_FROM_LISTS = _tags_sql(
    f"SELECT row_number() OVER () AS doc, id, cleaned AS keywords FROM ({PARSED_KEYWORD_LISTS}) WHERE form = 'literal'",
    "tag_en",
)
