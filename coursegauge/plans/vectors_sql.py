"""DuckDB SQL reference queries for the expected output of the exact word-vector jobs."""

_NONZERO_VECTORS = """
SELECT word, vector::DOUBLE[] AS v FROM word_vectors WHERE list_min(vector) != 0 OR list_max(vector) != 0"""

KEYWORD_WEIGHTS = f"""
WITH terms AS (SELECT DISTINCT term, length(term)::INT AS k FROM aspect_lexicon),
directions AS ({_NONZERO_VECTORS}),
cosines AS (
    SELECT term, b.word AS other, greatest(list_cosine_similarity(a.v, b.v), 0) AS cosine
    FROM terms JOIN directions a ON a.word = term, directions b),
ordered AS (
    SELECT term, list(cosine ORDER BY cosine DESC) AS with_self,
           list(cosine ORDER BY cosine DESC) FILTER (other != term) AS to_others
    FROM cosines GROUP BY term)
SELECT term, k, word IS NOT NULL AS known, coalesce(vector, list_resize([]::FLOAT[], 10, 0)) AS vector,
       coalesce(list_sum(to_others[:k]), 0) AS weight_others, coalesce(list_sum(with_self[:k]), 0) AS weight_with_self
FROM terms LEFT JOIN ordered USING (term) LEFT JOIN word_vectors ON word = term"""


def _next_hop_sql(previous_hop: str) -> str:
    return f"""
    SELECT DISTINCT language, aspect, polarity, neighbour AS word, hops + 1 AS hops FROM {previous_hop} JOIN (
        SELECT a.word, b.word AS neighbour, round(list_cosine_similarity(a.v, b.v), 9) AS cosine
        FROM directions a JOIN directions b ON a.word != b.word WHERE a.word IN (SELECT word FROM {previous_hop})
        QUALIFY row_number() OVER (PARTITION BY a.word ORDER BY cosine DESC, b.word) <= 3) n USING (word)
    WHERE cosine >= 0.8"""


EXPANDED_LEXICON = f"""
WITH directions AS ({_NONZERO_VECTORS}),
hop0 AS (SELECT language, aspect, polarity, word, 0 AS hops FROM aspect_lexicon JOIN directions ON word = term),
hop1 AS ({_next_hop_sql("hop0")}), hop2 AS ({_next_hop_sql("hop1")}), hop3 AS ({_next_hop_sql("hop2")})
SELECT language, aspect, polarity, word, min(hops) AS hops
FROM (FROM hop0 UNION ALL FROM hop1 UNION ALL FROM hop2 UNION ALL FROM hop3) GROUP BY ALL"""
