"""Small built-in word lists used as fallbacks for tables missing from the input folders."""

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from coursegauge.sources.schemas import declared

# Positive and negative terms per language and aspect. Korean terms are stems. All terms have weight 1.
_DEFAULT_LEXICON = {
    ("en", "level"): (
        "easy gentle approachable straightforward",
        "hard steep overwhelming rushed",
    ),
    ("en", "teaching_quality"): (
        "engaging patient articulate inspiring",
        "monotone rambling mumbles dull",
    ),
    ("en", "reference"): (
        "handouts cheatsheet slides downloadable",
        "outdated typos blurry broken",
    ),
    ("en", "practice"): (
        "hands-on quizzes labs assignments",
        "theoretical passive contrived trivial",
    ),
    ("ko", "level"): ("쉽 쉬워 수월 무난", "어렵 어려워 벅차 난해"),
    ("ko", "teaching_quality"): ("명쾌 꼼꼼 유쾌 열정", "지루 산만 답답 장황"),
    ("ko", "reference"): ("교안 요약 정리 알차", "오타 누락 구버전 부실"),
    ("ko", "practice"): ("실습 과제 실무 퀴즈", "이론 암기 주입식 겉핥기"),
}

# Course subjects used as default tags.
_DEFAULT_TAGS = {
    "tag_en": "accounting algorithms cloud design drawing finance guitar marketing photography python sql statistics",
    "tag_ko": "네트워크 데이터 디자인 마케팅 보안 사진 알고리즘 영어 클라우드 통계 파이썬 회계",
}


def _build_lexicon_rows(_spark: SparkSession) -> list[tuple]:
    return [
        (term, language, aspect, polarity, 1.0)
        for (language, aspect), terms_by_polarity in _DEFAULT_LEXICON.items()
        for polarity, terms in zip(("pos", "neg"), terms_by_polarity, strict=True)
        for term in terms.split()
    ]


def _build_word_list_rows(spark: SparkSession) -> list[tuple]:
    """Build rows for Spark's English stop words, the tags and the Korean lexicon stems (to match inflected forms)."""
    rows = [
        (term, "stop", None)
        for term in StopWordsRemover.loadDefaultStopWords("english")
    ]
    rows += [
        (term, list_name, None)
        for list_name, terms in _DEFAULT_TAGS.items()
        for term in terms.split()
    ]
    return rows + [
        (term, "morpheme", "NNG")
        for term, language, *_ in _build_lexicon_rows(spark)
        if language == "ko"
    ]


# Tables that are treated as empty when missing.
OPTIONAL_TABLES = ("listing_totals",)

_ROW_BUILDERS = {
    "aspect_lexicon": _build_lexicon_rows,
    "word_lists": _build_word_list_rows,
} | dict.fromkeys(OPTIONAL_TABLES, lambda _spark: [])


def get_built_in_table(spark: SparkSession, name: str) -> DataFrame | None:
    """Return the built-in default for a table, or None if it is a required input."""
    if name not in _ROW_BUILDERS:
        return None
    schema = declared(name)
    rows = [
        dict(zip(schema.names, row, strict=True)) for row in _ROW_BUILDERS[name](spark)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, to_arrow_schema(schema)))
