"""Declared schemas of the input tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_BOOL = BooleanType()
_TIME = TimestampType()

TAG_COLUMNS = tuple(f"topword{slot}" for slot in range(1, 6))


def _table(**columns: DataType) -> StructType:
    return StructType([StructField(name, kind) for name, kind in columns.items()])


def _build_response_schema(**request: DataType) -> StructType:
    return _table(
        fetch_id=_LONG,
        **request,
        fetched_at=_TIME,
        status=_INT,
        retry_after=_INT,
        body=_TEXT,
    )


SCHEMAS: dict[str, StructType] = {
    "market_reviews": _table(
        review_id=_LONG,
        course_id=_LONG,
        rate=_DOUBLE,
        created_at=_TIME,
        display_name=_TEXT,
        comment=_TEXT,
        lang_label=_TEXT,
    ),
    "market_courses": _table(
        seq=_LONG,
        id=_LONG,
        title=_TEXT,
        is_paid=_BOOL,
        price=_DOUBLE,
        headline=_TEXT,
        num_subscribers=_LONG,
        avg_rating=_DOUBLE,
        num_reviews=_LONG,
        num_comments=_LONG,
        num_lectures=_LONG,
        content_length_min=_DOUBLE,
        published_time=_TEXT,
        last_update_date=_TEXT,
        category=_TEXT,
        subcategory=_TEXT,
        topic=_TEXT,
        language=_TEXT,
        course_url=_TEXT,
        instructor_name=_TEXT,
        instructor_url=_TEXT,
    ),
    "academy_reviews": _table(
        seq=_LONG,
        user_id=_LONG,
        username=_TEXT,
        rating=_DOUBLE,
        created_at=_TIME,
        comment=_TEXT,
        is_reply=_BOOL,
        lecture_id=_LONG,
    ),
    "academy_courses": _table(
        seq=_LONG,
        lecture_id=_LONG,
        slug=_TEXT,
        title=_TEXT,
        description=_TEXT,
        review_count=_TEXT,
        student_count=_TEXT,
        star_rate=_TEXT,
        pay_price=_TEXT,
        level=_TEXT,
        skills=_TEXT,
        parent_categories=_TEXT,
        instructor_id=_LONG,
        instructor_name=_TEXT,
        updated_at=_TEXT,
    ),
    "enrolments": _table(
        seq=_LONG,
        user_id=_LONG,
        platform=_TEXT,
        name=_TEXT,
        lecture_id=_LONG,
        enrolled_at=_TIME,
    ),
    "editor_tags": _table(
        id=_LONG, **dict.fromkeys(TAG_COLUMNS, _TEXT), keywords=_TEXT
    ),
    "keyword_lists": _table(id=_LONG, keywords=_TEXT),
    "course_tags": _table(id=_LONG, **dict.fromkeys(TAG_COLUMNS, _TEXT)),
    "listing_pages": _build_response_schema(kind=_TEXT, category=_TEXT, page=_INT),
    "listing_totals": _table(
        report_id=_LONG, kind=_TEXT, category=_TEXT, page_count=_INT
    ),
    "review_pages": _build_response_schema(lecture_id=_LONG, page=_INT),
    "detail_responses": _build_response_schema(course_id=_LONG),
    "word_vectors": _table(word=_TEXT, vector=ArrayType(FloatType())),
    "aspect_lexicon": _table(
        term=_TEXT, language=_TEXT, aspect=_TEXT, polarity=_TEXT, weight=_DOUBLE
    ),
    "word_lists": _table(term=_TEXT, list_name=_TEXT, pos=_TEXT),
    "language_model": _table(feature=_TEXT, label=_TEXT, count=_LONG),
    "language_profiles": _table(feature=_TEXT, label=_TEXT, count=_LONG),
    "morpheme_costs": _table(piece=_TEXT, tag=_TEXT, cost=_LONG),
    "connection_costs": _table(before=_TEXT, after=_TEXT, cost=_LONG),
    "review_morphemes": _table(
        seq=_LONG, lecture_id=_LONG, content_morphemes=ArrayType(_TEXT)
    ),
    "sentiment_model": _table(feature=_TEXT, label=_INT, count=_LONG),
}


class MissingColumnsError(ValueError):
    """An input lacks a column that the job reads."""


def require_columns(found: list[str], needed: list[str], where: str) -> None:
    """Refuse an input that lacks any of the needed columns."""
    missing = [name for name in needed if name not in found]
    if missing:
        raise MissingColumnsError(
            f"{where} lacks the columns {missing}; it has {found}"
        )


def declared(table: str, *columns: str) -> StructType:
    """The schema of a table, or of the named columns of it."""
    schema = SCHEMAS[table]
    return StructType([schema[name] for name in columns]) if columns else schema
