"""Tests that run the jobs on a small synthetic dataset and compare the output with hand-computed rows."""

import json
import math
from datetime import UTC, date, datetime

import pytest

from coursegauge.plans import (
    catalogs,
    course_pages,
    ingestion,
    insights,
    review_text,
    reviews,
    skills,
    tags,
    thumbnails,
)
from coursegauge.streaming import backfill
from tests.comparison import assert_same_rows, collect_dicts
from tests.small_tables import rows_to_dicts, write_tables

LOGO_URL = "https://market.example/static/logo.svg"


def at(hour: int, second: int = 0) -> datetime:
    return datetime(2024, 6, 1, hour, 0, second, tzinfo=UTC)


def make_timestamp(month: int, day: int, hour: int = 0) -> datetime:
    return datetime(2024, month, day, hour, tzinfo=UTC)


def listed(*items: dict, **extra_fields) -> dict:
    return {"data": {"items": list(items), **extra_fields}}


def make_discovery_response(*items: dict) -> str:
    return json.dumps({"unit": {"items": list(items)}})


PRICED_COURSE = {
    "course": {
        "id": 1,
        "title": "One",
        "star": 4.0,
        "metadata": {"skills": ["a", "b"]},
    },
    "listPrice": {"payPrice": 10},
}
UNPRICED_COURSE = {"course": {"id": 1, "title": "New", "star": 4.0}}
QUERIES = [{}, {"state": {"data": listed(PRICED_COURSE)}}]
EMBEDDED_JSON = json.dumps(
    {"props": {"pageProps": {"dehydratedState": {"queries": QUERIES}}}}
)
COURSE_LEVEL_ITEMS = [
    {"id": 1, "image_125_H": "", "instructional_level": "Beginner"},
    {"id": 1, "instructional_level": "Expert"},
]

INPUT_TABLES = {
    "aspect_lexicon: term language aspect polarity weight": [
        ("easy", "en", "level", "pos", 1.0),
        ("hard", "en", "level", "neg", 2.0),
        ("clear", "en", "teaching_quality", "pos", 0.5),
        ("unused", "en", "practice", "pos", 1.0),
        ("쉽", "ko", "level", "pos", 1.0),
        ("어렵", "ko", "level", "neg", 2.0),
    ],
    "word_lists: term list_name pos": [
        ("the", "stop"),
        ("python", "tag_en"),
        ("강의", "tag_ko"),
        ("쉽", "morpheme", "VA"),
        ("어렵", "morpheme", "VA"),
        ("강의", "morpheme", "NNG"),
        ("파이썬", "morpheme", "NNP"),
    ],
    "market_courses: seq id title headline language num_comments category subcategory instructor_url course_url": [
        (
            1,
            1,
            "Learn python",
            "the basics",
            "English",
            3,
            "Dev",
            "Web",
            "/u/a",
            "/c/1",
        ),
        (
            2,
            1,
            "Learn python",
            "the basics",
            "English",
            9,
            "Other",
            "Other",
            "/u/z",
            "/c/z",
        ),
        (3, 2, "강의를 SQL", None, "Korean", 0, "Dev", None, "/u/a"),
        (4, 3),
        (5, 4, "파이썬 1", "2", None, 0, "Art"),
    ],
    "market_reviews: review_id course_id rate created_at comment": [
        (1, 1, 5.0, make_timestamp(1, 31, 23), "easy"),
        (1, 1, 5.0, make_timestamp(1, 31, 23), "easy"),
        (2, 1, 1.0, make_timestamp(2, 1), "hard"),
        (3, 1, 3.5),
        (4, 2, 0.5, make_timestamp(1, 5), "easy easy hard"),
        (5, 9, 10.0, make_timestamp(3, 1), "Easy clear"),
        (6, None, 2.0, make_timestamp(1, 1), "hard"),
        (7, 3, None, make_timestamp(1, 1), ""),
    ],
    "academy_courses: seq lecture_id skills title slug star_rate student_count": [
        (1, 1, "SQL, v++, sql,V", "N/A", "one", " 4.5 ", "1,200"),
        (2, 1, "later", "Later"),
        (3, 2, "v,sql", "Two", "N/A", "good", "47.0"),
        (4, None, "a,b"),
        (5, 3, "N/A"),
        (6, 4, "go"),
    ],
    "academy_reviews: seq lecture_id rating comment": [
        (5, 1, 4.0, "쉽네"),
        (1, 1, 5.0, "쉽다"),
        (2, 1, 5.0, "쉽다"),
        (3, 1, 2.0, "어렵다 쉽게"),
        (4, 1, None, "쉽고 쉽다"),
        (6, 2, 3.0),
        (7, None, 1.0, ""),
    ],
    "editor_tags: id keywords topword1 topword2 topword3 topword4 topword5": [
        (1, "b, 강의,b ,A1", "python", "", "Python", None, "web"),
        (1, "['x']", "python"),
        (2, "", "python", "SQL"),
        (3, None, "web"),
        (7, "go go,go", "lonely"),
    ],
    "enrolments: seq user_id platform lecture_id name": [
        (1, 1, "market", 1, "A"),
        (2, 1, "market", 1, "A"),
        (3, 2, "market", 3, "B"),
        (4, 2, "Market", 2, "B"),
        (5, 3, "academy", 1, "C"),
        (6, 3, "academy", 2, "C"),
        (7, 4, "academy", 3),
    ],
    "detail_responses: fetch_id course_id fetched_at status retry_after body": [
        (1, 1, at(1), 200, None, '{"image_480x270": "a\\/b"}'),
        (2, 1, at(1), 404, 500),
        (3, 2, at(2), 429),
        (4, 2, at(1, 30), 429, 7),
        (5, 3, at(1), 503, 99),
        (6, 3, at(1)),
        (7, 9, at(1), 200, None, '{"preview": {"image_480x270": "x"}}'),
        (8, 9, at(1), 200, None, '{"image_480x270":"u"}],"x":[1'),
    ],
    "listing_pages: fetch_id kind page fetched_at status body category": [
        (
            1,
            "search",
            1,
            at(10),
            200,
            json.dumps(listed(PRICED_COURSE, {"course": {"id": 5}}, {})),
        ),
        (2, "search", 1, at(12), 200, json.dumps(listed(PRICED_COURSE))),
        (
            3,
            "search",
            1,
            at(11),
            200,
            json.dumps(listed(UNPRICED_COURSE, UNPRICED_COURSE)),
        ),
        (4, "search", 2, at(11), 500, json.dumps(listed(PRICED_COURSE))),
        (
            5,
            "discovery",
            1,
            at(10),
            200,
            make_discovery_response(
                *COURSE_LEVEL_ITEMS, {"id": 1, "image_125_H": "i"}, {}
            ),
            "art",
        ),
        (
            6,
            "discovery",
            1,
            at(10),
            200,
            make_discovery_response({"id": 2, "instructional_level": "All"}),
            "",
        ),
        (
            7,
            "catalog",
            1,
            at(13),
            200,
            f'<script id="__NEXT_DATA__" type="application/json">{EMBEDDED_JSON}</script>',
        ),
    ],
    "listing_totals: report_id kind page_count category": [
        (1, "search", 9),
        (2, "search", 3),
        (3, "search"),
        (4, "discovery", 0, "art"),
        (5, "discovery", 1, "law"),
    ],
    "review_pages: fetch_id lecture_id page fetched_at status body": [
        (1, 1, 1, at(3), 200, json.dumps(listed(totalPage=5))),
        (2, 1, 1, at(3), 200, json.dumps(listed(totalPage=2))),
        (3, 1, 1, at(3), 200, json.dumps(listed(totalPage=9))[:-1]),
        (4, 1, 2, at(3), 429, json.dumps(listed())),
        (5, 2, 1, at(3), 200, json.dumps(listed(totalPage=0))),
    ],
    # Consecutive word vectors are 30 degrees apart.
    "word_vectors: word vector": [
        *[
            (word, [math.cos(n * math.pi / 6), math.sin(n * math.pi / 6)])
            for n, word in enumerate(["easy", *"abcd"])
        ],
        ("hard", [0.0, 0.0]),
    ],
}


def field_keywords_from_a_low_threshold(spark, source):
    return tags.field_keywords_ko(spark, source, threshold=0.4)


def comment_pages_of_three(spark, source):
    return reviews.course_comment_pages(spark, source, page_size=3)


# Maps each job and its columns to compare ("*" for all) to the expected rows. Omitted trailing values are null.
EXPECTED_OUTPUTS = {
    (ingestion.ingest_course_search, "fetch_id pos skills lecture_id title price"): [
        (1, 1, "a, b", 1, "One", 10.0),
        (1, 2, "", 5),
        (1, 3, ""),
        (2, 1, "a, b", 1, "One", 10.0),
        (3, 1, "", 1, "New"),
        (3, 2, "", 1, "New"),
    ],
    (ingestion.ingest_discovery_listings, "*"): [
        (5, 1, "art", 1, None, "Beginner"),
        (5, 2, "art", 1, None, "Expert"),
        (5, 3, "art", 1, "i"),
        (5, 4, "art"),
    ],
    (ingestion.review_page_manifest, "*"): [
        (
            course,
            page,
            f"https://academy.example/reviews/{course}?pageSize=167&pageNumber={page}",
            fetched,
        )
        for course, page, fetched in [
            (1, 1, True),
            (1, 2, False),
            (3, 1, False),
            (4, 1, False),
        ]
    ],
    (ingestion.listing_page_manifest, "*"): [
        ("search", None, 1, True),
        ("search", None, 2, False),
        ("search", None, 3, False),
        ("discovery", "art", 1, True),
        ("discovery", "", 1, True),
        ("discovery", "law", 1, False),
        ("catalog", None, 1, True),
    ],
    (thumbnails.thumbnail_fetch_decisions, "*"): [
        (1, 1, "image", "a/b"),
        (2, 1, "default", LOGO_URL),
        (3, 2, "retry", None, 10),
        (4, 2, "retry", None, 7),
        (5, 3, "retry", None, 10),
        (6, 3, "drop"),
        (7, 9, "retry", None, 0),
        (8, 9, "retry", None, 0),
    ],
    (thumbnails.pending_thumbnail_courses, "*"): [
        (2, 2, "retry", at(1, 37)),
        (3, 2, "drop"),
        (4, 0),
    ],
    (backfill.stream_crawl_health, "*"): [
        ("detail", at(1), 7, 3, 2, 2, 99),
        ("detail", at(2), 1, 0, 1, 0),
        ("reviews", at(3), 5, 4, 1, 0),
        ("search", at(10), 1, 1, 0, 0),
        ("search", at(11), 2, 1, 0, 1),
        ("search", at(12), 1, 1, 0, 0),
        ("discovery", at(10), 2, 2, 0, 0),
        ("catalog", at(13), 1, 1, 0, 0),
    ],
    (catalogs.unified_catalog, "platform course_id title url rating students"): [
        ("market", 1, "Learn python", "https://market.example/c/1"),
        ("market", 2, "강의를 SQL"),
        ("market", 3),
        ("market", 4, "파이썬 1"),
        ("academy", 1, None, "https://academy.example/course/one", 4.5),
        ("academy", 2, "Two", None, None, 47),
        ("academy", 3),
        ("academy", 4),
    ],
    (catalogs.catalog_review_reconciliation, "*"): [
        (1, 3, 2, -1, "short"),
        (2, 0, 1, 1, "over"),
        (3, None, 1, None, "no_claim"),
        (4, 0, 0, 0, "complete"),
        (9, None, 1, None, "uncatalogued"),
    ],
    (catalogs.academy_catalog_history, "*"): [
        (1, 1, 10.0, 4.0, at(10), at(11), 1),
        (1, 2, None, 4.0, at(11), at(12), 2),
        (1, 3, 10.0, 4.0, at(12), None, 2),
        (5, 1, None, None, at(10), None, 1),
    ],
    (reviews.unified_reviews, "platform review_id course_id comment"): [
        *[
            ("market", 1, 1, "easy"),
            ("market", 2, 1, "hard"),
            ("market", 3, 1),
            ("market", 4, 2, "easy easy hard"),
        ],
        *[
            ("market", 5, 9, "Easy clear"),
            ("market", 6, None, "hard"),
            ("market", 7, 3, ""),
        ],
        *[
            ("academy", None, 1, comment)
            for comment in ("쉽다", "어렵다 쉽게", "쉽고 쉽다", "쉽네")
        ],
        *[("academy", None, 2), ("academy", None, None, "")],
    ],
    (reviews.course_comment_lists, "*"): [
        (1, 5, ["쉽다", "쉽다", "어렵다 쉽게", "쉽고 쉽다", "쉽네"]),
        (2, 0, []),
    ],
    (comment_pages_of_three, "*"): [
        (1, 1, 3, ["쉽다", "쉽다", "어렵다 쉽게"]),
        (1, 2, 2, ["쉽고 쉽다", "쉽네"]),
    ],
    (review_text.course_review_terms, "*"): [
        (1, "어렵", math.log(7 / 2), 1),
        (1, "쉽", 2 * math.log(7 / 6), 2),
    ],
    (tags.course_keywords_ko, "*"): [(2, "강의, 강의를, SQL"), (4, "파이썬")],
    (tags.field_vocabulary_tfidf, "*"): [
        (2, "title", "sql", 1, 1, math.log(3 / 2)),
        (2, "title", "강의", 2, 1, math.log(3 / 2)),
    ],
    (field_keywords_from_a_low_threshold, "*"): [(2, "sql, 강의", ""), (4, "", "")],
    (tags.tags_from_joined_keywords, "*"): [
        ("catalog", 2, "강의", "강의를", "SQL"),
        ("catalog", 4, "파이썬"),
        ("typed", 1, "강의", "b", "A1"),
        ("typed", 2),
        ("typed", 7, "go", "go go"),
    ],
    (tags.course_tag_evaluation, "*"): [
        ("en", "python", 1, 1, 1, 1.0, 1.0, True),
        ("en", "learn", 1, 0, 0, 0.0, None, False),
        ("en", "basics", 1, 0, 0, 0.0, None, False),
        ("en", "web", 0, 1, 0, None, 0.0, False),
        ("ko", "강의", 1, 0, 0, 0.0, None, True),
        ("ko", "강의를", 1, 0, 0, 0.0, None, False),
        ("ko", "sql", 1, 1, 1, 1.0, 1.0, False),
        ("ko", "python", 0, 1, 0, None, 0.0, False),
    ],
    (
        course_pages.market_course_details,
        "id good bad tags level course_url thumbnail instructional_level",
    ): [
        (
            1,
            3,
            1,
            ["python", "learn", "basics"],
            5.0,
            "https://market.example/c/1",
            "a/b",
            "Expert",
        ),
        (2, 1, 0, ["강의", "강의를", "SQL"], 3.0),
        (3, 1, 0, [], 3.0),
        (4, 0, 0, ["파이썬"]),
    ],
    (insights.aspect_evidence_reviews, "*"): [
        (1, "level", "pos", 1, 4, 2.0, "쉽고 쉽다"),
        (1, "level", "pos", 2, 1, 1.0, "쉽다"),
        (1, "level", "pos", 3, 3, 1.0, "어렵다 쉽게"),
        (1, "level", "neg", 1, 3, 2.0, "어렵다 쉽게"),
    ],
    (
        insights.category_scorecard_rollup,
        "grain category subcategory courses reviews good_share level practice",
    ): [
        ("subcategory", "Dev", "Web", 1, 4, 0.75, 5.0, 3.0),
        ("subcategory", "Dev", None, 1, 1, 1.0, 3.0, 3.0),
        ("subcategory", None, None, 1, 1, 1.0, 3.0, 3.0),
        ("category", "Dev", None, 2, 5, 0.8, 4.6, 3.0),
        ("category", None, None, 1, 1, 1.0, 3.0, 3.0),
        ("all", None, None, 3, 6, 5 / 6, 26 / 6, 3.0),
    ],
    (insights.instructor_scorecard, "*"): [("/u/a", 2, 3.0, 3.0, 3.0, 3.0, 4, 1)],
    (insights.monthly_course_polarity, "*"): [
        (1, date(2024, 1, 1), 1, 0, 1.0),
        (1, date(2024, 2, 1), 0, 1, 0.5),
        (2, date(2024, 1, 1), 1, 0, 1.0),
        (3, date(2024, 1, 1), 1, 0, 1.0),
        (9, date(2024, 3, 1), 1, 0, 1.0),
    ],
    (insights.polarity_star_agreement, "*"): [
        *[
            ("market", 1, 1, 1, 0, 0.5),
            ("market", 2, 0, 1, 0, 1.0),
            ("market", 4, 1, 0, 1, 1.0),
        ],
        *[
            ("market", 5, 2, 0, 0, 1.0),
            ("academy", 1, 1, 0, 1, 0.0),
            ("academy", 2, 0, 1, 0, 1.0),
        ],
        *[
            ("academy", 3, 1, 0, 1, 0.0),
            ("academy", 4, 1, 0, 0, 1.0),
            ("academy", 5, 2, 0, 0, 1.0),
        ],
    ],
    (insights.lexicon_coverage, "*"): [
        ("en", "easy", 4, 3, 2, 3.5),
        ("en", "hard", 3, 3, 2, 3.5 / 3),
        ("en", "clear", 1, 1, 1),
        ("en", "unused", 0, 0, 0),
        ("ko", "쉽", 6, 5, 1, 4.0),
        ("ko", "어렵", 1, 1, 1, 2.0),
    ],
    (skills.skill_pairs, "*"): [
        ("sql", "v", 2, 2, 2, 1.5),
        ("sql", "v++", 1, 2, 1, 1.5),
        ("v", "v++", 1, 2, 1, 1.5),
    ],
}


@pytest.fixture(scope="module")
def world(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("world"), INPUT_TABLES)


@pytest.mark.parametrize(
    ("job", "columns"),
    EXPECTED_OUTPUTS,
    ids=[job.__name__ for job, _ in EXPECTED_OUTPUTS],
)
def test_job_returns_expected_rows(spark, world, job, columns):
    result = job(spark, world).select(*columns.split())
    assert_same_rows(
        collect_dicts(result),
        rows_to_dicts(result.columns, EXPECTED_OUTPUTS[job, columns]),
    )
