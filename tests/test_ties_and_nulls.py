"""Tests for tag, profile, score and text jobs on synthetic tables with ties and nulls, using hand-computed rows."""

import json
import math
from datetime import UTC, datetime

import pytest
from coursegauge.plans import reviews, skills
from tests.small_tables import write_tables

NOON = datetime(2024, 1, 1, 12, tzinfo=UTC)


def page(*items: dict) -> str:
    return json.dumps({"data": {"items": items}})


INPUT_TABLES = {
    "word_lists: term list_name pos": [
        *[(term, "stop") for term in ("the", "not", "for")],
        *[("python", "tag_en"), ("sql", "tag_en"), ("실습", "tag_ko")],
        *[(term, "morpheme", "NNG") for term in ("강의", "강의실", "실습")],
        *[
            ("쉽", "morpheme", "VA"),
            ("어렵", "morpheme", "VA"),
            ("정말", "morpheme", "MAG"),
        ],
        *[("저", "morpheme", "NP"), ("파이썬", "morpheme", "NNP")],
    ],
    "aspect_lexicon: term language aspect polarity weight": [
        ("easy", "en", "level", "pos", 1.0),
        ("not", "en", "level", "neg", 2.0),
        ("쉽", "ko", "level", "pos", 1.0),
        ("어렵", "ko", "level", "neg", 2.0),
        ("실습", "ko", "practice", "pos", 0.5),
        ("실습", "ko", "reference", "pos", 0.5),
    ],
    "market_courses: seq id title headline language": [
        (1, 1, "Zebra Apple", "the Common SQL tips, Python", "English"),
        (3, 2, "Common", "Extra", "English"),
        (2, 2, "Common (2024)", "apple node.js", "English"),
        (4, 3, "2024", "&", "English"),
        (5, 4, "Common", None, "English"),
        (6, 5, "common", "apple", "english"),
        (7, 6, "Apple", "common", "English"),
        (8, 7, "common", "APPLE", "English"),
        (10, 10, "나중 강의", None, "Korean"),
        (9, 10, "강의실에서 파이썬 실습", "저는 쉽게 Go", "Korean"),
        (11, 11, "강의를 파이썬", None, "English"),
        (12, 12, "정말1", ""),
    ],
    "editor_tags: id keywords topword1 topword2 topword3 topword4 topword5": [
        (1, r"""['a-1', "it's", 'b\xa0c', 'a']""", "x", "", "y", None, "x"),
        (2, " b, ,B (2) ,b", "y", "z"),
        (2, "['cut", "w"),
        (3,),
        (6, "[]", *"cbade"),
    ],
    "enrolments: seq user_id platform lecture_id name": [
        (4, 1, "market", 1, "Renamed"),
        (1, 1, "market", 99, "Unpaired"),
        (2, 1, "market", 2, "Ann"),
        (3, 1, "market", 6, "Ann"),
        (5, 2, "market", 1),
        (6, 2, "market", 1),
        (7, 3, "market", 3, "Cy"),
        (8, 4, "Market", 1, "Di"),
        (9, 5, "market", 11, "Ed"),
        (10, 5, "market", None, "Ed"),
    ],
    "academy_courses: seq lecture_id skills star_rate": [
        (1, 1, "SQL, Go ,sql", "4.5"),
        (2, 2, "go,sql,V++", "N/A"),
        (3, 3, "v++,Go,v"),
        (4, 3, "v,go", "1"),
        (5, None, "v,go"),
        (6, 4, "N/A"),
    ],
    "academy_reviews: seq lecture_id user_id created_at comment": [
        (1, 1, 1, NOON, "정말 쉽고 쉽다"),
        (2, 1, 2, NOON, "어렵지만 실습은 쉽다OK"),
        (3, 1, 3, NOON),
        (4, 2, 1, NOON, "저것은 강의실에서2번"),
        (5, 2, 2, NOON, ""),
        (6, 3, 1, NOON, "어렵다"),
        (7, None, 1, NOON, "쉽다"),
        (8, 4),
    ],
    "market_reviews: review_id course_id comment": [
        *[(1, 7, "The easy, easy  NOT not")] * 2,
        (2, 7),
        (5, 6, "easy"),
        (6, 6, "easy easy"),
        (3, 5, "Ça_va?\t한글 😀²"),
        (4, 5, ""),
        (7, None, "for"),
        (8, -1),
    ],
    "word_vectors: word vector": [
        *[("쉽", [1, 0]), ("twin", [2, 0]), ("어렵", [0, 1])],
        *[("up", [3, 4]), ("down", [0, -1]), ("easy", [0, 0])],
    ],
    "listing_pages: fetch_id kind page fetched_at status body": [
        (
            1,
            "search",
            1,
            NOON,
            200,
            page({"course": {"id": 1}}, {"course": {"id": 9, "star": 4.0}}),
        ),
    ],
    "review_pages: fetch_id lecture_id page fetched_at status body": [
        (
            1,
            1,
            1,
            NOON,
            200,
            page({"userId": 3, "createdAt": "2024-01-01T12:00:00Z", "body": "어렵다"}),
        ),
        (2, 9, 1, NOON, 200, page({"userId": 3, "body": "쉽다"})),
    ],
}

# IDF weights: "apple" and "common" appear in four of the five English courses; every other term appears in one.
RARE = math.log(6 / 2) + 1
USUAL = math.log(6 / 5) + 1
UNIQUE_TERMS_BY_COURSE = {
    1: ["zebra", "sql", "tips", "python"],
    2: ["node", "js", "extra"],
    6: [],
    7: [],
}
VECTOR_NORMS = {
    course: math.sqrt(len(unique_terms) * RARE**2 + 2 * USUAL**2)
    for course, unique_terms in UNIQUE_TERMS_BY_COURSE.items()
}
LIKE_1 = VECTOR_NORMS[6] / VECTOR_NORMS[1]
LIKE_2 = VECTOR_NORMS[6] / VECTOR_NORMS[2]

# The only path is 99 -> 2 -> 6 -> 1, so each course on it gets the base rank plus 0.85 times its predecessor's rank.
PATH_GRAPH_RANKS = {99: 1, 3: 1, 11: 1, 2: 1.85, 6: 2.5725, 1: 3.186625}

EXPECTED_ASPECT_SCORES = {
    (7, "level", "pos"): (0, 1, 2 / 3, 20 / 3),
    (7, "level", "neg"): (0, 2, 4 / 3, 20 / 3),
    (6, "level", "pos"): (1, 2, 1.5, 5),
}
UNADJUSTED_RATING_ROWS = [
    (course, 3, 3, 3, 3, *counts, "ACADEMY")
    for course, *counts in [(2, 2, 0), (3, 0, 1), (4, 1, 0)]
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("ties"), INPUT_TABLES)


def test_course_review_ranking_is_sorted_by_rank(spark, tables):
    assert [
        row["rank"] for row in reviews.course_review_ranking(spark, tables).collect()
    ] == [1, 2, 3, 4]
