"""Tests for scorecards, morphemes, tags and profiles against hand-computed examples."""

import pytest

from coursegauge.functions.text import split_spaces
from coursegauge.operators import aspects, tagging, tfidf
from coursegauge.operators.term_table import TermTable
from coursegauge.operators.tokens import NOUN_TAGS, Morphology, without_stop_words
from tests.comparison import collect_sorted_tuples

LEXICON = [
    ("easy", "level", "pos", 2.0),
    ("basic", "level", "pos", 1.0),
    ("hard", "level", "neg", 1.0),
    ("lack", "level", "neg", 0.5),
    ("code", "practice", "pos", 1.0),
    ("lack", "practice", "neg", 0.5),
]
EXPECTED_KEYWORDS = [
    (1, 1, ["learn", "python", "c", "fast", "data", "tricks", "today"]),
    (2, 2, ["learn", "java", "fast"]),
    (3, 3, ["learn", "cooking"]),
]
EXPECTED_TAGS = [
    (1, "python", "c", "data", "tricks", "today"),
    (2, "java", "fast", "learn", None, None),
    (3, "cooking", "learn", None, None, None),
]


def rate(spark, lexicon, reviews_by_course: dict[int, list]) -> list[tuple]:
    weights = aspects.build_weight_table(
        spark.createDataFrame(
            lexicon, "term string, aspect string, polarity string, weight double"
        )
    )
    reviews_df = spark.createDataFrame(
        [
            (course, text)
            for course, texts in reviews_by_course.items()
            for text in texts
        ],
        "course int, text string",
    )
    totals = aspects.aggregate_scores(
        aspects.score_reviews(
            reviews_df.withColumn("tokens", split_spaces("text")), weights
        ),
        "course",
    )
    return collect_sorted_tuples(
        aspects.with_ratings(totals).select("course", *aspects.ASPECTS, "good", "bad")
    )


def test_scorecard(spark, either_scale):
    reviews = {
        1: ["easy easy code", "basic hard", "hard lack lack", None],
        2: ["hard"],
        3: ["easy", "lack", "easy"],
        None: ["easy"],
    }
    assert rate(spark, LEXICON, reviews) == [
        (1, 2.375, 3, 3, 3, 3, 1),
        (2, 3, 3, 3, 3, 0, 1),
        (3, 5, 3, 3, 1, 2, 1),
    ]


def test_floating_point_error_does_not_affect_ratings_or_ties(spark):
    lexicon = [
        ("a", "level", "neg", 0.1),
        ("b", "level", "neg", 0.2),
        ("c", "level", "neg", 0.3),
        ("d", "practice", "pos", 0.3),
    ]
    assert rate(spark, lexicon, {1: ["a b d", "c d"]}) == [(1, 3, 3, 3, 3, 2, 0)]


def test_empty_lexicon_yields_neutral_ratings(spark):
    assert rate(spark, [], {1: ["easy", "hard"]}) == [(1, 3, 3, 3, 3, 2, 0)]


def test_morphemes(spark, either_scale):
    stems = [
        ("강의", "NNG"),
        ("강의실", "NNP"),
        ("좋", "VA"),
        ("그리고", "MAJ"),
        ("아주", None),
    ]
    morphology = Morphology(spark.createDataFrame(stems, "term string, pos string"))
    texts = spark.createDataFrame(
        [("강의가 좋아요 Spark로, 그리고 강의실은3아주 \u1100\u1161",), (None,)],
        "text string",
    )
    assert collect_sorted_tuples(
        morphology.with_analysis(texts, "text").drop("text")
    ) == [
        ([], [], []),
        (
            ["강의", "좋", "Spark", "로", "그리고", "강의실", "아주"],
            ["NNG", "VA", "SL", "NNG", "MAJ", "NNP", None],
            ["강의", "좋", "Spark", "로"],
        ),
    ]
    assert collect_sorted_tuples(
        morphology.with_morphemes(texts, "text", "text", NOUN_TAGS)
    ) == [([],), (["강의", "로", "강의실"],)]


def test_removes_stop_words_case_insensitively_except_exact_allowlist_matches(
    spark, either_scale
):
    def make_term_table(name, *terms):
        return TermTable(
            spark.createDataFrame([(term,) for term in terms], "term string"), name
        )

    tokens_df = spark.createDataFrame(
        [(["The", "not", "Not", "", "the,", "ok", "ok"],), ([],), ([],)],
        "tokens array<string>",
    )
    filtered_df = without_stop_words(
        tokens_df,
        "tokens",
        make_term_table("stop", "the", "not"),
        make_term_table("spared", "not", "ok"),
    )
    assert collect_sorted_tuples(filtered_df) == [
        ([],),
        ([],),
        (["not", "", "the,", "ok", "ok"],),
    ]


def test_tags_and_tfidf_vectors(spark):
    keywords_df = spark.createDataFrame(
        EXPECTED_KEYWORDS, "id int, seq int, keywords array<string>"
    )
    dictionary = spark.createDataFrame(
        [("python",), ("c",), ("data",), ("java",)], "term string"
    )
    assert (
        collect_sorted_tuples(tagging.choose_tags(keywords_df, dictionary))
        == EXPECTED_TAGS
    )
    course_3_vector = (
        tfidf.build_unit_vectors(tfidf.compute_keyword_tfidf(keywords_df, ["id"]), "id")
        .filter("id = 3")
        .select("term", "score")
    )
    assert dict(collect_sorted_tuples(course_3_vector)) == pytest.approx(
        {"cooking": 0.861037, "learn": 0.508542}, abs=1e-6
    )
