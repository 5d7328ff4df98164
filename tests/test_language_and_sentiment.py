"""Tests for the trained text models: their invariants and their accuracy on labelled and held-out reviews."""

import csv
import json
import math
import re
from pathlib import Path
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from coursegauge import settings
from coursegauge.plans import ingestion_sql, review_text_sql, tags
from coursegauge.plans.course_data_sql import MARKET_CATALOG
from coursegauge.sources.storage import stage
from coursegauge.streaming import backfill
from tests.comparison import (
    assert_same_rows,
    collect_dicts,
    fetch_sql_rows,
    collect_sorted_tuples,
)


def has_hangul(text: str | None) -> bool:
    return bool(re.search("[가-힣]", text or ""))


def has_unique_keys(pairs) -> bool:
    pairs = set(pairs)
    return len(pairs) == len(dict(pairs))


@pytest.fixture(scope="module")
def reviews(small_db) -> dict[int, dict]:
    sql = f"""SELECT DISTINCT r.*, n.comment AS cleaned
              FROM market_reviews r JOIN ({review_text_sql.NORMALIZED_COMMENTS}) n USING (review_id)"""
    return {row["review_id"]: row for row in fetch_sql_rows(small_db, sql)}


def test_english_titles_are_detected(spark, small, small_db):
    keywords_by_id = {
        row["id"]: row["keywords"]
        for row in collect_dicts(tags.course_keywords_en_detected(spark, small))
    }
    courses = fetch_sql_rows(
        small_db,
        f"FROM ({MARKET_CATALOG}) WHERE title IS NOT NULL AND headline IS NOT NULL",
    )
    english_ids = {
        course["id"] for course in courses if course["language"] == "English"
    }
    assert len(english_ids & keywords_by_id.keys()) >= 0.85 * max(
        len(english_ids), len(keywords_by_id)
    )
    stop_words = {
        row["term"]
        for row in fetch_sql_rows(small_db, "FROM word_lists WHERE list_name = 'stop'")
    }
    for course in courses:
        if course["id"] in keywords_by_id:
            tokens = re.split(
                "[\t-\r ]",
                f"{course['title']} {course['headline']}".lower().rstrip("\t\n\v\f\r "),
            )
            assert not has_hangul(course["title"])
            assert keywords_by_id[course["id"]] == [
                token for token in dict.fromkeys(tokens) if token not in stop_words
            ]


def test_detected_english_courses_are_tagged_from_their_keywords(spark, tiny, tmp_path):
    tags.course_keywords_en_detected(spark, tiny, tmp_path)
    two_step_tags = collect_sorted_tuples(
        tags.tags_from_keyword_lists(spark, [tmp_path, tiny], table="keyword_lists")
    )
    assert (
        collect_sorted_tuples(tags.course_tags_en_detected(spark, tiny))
        == two_step_tags
        != []
    )


def read_output_labels(output_dir: Path) -> list[str]:
    labels = []
    for part_file in sorted(output_dir.glob("review_sentiment.csv/*.csv")):
        with part_file.open(encoding="utf-8", newline="") as file:
            labels += [row["sentiment_label"] for row in csv.DictReader(file)]
    return labels


def test_streamed_academy_reviews_are_labelled_by_their_text(spark, small, small_db):
    labelled_df = backfill.stream_review_sentiment(spark, small)
    sql = f"""SELECT fetch_id, pos, lecture_id, rating, comment
              FROM ({ingestion_sql.ALL_CRAWLED_REVIEWS}) WHERE comment NOT NULL"""
    assert_same_rows(
        collect_dicts(labelled_df.drop("sentiment", "sentiment_label")),
        fetch_sql_rows(small_db, sql),
    )
    rows = collect_dicts(labelled_df)
    assert has_unique_keys((row["comment"], row["sentiment"]) for row in rows)
    rating_label_pairs = [
        (row["rating"], row["sentiment_label"])
        for row in rows
        if row["rating"] is not None
    ]
    assert (
        mean(label == "positive" for rating, label in rating_label_pairs if rating > 3)
        >= 0.65
    )
    assert (
        mean(label == "negative" for rating, label in rating_label_pairs if rating <= 3)
        >= 0.65
    )
