"""Tests for sketch-based estimates and feature hashing against exact counts."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from coursegauge.operators import sketches
from coursegauge.plans import review_text, review_text_sql
from coursegauge.plans.course_data_sql import ACADEMY_WORDS
from tests.comparison import (
    assert_same_rows,
    collect_dicts,
    fetch_sql_rows,
    collect_sorted_tuples,
)


def test_frequent_review_words_are_complete_and_within_error_bound(
    spark, small, small_db
):
    exact_counts = Counter(
        dict(small_db.sql(review_text_sql.EXACT_WORD_COUNTS).fetchall())
    )
    total = exact_counts.total()
    estimated_counts = dict(
        collect_sorted_tuples(review_text.approx_frequent_review_words(spark, small))
    )
    assert {
        word for word, count in exact_counts.items() if count >= 0.002 * total
    } <= estimated_counts.keys()
    assert all(
        exact_counts[word] >= 0.001 * total
        and abs(exact_counts[word] - count) <= 0.0005 * total
        for word, count in estimated_counts.items()
    )


def test_finds_frequent_words_when_cardinality_far_exceeds_sketch_capacity(spark):
    word_expr = """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 300 = 1 THEN 'warm' WHEN id % 1500 = 2 THEN 'cool'
              ELSE string(id) END"""
    words_df = spark.range(300_000, numPartitions=5).selectExpr(f"{word_expr} AS word")
    assert collect_sorted_tuples(
        sketches.estimate_frequent_words(words_df, min_share=0.0015, error=0.0003)
    ) == [
        ("hot", pytest.approx(100_000, abs=90)),
        ("warm", pytest.approx(1000, abs=90)),
    ]


def test_large_learner_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    enrolments_df = spark.range(90_000).selectExpr(
        "id AS user_id", "id % 3 AS course_id", "timestamp(NULL) AS enrolled_at"
    )
    tags_df = spark.createDataFrame(
        [(0, "wide"), (1, "wide"), (2, "narrow")], "course_id bigint, tag string"
    )
    baseline = collect_sorted_tuples(
        sketches.estimate_learners_per_tag(enrolments_df, tags_df)
    )
    assert baseline == [
        ("narrow", "all", pytest.approx(30_000, rel=0.05)),
        ("wide", "all", pytest.approx(60_000, rel=0.05)),
    ]
    duplicated_df = enrolments_df.union(enrolments_df.filter("user_id % 7 = 0"))
    reordered_df = duplicated_df.repartition(5).sortWithinPartitions(F.desc("user_id"))
    assert (
        collect_sorted_tuples(
            sketches.estimate_learners_per_tag(reordered_df, tags_df.union(tags_df))
        )
        == baseline
    )


def test_length_quantiles_are_within_half_a_percent_rank_error(spark, small, small_db):
    lengths_by_stars = defaultdict(list)
    for row in fetch_sql_rows(
        small_db,
        "SELECT rate, comment FROM market_reviews WHERE rate BETWEEN 0.5 AND 5 AND comment NOT NULL",
    ):
        lengths_by_stars[math.ceil(row["rate"])].append(
            len(row["comment"].encode().split())
        )
    rows = collect_dicts(review_text.approx_review_length_quantiles(spark, small))
    assert sorted(row["stars"] for row in rows) == sorted(lengths_by_stars)
    for row in rows:
        lengths = lengths_by_stars[row["stars"]]
        assert (row["reviews"], row["over_64"]) == (
            len(lengths),
            sum(length > 64 for length in lengths),
        )
        for quantile, value in [
            (0.5, row["p50"]),
            (0.9, row["p90"]),
            (0.99, row["p99"]),
        ]:
            assert value in lengths
            assert sum(length < value for length in lengths) <= (
                quantile + 0.005
            ) * len(lengths)
            assert sum(length <= value for length in lengths) >= (
                quantile - 0.005
            ) * len(lengths)


def murmur3(data: bytes, seed: int = 42) -> int:
    """Return the signed 32-bit x86 MurmurHash3 of ``data``."""
    mask = 0xFFFFFFFF

    def rotate_left(value: int, bits: int) -> int:
        return (value << bits | value >> 32 - bits) & mask

    state = seed
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51 & mask, 15)
            * 0x1B873593
            & mask
        )
        if len(block) == 4:
            state = rotate_left(state, 13) * 5 + 0xE6546B64 & mask
    state ^= len(data)
    state = (state ^ state >> 16) * 0x85EBCA6B & mask
    state = (state ^ state >> 13) * 0xC2B2AE35 & mask
    state ^= state >> 16
    return state - (state >> 31 << 32)


def test_hashed_tfidf_matches_brute_force(spark, awkward, awkward_db):
    term_frequencies = Counter(
        (row["seq"], murmur3(row["word"].encode()) % 10_000)
        for row in fetch_sql_rows(awkward_db, ACADEMY_WORDS)
    )
    document_frequencies = Counter(bucket for _, bucket in term_frequencies)
    num_documents = fetch_sql_rows(
        awkward_db, "SELECT count(comment) AS n FROM academy_reviews"
    )[0]["n"]
    expected = [
        {
            "seq": seq,
            "bucket": bucket,
            "tf": tf,
            "tfidf": tf
            * math.log((num_documents + 1) / (document_frequencies[bucket] + 1)),
        }
        for (seq, bucket), tf in term_frequencies.items()
    ]
    assert_same_rows(
        collect_dicts(review_text.review_hashed_tfidf(spark, awkward)), expected
    )
