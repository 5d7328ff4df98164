"""Tests for physical plan properties that determine how the jobs scale to large inputs."""

import re

import pytest

from coursegauge.operators import aspects, crawl
from coursegauge.plans import insights, reviews, scorecards, skills
from coursegauge.plans.course_data import CourseData
from coursegauge.streaming import backfill
from tests.session_settings import configured


def get_physical_plan(df) -> str:
    with configured(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def test_scorecard_uses_single_pruned_scan_and_partial_aggregation(spark, tiny):
    plan = get_physical_plan(scorecards.compute_market_totals(CourseData(spark, tiny)))
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<course_id:bigint,comment:string>"
    ]
    assert (plan.count("Exchange"), plan.count("split(")) == (1, 1)
    assert plan.index("Exchange") < plan.index("partial_min")


def test_large_weight_table_is_constant_folded_and_adds_no_shuffle(spark):
    terms_df = spark.range(5000).selectExpr("string(id) AS term", "id / 8 AS weight")
    lexicon_df = terms_df.selectExpr("*", "'level' AS aspect", "'pos' AS polarity")
    reviews_df = spark.range(4).selectExpr(
        "id % 2 AS course", "array(string(id), '4999', 'other') AS tokens"
    )
    totals_df = aspects.aggregate_scores(
        aspects.score_reviews(reviews_df, aspects.build_weight_table(lexicon_df)),
        "course",
    )
    assert (
        get_physical_plan(totals_df).count("Exchange"),
        get_physical_plan(totals_df).count("from_json"),
    ) == (1, 0)
    assert dict(totals_df.select("course", "level_pos_max").collect()) == {
        0: 5001 / 8,
        1: 5002 / 8,
    }


def test_page_filters_are_pushed_down_and_json_is_parsed_once(spark, tiny):
    data = CourseData(spark, tiny)
    search_plan = get_physical_plan(crawl.search_courses(data.listing_pages("search")))
    assert (
        "EqualTo(kind,search)" in search_plan and "EqualTo(status,200)" in search_plan
    )
    latest_reviews_plan = get_physical_plan(
        crawl.latest_reviews(data.table("review_pages"))
    )
    assert (
        search_plan.count("from_json(") == latest_reviews_plan.count("from_json(") == 1
    )


def test_top_n_limits_are_applied_before_shuffle(spark, tiny):
    assert re.search(
        "WindowGroupLimit .*, 3, Partial",
        get_physical_plan(insights.aspect_evidence_reviews(spark, tiny)),
    )
    assert "TakeOrderedAndProject(limit=200" in get_physical_plan(
        skills.skill_word_frequencies(spark, tiny)
    )


def test_scorecard_stream_does_not_reaggregate_catalog_per_batch(
    spark, tiny, monkeypatch
):
    plans = []
    original_rate = scorecards.IncrementalScorecard._rate

    def spy_rate(scorecard, totals_df):
        rated_df = original_rate(scorecard, totals_df)
        plans.append(get_physical_plan(rated_df))
        return rated_df

    monkeypatch.setattr(scorecards.IncrementalScorecard, "_rate", spy_rate)
    backfill.stream_course_scorecard(spark, tiny)
    assert len(plans) > 1 and not any(
        "min_by" in plan or "academy_courses" in plan for plan in plans
    )
