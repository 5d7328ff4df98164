"""Jobs that explain, summarise and audit the scorecards."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursegauge.functions.ratings import valid_rating_or_null, ceil_rating
from coursegauge.functions.text import token_counts
from coursegauge.functions.times import utc_date
from coursegauge.operators import aspects
from coursegauge.operators.aspects import ASPECTS, SCORE_COLUMNS
from coursegauge.operators.balance import repartition_small_scan
from coursegauge.operators.influence import leave_one_out
from coursegauge.operators.keyed import union_by_name, top_per_key
from coursegauge.operators.term_table import TermTable
from coursegauge.plans.course_data import (
    ACADEMY,
    MARKET,
    CourseData,
    with_comment_tokens,
)
from coursegauge.plans.scorecards import compute_market_totals
from coursegauge.sources.folders import Source


def review_aspect_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each academy review's positive and negative scores on the four aspects, and its overall polarity."""
    data = CourseData(spark, source)
    reviews = repartition_small_scan(
        data.table("academy_reviews", "seq", "lecture_id", "comment")
    )
    return data.scored_in_korean(reviews).select(
        "seq", "lecture_id", *SCORE_COLUMNS, "polarity"
    )


def course_aspect_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Return the min, max and mean of each aspect score per market course."""
    return aspects.unpivot_statistics(
        compute_market_totals(CourseData(spark, source)), "course_id"
    )


def scorecard_review_influence(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the leave-one-out range of each market course's ratings and identify the most influential review."""
    data = CourseData(spark, source)
    scored = data.scored_in_english(
        data.table("market_reviews", "review_id", "course_id", "comment")
    )
    return leave_one_out(scored, "course_id", "review_id").join(
        data.market_catalog(), "course_id", "left_semi"
    )


def aspect_evidence_reviews(
    spark: SparkSession, source: Source, count: int = 3
) -> DataFrame:
    """Return the ``count`` highest-scoring reviews per academy course, aspect and polarity."""
    data = CourseData(spark, source)
    reviews = data.table("academy_reviews", "seq", "lecture_id", "comment").dropna()
    deduplicated = reviews.groupBy("lecture_id", "comment").agg(
        F.min("seq").alias("seq")
    )
    scores = aspects.unpivot_scores(
        data.scored_in_korean(repartition_small_scan(deduplicated)),
        "lecture_id",
        "seq",
        "comment",
    )
    top_reviews = top_per_key(
        scores, ["lecture_id", "aspect", "polarity"], [F.desc("score"), "seq"], count
    )
    return top_reviews.select(
        "lecture_id", "aspect", "polarity", "rank", "seq", "score", "comment"
    )


def category_scorecard_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up the market scorecard by subcategory, by category and overall, weighted by review count."""
    data = CourseData(spark, source)
    categories = data.market_catalog("category", "subcategory")
    courses = aspects.with_ratings(compute_market_totals(data)).join(
        categories, "course_id"
    )
    rollup = courses.rollup("category", "subcategory").agg(
        F.expr(
            "CASE grouping_id() WHEN 0 THEN 'subcategory' WHEN 1 THEN 'category' ELSE 'all' END AS grain"
        ),
        F.expr("count(*) AS courses"),
        F.expr("sum(good + bad) AS reviews"),
        F.expr("sum(good) / sum(good + bad) AS good_share"),
        *[
            F.expr(f"sum({aspect} * (good + bad)) / sum(good + bad) AS {aspect}")
            for aspect in ASPECTS
        ],
    )
    return rollup.select(
        "grain", "category", "subcategory", "courses", "reviews", "good_share", *ASPECTS
    )


def instructor_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Rate each market instructor from the combined reviews of all their courses."""
    data = CourseData(spark, source)
    courses = compute_market_totals(data).join(
        data.market_catalog("instructor_url").dropna(), "course_id"
    )
    instructor_totals = aspects.merge_totals(
        courses, "instructor_url", F.count("*").alias("courses")
    )
    return aspects.with_ratings(instructor_totals).select(
        "instructor_url", "courses", *ASPECTS, "good", "bad"
    )


def monthly_course_polarity(spark: SparkSession, source: Source) -> DataFrame:
    """Count positive and negative reviews per market course and month, with the cumulative positive share."""
    data = CourseData(spark, source)
    reviews = data.table(
        "market_reviews", "review_id", "course_id", "created_at", "comment"
    )
    scored = data.scored_in_english(
        reviews.filter("course_id IS NOT NULL AND created_at IS NOT NULL")
    )
    polarities = scored.select(
        "review_id",
        "course_id",
        F.trunc(utc_date("created_at"), "month").alias("month"),
        "polarity",
    )
    monthly_counts = (
        polarities.distinct()
        .groupBy("course_id", "month")
        .agg(*aspects.polarity_counts())
    )
    cumulative_window = Window.partitionBy("course_id").orderBy("month")
    return monthly_counts.withColumn(
        "good_share_to_date",
        F.sum("good").over(cumulative_window)
        / F.expr("sum(good + bad)").over(cumulative_window),
    )


def polarity_star_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Measure agreement between lexicon-based polarity and learners' star ratings on both platforms."""
    data = CourseData(spark, source)

    def load_rated_reviews(
        table_name: str, rating_col: str, platform: str
    ) -> DataFrame:
        reviews = repartition_small_scan(data.table(table_name, rating_col, "comment"))
        labelled = reviews.select(
            F.lit(platform).alias("platform"),
            ceil_rating(rating_col).alias("stars"),
            "comment",
        )
        return labelled.filter(F.col("stars").isNotNull())

    scored = union_by_name(
        data.scored_in_english(load_rated_reviews("market_reviews", "rate", MARKET)),
        data.scored_in_korean(load_rated_reviews("academy_reviews", "rating", ACADEMY)),
    )
    unmatched_count = F.count_if(F.col("hits") == 0).alias("without_terms")
    counts = scored.groupBy("platform", "stars").agg(
        *aspects.polarity_counts(), unmatched_count
    )
    return counts.withColumn(
        "agreement", F.expr("if(stars >= 4, good, bad) / (good + bad)")
    )


def lexicon_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Compute match counts and the mean star rating per lexicon term, to find unused or misleading terms."""
    data = CourseData(spark, source)

    def match_terms(
        tokenized: DataFrame, course_col: str, rating_col: str, language: str
    ) -> DataFrame:
        terms = TermTable(data.lexicon(language).select("term").distinct(), "term")
        return terms.attach(tokenized, "tokens").select(
            F.lit(language).alias("language"),
            F.col(course_col).alias("course"),
            valid_rating_or_null(rating_col).alias("stars"),
            F.inline(
                token_counts(F.expr(f"filter(tokens, token -> {terms.has('token')})"))
            ),
        )

    market = with_comment_tokens(
        repartition_small_scan(
            data.table("market_reviews", "course_id", "rate", "comment")
        )
    )
    academy = data.with_content_morphemes(
        repartition_small_scan(
            data.table("academy_reviews", "lecture_id", "rating", "comment")
        )
    )
    term_stats = (
        union_by_name(
            match_terms(market, "course_id", "rate", "en"),
            match_terms(academy, "lecture_id", "rating", "ko"),
        )
        .groupBy("language", "term")
        .agg(
            F.sum("tf").alias("occurrences"),
            F.count("*").alias("reviews"),
            F.count_distinct("course").alias("courses"),
            F.avg("stars").alias("mean_stars"),
        )
    )
    lexicon_terms = data.table("aspect_lexicon", "language", "term").distinct()
    return lexicon_terms.join(term_stats, ["language", "term"], "left").fillna(
        0, ["occurrences", "reviews", "courses"]
    )
