"""Jobs that normalize and tokenize review text and compute term statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursegauge.functions.numbers import round_for_ranking
from coursegauge.functions.ratings import ceil_rating
from coursegauge.functions.text import letter_runs, normalize_comment, word_count
from coursegauge.operators import sketches, tfidf
from coursegauge.operators.balance import join_skewed, repartition_small_scan
from coursegauge.operators.ordering import with_rank
from coursegauge.plans.course_data import CourseData, with_comment_tokens
from coursegauge.sources.folders import Source


def normalized_comments(
    spark: SparkSession, source: Source, ascii_only: bool = False
) -> DataFrame:
    """Lowercase each market review and strip punctuation, keeping non-ASCII letters unless ``ascii_only`` is set."""
    reviews = CourseData(spark, source).distinct_market_reviews("course_id", "comment")
    return reviews.withColumn("comment", normalize_comment("comment", ascii_only))


def market_review_tokens(spark: SparkSession, source: Source) -> DataFrame:
    """Tokenize each market review on spaces and remove English stop words that are not lexicon terms."""
    data = CourseData(spark, source)
    tokenized = with_comment_tokens(data.distinct_market_reviews("comment")).withColumn(
        "pieces", F.size("tokens")
    )
    return data.without_stop_words(tokenized).selectExpr(
        "review_id", "tokens", "pieces - size(tokens) AS removed"
    )


def korean_morphemes(spark: SparkSession, source: Source) -> DataFrame:
    """Segment each academy review into POS-tagged morphemes and extract its content words."""
    data = CourseData(spark, source)
    reviews = repartition_small_scan(data.table("academy_reviews", "seq", "comment"))
    return data.morphology.with_analysis(reviews, "comment").drop("comment")


def _build_academy_documents(data: CourseData, key: str) -> DataFrame:
    commented_reviews = data.table("academy_reviews", key, "comment").filter(
        F.col("comment").isNotNull()
    )
    return data.with_content_morphemes(repartition_small_scan(commented_reviews))


def course_review_terms(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all terms in each academy course's reviews by descending TF-IDF, sorted by course and rank."""
    scores = tfidf.compute_max_tfidf_per_group(
        _build_academy_documents(CourseData(spark, source), "lecture_id"), "lecture_id"
    )
    rounded_scores = scores.withColumn("compared", round_for_ranking("score"))
    ranked = with_rank(
        rounded_scores, [F.desc("compared"), "term"], within=["lecture_id"]
    )
    course_terms = ranked.selectExpr(
        "lecture_id", "term AS word", "score AS tfidf_value", "int(rank) AS rank"
    )
    return course_terms.orderBy("lecture_id", "rank")


def review_hashed_tfidf(
    spark: SparkSession, source: Source, buckets: int = 10_000
) -> DataFrame:
    """Compute a sparse TF-IDF vector for each academy review using feature hashing."""
    return tfidf.compute_hashed_tfidf(
        _build_academy_documents(CourseData(spark, source), "seq"), "seq", buckets
    )


def approx_frequent_review_words(
    spark: SparkSession,
    source: Source,
    min_share: float = 0.0015,
    error: float = 0.0003,
) -> DataFrame:
    """Estimate the most frequent words across all market reviews, excluding stop words."""
    data = CourseData(spark, source)
    words = repartition_small_scan(data.table("market_reviews", "comment")).select(
        F.explode(letter_runs("comment")).alias("term")
    )
    content_words = join_skewed(
        words, data.word_list("stop"), "term", "left_anti"
    ).withColumnRenamed("term", "word")
    return sketches.estimate_frequent_words(content_words, min_share, error)


def approx_review_length_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate review word count quantiles per star rating, to choose the sentiment model's input length."""
    reviews = repartition_small_scan(
        CourseData(spark, source).table("market_reviews", "rate", "comment")
    )
    rated_reviews = reviews.select(
        ceil_rating("rate").alias("stars"), "comment"
    ).dropna()
    return (
        rated_reviews.select("stars", word_count("comment").alias("length"))
        .groupBy("stars")
        .agg(
            F.count("*").alias("reviews"),
            F.count_if(F.col("length") > 64).alias("over_64"),
            F.percentile_approx("length", [0.5, 0.9, 0.99], 2000).alias("quantiles"),
        )
        .selectExpr(
            "stars",
            "reviews",
            "over_64",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
        )
    )
