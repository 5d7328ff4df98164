"""Streaming jobs that ingest files from a landing directory.

Each job streams from ``landing``, reads any static tables from ``source``, and writes its tables and
checkpoints to ``output``. Without an ``interval`` it processes all available data, stops and returns its table.

No job uses a watermark: rows may arrive months late and must still be counted. The two jobs that
deduplicate therefore keep one small key per review in state indefinitely.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursegauge import settings
from coursegauge.functions.ratings import valid_rating_or_null
from coursegauge.functions.times import utc_date, utc_hour
from coursegauge.operators import aspects, crawl, profiles, thumbnails
from coursegauge.operators.keyed import union_by_name
from coursegauge.operators.sentiment import SentimentModel
from coursegauge.plans.course_data import MARKET, CourseData, filter_by_platform
from coursegauge.plans.scorecards import Layout, IncrementalScorecard
from coursegauge.plans.sentiment import academy_features
from coursegauge.sources.folders import Source
from coursegauge.sources.schemas import TAG_COLUMNS
from coursegauge.sources.storage import cached, stage
from coursegauge.streaming.runs import StreamRun, deduplicate_stream


def follow_review_pages(
    spark: SparkSession, output: str, landing: str, interval: str | None = None
) -> DataFrame:
    """Parse incoming review pages and append the deduplicated reviews."""
    run = StreamRun(spark, landing, output, interval)
    pages_df = run.read("review_pages")
    reviews_df = crawl.extract_all_reviews(pages_df).drop("page", "pos", "fetch_id")
    # Deduplicate on a digest so the state store does not hold the review text.
    review_struct = F.struct(
        *reviews_df.drop("created_at").columns, F.unix_micros("created_at")
    )
    hashed_df = reviews_df.withColumn(
        "digest", F.unhex(F.sha2(F.to_json(review_struct), 256))
    )
    run.append(deduplicate_stream(hashed_df, "digest").drop("digest"), "reviews")
    run.append(
        crawl.unreadable_pages(pages_df, crawl.review_entries()), "unreadable_pages"
    )
    run.wait()
    return run.appended("reviews")


def follow_review_sentiment(
    spark: SparkSession,
    source: Source,
    output: str,
    landing: str,
    interval: str | None = None,
) -> DataFrame:
    """Classify the academy reviews on incoming pages using the ``sentiment_model`` saved in ``source``."""
    data = CourseData(spark, source)
    run = StreamRun(spark, landing, output, interval)
    model = SentimentModel(data.table("sentiment_model"), academy_features(data))
    reviews_df = crawl.extract_all_reviews(run.read("review_pages")).select(
        "fetch_id", "pos", "lecture_id", "rating", "comment"
    )
    commented_df = reviews_df.filter(F.col("comment").isNotNull())
    run.append(
        commented_df,
        "labelled_reviews",
        finish=lambda batch_df: model.classify(batch_df, "comment"),
    )
    run.wait()
    return run.appended("labelled_reviews")


def follow_course_scorecard(
    spark: SparkSession,
    source: Source,
    output: str,
    landing: str,
    interval: str | None = None,
) -> DataFrame:
    """Update the academy scorecard as reviews arrive, using a snapshot of the catalog taken at startup.

    Per-course totals are kept in the state store, so a micro-batch writes only its own courses and reads no others.
    Word lists too large to inline into the query plan cannot be applied before a streaming aggregation. A stream
    that starts with such lists merges each micro-batch into the stored scorecard instead, and stays in that mode.
    """
    data = CourseData(spark, source)
    run = StreamRun(spark, landing, output, interval)
    scorecard = IncrementalScorecard(
        Layout.academy(stage(data.academy_catalog("star_rate"))), run.outputs
    )
    reviews_df = run.read("academy_reviews", "lecture_id", "comment")
    if data.scores_korean_in_place and not run.has_begun("scorecard"):
        run.each_batch(
            aspects.aggregate_scores(data.scored_in_korean(reviews_df), "lecture_id"),
            "totals",
            scorecard.replace,
        )
    elif run.has_begun("totals"):
        raise ValueError(
            f"The word lists have grown since this stream began; raise {settings.INLINE_TERMS}"
        )
    else:
        run.each_batch(
            reviews_df,
            "scorecard",
            lambda df, batch: scorecard.apply(data.scored_in_korean(df), batch),
        )
    run.wait()
    return scorecard.read()


def follow_daily_review_counts(
    spark: SparkSession,
    source: Source,
    output: str,
    landing: str,
    interval: str | None = None,
) -> DataFrame:
    """Count deduplicated market reviews per day and category, attributing late rows to their event date."""
    data = CourseData(spark, source)
    run = StreamRun(spark, landing, output, interval)
    catalog_df = data.market_catalog("category")
    counts_table = run.table("daily_review_counts", ["day", "category"])
    metric_columns = ("reviews", "with_comment", "rated", "rate_sum")

    def sum_metrics(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            *[F.sum(name).alias(name) for name in metric_columns]
        )

    def merge_counts(df: DataFrame) -> DataFrame:
        return sum_metrics(df, *counts_table.keys).withColumn(
            "mean_rate", F.try_divide("rate_sum", "rated")
        )

    def process_batch(batch_df: DataFrame, batch: str) -> bool:
        # Pre-aggregate to avoid join skew: even the most reviewed course has only one row per day.
        per_course_df = sum_metrics(batch_df, "day", "course_id").join(
            catalog_df, "course_id", "left"
        )
        return counts_table.accumulate(
            sum_metrics(
                per_course_df.fillna("Unknown", ["category"]), *counts_table.keys
            ),
            merge_counts,
            batch,
        )

    reviews_df = run.read("market_reviews").filter(F.col("created_at").isNotNull())
    metrics_df = reviews_df.select(
        "review_id",
        "course_id",
        utc_date("created_at").alias("day"),
        F.lit(1).alias("reviews"),
        F.col("comment").isNotNull().cast("int").alias("with_comment"),
        valid_rating_or_null("rate").isNotNull().cast("int").alias("rated"),
        valid_rating_or_null("rate").alias("rate_sum"),
    )
    run.each_batch(
        deduplicate_stream(metrics_df, "review_id"),
        "daily_review_counts",
        process_batch,
    )
    run.wait()
    return counts_table.read().select(
        "day", "category", "reviews", "with_comment", "mean_rate"
    )


def follow_thumbnails(
    spark: SparkSession,
    source: Source,
    output: str,
    landing: str,
    interval: str | None = None,
) -> DataFrame:
    """Update each market course's thumbnail state as detail responses arrive."""
    run = StreamRun(spark, landing, output, interval)
    course_ids_df = CourseData(spark, source).table("market_courses", "id").distinct()
    states_df = thumbnails.compute_course_states(run.read("detail_responses")).select(
        "id", "state", "thumbnail", "attempts"
    )
    table = run.upsert(
        states_df,
        "thumbnail_states",
        ["id"],
        finish=lambda df: df.join(course_ids_df, "id"),
    )
    run.wait()
    return table.read()


def follow_learner_profiles(
    spark: SparkSession,
    source: Source,
    output: str,
    landing: str,
    interval: str | None = None,
) -> DataFrame:
    """Update each learner's top five tags as enrolments arrive.

    Running totals are stored for all tags, so a tag can drop out of the top five and re-enter later.
    """
    run = StreamRun(spark, landing, output, interval)
    weights_df = profiles.course_weights(
        CourseData(spark, source).table("editor_tags", "id", *TAG_COLUMNS)
    )
    interests_table = run.table("interests", profiles.INTEREST_KEYS)
    profiles_table = run.table("learner_profiles", ["user_id"])

    def process_batch(enrolments_df: DataFrame, batch: str) -> bool:
        interests_df = profiles.interests(enrolments_df, weights_df)
        if interests_table.batches():
            existing_df = interests_table.read(
                matching=enrolments_df.select("user_id").distinct()
            )
            interests_df = profiles.merge_interests(
                union_by_name(existing_df, interests_df)
            )
        # Write the running totals last, so a batch replayed after a failure is not double-counted.
        with cached(interests_df):
            profiles_table.upsert(profiles.top_tags(interests_df, MARKET), batch)
            return interests_table.upsert(interests_df, batch)

    run.each_batch(
        filter_by_platform(run.read("enrolments")).drop("enrolled_at"),
        "learner_profiles",
        process_batch,
    )
    run.wait()
    return profiles_table.read()


def follow_crawl_health(
    spark: SparkSession, output: str, landing: str, interval: str | None = None
) -> DataFrame:
    """Count successful, throttled and failed crawler responses per request type and hour."""
    run = StreamRun(spark, landing, output, interval)
    response_columns = ("fetched_at", "status", "retry_after")
    responses_df = union_by_name(
        run.read("listing_pages", "kind", *response_columns).withColumnRenamed(
            "kind", "source"
        ),
        run.read("review_pages", *response_columns).withColumn(
            "source", F.lit("reviews")
        ),
        run.read("detail_responses", *response_columns).withColumn(
            "source", F.lit("detail")
        ),
    )
    hourly_df = crawl.compute_hourly_health(
        responses_df.withColumn("hour_start", utc_hour("fetched_at"))
    )
    table = run.upsert(hourly_df, "crawl_health", ["source", "hour_start"])
    run.wait()
    return table.read()
