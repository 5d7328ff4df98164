"""Jobs that clean, enrich and reconcile the two course catalogs and track their change history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursegauge.operators import catalogs, crawl, history
from coursegauge.operators.balance import join_many_to_many, repartition_small_scan
from coursegauge.operators.concurrency import run_concurrently
from coursegauge.operators.keyed import count_per_key, union_by_name
from coursegauge.plans.course_data import (
    ACADEMY,
    ACADEMY_URL,
    MARKET,
    MARKET_URL,
    CourseData,
)
from coursegauge.sources.folders import Outputs, Source
from coursegauge.sources.storage import cached, stage

TYPED_COLUMNS = (
    "title",
    "level",
    "skills",
    "review_count",
    "student_count",
    "star_rate",
    "pay_price",
)


def typed_academy_catalog(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Cast the scraped academy catalog to typed columns, and quarantine rows with an invalid value or a null id."""
    validated = catalogs.with_bad_columns(
        CourseData(spark, source).table("academy_courses")
    )
    writer = Outputs(spark, output)
    writer.parquet(
        validated.filter("lecture_id IS NULL OR size(bad_columns) > 0"),
        "quarantined_courses",
    )
    typed_courses = catalogs.typed(validated).select(
        "seq", "lecture_id", *TYPED_COLUMNS, "bad_columns"
    )
    return writer.parquet(typed_courses, "typed_courses")


def catalog_level_enrichment(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Select the market catalog's display columns and enrich each course with its level and image from the listings.

    The result has one row per course and listing with a non-null level. Courses with no such listing are dropped.
    """
    data = CourseData(spark, source)
    writer = Outputs(spark, output)
    courses = catalogs.select_display_columns(
        data.table("market_courses", *catalogs.DISPLAY_COLUMNS, "course_url"),
        MARKET_URL,
    )
    parsed = crawl.extract_discovery_listings(
        repartition_small_scan(data.listing_pages("discovery"))
    )
    listings = stage(parsed.select("id", "image_url", "instructional_level"))
    courses_with_level = join_many_to_many(
        courses, listings.filter(F.col("instructional_level").isNotNull()), "id"
    )

    # The metrics describe a left join and are derived from the per-id row counts on each side.
    listing_counts = listings.groupBy("id").agg(
        F.count("*").alias("listed"), F.count("instructional_level").alias("levels")
    )
    counts_per_id = count_per_key(courses, "id", "repeats").join(
        listing_counts, "id", "left"
    )
    metrics = counts_per_id.selectExpr(
        "sum(repeats) AS rows_before_join",
        "sum(repeats * coalesce(listed, 1)) AS rows_after_join",
        "sum(repeats * levels) AS rows_with_level",
    )
    enriched, *_ = run_concurrently(
        spark,
        lambda: writer.csv(courses_with_level, "enriched_catalog"),
        lambda: writer.csv(courses, "trimmed_catalog"),
        lambda: writer.report(**metrics.fillna(0).first().asDict()),
    )
    return enriched


def unified_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Union both platforms' catalogs into a common schema, with one row per course and absolute URLs."""
    data = CourseData(spark, source)
    market = data.market_catalog(
        "title", "instructor_name", "avg_rating", "num_subscribers", "course_url"
    ).select(
        F.lit(MARKET).alias("platform"),
        "course_id",
        "title",
        "instructor_name",
        F.col("avg_rating").alias("rating"),
        F.col("num_subscribers").alias("students"),
        F.concat(F.lit(MARKET_URL), "course_url").alias("url"),
    )
    academy = data.academy_catalog(
        "title", "instructor_name", "star_rate", "student_count", "slug"
    ).select(
        F.lit(ACADEMY).alias("platform"),
        F.col("lecture_id").alias("course_id"),
        "title",
        "instructor_name",
        F.col("star_rate").alias("rating"),
        F.col("student_count").alias("students"),
        F.concat(F.lit(f"{ACADEMY_URL}/course/"), "slug").alias("url"),
    )
    return union_by_name(market, academy)


def catalog_review_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each course's comment count in the market catalog against the number of comments collected."""
    data = CourseData(spark, source)
    collected_counts = (
        data.table("market_reviews", "review_id", "course_id", "comment")
        .filter(F.col("course_id").isNotNull())
        .groupBy("course_id")
        .agg(
            F.count_distinct(
                F.when(F.col("comment").isNotNull(), F.col("review_id"))
            ).alias("collected")
        )
    )
    expected_counts = (
        data.market_catalog("num_comments")
        .toDF("course_id", "claimed")
        .withColumn("catalogued", F.lit(True))
    )
    difference = F.col("collected") - F.col("claimed")
    state = (
        F.when(F.col("catalogued").isNull(), "uncatalogued")
        .when(F.col("claimed").isNull(), "no_claim")
        .when(difference < 0, "short")
        .when(difference > 0, "over")
        .otherwise("complete")
    )
    joined = expected_counts.join(collected_counts, "course_id", "full").fillna(
        0, ["collected"]
    )
    return joined.select(
        "course_id",
        "claimed",
        "collected",
        difference.alias("difference"),
        state.alias("state"),
    )


def academy_catalog_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each academy course's price and star rating from repeated catalog crawls.

    A version is valid from the fetch that first observed it until the fetch that observed the next one; the current
    version is open-ended. Pages are ordered by fetch time, regardless of how late they arrive.
    """
    data = CourseData(spark, source)
    writer = Outputs(spark, output)
    search_pages = crawl.parse_pages(
        repartition_small_scan(data.listing_pages("search")), crawl.search_entries()
    )
    pages = search_pages.union(
        crawl.parse_pages(
            repartition_small_scan(data.listing_pages("catalog")),
            crawl.catalog_entries(),
        )
    )
    with cached(pages):
        writer.parquet(crawl.get_unparseable_pages(pages), "unreadable_pages")
        observations = crawl.extract_price_observations(pages)
        versions = history.build_version_history(
            observations,
            "lecture_id",
            ["price", "star"],
            "fetched_at",
            "fetch_id",
            "pos",
        )
    return writer.parquet(versions, "catalog_history")
