"""Job that builds the denormalized table backing the service's course pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursegauge.operators import aspects, crawl, thumbnails
from coursegauge.operators.aspects import ASPECTS
from coursegauge.operators.balance import repartition_small_scan
from coursegauge.operators.concurrency import run_concurrently
from coursegauge.operators.keyed import last_per_key
from coursegauge.plans.course_data import MARKET_URL, CourseData
from coursegauge.plans.scorecards import compute_market_totals
from coursegauge.plans.tags import build_english_tags, build_korean_tags
from coursegauge.sources.folders import Outputs, Source
from coursegauge.sources.schemas import TAG_COLUMNS


def market_course_details(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build one row per market course with its URL, thumbnail, level, tags and scorecard.

    Missing values default to null, empty or zero. The level comes from the latest listing that has one, and
    Korean tags take precedence over English ones. Each input is reduced to one row per course before the join.
    """
    data = CourseData(spark, source)
    english_tags, korean_tags = run_concurrently(
        spark, lambda: build_english_tags(data), lambda: build_korean_tags(data)
    )
    listings = crawl.extract_discovery_listings(
        repartition_small_scan(
            data.listing_pages("discovery").filter(F.col("category") != "")
        )
    )
    levels = listings.select("id", "instructional_level", "fetch_id", "pos").dropna()
    tag_array = F.array_compact(F.array(*TAG_COLUMNS))
    enrichments = (
        thumbnails.compute_course_states(
            repartition_small_scan(data.table("detail_responses"))
        ),
        last_per_key(levels, ["id"], "fetch_id", "pos"),
        korean_tags.select("id", tag_array.alias("korean")),
        english_tags.select("id", tag_array.alias("english")),
        aspects.with_ratings(compute_market_totals(data)).withColumnRenamed(
            "course_id", "id"
        ),
    )
    courses = data.market_catalog(
        "title", "price", "category", "avg_rating", "course_url"
    )
    courses = courses.withColumnsRenamed({"course_id": "id", "avg_rating": "rating"})
    for enrichment in enrichments:
        courses = courses.join(enrichment, "id", "left")
    details = courses.fillna(0, ["good", "bad"]).select(
        "id",
        "title",
        "price",
        "category",
        "rating",
        F.concat(F.lit(MARKET_URL), "course_url").alias("course_url"),
        "thumbnail",
        "instructional_level",
        F.coalesce("korean", "english", F.array()).alias("tags"),
        *ASPECTS,
        "good",
        "bad",
    )
    return Outputs(spark, output).parquet(details, "course_details")
