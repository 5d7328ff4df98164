"""Ingestion jobs that parse raw crawler responses into tables.

Successful responses that cannot be parsed are quarantined unchanged in the ``unreadable_pages`` table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursegauge.operators import crawl
from coursegauge.operators.balance import repartition_small_scan
from coursegauge.operators.concurrency import run_concurrently
from coursegauge.plans.course_data import ACADEMY_URL, CourseData
from coursegauge.sources.folders import Outputs, Source
from coursegauge.sources.storage import cached

REVIEW_PAGE_URL = f"{ACADEMY_URL}/reviews/%s?pageSize=167&pageNumber=%s"


def _write_rows_and_quarantine(
    writer: Outputs,
    parsed: DataFrame,
    extract_rows: Callable[[DataFrame], DataFrame],
    name: str,
) -> DataFrame:
    """Write the extracted rows and quarantine unparseable pages, parsing each response body only once."""
    with cached(parsed):
        written, _ = run_concurrently(
            writer.spark,
            lambda: writer.csv(extract_rows(parsed), name),
            lambda: writer.parquet(
                crawl.get_unparseable_pages(parsed), "unreadable_pages"
            ),
        )
    return written


def ingest_course_search(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Parse fetched course search pages into the academy catalog file."""
    pages = repartition_small_scan(CourseData(spark, source).listing_pages("search"))
    parsed = crawl.parse_pages(pages, crawl.search_entries())
    return _write_rows_and_quarantine(
        Outputs(spark, output), parsed, crawl.search_courses, "searched_courses"
    )


def ingest_catalog_html(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    card_class: str = crawl.CARD_CLASS,
) -> DataFrame:
    """Build the academy catalog, with links and discounts, from saved HTML pages."""
    pages = repartition_small_scan(CourseData(spark, source).listing_pages("catalog"))
    parsed = crawl.parse_catalog_pages(pages, card_class)
    return _write_rows_and_quarantine(
        Outputs(spark, output), parsed, crawl.catalog_courses, "catalog_courses"
    )


def course_card_links(
    spark: SparkSession, source: Source, card_class: str = crawl.CARD_CLASS
) -> DataFrame:
    """Extract the link from every course card on the saved catalog pages."""
    return crawl.extract_course_cards(
        repartition_small_scan(CourseData(spark, source).listing_pages("catalog")),
        card_class,
    )


def ingest_review_pages(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Parse fetched review pages into the academy review file, using the latest fetch of each page."""
    pages = repartition_small_scan(CourseData(spark, source).table("review_pages"))
    parsed = crawl.parse_pages(pages, crawl.review_entries())
    return _write_rows_and_quarantine(
        Outputs(spark, output), parsed, crawl.latest_reviews, "crawled_reviews"
    )


def ingest_discovery_listings(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the market listings partitioned by category, then merge the partitions into one table."""
    pages = repartition_small_scan(
        CourseData(spark, source)
        .listing_pages("discovery")
        .filter(F.col("category") != "")
    )
    writer = Outputs(spark, output)
    listings = crawl.extract_discovery_listings(pages).hint("rebalance", "category")
    partitioned_listings = writer.csv(
        listings, "listings_by_category", folder_per="category"
    )
    return writer.csv(partitioned_listings, "listings")


def review_page_manifest(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    url_template: str = REVIEW_PAGE_URL,
) -> DataFrame:
    """Build a manifest of all academy review pages, and write the missing ones to ``pages_to_fetch``."""
    data = CourseData(spark, source)
    pages = repartition_small_scan(
        data.table("review_pages", "fetch_id", "lecture_id", "page", "status", "body")
    )
    manifest = crawl.build_review_manifest(
        data.table("academy_courses", "lecture_id"), pages, url_template
    )
    return _write_manifest_and_pending(manifest, Outputs(spark, output))


def listing_page_manifest(
    spark: SparkSession, source: Source, output: str | None = None, min_pages: int = 0
) -> DataFrame:
    """Build a manifest of all listing pages, and write those without a parseable response to ``pages_to_fetch``.

    A listing ends at the last requested page or at its latest reported length in the optional
    ``listing_totals`` table, whichever is greater. Pass ``min_pages`` to crawl each listing to a fixed depth.
    """
    data = CourseData(spark, source)
    pages = repartition_small_scan(
        data.table("listing_pages", "kind", "category", "page", "status", "body")
    )
    manifest = crawl.build_listing_manifest(
        pages, data.table("listing_totals"), min_pages
    )
    return _write_manifest_and_pending(manifest, Outputs(spark, output))


def _write_manifest_and_pending(manifest: DataFrame, writer: Outputs) -> DataFrame:
    saved_manifest = writer.parquet(manifest, "page_manifest")
    writer.csv(
        saved_manifest.filter(~F.col("fetched")).drop("fetched"), "pages_to_fetch"
    )
    return saved_manifest
