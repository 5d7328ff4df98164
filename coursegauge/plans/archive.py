"""Jobs that upsert newly crawled data into the stored academy catalog and review archive.

The first run bootstraps the table from the scraped snapshot. Every run then writes only new or changed
rows as a single batch, so an interrupted run leaves the table consistent and reruns are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursegauge.operators import crawl
from coursegauge.operators.balance import repartition_small_scan
from coursegauge.operators.catalogs import compute_upserts
from coursegauge.operators.keyed import last_per_key
from coursegauge.plans.catalogs import TYPED_COLUMNS
from coursegauge.plans.course_data import CourseData
from coursegauge.sources.folders import Outputs, Source
from coursegauge.sources.keyed_table import KeyedTable

_REVIEW_KEY_COLUMNS = ("lecture_id", "user_id", "created_at")
_REVIEW_COLUMNS = (*_REVIEW_KEY_COLUMNS, "username", "rating", "comment", "is_reply")


def merge_catalog(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert crawled courses into the stored academy catalog by course id and return the merged table."""
    data = CourseData(spark, source)
    crawled = crawl.search_courses(
        repartition_small_scan(data.listing_pages("search"))
    ).filter(F.col("lecture_id").isNotNull())
    updates = crawled.withColumnsRenamed({"star": "star_rate", "price": "pay_price"})
    table = KeyedTable(
        spark, Outputs(spark, output).path("academy_catalog"), ["lecture_id"]
    )
    return _merge(table, data.academy_catalog(*TYPED_COLUMNS), updates)


def merge_reviews(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert crawled reviews into the stored academy archive and return the merged table.

    The site provides no review id, so course, author and creation time form a composite key.
    """
    data = CourseData(spark, source)
    archived = data.table("academy_reviews").filter(F.col("lecture_id").isNotNull())
    snapshot = last_per_key(archived, _REVIEW_KEY_COLUMNS, "seq").select(
        *_REVIEW_COLUMNS
    )
    table = KeyedTable(
        spark, Outputs(spark, output).path("academy_archive"), _REVIEW_KEY_COLUMNS
    )
    return _merge(
        table,
        snapshot,
        crawl.latest_reviews(repartition_small_scan(data.table("review_pages"))),
    )


def _merge(table: KeyedTable, snapshot: DataFrame, crawled: DataFrame) -> DataFrame:
    table.upsert(snapshot.withColumn("origin", F.lit("kept")), batch="snapshot")
    latest_records = last_per_key(
        crawled.select(*snapshot.columns, "fetch_id", "pos"),
        table.keys,
        "fetch_id",
        "pos",
    )
    upserts = compute_upserts(
        table.read(), latest_records.select(*snapshot.columns), table.keys
    )
    table.upsert(upserts, batch=f"crawl{len(table.batches())}")
    return table.read()
