"""Jobs that enrich the market catalog with thumbnails and track pending fetches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursegauge.operators import thumbnails
from coursegauge.operators.balance import join_skewed, repartition_small_scan
from coursegauge.operators.keyed import first_per_key
from coursegauge.sources import csv_files, storage
from coursegauge.sources.folders import InputReader, Outputs, Source


def _load_responses(inputs: InputReader) -> DataFrame:
    return repartition_small_scan(inputs.table("detail_responses"))


def thumbnail_fetch_decisions(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each detail response by action: use its image, use the default, retry or drop."""
    decisions = thumbnails.with_decisions(_load_responses(InputReader(spark, source)))
    return decisions.select(
        "fetch_id", "course_id", "action", "thumbnail", "wait_seconds"
    )


def pending_thumbnail_courses(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the market courses that still need a thumbnail, with their next retry time."""
    inputs = InputReader(spark, source)
    states = thumbnails.compute_course_states(_load_responses(inputs))
    pending = thumbnails.get_pending_courses(
        inputs.table("market_courses", "id"), states
    )
    return Outputs(spark, output).csv(pending, "thumbnails_to_fetch")


def append_thumbnails(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    last_fetch_id: int | None = None,
) -> DataFrame:
    """Append catalog rows for courses with a newly available thumbnail, and return the full output.

    The output also serves as the checkpoint. Spark commits only complete files, so after an
    interruption each course is either already written or is appended by the next run. Processed
    courses are anti-joined out of both inputs before any response is shuffled or parsed.
    """
    inputs = InputReader(spark, source)
    outputs = Outputs(spark, output)
    responses = inputs.table("detail_responses")
    courses = inputs.table("market_courses")
    if last_fetch_id is not None:
        responses = responses.filter(F.col("fetch_id") <= last_fetch_id)
    path = outputs.path("courses_with_thumbnails.csv")
    if storage.exists(spark, path):
        processed_courses = csv_files.read_written_csv(
            spark, path, courses.drop("seq").schema.add("thumbnail", "string")
        )
        processed_courses = storage.stage(processed_courses.select("id"))
        responses = join_skewed(
            responses, processed_courses.toDF("course_id"), "course_id", "left_anti"
        )
        courses = join_skewed(courses, processed_courses, "id", "left_anti")
    catalog = first_per_key(courses, ["id"], "seq").drop("seq")
    enriched = thumbnails.with_thumbnails(
        catalog, thumbnails.compute_course_states(repartition_small_scan(responses))
    )
    return outputs.csv(enriched, "courses_with_thumbnails", mode="append")
