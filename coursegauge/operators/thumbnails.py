"""Resolve course thumbnails and retry state from course-detail responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursegauge.functions.payloads import get_json_string
from coursegauge.functions.times import add_seconds

DEFAULT_THUMBNAIL = "https://market.example/static/logo.svg"
DEFAULT_WAIT_SECONDS = 10


def with_decisions(
    responses: DataFrame, default_thumbnail: str = DEFAULT_THUMBNAIL
) -> DataFrame:
    """Replace each response's body with ``action``, ``thumbnail`` and ``wait_seconds`` columns.

    A 200 with an image uses that image, and a 403 or 404 uses the default. Throttled requests (429, 503)
    and a 200 without an image are marked for retry. Everything else gets the ``drop`` action.
    """
    status = F.col("status")
    has_image = F.col("_image") != ""
    is_unavailable = status.isin(403, 404)
    retry_delay = (
        F.when(has_image, None)
        .when(status == 200, 0)
        .when(status == 429, F.coalesce("retry_after", F.lit(DEFAULT_WAIT_SECONDS)))
        .when(status == 503, DEFAULT_WAIT_SECONDS)
    )
    action = (
        F.when(has_image, "image")
        .when(is_unavailable, "default")
        .when(retry_delay.isNotNull(), "retry")
        .otherwise("drop")
    )
    thumbnail = F.when(has_image, F.col("_image")).when(
        is_unavailable, default_thumbnail
    )
    return (
        responses.withColumn(
            "_image", F.when(status == 200, get_json_string("body", "image_480x270"))
        )
        .withColumns(
            {"action": action, "thumbnail": thumbnail, "wait_seconds": retry_delay}
        )
        .drop("_image", "body")
    )


def compute_course_states(
    responses: DataFrame, default_thumbnail: str = DEFAULT_THUMBNAIL
) -> DataFrame:
    """Return one row per requested course ``id`` with its attempt count, first thumbnail and latest response.

    ``state`` is the action of the first response that resolved a thumbnail, regardless of later
    failures, and falls back to the latest action. The aggregates do not depend on arrival order, so this
    also works on a streaming DataFrame.
    """
    resolved_fetch_id = F.when(F.col("thumbnail").isNotNull(), F.col("fetch_id"))
    retry_at = add_seconds("fetched_at", F.col("wait_seconds")).alias("retry_at")
    states = (
        with_decisions(responses, default_thumbnail)
        .groupBy(F.col("course_id").alias("id"))
        .agg(
            F.count("*").alias("attempts"),
            F.min_by(F.struct("action", "thumbnail"), resolved_fetch_id).alias(
                "settled"
            ),
            F.max_by(F.struct("action", retry_at), "fetch_id").alias("last"),
        )
    )
    return states.selectExpr(
        "id",
        "coalesce(settled.action, last.action) AS state",
        "settled.thumbnail",
        "attempts",
        "last.action AS last_action",
        "last.retry_at",
    )


def with_thumbnails(catalog: DataFrame, states: DataFrame) -> DataFrame:
    """Join thumbnails onto the catalog, dropping courses that have none."""
    return catalog.join(states.select("id", "thumbnail").dropna(), "id")


def get_pending_courses(catalog: DataFrame, states: DataFrame) -> DataFrame:
    """Return the distinct catalog ids that have no thumbnail yet, with their next retry time."""
    catalog_states = catalog.select("id").distinct().join(states, "id", "left")
    return catalog_states.filter(F.col("thumbnail").isNull()).selectExpr(
        "id", "coalesce(attempts, 0) AS attempts", "last_action", "retry_at"
    )
