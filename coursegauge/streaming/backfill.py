"""Backfill the streaming jobs by replaying the archived tables through them.

The archive is copied to ``<output>/landing`` in several batches, in its original arrival order,
and the job is restarted from its checkpoint after each one. The job can then continue streaming
from the same landing directory. An interrupted backfill is safe to rerun.
"""

from collections.abc import Callable
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursegauge.operators.balance import repartition_small_scan
from coursegauge.operators.concurrency import run_concurrently
from coursegauge.plans.sentiment import train_academy_sentiment
from coursegauge.sources import storage
from coursegauge.sources.folders import InputReader, Outputs, Source
from coursegauge.streaming import jobs

NUM_BACKFILL_BATCHES = 3

# The column of each table that increases monotonically with arrival order.
_ARRIVAL_ORDER_COLUMNS = {
    "market_reviews": "review_id",
    "academy_reviews": "seq",
    "enrolments": "seq",
    "listing_pages": "fetch_id",
    "review_pages": "fetch_id",
    "detail_responses": "fetch_id",
}


def _split_into_batches(reader: InputReader, table: str) -> list[DataFrame]:
    """Split a table into equal-width ranges of its arrival order column."""
    df = reader.table(table)
    order_col = F.col(_ARRIVAL_ORDER_COLUMNS[table])
    low, high = (
        bound or 0 for bound in df.select(F.min(order_col), F.max(order_col)).first()
    )
    boundaries = [
        low + (high - low + 1) * i // NUM_BACKFILL_BATCHES
        for i in range(NUM_BACKFILL_BATCHES + 1)
    ]
    return [
        repartition_small_scan(df.filter(order_col.between(start, end - 1)))
        for start, end in pairwise(boundaries)
    ]


def _backfill(
    reader: InputReader,
    tables: list[str],
    output: str | None,
    job: Callable[..., DataFrame],
) -> DataFrame:
    """Replay the tables through a streaming job, called as ``job(output, landing)``, and return its final table."""
    writer = Outputs(reader.spark, output)
    landing = writer.path("landing")
    batches = {table: _split_into_batches(reader, table) for table in tables}
    for i in range(NUM_BACKFILL_BATCHES):
        batch_dirs = {table: f"{landing}/{table}/backfill{i}" for table in tables}
        writes = [
            partial(storage.write_once, batches[table][i], batch_dirs[table])
            for table in tables
        ]
        run_concurrently(reader.spark, *writes)
        result_df = job(writer.folder, landing)
    return result_df


def stream_review_ingest(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Backfill the table of deduplicated academy reviews from the fetched review pages."""
    return _backfill(
        InputReader(spark, source),
        ["review_pages"],
        output,
        partial(jobs.follow_review_pages, spark),
    )


def stream_review_sentiment(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Train the academy sentiment model, then backfill the labelled reviews from the fetched pages."""
    reader = InputReader(spark, source)
    output_dir = Outputs(spark, output).folder
    train_academy_sentiment(spark, source, output_dir)
    job = partial(jobs.follow_review_sentiment, spark, [output_dir, *reader.folders])
    return _backfill(reader, ["review_pages"], output_dir, job)


def stream_course_scorecard(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Backfill the streaming academy scorecard from the review archive."""
    job = partial(jobs.follow_course_scorecard, spark, source)
    return _backfill(InputReader(spark, source), ["academy_reviews"], output, job)


def stream_daily_review_counts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Backfill the daily review counts from the market reviews."""
    job = partial(jobs.follow_daily_review_counts, spark, source)
    return _backfill(InputReader(spark, source), ["market_reviews"], output, job)


def stream_thumbnail_enrichment(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Backfill the course thumbnail states from the fetched detail responses."""
    job = partial(jobs.follow_thumbnails, spark, source)
    return _backfill(InputReader(spark, source), ["detail_responses"], output, job)


def stream_learner_profiles(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Backfill the streaming learner profiles from all enrolments."""
    job = partial(jobs.follow_learner_profiles, spark, source)
    return _backfill(InputReader(spark, source), ["enrolments"], output, job)


def stream_crawl_health(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Backfill the hourly crawl health metrics from all three response tables."""
    tables = ["listing_pages", "review_pages", "detail_responses"]
    return _backfill(
        InputReader(spark, source),
        tables,
        output,
        partial(jobs.follow_crawl_health, spark),
    )
