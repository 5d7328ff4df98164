"""Jobs that validate, aggregate, shard and export the review tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursegauge.functions.text import strip_commas
from coursegauge.operators.balance import join_skewed
from coursegauge.operators.chunking import with_chunk_numbers
from coursegauge.operators.concurrency import run_concurrently
from coursegauge.operators.keyed import drop_max_rows, count_per_key, union_by_name
from coursegauge.operators.ordering import with_rank
from coursegauge.plans.course_data import ACADEMY, MARKET, CourseData
from coursegauge.sources import csv_files
from coursegauge.sources.folders import InputReader, Outputs, Source
from coursegauge.sources.schemas import declared
from coursegauge.sources.storage import stage


def validate_market_reviews(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Deduplicate market reviews, and quarantine those with a missing or unknown course or a null comment.

    Returns each review's validation status (``verdict``) and its number of occurrences in the input (``copies``).
    """
    data = CourseData(spark, source)
    writer = Outputs(spark, output)
    reviews = data.table("market_reviews")
    deduplicated = reviews.groupBy(*reviews.columns).agg(F.count("*").alias("copies"))
    catalog = data.market_catalog("avg_rating").withColumn("catalogued", F.lit(True))
    validation_status = (
        F.when(F.col("course_id").isNull(), "no_course")
        .when(F.col("catalogued").isNull(), "unknown_course")
        .when(F.col("comment").isNull(), "no_comment")
        .otherwise("ok")
    )
    validation_results = stage(
        join_skewed(deduplicated, catalog, "course_id", "left").withColumn(
            "verdict", validation_status
        )
    )
    valid_reviews = validation_results.filter("verdict = 'ok'").select(*reviews.columns)
    quarantined_reviews = validation_results.filter("verdict != 'ok'").select(
        *reviews.columns, "verdict"
    )
    metrics = validation_results.selectExpr(
        "coalesce(sum(copies), 0) AS rows_read",
        "coalesce(sum(copies - 1), 0) AS repeats_removed",
        "count_if(verdict = 'ok') AS accepted",
        "count_if(verdict != 'ok') AS quarantined",
    )
    run_concurrently(
        spark,
        lambda: writer.parquet(valid_reviews, "valid_reviews"),
        lambda: writer.parquet(quarantined_reviews, "quarantined_reviews"),
        lambda: writer.report(**metrics.first().asDict()),
    )
    return validation_results.select(
        "review_id",
        "course_id",
        "copies",
        "verdict",
        F.col("avg_rating").alias("course_rating"),
    )


def unified_reviews(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Union both platforms' reviews into one deduplicated table, partitioned by platform."""
    reader = InputReader(spark, source)
    market = reader.table(
        "market_reviews",
        "review_id",
        "course_id",
        "display_name",
        "rate",
        "created_at",
        "comment",
    )
    academy = reader.table("academy_reviews")
    all_reviews = union_by_name(
        market.withColumnsRenamed(
            {"display_name": "username", "rate": "rating"}
        ).withColumn("platform", F.lit(MARKET)),
        academy.withColumnRenamed("lecture_id", "course_id").withColumn(
            "platform", F.lit(ACADEMY)
        ),
    ).select(
        "platform",
        "review_id",
        "course_id",
        "user_id",
        "username",
        "rating",
        "created_at",
        "comment",
        "is_reply",
    )
    return Outputs(spark, output).parquet(
        all_reviews.distinct(), "unified_reviews", folder_per="platform"
    )


def comment_counts_below_max(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Count non-null comments per academy course, excluding courses with the maximum count as outliers."""
    reviews = InputReader(spark, source).table(
        "academy_reviews", "lecture_id", "comment"
    )
    commented_reviews = reviews.filter(F.col("comment").isNotNull())
    counts = drop_max_rows(
        count_per_key(commented_reviews, "lecture_id", "comment_count"), "comment_count"
    )
    return Outputs(spark, output).single_csv(counts, "comment_counts")


def course_review_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all market courses by descending review row count, sorted by rank."""
    counts = count_per_key(
        InputReader(spark, source).table("market_reviews", "course_id"),
        "course_id",
        "comment_count",
    )
    return with_rank(counts, [F.desc("comment_count"), "course_id"]).orderBy("rank")


def _ordered_comment_aggs() -> list[Column]:
    comment_struct = F.when(F.col("comment").isNotNull(), F.struct("seq", "comment"))
    return [
        F.count("comment").alias("comment_count"),
        F.sort_array(F.collect_list(comment_struct))["comment"].alias("comments"),
    ]


def course_comment_lists(spark: SparkSession, source: Source) -> DataFrame:
    """Collect each academy course's comments into one array, ordered by ``seq``.

    Each array is a single value, which Spark limits to 2 GB. For larger courses use
    :func:`course_comment_pages`, which returns the same comments in rows of bounded size.
    """
    reviews = InputReader(spark, source).table(
        "academy_reviews", "seq", "lecture_id", "comment"
    )
    return (
        reviews.filter(F.col("lecture_id").isNotNull())
        .groupBy("lecture_id")
        .agg(*_ordered_comment_aggs())
    )


def course_comment_pages(
    spark: SparkSession, source: Source, page_size: int = 167
) -> DataFrame:
    """Paginate each academy course's comments, ordered by ``seq``."""
    commented_reviews = (
        InputReader(spark, source)
        .table("academy_reviews", "seq", "lecture_id", "comment")
        .dropna()
    )
    page = F.expr(f"int((rank - 1) DIV {page_size} + 1) AS page")
    return (
        with_rank(commented_reviews, ["seq"], within=["lecture_id"])
        .groupBy("lecture_id", page)
        .agg(*_ordered_comment_aggs())
    )


def _sum_comment_chars() -> Column:
    return F.expr("coalesce(sum(length(comment)), 0) AS comment_chars")


def shard_and_merge_reviews(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    shard_rows: int = 10_000,
) -> DataFrame:
    """Split the market comments into CSV shards of bounded size, merge them back and verify the row count.

    Returns the merged table's row, comment and character counts per course.
    """
    reviews = InputReader(spark, source).table("market_reviews", "course_id", "comment")
    writer = Outputs(spark, output)
    shards = writer.csv(reviews, "review_shards", rows_per_file=shard_rows)
    merged = writer.parquet(shards, "merged_reviews")
    source_rows = reviews.count()
    merged_rows = merged.count()
    if merged_rows != source_rows:
        raise RuntimeError(
            f"The shards hold {merged_rows} rows, but the source has {source_rows}"
        )
    writer.report(source_rows=source_rows, merged_rows=merged_rows)
    return merged.groupBy("course_id").agg(
        F.count("*").alias("review_rows"),
        F.count("comment").alias("comments"),
        _sum_comment_chars(),
    )


def chunk_reviews_by_course(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    limit: int = 500_000,
    small_limit: int = 250,
) -> DataFrame:
    """Write the market reviews as numbered CSV chunks of at least ``limit`` rows, keeping each course in one chunk.

    Commas are stripped from the comments for consumers that split lines naively. Returns the row and character
    counts written per course, and the ``small_chunk`` that the course would be assigned to with ``small_limit``.
    """
    reviews = InputReader(spark, source).table("market_reviews")
    course_sizes = count_per_key(reviews, "course_id", "size")
    chunk_assignments = stage(
        with_chunk_numbers(
            course_sizes,
            "course_id",
            "size",
            {"chunk": limit, "small_chunk": small_limit},
        )
    )
    cleaned = reviews.withColumn("comment", strip_commas("comment"))
    chunked = join_skewed(
        cleaned, chunk_assignments.select("course_id", "chunk"), "course_id"
    ).select(*reviews.columns, "chunk")
    # Range partitioning limits the file count and keeps a course's rows adjacent, while still splitting a skewed course.
    range_partitioned = chunked.repartitionByRange(
        "chunk", "course_id", "review_id", F.spark_partition_id()
    )
    sorted_reviews = range_partitioned.sortWithinPartitions("chunk", "course_id")
    written = Outputs(spark, output).csv(
        sorted_reviews, "review_chunks", folder_per="chunk"
    )
    course_stats = written.groupBy("course_id", "chunk").agg(
        F.count("*").alias("review_rows"), _sum_comment_chars()
    )
    return course_stats.join(
        chunk_assignments.select("course_id", "small_chunk"), "course_id"
    ).select("course_id", "chunk", "small_chunk", "review_rows", "comment_chars")


def review_csv_round_trip(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export the academy reviews as CSV for other tools, then read the files back and return the result.

    Header names are padded with spaces to match the service's merged files.
    """
    reviews = InputReader(spark, source).table("academy_reviews")
    path = Outputs(spark, output).path("exported_reviews.csv")
    csv_files.write_csv(reviews.toDF(*[f" {name} " for name in reviews.columns]), path)
    return csv_files.read_csv(spark, path, declared("academy_reviews"))
