"""Jobs that import raw CSV exports, which have no row numbers and may use different column names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coursegauge.functions.numbers import decimal_number
from coursegauge.operators.balance import find_hot_keys_from_counts, join_salted
from coursegauge.operators.concurrency import run_concurrently
from coursegauge.operators.keyed import last_rows, union_by_name
from coursegauge.operators.ordering import with_running_totals
from coursegauge.sources import csv_files, storage
from coursegauge.sources.folders import (
    InputReader,
    Outputs,
    Source,
    list_numbered_shards,
)
from coursegauge.sources.schemas import declared

TABLES = ("market_courses", "academy_courses", "enrolments")

_MAX_REPORTED_ROWS = 5
_SUMMARY_SCHEMA = (
    "source string, seq bigint, id bigint, lecture_id bigint, title string, avg_rating double, star_rate string, "
    "user_id bigint, platform string, name string, enrolled_at timestamp"
)


def import_exports(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    renames: str = "course_identification=lecture_id",
) -> DataFrame:
    """Import exported catalogs and enrolments as input tables for the other jobs.

    Each table is read from ``NAME.csv`` or numbered shards and may omit any column; missing tables are skipped.
    ``renames`` maps header names to column names, as ``old=new,old=new``. Records get a 1-based ``seq``, ordered by
    file number and then by position in the file. The report contains each table's row count and last rows.
    Returns the main columns of all imported records.
    """
    reader = InputReader(spark, source)
    writer = Outputs(spark, output)
    column_mapping = dict(
        map(str.strip, pair.split("=")) for pair in renames.split(",") if pair
    )
    files_by_table = {
        table: files for table in TABLES if (files := _files(reader, table))
    }
    if not files_by_table:
        raise FileNotFoundError(f"No export of {TABLES} in {reader.folders}")

    def import_table(table: str) -> tuple[DataFrame, dict]:
        schema = StructType([field for field in declared(table) if field.name != "seq"])
        df = writer.parquet(
            _assign_seq(
                csv_files.read_csv_records(
                    spark, files_by_table[table], schema, column_mapping
                )
            ),
            table,
        )
        metrics = {
            "rows": df.count(),
            "last_rows": last_rows(df, "seq", _MAX_REPORTED_ROWS).toArrow().to_pylist(),
        }
        return df.withColumn("source", F.lit(table)), metrics

    tables, metrics = zip(
        *run_concurrently(
            spark,
            *[lambda table=table: import_table(table) for table in files_by_table],
        ),
        strict=True,
    )
    writer.report(**dict(zip(files_by_table, metrics, strict=True)))
    return union_by_name(
        spark.createDataFrame([], _SUMMARY_SCHEMA).limit(0), *tables
    ).select(
        "source",
        "seq",
        F.coalesce("id", "lecture_id").alias("course_id"),
        "title",
        F.coalesce("avg_rating", decimal_number("star_rate")).alias("rating"),
        "user_id",
        "platform",
        "name",
        "enrolled_at",
    )


def import_review_file(
    spark: SparkSession,
    file: str,
    output: str | None = None,
    shard_rows: int = 10_000,
    min_ranges: int = 8,
) -> DataFrame:
    """Import a single large multiline CSV file of market reviews in parallel and split it into numbered shards.

    Each record gets a ``record_no`` (its position in the file) and a ``shard``, both 1-based. All columns are written
    to the ``market_reviews`` table. ``review_shards.csv`` has one directory per shard, each with a single file of
    course ids and comments in input order.
    """
    writer = Outputs(spark, output)
    schema = declared("market_reviews")
    with storage.short_lived_stages(spark):
        records = csv_files.read_csv_in_ranges(spark, file, schema, min_ranges)
        sharded_records = records.selectExpr(
            "record_no",
            f"int((record_no - 1) DIV {shard_rows} + 1) AS shard",
            *schema.names,
        )
        reviews = writer.parquet(sharded_records, "market_reviews")
    sorted_reviews = reviews.repartition("shard").sortWithinPartitions(
        "shard", "record_no"
    )
    shards = sorted_reviews.select("course_id", "comment", "shard")
    csv_files.write_csv(
        shards,
        writer.path("review_shards.csv"),
        folder_per="shard",
        rows_per_file=shard_rows,
    )
    return reviews


def _files(reader: InputReader, table: str) -> list[str]:
    for base_path in (f"{folder}/{table}" for folder in reader.folders):
        if storage.exists(reader.spark, f"{base_path}.csv"):
            return [f"{base_path}.csv"]
        if shards := list_numbered_shards(reader.spark, base_path):
            return shards
    return []


def _assign_seq(records: DataFrame) -> DataFrame:
    """Replace ``_file`` and ``_place`` with a global ``seq``. Only one row per file is sorted."""
    file_stats = records.groupBy("_file").agg(
        F.count("*").alias("_records"), F.max("_place").alias("_last_place")
    )
    file_number = F.regexp_extract("_file", r"_(\d+)\.csv(?:/[^/]*)?$", 1).try_cast(
        "decimal(38, 0)"
    )
    end_offsets = with_running_totals(
        storage.stage(file_stats),
        [file_number, "_file"],
        {"_last_seq": F.col("_records")},
    )
    joined = join_salted(
        records,
        end_offsets,
        ["_file"],
        find_hot_keys_from_counts(end_offsets, ["_file"], "_records"),
    )
    return joined.select(
        F.expr("_last_seq - (_last_place - _place) AS seq"),
        *records.drop("_file", "_place").columns,
    )
