"""Size thresholds that control how work is partitioned. All are read from the Spark session config."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROWS_PER_TASK = "spark.coursegauge.rowsPerTask"
INLINE_TERMS = "spark.coursegauge.inlineTerms"
TILE_ROWS = "spark.coursegauge.tileRows"
MODEL_CELLS = "spark.coursegauge.modelCells"
BATCH_BYTES = "spark.coursegauge.batchBytes"
CSV_BYTES_PER_TASK = "spark.coursegauge.csvBytesPerTask"
FILTER_BITS = "spark.coursegauge.filterBits"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows per key before the key is split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, "100000"))


def inline_terms(spark: SparkSession) -> int:
    """Return the maximum number of terms for a word list to be inlined in the query plan instead of joined."""
    return int(spark.conf.get(INLINE_TERMS, "10000"))


def tile_rows(spark: SparkSession) -> int:
    """Return the number of vectors per side that a nearest-neighbour search task holds in memory."""
    return int(spark.conf.get(TILE_ROWS, "16384"))


def model_cells(spark: SparkSession) -> int:
    """Return the maximum size (features x labels) for a classifier to be broadcast instead of joined."""
    return int(spark.conf.get(MODEL_CELLS, "4000000"))


def batch_bytes(spark: SparkSession) -> int:
    """Return the maximum bytes of landing files that a stream reads per micro-batch."""
    return int(spark.conf.get(BATCH_BYTES, str(256 << 30)))


def csv_bytes_per_task(spark: SparkSession) -> int:
    """Return the maximum size in bytes for a CSV file to be read by one task instead of in byte ranges."""
    return int(spark.conf.get(CSV_BYTES_PER_TASK, str(512 << 20)))


def filter_bits(spark: SparkSession) -> int:
    """Return the maximum size in bits of a broadcast Bloom filter."""
    return int(spark.conf.get(FILTER_BITS, str(1 << 28)))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that adaptive query execution does not resize.

    Uses the session config. If it is unset in local mode, defaults to one partition per core.
    """
    configured = spark.conf.get(SHUFFLE_PARTITIONS, None)
    if configured is None and is_local(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


@contextmanager
def defaults(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily apply default values for config keys that are not already set on the session."""
    unset_keys = values.keys() - spark.conf.getAll.keys()
    for key in unset_keys:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def clone_session(spark: SparkSession, values: dict[str, str]) -> SparkSession:
    """Return a copy of the session with config overrides that are isolated from jobs in other threads."""
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | values
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session
