"""Helpers for temporarily overriding the shared Spark session's configuration in tests."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from coursegauge import settings

# These limits force tables of a few thousand rows through the large-scale code paths.
LARGE_SCALE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    settings.ROWS_PER_TASK: "7",
    settings.INLINE_TERMS: "1",
    settings.TILE_ROWS: "40",
    settings.MODEL_CELLS: "4",
}


@contextmanager
def configured(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Apply session config overrides inside a ``with`` block and restore the previous values on exit."""
    original_conf = spark.conf.getAll
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            if key in original_conf:
                spark.conf.set(key, original_conf[key])
            else:
                spark.conf.unset(key)
