"""Shared helpers for corpus operators: document keys, passing input columns through, and joins on hot keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursegauge import settings
from coursegauge.functions.expressions import ColumnOrName, column
from coursegauge.operators.balance import (
    compact_partitions,
    find_hot_keys_from_counts,
    join_salted,
)
from coursegauge.sources import storage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stage(rows: DataFrame) -> DataFrame:
    """Materialize rows to shared storage and let Spark clean up the upstream shuffle files."""
    with settings.defaults(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return storage.stage(compact_partitions(rows))


def sanitize_text(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(text), F.lit("")))


def document_key(id_col: str, text_col: str) -> Column:
    """Build a non-null key that distinguishes documents with duplicate ids and sorts by id, nulls last."""
    return F.struct(
        F.col(id_col).isNull().alias("nameless"),
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("digest"),
    )


def pack_row(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct alongside the working columns to avoid name collisions."""
    return rows.select(
        F.struct("*").alias("row"),
        *[value.alias(name) for name, value in working_cols.items()]
    )


def unpack_row(rows: DataFrame, results: dict[str, Column] | None = None) -> DataFrame:
    """Restore the columns nested by :func:`pack_row` and append ``results``, replacing columns of the same name."""
    input_cols = {
        name.lower(): F.col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    result_cols = {
        name.lower(): value.alias(name) for name, value in (results or {}).items()
    }
    return rows.select(*(input_cols | result_cols).values())


def join_group_aggregates(
    rows: DataFrame, aggregates: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join each row to its group's aggregates, salting hot keys to spread large groups across tasks.

    ``aggregates`` is a staged table with one row per key, whose ``members`` column holds the key's row count.
    """
    return join_salted(
        rows,
        aggregates.drop("members"),
        [key],
        find_hot_keys_from_counts(aggregates, [key], "members"),
        how,
    )
