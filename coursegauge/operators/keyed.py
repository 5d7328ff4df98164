"""Per-key deduplication and top-N selection. Each operator reduces a key's rows before the shuffle."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursegauge.functions.expressions import ColumnOrName


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    sort_key = f"({', '.join(order_by)})"
    agg_exprs = [
        F.expr(f"{agg_func}(`{name}`, {sort_key}) AS `{name}`")
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs).select(*df.columns)


def first_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the first row per key by the ``order_by`` columns, which must be unique within each key.

    Null is treated as a regular key value.
    """
    return _deduplicate_by_key(df, keys, order_by, "min_by")


def last_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Like :func:`first_per_key`, but return the last row."""
    return _deduplicate_by_key(df, keys, order_by, "max_by")


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with their row number as ``rank``.

    Spark pushes a constant limit on the row number down to each map task, so even a heavily
    skewed key shuffles only ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", row_number).filter(F.col("rank") <= limit)


def top_by_count(df: DataFrame, key: str, count_col: str, limit: int) -> DataFrame:
    """Return the ``limit`` keys with the highest count and their ``rank``, breaking ties by key."""
    top_rows = df.orderBy(F.desc(count_col), key).limit(limit)
    collected = top_rows.agg(
        F.sort_array(F.collect_list(F.struct(-F.col(count_col), key, count_col))).alias(
            "best"
        )
    )
    exploded = collected.select(F.posexplode("best"))
    return exploded.select(
        f"col.{key}", f"col.{count_col}", (F.col("pos") + 1).alias("rank")
    )


def last_rows(df: DataFrame, order_by: str, limit: int) -> DataFrame:
    """Return the last ``limit`` rows by the unique column ``order_by``, in ascending order."""
    return df.orderBy(F.desc(order_by)).limit(limit).orderBy(order_by)


def count_per_key(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Count the rows for each non-null key."""
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias(output_col))
    )


def drop_max_rows(df: DataFrame, value_col: str) -> DataFrame:
    """Keep only the rows where ``value_col`` is below its global maximum."""
    return df.filter(F.col(value_col) < df.select(F.max(value_col)).scalar())


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[Column]:
    """Build a null-safe equality condition on the join keys."""
    return [left[key].eqNullSafe(right[key]) for key in keys]


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name in the order given, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def regroup_by_label(df: DataFrame, label_col: str, labels: Sequence[str]) -> DataFrame:
    """Reorder rows to follow ``labels``, scanning the input once per label to avoid a sort."""
    return union_by_name(*[df.filter(F.col(label_col) == label) for label in labels])
