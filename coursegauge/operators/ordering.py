"""Ranks and running totals that scale to groups too large for one task, including an entire table."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursegauge.functions.expressions import ColumnOrName
from coursegauge.operators.balance import (
    compact_partitions,
    find_hot_keys,
    stage_if_shuffled,
)
from coursegauge.sources.storage import stage


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    amounts: dict[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each named integer expression in ``amounts``.

    ``order_by`` must be unique within each group, and null is treated as a regular group key. A window
    sorts each group in a single task, so a plain window is used only when there are no hot keys.
    Otherwise the rows are range-partitioned, summed within each partition, and offset by the group's
    totals from the preceding partitions.
    """
    if within:
        df = stage_if_shuffled(df)
        if (
            find_hot_keys(df.select(F.struct(*within).alias("group")), ["group"])
            is None
        ):
            return df.withColumns(
                {
                    name: _cumulative_sum(amount, within, order_by)
                    for name, amount in amounts.items()
                }
            )

    partitioned = stage(
        compact_partitions(
            df.repartitionByRange(*within, *order_by).withColumn(
                "_range", F.spark_partition_id()
            )
        )
    )
    partition_keys = [*within, "_range"]
    totals = partitioned.groupBy(*partition_keys).agg(
        *[F.sum(amount).alias(name) for name, amount in amounts.items()]
    )
    if within:
        offset_exprs = {
            name: _cumulative_sum(F.col(name), within, ["_range"]) - F.col(name)
            for name in amounts
        }
        offsets = totals.withColumns(offset_exprs).select(
            F.struct(*partition_keys).alias("_cell"), *amounts
        )
        with_offsets = partitioned.withColumn("_cell", F.struct(*partition_keys)).join(
            offsets, "_cell"
        )
        partition_keys = ["_cell"]
    else:
        totals_by_partition = {row["_range"]: row for row in totals.collect()}
        with_offsets = partitioned.withColumns(
            {name: _partition_offset(totals_by_partition, name) for name in amounts}
        )
    running_totals = {
        name: F.col(name) + _cumulative_sum(amount, partition_keys, order_by)
        for name, amount in amounts.items()
    }
    return with_offsets.withColumns(running_totals).select(*df.columns, *amounts)


def _cumulative_sum(
    amount: Column, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(amount).over(window)


def _partition_offset(totals_by_partition: dict, name: str) -> Column:
    """Look up the total of all preceding partitions in an array literal with one entry per shuffle partition."""
    totals = [
        totals_by_partition[index][name] if index in totals_by_partition else 0
        for index in range(max(totals_by_partition, default=0))
    ]
    return F.expr(
        f"array({', '.join(f'{total}L' for total in accumulate(totals, initial=0))})[_range]"
    )


def with_rank(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    within: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """Add a 1-based row number, either globally or within groups."""
    return with_running_totals(df, order_by, {name: F.lit(1)}, within)
