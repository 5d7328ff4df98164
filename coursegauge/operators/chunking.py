"""Pack whole groups, in key order, into chunks with a minimum row count.

Each chunk starts where the previous one closed, so the problem looks sequential. However, a key
range (``stretch``) depends on earlier keys through a single number, ``goal``: the running row total
at which the open chunk is full. A range can therefore be summarised by its state transitions
(``moves``), each mapping an incoming goal in ``(start, end]`` to an outgoing ``goal`` and a count of
``closed`` chunks. Transitions of adjacent ranges compose, which makes the packing a parallel prefix
scan (Blelloch, 1990): the up-sweep combines summaries, and the down-sweep propagates actual goals.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursegauge import settings
from coursegauge.operators.ordering import with_running_totals
from coursegauge.sources.storage import stage

# A summary can hold up to ``limit`` transitions, so each task combines only a few summaries.
_SUMMARIES_PER_TASK = 8


def with_chunk_numbers(
    sizes_df: DataFrame, key: str, size_col: str, limits: dict[str, int]
) -> DataFrame:
    """Add a 1-based chunk number to a table of group sizes, in one column per named limit.

    A chunk closes as soon as its row count reaches the limit. Any remaining groups form the last chunk.
    """
    if min(limits.values()) < 1:
        raise ValueError("A chunk limit must be at least one row")
    totals_df = with_running_totals(
        sizes_df, [key], {"stretch": F.lit(1), "end": F.col(size_col)}
    )
    indexed_df = stage(totals_df.withColumn("stretch", F.col("stretch") - 1))
    num_groups = indexed_df.count()
    result_df = indexed_df
    for name, limit in limits.items():
        moves = indexed_df.selectExpr(
            "stretch",
            f"end - {size_col} AS start",
            "end",
            f"end + {limit} AS goal",
            "1L AS closed",
        )
        states_df = _entries(
            moves, num_groups, settings.rows_per_task(sizes_df.sparkSession), limit
        )
        result_df = result_df.join(
            states_df.selectExpr("stretch", f"int(entry_closed + 1) AS {name}"),
            "stretch",
        )
    return result_df.select(*sizes_df.columns, *limits)


def _entries(
    moves: DataFrame, num_ranges: int, ranges_per_task: int, limit: int
) -> DataFrame:
    """Compute the entry state of each key range: its incoming goal and the number of chunks already closed."""
    with_parent_df = moves.withColumn(
        "parent", F.expr(f"stretch DIV {ranges_per_task}")
    )
    if num_ranges <= ranges_per_task:
        with_state_df = with_parent_df.withColumns(
            {"entry_goal": F.lit(limit), "entry_closed": F.lit(0)}
        )
    else:

        def summarise(pdf: pd.DataFrame) -> pd.DataFrame:
            return _compose_transitions(pdf.sort_values("end"), limit)

        summaries_df = stage(
            with_parent_df.groupBy("parent").applyInPandas(summarise, moves.schema)
        )
        parent_states_df = _entries(
            summaries_df,
            math.ceil(num_ranges / ranges_per_task),
            _SUMMARIES_PER_TASK,
            limit,
        )
        with_state_df = with_parent_df.join(
            parent_states_df.withColumnRenamed("stretch", "parent"), "parent"
        )
    return with_state_df.groupBy("parent").applyInPandas(
        _apply_transitions, "stretch bigint, entry_goal bigint, entry_closed bigint"
    )


def _compose_transitions(moves: pd.DataFrame, limit: int) -> pd.DataFrame:
    """Compose each transition through to the end of the parent range, using pointer jumping."""
    goal = moves["goal"].to_numpy(copy=True)
    closed = moves["closed"].to_numpy(copy=True)
    successors = np.searchsorted(moves["end"], goal)
    while (in_range := successors < len(moves)).any():
        next_indices = successors[in_range]
        goal[in_range] = goal[next_indices]
        closed[in_range] += closed[next_indices]
        successors[in_range] = successors[next_indices]
    composed = moves.assign(stretch=moves["parent"], goal=goal, closed=closed).drop(
        columns="parent"
    )
    return composed[composed["start"] < composed["start"].min() + limit]


def _apply_transitions(moves: pd.DataFrame) -> pd.DataFrame:
    """Apply the transitions to the parent range's entry state to get the entry state of each child range."""
    moves = moves.sort_values("end")
    first_row = moves.iloc[0]
    successors = np.searchsorted(moves["end"], moves["goal"])
    path = []
    index = np.searchsorted(moves["end"], first_row["entry_goal"])
    while index < len(moves):
        path.append(index)
        index = successors[index]
    applied = moves.iloc[path]
    range_ids = moves["stretch"].unique()
    num_applied_before = np.searchsorted(applied["stretch"], range_ids)
    return pd.DataFrame(
        {
            "stretch": range_ids,
            "entry_goal": np.r_[first_row["entry_goal"], applied["goal"]][
                num_applied_before
            ],
            "entry_closed": np.r_[
                first_row["entry_closed"], applied["closed"]
            ].cumsum()[num_applied_before],
        }
    )
