"""Build a version history (SCD Type 2) from repeated observations of an entity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursegauge.operators.ordering import with_running_totals, with_rank
from coursegauge.sources.storage import stage


def build_version_history(
    observations: DataFrame,
    key: str,
    value_cols: Sequence[str],
    time_col: str,
    *tiebreakers: str
) -> DataFrame:
    """Return ``(key, version, *value_cols, valid_from, valid_to, sightings)`` for each run of equal values.

    Observations are ordered by ``time_col`` and then ``tiebreakers``, which must make the order unique. Comparisons
    are null-safe. Adjacent rows are found by self-joins on key and row number, so one key's history can span many tasks.
    """
    states = observations.select(
        key, time_col, *tiebreakers, F.struct(*value_cols).alias("state")
    )
    ranked = stage(
        with_rank(stage(states), [time_col, *tiebreakers], within=[key]).drop(
            *tiebreakers
        )
    )
    previous_states = ranked.select(
        key, (F.col("rank") + 1).alias("rank"), F.col("state").alias("before")
    )
    change_flag = (~F.col("state").eqNullSafe(F.col("before"))).cast("int")
    versioned = with_running_totals(
        ranked.join(previous_states, [key, "rank"], "left"),
        ["rank"],
        {"version": change_flag},
        [key],
    )
    versions = versioned.groupBy(
        key, F.col("version").cast("int").alias("version"), "state"
    )
    versions = stage(
        versions.agg(
            F.min(time_col).alias("valid_from"), F.count("*").alias("sightings")
        )
    )
    next_versions = versions.select(
        key,
        (F.col("version") - 1).alias("version"),
        F.col("valid_from").alias("valid_to"),
    )
    history = versions.join(next_versions, [key, "version"], "left")
    return history.select(
        key, "version", "state.*", "valid_from", "valid_to", "sightings"
    )
