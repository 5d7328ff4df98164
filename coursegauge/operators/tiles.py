"""Tiled top-k search over arbitrarily large blocks, with bounded memory per task."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursegauge import settings
from coursegauge.operators.balance import join_skewed
from coursegauge.sources.storage import stage


def search_blocks(
    entries: DataFrame,
    key: str,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``search(probes, members)`` so that each probe is compared with each member of its block exactly once.

    Rows of ``entries`` flagged ``probing`` are the queries, and rows flagged ``member`` in the same ``block``
    are the candidates. A block larger than the tile size is hash-partitioned on ``key`` into a grid, with one
    call per tile. ``search`` returns only each probe's top matches, so candidate pairs are never
    shuffled. The caller must merge the per-tile results.
    """
    spark = entries.sparkSession
    tile_size = settings.tile_rows(spark)
    grid_sizes = entries.groupBy("block").agg(
        F.expr(f"ceil(count_if(probing) / {tile_size}) AS rows"),
        F.expr(f"ceil(count_if(member) / {tile_size}) AS columns"),
    )
    probe_tiles_sql = f"transform(sequence(1L, columns), n -> (TRUE AS probe, pmod(xxhash64({key}), rows) + 1 AS y, n AS x))"
    member_tiles_sql = f"transform(sequence(1L, rows), n -> (FALSE AS probe, n AS y, pmod(xxhash64({key}), columns) + 1 AS x))"
    tiles_sql = f"concat(if(probing, {probe_tiles_sql}, array()), if(member, {member_tiles_sql}, array()))"
    tiled = (
        join_skewed(
            entries, stage(grid_sizes.filter("rows > 0 AND columns > 0")), "block"
        )
        .selectExpr(*entries.columns, f"inline({tiles_sql})")
        .repartition(settings.shuffle_partitions(spark), "block", "y", "x")
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        return search(tile.filter(tile["probe"]), tile.filter(pc.invert(tile["probe"])))

    return tiled.groupBy("block", "y", "x").applyInArrow(search_tile, schema)
