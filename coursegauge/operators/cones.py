"""Exact maximum inner product search (MIPS) between two vector tables of any size.

Items are clustered by direction, and each cluster is split by norm into cones of sqrt(n) / 2 items. No item in a
cone has a smaller angle to a query than the cone's boundary, which gives an upper bound on all their inner products
(Ram and Gray, 2012). Adjacent cones form a block that fits in one task. The items with the largest norms are the top
matches of most queries, so they share one block regardless of direction (Teflioudi et al., 2015). Each query searches
its most promising block first, then prunes the blocks and cones whose upper bound is below its best scores so far.

Queries and items are co-located by a shuffle. Only the bounds of the cones (at most 3 * sqrt(n) + 2) and the ids of
one block are broadcast.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursegauge import settings
from coursegauge.operators.balance import explode_range, join_skewed, stage_if_shuffled
from coursegauge.operators.keyed import union_by_name
from coursegauge.operators.ordering import with_rank
from coursegauge.operators.tiles import search_blocks
from coursegauge.sources.storage import stage

_MATCH_SCHEMA = "query bigint, item bigint, score double, scored bigint"
_CONE_BOUNDS_SCHEMA = (
    "block bigint, vector array<double>, width double, shortest double, longest double"
)
_CONES_PER_CLUSTER = 8
_CELLS_PER_BATCH = 1 << 20
_L2_NORM_SQL = "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"

# Smaller inner products round to zero at nine decimal places.
_NEGLIGIBLE_SCORE = 4.9e-10


class Outlines(NamedTuple):
    """Bounding geometry of each cone: unit axis, maximum angle from the axis to an item, and range of item norms."""

    axes: np.ndarray
    widths: np.ndarray
    shortest: np.ndarray
    longest: np.ndarray

    @classmethod
    def around(cls, cones: list[np.ndarray]) -> "Outlines":
        """Compute the bounding cone of each group of vectors."""
        cone_stats = []
        for vectors in cones:
            directions, norms = _normalize_vectors(vectors)
            (axis,), _ = _normalize_vectors(directions.sum(axis=0, keepdims=True))
            cone_stats.append(
                (
                    axis,
                    _cosines_to_angles(directions @ axis).max(),
                    norms.min(),
                    norms.max(),
                )
            )
        return cls(*map(np.array, zip(*cone_stats, strict=True)))

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score for each query and cone, allowing for rounding error."""
        directions, norms = _normalize_vectors(queries)
        cosines = (
            np.cos(
                np.maximum(
                    _cosines_to_angles(directions @ self.axes.T) - self.widths, 0
                )
            )
            + 1e-6
        )
        return (
            norms[:, None]
            * cosines
            * np.where(cosines > 0, self.longest, self.shortest)
            + 1e-8
        )

    def most_promising(self, queries: np.ndarray) -> np.ndarray:
        """For each query, return the index of the cone whose axis, scaled by its maximum norm, scores highest."""
        return (queries @ self.axes.T * self.longest).argmax(axis=1)


def find_top_matches(
    queries: DataFrame, items: DataFrame, exclusions: DataFrame, k: int
) -> DataFrame:
    """Return a few ``(query, item, score, scored)`` candidates per query, guaranteed to include its top ``k``.

    Both tables must have a unique ``id`` and a finite ``vector``. ``exclusions`` lists the ``(query, item)`` pairs
    to omit. Scores are rounded to nine decimal places, and ties go to the lower item id. A query's ``scored``
    values sum to the number of items scored for it. A searched block that yields no match reports its count
    in a row with null ``item`` and ``score``.
    """
    queries, items = (
        stage_if_shuffled(df.selectExpr("bigint(id) AS id", "vector"))
        for df in (queries, items)
    )
    num_items = items.count()
    if not num_items:
        return items.sparkSession.createDataFrame([], _MATCH_SCHEMA)
    members = _assign_cones(items, num_items)
    cone_bounds = (
        members.groupBy("block", "cone")
        .applyInArrow(_compute_cone_bounds, _CONE_BOUNDS_SCHEMA)
        .toArrow()
        .sort_by("block")
    )
    block_exclusions = join_skewed(
        exclusions, members.selectExpr("id AS item", "block"), "item"
    )
    exclusion_sets = stage(
        block_exclusions.groupBy(F.col("query").alias("id"), "block").agg(
            F.collect_set("item").alias("barred")
        )
    )

    def search(routed_queries: DataFrame) -> DataFrame:
        probes = stage(
            routed_queries.join(exclusion_sets, ["id", "block"], "left")
        ).withColumn("probing", F.lit(True))
        combined_df = union_by_name(probes, members.withColumn("member", F.lit(True)))
        return search_blocks(
            combined_df, "id", lambda *tables: _search_tile(*tables, k), _MATCH_SCHEMA
        )

    active_queries = queries.select("id", "vector", F.lit(-math.inf).alias("bar"))
    if pc.count_distinct(cone_bounds["block"]).as_py() == 1:
        return stage(search(_route_queries(active_queries, cone_bounds, first=True)))
    is_negligible = (
        F.expr(_L2_NORM_SQL) * pc.max(cone_bounds["longest"]).as_py()
        < _NEGLIGIBLE_SCORE
    )
    zero_queries = queries.filter(is_negligible)
    active_queries = active_queries.filter(~is_negligible)
    initial_matches = stage(
        search(_route_queries(active_queries, cone_bounds, first=True))
    )
    kth_score = F.get(F.sort_array(F.collect_list("score"), asc=False), k - 1)
    thresholds = initial_matches.groupBy(F.col("query").alias("id")).agg(
        kth_score.alias("bar")
    )
    thresholded_queries = (
        active_queries.drop("bar")
        .join(thresholds, "id", "left")
        .fillna(-math.inf, ["bar"])
    )
    matches = initial_matches.union(
        search(_route_queries(thresholded_queries, cone_bounds, first=False))
    )
    return (
        matches
        if zero_queries.isEmpty()
        else matches.union(
            _match_zero_score_queries(zero_queries, members, exclusions, k)
        )
    )


def _match_zero_score_queries(
    queries: DataFrame, items: DataFrame, exclusions: DataFrame, k: int
) -> DataFrame:
    """Match near-zero queries, whose scores all round to zero. Bounds cannot prune ties, so select by item id."""
    queries = queries.toDF("query", "asked")
    exclusions = stage(exclusions.join(queries, "query", "left_semi"))
    exclusion_counts = queries.join(
        exclusions.groupBy("query").count(), "query", "left"
    )
    query_ranks = explode_range(
        exclusion_counts.withColumn("count", F.zeroifnull("count") + k), "count", "rank"
    )
    candidates = join_skewed(
        query_ranks,
        with_rank(items.selectExpr("id AS item", "vector"), ["item"]),
        "rank",
    )
    dot_product_sql = "aggregate(zip_with(asked, vector, (x, y) -> double(x) * y), 0D, (total, x) -> total + x)"
    matches = candidates.join(exclusions, ["query", "item"], "left_anti")
    return matches.selectExpr(
        "query", "item", f"rint({dot_product_sql} * 1E9) / 1E9 AS score", "1L AS scored"
    )


def _assign_cones(items: DataFrame, num_items: int) -> DataFrame:
    """Assign each item a ``cone`` and a ``block``, and stage the result."""
    cone_size = math.isqrt(num_items) // 2 + 1
    num_clusters = max(num_items // cone_size // _CONES_PER_CLUSTER, 2)
    unit_vector = array_to_vector(
        F.expr("transform(vector, x -> zeroifnull(try_divide(x, length)))")
    )
    features_df = items.select(
        "id", "vector", F.expr(_L2_NORM_SQL).alias("length")
    ).withColumn("features", unit_vector)
    # The block solver fails if all initial centroids have the same direction.
    kmeans = KMeans(k=num_clusters, initMode="random", maxIter=5, seed=1, solver="row")
    clustered_df = stage(
        kmeans.fit(features_df).transform(features_df).drop("features")
    )
    block_size = max(settings.tile_rows(items.sparkSession) // cone_size, 1) * cone_size
    if num_items > block_size:
        # Offset the cluster ids of all other items so that the largest-norm items fill the first block.
        top_norm_df = (
            clustered_df.select("id", "length")
            .orderBy(F.desc("length"), "id")
            .limit(block_size)
        )
        flagged_df = clustered_df.join(
            F.broadcast(top_norm_df.selectExpr("id", "0 AS shift")), "id", "left"
        )
        clustered_df = flagged_df.withColumn(
            "prediction", F.expr(f"prediction + coalesce(shift, {num_clusters})")
        )
    ranked_df = with_rank(clustered_df, ["prediction", F.desc("length"), "id"])
    # Both terms of the cone id are non-decreasing in rank, so a new cone starts whenever either one changes.
    cone_sql = f"(rank - 1) DIV {cone_size} + prediction AS cone"
    return stage(
        ranked_df.selectExpr(
            "id", "vector", cone_sql, f"(rank - 1) DIV {block_size} AS block"
        )
    )


def _route_queries(queries: DataFrame, cone_bounds: pa.Table, first: bool) -> DataFrame:
    """Pair each query with its best ``block`` if ``first``, else with all others that may reach its ``bar`` threshold."""
    cones = Outlines(
        _to_matrix(cone_bounds),
        *(cone_bounds[name].to_numpy() for name in ("width", "shortest", "longest")),
    )
    broadcast_cones = queries.sparkSession.sparkContext.broadcast(
        (cone_bounds["block"].to_numpy(), *cones)
    )

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cone_to_block = broadcast_cones.value[0]
        cones = Outlines(*broadcast_cones.value[1:])
        blocks, starts = np.unique(cone_to_block, return_index=True)
        for sub_batch in (
            sub_batch
            for batch in batches
            for sub_batch in _iter_row_batches(batch, len(cone_to_block))
        ):
            vectors = _to_matrix(sub_batch)
            should_search = cone_to_block[cones.most_promising(vectors), None] == blocks
            if not first:
                block_upper_bounds = np.maximum.reduceat(
                    cones.bounds(vectors), starts, axis=1
                )
                should_search = ~should_search & (
                    block_upper_bounds >= sub_batch["bar"].to_numpy()[:, None]
                )
            rows, columns = np.nonzero(should_search)
            yield sub_batch.take(rows).append_column("block", pa.array(blocks[columns]))

    return queries.mapInArrow(route, f"{queries.schema.toDDL()}, block bigint")


def _compute_cone_bounds(cone: pa.Table) -> pa.Table:
    bound_columns = [values.tolist() for values in Outlines.around([_to_matrix(cone)])]
    return pa.table(
        [cone["block"][:1], *bound_columns],
        ["block", "vector", "width", "shortest", "longest"],
    )


def _search_tile(probes: pa.Table, members: pa.Table, k: int) -> pa.Table:
    """Return each probe's top ``k`` members that reach its ``bar`` threshold and are not in its ``barred`` list."""
    if not (probes.num_rows and members.num_rows):
        empty = np.empty(0, np.int64)
        return pa.table(
            {"query": empty, "item": empty, "score": np.empty(0), "scored": empty}
        )
    members = members.sort_by("cone")
    _, starts, sizes = np.unique(
        members["cone"].to_numpy(), return_index=True, return_counts=True
    )
    cones = np.split(_to_matrix(members), starts[1:])
    cone_bounds = Outlines.around(cones)
    ids = members["id"].to_numpy()

    def search_batch(batch: pa.Table) -> pa.Table:
        vectors = _to_matrix(batch)
        thresholds = batch["bar"].to_numpy().copy()
        num_scored = np.zeros(len(batch), np.int64)
        upper_bounds = cone_bounds.bounds(vectors)
        first_cone = cone_bounds.most_promising(vectors)
        top_scores = np.full((len(batch), k), -np.inf)
        top_ids = np.zeros((len(batch), k), np.int64)
        excluded_rows = pc.list_parent_indices(
            batch["barred"].combine_chunks()
        ).to_numpy()
        excluded_indices = (
            pc.index_in(pc.list_flatten(batch["barred"]), members["id"])
            .fill_null(-1)
            .to_numpy()
        )

        def search_cone(cone: int, query_mask: np.ndarray) -> None:
            is_active = query_mask & (upper_bounds[:, cone] >= thresholds)
            rows = np.flatnonzero(is_active)
            start = starts[cone]
            stop = starts[cone] + sizes[cone]
            scores = (vectors[rows] @ cones[cone].T).round(9)
            num_scored[rows] += sizes[cone]
            in_cone = (
                is_active[excluded_rows]
                & (excluded_indices >= start)
                & (excluded_indices < stop)
            )
            scores[
                np.searchsorted(rows, excluded_rows[in_cone]),
                excluded_indices[in_cone] - start,
            ] = -np.inf
            meets_threshold = scores.max(axis=1) >= thresholds[rows]
            rows = rows[meets_threshold]
            scores = np.hstack([top_scores[rows], scores[meets_threshold]])
            candidate_ids = np.hstack(
                [top_ids[rows], np.tile(ids[start:stop], (len(rows), 1))]
            )
            order = np.lexsort((candidate_ids, -scores))[:, :k]
            top_scores[rows], top_ids[rows] = (
                np.take_along_axis(values, order, axis=1)
                for values in (scores, candidate_ids)
            )
            thresholds[rows] = np.maximum(thresholds[rows], top_scores[rows, -1])

        for cone in np.unique(first_cone):
            search_cone(cone, first_cone == cone)
        for cone in np.argsort(-cone_bounds.longest):
            search_cone(cone, first_cone != cone)
        is_unmatched = np.isinf(top_scores) | (top_scores < thresholds[:, None])
        is_first_rank = np.arange(k) == 0
        rows, ranks = np.nonzero(~is_unmatched | is_first_rank)
        match_columns = [
            pa.array(values[rows, ranks], mask=is_unmatched[rows, ranks])
            for values in (top_ids, top_scores)
        ]
        columns = [
            batch["id"].take(rows),
            *match_columns,
            num_scored[rows] * is_first_rank[ranks],
        ]
        return pa.table(columns, ["query", "item", "score", "scored"])

    return pa.concat_tables(
        map(search_batch, _iter_row_batches(probes, max(len(cones), sizes.max() + k)))
    )


def _iter_row_batches[Rows: (pa.Table, pa.RecordBatch)](
    rows: Rows, cells_per_row: int
) -> Iterator[Rows]:
    batch_size = _CELLS_PER_BATCH // cells_per_row + 1
    return (
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    )


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        pc.list_flatten(rows["vector"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit vectors and the original L2 norms. Zero vectors stay zero, orthogonal to every vector."""
    norms = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(norms > 0, norms, 1)[:, None], norms


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(cosines.clip(-1, 1))
