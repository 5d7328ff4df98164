"""PageRank and connected components implemented with joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursegauge.operators.balance import (
    compact_partitions,
    find_hot_keys,
    join_salted,
    join_skewed,
)
from coursegauge.operators.keyed import union_by_name
from coursegauge.sources.storage import stage

_STEPS_PER_STAGE = 5


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``(node, score)`` after exactly ``iterations`` PageRank iterations from a uniform distribution.

    ``nodes`` has distinct integer ``node`` IDs, and ``edges`` has ``(source, target, weight)``.
    Dangling nodes (those without outgoing edges) distribute their score over all nodes. They are
    lumped into one virtual node (Ipsen and Selee, 2007), so each iteration takes one join and one
    aggregation and needs no global sum.
    """
    if iterations < 1:
        raise ValueError("PageRank needs at least one iteration")
    out_weights = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("outgoing")
    )
    nodes = stage(nodes.join(out_weights, "node", "left"))
    num_nodes, min_id, max_id = nodes.selectExpr(
        "count(*)", "min(node)", "max(node)"
    ).first()
    if not num_nodes:
        return nodes.select("node", F.lit(0.0).alias("score"))
    virtual_node = F.lit(min_id - 1 if min_id > -(1 << 63) else max_id + 1).cast(
        "bigint"
    )
    targets = nodes.select(
        F.col("node").alias("target"),
        F.when(F.col("outgoing").isNull(), virtual_node)
        .otherwise(F.col("node"))
        .alias("holder"),
    )
    normalized_edges = join_skewed(
        edges, nodes.withColumnRenamed("node", "source"), "source"
    ).selectExpr("source", "target", "weight / outgoing AS share", "0D AS uniform")
    virtual_edges = targets.withColumns(
        {
            "source": virtual_node,
            "share": F.lit(1 / num_nodes),
            "uniform": F.lit(1 / num_nodes),
        }
    )
    # A zero-weight self-loop keeps the virtual node in the scores when the graph has no dangling nodes.
    self_loop = nodes.sparkSession.range(1, numPartitions=1).select(
        virtual_node.alias("source"),
        virtual_node.alias("holder"),
        F.lit(0.0).alias("share"),
        F.lit(0.0).alias("uniform"),
    )
    transitions = stage(
        union_by_name(
            join_skewed(normalized_edges, targets, "target"), virtual_edges, self_loop
        ).hint("rebalance")
    )
    hot_keys = find_hot_keys(transitions, ["source"])
    updated_score = F.sum(
        (1 - damping) * F.col("uniform") + damping * F.col("share") * F.col("score")
    ).alias("score")

    def propagate_scores(scores: DataFrame, target_col: str) -> DataFrame:
        return (
            join_salted(transitions, scores, ["source"], hot_keys)
            .groupBy(target_col)
            .agg(updated_score)
            .toDF("source", "score")
        )

    scores = transitions.groupBy("holder").agg(F.sum("uniform")).toDF("source", "score")
    for iteration in range(1, iterations):
        scores = propagate_scores(scores, "holder")
        if iteration % _STEPS_PER_STAGE == 0:
            scores = stage(scores)
    return propagate_scores(scores, "target").dropna().toDF("node", "score")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where the root is the lowest node in its component.

    ``edges`` has distinct ``(low, high)`` pairs with ``low < high``. Large-star and small-star
    steps alternate until the graph is a star forest (Kiveris et al., 2014). Long chains shrink
    geometrically, and no step collects a node's neighbours in a single task.
    """
    edges = stage(compact_partitions(edges.select("low", "high")))
    while not _is_star_forest(edges):
        large_star = join_skewed(
            edges, _get_min_neighbours(edges, "low"), "low", "left"
        )
        edges = stage(
            compact_partitions(
                large_star.selectExpr("coalesce(lowest, low) AS low", "high").distinct()
            )
        )
        small_star = join_skewed(edges, _get_min_neighbours(edges, "high"), "high")
        edges = stage(
            compact_partitions(
                small_star.selectExpr(
                    "lowest AS low", "if(low = lowest, high, low) AS high"
                ).distinct()
            )
        )
    return edges.selectExpr("high AS node", "low AS root")


def _get_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(join_key, "lowest")


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, low, FALSE, high, TRUE) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("max(is_high) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )
