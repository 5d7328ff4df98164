"""K-means topic clustering for sparse ``(id, term, df, score)`` vectors.

Vectors and centroids are both tables with one row per term, so the vocabulary size is unbounded.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from coursegauge.functions.numbers import round_for_ranking
from coursegauge.operators.balance import find_hot_keys, join_salted, join_skewed
from coursegauge.operators.keyed import count_per_key, top_by_count
from coursegauge.sources.storage import stage


def cluster_vectors(
    vectors: DataFrame,
    k: int,
    max_iterations: int = 20,
    min_stable_fraction: float = 0.98,
) -> DataFrame:
    """Run k-means and return ``(id, cluster_id, cluster_size)``, where ``cluster_id`` is the lowest member id.

    Lloyd's algorithm stops early once at least ``min_stable_fraction`` of the vectors keep their
    assignment. ``vectors`` is read in every iteration and should be materialised.
    """
    if vectors.isEmpty():
        return vectors.selectExpr("id", "id AS cluster_id", "0L AS cluster_size")
    hot_terms = find_hot_keys(vectors, ["term"])
    hot_ids = find_hot_keys(vectors, ["id"])
    assignments, sizes, _ = _stored(_init_assignments(vectors, k), k)
    for _ in range(max_iterations):
        labelled_df = join_salted(vectors, assignments, ["id"], hot_ids)
        means = [
            F.sum(F.when(F.col("label") == label, F.col("score")).otherwise(0))
            / sizes[label]
            for label in sizes
        ]
        weights, observation = [
            F.col("weights")[index] for index in range(len(sizes))
        ], Observation()
        centroids = labelled_df.groupBy("term").agg(F.array(*means).alias("weights"))
        centroids = stage(
            centroids.observe(
                observation, *[F.sum(weight * weight) for weight in weights]
            )
        )
        distances = [
            F.struct(
                round_for_ranking(norm_sq - 2 * F.sum(F.col("score") * weight)).alias(
                    "far"
                ),
                F.lit(label).alias("label"),
            )
            for label, weight, norm_sq in zip(
                sizes, weights, observation.get.values(), strict=True
            )
        ]
        nearest = F.array_min(F.array(*distances))["label"].alias("label")
        joined_df = join_salted(labelled_df, centroids, ["term"], hot_terms)
        assignments, sizes, num_unchanged = _stored(
            joined_df.groupBy("id", F.col("label").alias("before")).agg(nearest), k
        )
        if num_unchanged >= min_stable_fraction * sum(sizes.values()):
            break
    clusters_df = assignments.groupBy("label").agg(
        F.min("id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return assignments.join(F.broadcast(clusters_df.limit(k)), "label").drop("label")


def _init_assignments(vectors: DataFrame, k: int) -> DataFrame:
    """Seed the clusters by grouping vectors on their top term by ``score * sqrt(df)`` and labelling the ``k`` largest groups."""
    sort_key = F.struct(round_for_ranking(F.col("score") * F.sqrt("df")), "term")
    top_terms_df = stage(
        vectors.groupBy("id").agg(F.max_by("term", sort_key).alias("term"))
    )
    seed_terms_df = top_by_count(
        count_per_key(top_terms_df, "term", "votes"), "term", "votes", k
    )
    return top_terms_df.join(F.broadcast(seed_terms_df), "term", "left").selectExpr(
        "id", "rank - 1 AS label", "-1 AS before"
    )


def _stored(assignments: DataFrame, k: int) -> tuple[DataFrame, dict[int, int], int]:
    """Stage the ``(id, label)`` rows and return them with the non-empty cluster sizes and the unchanged label count."""
    observation = Observation()
    count_exprs = [
        F.count_if(F.col("label") == label) for label in (F.col("before"), *range(k))
    ]
    staged_df = stage(assignments.observe(observation, *count_exprs).drop("before"))
    num_unchanged, *sizes = observation.get.values()
    return (
        staged_df,
        {label: size for label, size in enumerate(sizes) if size},
        num_unchanged,
    )


def compute_centroids(vectors: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each cluster's mean vector over all terms as ``(cluster_id, term, weight)`` rows."""
    labelled_df = join_skewed(vectors, assignments, "id")
    return labelled_df.groupBy("cluster_id", "term").agg(
        F.expr("sum(score / cluster_size) AS weight")
    )


def with_distances(
    vectors: DataFrame, assignments: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Add each vector's ``squared_distance`` from its cluster centroid to ``assignments``."""
    joined_df = join_skewed(
        join_skewed(vectors, assignments, "id"), centroids, ["cluster_id", "term"]
    )
    partial_distances_df = joined_df.groupBy(*assignments.columns).agg(
        F.expr("sum(score * (score - 2 * weight)) AS own")
    )
    squared_norms_df = centroids.groupBy("cluster_id").agg(
        F.expr("sum(weight * weight) AS centre")
    )
    return join_skewed(partial_distances_df, squared_norms_df, "cluster_id").selectExpr(
        *assignments.columns, "greatest(own + centre, 0) AS squared_distance"
    )
