"""Tests for PageRank, connected components and pruned similarity search against brute-force results."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursegauge.operators import similarity, skills
from coursegauge.operators.graphs import connected_components, page_rank
from coursegauge.operators.similarity import find_most_similar
from tests.comparison import collect_sorted_tuples

CYCLE_EDGES = [(node, (node + 1) % 30, 1) for node in range(30)] + [(0, 7, 3)]
STAR_EDGES_WITH_DANGLING_NODES = [(0, node, node) for node in range(1, 25)] + [
    (3, 0, 1),
    (3, 4, 2),
    (26, 3, 1),
]


@pytest.mark.parametrize(
    "edges",
    [CYCLE_EDGES, STAR_EDGES_WITH_DANGLING_NODES, []],
    ids=["cycle", "star", "no edges"],
)
def test_page_rank_matches_power_iteration(spark, large_scale, edges):
    matrix = np.zeros((30, 30))
    for source, target, weight in edges:
        matrix[source, target] = weight
    matrix[matrix.sum(axis=1) == 0] = 1
    scores = np.full(30, 1 / 30)
    for _ in range(7):
        scores = 0.15 / 30 + 0.85 * scores @ (
            matrix / matrix.sum(axis=1, keepdims=True)
        )
    edges_df = spark.createDataFrame(
        edges, "source bigint, target bigint, weight bigint"
    )
    actual = dict(
        collect_sorted_tuples(
            page_rank(spark.range(30).toDF("node"), edges_df, iterations=7)
        )
    )
    assert actual == pytest.approx(dict(enumerate(scores)), rel=1e-12)


def test_connected_components_on_path_and_star_graphs(spark):
    shuffled_nodes = random.Random(3).sample(range(100, 160), 60)
    components = [list(range(60)), shuffled_nodes, [200, 201]]
    edges = [
        sorted(pair)
        for nodes in components
        for pair in zip(nodes, nodes[1:], strict=False)
    ]
    edges += [[leaf, 399] for leaf in range(300, 340)]
    components.append([*range(300, 340), 399])
    roots_df = connected_components(spark.createDataFrame(edges, "low int, high int"))
    assert collect_sorted_tuples(roots_df) == sorted(
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node != min(nodes)
    )


def generate_random_documents() -> dict[int, dict[str, float]]:
    """Generate short L2-normalized documents over a skewed vocabulary; about a third are duplicates and some others tie."""
    rng = random.Random(4)
    term_counts = {}
    for doc_id in rng.sample(range(-(2**62), 2**62, 2**40), 900):
        draw = rng.random()
        skewed = Counter(
            f"t{int(rng.paretovariate(0.5))}" for _ in range(rng.randint(1, 9))
        )
        duplicate = Counter(["t1", "t2", "t5"])
        tied = Counter(["t3", "t4", f"own{doc_id}"])
        term_counts[doc_id] = (
            duplicate if draw < 0.33 else tied if draw < 0.4 else skewed
        )
    return {
        doc_id: {
            term: count / math.hypot(*counts.values()) for term, count in counts.items()
        }
        for doc_id, counts in term_counts.items()
    }


@pytest.mark.parametrize("threshold", [0.3, 0.5])
def test_find_most_similar_matches_brute_force(spark, either_scale, threshold):
    documents = generate_random_documents()
    doc_frequencies = Counter(term for vector in documents.values() for term in vector)
    rows = [
        (doc_id, term, doc_frequencies[term], score)
        for doc_id, vector in documents.items()
        for term, score in vector.items()
    ]
    expected = []
    for doc_id, vector in sorted(documents.items()):
        similarities = {
            other_id: sum(v * other_vector.get(t, 0) for t, v in vector.items())
            for other_id, other_vector in documents.items()
            if other_id != doc_id
        }
        neighbors = sorted(
            (-round(cosine, 9), other_id)
            for other_id, cosine in similarities.items()
            if round(cosine, 9) >= threshold
        )
        expected += [
            (doc_id, rank, other_id, pytest.approx(similarities[other_id]))
            for rank, (_, other_id) in enumerate(neighbors[:5], 1)
        ]
    vectors_df = spark.createDataFrame(
        rows, "id bigint, term string, df bigint, score double"
    )
    assert (
        collect_sorted_tuples(find_most_similar(vectors_df, 5, threshold)) == expected
    )


def test_rows_shuffled_to_tiles_scale_linearly_with_skewed_block_size(
    spark, large_scale, monkeypatch
):
    original_search_blocks = similarity.search_blocks
    shuffled_rows = Counter()

    def spy_search_blocks(entries_df, *args):
        block_sizes_df = entries_df.groupBy("block").agg(
            F.count_if("probing").alias("p"), F.count_if("member").alias("m")
        )
        shuffled_rows[size] += block_sizes_df.selectExpr(
            "sum(p * ceil(m / 40) + m * ceil(p / 40))"
        ).first()[0]
        return original_search_blocks(entries_df, *args)

    monkeypatch.setattr(similarity, "search_blocks", spy_search_blocks)
    for size in (500, 2000):
        skewed_df = spark.range(size).selectExpr(
            "id", "'t' AS term", f"{size}L AS df", "0.6D + id % 97 / 300 AS score"
        )
        assert find_most_similar(skewed_df, 5, 0.3).count() == 5 * size
    assert shuffled_rows[2000] <= 5 * shuffled_rows[500]


def test_skill_pair_counts_are_correct_when_long_lists_are_sliced(spark, large_scale):
    skill_lists = [list("abcdefg"), list("bcx"), list("bcx"), ["y"]]
    courses_df = spark.createDataFrame(
        [(",".join(skill_list),) for skill_list in skill_lists], "skills string"
    )
    expected = Counter(
        pair for skill_list in skill_lists for pair in combinations(skill_list, 2)
    )
    assert {
        row[:2]: row[2]
        for row in collect_sorted_tuples(
            skills.count_skill_pairs(skills.count_skill_sets(courses_df))
        )
    } == expected
