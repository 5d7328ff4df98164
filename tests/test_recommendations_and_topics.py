"""Tests for course recommendations and topic clustering, whose exact outputs are not specified."""

import json
from collections import Counter

import numpy as np
import pytest

from coursegauge.operators import clustering, paths
from coursegauge.operators.recommender import Recommender
from coursegauge.plans import tags, tags_sql
from tests.comparison import collect_dicts, fetch_sql_rows, collect_sorted_tuples


def test_recommends_all_remaining_courses_when_fewer_than_limit(spark, either_scale):
    enrolled = (
        [(1, course) for course in range(40)]
        + [(2, course) for course in (0, 40, 41, 42)]
        + [(3, 0), (3, None)]
    )
    enrolments = spark.createDataFrame(
        [(*pair, seq) for seq, pair in enumerate(enrolled)],
        "user_id long, course_id long, seq long",
    )
    paths_df = paths.build_learner_paths(enrolments)
    rows = collect_dicts(
        Recommender.learn(paths_df, iterations=2).recommend(paths_df, 10)
    )
    assert {row["course_id"] for row in rows if row["user_id"] == 1} == {40, 41, 42}
    assert Counter(row["user_id"] for row in rows) == {1: 3, 2: 10, 3: 10}


def test_recommendations_match_brute_force_top_k(spark, large_scale):
    rng = np.random.default_rng(6)
    user_factors = rng.integers(-1, 3, (30, 3)).astype(float)
    course_factors = rng.integers(-2, 3, (150, 3)) * rng.choice(
        [0.25, 1.0, 4.0], (150, 1)
    )
    enrolled = {
        (int(user), int(course))
        for user, course in rng.integers(0, (30, 150), (900, 2))
    }
    expected = []
    for user, scores in enumerate(user_factors @ course_factors.T):
        ranked = sorted(
            (-score, course)
            for course, score in enumerate(scores)
            if (user, course) not in enrolled
        )
        expected += [
            (user, rank, course, -score)
            for rank, (score, course) in enumerate(ranked[:10], 1)
        ]
    model = Recommender(
        spark.createDataFrame(
            list(enumerate(user_factors.tolist())), "user_id long, factors array<float>"
        ),
        spark.createDataFrame(
            list(enumerate(course_factors.tolist())),
            "course_id long, factors array<float>",
        ),
    )
    assert (
        collect_sorted_tuples(
            model.recommend(
                spark.createDataFrame(list(enrolled), "user_id long, course_id long"),
                10,
            )
        )
        == expected
    )


def test_recommends_co_enrolled_courses_far_apart_in_learner_path(spark):
    # Each learner takes eight courses unique to them between the two courses shared by their group.
    learner_paths = [
        (user, [user % 2, *range(100 + 8 * user, 108 + 8 * user), 10 + user % 2])
        for user in range(40)
    ]
    enrolled = [
        (user, course) for user, courses in learner_paths for course in courses
    ] + [(-1, 0), (2**40, 1)]
    enrolments = spark.createDataFrame(enrolled, "user_id long, course_id long")
    recommendations = dict(
        collect_sorted_tuples(
            Recommender.learn(enrolments, factors=2)
            .recommend(enrolments, 1)
            .select("user_id", "course_id")
        )
    )
    assert (recommendations[-1], recommendations[2**40]) == (10, 11)


def test_rare_terms_determine_cluster_in_large_vocabulary(spark):
    # Courses 0 to 5 form two topics of 35,000 terms each. Courses 6 and 7 share only one rarer term with a member.
    topics = spark.range(210_000).selectExpr(
        "id % 6", "concat(id % 2, '/', id DIV 6)", "3L", "0.001D"
    )
    rows = [(course, f"topic{course % 2}", 3, 0.8) for course in range(6)]
    rows += [
        (0, "zz0", 2, 0.5),
        (6, "zz0", 2, 1.0),
        (1, "zz1", 2, 0.5),
        (7, "zz1", 2, 1.0),
    ]
    vectors = spark.createDataFrame(
        rows, "id long, term string, df long, score double"
    ).union(topics)
    assert collect_sorted_tuples(clustering.cluster_vectors(vectors, 2)) == [
        (course, course % 2, 4) for course in range(8)
    ]


def test_topic_clusters_are_compact_and_report_exact_distances(
    spark, small, small_db, tmp_path
):
    rows = collect_dicts(tags.course_topic_clusters(spark, small, tmp_path))
    entries = fetch_sql_rows(small_db, tags_sql.KEYWORD_VECTORS)
    course_index = {row["id"]: index for index, row in enumerate(rows)}
    term_index = {
        term: index for index, term in enumerate({entry["term"] for entry in entries})
    }
    assert sorted(row["id"] for row in rows) == sorted(
        {entry["id"] for entry in entries}
    )
    matrix = np.zeros((len(course_index), len(term_index)))
    for entry in entries:
        matrix[course_index[entry["id"]], term_index[entry["term"]]] = entry["score"]

    cluster_ids, labels, sizes = np.unique(
        [row["cluster_id"] for row in rows], return_inverse=True, return_counts=True
    )
    assert 10 <= len(cluster_ids) <= 13
    assert [
        min(row["id"] for row in rows if row["cluster_id"] == cluster_id)
        for cluster_id in cluster_ids
    ] == list(cluster_ids)
    assert [row["cluster_size"] for row in rows] == list(sizes[labels])
    centroids = [
        matrix[labels == index].mean(axis=0) for index in range(len(cluster_ids))
    ]
    distances = np.stack(
        [((matrix - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1
    )
    reported_distances = np.array([row["squared_distance"] for row in rows])
    assert reported_distances == pytest.approx(
        distances[np.arange(len(rows)), labels], abs=1e-6
    )
    assert np.mean(reported_distances <= distances.min(axis=1) + 1e-9) >= 0.95
    assert (
        reported_distances.sum() <= 0.95 * ((matrix - matrix.mean(axis=0)) ** 2).sum()
    )

    top_terms = fetch_sql_rows(
        small_db,
        f"FROM '{tmp_path}/topic_terms.csv/*.csv' WHERE rank = 1 ORDER BY cluster_id",
    )
    assert [row["weight"] for row in top_terms] == pytest.approx(
        [centroid.max() for centroid in centroids]
    )
