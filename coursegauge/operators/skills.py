"""Skill co-occurrence counts and clustering."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursegauge import settings
from coursegauge.functions.keywords import skill_set
from coursegauge.operators.balance import join_skewed
from coursegauge.operators.graphs import connected_components
from coursegauge.sources.storage import stage


def count_skill_sets(courses: DataFrame) -> DataFrame:
    """Return each distinct sorted set of ``skills`` with the number of ``courses`` that teach it."""
    skill_sets = courses.groupBy(skill_set("skills").alias("skills")).agg(
        F.count("*").alias("courses")
    )
    return stage(skill_sets).dropna()


def count_courses_per_skill(skill_sets: DataFrame) -> DataFrame:
    """Return the number of ``courses`` per ``skill``."""
    exploded = skill_sets.select(F.explode("skills").alias("skill"), "courses")
    return exploded.groupBy("skill").agg(F.sum("courses").alias("courses"))


def count_skill_pairs(skill_sets: DataFrame) -> DataFrame:
    """Return ``(skill_a, skill_b, courses_both, courses_a, courses_b)`` for skills that co-occur in a course.

    Pairs are generated once within each distinct skill set, so there is no self-join of courses, even for
    popular skills. Large sets are split into slices, and the slice pairs are repartitioned across tasks
    before they are exploded.
    """
    spark = skill_sets.sparkSession
    width = math.isqrt(settings.rows_per_task(spark))
    pairs = (
        skill_sets.selectExpr(
            "*", f"explode(sequence(1, size(skills), {width})) AS low"
        )
        .selectExpr("*", f"explode(sequence(low, size(skills), {width})) AS high")
        .selectExpr(
            "courses",
            f"slice(skills, low, {width}) AS firsts",
            f"slice(skills, high, {width}) AS seconds",
        )
        .repartition(settings.shuffle_partitions(spark), "firsts", "seconds")
        .selectExpr("courses", "explode(firsts) AS skill_a", "seconds")
        .selectExpr("courses", "skill_a", "explode(seconds) AS skill_b")
        .filter("skill_a < skill_b")
        .groupBy("skill_a", "skill_b")
        .agg(F.sum("courses").alias("courses_both"))
    )
    course_counts = count_courses_per_skill(skill_sets)
    with_count_a = join_skewed(
        pairs, course_counts.toDF("skill_a", "courses_a"), "skill_a"
    )
    with_counts = join_skewed(
        with_count_a, course_counts.toDF("skill_b", "courses_b"), "skill_b"
    )
    return with_counts.select(
        "skill_a", "skill_b", "courses_both", "courses_a", "courses_b"
    )


def _drop_rare_skills(skill_sets: DataFrame, min_courses: int) -> DataFrame:
    """Remove skills taught by fewer than ``min_courses`` courses, since they cannot form an edge."""
    with_ids = stage(skill_sets.withColumn("set", F.monotonically_increasing_id()))
    exploded = with_ids.select("set", "courses", F.explode("skills").alias("skill"))
    frequent_skills = (
        count_courses_per_skill(skill_sets)
        .filter(F.col("courses") >= min_courses)
        .select("skill")
    )
    by_set = join_skewed(exploded, frequent_skills, "skill", "left_semi").groupBy(
        "set", "courses"
    )
    return stage(
        by_set.agg(F.sort_array(F.collect_list("skill")).alias("skills")).drop("set")
    )


def cluster_skills(
    skill_sets: DataFrame, min_courses: int, min_overlap: float
) -> DataFrame:
    """Return ``(skill, courses, group_name, group_size)`` from the connected components of the co-occurrence graph.

    Two skills share an edge if at least ``min_courses`` courses teach both and the Jaccard similarity
    of their course sets is at least ``min_overlap``.
    """
    jaccard = F.expr("courses_both / (courses_a + courses_b - courses_both)")
    pairs = count_skill_pairs(_drop_rare_skills(skill_sets, min_courses))
    edges = pairs.filter(
        (F.col("courses_both") >= min_courses) & (jaccard >= min_overlap)
    )
    components = connected_components(
        edges.selectExpr("skill_a AS low", "skill_b AS high")
    )
    with_root = count_courses_per_skill(skill_sets).join(
        components.withColumnRenamed("node", "skill"), "skill", "left"
    )
    counts = components.groupBy(F.col("root").alias("group_name")).agg(
        F.count("*").alias("others")
    )
    clusters = join_skewed(
        with_root.withColumn("group_name", F.coalesce("root", "skill")),
        counts,
        "group_name",
        "left",
    )
    return clusters.selectExpr(
        "skill", "courses", "group_name", "coalesce(others, 0) + 1 AS group_size"
    )
