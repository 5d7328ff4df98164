"""Learners' course sequences and the transitions between courses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursegauge.operators.ordering import with_rank
from coursegauge.sources.storage import stage


def build_learner_paths(enrolments: DataFrame) -> DataFrame:
    """Return ``(user_id, course_id, step)`` for each learner's distinct courses, numbered by first enrolment."""
    first_enrolments = (
        enrolments.dropna(subset=["course_id"])
        .groupBy("user_id", "course_id")
        .agg(F.min("seq").alias("seq"))
    )
    return stage(
        with_rank(first_enrolments, ["seq"], within=["user_id"], name="step").drop(
            "seq"
        )
    )


def count_transitions(paths: DataFrame) -> DataFrame:
    """Count how often one course is directly followed by another, as ``(source, target, weight)``.

    The join key is ``(user_id, step)``, so even the longest path is distributed across many tasks.
    """
    previous_courses = paths.selectExpr(
        "user_id", "course_id AS source", "step + 1 AS step"
    )
    transitions = previous_courses.join(
        paths.withColumnRenamed("course_id", "target"), ["user_id", "step"]
    )
    return transitions.groupBy("source", "target").agg(F.count("*").alias("weight"))


def get_latest_courses(paths: DataFrame, min_courses: int) -> DataFrame:
    """Return ``(user_id, course_id)`` for the latest course of each learner with at least ``min_courses`` courses."""
    latest_courses = paths.groupBy("user_id").agg(
        F.max_by("course_id", "step").alias("course_id"), F.max("step").alias("steps")
    )
    return latest_courses.filter(F.col("steps") >= min_courses).drop("steps")
