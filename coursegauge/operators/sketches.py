"""Approximate aggregations using mergeable, fixed-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursegauge.functions.times import utc_date
from coursegauge.operators.balance import join_skewed

# 2^13 hashes per sketch: exact up to 8,192 learners, with a standard error of 1.1% above that.
_THETA_BITS = 13

# Number of map tasks per intermediate merge. These merges run in parallel before the final one.
_TASKS_PER_MERGE = 256


def estimate_learners_per_tag(enrolments: DataFrame, tags: DataFrame) -> DataFrame:
    """Return ``(tag, period, learners)`` with approximate distinct learners per UTC year and for 'all' time.

    Enrolments are pre-aggregated into sketches per course before the join with the ``(course_id, tag)``
    pairs, so a popular course contributes only a few rows. Theta sketches keep the lowest hashes, which
    makes the estimate independent of duplicates and row order.
    """
    year = F.year(utc_date("enrolled_at")).cast("string").alias("year")
    per_course = enrolments.groupBy("course_id", year).agg(
        F.theta_sketch_agg("user_id", _THETA_BITS).alias("sketch")
    )
    tag_sketches = join_skewed(tags, per_course, "course_id").selectExpr(
        "tag", "sketch", "explode(array_compact(array(year, 'all'))) AS period"
    )
    estimate = F.theta_sketch_estimate(F.theta_union_agg("sketch", _THETA_BITS))
    return tag_sketches.groupBy("tag", "period").agg(estimate.alias("learners"))


def estimate_frequent_words(
    words: DataFrame, min_share: float, error: float
) -> DataFrame:
    """Return ``(word, occurrences)`` for words estimated to make up at least ``min_share`` of all rows.

    The absolute error is at most ``error`` times the row count. The vocabulary is never
    shuffled: each task emits one frequent-items sketch (Anderson et al., 2017).
    """
    if not 0 < error < min_share / 2:
        raise ValueError(
            "The error must be positive and less than half of the share to report"
        )
    max_items = math.ceil(3.5 / error)
    merged = (
        words.withColumn(
            "merge", F.expr(f"spark_partition_id() DIV {_TASKS_PER_MERGE}")
        )
        .groupBy("merge")
        .agg(
            F.expr(f"approx_top_k_accumulate(word, {max_items}) AS sketch"),
            F.count("*").alias("total"),
        )
        # Group by a constant: on empty input, a global aggregate would try to combine zero sketches and fail.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items}) AS sketch"),
            F.sum("total").alias("total"),
        )
    )
    top_k = merged.selectExpr(
        "total", f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)}))"
    )
    return top_k.filter(F.col("count") >= min_share * F.col("total")).selectExpr(
        "item AS word", "count AS occurrences"
    )
