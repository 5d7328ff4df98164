"""Leave-one-out analysis of how much a single review affects a course's ratings.

A rating depends on the sum, minimum and maximum of two scores. Excluding a review subtracts its score from the
sum and, if it is the unique minimum or maximum, replaces that with the next value. Every leave-one-out rating can
therefore be derived from a few aggregates instead of being recomputed from the reviews. Reviews with equal scores
are pre-aggregated before the shuffle, which leaves few rows even for the most reviewed course.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursegauge.functions.numbers import round_for_ranking
from coursegauge.functions.ratings import aspect_rating, scaled_mean
from coursegauge.operators.aspects import ASPECTS, POLARITIES
from coursegauge.operators.balance import join_skewed
from coursegauge.sources.storage import stage


def leave_one_out(scored: DataFrame, key: str, review_col: str) -> DataFrame:
    """Compute the effect of excluding one row, per ``aspect`` and non-null key with at least two scored rows.

    ``value`` is the rating over all ``reviews`` rows, and ``lowest`` and ``highest`` are the minimum and maximum
    leave-one-out ratings. ``review_col`` identifies the most influential row (the lowest ID on a tie), and
    ``value_without`` is the rating with that row excluded.
    """
    group_keys = [key, "aspect"]
    stack_args = ", ".join(
        f"'{aspect}', {aspect}_pos, {aspect}_neg" for aspect in ASPECTS
    )
    unpivoted = scored.dropna(subset=key).selectExpr(
        key, review_col, f"stack({len(ASPECTS)}, {stack_args}) (aspect, pos, neg)"
    )
    score_counts = stage(
        unpivoted.groupBy(*group_keys, *POLARITIES).agg(
            F.count("*").alias("rows"), F.min(review_col).alias(review_col)
        )
    )

    def build_polarity_aggs(*templates: str) -> list[Column]:
        return [
            F.expr(template.format(score))
            for score in POLARITIES
            for template in templates
        ]

    summary_aggs = build_polarity_aggs(
        "min({0}) AS {0}_min", "max({0}) AS {0}_max", "sum({0} * rows) AS {0}_sum"
    )
    stats = stage(
        score_counts.groupBy(*group_keys)
        .agg(F.sum("rows").alias("reviews"), *summary_aggs)
        .filter("reviews > 1")
    )
    second_extreme_aggs = build_polarity_aggs(
        "if(sum(rows) FILTER (WHERE {0} = {0}_min) > 1, {0}_min, min({0}) FILTER (WHERE {0} > {0}_min)) AS {0}_low",
        "if(sum(rows) FILTER (WHERE {0} = {0}_max) > 1, {0}_max, max({0}) FILTER (WHERE {0} < {0}_max)) AS {0}_high",
    )
    stats = stage(
        join_skewed(score_counts, stats, group_keys)
        .groupBy(*stats.columns)
        .agg(*second_extreme_aggs)
    )

    rating_exprs = {
        name: aspect_rating(*map(mean_fn, POLARITIES))
        for name, mean_fn in (
            ("value", _scaled_mean_all),
            ("without", _scaled_mean_excluding_row),
        )
    }
    rated = join_skewed(score_counts, stats, group_keys).withColumns(rating_exprs)
    most_influential = F.min(
        F.struct(
            -round_for_ranking(F.abs(F.col("without") - F.col("value"))),
            review_col,
            "without",
        )
    )
    return rated.groupBy(*group_keys, "reviews", "value").agg(
        F.min("without").alias("lowest"),
        F.max("without").alias("highest"),
        most_influential[review_col].alias(review_col),
        most_influential["without"].alias("value_without"),
    )


def _scaled_mean_all(score: str) -> Column:
    return scaled_mean(
        F.expr(f"{score}_sum / reviews"), F.col(f"{score}_min"), F.col(f"{score}_max")
    )


def _scaled_mean_excluding_row(score: str) -> Column:
    remaining_min = F.expr(f"if({score} = {score}_min, {score}_low, {score}_min)")
    remaining_max = F.expr(f"if({score} = {score}_max, {score}_high, {score}_max)")
    return scaled_mean(
        F.expr(f"({score}_sum - {score}) / (reviews - 1)"), remaining_min, remaining_max
    )
