"""Compute course ratings on four aspects from review tokens.

Each review gets eight scores, one per aspect and polarity. Their per-course minimum, maximum and
sum are mergeable, so batch, incremental and streaming scorecards share the same aggregates.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursegauge.functions.ratings import TOLERANCE, aspect_rating, scaled_mean
from coursegauge.operators.term_table import TermTable

# The rated aspects: ease (higher is easier), teaching, course materials and exercises.
ASPECTS = ("level", "teaching_quality", "reference", "practice")
POLARITIES = ("pos", "neg")
ASPECT_POLARITY_PAIRS = tuple(
    (aspect, polarity) for aspect in ASPECTS for polarity in POLARITIES
)
SCORE_COLUMNS = tuple(
    f"{aspect}_{polarity}" for aspect, polarity in ASPECT_POLARITY_PAIRS
)

_STATISTICS = ("min", "max", "sum")


def build_weight_table(lexicon: DataFrame) -> TermTable:
    """Index ``(term, aspect, polarity, weight)`` rows by term, with one weight per aspect and polarity."""
    weights_sql = ", ".join(
        f"sum(if(aspect = '{a}' AND polarity = '{p}', weight, 0D))"
        for a, p in ASPECT_POLARITY_PAIRS
    )
    return TermTable(
        lexicon.groupBy("term").agg(F.expr(f"array({weights_sql}) AS value")), "weight"
    )


def score_reviews(
    reviews: DataFrame, weights: TermTable, tokens_col: str = "tokens"
) -> DataFrame:
    """Replace the tokens column with the eight scores, a ``hits`` count and a ``polarity`` of 1 or -1.

    Every occurrence of a term counts, and ties are classified as positive. Hits are summed in
    sorted order so that word order cannot affect floating-point rounding.
    """
    passthrough_cols = [name for name in reviews.columns if name != tokens_col]
    hits_sql = f"sort_array(filter(coalesce({tokens_col}, array()), token -> {weights.has('token')}))"
    add_hit_sql = f"(sums, hit) -> zip_with(sums, {weights.get('hit')}, (total, weight) -> total + weight)"
    sums_sql = (
        f"aggregate(_hits, array_repeat(0D, {len(SCORE_COLUMNS)}), {add_hit_sql})"
    )
    positive_sql, negative_sql = (
        " + ".join(f"{aspect}_{polarity}" for aspect in ASPECTS)
        for polarity in POLARITIES
    )
    return (
        weights.attach(reviews, tokens_col)
        .selectExpr("*", f"{hits_sql} AS _hits")
        .selectExpr(*passthrough_cols, "size(_hits) AS hits", f"{sums_sql} AS _sums")
        .selectExpr(
            *passthrough_cols,
            "hits",
            *[
                f"_sums[{index}] AS {score}"
                for index, score in enumerate(SCORE_COLUMNS)
            ],
        )
        .selectExpr(
            "*",
            f"if(({negative_sql}) - ({positive_sql}) < {TOLERANCE}, 1, -1) AS polarity",
        )
    )


def polarity_counts() -> list[Column]:
    """Return aggregate expressions that count the ``good`` and ``bad`` reviews."""
    return [
        F.expr("count_if(polarity = 1) AS good"),
        F.expr("count_if(polarity = -1) AS bad"),
    ]


def aggregate_scores(scored_df: DataFrame, key: str) -> DataFrame:
    """Compute each score's minimum, maximum and sum, plus the good and bad review counts, per non-null key."""
    statistics = [
        F.expr(f"{stat}({score}) AS {score}_{stat}")
        for score in SCORE_COLUMNS
        for stat in _STATISTICS
    ]
    return (
        scored_df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(*statistics, *polarity_counts())
    )


def merge_totals(totals_df: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    """Merge partial results of :func:`aggregate_scores` by key, as if their reviews had been aggregated together."""
    statistics = [
        F.expr(f"{stat}({score}_{stat}) AS {score}_{stat}")
        for score in SCORE_COLUMNS
        for stat in _STATISTICS
    ]
    return totals_df.groupBy(key).agg(
        *statistics, F.sum("good").alias("good"), F.sum("bad").alias("bad"), *extra_aggs
    )


def _range_and_mean_sql(score: str) -> str:
    return f"{score}_min AS min_score, {score}_max AS max_score, {score}_sum / (good + bad) AS mean_score"


def _scale_statistics(statistics: Column | DataFrame) -> Column:
    return scaled_mean(
        statistics["mean_score"], statistics["min_score"], statistics["max_score"]
    )


def with_ratings(totals_df: DataFrame) -> DataFrame:
    """Add a rating from 1 to 5 per aspect to the output of :func:`aggregate_scores`."""

    def scaled_means(polarity: str) -> Column:
        statistics = ", ".join(
            f"struct({_range_and_mean_sql(f'{aspect}_{polarity}')})"
            for aspect in ASPECTS
        )
        return F.transform(F.expr(f"array({statistics})"), _scale_statistics)

    rated_df = totals_df.withColumn(
        "_ratings", F.zip_with(scaled_means("pos"), scaled_means("neg"), aspect_rating)
    )
    rating_exprs = [
        f"_ratings[{index}] AS {aspect}" for index, aspect in enumerate(ASPECTS)
    ]
    return rated_df.selectExpr("* EXCEPT (_ratings)", *rating_exprs)


def _explode_aspect_polarities(build_fields_sql: Callable[[str], str]) -> Column:
    """Generate one row per aspect and polarity, with the fields ``build_fields_sql`` returns for its score column."""
    structs = [
        f"struct('{aspect}' AS aspect, '{polarity}' AS polarity, {build_fields_sql(f'{aspect}_{polarity}')})"
        for aspect, polarity in ASPECT_POLARITY_PAIRS
    ]
    return F.expr(f"inline(array({', '.join(structs)}))")


def unpivot_statistics(df: DataFrame, key: str) -> DataFrame:
    """Unpivot the output of :func:`aggregate_scores` into the range and mean of each aspect and polarity."""
    long_df = df.select(
        key,
        _explode_aspect_polarities(
            lambda score: f"good + bad AS reviews, {_range_and_mean_sql(score)}"
        ),
    )
    return long_df.withColumn("scaled_mean", _scale_statistics(long_df))


def unpivot_scores(scored_df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot scored reviews into one row per aspect and polarity with a ``score`` above zero."""
    return scored_df.select(
        *id_cols, _explode_aspect_polarities(lambda score: f"{score} AS score")
    ).filter(F.col("score") > 0)
