"""Unsupervised Korean stem discovery using branching entropy (Harris, 1955; Jin and Tanaka-Ishii, 2006).

The entropy of the next syllable is low within a stem and high at its boundary. Suffixes that follow such
boundaries in several words are treated as endings. Each word is then split where the entropy of the endings
is highest. Every step is an aggregation or join over the distinct words, so it scales to any vocabulary size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursegauge.functions.association import damped, entropy
from coursegauge.functions.expressions import find_all_matches
from coursegauge.functions.numbers import round_for_ranking
from coursegauge.functions.text import HANGUL
from coursegauge.operators.balance import join_skewed
from coursegauge.sources.storage import stage

# Maximum morpheme length.
MAX_SYLLABLES = 12

# Minimum entropy, in nats, for a prefix to count as branching.
MIN_ENTROPY = 0.3

# Endings are few and frequent, so each must end at least this fraction of all word occurrences.
MIN_ENDING_SHARE = 2e-4


def count_runs(
    df: DataFrame, text_col: str, pattern: str = f"[{HANGUL}]+"
) -> DataFrame:
    """Count the maximal runs of Hangul syllables in a text column, materialised as ``(run, occurrences)``."""
    runs = df.select(F.explode(find_all_matches(text_col, pattern)).alias("run"))
    return stage(runs.groupBy("run").agg(F.count("*").alias("occurrences")))


def explode_stem_splits(df: DataFrame, word_col: str = "run") -> DataFrame:
    """Explode each word into one row per candidate ``stem`` prefix and its suffix ``rest``, which may be empty."""
    lengths_sql = f"sequence(1, least(length({word_col}), {MAX_SYLLABLES}))"
    split_sql = (
        f"(left({word_col}, size) AS stem, substr({word_col}, size + 1) AS rest)"
    )
    return df.selectExpr("*", f"inline(transform({lengths_sql}, size -> {split_sql}))")


def filter_by_endings(splits: DataFrame, endings: DataFrame) -> DataFrame:
    """Keep the rows from :func:`explode_stem_splits` whose ``rest`` is empty or appears in ``endings.rest``."""
    return join_skewed(splits, endings.select("rest"), "rest", "left_semi").unionByName(
        splits.filter("rest = ''")
    )


def discover_stems(
    runs: DataFrame, min_occurrences: int = 2
) -> tuple[DataFrame, DataFrame]:
    """Return the stems and endings discovered in the output of :func:`count_runs`.

    Stems are ``(term, occurrences, forms)``, with the total and distinct counts of runs that start with the stem.
    A stem must be the best split for at least ``min_occurrences`` runs. A word with no ending is its own stem.
    Endings are ``(ending, occurrences, stems)``, counted where they follow a branching prefix.
    """
    splits = explode_stem_splits(runs).withColumn(
        "weight", damped(F.col("occurrences"))
    )
    prefix_stats = stage(_compute_prefix_stats(splits))
    endings = stage(_endings(splits, prefix_stats, runs))
    words = join_skewed(runs, endings.selectExpr("rest AS run"), "run", "left_anti")
    best_splits = _select_best_splits(stage(filter_by_endings(splits, endings))).join(
        words, "run"
    )
    stem_counts = best_splits.groupBy("stem").agg(
        F.sum("occurrences").alias("cut_from")
    )
    stems = prefix_stats.join(
        stem_counts.filter(F.col("cut_from") >= min_occurrences), "stem", "left_semi"
    )
    return stems.selectExpr(
        "stem AS term", "occurrences", "forms"
    ), endings.withColumnRenamed("rest", "ending")


def _compute_prefix_stats(splits: DataFrame) -> DataFrame:
    """Compute counts, branching ``entropy`` and ``free`` (occurs as a standalone word) for each ``stem``.

    The entropy is over the next syllable, with end of word counted as one possible outcome.
    """
    branches = splits.groupBy("stem", F.substring("rest", 1, 1).alias("next")).agg(
        F.sum("weight").alias("weight"),
        F.sum("occurrences").alias("occurrences"),
        F.count("*").alias("forms"),
    )
    return branches.groupBy("stem").agg(
        round_for_ranking(entropy(F.col("weight"))).alias("entropy"),
        F.bool_or(F.col("next") == "").alias("free"),
        *[F.sum(name).alias(name) for name in ("occurrences", "forms")],
    )


def _endings(splits: DataFrame, prefix_stats: DataFrame, runs: DataFrame) -> DataFrame:
    """Return ``(rest, occurrences, stems)`` for frequent suffixes of branching prefixes with two or more syllables.

    Unrelated nouns with a common prefix also branch. Their last syllables are filtered out because removing
    them splits a standalone word that takes endings itself, and leaves a prefix that is not a standalone word.
    """
    branching = prefix_stats.filter(F.col("entropy") >= MIN_ENTROPY).select(
        "stem", "free"
    )
    max_word_len = F.max(F.when(F.col("free"), F.length("stem"))).over(
        Window.partitionBy("run")
    )
    splits_word = ~F.col("free") & (F.length("stem") < max_word_len)
    flagged = join_skewed(splits, branching, "stem").withColumn(
        "broken", F.when(splits_word, F.col("occurrences"))
    )
    by_suffix = flagged.filter("length(stem) > 1 AND rest != ''").groupBy("rest")
    counts = by_suffix.agg(
        *map(
            F.expr,
            ("sum(occurrences) occurrences", "count(*) stems", "sum(broken) broken"),
        )
    )
    is_frequent = (
        F.col("occurrences")
        >= MIN_ENDING_SHARE * runs.select(F.sum("occurrences")).scalar()
    )
    return (
        counts.filter(is_frequent)
        .filter("stems > 1 AND 3 * zeroifnull(broken) <= occurrences")
        .drop("broken")
    )


def _select_best_splits(candidates: DataFrame) -> DataFrame:
    """Return ``(run, stem)`` for the stem with the highest ending entropy, breaking ties by the shortest stem.

    Many two-syllable nouns end in what looks like a particle, so they are split only if the stem has another form.
    """
    stem_entropy = candidates.groupBy("stem").agg(
        round_for_ranking(entropy(F.col("weight"))).alias("entropy")
    )
    valid_splits = join_skewed(candidates, stem_entropy, "stem").filter(
        "rest = '' OR entropy > 0 OR length(run) > 2"
    )
    return valid_splits.groupBy("run").agg(
        F.expr("min_by(stem, (-entropy, length(stem))) AS stem")
    )
