"""Word cloud term frequencies, with plural normalization and bigram collocation detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursegauge.functions.association import log_likelihood_ratio
from coursegauge.operators.balance import join_skewed
from coursegauge.operators.keyed import union_by_name
from coursegauge.sources.storage import stage

MIN_PHRASE_SCORE = 30.0


def compute_cloud_terms(
    df: DataFrame,
    words: Column,
    stop_words: DataFrame,
    min_score: float = MIN_PHRASE_SCORE,
) -> DataFrame:
    """Return ``(term, frequency, score)`` for each word and phrase in an array column whose frequency is positive.

    Stop words and bigrams containing them are removed. A word ending in a single "s" is merged into its singular
    form if that also occurs. A bigram of two different terms is a phrase if its log-likelihood ratio exceeds
    ``min_score``; its count is then subtracted from both words. Single words have a null score. The input is
    scanned once, and all later steps run on the aggregated bigram counts.
    """
    word_arrays = df.select(words.alias("words"))
    bigrams = word_arrays.selectExpr(
        "inline(transform(words, (word, place) -> (word, get(words, place + 1) AS next)))"
    )
    bigram_counts = stage(bigrams.groupBy("word", "next").count())
    word_forms = stage(_normalize_plurals(bigram_counts, stop_words))
    unigram_counts = stage(
        word_forms.groupBy("term").agg(F.sum("count").alias("count"))
    )
    phrases = stage(
        _score_bigrams(bigram_counts, word_forms, unigram_counts).filter(
            F.col("score") > min_score
        )
    )

    deductions = phrases.selectExpr(
        "explode(array(first, second)) AS term", "-count AS count"
    )
    net_counts = (
        unigram_counts.union(deductions)
        .groupBy("term")
        .agg(F.sum("count").alias("frequency"))
        .filter("frequency > 0")
    )
    return union_by_name(
        net_counts,
        phrases.selectExpr(
            "concat(first, ' ', second) AS term", "count AS frequency", "score"
        ),
    )


def _normalize_plurals(bigram_counts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return ``(word, count, term)`` for each non-stop word, where ``term`` is its normalized form."""
    word_counts = bigram_counts.groupBy("word").agg(F.sum("count").alias("count"))
    filtered_counts = word_counts.join(
        stop_words.selectExpr("term AS word"), "word", "left_anti"
    )
    plural_to_singular = filtered_counts.filter("word NOT LIKE '%s'").selectExpr(
        "concat(word, 's') AS word", "word AS term"
    )
    return filtered_counts.join(plural_to_singular, "word", "left").withColumn(
        "term", F.coalesce("term", "word")
    )


def _score_bigrams(
    bigram_counts: DataFrame, word_forms: DataFrame, unigram_counts: DataFrame
) -> DataFrame:
    """Return ``(first, second, count, score)`` for each ordered pair of different terms."""
    term_lookup = (
        word_forms.drop("count")
        .join(unigram_counts, "term")
        .select("word", "term", "count")
    )
    for word_col, term_col in (("word", "first"), ("next", "second")):
        bigram_counts = join_skewed(
            bigram_counts,
            term_lookup.toDF(word_col, term_col, f"of_{term_col}"),
            word_col,
        )
    grouped = bigram_counts.filter("first != second").groupBy(
        "first", "second", "of_first", "of_second"
    )
    counts = grouped.agg(F.sum("count").alias("count")).withColumn(
        "total", unigram_counts.select(F.sum("count")).scalar()
    )
    score = log_likelihood_ratio(
        *map(F.col, ("count", "of_first", "of_second", "total"))
    )
    return counts.select("first", "second", "count", score.alias("score"))
