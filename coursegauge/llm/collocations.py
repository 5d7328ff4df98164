"""Collocation mining: score each phrase by the minimum Dice coefficient over its two-way splits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursegauge.llm.corpus import join_group_aggregates, stage, sanitize_text
from coursegauge.llm.frequent_phrases import MiningConfig, mine_frequent_phrases
from coursegauge.operators.balance import join_skewed
from coursegauge.operators.ordering import with_rank

UNDETERMINED_LANGUAGE = "und"

_SCORE_SCALE = 1_000_000


def mine_collocations(
    documents: DataFrame,
    mining: MiningConfig = MiningConfig(),
    top: int | None = 2000,
    subsumption_percent: int = 80,
    language_col: str = "lang",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(lang, rank, phrase, a, l, r, n, score)`` for the ``top`` phrases per language, or all if ``None``.

    Texts are lowercased (A-Z only), segmented at ``.,;:!?`` and line breaks, and tokenized on spaces and
    tabs. A phrase of two or more words is a candidate if its count ``a`` meets the minimum support. Each
    two-way split gives parts with counts ``l`` and ``r``, and scores ``2a / (l + r)`` in integer millionths.
    The lowest-scoring split is used, with ties going to the earliest. A candidate is dropped if a longer
    candidate containing it has at least ``subsumption_percent`` percent of its count. ``n`` is the language's
    total word count. Phrases are ranked by descending score, then descending ``a``, then UTF-8 byte order.
    All counts are exact, and the arithmetic cannot overflow.

    A null language is treated as ``und``. Null and empty texts are ignored, long texts are not truncated, and
    rows are not deduplicated. Other columns are not read. The result is empty if the input is empty or has no
    frequent phrases.
    """
    language = sanitize_text(
        F.coalesce(F.col(language_col).cast("string"), F.lit(UNDETERMINED_LANGUAGE))
    )
    counts = mine_frequent_phrases(
        documents.select(language.alias("lang"), sanitize_text(text_col).alias("text")),
        mining,
    )
    scored = _score_weakest_splits(
        _drop_subsumed_phrases(counts.filter("length >= 2"), subsumption_percent),
        counts,
    )

    # Phrases may be skewed toward one language, so rank globally over sorted ranges, then offset by each language's first rank.
    globally_ranked = stage(
        with_rank(
            stage(scored),
            ["lang", F.desc("score"), F.desc("a"), "phrase"],
            name="place",
        )
    )
    word_totals = counts.filter("length = 0").select("lang", F.col("count").alias("n"))
    language_stats = globally_ranked.groupBy("lang").agg(
        F.min("place").alias("first"), F.count("*").alias("members")
    )
    ranked = join_group_aggregates(
        globally_ranked, stage(language_stats.join(word_totals, "lang")), "lang"
    )
    ranked = ranked.selectExpr(
        "lang", "place - first + 1 AS rank", "phrase", "a", "l", "r", "n", "score"
    )
    return ranked if top is None else ranked.filter(F.col("rank") <= top)


def _drop_subsumed_phrases(
    candidates: DataFrame, subsumption_percent: int
) -> DataFrame:
    """Drop candidates subsumed by a longer one. Counts never grow with length, so one-word extensions suffice."""
    subphrase_exprs = "substring_index(phrase, ' ', length - 1), substring_index(phrase, ' ', 1 - length)"
    subphrases = candidates.filter("length > 2").selectExpr(
        "lang", f"explode(array({subphrase_exprs})) AS phrase", "count"
    )
    max_extension_counts = subphrases.groupBy("lang", "phrase").agg(
        F.max("count").alias("longer")
    )
    not_subsumed = f"longer IS NULL OR 100BD * longer < {subsumption_percent}BD * count"
    return (
        candidates.join(max_extension_counts, ["lang", "phrase"], "left")
        .filter(not_subsumed)
        .drop("longer")
    )


def _score_weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Return ``(lang, phrase, a, score, l, r)`` for each candidate's lowest-scoring split.

    The joins are skew-aware because one common word may begin or end a large share of the candidates.
    """
    splits = candidates.selectExpr(
        "lang",
        "phrase",
        "length",
        "count AS a",
        "explode(sequence(1, length - 1)) AS cut",
    )
    for count_col, word_count_expr in (("l", "cut"), ("r", "cut - length")):
        part_counts = counts.select("lang", "phrase", "count").toDF(
            "lang", "part", count_col
        )
        splits = splits.withColumn(
            "part", F.expr(f"substring_index(phrase, ' ', {word_count_expr})")
        )
        splits = join_skewed(splits, part_counts, ["lang", "part"]).drop("part")
    scored = splits.withColumn(
        "score", F.expr(f"({2 * _SCORE_SCALE}BD * a) DIV (1BD * l + r)")
    )
    weakest = scored.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("weakest")
    )
    return weakest.select(
        "lang", "phrase", "a", "weakest.score", "weakest.l", "weakest.r"
    )
