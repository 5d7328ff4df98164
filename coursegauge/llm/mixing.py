"""Mix sources to target weights by upsampling and downsampling their documents.

A source's sampling rate is its target divided by its size. Each document is emitted ``floor(rate)`` times,
plus once more if a uniform draw derived from the document's hash is below the rate's fractional part.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursegauge.llm.corpus import (
    WORD_PATTERN,
    document_key,
    join_group_aggregates,
    pack_row,
    stage,
    unpack_row,
)
from coursegauge.operators.balance import split_by_bloom_filter
from coursegauge.operators.ordering import with_rank


@dataclass(frozen=True)
class MixConfig:
    """Settings that control how much of each source is sampled.

    ``weights`` is either a mapping by source name, where unlisted sources get weight 0, or a sequence that is
    assigned round-robin to the sources in code point order, nulls last. A budget of ``scale`` times the
    corpus's word count is split among the sources by weight. Each target is capped at ``max_repeats`` times
    its source's size, and the excess is redistributed among the other sources.

    Each document has its own deterministic random draw, which does not change as the corpus grows. A source
    meets its target in expectation; the relative error shrinks with the square root of its document count.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_repeats: int = 3
    seed: int = 0


def plan_mix(
    documents: DataFrame,
    config: MixConfig,
    source_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``size`` in words, ``source_size``, ``target``, ``taken``, ``copies`` and ``rate``.

    ``taken`` is ``copies`` times ``size``. Null is treated as a regular source, and a null text has size 0.
    A source with no words or no weight has rate 0. Duplicate rows are counted and sampled independently.
    The result does not depend on row order, partitioning or other columns.
    """
    sizes = _compute_document_sizes(documents, source_col, id_col, text_col)
    plan = _with_copy_counts(sizes, sizes, config)
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        F.col("document.id").alias(id_col),
        "size",
        "source_size",
        "target",
        sampled_words,
        "copies",
        "rate",
    )


def mix_sources(
    documents: DataFrame,
    config: MixConfig,
    source_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Replicate each row according to :func:`plan_mix`, adding or overwriting a zero-based ``copy`` index column."""
    rows = pack_row(
        documents,
        document=document_key(id_col, text_col),
        source=_source_key(source_col),
    )
    plan = _with_copy_counts(
        rows, _compute_document_sizes(documents, source_col, id_col, text_col), config
    )
    exploded_copies = F.posexplode(
        F.array_repeat(F.lit(True), F.col("copies").cast("int"))
    )
    return unpack_row(plan.select("row", exploded_copies), {"copy": F.col("pos")})


def _source_key(source_col: str) -> Column:
    """Build a null-safe join key for the source that sorts nulls last."""
    return F.struct(
        F.col(source_col).isNull().alias("nameless"), F.col(source_col).alias("name")
    )


def _compute_document_sizes(
    documents: DataFrame, source_col: str, id_col: str, text_col: str
) -> DataFrame:
    word_count = F.regexp_count(
        F.coalesce(text_col, F.lit("")), F.lit(WORD_PATTERN)
    ).cast("bigint")
    sizes = documents.select(
        document_key(id_col, text_col), _source_key(source_col), word_count
    )
    return stage(sizes.toDF("document", "source", "size"))


def _with_copy_counts(
    rows: DataFrame, sizes: DataFrame, config: MixConfig
) -> DataFrame:
    uniform_draw = (
        F.shiftrightunsigned(
            F.xxhash64(F.lit(config.seed).cast("bigint"), "document", "twin"), 11
        )
        / 2.0**53
    )
    copies = F.floor("rate") + (uniform_draw < F.col("rate") - F.floor("rate")).cast(
        "bigint"
    )
    return join_group_aggregates(
        _with_duplicate_index(rows, sizes), _rates(sizes, config), "source"
    ).withColumn("copies", copies)


def _with_duplicate_index(rows: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add ``twin``, a 1-based row number per document. Only duplicates and Bloom filter false positives are shuffled."""
    first_index = F.lit(1).cast("bigint")
    duplicate_keys = stage(sizes.groupBy("document").count().filter("count > 1"))
    if duplicate_keys.isEmpty():
        return rows.withColumn("twin", first_index)
    candidates, unique_rows = split_by_bloom_filter(rows, duplicate_keys, "document")
    row_hash = F.xxhash64(F.struct(*rows.columns).cast("string"))
    with_sort_key = stage(
        candidates.withColumn(
            "order", F.struct(row_hash, F.monotonically_increasing_id())
        )
    )
    ranked = with_rank(with_sort_key, ["order"], ["document"], "twin").drop("order")
    return unique_rows.withColumn("twin", first_index).unionByName(ranked)


def _rates(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``(source, members, source_size, target, rate)`` per source; the number of sources is unbounded."""
    totals = sizes.groupBy("source").agg(
        F.count("*").alias("members"), F.sum("size").alias("source_size")
    )
    sources = stage(_with_weights(totals, config.weights))
    cap = F.col("source_size") * float(config.max_repeats)
    target = F.least(
        cap, F.col("weight") * _solve_words_per_weight(sources, cap, config.scale)
    )
    rate = F.zeroifnull(F.try_divide(target, "source_size"))
    return stage(sources.withColumns({"target": target, "rate": rate}).drop("weight"))


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    values = [
        float(value)
        for value in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("A mix needs weights, and none of them may be negative")
    if isinstance(weights, Mapping):
        weight_exprs = [
            F.when(F.col("source.name").eqNullSafe(name), float(weights[name]))
            for name in weights
        ]
        return sources.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0)))
    weight_index = ((F.col("rank") - 1) % len(values)).cast("int")
    return (
        with_rank(sources, ["source"])
        .withColumn("weight", F.lit(values)[weight_index])
        .drop("rank")
    )


def _solve_words_per_weight(sources: DataFrame, cap: Column, scale: float) -> float:
    """Find the level at which the targets ``min(cap, level * weight)`` sum to the budget or are all capped.

    Uses water-filling: each iteration runs one aggregation that holds the capped sources at their cap and
    redistributes the remaining budget.
    """
    level, has_weight = 0.0, F.col("weight") > 0
    while True:
        is_capped = has_weight & (cap <= level * F.col("weight"))
        remaining_budget = scale * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        (next_level,) = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()
        if next_level is None or next_level <= level * (1 + 1e-12):
            return level
        level = next_level
