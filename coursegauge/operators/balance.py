"""Balance load across tasks by salting skewed joins and tuning partition counts."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursegauge import settings
from coursegauge.sources.storage import stage

# A key outside the 4,096 most frequent holds less than 1/4,096 of the rows and needs no salting.
MAX_HOT_KEYS = 4096

_FILTER_BITS_PER_KEY = 32
_FILTER_PROBES = 6

_MIN_SCAN_SPLIT_BYTES = 4 << 20
_MIN_PARTITION_BYTES = 64 << 10


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is derived from the input file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within Spark's auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def stage_if_shuffled(df: DataFrame) -> DataFrame:
    """Stage the DataFrame if computing it requires a shuffle, so that it is cheap to read again."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return (
        stage(df) if re.search(r"(?m)^[ :+-]*(Aggregate|Join|Window)\b", plan) else df
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across idle cores before expensive text processing. Large scans are unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    num_partitions = min(num_cores, size_bytes // _MIN_PARTITION_BYTES)
    return (
        df.repartition(num_partitions)
        if num_partitions > 2 * (size_bytes // _MIN_SCAN_SPLIT_BYTES) + 1
        else df
    )


def compact_partitions(df: DataFrame) -> DataFrame:
    """Coalesce a DataFrame derived from small inputs to avoid writing many small files.

    Keeps at least one partition per core and one per few megabytes of input, so large results are unchanged.
    Skips plans that call Python, because a coalesced task would hold the buffers of all its partitions. Also skips
    plans with an explode or window after the last aggregate, because input size is a poor estimate of that work.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    plan_text = plan.toString()
    if re.search("EvalPython|InArrow", plan_text) or re.search(
        "(Generate|Window) ", plan_text.partition("Aggregate [")[0]
    ):
        return df
    leaves = plan.collectLeaves()
    input_bytes = sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        input_bytes // _MIN_SCAN_SPLIT_BYTES,
    )
    return (
        df.coalesce(num_partitions)
        if num_partitions < settings.shuffle_partitions(df.sparkSession)
        else df
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], limit: int | None = None
) -> DataFrame | None:
    """Return the keys with more than ``limit`` rows, with their number of salt buckets in ``_lanes``.

    ``limit`` defaults to the configured rows per task. Returns None if there are no hot keys.
    The result has at most :data:`MAX_HOT_KEYS` rows.
    """
    counts_df = (
        df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count("*").alias("_rows"))
    )
    return find_hot_keys_from_counts(counts_df, keys, "_rows", limit)


def find_hot_keys_from_counts(
    df: DataFrame, keys: Sequence[str], count_col: str, limit: int | None = None
) -> DataFrame | None:
    """Like :func:`find_hot_keys`, but use the precomputed per-key row counts in ``count_col``."""
    spark = df.sparkSession
    limit = limit or settings.rows_per_task(spark)
    top_keys_df = (
        df.filter(F.col(count_col) > limit)
        .orderBy(F.desc(count_col))
        .limit(MAX_HOT_KEYS)
    )
    num_buckets = F.least(
        F.ceil(F.col(count_col) / limit), F.lit(4 * settings.shuffle_partitions(spark))
    )
    hot_keys = top_keys_df.select(*keys, num_buckets.alias("_lanes")).toArrow()
    return spark.createDataFrame(hot_keys) if hot_keys.num_rows else None


def join_skewed(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join where ``df`` may be heavily skewed on the join key.

    A lookup within the broadcast threshold uses a plain join, which Spark runs without a shuffle.
    A larger one uses :func:`join_salted`. Adaptive query execution is not sufficient here, because
    it does not split a join that follows or feeds an aggregate on the same key.
    Detecting hot keys costs one extra pass over the key columns.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df):
        return df.join(lookup_df, keys, how)
    df = stage_if_shuffled(df)
    return join_salted(df, lookup_df, keys, find_hot_keys(df, keys), how)


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    hot_keys_df: DataFrame | None,
    how: str = "inner",
) -> DataFrame:
    """Join by salting the keys from :func:`find_hot_keys` and replicating their lookup rows to every salt bucket."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would repeat the unmatched lookup rows once per lane"
        )
    keeps_unmatched = how in ("left", "left_anti")
    if hot_keys_df is None and not keeps_unmatched:
        return df.join(lookup_df, keys, how)

    # Hashing the partition id spreads exact duplicates. Unlike a random salt, it is stable across task retries.
    salt = F.xxhash64(
        F.spark_partition_id(),
        *[name for name, dtype in df.dtypes if "map<" not in dtype],
    )
    first_bucket = F.lit(0).cast("bigint")
    num_buckets = F.lit(1).cast("bigint")
    if hot_keys_df is not None:
        df, lookup_df = (
            side.join(F.broadcast(hot_keys_df), keys, "left")
            for side in (df, lookup_df)
        )
        num_buckets = F.coalesce("_lanes", num_buckets)

    # Salt null keys too: they never match, but they can be numerous and may have to stay in the result.
    has_null_key = F.expr(" OR ".join(f"`{key}` IS NULL" for key in keys))
    bucket = (
        F.when(has_null_key, salt)
        .when(num_buckets > 1, F.pmod(salt, num_buckets))
        .otherwise(first_bucket)
    )
    salted_df = df.withColumn("_lane", bucket).drop("_lanes")
    replicated_df = lookup_df.withColumn(
        "_lane", F.explode(F.sequence(first_bucket, num_buckets - 1))
    ).drop("_lanes")
    return salted_df.join(replicated_df, [*keys, "_lane"], how).drop("_lane")


def join_many_to_many(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Perform an inner equi-join where either side may be heavily skewed on the join key.

    Salts ``right`` for the keys that are hot on that side, and ``left`` for all other keys.
    """
    hot_keys_df = find_hot_keys(right, [key])
    if hot_keys_df is None:
        return join_skewed(left, right, key)

    def filter_by_hot_keys(df: DataFrame, how: str) -> DataFrame:
        return df.join(F.broadcast(hot_keys_df), key, how)

    hot_df = join_salted(
        filter_by_hot_keys(right, "left_semi"),
        filter_by_hot_keys(left, "left_semi"),
        [key],
        hot_keys_df,
    )
    return join_skewed(
        filter_by_hot_keys(left, "left_anti"),
        filter_by_hot_keys(right, "left_anti"),
        key,
    ).unionByName(hot_df)


def drop_duplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate the rows of a wide table in which few values of ``key`` repeat.

    Duplicate keys are found from the key column alone, and only their rows are shuffled. If there are too many
    such keys to broadcast, :func:`split_by_bloom_filter` selects their rows, along with a few false positives.
    """
    duplicate_keys_df = stage(
        df.groupBy(key).agg(F.count("*").alias("_rows")).filter("_rows > 1").select(key)
    )
    if fits_broadcast(duplicate_keys_df):
        broadcast_df = F.broadcast(duplicate_keys_df.toDF("_repeated"))
        condition = F.col(key).eqNullSafe(F.col("_repeated"))
        candidates_df, unique_df = (
            df.join(broadcast_df, condition, how) for how in ("left_semi", "left_anti")
        )
    else:
        candidates_df, unique_df = split_by_bloom_filter(df, duplicate_keys_df, key)
    return unique_df.union(candidates_df.distinct())


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in the materialised ``keys_df`` and the rest.

    The keys are broadcast as a blocked Bloom filter (Putze et al., 2007): each sets six bits of one 64-bit word.
    At 32 bits per key, the false positive rate is about one in 2,000. It rises once the filter reaches its size
    limit: one in 200 at 16 bits per key, and one in 25 at 8. There are no false negatives, even for null keys.
    """
    num_words = max(
        min(
            keys_df.count() * _FILTER_BITS_PER_KEY,
            settings.filter_bits(df.sparkSession),
        )
        // 64,
        1,
    )
    word_index = F.expr(f"pmod(xxhash64(`{key}`), {num_words}L)").alias("_word")
    probes = (
        f"shiftleft(1L, int(shiftright(xxhash64(`{key}`, 1), {6 * n}) & 63))"
        for n in range(_FILTER_PROBES)
    )
    mask = F.expr(" | ".join(probes))
    bloom_df = keys_df.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
    probed_df = df.select("*", word_index).join(F.broadcast(bloom_df), "_word", "left")
    might_contain = mask.bitwiseAND(F.bitwise_not(F.zeroifnull("_bits"))) == 0
    return probed_df.filter(might_contain).select(*df.columns), probed_df.filter(
        ~might_contain
    ).select(*df.columns)


def explode_range(df: DataFrame, end_col: str, output_col: str) -> DataFrame:
    """Repeat each row with ``output_col`` running from 1 to ``end_col``, dropping rows where that is below 1.

    Long ranges are split into blocks that separate tasks expand.
    """
    spark = df.sparkSession
    step = settings.rows_per_task(spark)
    blocks_df = df.filter(F.col(end_col) >= 1).withColumn(
        "_from", F.expr(f"explode(sequence(1L, {end_col}, {step}L))")
    )
    shuffled_df = blocks_df.repartition(
        settings.shuffle_partitions(spark), *blocks_df.columns
    )
    return shuffled_df.withColumn(
        output_col,
        F.expr(f"explode(sequence(_from, least(_from + {step - 1}, {end_col})))"),
    ).drop("_from")
