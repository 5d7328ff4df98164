"""Exact frequent phrase mining with the SON algorithm (Savasere, Omiecinski and Navathe, 1995).

A phrase that occurs ``support`` times in the corpus occurs at least ``support / shards`` times in some shard.
The first pass therefore mines each shard at that local support, and the second counts the union of the
resulting candidates over the whole corpus.

Support is an absolute count, so one shard per task would quickly reduce the local support to 1 and make every
phrase a candidate. The number of shards is therefore fixed, and each shard is hash-partitioned by phrase into
buckets that are mined in parallel. A small enough candidate union is broadcast as a Bloom filter. A larger one
stays partitioned by bucket and is joined with the phrases of each text block. Hash collisions only add a few
false positives to the second pass, which groups by the phrase text.

To limit skew, a text block emits only a few copies of any phrase, however common, among about a million
others. Buckets are streamed, so a task's memory scales with their distinct phrases rather than their total input.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursegauge import settings
from coursegauge.llm.corpus import stage
from coursegauge.llm.words import (
    Words,
    ngram_hashes,
    splitmix64,
    iter_row_blocks,
    utf8_buffers,
)

# Phrases never span these delimiters.
PHRASE_BREAKS = b".,;:!?\n\x0b\x0c\r"

_SEPARATORS = bytes.maketrans(
    PHRASE_BREAKS + b"\t", b" " * (len(PHRASE_BREAKS) + 1)
).lower()
_IS_BREAK = np.isin(np.arange(256), list(PHRASE_BREAKS))

_BLOCK_BYTES = 2 << 20
_TEXT_BYTES_PER_BUCKET = 2 << 20
_BUCKETS_PER_TASK = 8
_HASHES_AT_ONCE = 1 << 22
_BITMAP_BITS = 1 << 15
_FILTER_BITS_PER_KEY = 8

_BUCKETED_SCHEMA = "part bigint, bucket bigint, hashes array<int>"
_COUNTS_SCHEMA = "lang string, phrase string, count bigint"


@dataclass(frozen=True)
class MiningConfig:
    """Settings for frequent phrase mining. ``shards`` and ``filter_bits`` affect performance, not results."""

    support: int = 30
    max_words: int = 4
    shards: int = 5
    filter_bits: int = 1 << 27

    def __post_init__(self):
        if min(self.support, self.max_words, self.shards, self.filter_bits) < 1:
            raise ValueError(
                "Support, length, shards and filter size must all be positive"
            )

    @property
    def local_support(self) -> int:
        """The minimum support within a single shard."""
        return math.ceil(self.support / self.shards)


class _PhraseBlock:
    """A block of texts tokenized for phrase extraction. Words are split on spaces and tabs, with A-Z lowercased."""

    def __init__(self, block: pa.RecordBatch):
        texts = block["text"]
        self.words = Words(texts, _SEPARATORS)
        self.owners = self.words.owners()
        data, offsets = utf8_buffers(texts)
        breaks = np.flatnonzero(_IS_BREAK[data])
        # The Words buffer has a space before each text, so shift the break offsets to match.
        next_word_indices = np.searchsorted(
            self.words.starts, breaks + np.searchsorted(offsets, breaks, "right")
        )
        self._pieces = (
            np.bincount(next_word_indices, minlength=len(self.owners) + 1)[:-1].cumsum()
            + self.owners
        )
        self._hashes = splitmix64(
            self.words.hashes() + block["seed"].to_numpy().view(np.uint64)[self.owners]
        )

    def fits(self, length: int) -> np.ndarray:
        """Return a mask of the n-grams of ``length`` words that do not cross a phrase break or text boundary."""
        end_segments = self._pieces[length - 1 :]
        return self._pieces[: len(end_segments)] == end_segments

    def keys(self, length: int, starts: np.ndarray, buckets: int) -> np.ndarray:
        """Hash the phrases at ``starts`` to integer keys: a bucket id followed by 32 more hash bits."""
        return (
            splitmix64(ngram_hashes(self._hashes, length)[starts]) % (buckets << 32)
        ).view(np.int64)


def mine_frequent_phrases(
    texts: DataFrame, mining: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return a staged ``(lang, phrase, length, count)`` table of the phrases that meet the support in a language.

    ``texts`` must have non-null ``lang`` and ``text`` columns. Single words count as phrases, and overlapping
    occurrences are all counted. The empty phrase, of length 0, holds the language's total word count.
    """
    spark = texts.sparkSession
    texts = texts.select("lang", "text", F.xxhash64("lang").alias("seed"))
    (total_bytes,) = texts.agg(F.sum(F.octet_length("text"))).first()
    total_buckets = max(
        (total_bytes or 0) // _TEXT_BYTES_PER_BUCKET,
        _BUCKETS_PER_TASK * settings.shuffle_partitions(spark),
    )
    buckets = math.ceil(total_buckets / mining.shards)
    union = stage(find_locally_frequent(texts, buckets, mining).select("key"))
    fits_in_filter = union.count() * _FILTER_BITS_PER_KEY <= mining.filter_bits
    return (_count_by_filter if fits_in_filter else _count_by_join)(
        texts, union, buckets, mining
    )


def find_locally_frequent(
    texts: DataFrame, buckets: int, mining: MiningConfig
) -> DataFrame:
    """Return ``(shard, key)`` for phrases that meet a shard's local support. Requires ``text`` and ``seed`` columns."""

    def mine_bucket(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        (shard, bucket), hashes = group_key, _merge_with_max_copies(
            map(_hashes, batches), mining.local_support
        )
        keys = (bucket.as_py() << 32) + hashes[
            _exceeds_max_copies(hashes, mining.local_support - 1)
        ].astype(np.int64)
        yield pa.record_batch({"shard": pa.repeat(shard, len(keys)), "key": keys})

    sharded = texts.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(mining.shards)))
    bucketed = _bucket_phrases(sharded, buckets, mining.max_words, mining.local_support)
    return bucketed.groupBy("part", "bucket").applyInArrow(
        mine_bucket, "shard bigint, key bigint"
    )


def _bucket_phrases(
    texts: DataFrame, buckets: int, max_words: int, max_copies: int
) -> DataFrame:
    """Hash-partition the phrases of each ``part`` into buckets, returning ``(part, bucket, hashes)``.

    Each text block emits a phrase at most ``max_copies`` times per part, so frequent phrases do not skew buckets.
    """

    def bucket_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_row_blocks(batches, _BLOCK_BYTES):
            phrases, key_chunks = _PhraseBlock(block), []
            parts, row_part_indices = np.unique(
                block["part"].to_numpy(), return_inverse=True
            )
            key_offsets = row_part_indices * (buckets << 32)
            for length in range(1, max_words + 1):
                starts = np.flatnonzero(phrases.fits(length))
                key_chunks.append(
                    key_offsets[phrases.owners[starts]]
                    + phrases.keys(length, starts, buckets)
                )
            keys = _merge_with_max_copies(key_chunks, max_copies)
            bucket_starts = np.flatnonzero(~_exceeds_max_copies(keys >> 32, 1))
            part_indices, bucket_ids = np.divmod(keys[bucket_starts] >> 32, buckets)
            hashes = pa.ListArray.from_arrays(
                np.append(bucket_starts, len(keys)).astype(np.int32),
                keys.astype(np.int32),
            )
            yield pa.record_batch(
                {"part": parts[part_indices], "bucket": bucket_ids, "hashes": hashes}
            )

    return texts.select("text", "seed", "part").mapInArrow(
        bucket_batches, _BUCKETED_SCHEMA
    )


def _count_by_filter(
    texts: DataFrame, union: DataFrame, buckets: int, mining: MiningConfig
) -> DataFrame:
    """Run the second pass for a small candidate union by broadcasting it as a Bloom filter."""
    bitmaps = np.zeros(
        (math.ceil(mining.filter_bits / _BITMAP_BITS), _BITMAP_BITS // 8), np.uint8
    )
    for chunk_idx, bitmap in _bloom_filter(union, mining.filter_bits).collect():
        bitmaps[chunk_idx] = np.frombuffer(bitmap, np.uint8)
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(bitmaps.ravel())

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_candidate = partial(
            _bloom_might_contain, bitmap=broadcast_filter.value, bits=mining.filter_bits
        )
        for block in iter_row_blocks(batches, _BLOCK_BYTES):
            yield from _count_candidates(block, is_candidate, buckets, mining.max_words)

    frequent_counts = _frequent(
        texts.mapInArrow(count_batches, _COUNTS_SCHEMA), mining.support
    )
    broadcast_filter.destroy()
    return frequent_counts


def _count_by_join(
    texts: DataFrame, union: DataFrame, buckets: int, mining: MiningConfig
) -> DataFrame:
    """Run the second pass for a candidate union of any size by joining it with each block's phrases on bucket.

    The texts are staged with their block ids so that a retried task sees the same blocks.
    """

    def assign_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in enumerate(
            iter_row_blocks(batches, _BLOCK_BYTES),
            TaskContext.get().partitionId() << 32,
        ):
            yield block.append_column("part", pa.repeat(block_id, len(block)))

    def count_block(block: pa.Table, candidate_hashes: pa.Table) -> pa.Table:
        candidates = pa.array(_phrase_keys(candidate_hashes))
        batch = pa.record_batch(
            {name: block[name].combine_chunks() for name in block.column_names}
        )
        counts = _count_candidates(
            batch, partial(pc.is_in, value_set=candidates), buckets, mining.max_words
        )
        return pa.Table.from_batches(counts)

    with_block_ids = stage(
        texts.mapInArrow(assign_block_ids, f"{texts.schema.toDDL()}, part bigint")
    )
    block_candidates = stage(
        _filter_to_union(
            _bucket_phrases(with_block_ids, buckets, mining.max_words, 1), union
        )
    ).groupBy("part")
    return _frequent(
        with_block_ids.groupBy("part")
        .cogroup(block_candidates)
        .applyInArrow(count_block, _COUNTS_SCHEMA),
        mining.support,
    )


def _filter_to_union(dealt: DataFrame, union: DataFrame) -> DataFrame:
    """Filter the hashes of each bucketed row to those in the candidate union.

    This is a sort-merge join: each bucket's candidate keys sort first and are buffered, then its rows are streamed.
    """

    def merge_join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidate_keys = np.empty(0, np.int64)
        for batch in batches:
            if len(new_keys := batch["key"].drop_null()):
                candidate_keys = np.append(
                    candidate_keys[candidate_keys >> 32 == batch["bucket"][0].as_py()],
                    new_keys,
                )
            probe_rows = batch.filter(batch["key"].is_null())
            if len(candidate_keys) and len(probe_rows):
                keys = _phrase_keys(probe_rows)
                hits = np.flatnonzero(
                    candidate_keys.take(
                        np.searchsorted(candidate_keys, keys), mode="clip"
                    )
                    == keys
                )
                ends = np.cumsum(pc.list_value_length(probe_rows["hashes"]).to_numpy())
                offsets = np.searchsorted(hits, np.append(0, ends)).astype(np.int32)
                matched_hashes = pa.ListArray.from_arrays(
                    offsets, keys[hits].astype(np.int32)
                )
                yield probe_rows.select(["part", "bucket"]).append_column(
                    "hashes", matched_hashes
                ).filter(np.diff(offsets) > 0)

    combined = dealt.unionByName(
        union.withColumn("bucket", F.shiftright("key", 32)), allowMissingColumns=True
    )
    return (
        combined.repartition("bucket")
        .sortWithinPartitions("bucket", F.asc_nulls_last("key"))
        .mapInArrow(merge_join, _BUCKETED_SCHEMA)
    )


def _hashes(dealt: pa.RecordBatch | pa.Table) -> np.ndarray:
    return pc.list_flatten(dealt["hashes"]).to_numpy().view(np.uint32)


def _phrase_keys(dealt: pa.RecordBatch | pa.Table) -> np.ndarray:
    sizes = pc.list_value_length(dealt["hashes"]).to_numpy()
    return np.repeat(dealt["bucket"].to_numpy() << 32, sizes) + _hashes(dealt)


def _frequent(counts: DataFrame, support: int) -> DataFrame:
    totals = counts.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    length = F.regexp_count("phrase", F.lit("[^ ]+")).alias("length")
    return stage(
        totals.filter(F.col("count") >= support).select(
            "lang", "phrase", length, "count"
        )
    )


def _exceeds_max_copies(sorted_values: np.ndarray, max_copies: int) -> np.ndarray:
    """Return a mask of the sorted values that are preceded by at least ``max_copies`` equal values."""
    shifted = sorted_values[max_copies:]
    is_excess = np.zeros(len(sorted_values), bool)
    is_excess[max_copies:] = shifted == sorted_values[: len(shifted)]
    return is_excess


def _merge_with_max_copies(chunks: Iterable[np.ndarray], max_copies: int) -> np.ndarray:
    """Merge chunks into a sorted array with at most ``max_copies`` of each value, compacting to bound memory."""

    def compact(buffered: list[np.ndarray]) -> np.ndarray:
        sorted_values = np.sort(np.concatenate(buffered))
        return sorted_values[~_exceeds_max_copies(sorted_values, max_copies)]

    buffered, unsorted_count = [], 0
    for chunk in chunks:
        if unsorted_count > _HASHES_AT_ONCE:
            buffered, unsorted_count = [compact(buffered)], 0
        buffered.append(chunk)
        unsorted_count += len(chunk)
    return compact(buffered)


def _bloom_filter(candidates: DataFrame, bits: int) -> DataFrame:
    """Build a Bloom filter with two bits set per key, returned as ``(number, bitmap)`` chunks."""
    slots = candidates.selectExpr(
        f"explode(array(key % {bits}L, shiftright(key, 7) % {bits}L)) AS slot"
    )
    bit_positions = slots.selectExpr(
        f"slot DIV {_BITMAP_BITS} AS number", f"slot % {_BITMAP_BITS} AS bit"
    )
    return (
        bit_positions.repartition("number")
        .groupBy("number")
        .agg(F.bitmap_construct_agg("bit").alias("bitmap"))
    )


def _bloom_might_contain(keys: np.ndarray, bitmap: np.ndarray, bits: int) -> np.ndarray:
    slots = np.stack([keys, keys >> 7]) % bits
    return (bitmap[slots >> 3] >> (slots & 7) & 1).all(axis=0)


def _count_candidates(
    block: pa.RecordBatch,
    is_candidate: Callable[[np.ndarray], np.ndarray | pa.Array],
    buckets: int,
    max_words: int,
) -> Iterator[pa.RecordBatch]:
    """Count the candidates in a block, with Apriori pruning: a candidate's prefix and suffix must be candidates."""
    phrases = _PhraseBlock(block)
    languages = block["lang"].dictionary_encode()
    encoded_words = phrases.words.spellings().dictionary_encode()
    word_ids = encoded_words.indices.to_numpy()
    language_ids = languages.indices.to_numpy()[phrases.owners]

    def count_ngrams(starts: np.ndarray, length: int) -> pa.RecordBatch:
        columns = {"lang": language_ids[starts]} | {
            str(offset): word_ids[starts + offset] for offset in range(length)
        }
        grouped = (
            pa.table(columns)
            .group_by(list(columns), use_threads=False)
            .aggregate([([], "count_all")])
        )
        counts = {name: grouped[name].combine_chunks() for name in grouped.column_names}
        words = [
            encoded_words.dictionary.take(counts[str(offset)])
            for offset in range(length)
        ]
        phrase = (
            pc.binary_join_element_wise(*words, " ")
            if length
            else pa.repeat("", len(grouped))
        )
        return pa.record_batch(
            {
                "lang": languages.dictionary.take(counts["lang"]),
                "phrase": phrase,
                "count": counts["count_all"],
            }
        )

    yield count_ngrams(np.arange(len(word_ids)), 0)
    candidate_mask = np.ones(len(word_ids) + 1, bool)
    for length in range(1, max_words + 1):
        candidate_mask = candidate_mask[:-1] & candidate_mask[1:] & phrases.fits(length)
        starts = np.flatnonzero(candidate_mask)
        candidate_mask[starts] = is_candidate(phrases.keys(length, starts, buckets))
        yield count_ngrams(np.flatnonzero(candidate_mask), length)
