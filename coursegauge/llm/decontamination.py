"""Benchmark decontamination: find documents that contain an exact or approximate match of a benchmark item.

An item-sized sliding window starts at every word of a document. Windows and items are embedded by random
walks and hashed on sampled steps (see :mod:`coursegauge.llm.cgk`), and collisions are verified by exact edit
distance. The search never shuffles the corpus: the benchmark is broadcast in blocks of bounded size.

An edit destroys at most two of an item's bigrams (Ukkonen, 1992). A window that shares too few bigrams with
the benchmark therefore cannot be within any item's edit budget, and is filtered out before embedding.

The cost of embedding every window is quadratic in the window length. Items longer than 512 words are therefore
split into equal passages, at least one of which must match within the same edit ratio. Verification always
uses the whole item.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursegauge.llm.cgk import WalkTables, find_best_match
from coursegauge.llm.corpus import (
    document_key,
    pack_row,
    stage,
    unpack_row,
    sanitize_text,
)
from coursegauge.llm.words import (
    Words,
    ngram_hashes,
    iter_row_blocks,
    expand_runs,
    utf8_buffers,
)
from coursegauge.operators.keyed import union_by_name
from coursegauge.operators.ordering import with_running_totals

# Scripts written without spaces, their punctuation, and the lowest UTF-8 lead byte of any of
# these characters.
_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)
_WIDE_PUNCTUATION = (
    r"[\x{3000}-\x{3003}\x{3008}-\x{301F}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}]"
)
_UNSPACED_MIN_LEAD_BYTE = 0xE0

_MAX_WINDOW_WORDS = 512
_SIZE_CLASS_RATIO = 1.25
_CLASS_MASK_BITS = 16
_BIGRAM_HASH_BITS = 23
_SEARCH_BYTES = 4 << 20
_INDEX_BYTES_PER_ITEM = 200

_MATCH_METRICS = ("edits", "end_word", "item_words")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    max_edit_share: float = 0.2,
    recall: float = 0.99,
    block_bytes: int = 4 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``quotes``, the benchmark items matched in each row, and ``contaminated``, true if there are any.

    ``benchmark`` has ``item_id`` and ``text`` columns. Case and punctuation are ignored, and in scripts without
    spaces each character is a word. A document matches an item of any length if the word-level edit distance
    between one of its spans and the whole item is at most ``max_edit_share`` of the item's length. Exact matches
    are always found, and matches that use the full edit budget are found with probability at least ``recall``.
    Nothing over the budget is reported. Items without words never match.

    Each entry in ``quotes`` has ``item_id``, the ``edits`` and ``end_word`` (exclusive) of the closest match
    (the earliest on a tie), and ``item_words``, which can be used to filter out trivial items. Entries are sorted
    by item, and duplicate items are reported once. Null and empty texts have no matches, and an empty benchmark
    matches nothing. At most ``block_bytes`` of the benchmark are indexed at a time. With multiple blocks, a single
    corpus scan prefilters the texts that could match any block, and only those are searched block by block.
    Existing ``quotes`` and ``contaminated`` columns are overwritten.
    """
    if not (0 <= max_edit_share <= 0.33 and 0 < recall < 1):
        raise ValueError("Needs 0 <= max_edit_share <= 0.33 and 0 < recall < 1")
    texts = documents.select(
        document_key(id_col, text_col).alias("document"),
        sanitize_text(text_col).alias("text"),
    )
    benchmark_blocks = list(_split_benchmark(benchmark, block_bytes))
    candidates = (
        texts
        if len(benchmark_blocks) == 1
        else _prefilter_texts(texts, benchmark_blocks, max_edit_share)
    )
    block_matches = [
        _search(candidates, items, max_edit_share, recall) for items in benchmark_blocks
    ]
    best_matches = (
        union_by_name(*block_matches)
        .groupBy("document", "item_id")
        .agg(F.min(F.struct(*_MATCH_METRICS)).alias("best"))
    )
    sorted_matches = F.sort_array(F.collect_list(F.struct("item_id", "best.*")))
    document_matches = best_matches.groupBy("document").agg(
        sorted_matches.alias("quotes")
    )
    joined = pack_row(documents, document=document_key(id_col, text_col)).join(
        document_matches, "document", "left"
    )
    return unpack_row(
        joined,
        {
            "contaminated": F.col("quotes").isNotNull(),
            "quotes": F.coalesce("quotes", F.array()),
        },
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    **options: float,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags with these options, leaving the rest unchanged."""
    packed = pack_row(documents, doc_id=F.col(id_col), text=F.col(text_col))
    return unpack_row(
        find_contamination(packed, benchmark, **options).filter("NOT contaminated")
    )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> Iterator[DataFrame]:
    """Split the benchmark into one or more blocks, each exceeding ``block_bytes`` by at most one item."""
    items = benchmark.select("item_id", sanitize_text("text").alias("text")).distinct()
    with_total_bytes = with_running_totals(
        items,
        ["item_id", "text"],
        {"filled": F.octet_length("text") + _INDEX_BYTES_PER_ITEM},
    )
    with_block_ids = stage(
        with_total_bytes.withColumn("block", F.floor(F.col("filled") / block_bytes))
    )
    for (block_id,) in with_block_ids.select("block").distinct().collect() or [(0,)]:
        yield with_block_ids.filter(F.col("block") == block_id).select(
            "item_id", "text"
        )


def _tokenize(texts: pa.Array) -> Words:
    if utf8_buffers(texts)[0].max(initial=0) >= _UNSPACED_MIN_LEAD_BYTE:
        texts = pc.replace_substring_regex(
            texts, f"({_UNSPACED_SCRIPTS})|{_WIDE_PUNCTUATION}", r" \1 "
        )
    return Words.bare(texts)


def _edit_budget(length: int, max_edit_share: float) -> int:
    return int(length * max_edit_share + 1e-9)


def _ngram_slots(word_hashes: np.ndarray, n: int) -> np.ndarray:
    return (ngram_hashes(word_hashes, n) >> (64 - _BIGRAM_HASH_BITS)).view(np.int64)


@dataclass
class _WindowPrefilter:
    """An n-gram count filter that selects the candidate windows to embed for each passage size class.

    ``marks`` maps each hashed n-gram to a bitmask of the size classes that contain it. ``rules`` maps each size
    class to ``(n, min_hits, max_span)``: a match must contain at least ``min_hits`` of the class's n-grams within
    ``max_span`` words. Single-word passages use unigrams, and all others use bigrams.
    """

    marks: np.ndarray = field(
        default_factory=lambda: np.zeros(1 << _BIGRAM_HASH_BITS, np.uint16)
    )
    rules: dict[int, tuple[int, int, int]] = field(default_factory=dict)

    def add(self, size: int, passages: list[np.ndarray], max_edit_share: float) -> None:
        """Index passages of one size class so that their matches pass the filter."""
        for passage in passages:
            length = len(passage)
            budget = _edit_budget(len(passage), max_edit_share)
            n, min_hits, max_span = self.rules.get(size, (min(length, 2), length, 0))
            self.rules[size] = (
                n,
                min(min_hits, length - n + 1 - n * budget),
                max(max_span, length + budget),
            )
            self.marks[_ngram_slots(passage, n)] |= 1 << size % _CLASS_MASK_BITS

    def windows(
        self, word_hashes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each size class with the start positions and text indices of windows that have enough n-gram hits."""
        hits_by_n = {}
        for size, (n, min_hits, max_span) in self.rules.items():
            if n not in hits_by_n:
                class_masks = self.marks[_ngram_slots(word_hashes, n)]
                hits_by_n[n] = np.flatnonzero(class_masks), class_masks[class_masks > 0]
            positions, class_masks = hits_by_n[n]
            hits = positions[class_masks & (1 << size % _CLASS_MASK_BITS) > 0]
            first = hits[: max(len(hits) - min_hits + 1, 0)]
            last = hits[min_hits - 1 :] + n - 1
            first, last = first[last - first < max_span], last[last - first < max_span]
            text_indices = np.searchsorted(bounds, last, "right") - 1
            min_starts = np.maximum(last - max_span + 1, bounds[text_indices])
            min_starts[1:] = np.maximum(min_starts[1:], first[:-1] + 1)
            run_indices, offsets = expand_runs(np.maximum(first - min_starts + 1, 0))
            yield size, min_starts[run_indices] + offsets, text_indices[run_indices]


def _load_benchmark_block(
    items: DataFrame,
) -> tuple[pa.Array, list[np.ndarray], dict[int, dict]]:
    """Collect a block's item ids, word hashes, and passages keyed by size class and then ``(item, word offset)``."""
    block = items.toArrow()
    size_classes = defaultdict(dict)
    words = _tokenize(block["text"].combine_chunks())
    item_hashes = np.split(words.hashes(), words.bounds[1:-1])
    for item_idx in np.flatnonzero(words.counts).tolist():
        length = len(item_hashes[item_idx])
        for positions in np.array_split(
            np.arange(length), math.ceil(length / _MAX_WINDOW_WORDS)
        ):
            size_classes[int(math.log(len(positions), _SIZE_CLASS_RATIO))][
                item_idx, positions[0]
            ] = item_hashes[item_idx][positions]
    return block["item_id"].combine_chunks(), item_hashes, size_classes


def _prefilter_texts(
    texts: DataFrame, benchmark_blocks: list[DataFrame], max_edit_share: float
) -> DataFrame:
    """Stage the texts that have a candidate window, using a single prefilter built from the whole benchmark."""
    prefilter = _WindowPrefilter()
    for items in benchmark_blocks:
        for size, passages in _load_benchmark_block(items)[2].items():
            prefilter.add(size, list(passages.values()), max_edit_share)
    broadcast_prefilter = texts.sparkSession.sparkContext.broadcast(vars(prefilter))

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_row_blocks(batches, _SEARCH_BYTES):
            words = _tokenize(block["text"])
            is_candidate = np.zeros(len(block), bool)
            for _, _, text_indices in _WindowPrefilter(
                **broadcast_prefilter.value
            ).windows(words.hashes(), words.bounds):
                is_candidate[text_indices] = True
            yield block.filter(is_candidate)

    candidates = stage(texts.mapInArrow(filter_batches, texts.schema))
    broadcast_prefilter.destroy()
    return candidates


def _search(
    texts: DataFrame, items: DataFrame, max_edit_share: float, recall: float
) -> DataFrame:
    """Return ``(document, item_id, edits, end_word, item_words)`` for the matches against one benchmark block."""
    (item_ids, item_hashes, size_classes), prefilter, tables = (
        _load_benchmark_block(items),
        _WindowPrefilter(),
        {},
    )
    for size, passages_by_origin in size_classes.items():
        passages = list(passages_by_origin.values())
        prefilter.add(size, passages, max_edit_share)
        max_edits = _edit_budget(max(map(len, passages)), max_edit_share)
        tables[size] = (
            list(passages_by_origin),
            vars(WalkTables.of(passages, max_edits, recall)),
        )
    broadcast_index = texts.sparkSession.sparkContext.broadcast(
        (item_ids, item_hashes, vars(prefilter), tables)
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, item_hashes, prefilter_fields, tables = broadcast_index.value
        for block in iter_row_blocks(batches, _SEARCH_BYTES):
            if matches := list(
                _find_verified_matches(
                    _tokenize(block["text"]),
                    item_hashes,
                    _WindowPrefilter(**prefilter_fields),
                    tables,
                    max_edit_share,
                )
            ):
                text_indices, item_indices, *metrics = np.array(matches).T
                keys = {
                    "document": block["document"].take(text_indices),
                    "item_id": item_ids.take(item_indices),
                }
                yield pa.record_batch(
                    keys | dict(zip(_MATCH_METRICS, metrics, strict=True))
                )

    schema = texts.select("document").schema.add(items.schema["item_id"])
    for name in _MATCH_METRICS:
        schema.add(name, "long")
    matches_df = stage(texts.mapInArrow(search_batches, schema))
    broadcast_index.destroy()
    return matches_df


def _find_verified_matches(
    words: Words,
    items: list[np.ndarray],
    prefilter: _WindowPrefilter,
    tables: dict[int, tuple],
    max_edit_share: float,
) -> Iterator[tuple[int, ...]]:
    """Yield ``(text_idx, item_idx, edits, end, length)`` where a whole item matches within budget near a collision."""
    word_hashes = words.hashes()
    bounds = words.bounds
    candidate_starts = defaultdict(list)
    for size, starts, text_indices in prefilter.windows(word_hashes, bounds):
        origins, table_fields = tables[size]
        for passage_idx, start in WalkTables(**table_fields).collisions(
            word_hashes, starts, bounds[text_indices + 1]
        ):
            item_idx, offset = origins[passage_idx]
            candidate_starts[
                np.searchsorted(bounds, start, "right") - 1, item_idx
            ].append(start - offset)

    for (text_idx, item_idx), positions in candidate_starts.items():
        starts = np.unique(positions)
        length = len(items[item_idx])
        budget = _edit_budget(length, max_edit_share)
        # Neighbouring windows collide with the same item, so verify each cluster of them once.
        for cluster in np.split(
            starts, np.flatnonzero(np.diff(starts) > 2 * length) + 1
        ):
            span_start = max(cluster[0] - length - budget, bounds[text_idx])
            span = word_hashes[
                span_start : min(
                    cluster[-1] + 2 * (length + budget), bounds[text_idx + 1]
                )
            ]
            if len(span) >= length - budget:
                edits, end = find_best_match(items[item_idx].tolist(), span.tolist())
                if edits <= budget:
                    yield text_idx, item_idx, edits, span_start - bounds[
                        text_idx
                    ] + end, length
