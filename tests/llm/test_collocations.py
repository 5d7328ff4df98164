"""Test phrase mining against brute-force phrase counts computed in Python."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursegauge.llm import frequent_phrases
from coursegauge.llm.collocations import _score_weakest_splits, mine_collocations
from coursegauge.llm.frequent_phrases import MiningConfig, find_locally_frequent
from tests.comparison import collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_random_text,
    table,
    add_conflicting_columns,
)
from tests.session_settings import configured

SCHEMA = "lang string, text string"


def count_phrases(texts: list[str | None]) -> Counter:
    counts = Counter()
    for text in texts:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            tokens = re.findall(rb"[^\x20\x09]+", segment)
            counts.update(
                tuple(tokens[start : start + size])
                for size in (1, 2, 3, 4)
                for start in range(len(tokens) - size + 1)
            )
    return counts


def reference_collocations(
    rows: list[tuple], min_support: int, top_k: int | None
) -> list[tuple]:
    texts_by_language, result = defaultdict(list), []
    for language, text in rows:
        texts_by_language["und" if language is None else language].append(text)
    for language, texts in sorted(texts_by_language.items()):
        counts = count_phrases(texts)
        total_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        candidates = {
            phrase
            for phrase, count in counts.items()
            if len(phrase) > 1 and count >= min_support
        }
        subsumed = {
            longer_phrase[start : start + size]
            for longer_phrase in candidates
            for size in range(2, len(longer_phrase))
            for start in range(len(longer_phrase) - size + 1)
            if 100 * counts[longer_phrase]
            >= 80 * counts[longer_phrase[start : start + size]]
        }
        scored = []
        for phrase in candidates - subsumed:
            split_counts = [
                (counts[phrase[:split]], counts[phrase[split:]])
                for split in range(1, len(phrase))
            ]
            score, split = min(
                (2_000_000 * counts[phrase] // sum(pair), split)
                for split, pair in enumerate(split_counts)
            )
            scored.append(
                (-score, -counts[phrase], b" ".join(phrase), *split_counts[split])
            )
        for rank, (score, neg_count, phrase, left_count, right_count) in enumerate(
            sorted(scored)[:top_k], 1
        ):
            result.append(
                (
                    language,
                    rank,
                    phrase.decode(),
                    -neg_count,
                    left_count,
                    right_count,
                    total_words,
                    -score,
                )
            )
    return result


def make_edge_case_corpus() -> list[tuple]:
    rng = random.Random(13)
    fragments = [
        "a ",
        "A\t",
        "b ",
        "É ",
        "é  ",
        "😀 ",
        "\uffff ",
        "New York ",
        "c d ",
        ". ",
        ",",
        "\r",
        "\x0b",
        "?",
    ]
    languages = ["en", "und", None, ""]
    rows = [
        (rng.choice(languages), "".join(rng.choices(fragments, k=40)))
        for _ in range(200)
    ]
    rows += [(None, text) for text in EDGE_CASE_TEXTS] * 4 + [
        ("xx", "ha " * 9),
        ("yy", "only once"),
    ]
    return rows + [
        (
            "en",
            f"{generate_random_text(1, 150_000)}.{'at the very end!' * 4}{'once too rare!' * 3}",
        )
    ]


@pytest.mark.parametrize("shards, bits, top", [(1, 1 << 20, None), (9, 64, 25)])
def test_edge_cases_match_reference_regardless_of_shard_count_and_filter_size(
    spark, shards, bits, top
):
    documents_df = add_conflicting_columns(
        create_df(spark, make_edge_case_corpus(), SCHEMA)
    ).withColumn("phrase", F.lit("stale"))
    result_df = mine_collocations(
        documents_df, MiningConfig(support=4, shards=shards, filter_bits=bits), top
    )
    assert collect_sorted_tuples(result_df) == reference_collocations(
        make_edge_case_corpus(), 4, top
    )


def test_prunes_rare_phrases_from_second_pass_when_candidates_are_too_large_to_broadcast(
    spark, monkeypatch
):
    rows = [("en", f"red fox {n}a {n}b") for n in range(40)] + [
        ("en", f"{n}c {n}d") for n in range(40)
    ]
    counted_phrases = set()
    original_frequent = frequent_phrases._frequent

    def frequent_spy(counts, support):
        counted_phrases.update(
            phrase for (phrase,) in collect_sorted_tuples(counts.select("phrase"))
        )
        return original_frequent(counts, support)

    monkeypatch.setattr(frequent_phrases, "_frequent", frequent_spy)
    monkeypatch.delattr(frequent_phrases, "_bloom_filter")
    result_df = mine_collocations(
        create_df(spark, rows, SCHEMA), MiningConfig(filter_bits=1)
    )
    assert collect_sorted_tuples(result_df) == reference_collocations(rows, 30, 2000)
    assert counted_phrases == {"", "red", "fox", "red fox"}


def test_skew_handling_for_words_and_languages_does_not_change_result(
    spark, large_scale
):
    result_df = mine_collocations(
        create_df(spark, make_edge_case_corpus(), SCHEMA),
        MiningConfig(support=4, shards=2),
        top=60,
    )
    assert collect_sorted_tuples(result_df) == reference_collocations(
        make_edge_case_corpus(), 4, 60
    )


def test_each_shard_yields_exactly_its_locally_frequent_phrases(spark):
    rng = random.Random(5)
    config = MiningConfig(support=10, shards=3)
    vocabulary = generate_random_text(5, 12).split()
    rows = [(0, " ".join(rng.choices(vocabulary, k=50))) for _ in range(90)]
    texts_df = create_df(spark, rows, "seed bigint, text string")
    sharded_texts = collect_sorted_tuples(
        texts_df.select(F.pmod(F.xxhash64("text"), F.lit(3)), "text")
    )
    counts_by_shard = {
        shard: count_phrases(
            [text for text_shard, text in sharded_texts if text_shard == shard]
        )
        for shard in range(3)
    }
    actual = Counter(
        shard
        for shard, _ in collect_sorted_tuples(
            find_locally_frequent(texts_df, 7, config)
        )
    )
    assert actual == {
        shard: sum(count >= 4 for count in counts.values())
        for shard, counts in counts_by_shard.items()
    }


def test_buckets_spanning_multiple_arrow_batches_match_reference(spark):
    rows = make_edge_case_corpus()[:-1]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        result_df = mine_collocations(
            create_df(spark, rows, SCHEMA),
            MiningConfig(support=4, shards=2, filter_bits=1),
            None,
        )
    assert collect_sorted_tuples(result_df) == reference_collocations(rows, 4, None)


def test_bucket_memory_is_bounded_when_every_block_emits_the_same_phrase(monkeypatch):
    monkeypatch.setattr(frequent_phrases, "_HASHES_AT_ONCE", 20_000)
    hash_blocks_40mb = (
        np.append(np.zeros(5000, np.int64), 1 + block % 400) for block in range(1000)
    )
    tracemalloc.start()
    merged_hashes = frequent_phrases._merge_with_max_copies(hash_blocks_40mb, 6)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert merged_hashes.tolist() == sorted(
        [0] * 6 + [1 + block % 400 for block in range(1000)]
    )
    assert peak_bytes < 2 << 20


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    large_count = 4 * 10**18
    counts = [
        ("x y z", 3, large_count - 1),
        ("x", 1, 2 * large_count),
        ("y z", 2, large_count),
        ("x y", 2, large_count),
        ("z", 1, 2 * large_count + 1),
    ]
    counts_df = create_df(
        spark,
        [("en", *row) for row in counts],
        "lang string, phrase string, length int, count bigint",
    )
    assert collect_sorted_tuples(
        _score_weakest_splits(counts_df.filter("length = 3"), counts_df)
    ) == [("en", "x y z", large_count - 1, 666_666, 2 * large_count, large_count)]


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", "")]])
def test_empty_input_returns_no_phrases(spark, rows):
    assert (
        collect_sorted_tuples(mine_collocations(create_df(spark, rows, SCHEMA))) == []
    )
