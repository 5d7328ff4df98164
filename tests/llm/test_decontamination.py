"""Test benchmark decontamination against a reference edit distance implementation. The edited quotes are synthetic."""

import random
import re
import string

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from coursegauge.llm import decontamination
from coursegauge.llm.cgk import find_best_match, embed
from coursegauge.llm.decontamination import drop_contaminated, find_contamination
from coursegauge.llm.words import splitmix64
from tests.comparison import collect_dicts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    compute_edit_distances,
    edited,
    create_df,
    generate_random_text,
    table,
    conflicting_columns_preserved,
    add_conflicting_columns,
    words,
)

ITEM_SCHEMA = "item_id bigint, text string"


def build_expected_match(item_id: int, item: list, distances: list[int]) -> dict:
    min_distance = min(distances)
    return {
        "item_id": item_id,
        "edits": min_distance,
        "end_word": distances.index(min_distance),
        "item_words": len(item),
    }


def compute_edit_distances_vectorized(item: list[int], text: np.ndarray) -> list[int]:
    """Compute the same result as ``compute_edit_distances(..., anywhere=True)``, vectorized over each row."""
    positions = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for i, symbol in enumerate(item, 1):
        row = np.append(i, np.minimum(row[:-1] + (text != symbol), row[1:] + 1))
        row = np.minimum.accumulate(row - positions) + positions
    return row.tolist()


@settings(max_examples=300)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=70),
    st.lists(st.integers(0, 3), max_size=90),
)
def test_find_best_match_agrees_with_reference_edit_distance(passage, text):
    distances = compute_edit_distances(passage, text, anywhere=True)
    expected = (min(distances), distances.index(min(distances)))
    assert (
        find_best_match(passage, text)
        == find_best_match(passage, text, rows=3)
        == expected
    )


def test_embedding_maps_shifted_sequence_to_small_hamming_distance():
    symbols = splitmix64(
        np.concatenate(
            [np.arange(64), np.delete(np.arange(65), 3), np.arange(100, 164)]
        )
    )
    starts = np.array([0, 64, 128])
    original, shifted, unrelated = embed(
        symbols, starts, starts + 64, 64, np.arange(200)
    ).T
    assert (symbols[:64] != symbols[64:128]).mean() > 0.9
    assert (original != shifted).mean() < 0.25 < 0.9 < (original != unrelated).mean()


def test_finds_edited_quotes_with_target_recall_and_exact_distances(spark):
    rng = random.Random(3)
    items = [generate_random_text(length, length) for length in range(10, 65, 3)]
    documents, expected = [], {}
    for doc_id in range(700):
        item_id = doc_id % len(items)
        max_edits = len(words(items[item_id])) // 5
        quote = edited(
            items[item_id],
            rng.choice([0, max_edits, max_edits, max_edits, max_edits + 2]),
            rng,
        )
        text = f"{generate_random_text(f'before{doc_id}', rng.randint(0, 30))} {quote} {generate_random_text(f'after{doc_id}', doc_id % 20)}"
        documents.append((doc_id, text))
        distances = compute_edit_distances(
            words(items[item_id]), words(text), anywhere=True
        )
        if min(distances) <= max_edits:
            expected[doc_id] = [
                build_expected_match(item_id, words(items[item_id]), distances)
            ]
    rows = collect_dicts(
        find_contamination(
            create_df(spark, documents),
            create_df(spark, enumerate(items), ITEM_SCHEMA),
            block_bytes=4000,
        )
    )
    actual = {row["doc_id"]: row["quotes"] for row in rows if row["contaminated"]}
    assert all(expected.get(doc_id) == quotes for doc_id, quotes in actual.items())
    assert all(
        doc_id in actual for doc_id, (quote,) in expected.items() if quote["edits"] == 0
    )
    assert 500 < 0.97 * len(expected) <= len(actual)


def test_matches_brute_force_search_across_item_lengths(spark):
    rng = random.Random(4)
    items = [
        words(generate_random_text(length, length))
        for length in (1, 2, 3, 4, 5, 9, 30, 64, 65, 130, 500, 512, 513, 1100)
    ]
    documents = []
    for item in items:
        max_edits, item_text = len(item) // 5, " ".join(item)
        truncated = [
            item[max_edits:],
            item[max_edits + 1 :],
            item[: len(item) - max_edits],
            item[: len(item) * 5 // 12],
        ]
        quotes = [
            edited(item_text, num_edits, rng)
            for num_edits in (0, *[max_edits] * 5, max_edits + 1)
        ]
        quotes += map(" ".join, truncated)
        documents += [
            f"{generate_random_text(rng.random(), 7)} {quote} {generate_random_text(rng.random(), 9)}"
            for quote in quotes
        ]
    expected = []
    for doc_id, text in enumerate(documents):
        symbols = np.array(list(map(hash, words(text))))
        quotes = (
            build_expected_match(
                item_id,
                item,
                compute_edit_distances_vectorized(list(map(hash, item)), symbols),
            )
            for item_id, item in enumerate(items)
        )
        expected += [
            (doc_id, *quote.values())
            for quote in quotes
            if quote["edits"] <= quote["item_words"] // 5
        ]

    benchmark_df = create_df(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA)
    rows = collect_dicts(
        find_contamination(create_df(spark, enumerate(documents)), benchmark_df)
    )
    actual = {
        (row["doc_id"], *quote.values()) for row in rows for quote in row["quotes"]
    }
    assert {quote for quote in expected if quote[2] == 0} <= actual <= set(expected)
    assert len(actual) >= 0.97 * len(expected) > 7 * len(items)


def test_multi_block_benchmark_searches_only_prefiltered_documents(spark, monkeypatch):
    searched_counts = []
    original_search = decontamination._search

    def search_spy(texts_df, *args):
        searched_counts.append(texts_df.count())
        return original_search(texts_df, *args)

    monkeypatch.setattr(decontamination, "_search", search_spy)
    items = [
        generate_random_text(f"item{item_id}", 20 + item_id) for item_id in range(12)
    ]
    documents = [
        (
            doc_id,
            f"{generate_random_text(doc_id, 80)} {items[doc_id] if doc_id < 12 else ''}",
        )
        for doc_id in range(300)
    ]
    clean_df = drop_contaminated(
        create_df(spark, documents),
        create_df(spark, enumerate(items), ITEM_SCHEMA),
        block_bytes=1500,
    )
    assert sorted(row["doc_id"] for row in collect_dicts(clean_df)) == list(
        range(12, 300)
    )
    assert len(searched_counts) >= 3 and set(searched_counts) == {12}


def test_cjk_text_is_matched_by_character_and_empty_benchmark_flags_nothing(spark):
    problem = "小明有五个苹果，他吃了两个，还剩几个？"
    documents_df = create_df(
        spark,
        [
            (1, f"练习：{problem}答案是三个。"),
            (2, problem.replace("五", "六").replace("，", "")),
            (3, "小明"),
        ],
    )
    rows = collect_dicts(
        find_contamination(documents_df, create_df(spark, [(7, problem)], ITEM_SCHEMA))
    )
    actual = {
        row["doc_id"]: [tuple(quote.values()) for quote in row["quotes"]]
        for row in rows
    }
    assert actual == {1: [(7, 0, 18, 16)], 2: [(7, 1, 16, 16)], 3: []}
    assert (
        drop_contaminated(documents_df, create_df(spark, [], ITEM_SCHEMA)).count() == 3
    )


def test_drop_contaminated_handles_edge_cases(spark, large_scale):
    item = generate_random_text("item", 30)
    long_item = generate_random_text("long item", 200)
    first_half = " ".join(words(item)[:15])
    second_half = " ".join(words(item)[15:])
    benchmark_df = create_df(
        spark,
        [(1, item), (1, item), (None, long_item), (3, None), (4, ""), (5, "two")],
        ITEM_SCHEMA,
    )
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, first_half),
        (11, second_half),
        (20, "same id as a quote"),
        (None, "nameless"),
    ]
    contaminated = [
        (20, item),
        (20, item),
        (None, item.upper().replace(" ", "!! ")),
        (21, f"{generate_random_text(1, 200_000)} {item}"),
    ]
    contaminated += [(22, " ".join(words(long_item)[20:180])), (23, "Two!")]
    clean += [(24, " ".join(words(long_item)[100:150]))]
    rows = collect_dicts(
        drop_contaminated(
            add_conflicting_columns(create_df(spark, clean + contaminated)),
            benchmark_df,
        )
    )
    assert conflicting_columns_preserved(rows)
    assert sorted(((row["doc_id"], row["text"]) for row in rows), key=str) == sorted(
        clean, key=str
    )
