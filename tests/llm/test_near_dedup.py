"""Tests for near-duplicate grouping against a brute-force all-pairs comparison. The edited copies are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from coursegauge.llm import near_dedup
from coursegauge.llm.minhash import SKETCH_BITS, NUM_SAMPLES, SimilarityConfig
from coursegauge.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from tests.comparison import collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    edited,
    create_df,
    generate_random_text,
    get_shingles,
    table,
    conflicting_columns_preserved,
    add_conflicting_columns,
    words,
)


def brute_force_dedup(
    texts: dict[int, str | None], shingle_width: int, threshold_percent: int
) -> list[tuple]:
    group_ids = find_connected_components(texts, shingle_width, threshold_percent)
    return [
        (
            doc_id,
            len(get_shingles(texts[doc_id], shingle_width)),
            group_ids[doc_id],
            group_ids[doc_id] == doc_id,
        )
        for doc_id in sorted(texts)
    ]


def test_odd_sketches_estimate_high_similarity_and_accept_pairs_at_threshold():
    config = SimilarityConfig(width=1, threshold=0.8)
    word_lists = [words(generate_random_text(seed, 200)) for seed in range(1000)]
    sketches = [
        config.sketch(
            pa.array([" ".join(tokens[start:][:180]) for tokens in word_lists])
        )
        for start in (0, 20)
    ]
    odd_sketches, bands = (
        np.array([sketch.field(name).to_pylist() for sketch in sketches])
        for name in ("odd", "bands")
    )
    hamming_distances = np.bitwise_count(
        (odd_sketches[0] ^ odd_sketches[1]).view(np.uint64)
    ).sum(axis=1)
    estimates = 1 + SKETCH_BITS / (4 * NUM_SAMPLES) * np.log(
        1 - 2 * hamming_distances / SKETCH_BITS
    )
    assert estimates.mean() == pytest.approx(0.8, abs=0.005) and estimates.std() < 0.03
    assert hamming_distances.max() <= config.most_differing_bits() < SKETCH_BITS / 6
    assert (bands[0] == bands[1]).any(axis=1).all()


def test_skewed_buckets_chains_and_ties_match_brute_force(spark, large_scale):
    rng = random.Random(10)
    base_text = generate_random_text("base", 120)
    chain = [generate_random_text("chain", 100)]
    tie_words = words(generate_random_text("tied", 22))
    variants = [edited(base_text, rng.randint(1, 6), rng) for _ in range(150)]
    for _ in range(20):
        chain.append(edited(chain[-1], 2, rng))
    texts = [
        *variants,
        *(edited(text, 2, rng) for text in variants[:60]),
        *chain,
        *[generate_random_text("copy", 50)] * 90,
    ]
    texts += [" ".join(tie_words), " ".join(tie_words[:19]), " ".join(tie_words[4:])]
    texts += ["A b", "a  B", "a b c", "É", "é", *EDGE_CASE_TEXTS, None]
    rng.shuffle(texts)
    expected = brute_force_dedup(dict(enumerate(texts)), 3, 85)
    assert sum(size == 2 for size in Counter(row[2] for row in expected).values()) > 10
    groups_df = find_near_duplicate_groups(
        create_df(spark, enumerate(texts)),
        SimilarityConfig(3, 0.85),
        tile_shingles=30_000,
    )
    assert collect_sorted_tuples(groups_df) == expected


def test_templated_pages_scale_linearly_and_match_brute_force(spark, monkeypatch):
    tile_row_counts = []
    original_tile_links = near_dedup._tile_links

    def spy_tile_links(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_tile_links(tiles_df, *args)

    monkeypatch.setattr(near_dedup, "_tile_links", spy_tile_links)
    template = generate_random_text("template", 170)
    for num_pages in (250, 500):
        texts = [
            f"{template} {generate_random_text(seed, 30)}" for seed in range(num_pages)
        ]
        texts += [f"{text} more" for text in texts[5::10]] + [
            f"{template} {generate_random_text(7, 3)}",
            f"{template} {generate_random_text(8, 1)}",
        ]
        groups_df = find_near_duplicate_groups(
            create_df(spark, enumerate(texts)),
            SimilarityConfig(3, 0.85),
            tile_shingles=20_000,
        )
        assert collect_sorted_tuples(groups_df) == brute_force_dedup(
            dict(enumerate(texts)), 3, 85
        )
    assert 0 < tile_row_counts[1] <= 2.3 * tile_row_counts[0]


def test_uses_originals_to_detect_near_duplicates_after_shared_lines_are_removed(spark):
    shared_text = generate_random_text("shared", 200)
    other_text = generate_random_text("other", 200)
    originals = [
        (1, shared_text),
        (2, f"{shared_text}\nsecond"),
        (3, f"{other_text}\nthird"),
        (4, f"fourth\n{other_text}"),
        (5, shared_text),
    ]
    trimmed_rows = [
        (1, shared_text),
        (2, "second"),
        (3, "third"),
        (4, "fourth"),
        (5, "not cut from it"),
        (6, None),
        (7, "third"),
    ]
    deduplicated_df = drop_near_duplicates(
        create_df(spark, trimmed_rows),
        originals=create_df(spark, [*originals, originals[1], (6, None)]),
    )
    assert [doc_id for doc_id, _ in collect_sorted_tuples(deduplicated_df)] == [
        1,
        3,
        5,
        6,
    ]


def test_drop_near_duplicates_handles_edge_case_rows(spark):
    long_text = generate_random_text("long", 100_000)
    short_text = generate_random_text("short", 40)
    retained_rows = [
        (1, long_text),
        (3, short_text),
        (4, None),
        (5, None),
        (6, ""),
        (7, "same id"),
        (7, "other text"),
        (None, "alone"),
    ]
    duplicate_rows = [
        (2, f"{long_text} more"),
        (3, short_text),
        (None, short_text.upper()),
        (7, short_text),
    ]
    rows = collect_dicts(
        drop_near_duplicates(
            add_conflicting_columns(create_df(spark, duplicate_rows + retained_rows))
        )
    )
    assert conflicting_columns_preserved(rows)
    assert sorted(((row["doc_id"], row["text"]) for row in rows), key=str) == sorted(
        retained_rows, key=str
    )
