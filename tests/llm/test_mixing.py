"""Test source mixing against hand-computed or reference targets and expected sampling rates."""

import math
from collections import Counter
from itertools import cycle

import pytest
from coursegauge.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.comparison import collect_dicts
from tests.llm.corpora import (
    create_df,
    table,
    conflicting_columns_preserved,
    add_conflicting_columns,
    words,
)

SCHEMA = "doc_id bigint, text string, source string"


def reference_targets(sizes: dict[str, int]) -> dict[str, float]:
    weights = dict(zip(sorted(sizes), cycle((5, 2, 1)), strict=False))
    targets = {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        if not (
            capped_sources := [
                source
                for source in weights
                if size_per_weight * weights[source] > 3 * sizes[source]
            ]
        ):
            return targets | {
                source: size_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, large_scale):
    # In code point order, the sources have weights 5, 2, 1, 5 and 2 and share a budget of 100,000 words.
    # "Z" and the empty source "é" are capped immediately; "a" only after their excess is redistributed.
    # That leaves 100,000 - 300 - 27,000 words to split 1:2 between the remaining sources.
    sizes = {"Z": 100, "a": 9000, "b": 60_900, "é": 0, None: 30_000}
    rows = [
        (doc_id, "w " * size or None, source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    rows += [(None, "", "b")] * 20
    planned_rows = collect_dicts(
        plan_mix(
            add_conflicting_columns(create_df(spark, rows, SCHEMA)),
            MixConfig((5, 2, 1)),
        )
    )
    assert len(planned_rows) == len(rows)
    rows_by_id = {row["doc_id"]: row for row in planned_rows}
    assert [rows_by_id[doc_id]["source_size"] for doc_id in range(5)] == list(
        sizes.values()
    )
    expected_targets = [300, 27_000, 72_700 / 3, 0, 72_700 * 2 / 3]
    assert [rows_by_id[doc_id]["target"] for doc_id in range(5)] == pytest.approx(
        expected_targets
    )
    assert [rows_by_id[doc_id]["taken"] for doc_id in (0, 1, 3, None)] == [
        300,
        27_000,
        0,
        0,
    ]


def test_mix_replicates_rows_as_planned_with_unbiased_sampling(spark):
    rows = [(doc_id, "word", "abc"[doc_id % 3]) for doc_id in range(6000)] + [
        (0, "word", "a"),
        (None, None, None),
    ]
    documents_df = add_conflicting_columns(create_df(spark, rows, SCHEMA))
    config = MixConfig({"a": 9, "b": 1})
    mixed_rows = collect_dicts(mix_sources(documents_df, config))
    assert conflicting_columns_preserved(mixed_rows)
    planned_copies = Counter()
    for row in collect_dicts(plan_mix(documents_df, config)):
        planned_copies[row["doc_id"]] += row["copies"]
    assert Counter(row["doc_id"] for row in mixed_rows) == planned_copies
    copy_counts = Counter((row["source"], row["copy"]) for row in mixed_rows)
    assert copy_counts == pytest.approx(
        {("a", 0): 2001, ("a", 1): 2001, ("a", 2): 1400, ("b", 0): 600}, abs=70
    )


def test_tiny_sources_and_duplicate_rows_are_upsampled_at_expected_rate(
    spark, either_scale
):
    single_row_sources = [
        (doc_id, "word", f"source {doc_id}") for doc_id in range(1000)
    ]
    for rows in (single_row_sources, [(None, "word", "one")] * 1000):
        planned_rows = collect_dicts(
            plan_mix(create_df(spark, rows, SCHEMA), MixConfig((1,), scale=1.375))
        )
        assert Counter(row["copies"] for row in planned_rows) == pytest.approx(
            {1: 625, 2: 375}, abs=45
        )
