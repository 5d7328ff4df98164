"""Tests for the quality rules against a pure-Python reference implementation and labeled examples."""

import math
import random
import re
import string
import unicodedata
from collections import Counter
from statistics import mean, median_low

import numpy as np
import pytest
from pyspark.sql import functions as F
from coursegauge.llm.quality import (
    COMMON_WORD_SHARE,
    drop_low_quality,
    jensen_shannon_distance,
    evaluate_quality,
    build_reference_profiles,
)
from tests.comparison import collect_dicts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_random_text,
    table,
    conflicting_columns_preserved,
    add_conflicting_columns,
    words,
)

SCHEMA = "doc_id bigint, text string, lang string"


def reference_base_counts(text: str | None) -> dict:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 20
        or 100 * len(repeated_positions) > 30 * len(tokens),
    }


def generate_language_text(
    seed: object, common_words: str, num_pairs: int = 150
) -> str:
    rng = random.Random(str(seed))
    return (
        " ".join(
            f"{rng.choice(common_words.split())} {word}"
            for word in words(generate_random_text(seed, num_pairs))
        )
        + "."
    )


def get_normalized_words(text: str) -> list[str]:
    return words(re.sub(f"[{re.escape(string.punctuation)}]", " ", text.lower()))


def count_characters(text: str) -> list[int]:
    def classify_character(character: str) -> str:
        category = unicodedata.category(character)
        matching_classes = [
            members
            for members in (" \t\n\x0b\x0c\r", "!?", "#*$%&|<>")
            if character in members
        ]
        return (
            matching_classes[0][0]
            if matching_classes
            else "U" if category == "Lu" else category[0].replace("M", "L")
        )

    counts = Counter(map(classify_character, text))
    known_class_counts = [counts[char_class] for char_class in " LUNP!#"]
    return [*known_class_counts, len(text) - sum(known_class_counts)]


def reference_distance(counts: list[float], reference: list[float]) -> float:
    pairs = [
        (count / sum(counts), reference_count / sum(reference))
        for count, reference_count in zip(counts, reference, strict=True)
    ]
    terms = (
        probability * math.log2(2 * probability / sum(pair))
        for pair in pairs
        for probability in pair
        if probability
    )
    return math.sqrt(abs(sum(terms)) / 2)


def reference_verdicts(documents: list[tuple]) -> dict[int, tuple]:
    """Return the character distance, word distance and ``kept`` flag of each document that passes the base rules.

    Every document must have a language tag.
    """
    valid_documents = [
        document
        for document in documents
        if not reference_base_counts(document[1])["base_failed"]
    ]
    char_counts = {text: count_characters(text) for _, text, _ in valid_documents}

    def compute_median_profile(texts: list[str]) -> np.ndarray:
        return np.array(
            [
                median_low(
                    round(1000 * char_counts[t][char_class] / len(t)) for t in texts
                )
                for char_class in range(8)
            ]
        )

    pooled_profile = compute_median_profile([text for _, text, _ in valid_documents])
    verdicts = {}
    for language in {language for _, _, language in valid_documents}:
        language_texts = {
            doc_id: text
            for doc_id, text, doc_language in valid_documents
            if doc_language == language
        }
        char_profile = (
            len(language_texts) * compute_median_profile(list(language_texts.values()))
            + 4 * pooled_profile
        ).tolist()
        word_counts = Counter(get_normalized_words(" ".join(language_texts.values())))
        common_words = [
            word
            for word, count in word_counts.items()
            if count >= COMMON_WORD_SHARE * word_counts.total()
        ]
        for doc_id, text in language_texts.items():
            histograms = [
                [c[word] for word in common_words] + [c.total()]
                for c in (Counter(get_normalized_words(text)), word_counts)
            ]
            observed_bins, expected_bins = (
                [*bins[:-1], 2 * bins[-1] - sum(bins)] for bins in histograms
            )
            checks = [
                (char_counts[text], char_profile, 200, 0.19),
                (observed_bins, expected_bins, 50, 0.28),
            ]
            distances = [
                (
                    reference_distance(observed, reference)
                    if sum(observed) >= min_count
                    else None
                )
                for observed, reference, min_count, _ in checks
            ]
            squared_thresholds = [
                limit**2 + 0.4 * (len(observed) - 1) / max(sum(observed), 1)
                for observed, _, _, limit in checks
            ]
            verdicts[doc_id] = (
                *distances,
                all(
                    (d or 0) ** 2 <= threshold
                    for d, threshold in zip(distances, squared_thresholds)
                ),
            )
    return verdicts


def test_distances_and_verdicts_match_reference_for_major_and_minor_languages(
    spark, tiny, either_scale
):
    documents = [
        (row["doc_id"], row["text"], row["lang"]) for row in table(tiny, "documents")
    ]
    documents += [
        (-1 - index, text, f"rare{index % 9}")
        for index, (_, text, _) in enumerate(documents[:30])
    ]
    documents_df = create_df(spark, documents, SCHEMA)
    profiles_df = build_reference_profiles(documents_df).withColumn(
        "major", F.expr("language IN ('en', 'rare1')")
    )
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(evaluate_quality(documents_df, profiles_df))
    }
    for doc_id, (
        character_distance,
        word_distance,
        expected_kept,
    ) in reference_verdicts(documents).items():
        row = rows_by_id[doc_id]
        assert [row["character_distance"], row["word_distance"]] == pytest.approx(
            [character_distance, word_distance], abs=1e-6
        )
        assert row["kept"] == expected_kept


def test_rejects_low_quality_text_regardless_of_language_size_and_count(spark):
    valid_rows = [
        (doc_id, generate_language_text(doc_id, "a b", 30), f"tag{doc_id}")
        for doc_id in range(2100)
    ]
    language_sizes = (1, 2, 9, 10, 11)
    valid_rows += [
        (None, generate_language_text(seed, "a b", 30), f"of{size}")
        for size in language_sizes
        for seed in range(size - 1)
    ]
    low_quality_rows = [
        (None, generate_language_text(0, "a b", 30).replace(" ", "## "), f"of{size}")
        for size in language_sizes
    ]
    rows = collect_dicts(
        evaluate_quality(create_df(spark, valid_rows + low_quality_rows, SCHEMA))
    )
    assert len(rows) == len(valid_rows + low_quality_rows) and all(
        row["kept"] == ("#" not in row["text"]) for row in rows
    )


def test_untagged_text_uses_first_tied_profile_or_profile_of_untagged_texts(spark):
    text = generate_language_text(1, "a b")
    uppercase_counts, original_counts = (
        [float(count) for count in count_characters(variant)]
        for variant in (text.upper(), text)
    )
    schema = "language string, major boolean, characters array<double>, words array<string>, shares array<double>"
    tied_profiles_df = create_df(
        spark,
        [
            ("y", True, uppercase_counts, ["a"], [0.25]),
            ("x", True, original_counts, ["a"], [0.25]),
        ],
        schema,
    )
    (row,) = collect_dicts(
        evaluate_quality(create_df(spark, [(1, text, None)], SCHEMA), tied_profiles_df)
    )
    assert row["character_distance"] == pytest.approx(0, abs=1e-6)
    untagged_df = create_df(
        spark,
        [
            (1, text, None),
            (2, generate_language_text(2, "a b"), ""),
            (3, text.upper(), None),
        ],
        SCHEMA,
    )
    assert sorted(
        row["doc_id"] for row in collect_dicts(drop_low_quality(untagged_df))
    ) == [1, 2]


def test_jensen_shannon_distance_matches_definition():
    counts = np.array([[5, 5, 0], [0, 0, 3], [1, 0, 0]])
    partial_overlap_distance = math.sqrt(
        (
            math.log2(1 / 0.75)
            + 0.5 * math.log2(0.5 / 0.75)
            + 0.5 * math.log2(0.5 / 0.25)
        )
        / 2
    )
    assert jensen_shannon_distance(
        counts, np.array([0.5, 0.5, 0])
    ).tolist() == pytest.approx([0, 1, partial_overlap_distance])


def test_base_counts_match_reference_for_edge_case_rows(spark):
    rng = random.Random(4)
    boundary_text = f"{generate_random_text(1, 15)} {generate_random_text(2, 70)} {generate_random_text(1, 15)}"
    texts = [
        *EDGE_CASE_TEXTS,
        boundary_text,
        boundary_text,
        "a\na \na\n \n \nb\r\nb\r",
        generate_random_text(3, 200_000),
        "x " * 9,
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "a\n", "é#", "\t"], k=90)) for _ in range(100)
    ]
    documents_df = create_df(
        spark, [(None, text, None, "stale") for text in texts], f"{SCHEMA}, kept string"
    )
    rows = collect_dicts(
        evaluate_quality(
            add_conflicting_columns(documents_df),
            build_reference_profiles(documents_df).limit(0),
        )
    )
    assert conflicting_columns_preserved(rows) and len(rows) == len(texts)
    for row in rows:
        assert reference_base_counts(row["text"]).items() <= row.items()
        assert row["kept"] is not row["base_failed"]
    assert [row["kept"] for row in rows if row["text"] == boundary_text] == [True, True]


def test_character_and_word_histograms_reject_low_quality_text_without_false_positives(
    spark,
):
    english_stopwords = "the of and to"
    german_stopwords = "der die und das"
    valid_rows = [
        (doc_id, generate_language_text(doc_id, english_stopwords), "en")
        for doc_id in range(60)
    ]
    valid_rows += [
        (100 + index, generate_language_text(-index, german_stopwords), "de")
        for index in range(20)
    ]
    valid_rows += [
        (200, generate_language_text(200, german_stopwords), None),
        (201, generate_random_text(201, 300), "rare"),
        (202, generate_random_text(202, 22), "en"),
    ]
    low_quality_rows = [
        (300, generate_language_text(300, english_stopwords).upper(), "en"),
        (301, generate_language_text(301, english_stopwords).replace(" ", "## "), None),
    ]
    low_quality_rows += [
        (302, generate_language_text(302, german_stopwords), "en"),
        (303, generate_random_text(303, 300), "en"),
        (304, None, "en"),
    ]
    retained_rows = collect_dicts(
        drop_low_quality(
            add_conflicting_columns(
                create_df(spark, valid_rows + low_quality_rows, SCHEMA)
            )
        )
    )
    assert (
        conflicting_columns_preserved(retained_rows) and "kept" not in retained_rows[0]
    )
    assert sorted(row["doc_id"] for row in retained_rows) == [
        doc_id for doc_id, _, _ in valid_rows
    ]
