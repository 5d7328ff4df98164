"""Tests for the toxicity model against finite differences, a reference implementation and held-out labels.

The toxic words in the small test corpus are synthetic.
"""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from coursegauge.llm.gru import ForwardPass, init_weights
from coursegauge.llm.toxicity import TrainingConfig, score_toxicity, train_toxicity
from coursegauge.llm.words import Words, splitmix64
from tests.comparison import collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_random_text,
    table,
    conflicting_columns_preserved,
    add_conflicting_columns,
    words,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
VOCABULARY = words(generate_random_text("vocabulary", 400))


def generate_document_text(
    seed: int, num_words: int, toxic_words: tuple[str, ...] = ()
) -> str:
    rng = random.Random(seed)
    tokens = [*rng.choices(VOCABULARY, k=num_words), *toxic_words]
    rng.shuffle(tokens)
    return " ".join(tokens)


def reference_input_features(model: dict, word: str) -> np.ndarray:
    padded_word = f" {word} ".encode()
    ngrams = [
        padded_word[start : start + 5] for start in range(max(len(padded_word) - 4, 1))
    ]
    ngrams += [padded_word[:size] for size in (6, 7, 8) if size <= len(padded_word)]
    ngram_hashes = splitmix64(
        np.array([int.from_bytes(ngram, "little") for ngram in ngrams], np.uint64)
    )
    features = []
    for hashes in (Words(pa.array([word])).hashes(), ngram_hashes):
        embedding_indices = [
            index for index in model["rows"][hashes % len(model["rows"])] if index
        ]
        features.extend(
            model["embedding"][embedding_indices].sum(axis=0)
            / max(len(embedding_indices), 1) ** 0.5
        )
    return np.array(features)


def reference_score(model: dict, text: str) -> float:
    """Return the maximum score over all sliding windows, running the GRU one word and one direction at a time."""

    def compute_hidden_states(
        inputs: list[np.ndarray], direction: int
    ) -> list[np.ndarray]:
        states = [np.zeros(model["recurrent"].shape[2])]
        for features in inputs:
            input_terms = np.split(
                model["input"][direction] @ features
                + model["gate_bias"][direction, :, 0],
                3,
            )
            recurrent_terms = np.split(model["recurrent"][direction] @ states[-1], 3)
            update, reset = (
                1 / (1 + np.exp(-input_terms[gate] - recurrent_terms[gate]))
                for gate in (1, 2)
            )
            states.append(
                (1 - update) * states[-1]
                + update * np.tanh(input_terms[0] + reset * recurrent_terms[0])
            )
        return states[1:]

    inputs = [reference_input_features(model, word) for word in words(text)]
    logits = []
    last_start = max(len(inputs) - 128, 0)
    for window in (
        inputs[start : start + 128] for start in [*range(0, last_start, 96), last_start]
    ):
        bidirectional_states = np.hstack(
            [
                compute_hidden_states(window, 0),
                compute_hidden_states(window[::-1], 1)[::-1],
            ]
        )
        pooled = np.average(
            bidirectional_states,
            axis=0,
            weights=np.exp(bidirectional_states @ model["attention"]),
        )
        logits.append(model["output"] @ pooled + model["bias"][0])
    return 1 / (1 + np.exp(-max(logits)))


def test_scores_match_reference_and_use_word_and_character_embeddings(spark):
    toxic_words = ("grumblewort", "snarkfish", "oaf")
    documents = [
        (doc_id, generate_document_text(doc_id, 60, toxic_words * (doc_id % 2)))
        for doc_id in range(60)
    ]
    labels_df = create_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(60)], LABEL_SCHEMA
    )
    trained_model, untrained_model = (
        train_toxicity(
            create_df(spark, documents), labels_df, TrainingConfig(epochs=n, steps=8)
        )
        for n in (1, 0)
    )
    features = [
        reference_input_features(model, "grumblewort")
        for model in (trained_model, untrained_model)
    ]
    assert features[0].all() and (features[0] != features[1]).all()

    texts = [
        generate_document_text(size, size, ("grumbleworts", "é한")[: size % 3])
        for size in (1, 5, 126, 127, 128, 223, 224, 500)
    ]
    scores = [
        score
        for _, _, score in collect_sorted_tuples(
            score_toxicity(create_df(spark, enumerate(texts)), trained_model)
        )
    ]
    assert scores == pytest.approx(
        [reference_score(trained_model, text) for text in texts], abs=2e-5
    )
    assert len(set(scores)) > 4


@pytest.mark.parametrize(
    "labels, score", [([], 0), ([(1, 0), (2, 0)], 0), ([(1, 1)], 1)]
)
def test_score_falls_back_to_toxic_base_rate_when_a_class_is_missing(
    spark, labels, score
):
    documents_df = create_df(
        spark, [(doc_id, generate_document_text(doc_id, 30)) for doc_id in range(4)]
    )
    scored_rows = collect_sorted_tuples(
        score_toxicity(
            documents_df,
            train_toxicity(documents_df, create_df(spark, labels, LABEL_SCHEMA)),
        )
    )
    assert [row[2] for row in scored_rows] == pytest.approx([score] * 4, abs=0.01)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(8)
    weights = {
        name: rng.normal(values, 0.5)
        for name, values in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 2, 3))
    mask = np.arange(5)[:, None] < np.array([5, 3])
    logit_grads = np.array([1.0, -0.5])
    weight_grads, input_grads = ForwardPass(
        weights, inputs, mask, recorded=True
    ).gradients(logit_grads)
    for values, gradient in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(ForwardPass(weights, inputs, mask).logits @ logit_grads)
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-7
            )
    assert not input_grads[3:, 1].any()


def test_learns_stem_from_inflections_in_two_documents(spark):
    def generate_inflections(stem: str, seed: int) -> tuple[str, ...]:
        return tuple(
            stem + suffix for suffix in random.Random(seed).sample(VOCABULARY, 5)
        )

    stems = [
        "grumble",
        "snarkle",
        "blither",
        "drivvel",
        "mudwump",
        "nitwick",
        "oafling",
        "quibber",
        "twaddle",
    ]
    toxic_texts = [
        generate_document_text(seed, 90, generate_inflections(stem, seed))
        for seed, stem in enumerate(stems * 2)
    ]
    texts = [
        *toxic_texts,
        *(generate_document_text(seed, 90) for seed in range(100, 280)),
    ]
    labels_df = create_df(
        spark,
        [(doc_id, int(text in toxic_texts)) for doc_id, text in enumerate(texts)],
        LABEL_SCHEMA,
    )
    model = train_toxicity(create_df(spark, list(enumerate(texts))), labels_df)

    holdout_toxic_texts = [
        generate_document_text(seed, 90, generate_inflections(stem, seed))
        for seed, stem in enumerate(stems, 500)
    ]
    holdout_df = create_df(
        spark,
        list(
            enumerate(
                [
                    *holdout_toxic_texts,
                    *(generate_document_text(seed, 90) for seed in range(600, 620)),
                ]
            )
        ),
    )
    assert {
        row["text"]
        for row in collect_dicts(score_toxicity(holdout_df, model))
        if row["score"] >= 0.3
    } == set(holdout_toxic_texts)


def test_detects_toxic_passage_at_any_position_and_scores_edge_case_rows(spark):
    toxic_words = ("grumblewort", "snarkfish", "grumblewort")
    documents = [
        (doc_id, generate_document_text(doc_id, 90, toxic_words * (doc_id % 4 == 0)))
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)] + [
        (0, 1),
        (None, 1),
        (1, None),
        (400, 1),
    ]
    train_df = add_conflicting_columns(
        create_df(spark, [*documents, documents[0], (400, None), (None, "nameless")])
    )
    model = train_toxicity(
        train_df,
        create_df(spark, labels, LABEL_SCHEMA),
        TrainingConfig(max_documents=300, epochs=2),
    )

    long_text = generate_document_text(1000, 100_000)
    toxic_texts = [
        f"{long_text} {generate_document_text(1, 20, toxic_words)}",
        f"{generate_document_text(1, 20, toxic_words)} {long_text}",
    ]
    toxic_texts += [generate_document_text(2, 60, ("GRUMBLEWORTS!",) * 4)]
    texts = [
        *toxic_texts,
        long_text,
        generate_document_text(1001, 50),
        generate_document_text(1001, 50),
        *EDGE_CASE_TEXTS,
    ]
    holdout_df = create_df(
        spark, [("old", text) for text in texts], "score string, text string"
    )
    rows = collect_dicts(score_toxicity(add_conflicting_columns(holdout_df), model))
    assert conflicting_columns_preserved(rows) and len(rows) == len(texts)
    assert [row["score"] >= 0.3 for row in rows] == [
        row["text"] in toxic_texts for row in rows
    ]
    assert {row["score"] for row in rows if not words(row["text"])} == {0}
