"""Score texts for toxicity with a small recurrent network applied over sliding windows.

Each text is split into overlapping windows of words. A bidirectional GRU with attention pooling scores each
window, and the text takes the maximum score, so a single abusive passage is detected even in a long clean text.

The network's only inputs are two embeddings per word: a word embedding, and the pooled embeddings of its
character n-grams and prefixes, which generalise to unseen inflections and spellings. A few thousand texts contain
a million such features, and giving each an embedding would overfit the training set. All embeddings therefore
start at zero, and a feature is allocated one only if its backpropagated gradients are consistent across many
occurrences (grafting; Perkins et al., 2003).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursegauge.llm.corpus import pack_row, stage, unpack_row, sanitize_text
from coursegauge.llm.gru import Adam, ForwardPass, Weights, init_weights, sigmoid
from coursegauge.llm.words import (
    Words,
    blocks,
    distinct,
    ngram_hashes,
    map_blocks,
    splitmix64,
    expand_runs,
)

WINDOW_SIZE = 128
WINDOW_STRIDE = 96

_NGRAM_BYTES = 5
_MAX_PREFIX_LENGTH = 8
_NUM_HASH_SLOTS = 1 << 23
_MAX_EMBEDDINGS = np.iinfo(np.uint16).max
_WINDOW_BATCH_SIZE = 512

# A feature's initial step size is sum(gradients) / (sum(abs(gradients)) + damping) - floor.
_STEP_DAMPING = 2
_STEP_FLOOR = 0.25

# Learning rate of the embeddings relative to the rest of the network.
_EMBEDDING_LR_SCALE = 1 / 40

# Update gate biases are initialised from 0 down to this value, so some hidden units retain state over a whole window.
_MIN_GATE_BIAS = -4


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Only the sample, limited by ``max_documents`` and ``max_bytes``, is collected.

    The sample budget is split evenly between the labels. Features whose gradients are ``evidence`` standard deviations
    from zero get an embedding. Each of the ``epochs`` selects every document's highest-scoring window, then updates
    the network and embeddings on ``steps`` mini-batches of those windows. The learning ``rate`` decays to zero.
    """

    max_documents: int = 4000
    max_bytes: int = 16 << 20
    embedding: int = 4
    hidden: int = 8
    evidence: float = 2.5
    epochs: int = 3
    steps: int = 60
    batch: int = 64
    rate: float = 0.04
    seed: int = 0


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Weights:
    """Train a model on the documents labelled 0 or 1 in ``labels`` and return it as a dictionary of arrays.

    Other labels and null ids are ignored, and texts are deduplicated. Sampling is by text hash, so the model
    does not depend on row order. If either label has no example containing words, the model scores every text
    at roughly the proportion of toxic examples, or 0.
    """
    documents = documents.select(
        F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    labels = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).try_cast("int").alias("label")
    )
    texts_by_label, log_odds = _sample_training_texts(documents, labels, config)
    rng = np.random.default_rng(config.seed)
    model = _init_model(config, rng)
    if all(map(len, texts_by_label)):
        _fit(model, texts_by_label, config, rng)
    # Training batches are class-balanced but the corpus is not, so correct the bias for the class prior.
    model["bias"] += log_odds
    return model


def score_toxicity(
    documents: DataFrame, model: Weights, text_col: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1 to each row, computed from its text alone and without a shuffle.

    Null texts and texts without words score 0. An existing ``score`` column is replaced. The broadcast
    model is 16 MB and has at most 65,535 embeddings.
    """
    model_broadcast = documents.sparkSession.sparkContext.broadcast(model)

    def score_block(texts: pa.Array) -> pa.Array:
        windowed = _WindowedTexts(texts)
        max_logits = np.full(len(texts), -np.inf)
        np.maximum.at(
            max_logits, windowed.owners, windowed.logits(model_broadcast.value)
        )
        return pa.array(sigmoid(max_logits).round(5))

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return map_blocks(score_block, texts)

    return unpack_row(
        pack_row(documents, score=score_texts(sanitize_text(text_col))),
        {"score": F.col("score")},
    )


class _WindowedTexts:
    """A block of texts split into windows of word ids. Short windows are padded with the first unused id.

    Identical words share an id, scoped to a single text if ``per_text`` is set. For each feature of a word, ``slots``
    holds its hash slot and ``cells`` its input cell: ``2 * word_id``, plus one for subword features.
    """

    def __init__(self, texts: pa.Array, per_text: bool = False):
        words = Words.bare(texts)
        hashes = words.hashes()
        text_indices = words.owners()
        encoded = pa.array(
            hashes + splitmix64(text_indices) if per_text else hashes
        ).dictionary_encode()
        self.codes = encoded.indices.to_numpy()
        self.padding = len(encoded.dictionary)
        representatives = np.empty(self.padding, np.int64)
        representatives[self.codes] = np.arange(len(self.codes))

        # Words include their surrounding spaces, so a short word is a single n-gram.
        starts = words.starts[representatives] - 1
        lengths = words.ends[representatives] - words.starts[representatives] + 2
        ngram_word_ids, positions = expand_runs(
            np.maximum(lengths - _NGRAM_BYTES + 1, 1)
        )
        ngrams = words.bytes_at(
            starts[ngram_word_ids] + positions,
            np.minimum(lengths, _NGRAM_BYTES)[ngram_word_ids],
        )
        prefix_word_ids, extra_bytes = expand_runs(
            np.clip(lengths, _NGRAM_BYTES, _MAX_PREFIX_LENGTH) - _NGRAM_BYTES
        )
        prefixes = words.bytes_at(
            starts[prefix_word_ids], _NGRAM_BYTES + 1 + extra_bytes
        )
        self.slots = (
            np.concatenate(
                [hashes[representatives], splitmix64(ngrams), splitmix64(prefixes)]
            )
            & (_NUM_HASH_SLOTS - 1)
        ).astype(np.int32)
        self.cells = np.concatenate(
            [
                2 * np.arange(self.padding),
                2 * ngram_word_ids + 1,
                2 * prefix_word_ids + 1,
            ],
            dtype=np.int32,
        )

        extra_windows = (
            np.maximum(words.counts - WINDOW_SIZE + WINDOW_STRIDE - 1, 0)
            // WINDOW_STRIDE
        )
        self.owners, positions = expand_runs((words.counts > 0) + extra_windows)
        self._ends = words.bounds[1:][self.owners]
        max_starts = np.maximum(words.counts - WINDOW_SIZE, 0)[self.owners]
        self._starts = words.bounds[:-1][self.owners] + np.minimum(
            positions * WINDOW_STRIDE, max_starts
        )

    def words(self, windows: slice | np.ndarray) -> np.ndarray:
        """Return the word ids of the given windows, with shape (step, window)."""
        positions = self._starts[windows] + np.arange(WINDOW_SIZE)[:, None]
        return np.where(
            positions < self._ends[windows],
            self.codes.take(positions, mode="clip"),
            self.padding,
        )

    def embedded(self, model: Weights) -> tuple[np.ndarray, np.ndarray]:
        """Return the input cells and embedding rows of the features that have an embedding."""
        rows = model["rows"][self.slots]
        return self.cells[rows > 0], rows[rows > 0]

    def passes(
        self, model: Weights, recorded: bool = False
    ) -> Iterator[tuple[np.ndarray, ForwardPass]]:
        """Yield the word ids (see :meth:`words`) and the forward pass for each batch of windows."""
        inputs, _ = _pool_embeddings(
            model["embedding"], *self.embedded(model), self.padding + 1
        )
        for start in range(0, len(self.owners), _WINDOW_BATCH_SIZE):
            word_ids = self.words(slice(start, start + _WINDOW_BATCH_SIZE))
            yield word_ids, ForwardPass(
                model, inputs.take(word_ids, axis=0), word_ids != self.padding, recorded
            )

    def logits(self, model: Weights) -> np.ndarray:
        """Return the logit of each window."""
        return np.concatenate(
            [
                np.zeros(0, np.float32),
                *(forward.logits for _, forward in self.passes(model)),
            ]
        )


def _pool_embeddings(
    table: np.ndarray, cells: np.ndarray, rows: np.ndarray, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word input vectors and each feature's pooling weight. A cell with n embeddings is their sum / sqrt(n)."""
    pooling_weights = (np.bincount(cells)[cells] ** -0.5).astype(np.float32)[:, None]
    inputs = np.zeros((2 * num_words, table.shape[1]), np.float32)
    np.add.at(inputs, cells, table[rows] * pooling_weights)
    return inputs.reshape(num_words, -1), pooling_weights


def _sample_training_texts(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig
) -> tuple[list[pa.Array], float]:
    """Return the sampled clean and toxic texts, and the log odds of the toxic label among all distinct texts.

    Sampling uses only hashes and lengths, so texts outside the sample are never shuffled or collected.
    """
    hashed = documents.withColumn("lot", F.xxhash64("text"))
    labelled = hashed.select("id", "lot", F.octet_length("text").alias("bytes")).join(
        labels.distinct(), "id"
    )
    candidates = stage(
        labelled.filter(F.col("bytes") <= config.max_bytes // 2).drop("id").distinct()
    )
    hashes_by_label, label_counts = [], []
    for label in (0, 1):
        label_candidates = candidates.filter(F.col("label") == label)
        label_sample = (
            label_candidates.orderBy("lot")
            .limit(config.max_documents // 2)
            .toArrow()
            .sort_by("lot")
        )
        hashes_by_label.append(
            label_sample["lot"].to_numpy()[
                np.cumsum(label_sample["bytes"].to_numpy()) <= config.max_bytes // 2
            ]
        )
        label_counts.append(label_candidates.count())
    sample_keys = F.broadcast(
        hashed.sparkSession.createDataFrame(
            pa.table({"lot": np.concatenate(hashes_by_label)})
        )
    )
    sample = (
        hashed.join(sample_keys, "lot", "left_semi")
        .drop("id")
        .dropDuplicates(["lot"])
        .toArrow()
        .sort_by("lot")
    )
    texts_by_label = [
        sample["text"]
        .filter(np.isin(sample["lot"].to_numpy(), hashes))
        .combine_chunks()
        for hashes in hashes_by_label
    ]
    return [
        texts.take(_near_dedup_indices(texts)) for texts in texts_by_label
    ], math.log((label_counts[1] + 1e-9) / (label_counts[0] + 1e-3))


def _near_dedup_indices(texts: pa.Array) -> np.ndarray:
    """Return the index of the first text per signature (its two smallest shingle hashes), skipping texts without words.

    Without this, thirty near-duplicates of one toxic text would make all its rare words look toxic.
    """
    first_index_by_signature: dict[bytes, int] = {}
    for block in blocks(texts):
        words = Words.bare(texts[block])
        for index, hashes in enumerate(
            np.split(words.hashes(), words.bounds[1:-1]), block.start
        ):
            if len(hashes):
                first_index_by_signature.setdefault(
                    distinct(ngram_hashes(hashes, min(len(hashes), 5)))[:2].tobytes(),
                    index,
                )
    return np.array(list(first_index_by_signature.values()), np.int64)


def _init_model(config: TrainingConfig, rng: np.random.Generator) -> Weights:
    """Initialise a model with no embeddings. ``rows`` maps hash slots to rows of ``embedding``; row 0 means none."""
    model = init_weights(2 * config.embedding, config.hidden, rng)
    model["gate_bias"][:, config.hidden : 2 * config.hidden, 0] = np.linspace(
        0, _MIN_GATE_BIAS, config.hidden
    )
    return model | {
        "rows": np.zeros(_NUM_HASH_SLOTS, np.uint16),
        "embedding": np.zeros((1, config.embedding), np.float32),
    }


def _fit(
    model: Weights,
    texts_by_label: list[pa.Array],
    config: TrainingConfig,
    rng: np.random.Generator,
) -> None:
    blocks_by_label = [
        [_WindowedTexts(texts[block], per_text=True) for block in blocks(texts)]
        for texts in texts_by_label
    ]
    # An all-zero output layer blocks backpropagation, so initialise it from the attention weights.
    model["output"] += 10 * model["attention"]
    _init_embeddings(model, blocks_by_label, config.evidence)

    learning_rates = dict.fromkeys(model.keys() - {"rows"}, config.rate) | {
        "embedding": config.rate * _EMBEDDING_LR_SCALE
    }
    optimiser = Adam(model, learning_rates, config.epochs * config.steps)
    labels = np.repeat([0, 1], config.batch // 2)
    for _ in range(config.epochs):
        windows_by_label = [
            [window for block in label_blocks for window in _top_windows(block, model)]
            for label_blocks in blocks_by_label
        ]
        for _ in range(config.steps):
            batch = [
                windows[index]
                for windows in windows_by_label
                for index in rng.integers(len(windows), size=len(labels) // 2)
            ]
            optimiser.step(_compute_gradients(model, batch, labels))


def _init_embeddings(
    model: Weights, blocks_by_label: list[list[_WindowedTexts]], min_z_score: float
) -> None:
    """Take one full-batch gradient step and allocate embeddings to the features it moves towards the toxic label."""
    zero_inputs = np.zeros((WINDOW_SIZE, 1, model["input"].shape[2]), np.float32)
    _, input_grads = ForwardPass(
        model, zero_inputs, np.ones((WINDOW_SIZE, 1), bool), recorded=True
    ).gradients(np.ones(1, np.float32))
    toxic_directions = input_grads.sum(axis=0).reshape(2, -1)

    grad_sums, abs_sums, squared_sums = np.zeros((3, _NUM_HASH_SLOTS), np.float32)
    feature_types = np.zeros(_NUM_HASH_SLOTS, np.int8)
    word_counts = [
        sum(len(block.codes) for block in label_blocks)
        for label_blocks in blocks_by_label
    ]
    for label, label_blocks in enumerate(blocks_by_label):
        for block in label_blocks:
            grads = _directional_gradients(model, block, label, toxic_directions)[
                block.cells
            ] * (min(word_counts) / word_counts[label])
            for accumulator, values in (
                (grad_sums, grads),
                (abs_sums, np.abs(grads)),
                (squared_sums, grads**2),
            ):
                np.add.at(accumulator, block.slots, values)
            feature_types[block.slots] = block.cells % 2

    significant_slots = np.flatnonzero(grad_sums > min_z_score * np.sqrt(squared_sums))
    step_sizes = (
        grad_sums[significant_slots] / (abs_sums[significant_slots] + _STEP_DAMPING)
        - _STEP_FLOOR
    )
    top_indices = np.argsort(-step_sizes, kind="stable")[
        : min((step_sizes > 0).sum(), _MAX_EMBEDDINGS)
    ]
    directions = (
        toxic_directions / np.linalg.norm(toxic_directions, axis=1, keepdims=True)
    )[feature_types[significant_slots[top_indices]]]
    model["rows"][significant_slots[top_indices]] = 1 + np.arange(len(top_indices))
    model["embedding"] = np.vstack(
        [model["embedding"], step_sizes[top_indices, None] * directions]
    )


def _directional_gradients(
    model: Weights, block: _WindowedTexts, label: int, directions: np.ndarray
) -> np.ndarray:
    """Return each cell's negative loss gradient projected onto its direction, averaged over the word's occurrences.

    Each window inherits its text's label and is weighted by its length.
    """
    grad_sums, occurrences = np.zeros((block.padding + 1, 2)), np.zeros(
        block.padding + 1
    )
    for word_ids, forward in block.passes(model, recorded=True):
        lengths = (word_ids != block.padding).sum(axis=0, dtype=np.float32)
        _, input_grads = forward.gradients((label - sigmoid(forward.logits)) * lengths)
        projections = np.einsum(
            "wke,ke->kw", input_grads.reshape(-1, *directions.shape), directions
        )
        grad_sums += np.column_stack(
            [
                np.bincount(word_ids.ravel(), projection, len(grad_sums))
                for projection in projections
            ]
        )
        occurrences += np.bincount(word_ids.ravel(), minlength=len(grad_sums))
    return (
        (grad_sums / (directions**2).sum(axis=1) / np.maximum(occurrences, 1)[:, None])
        .astype(np.float32)
        .ravel()
    )


class _TrainingWindow(NamedTuple):
    """A training window's word count, and the input cells and embedding rows of its embedded features."""

    length: int
    cells: np.ndarray
    rows: np.ndarray


def _top_windows(block: _WindowedTexts, model: Weights) -> Iterator[_TrainingWindow]:
    """Yield the highest-scoring window of each text."""
    ranked_windows = np.lexsort((-block.logits(model), block.owners))
    cells, rows = block.embedded(model)
    order = np.argsort(cells, kind="stable")
    offsets = np.searchsorted(cells[order], 2 * np.arange(block.padding + 1))
    for word_ids in block.words(
        ranked_windows[np.flatnonzero(np.diff(block.owners, prepend=-1))]
    ).T:
        word_ids = word_ids[word_ids != block.padding]
        timesteps, positions = expand_runs(offsets[word_ids + 1] - offsets[word_ids])
        feature_indices = order[offsets[word_ids[timesteps]] + positions]
        yield _TrainingWindow(
            len(word_ids),
            2 * timesteps + cells[feature_indices] % 2,
            rows[feature_indices],
        )


def _compute_gradients(
    model: Weights, windows: list[_TrainingWindow], labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean loss over ``windows`` for the network weights and the embeddings."""
    cells = np.concatenate(
        [2 * WINDOW_SIZE * index + window.cells for index, window in enumerate(windows)]
    )
    rows = np.concatenate([window.rows for window in windows])
    inputs, pooling_weights = _pool_embeddings(
        model["embedding"], cells, rows, WINDOW_SIZE * len(windows)
    )
    mask = np.arange(WINDOW_SIZE)[:, None] < [window.length for window in windows]
    forward = ForwardPass(
        model,
        inputs.reshape(len(windows), WINDOW_SIZE, -1).swapaxes(0, 1),
        mask,
        recorded=True,
    )
    gradients, input_grads = forward.gradients(
        (sigmoid(forward.logits) - labels).astype(np.float32) / len(labels)
    )
    gradients["embedding"] = np.zeros_like(model["embedding"])
    np.add.at(
        gradients["embedding"],
        rows,
        input_grads.swapaxes(0, 1).reshape(2 * len(inputs), -1)[cells]
        * pooling_weights,
    )
    return gradients
