"""Approximate matching of text windows against indexed passages by edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a sequence: each step
emits the current symbol and advances the pointer according to a random bit derived from the step and symbol.
Two walks resynchronize after an edit, so sequences with a small edit distance have embeddings with
a small Hamming distance. Sampling a few steps of a walk then gives a locality-sensitive hash (LSH)
(Zhang and Zhang, 2017). The symbols here are word hashes.

After many edits, walks are only intermittently aligned. Each key therefore samples nearby steps,
and longer walks get more keys, distributed over their full length.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, batched

import numpy as np

from coursegauge.llm.words import splitmix64, expand_runs

_STEPS_PER_KEY = 3
_SPAN_STEPS = 128
_KEYS_PER_SPAN = 6
_WALKS_PER_ROUND = 8
_TRIALS = 1000
_WINDOW_BATCH_SIZE = 128
_ROWS_PER_BAND = 4096


def embed(
    symbols: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    width: int,
    walk_ids: np.ndarray,
) -> np.ndarray:
    """Compute the CGK embeddings of the windows ``symbols[start:end]``, with shape (step, walk, window).

    A walk advances every other step on average, so it runs for ``2 * width`` steps, and at least enough
    for one key. Positions past the end of a window are zero-padded.
    """
    num_steps = max(2 * width, _STEPS_PER_KEY)
    positions = starts[:, None] + np.arange(num_steps)
    padded = np.where(
        positions < ends[:, None], symbols.take(positions, mode="clip"), np.uint64(0)
    ).ravel()
    multipliers = splitmix64(np.arange(num_steps)[:, None] + (walk_ids << 16)) | 1
    pointers = np.tile(np.arange(len(starts)) * num_steps, (len(walk_ids), 1))
    embeddings = np.empty((num_steps, len(walk_ids), len(starts)), np.uint64)
    for step, multiplier in enumerate(multipliers):
        embeddings[step] = current = padded.take(pointers)
        pointers += (current * multiplier[:, None]).view(np.int64) < 0
    return embeddings


def sample_hash_keys(embeddings: np.ndarray, walk_ids: np.ndarray) -> np.ndarray:
    """Compute LSH keys with shape (walk, key, window). Each key samples one random step from each third of a span."""
    num_spans = math.ceil(len(embeddings) / _SPAN_STEPS)
    segment_length = len(embeddings) // num_spans // _STEPS_PER_KEY
    key_ids = np.arange(num_spans * _KEYS_PER_SPAN)
    seeds = splitmix64((walk_ids[:, None] << 32) + key_ids)
    keys = seeds[:, :, None]
    for segment in range(_STEPS_PER_KEY):
        seeds = splitmix64(seeds)
        steps = (
            key_ids // _KEYS_PER_SPAN * _STEPS_PER_KEY + segment
        ) * segment_length + (seeds % segment_length).astype(np.int64)
        keys = keys + embeddings[steps, np.arange(len(walk_ids))[:, None]] * (
            seeds[:, :, None] | 1
        )
    return keys


def estimate_walks_for_recall(
    width: int, length: int, edits: int, recall: float
) -> int:
    """Estimate the number of walks needed to reach the target recall, by Monte Carlo simulation.

    Each trial applies all ``edits`` to a passage of ``length`` words and checks for a key collision with the original
    at the true start offset only. A real search also checks neighboring windows, so the estimate is conservative.
    """
    rng = np.random.default_rng(0)
    originals = rng.integers(1, 1 << 64, (_TRIALS, 2 * length), np.uint64)
    edited = np.stack(
        [
            _apply_random_edits(original, length, edits, rng)[:width]
            for original in originals
        ]
    )
    starts = np.arange(_TRIALS) * width
    matched, num_walks = np.zeros(_TRIALS, bool), 0
    while matched.mean() < recall:
        walk_ids = np.arange(num_walks, num_walks := num_walks + _WALKS_PER_ROUND)
        original_keys, edited_keys = (
            sample_hash_keys(
                embed(
                    passages[:, :width].ravel(), starts, starts + width, width, walk_ids
                ),
                walk_ids,
            )
            for passages in (originals, edited)
        )
        matched |= (original_keys == edited_keys).any(axis=(0, 1))
    return num_walks


def _apply_random_edits(
    symbols: np.ndarray, length: int, edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply random substitutions, deletions and insertions within the first ``length`` symbols."""
    edited = symbols.tolist()
    for pos in sorted(rng.choice(length, edits, replace=False), reverse=True):
        new_symbol = edited[pos] // 3
        edited[pos : pos + 1] = ([new_symbol], [], [new_symbol, edited[pos]])[
            edited[pos] % 3
        ]
    return np.array(edited, np.uint64)


@dataclass(frozen=True)
class WalkTables:
    """LSH index of passages of about ``width`` words. ``keys`` is sorted; ``owners`` holds each key's passage index."""

    width: int
    walks: np.ndarray
    keys: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(
        cls, passages: Sequence[np.ndarray], edits: int, recall: float
    ) -> "WalkTables":
        """Index passages of similar length so that copies with ``edits`` edits are found at the target recall."""
        width = min(map(len, passages))
        max_length = max(map(len, passages))
        walk_ids = np.arange(
            estimate_walks_for_recall(width, max_length, edits, recall)
        )
        symbols = np.concatenate([passage[:width] for passage in passages])
        batches = np.array_split(
            np.arange(len(passages)) * width, len(passages) // _WINDOW_BATCH_SIZE + 1
        )
        keys = np.dstack(
            [
                sample_hash_keys(
                    embed(symbols, starts, starts + width, width, walk_ids), walk_ids
                )
                for starts in batches
            ]
        )
        order = keys.argsort(axis=None)
        return cls(
            width,
            walk_ids,
            keys.ravel()[order],
            (order % len(passages)).astype(np.int32),
        )

    def collisions(
        self, symbols: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> set[tuple[int, int]]:
        """Return ``(passage, start)`` for each window-passage key collision. Windows are clipped to ``limits``."""
        candidates = set()
        ends = np.minimum(starts + self.width, limits)
        for batch_start in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            keys = sample_hash_keys(
                embed(symbols, starts[batch], ends[batch], self.width, self.walks),
                self.walks,
            )
            positions = np.searchsorted(self.keys, keys)
            hits = np.nonzero(self.keys.take(positions, mode="clip") == keys)
            hit_idx, offset = expand_runs(
                np.searchsorted(self.keys, keys[hits], "right") - positions[hits]
            )
            passage_ids = self.owners[positions[hits][hit_idx] + offset]
            candidates.update(
                zip(
                    passage_ids.tolist(),
                    starts[batch][hits[2][hit_idx]].tolist(),
                    strict=True,
                )
            )
        return candidates


def find_best_match(
    passage: Sequence[int], text: Sequence[int], rows: int = _ROWS_PER_BAND
) -> tuple[int, int]:
    """Return the minimum edit distance from a passage to any substring of the text, and the first best match's end.

    The dynamic programming (DP) matrix is computed in bands of ``rows`` rows to bound memory use for long passages.
    """
    deltas = [0] * len(text)
    for band in batched(passage, rows):
        deltas = list(_compute_last_row_deltas(band, text, deltas))
    distances = list(accumulate(deltas, initial=len(passage)))
    return min(distances), distances.index(min(distances))


def _compute_last_row_deltas(
    band: Sequence[int], text: Sequence[int], prev_row_deltas: Sequence[int]
) -> Iterator[int]:
    """Yield the horizontal deltas of the last row in a band of the DP matrix, given those of the row above the band.

    Implements the bit-parallel algorithm of Myers (1999): ``v_pos`` and ``v_neg`` are bit vectors of the
    positive and negative vertical deltas between adjacent cells in a column.
    """
    symbol_masks: dict[int, int] = {}
    for i, symbol in enumerate(band):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << i
    full_mask = (1 << len(band)) - 1
    last_bit = 1 << (len(band) - 1)
    v_pos, v_neg = full_mask, 0
    for symbol, carry in zip(text, prev_row_deltas, strict=True):
        eq = symbol_masks.get(symbol, 0) | v_neg | (carry < 0)
        diag_zero = (((eq & v_pos) + v_pos) ^ v_pos) | eq
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        yield bool(h_pos & last_bit) - bool(h_neg & last_bit)
        h_pos = h_pos << 1 | (carry > 0)
        h_neg = h_neg << 1 | (carry < 0)
        v_pos = (h_neg | ~(diag_zero | h_pos)) & full_mask
        v_neg = h_pos & diag_zero & full_mask
