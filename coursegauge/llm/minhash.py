"""Compute shingle sets, MinHash signatures, LSH band keys and odd sketches.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit for each MinHash sample. Samples shared by
two texts cancel in the XOR of their sketches, so its population count ``z`` reflects only the differing
samples. The Jaccard similarity is about ``1 + SKETCH_BITS / (4 * NUM_SAMPLES) * ln(1 - 2 * z / SKETCH_BITS)``.
For similar texts this is nearly as precise as the full signature, in an eighth of the space.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from coursegauge.llm.words import Words, distinct, ngram_hashes, splitmix64

NUM_SAMPLES = 256
SKETCH_BITS = 1024

# False negative rate allowed for LSH banding, and for the sketch filter, on a pair exactly at the threshold.
MISS_RATE = 1e-5

SKETCH_SCHEMA = "n_shingles bigint, digest struct<high: bigint, low: bigint>, bands array<bigint>, odd array<bigint>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: the Jaccard similarity of ``width``-word shingle sets is at least ``threshold``."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.width < 1 or not 0.1 <= self.threshold <= 1:
            raise ValueError(
                "Needs shingles of at least one word and a threshold from 0.1 to 1"
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with fewer than ``width`` words yields one shingle, and an empty text yields none.
        """
        words = Words.lowered(texts)
        padding = self.width - 1
        padded = np.zeros(len(words.starts) + padding * len(texts), np.uint64)
        padded[np.arange(len(words.starts)) + padding * words.owners()] = words.hashes()
        shingles = splitmix64(ngram_hashes(padded, self.width))
        offsets = words.bounds[:-1] + padding * np.arange(len(texts))
        counts = np.maximum(words.counts - padding, words.counts > 0)
        return [
            distinct(shingles[offset : offset + count])
            for offset, count in zip(offsets, counts, strict=True)
        ]

    def shingle_lists(self, texts: pa.Array) -> pa.Array:
        """Return :meth:`shingle_sets` as an Arrow array of signed 64-bit integer lists."""
        return pa.array(
            [shingles.view(np.int64) for shingles in self.shingle_sets(texts)],
            pa.list_(pa.int64()),
        )

    def reached[Counts](self, intersection_size: Counts, total_size: Counts) -> Counts:
        """Check whether two sets whose sizes sum to ``total_size`` meet the Jaccard threshold.

        Uses integer arithmetic so that pairs exactly at the threshold are included.
        """
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)
        return threshold.denominator * intersection_size >= threshold.numerator * (
            total_size - intersection_size
        )

    def rows_per_band(self) -> int:
        """Return the largest band size that stays within ``MISS_RATE``, which minimizes false positives."""
        return max(
            rows
            for rows in range(1, 33)
            if (1 - self.threshold**rows) ** (NUM_SAMPLES // rows) <= MISS_RATE
        )

    def most_differing_bits(self) -> int:
        """Return the sketch Hamming distance that a pair at the threshold exceeds with probability <= ``MISS_RATE``."""
        distances = np.arange(SKETCH_BITS + 1)
        flip_pmf = (distances == 0).astype(float)
        distance_pmf = np.zeros(SKETCH_BITS + 1)
        for n_differing in range(NUM_SAMPLES + 1):
            n_matching = NUM_SAMPLES - n_differing
            distance_pmf += (
                math.comb(NUM_SAMPLES, n_matching)
                * self.threshold**n_matching
                * (1 - self.threshold) ** n_differing
                * flip_pmf
            )
            for _ in range(2):
                flip_pmf = np.roll(
                    flip_pmf * (1 - distances / SKETCH_BITS), 1
                ) + np.roll(flip_pmf * distances / SKETCH_BITS, -1)
        return int(np.argmax(1 - distance_pmf.cumsum() <= MISS_RATE))

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute each text's shingle count, 128-bit shingle set digest, LSH band keys and odd sketch."""
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets], np.int64)
        shingles = np.concatenate([np.zeros(0, np.uint64), *sets])
        non_empty = sizes > 0
        offsets = (np.cumsum(sizes) - sizes)[sizes > 0]
        digests = np.zeros((2, len(sets)), np.uint64)
        digests[:, non_empty] = [
            np.add.reduceat(shingles, offsets),
            np.add.reduceat(splitmix64(shingles), offsets),
        ]

        # Multiplying by an odd number permutes the odd 32-bit integers.
        seeds = splitmix64(np.arange(NUM_SAMPLES))
        hashes32 = shingles.astype(np.uint32) | 1
        min_hashes = np.zeros((len(sets), NUM_SAMPLES), np.uint64)
        permuted = np.empty_like(hashes32)
        for i, multiplier in enumerate(seeds.astype(np.uint32) | 1):
            min_hashes[non_empty, i] = np.minimum.reduceat(
                np.multiply(hashes32, multiplier, out=permuted), offsets
            )
        signatures = splitmix64(min_hashes + seeds)

        rows = self.rows_per_band()
        bands = (
            signatures[:, : NUM_SAMPLES // rows * rows]
            .reshape(len(sets), NUM_SAMPLES // rows, rows)
            .sum(axis=2)
        )
        bit_indices = (signatures % SKETCH_BITS).view(
            np.int64
        ) + SKETCH_BITS * np.arange(len(sets))[:, None]
        parity = np.bincount(bit_indices.ravel(), minlength=len(sets) * SKETCH_BITS) & 1
        odd_sketches = (
            np.packbits(parity).view(np.uint64).reshape(len(sets), SKETCH_BITS // 64)
        )
        digest = pa.StructArray.from_arrays(
            list(digests.view(np.int64)), ["high", "low"]
        )
        return pa.StructArray.from_arrays(
            [
                pa.array(sizes),
                digest,
                _to_list_array(bands),
                _to_list_array(odd_sketches),
            ],
            ["n_shingles", "digest", "bands", "odd"],
        )

    def confirm(self, left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        """Check whether each pair of texts meets the threshold, using exact Jaccard similarity of their shingle sets."""
        pairs = zip(
            self.shingle_sets(left_texts), self.shingle_sets(right_texts), strict=True
        )
        counts = [
            (
                len(np.intersect1d(left, right, assume_unique=True)),
                len(left) + len(right),
            )
            for left, right in pairs
        ]
        return pa.array(self.reached(*np.array(counts, np.int64).reshape(-1, 2).T))


def _to_list_array(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(offsets, rows.ravel().view(np.int64))
