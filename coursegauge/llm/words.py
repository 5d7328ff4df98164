"""Vectorised tokenisation and word hashing that operates directly on Arrow buffers."""

import string
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
SPACE = 0x20

_WHITE_SPACE = b"\t\n\x0b\x0c\r"
_PUNCTUATION = string.punctuation.encode()

# Each translation table maps its word separators to a space.
_CASE_PRESERVING_TABLE = bytes.maketrans(_WHITE_SPACE, b" " * len(_WHITE_SPACE))
_ASCII_LOWER_TABLE = _CASE_PRESERVING_TABLE.lower()
_STRIP_PUNCTUATION_TABLE = _CASE_PRESERVING_TABLE.translate(
    bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_BYTES_PER_ROW = 256


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + _GOLDEN_RATIO
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(counts)), counts)
    return run_indices, np.arange(len(run_indices)) - np.repeat(
        np.cumsum(counts) - counts, counts
    )


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash of each sliding window of ``width`` consecutive hashes."""
    num_ngrams = max(len(hashes) - width + 1, 0)
    ngrams = hashes[:num_ngrams].copy()
    for shift in range(1, width):
        ngrams *= _GOLDEN_RATIO
        ngrams += hashes[shift : shift + num_ngrams]
    return ngrams


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is several times faster than ``np.unique`` on hashes."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of all texts and their start offsets, followed by the final end offset."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices of about ``size`` bytes, split on text boundaries, to bound a task's working memory."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW, dtype=np.int64
    )
    split_points = np.flatnonzero(np.diff(cumulative_bytes // size)) + 1
    for start, stop in pairwise([0, *split_points.tolist(), len(texts)]):
        yield slice(start, stop)


def iter_row_blocks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches by applying :func:`blocks` to their ``text`` column."""
    return (batch[block] for batch in batches for block in blocks(batch["text"], size))


def map_blocks(
    func: Callable[..., pa.Array],
    texts: pa.Array,
    *arrays: pa.Array,
    size: int = BLOCK_BYTES
) -> pa.Array:
    """Apply a function that returns one value per text to each of the :func:`blocks` and concatenate the results."""
    return pa.concat_arrays(
        [
            func(*(values[block] for values in (texts, *arrays)))
            for block in blocks(texts, size)
        ]
    )


class Words:
    """A tokenised block of non-null texts, with words stored as byte ranges of a single buffer.

    Text ``t`` has ``counts[t]`` words, at indices ``bounds[t]`` to ``bounds[t + 1] - 1``.
    """

    def __init__(self, texts: pa.Array, separators: bytes = _CASE_PRESERVING_TABLE):
        empty, space = (pa.scalar(text, texts.type) for text in ("", " "))
        data, offsets = utf8_buffers(pc.binary_join_element_wise(empty, texts, space))
        self.data = np.frombuffer(
            data.tobytes().translate(separators) + b" " * 8, np.uint8
        )
        is_word_byte = self.data != SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.bounds)

    @classmethod
    def lowered(cls, texts: pa.Array) -> "Words":
        """Tokenise the texts, lowercasing ASCII letters only."""
        return cls(texts, _ASCII_LOWER_TABLE)

    @classmethod
    def bare(cls, texts: pa.Array) -> "Words":
        """Lowercase the texts and tokenise them on whitespace and ASCII punctuation."""
        return cls(pc.utf8_lower(texts), _STRIP_PUNCTUATION_TABLE)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spelling(self, word_index: int) -> str:
        """Decode the word at ``word_index`` to a string."""
        return (
            self.data[self.starts[word_index] : self.ends[word_index]]
            .tobytes()
            .decode()
        )

    def spellings(self) -> pa.Array:
        """Return all words as an Arrow string array."""
        offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)]).astype(
            np.int32
        )
        word_bytes = self.data[self.data != SPACE]
        return pa.StringArray.from_buffers(
            len(self.starts), pa.py_buffer(offsets), pa.py_buffer(word_bytes)
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        lengths = self.ends - self.starts
        values = (
            self.bytes_at(self.starts, lengths)
            + lengths.astype(np.uint64) * _GOLDEN_RATIO
        )
        long_word_indices = np.flatnonzero(lengths > 8)
        run_indices, positions = expand_runs((lengths[long_word_indices] - 1) >> 3)
        indices = long_word_indices[run_indices]
        starts = self.starts[indices] + 8 * (positions + 1)
        np.add.at(
            values,
            indices,
            splitmix64(
                self.bytes_at(starts, self.ends[indices] - starts)
                + splitmix64(positions)
            ),
        )
        return splitmix64(values)

    def bytes_at(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read byte ranges as little-endian integers, truncating each range to its first eight bytes."""
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return strided_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
