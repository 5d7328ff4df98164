"""Count SentencePiece tokens per document without tokenising whole documents.

Tokens never span word boundaries, so a text's token count is the sum over its pre-tokens (words with their
leading spaces). Each distinct pre-token in the corpus is encoded once. The token counts are then joined to
each document's pre-token frequencies and summed.

The join is split by frequency to avoid skew. A bounded table of the most frequent pre-tokens (the hot keys)
is broadcast and joined map-side. All other pre-tokens go through a regular shuffle join.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursegauge.llm.corpus import join_group_aggregates, stage, sanitize_text
from coursegauge.llm.words import SPACE, blocks, utf8_buffers

MAX_MODEL_BYTES = 64 << 20

_WORD_BOUNDARY_MARKER = "▁"
_MAX_BROADCAST_TOKEN_BYTES = 32
_COUNT_BLOCK_BYTES = 8 << 20


def resolve_model_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def count_tokens(
    documents: DataFrame,
    model_path: str,
    broadcast_rows: int = 1 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id with its text's UTF-8 size (``n_bytes``) and token count (``n_tokens``).

    ``model_path`` is a SentencePiece model file on the driver. Models that normalise text or have tokens
    spanning multiple words are rejected. BOS and EOS tokens are not counted, and texts are not truncated.
    ``broadcast_rows`` limits the size of the broadcast table and does not affect the result. Null and empty
    texts have 0 tokens, and rows are counted independently even if they share an id. Other columns are not read.
    """
    model_broadcast = documents.sparkSession.sparkContext.broadcast(
        _read_model(model_path)
    )
    text = F.col("text")
    # SentencePiece treats its word boundary marker as a space and prepends one to any non-empty text.
    prefixed_text = F.when(text == "", text).otherwise(
        F.concat(F.lit(" "), F.replace(text, F.lit(_WORD_BOUNDARY_MARKER), F.lit(" ")))
    )
    texts = documents.select(
        F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    texts = texts.select(
        "id",
        F.octet_length(text).cast("bigint").alias("n_bytes"),
        prefixed_text.alias("text"),
    )

    @F.arrow_udf("bigint")
    def count_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _load_tokenizer(model_broadcast.value)
        for pre_tokens in batches:
            # Strip the leading space, as the model adds it back. A lone space then encodes to nothing but is one token.
            encoded = tokenizer.encode(
                pc.utf8_slice_codeunits(pre_tokens, 1).to_pylist(), num_threads=1
            )
            yield pa.array([len(ids) or 1 for ids in encoded], pa.int64())

    partial_counts = texts.select("text").mapInArrow(
        _count_pre_tokens, "pre_token string, members bigint"
    )
    pre_token_counts = partial_counts.groupBy("pre_token").agg(
        F.sum("members").alias("members")
    )
    vocabulary = stage(pre_token_counts.withColumn("pieces", count_pieces("pre_token")))
    is_common = _most_frequent_condition(vocabulary, broadcast_rows)
    common_counts = _count_common_tokens(
        texts, vocabulary.filter(is_common).select("pre_token", "pieces")
    )

    rare_pre_tokens = join_group_aggregates(
        common_counts.select("row", F.inline("rare")),
        vocabulary.filter(~is_common),
        "pre_token",
    )
    rare_counts = rare_pre_tokens.groupBy("row").agg(
        F.sum(F.col("frequency") * F.col("pieces")).alias("rare_tokens")
    )
    total_tokens = (F.col("common_tokens") + F.zeroifnull("rare_tokens")).alias(
        "n_tokens"
    )
    return common_counts.join(rare_counts, "row", "left").select(
        F.col("id").alias(id_col), "n_bytes", total_tokens
    )


def _load_tokenizer(model_bytes: bytes):
    """Load a tokenizer from a serialised model. ``sentencepiece`` is an optional dependency, so it is imported lazily."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model_bytes)


def _read_model(path: str) -> bytes:
    if Path(path).stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(f"{path} is too large to be a tokenizer")
    model_bytes = Path(path).read_bytes()
    tokenizer = _load_tokenizer(model_bytes)
    probe = " A  ﬁ\té\n "
    preserves_text = tokenizer.normalize(probe) == f" {probe}".replace(
        " ", _WORD_BOUNDARY_MARKER
    )
    vocabulary = tokenizer.id_to_piece(list(range(tokenizer.get_piece_size())))
    if not preserves_text or any(
        _WORD_BOUNDARY_MARKER in piece.lstrip(_WORD_BOUNDARY_MARKER)
        for piece in vocabulary
    ):
        raise ValueError(
            f"{path} normalises text or has pieces that span words, so its counts are no sums over words"
        )
    return model_bytes


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the pre-tokens of all texts as zero-copy views, and the number of pre-tokens per text."""
    data, offsets = utf8_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == SPACE) & (data[:-1] != SPACE)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pre_tokens = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pre_tokens.cast(texts.type), np.diff(np.searchsorted(boundaries, offsets))


def _count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch["text"], _COUNT_BLOCK_BYTES):
            counts = pc.value_counts(_pre_tokenize(batch["text"][block])[0])
            yield pa.record_batch(counts.flatten(), names=["pre_token", "members"])


def _most_frequent_condition(vocabulary: DataFrame, row_budget: int) -> Column:
    """Build a filter condition that selects at most ``row_budget`` of the most frequent short pre-tokens."""
    is_short = F.octet_length("pre_token") <= _MAX_BROADCAST_TOKEN_BYTES
    frequency_bucket = F.floor(4 * F.log2("members"))
    for bucket, count in sorted(
        vocabulary.filter(is_short).groupBy(frequency_bucket).count().collect(),
        reverse=True,
    ):
        row_budget -= count
        if row_budget < 0:
            return is_short & (frequency_bucket > bucket)
    return is_short


def _count_common_tokens(texts: DataFrame, common_vocabulary: DataFrame) -> DataFrame:
    """Return, per text, a unique ``row`` id, the token count of its common pre-tokens and its ``rare`` pre-token frequencies."""
    lookup_broadcast = texts.sparkSession.sparkContext.broadcast(
        common_vocabulary.toArrow().combine_chunks()
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = lookup_broadcast.value
        for batch in batches:
            for block in blocks(batch["text"], _COUNT_BLOCK_BYTES):
                rows = batch[block]
                pre_tokens, lengths = _pre_tokenize(rows["text"])
                encoded = pre_tokens.dictionary_encode()
                packed_keys = (
                    np.repeat(np.arange(len(rows)) << 32, lengths)
                    | encoded.indices.to_numpy()
                )
                packed_keys, frequencies = np.unique(packed_keys, return_counts=True)
                row_indices = packed_keys >> 32
                codes = packed_keys & 0xFFFFFFFF
                piece_counts = lookup["pieces"].take(
                    pc.index_in(encoded.dictionary, lookup["pre_token"])
                )
                piece_counts = piece_counts.fill_null(0).to_numpy()[codes]
                rare_indices = np.flatnonzero(piece_counts == 0)
                rare_entries = {
                    "pre_token": encoded.dictionary.take(codes[rare_indices]),
                    "frequency": frequencies[rare_indices],
                }
                offsets = np.searchsorted(
                    row_indices[rare_indices], np.arange(len(rows) + 1)
                ).astype(np.int32)
                yield pa.record_batch(
                    {
                        "id": rows["id"],
                        "n_bytes": rows["n_bytes"],
                        "common_tokens": np.bincount(
                            row_indices, piece_counts * frequencies, len(rows)
                        ).astype(np.int64),
                        "rare": pa.ListArray.from_arrays(
                            offsets, pa.record_batch(rare_entries).to_struct_array()
                        ),
                    }
                )

    result_schema = "n_bytes bigint, common_tokens bigint, rare array<struct<pre_token: string, frequency: bigint>>"
    counts = texts.mapInArrow(
        count_partition,
        f"id {texts.schema['id'].dataType.simpleString()}, {result_schema}",
    )
    counts_with_row_id = stage(
        counts.withColumn("row", F.monotonically_increasing_id())
    )
    lookup_broadcast.destroy()
    return counts_with_row_id
