"""Distributed text classification with a user-supplied pretrained model.

Inference costs far more per text than a shuffle, so the job minimises model calls. Texts are deduplicated,
classified once, and cached by digest in a per-model table. Uncached texts are processed in waves, each persisted
before the next starts, so an interrupted job can resume and later jobs classify only new texts. Tasks are sized
by text count rather than by bytes. Texts are batched by token count, which avoids padding overhead and keeps each
prediction independent of the other texts in its batch.

The model folder must contain ``model.onnx`` and ``tokenizer.json``, as written by common exporters of
sequence classifiers. The executors need the ``onnxruntime`` and ``tokenizers`` packages.
"""

import hashlib
import math
import uuid
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursegauge.operators.balance import join_skewed
from coursegauge.sources import storage
from coursegauge.sources.keyed_table import KeyedTable

MAX_FILE_BYTES = 1 << 30

_SLOTS = 1 << 16
_PREDICTION_SCHEMA = "_digest binary, _class int, _chances array<float>"

# Supported model input -> the tokenizer encoding attribute that supplies it.
_INPUT_TO_ENCODING_ATTR = {
    "input_ids": "ids",
    "attention_mask": "attention_mask",
    "token_type_ids": "type_ids",
}


@dataclass(frozen=True)
class InferenceConfig:
    """The token limit per text and the number of texts per batch, task and wave.

    Only ``max_tokens`` affects the predictions.
    """

    max_tokens: int = 64
    batch_texts: int = 32
    task_texts: int = 20_000
    wave_texts: int = 100_000_000

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("The numbers of tokens and texts must all be positive")


class PretrainedModel:
    """A text classifier loaded from a model folder. ``texts_run`` counts the cache misses it has classified.

    Predictions are cached under the ``memory`` path, or in a scratch directory until the application ends. Each
    combination of model files and token limit has its own cache table. Only one job may write to a table at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        inference: InferenceConfig = InferenceConfig(),
        memory: str | None = None,
    ):
        self._files = [
            _read_file_bytes(spark, f"{folder}/{name}")
            for name in ("model.onnx", "tokenizer.json")
        ]
        self._inference = inference
        fingerprint = hashlib.sha256(
            b"".join(hashlib.sha256(content).digest() for content in self._files)
        ).hexdigest()
        path = f"{memory or storage.create_scratch_dir(spark)}/{fingerprint}-{inference.max_tokens}"
        self._known = KeyedTable(spark, path, ["_digest"])
        self.texts_run = 0

    def classify(self, rows: DataFrame, text: str, name: str) -> DataFrame:
        """Add the predicted class as ``name`` (the lowest on a tie) and the class probabilities as ``chances``.

        Null text is treated as empty. ``rows`` is evaluated more than once, so persist it first if it is expensive.
        """
        clean_text = F.make_valid_utf8(F.coalesce(text, F.lit("")))
        hashed = rows.withColumn("_digest", F.unhex(F.sha2(clean_text, 256)))
        self._remember(hashed.groupBy("_digest").agg(F.first(clean_text).alias("text")))
        joined = join_skewed(hashed, self._known.read(), "_digest").drop("_digest")
        return joined.withColumns(
            {name: F.col("_class"), "chances": F.col("_chances")}
        ).drop("_class", "_chances")

    def _remember(self, texts: DataFrame) -> None:
        """Classify the distinct texts that are not cached yet and upsert their predictions."""
        sc = texts.sparkSession.sparkContext
        inference = self._inference
        committed_batches = self._known.batches()
        if committed_batches:
            texts = texts.join(self._known.read(), "_digest", "left_anti")
        # Sort by hash bucket (slot) so that each wave reads only the Parquet pages containing its texts.
        pending = storage.stage(
            texts.withColumn("slot", F.crc32("_digest") % _SLOTS).sortWithinPartitions(
                "slot"
            )
        )
        num_pending = pending.count()
        if committed_batches and not num_pending:
            return
        num_waves = min(math.ceil(num_pending / inference.wave_texts), _SLOTS) or 1
        usable_cores = min(
            sc.defaultParallelism, num_pending // (num_waves * inference.batch_texts)
        )
        num_tasks = max(
            math.ceil(num_pending / (num_waves * inference.task_texts)), usable_cores, 1
        )
        model_broadcast = sc.broadcast({"files": self._files})

        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # A discarded tokenizer does not release all its memory, so each worker reuses one across tasks.
            worker_cache = model_broadcast.value
            if "network" not in worker_cache:
                worker_cache["network"] = _Network(
                    *worker_cache["files"], inference.max_tokens
                )
            return _predict_batches(
                batches, worker_cache["network"], inference.batch_texts
            )

        for wave in range(num_waves):
            wave_df = pending.filter(
                F.col("slot").between(
                    wave * _SLOTS // num_waves, (wave + 1) * _SLOTS // num_waves - 1
                )
            )
            self._known.upsert(
                wave_df.repartition(num_tasks, "_digest").mapInArrow(
                    predict, _PREDICTION_SCHEMA
                ),
                uuid.uuid4().hex,
            )
        model_broadcast.destroy()
        self.texts_run += num_pending


def batch_by_length(lengths: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Yield the indices of all texts, in batches of at most ``size`` texts of equal length."""
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        yield from np.split(indices, range(size, len(indices), size))


class _Network:
    """A worker's ONNX session and tokenizer. Inference is single-threaded, since Spark already runs one task per core."""

    def __init__(self, model_bytes: bytes, tokenizer_bytes: bytes, max_tokens: int):
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self._session = onnxruntime.InferenceSession(model_bytes, options)
        input_specs = self._session.get_inputs()
        self._types = {
            spec.name: np.int32 if spec.type == "tensor(int32)" else np.int64
            for spec in input_specs
        }
        # A model exported with a fixed sequence length accepts only inputs of that length.
        fixed_length = next(
            (
                size
                for spec in input_specs
                for size in spec.shape[1:]
                if isinstance(size, int)
            ),
            None,
        )
        self._least_tokens = fixed_length or 1
        self.tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
        padding = self.tokenizer.padding or {}
        self._padding = {
            key: padding[key]
            for key in ("direction", "pad_id", "pad_type_id")
            if key in padding
        }
        self.tokenizer.no_padding()
        self.tokenizer.enable_truncation(min(max_tokens, fixed_length or max_tokens))

    def logits(self, encodings: list) -> np.ndarray:
        """Return one row of logits per encoding. All encodings must have the same length."""
        for encoding in encodings:
            encoding.pad(self._least_tokens, **self._padding)
        input_dtypes = self._types.items()
        input_feed = {
            name: np.array(
                [
                    getattr(encoding, _INPUT_TO_ENCODING_ATTR[name])
                    for encoding in encodings
                ],
                dtype,
            )
            for name, dtype in input_dtypes
        }
        return self._session.run(None, input_feed)[0].astype(np.float32)


def _predict_batches(
    batches: Iterator[pa.RecordBatch], model: _Network, size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        encodings = [model.tokenizer.encode(text) for text in batch["text"].to_pylist()]
        index_batches = list(
            batch_by_length(np.array([len(encoding) for encoding in encodings]), size)
        )
        logits = np.concatenate(
            [
                model.logits([encodings[index] for index in indices])
                for indices in index_batches
            ]
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        yield pa.record_batch(
            {
                "_digest": batch["_digest"].take(np.concatenate(index_batches)),
                "_class": logits.argmax(axis=1).astype(np.int32),
                "_chances": pa.array(
                    list(exp_logits / exp_logits.sum(axis=1, keepdims=True))
                ),
            }
        )


def _read_file_bytes(spark: SparkSession, path: str) -> bytes:
    file_df = spark.read.format("binaryFile").load(path)
    row = file_df.filter(F.col("length") <= MAX_FILE_BYTES).select("content").first()
    if row is None:
        raise ValueError(
            f"{path} is empty or larger than the {MAX_FILE_BYTES} bytes that can be broadcast"
        )
    return bytes(row["content"])
