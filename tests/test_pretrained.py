"""Tests for inference with a user-supplied ONNX model, using a tiny synthetic model."""

import json
import os
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from coursegauge.operators import pretrained
from coursegauge.operators.pretrained import (
    InferenceConfig,
    PretrainedModel,
    batch_by_length,
)
from coursegauge.sources import storage
from tests.comparison import collect_dicts

pytest.importorskip("onnxruntime")
tokenizers = pytest.importorskip("tokenizers")

# Each occurrence of a keyword adds 1 to the logit of the class at its index.
CLASS_KEYWORDS = ["disappointing", "boring", "average", "helpful", "loved"]
FLOAT, INT32, INT64 = 1, 6, 7


def encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def field(field_number: int, *values: int | bytes) -> bytes:
    """Encode a protobuf field, repeated once per value."""
    return b"".join(
        (
            encode_varint(field_number << 3) + encode_varint(value)
            if isinstance(value, int)
            else encode_varint(field_number << 3 | 2)
            + encode_varint(len(value))
            + value
        )
        for value in values
    )


def build_onnx_voting_model(
    num_classes: int = 5, fixed_tokens: int | None = None, id_type: int = INT64
) -> bytes:
    """Build a serialized ONNX model: logits = Flatten(ReduceSum(Gather(votes, input_ids), axis))."""
    nodes = [
        (b"Gather", [b"votes", b"input_ids"], b"rows"),
        (b"ReduceSum", [b"rows", b"axis"], b"sums"),
        (b"Flatten", [b"sums"], b"logits"),
    ]
    initializers = [
        (b"votes", np.eye(7, num_classes, -2, dtype="<f4"), FLOAT),
        (b"axis", np.array([1], "<i8"), INT64),
    ]

    def encode_value_info(name: bytes, elem_type: int, shape: bytes = b"") -> bytes:
        return field(1, name) + field(2, field(1, field(1, elem_type) + shape))

    shape = (
        field(2, field(1, field(2, b"texts"), field(1, fixed_tokens)))
        if fixed_tokens
        else b""
    )
    graph = field(2, b"voting") + field(
        11,
        encode_value_info(b"input_ids", id_type, shape),
        encode_value_info(b"attention_mask", id_type, shape),
    )
    for op_type, inputs, output in nodes:
        graph += field(1, field(1, *inputs) + field(2, output) + field(4, op_type))
    for name, values, data_type in initializers:
        graph += field(
            5,
            field(1, *values.shape)
            + field(2, data_type)
            + field(8, name)
            + field(9, values.tobytes()),
        )
    return (
        field(1, 8)
        + field(7, graph + field(12, encode_value_info(b"logits", FLOAT)))
        + field(8, field(2, 13))
    )


def write_model(
    model_dir: Path, class_keywords: list[str] = CLASS_KEYWORDS, **model_kwargs: int
) -> str:
    model_dir.mkdir(exist_ok=True)
    vocab = {
        word: index for index, word in enumerate(["[PAD]", "[UNK]", *class_keywords])
    }
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel(vocab, unk_token="[UNK]")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(model_dir / "tokenizer.json"))
    (model_dir / "model.onnx").write_bytes(build_onnx_voting_model(**model_kwargs))
    return str(model_dir)


@pytest.fixture(scope="module")
def model(tmp_path_factory) -> str:
    return write_model(tmp_path_factory.mktemp("model"))


def classify_texts(spark, classifier: PretrainedModel, texts) -> list[dict]:
    df = spark.createDataFrame(pa.table({"body": pa.array(list(texts), pa.string())}))
    return collect_dicts(classifier.classify(df, "body", "label"))


def predict_labels(spark, classifier: PretrainedModel, texts) -> dict:
    return {
        row["body"]: row["label"] for row in classify_texts(spark, classifier, texts)
    }


@pytest.mark.parametrize(
    "network",
    [{}, {"fixed_tokens": 6, "id_type": INT32}],
    ids=["any length", "one length"],
)
def test_texts_are_padded_and_truncated_to_token_limit(spark, tmp_path, network):
    cases = {
        "loved": 4,
        "so boring boring helpful": 1,
        "a b c average loved loved": 2,
        "helpful": 3,
        "": 0,
        None: 0,
    }
    classifier = PretrainedModel(
        spark,
        write_model(tmp_path, **network),
        InferenceConfig(max_tokens=4, batch_texts=3),
    )
    assert predict_labels(spark, classifier, cases) == cases


def test_model_is_loaded_once_per_worker(spark, model, tmp_path, monkeypatch):
    original_network = pretrained._Network
    log_path = str(tmp_path / "loads")

    def spy_network(*args):
        with open(log_path, "a") as file:
            file.write(f"{os.getpid()}\n")
        return original_network(*args)

    monkeypatch.setattr(pretrained, "_Network", spy_network)
    cases = {
        f"{CLASS_KEYWORDS[number % 5]} {number}": number % 5 for number in range(100)
    }
    assert (
        predict_labels(
            spark, PretrainedModel(spark, model, InferenceConfig(task_texts=1)), cases
        )
        == cases
    )
    worker_pids = Path(log_path).read_text().split()
    assert len(worker_pids) == len(set(worker_pids))


def test_batch_by_length_groups_texts_of_equal_length():
    batches = batch_by_length(np.array([3, 1, 3, 3, 0, 3, 3]), 2)
    assert [batch.tolist() for batch in batches] == [[4], [1], [0, 2], [3, 5], [6]]


def test_duplicate_texts_are_classified_once_and_every_row_gets_probabilities(
    spark, model, large_scale
):
    texts = (
        ["loved it"] * 200
        + [" ".join(pair) for pair in product(CLASS_KEYWORDS, repeat=2)]
        + ["boring " * 50_000]
    )
    classifier = PretrainedModel(spark, model)
    rows = classify_texts(spark, classifier, texts)
    assert classifier.texts_run == 27 and sorted(row["body"] for row in rows) == sorted(
        texts
    )
    for row in rows:
        exp_logits = np.exp(
            [row["body"].split()[:64].count(word) for word in CLASS_KEYWORDS]
        )
        assert row["label"] == exp_logits.argmax() and row["chances"] == pytest.approx(
            exp_logits / exp_logits.sum(), abs=1e-6
        )


def test_interrupted_run_resumes_from_last_checkpoint(
    spark, model, tmp_path, monkeypatch
):
    expected = {f"{n} {CLASS_KEYWORDS[n % 5]}": n % 5 for n in range(40)}
    original_write_once = storage.write_once
    interrupted, resumed = (
        PretrainedModel(spark, model, InferenceConfig(wave_texts=20), str(tmp_path))
        for _ in range(2)
    )

    def write_then_fail(df, path):
        original_write_once(df, path)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(storage, "write_once", write_then_fail)
        predict_labels(spark, interrupted, expected)
    checkpointed_count = spark.read.parquet(f"{tmp_path}/*/*").count()
    assert predict_labels(spark, resumed, expected) == expected
    assert 0 < checkpointed_count < 40 and resumed.texts_run == 40 - checkpointed_count


def test_prediction_cache_is_keyed_by_model_and_token_limit(spark, model, tmp_path):
    text = "boring loved loved"
    reversed_model = write_model(tmp_path / "reversed", CLASS_KEYWORDS[::-1])
    for model_dir, max_tokens, label, cache_misses in [
        (model, 3, 4, 1),
        (model, 1, 1, 1),
        (reversed_model, 3, 0, 1),
        (model, 3, 4, 0),
    ]:
        classifier = PretrainedModel(
            spark,
            model_dir,
            InferenceConfig(max_tokens=max_tokens),
            str(tmp_path / "memory"),
        )
        assert (predict_labels(spark, classifier, [text]), classifier.texts_run) == (
            {text: label},
            cache_misses,
        )


def test_empty_input_returns_no_rows(spark, model):
    assert classify_texts(spark, PretrainedModel(spark, model), []) == []
