"""A minimal valid ONNX model for tests. Its two logits are the counts of the tokens 'bad' and 'good'."""

import json
from pathlib import Path

import numpy as np
import tokenizers

INT64, DOUBLE = 7, 11


def export_counting_model(model_dir: Path, labels: list[str]) -> None:
    """Write the tokenizer, config and model of a classifier with a four-token limit. 'bad' is also the pad token."""
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"bad": 0, "good": 1, "?": 2}, unk_token="?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.enable_truncation(2)
    tokenizer.save(str(model_dir / "tokenizer.json"))
    (model_dir / "config.json").write_text(
        json.dumps({"id2label": dict(enumerate(labels)), "max_position_embeddings": 4})
    )

    # The keys are field numbers from onnx.proto.
    nodes = [
        {1: ["votes", "input_ids"], 2: "voted", 4: "Gather"},
        {1: "attention_mask", 2: "mask", 4: "Cast", 5: {1: "to", 3: DOUBLE, 20: 2}},
        {
            1: ["voted", "mask"],
            2: "logits",
            4: "Einsum",
            5: {1: "equation", 4: "btl,bt->bl", 20: 3},
        },
    ]
    graph = {
        1: nodes,
        5: {1: [3, 2], 2: DOUBLE, 8: "votes", 9: np.eye(3, 2).tobytes()},
        11: [{1: name, 2: {1: {1: INT64}}} for name in ("input_ids", "attention_mask")],
        12: {1: "logits", 2: {1: {1: DOUBLE}}},
    }
    (model_dir / "model.onnx").write_bytes(encode({1: 8, 7: graph, 8: {2: 13}}))


def encode(message: dict) -> bytes:
    """Serialize integers, strings and nested messages to protobuf wire format. Lists become repeated fields."""
    encoded = b""
    for field_number, values in message.items():
        for value in values if isinstance(values, list) else [values]:
            if isinstance(value, int):
                encoded += encode_varint(field_number << 3) + encode_varint(value)
            else:
                payload = (
                    encode(value)
                    if isinstance(value, dict)
                    else value.encode() if isinstance(value, str) else value
                )
                encoded += (
                    encode_varint(field_number << 3 | 2)
                    + encode_varint(len(payload))
                    + payload
                )
    return encoded


def encode_varint(value: int) -> bytes:
    """Encode an integer as a protobuf varint: seven bits per byte, least significant group first."""
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + encode_varint(value // 128)
    )
