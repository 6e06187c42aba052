"""ONNX Runtime inference for a pretrained transformer, such as DistilBERT fine-tuned on SST-2."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from calltide.models.classifier import PredictFunction
from calltide.session import TooLargeError

MODEL_FILES = ("model.onnx", "tokenizer.json", "config.json")
MAX_MODEL_BYTES = 1 << 30
DEFAULT_MAX_TOKENS = 512


def read_model_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``name``, ``length`` and ``content`` of each of the ``MODEL_FILES``."""
    files = spark.read.format("binaryFile").load(
        [f"{folder}/{name}" for name in MODEL_FILES]
    )
    return files.selectExpr(
        "substring_index(path, '/', -1) AS name", "length", "content"
    )


@dataclass(frozen=True)
class Transformer:
    """A sequence classifier exported to ONNX, with its tokenizer.

    Texts are never truncated: prediction fails for a text that exceeds the maximum sequence length.
    Texts are sorted by length and run in batches of ``rows_per_run`` to minimize padding.
    """

    graph: Broadcast
    tokenizer_json: str
    labels: tuple[str, ...]
    max_tokens: int = DEFAULT_MAX_TOKENS
    pad_id: int = 0
    rows_per_run: int = 32

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Transformer:
        """Load the ``MODEL_FILES`` from any Spark-readable folder and broadcast the model to the executors."""
        return cls.from_files(read_model_files(spark, folder))

    @classmethod
    def from_files(cls, files: DataFrame) -> Transformer:
        """Load the model from the output of ``read_model_files`` and broadcast it to the executors."""
        if files.groupBy().sum("length").first()[0] > MAX_MODEL_BYTES:
            raise TooLargeError(f"The model is larger than {MAX_MODEL_BYTES} bytes")
        content_by_name = dict(files.select("name", "content").collect())
        graph, tokenizer_bytes, config_bytes = (
            bytes(content_by_name[name]) for name in MODEL_FILES
        )
        config = json.loads(config_bytes)
        labels = config["id2label"]
        return cls(
            graph=files.sparkSession.sparkContext.broadcast(graph),
            tokenizer_json=tokenizer_bytes.decode(),
            labels=tuple(labels[str(index)].upper() for index in range(len(labels))),
            max_tokens=config.get("max_position_embeddings", DEFAULT_MAX_TOKENS),
            pad_id=config.get("pad_token_id") or 0,
        )

    def load(self) -> PredictFunction:
        import onnxruntime
        from tokenizers import Tokenizer

        # Stay single-threaded, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(
            self.graph.value, options, providers=["CPUExecutionProvider"]
        )
        input_names = [node.name for node in session.get_inputs()]
        tokenizer = Tokenizer.from_str(self.tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def compute_logits(sequences: list[list[int]]) -> np.ndarray:
            lengths = np.array([len(sequence) for sequence in sequences])
            mask = np.arange(lengths.max()) < lengths[:, None]
            ids = np.full(mask.shape, self.pad_id, np.int64)
            ids[mask] = np.concatenate(sequences)
            inputs = {
                "input_ids": ids,
                "attention_mask": mask.astype(np.int64),
                "token_type_ids": np.zeros_like(ids),
            }
            return session.run(None, {name: inputs[name] for name in input_names})[0]

        # Fail fast on a broken model; otherwise every text would get the neutral fallback later.
        if compute_logits([tokenizer.encode("hello").ids]).shape != (
            1,
            len(self.labels),
        ):
            raise ValueError(
                f"The model's first output is not one logit for each of {self.labels}"
            )

        def predict(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
            sequences = [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(texts.to_pylist())
            ]
            lengths = np.array([len(sequence) for sequence in sequences])
            failed = (lengths == 0) | (lengths > self.max_tokens)
            rows_by_length = [
                row for row in np.argsort(lengths, kind="stable") if not failed[row]
            ]
            logits = np.zeros((len(texts), len(self.labels)))
            for start in range(0, len(rows_by_length), self.rows_per_run):
                batch_rows = rows_by_length[start : start + self.rows_per_run]
                logits[batch_rows] = compute_logits(
                    [sequences[row] for row in batch_rows]
                )
            confidence = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(
                axis=1
            )
            label_ids = pa.array(logits.argmax(axis=1), mask=failed)
            return pa.array(self.labels).take(label_ids), pa.array(
                confidence, mask=failed
            )

        return predict
