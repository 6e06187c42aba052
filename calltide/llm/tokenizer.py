"""Pretrained tokenizer for Spark executors, with a per-worker cache so each distinct word is encoded once."""

from __future__ import annotations

import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from calltide.llm.arrays import RaggedArray, to_binary_array
from calltide.llm.texts import blocks, utf8_bytes
from calltide.session import TooLargeError

MAX_FILE_BYTES = 64 << 20
CACHE_BYTES = 64 << 20
# Each block requires a full scan of the word cache; large blocks amortize that cost.
BLOCK_BYTES = 6 << 20

_PROBE_TEXT = "It's 12,345.6 km...  Go on,\nnow .\n\n\tCafé   ́naïve (x)! 'll 中文 a.b,c \r\n end "


@dataclass(frozen=True)
class Tokenizer:
    """A ``tokenizers`` definition broadcast to the executors. ``version`` is the stem of its file name."""

    version: str
    shared: Broadcast

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> Tokenizer:
        """Read a tokenizer JSON file on the driver and broadcast it. Executors do not need access to the path."""
        file = Path(path)
        if file.stat().st_size > MAX_FILE_BYTES:
            raise TooLargeError(f"{path} has more than {MAX_FILE_BYTES} bytes")
        return cls(
            file.stem,
            spark.sparkContext.broadcast(
                {"definition": file.read_text(encoding="utf-8")}
            ),
        )

    @classmethod
    def named(
        cls, spark: SparkSession, version: str, folder: str | None = None
    ) -> Tokenizer:
        """Load ``<version>.json`` from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        return cls.from_file(
            spark,
            os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{version}.json"),
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text, without truncation or special tokens."""
        # Workers reuse broadcast values across tasks, so an encoder cached in the value is reused too.
        worker_state = self.shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = WordEncoder(worker_state["definition"])
        return worker_state["encoder"].encode(texts)


class WordEncoder:
    """Splits texts at boundaries shared by word-based and byte-level BPE, and caches each word's token ids.

    Falls back to encoding whole texts if splitting changes the token ids of a probe text.
    """

    def __init__(self, definition: str, memo_bytes: int = CACHE_BYTES) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo_bytes = memo_bytes
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        probe = pa.array([_PROBE_TEXT])
        self.by_word = np.array_equal(
            self._encode_by_word(probe).values, self._encode_whole(probe).flatten()
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        return (
            self._encode_by_word(texts)
            if self.by_word
            else RaggedArray.of(self._encode_whole(texts))
        )

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        id_chunks = [self._ids[:0]]
        for row_slice in blocks(texts):
            encodings = self._tokenizer.encode_batch_fast(
                texts[row_slice].to_pylist(), add_special_tokens=False
            )
            id_chunks.append(
                pa.array([encoding.ids for encoding in encodings], self._ids.type)
            )
        return pa.concat_arrays(id_chunks)

    def _encode_by_word(self, texts: pa.Array) -> RaggedArray:
        text_bytes = utf8_bytes(texts)
        word_offsets = np.append(
            np.flatnonzero(_is_word_start(text_bytes)), len(text_bytes.values)
        )
        words = to_binary_array(text_bytes.values, word_offsets).dictionary_encode()
        ids = RaggedArray.of(self._recall(words.dictionary).take(words.indices))
        # The growing cache never fits in the buffers it frees, so the allocator cannot reuse them.
        pa.default_memory_pool().release_unused()
        return RaggedArray(
            ids.values, ids.bounds[np.searchsorted(word_offsets, text_bytes.bounds)]
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, encoding and caching any misses.

        When the cache is full, its newer half is evicted because it holds the rarer words.
        """
        if self._words.nbytes + self._ids.nbytes > self._memo_bytes:
            midpoint = len(self._words) // 2
            self._words, self._ids = self._words[:midpoint], self._ids[:midpoint]
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._ids, self._words = (
            pa.concat_arrays(
                [self._ids, self._encode_whole(uncached_words.cast(pa.string()))]
            ),
            pa.concat_arrays([self._words, uncached_words]),
        )
        return self._ids.take(cache_indices)


def _is_word_start(text_bytes: RaggedArray) -> np.ndarray:
    """Return a mask of the bytes that start a word.

    A word starts at the first byte of a text, a space adjacent to visible ASCII, a newline after
    visible ASCII, or a period or comma after a letter.
    """
    byte = text_bytes.values
    is_visible = (byte > 0x20) & (byte < 0x7F)
    is_letter = ((byte | 0x20) >= ord("a")) & ((byte | 0x20) <= ord("z"))
    is_space = byte == ord(" ")
    return (
        text_bytes.is_first
        | (is_space & np.roll(is_visible & ~text_bytes.is_first, -1))
        | ((is_space | (byte == ord("\n"))) & np.roll(is_visible, 1))
        | (((byte == ord(".")) | (byte == ord(","))) & np.roll(is_letter, 1))
    )
