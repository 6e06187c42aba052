"""Small synthetic corpora for tests."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable

import tokenizers
from pyspark.sql import DataFrame, SparkSession

from calltide.session import create_local_df

DOCUMENTS_DDL = "doc_id long, text string, lang string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "two words",
    "12 345 !!",
    "Ünï cödé 中文 😀 İ",
    "a\0b\x0bc\xa0d",
    "ab " * 30_000,
]


def generate_prose(seed: int, n_words: int = 60, letters: str = "aeiounrstlm") -> str:
    """Generate sentences of random words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n_words)]
    return " ".join(
        f"{' '.join(words[start : start + 9]).capitalize()}."
        for start in range(0, n_words, 9)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return create_local_df(
        spark, [(i, text, "en", "web") for i, text in enumerate(texts)], DOCUMENTS_DDL
    )


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, plus a map column with a dot in its name."""
    return docs.selectExpr(
        "*", *(f"'mine' AS {name}" for name in names), "map(1, 2) AS `a.b`"
    )


def load_reference_tokenizer(version: str) -> tokenizers.Tokenizer:
    """Load a tokenizer from ``TOKENIZER_DIR`` directly with the ``tokenizers`` library."""
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], f"{version}.json")
    )
