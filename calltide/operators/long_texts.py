"""Parallel chunking of texts that are too long for one task and are stored as numbered passages.

Each chunk boundary depends on the previous one, so chunking appears sequential. However, the only
state a passage needs from the preceding text is the length of the open (unfinished) chunk. Each
passage therefore precomputes, in parallel, the final open chunk length for every possible initial
length. One sequential pass over these small tables then resolves each passage's actual carryover.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from calltide.functions.chunking import TAB_SIZE, TextSplitter, normalize_whitespace
from calltide.functions.expressions import compute_once, derive
from calltide.operators.joins import lookup_join
from calltide.operators.scoring import Scorer, classify_chunks
from calltide.session import materialize

# Split a passage into head (through the first word), body (through the last word) and foot (the remainder).
_WORD_END = r"(?:\S(?= |\Z))"
_PASSAGE_PARTS_PATTERN = re.compile(
    rf"(?P<head>.*?{_WORD_END}|)(?P<body>.*{_WORD_END}|)(?P<foot>.*)", re.DOTALL
)
_BOUNDARIES_DDL = (
    "words string, head string, ending string, foot string, open_lengths array<int>"
)


def predict_passages(
    passages_df: DataFrame, keys: Sequence[str], scorer: Scorer
) -> DataFrame:
    """Return chunk predictions for each group's ``text``, concatenated in ``passage_no`` order.

    ``passages_df`` is read twice. ``chunk_index`` is a sort key within each group, not a sequential index.
    """
    passage_keys = [*keys, "passage_no"]
    splitter = TextSplitter(scorer.width)

    @pandas_udf(_BOUNDARIES_DDL)
    def boundaries_udf(texts: pd.Series, tab_offsets: pd.Series) -> pd.DataFrame:
        boundaries = [
            _extract_boundaries(normalize_whitespace(text, offset), splitter)
            for text, offset in zip(texts, tab_offsets)
        ]
        return pd.DataFrame(boundaries)

    with_offsets_df = lookup_join(
        passages_df, _compute_tab_offsets(passages_df, keys), passage_keys
    )
    boundaries_df = materialize(
        compute_once(with_offsets_df, boundaries_udf("text", "column")).drop(
            "text", "column"
        )
    )
    carryover_df = (
        boundaries_df.drop("words")
        .groupBy(*keys)
        .applyInPandas(
            lambda boundaries: _compute_carryover_text(
                boundaries, passage_keys, splitter
            ),
            passages_df.select(*passage_keys).schema.toDDL()
            + ", before string, after string",
        )
    )
    # A passage's last chunk is still open, so it carries over to the next passage if there is one.
    texts_df = derive(
        lookup_join(boundaries_df, carryover_df, passage_keys),
        text="concat_ws('', before, words, after)",
    )
    return (
        classify_chunks(
            texts_df,
            {"predictions": scorer.classifier},
            "text",
            scorer.width,
            scorer.batch_size,
        )
        .selectExpr(
            *passage_keys,
            "size(predictions) - int(after IS NULL) AS n_closed",
            "posexplode(predictions)",
        )
        .where("pos < n_closed")
        .selectExpr(
            *keys, "struct(passage_no, pos) AS chunk_index", "col.label", "col.score"
        )
    )


def _compute_tab_offsets(passages_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each passage's starting offset from the previous tab stop."""
    partition_keys = ", ".join(keys)
    trailing_length = r"length(element_at(split(text, r'[\t\n\r]'), -1))"
    return (
        passages_df.selectExpr(
            *keys,
            "passage_no",
            f"{trailing_length} AS since_stop",
            "length(text) AS length",
        )
        .transform(
            derive,
            stretch=f"count_if(since_stop < length) OVER (PARTITION BY {partition_keys} ORDER BY passage_no)",
        )
        .transform(
            derive,
            at_end=f"sum(since_stop) OVER (PARTITION BY {partition_keys}, stretch ORDER BY passage_no)",
        )
        .transform(
            derive,
            column=f"lag(at_end, 1, 0) OVER (PARTITION BY {partition_keys} ORDER BY passage_no) % {TAB_SIZE}",
        )
        .select(*keys, "passage_no", "column")
    )


def _extract_boundaries(
    text: str, splitter: TextSplitter
) -> tuple[str, str, str, str, list[int]]:
    head, body, foot = _PASSAGE_PARTS_PATTERN.fullmatch(text).groups()
    return (
        head + body,
        head,
        body[-splitter.width :],
        foot,
        splitter.last_chunk_lengths(body),
    )


def _compute_carryover_text(
    boundaries: pd.DataFrame, place: list[str], splitter: TextSplitter
) -> pd.DataFrame:
    """Compute the carryover text ``before`` each non-blank passage and the trailing text ``after`` the last.

    ``place`` lists the key columns that identify a passage.
    """
    boundaries = boundaries.sort_values("passage_no", ignore_index=True)
    prefixes, open_chunk, whitespace = {0: ""}, "", ""
    for passage in boundaries.itertuples():
        if passage.head:
            prefixes[passage.Index] = open_chunk + whitespace
            open_chunk = splitter(open_chunk + whitespace + passage.head)[-1]
            open_chunk = (open_chunk + passage.ending)[
                -passage.open_lengths[len(open_chunk) - 1] :
            ]
            whitespace = ""
        whitespace += passage.foot
    suffixes = [None] * (len(prefixes) - 1) + [whitespace]
    return boundaries.loc[list(prefixes), place].assign(
        before=list(prefixes.values()), after=suffixes
    )
