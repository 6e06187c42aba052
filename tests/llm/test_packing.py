import zlib
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from calltide.llm import packing, plans
from calltide.llm.bins import best_fit_decreasing, min_bins_lower_bound, refine_packing
from calltide.llm.packing import tokenize_and_split, pack_pieces, assemble_sequences
from calltide.llm.tokenizer import Tokenizer, WordEncoder
from calltide.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    load_reference_tokenizer,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

FRAGMENTS = [*" \n\t\r.,'aBs1é́\xa0 Σ中😀-", "  ", "'ll", "<|endoftext|>", "word"]


@pytest.mark.parametrize("version", ["word_bpe_49k", "byte_bpe_50k"])
def test_cached_word_encoding_matches_full_text_encoding(version):
    reference_tokenizer = load_reference_tokenizer(version)
    encoder = WordEncoder(reference_tokenizer.to_str(), memo_bytes=2000)
    assert encoder.by_word

    @settings(max_examples=400, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        ids = encoder.encode(pa.array(texts))
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids.values, ids.bounds[1:-1])
        ] == expected

    assert_matches_reference()


def test_falls_back_to_full_text_encoding_when_tokenizer_merges_across_spaces():
    model = tokenizers.models.BPE({"o": 0, " ": 1, "o ": 2}, [("o", " ")])
    encoder = WordEncoder(tokenizers.Tokenizer(model).to_str())
    assert not encoder.by_word and encoder.encode(
        pa.array(["o o"])
    ).values.tolist() == [2, 0]


def test_refine_packing_uses_fewer_bins_than_best_fit():
    lengths = np.array([5, 4, 3, 3, 3, 2])
    initial_bins = best_fit_decreasing(lengths, 10)
    assert initial_bins.max() == 2
    assert np.bincount(refine_packing(lengths, initial_bins, 10), lengths).tolist() == [
        10,
        10,
    ]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=25))
def test_refine_packing_stops_at_lower_bound_or_local_optimum(lengths):
    lengths = np.array(lengths)
    bins = refine_packing(lengths, np.arange(len(lengths)), 30)
    contents = [lengths[bins == bin_id].tolist() for bin_id in range(bins.max() + 1)]
    assert all(0 < sum(items) <= 30 for items in contents) and len(
        contents
    ) >= min_bins_lower_bound(lengths, 30)
    if len(contents) > min_bins_lower_bound(lengths, 30):
        for source_bin, target_bin in permutations(contents, 2):
            for n_from_source, n_from_target in [(1, 0), (1, 1), (2, 1), (1, 2)]:
                deltas = {
                    sum(a) - sum(b)
                    for a in combinations(source_bin, n_from_source)
                    for b in combinations(target_bin, n_from_target)
                }
                assert not any(
                    delta > 0 and sum(source_bin) < sum(target_bin) + delta <= 30
                    for delta in deltas
                )


def test_layout_contains_every_piece_once_without_gaps(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 4095,
        "a " * 4096,
        *(generate_prose(i, 40 * i) for i in range(30)),
    ]
    docs = documents(spark, texts)
    null_id_docs = docs.filter("doc_id = 21").selectExpr("NULL", "text", "NULL", "NULL")
    docs = docs.union(docs.filter("doc_id = 20")).union(null_id_docs)
    layout = plans.build_sequence_layout(
        with_conflicting_columns(docs, "length", "offset", "piece")
    ).collect()

    expected = Counter()
    reference_tokenizer = load_reference_tokenizer("word_bpe_49k")
    for doc_id, text in [*enumerate(texts), (20, texts[20]), (None, texts[21])]:
        ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        for start in range(0, len(ids), 4096):
            piece_ids = ids[start : start + 4096]
            expected[
                doc_id,
                start // 4096,
                start,
                len(piece_ids),
                zlib.crc32(piece_ids.tobytes()),
            ] += 1
    assert (
        Counter(
            (row.doc_id, row.piece, row.start, row.length, row.ids_crc32)
            for row in layout
        )
        == expected
    )

    sequence_lengths = defaultdict(int)
    for row in sorted(layout, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 4096
    assert (
        len(sequence_lengths)
        <= min_bins_lower_bound(np.array([row.length for row in layout]), 4096) + 1
    )


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [generate_prose(i, 1 + i % 7) for i in range(60)]
    pieces = tokenize_and_split(
        documents(spark, texts),
        Tokenizer.named(spark, "byte_bpe_50k"),
        capacity=64,
        end_id=50256,
    )
    decoded = {}
    reference_tokenizer = load_reference_tokenizer("byte_bpe_50k")
    for row in assemble_sequences(
        pack_pieces(pieces, capacity=64, group_sequences=4)
    ).collect():
        parts = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        decoded |= {
            doc_id: reference_tokenizer.decode(ids.tolist())
            for doc_id, ids in zip(row.doc_ids, parts)
        }
    assert decoded == dict(enumerate(texts))


def test_duplicate_rows_are_distributed_across_groups(spark):
    packed = pack_pieces(
        spark.range(900).selectExpr("7 AS doc_id", "1 AS length", "'mine' AS offset"),
        group_pieces=100,
    )
    sizes = [
        size for _, size in collect_sorted_rows(packed.groupBy("sequence_id").count())
    ]
    assert sum(sizes) == 900 and max(sizes) < 150


def test_packing_is_unchanged_when_groups_share_a_task(spark, monkeypatch):
    pieces = spark.range(900).selectExpr("id AS doc_id", "1 + id % 50 AS length")
    expected = collect_sorted_rows(pack_pieces(pieces, capacity=64, group_pieces=100))
    monkeypatch.setattr(packing, "MAX_TASKS", 2)
    packed = pack_pieces(pieces, capacity=64, group_pieces=100)
    assert (
        collect_sorted_rows(packed) == expected
        and packed.selectExpr("spark_partition_id()").distinct().count() == 2
    )


def test_empty_input_returns_no_rows_and_oversized_piece_raises(spark):
    assert plans.build_sequence_layout(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="length from 1 to 8"):
        pack_pieces(create_local_df(spark, [(9,)], "length long"), capacity=8)
