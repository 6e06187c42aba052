import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from calltide.llm.fingerprints import Fingerprinter, parse_levels
from calltide.llm.successors import with_next_text
from calltide.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_close, collect_sorted_rows

EDGE_CASE_IDS = [
    -(2**63),
    2**63 - 1,
    2**63 - 1,
    None,
    *[40] * 150,
    *random.Random(1).sample(range(999), 300),
]


def get_row_phrases(texts, row):
    return [
        [
            (name, start, length)
            for owner, name, start, length in phrases
            if owner == row
        ]
        for level in parse_levels(pa.array(texts))
        if row in level.owners
        and (phrases := zip(level.owners, level.names, level.starts, level.lengths))
    ]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.text("abcé😀", max_size=200) | st.text(max_size=60), min_size=3, max_size=3
    )
)
def test_each_level_partitions_text_independently_of_adjacent_rows(texts):
    levels = get_row_phrases(texts, 1)
    substring_by_name = {}
    n_symbols = len(texts[1])
    assert levels == get_row_phrases(texts[1:2], 0)
    for phrases in levels:
        substrings = [texts[1][start : start + length] for _, start, length in phrases]
        assert "".join(substrings) == texts[1] and len(phrases) <= max(
            1, n_symbols // 2
        )
        assert all(
            substring_by_name.setdefault(name, substring) == substring
            for (name, *_), substring in zip(phrases, substrings)
        )
        n_symbols = len(phrases)
    assert n_symbols == min(1, len(texts[1]))


def test_inner_phrases_are_shift_invariant(spark):
    passage = generate_prose(1, 400)
    prefixes = [generate_prose(2, 50)[:n] for n in range(40)]
    phrases = Fingerprinter().phrases(
        documents(spark, [f"{prefix}{passage}{prefix}" for prefix in prefixes])
    )
    inner_phrases = [set() for _ in prefixes]
    for row in phrases.filter("level <= 3").collect():
        if 250 <= row.start - row.doc_id <= len(passage) - 250:
            inner_phrases[row.doc_id].add(
                (row.level, row.start - row.doc_id, row.length, row.name)
            )
    assert len(inner_phrases[0]) > 100 and all(
        doc_phrases == inner_phrases[0] for doc_phrases in inner_phrases
    )


def test_similarity_reflects_text_overlap(spark):
    text = generate_prose(1, 2000)
    other = generate_prose(2, 2000)
    variants = [
        text,
        f"Shifted. {text}",
        text[: len(text) // 2] + other[: len(text) // 2],
        other,
        None,
    ]
    pairs = create_local_df(
        spark,
        [(i, text, variant) for i, variant in enumerate(variants)],
        "i int, text string, own string",
    )
    rows = sorted(
        Fingerprinter()
        .compare(with_conflicting_columns(pairs, "near_own"), {"own": "own"})
        .collect()
    )
    same, shifted, half, unrelated, null = (row.near_own for row in rows)
    assert (
        same == 1
        and shifted > 0.9
        and 0.2 < half < 0.5
        and unrelated < 0.05
        and null == 0
    )
    assert [row.fingerprint == row.own_fingerprint for row in rows] == [
        True,
        False,
        False,
        False,
        False,
    ]


def test_similarity_of_short_texts_equals_exact_jaccard(spark):
    texts = [generate_prose(1, 20), generate_prose(1, 20)[:70] + generate_prose(2, 8)]
    fingerprinter = Fingerprinter()
    docs = documents(spark, texts)
    a, b = (
        {row.name for row in fingerprinter.phrases(docs).collect() if row.doc_id == i}
        for i in (0, 1)
    )
    left, right = (
        pa.array([row.fingerprint])
        for row in sorted(fingerprinter.fingerprints(docs).collect())
    )
    assert fingerprinter.likeness(left, right) == pytest.approx(
        np.array([len(a & b) / len(a | b)])
    )


def test_similarity_of_long_texts_uses_all_phrases(spark):
    text = generate_prose(1, 20_000)
    texts = [
        text,
        f"{text[:5000]}#{text[5001:]}",
        generate_prose(2, 20_000).upper() + text[9000:9300],
    ]
    fingerprinter = Fingerprinter()
    docs = documents(spark, texts)
    phrases = collect_sorted_rows(fingerprinter.phrases(docs), "doc_id", "name")
    hash_sets = [
        {name >> 32 for doc_id, name in phrases if doc_id == i} for i in range(3)
    ]
    pairs = create_local_df(
        spark,
        [(i, text, variant) for i, variant in enumerate(texts)],
        "i int, text string, own string",
    )
    _, similarities, fingerprints = zip(
        *collect_sorted_rows(
            fingerprinter.compare(pairs, {"own": "own"}),
            "i",
            "near_own",
            "own_fingerprint",
        )
    )

    assert similarities == pytest.approx(
        [
            len(hash_sets[0] & hashes) / len(hash_sets[0] | hashes)
            for hashes in hash_sets
        ]
    )
    assert 1 == similarities[0] > similarities[1] > similarities[2] > 0
    assert list(enumerate(fingerprints)) == collect_sorted_rows(
        fingerprinter.fingerprints(docs), "doc_id", "fingerprint"
    )


def test_fingerprints_match_only_for_identical_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "a" * 999, "a" * 1000, "ab " * 30_001, "ab", "ba"] * 2
    fingerprinted = Fingerprinter().fingerprints(
        with_conflicting_columns(documents(spark, texts), "fingerprint")
    )
    rows = {
        (text or "", fingerprint)
        for text, fingerprint in collect_sorted_rows(
            fingerprinted, "text", "fingerprint"
        )
    }
    assert (
        len(rows)
        == len({text or "" for text in texts})
        == len({fingerprint for _, fingerprint in rows})
    )
    assert set(
        collect_sorted_rows(
            Fingerprinter().compare(documents(spark, texts), {"self": "text"}),
            "near_self",
        )
    ) == {(1,)}
    assert Fingerprinter().fingerprints(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "ids",
    [[], [5], [None, None], EDGE_CASE_IDS],
    ids=["none", "one", "nameless", "many"],
)
def test_with_next_text_adds_text_of_next_doc_id(spark, ids):
    rows = [
        (doc_id, None if i % 50 == 7 else "t" * (i % 9) + str(i))
        for i, doc_id in enumerate(ids)
    ]
    sorted_ids = sorted(set(ids), key=lambda doc_id: (doc_id is None, doc_id))
    texts_per_id = [
        [text or "" for other_id, text in rows if other_id == doc_id]
        for doc_id in sorted_ids
    ]
    min_crc_texts = [
        min(texts, key=lambda text: zlib.crc32(text.encode())) for texts in texts_per_id
    ]
    next_text_by_id = dict(zip(sorted_ids, min_crc_texts[1:] + min_crc_texts[:1]))
    paired = with_next_text(
        with_conflicting_columns(
            create_local_df(spark, rows, "doc_id long, text string"), "zone"
        ),
        zone_rows=10,
    )
    assert_close(
        collect_sorted_rows(paired),
        [(doc_id, text or "", next_text_by_id[doc_id]) for doc_id, text in rows],
    )
