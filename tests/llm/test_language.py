import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from calltide.llm import plans
from calltide.llm.language import LanguageIdentifier
from calltide.session import create_local_df
from tests.llm.corpus import (
    DOCUMENTS_DDL,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import get_data_folder, collect_sorted_rows

TRAINING_TEXTS = {
    "aa": [generate_prose(i, letters="aeinst") for i in range(5)],
    "bb": [generate_prose(i, letters="öukzsé") for i in range(5)] + ["k", ""],
}


def reference_ppm_bits(training_texts, text, order):
    """Return the code length of ``text`` in bits under byte-level PPM with escape method C and exclusions."""
    counts = defaultdict(Counter)
    for data in (b"\xff" * order + sample.encode() for sample in training_texts):
        for pos in range(order, len(data)):
            for depth in range(order + 1):
                counts[data[pos - depth : pos]][data[pos]] += 1
    bits, data = 0.0, b"\xff" * order + text.encode()
    for pos in range(order, len(data)):
        excluded = set()
        for byte_counts in filter(
            None, (counts[data[pos - depth : pos]] for depth in range(order, -1, -1))
        ):
            total = sum(
                n for byte, n in byte_counts.items() if byte not in excluded
            ) + len(byte_counts)
            bits -= math.log2((byte_counts[data[pos]] or len(byte_counts)) / total)
            if data[pos] in byte_counts:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def fit_identifier(spark, texts_by_lang=TRAINING_TEXTS, **options):
    rows = [
        (1, text, lang, None) for lang, texts in texts_by_lang.items() for text in texts
    ]
    invalid_rows = [(2, "unlabelled", None, None), (3, None, "cc", None)]
    return LanguageIdentifier.fit(
        with_conflicting_columns(
            create_local_df(spark, rows + invalid_rows, DOCUMENTS_DDL), "label"
        ),
        **options,
    )


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_ppm(spark, order):
    identifier = fit_identifier(spark, order=order)
    texts = [
        "",
        "s",
        generate_prose(1, letters="aeinst"),
        generate_prose(99, letters="öukzsé"),
        "unseen 中文 bytes",
    ]
    expected = [
        [reference_ppm_bits(training_texts, text, order) for text in texts]
        for training_texts in TRAINING_TEXTS.values()
    ]
    assert identifier.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))
    for context in (b"nestin", b"??????"):
        ngrams = int.from_bytes(context) << 8 | np.arange(256)
        assert np.exp2(-identifier.trees["aa"].bits(ngrams)).sum() == pytest.approx(1)


def test_keeps_edge_case_rows_and_marks_texts_without_letters_undetermined(spark):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "score", "Lang_Pred"
    )
    identifier = fit_identifier(spark)
    rows = collect_sorted_rows(
        identifier.identify(docs.union(docs)), "doc_id", "lang_pred", "score"
    )
    assert rows[::2] == rows[1::2] and len(rows) == 2 * len(EDGE_CASE_TEXTS)
    assert [
        doc_id for doc_id, lang, score in rows[::2] if (lang, score) == ("und", 0)
    ] == [0, 1, 2, 5]
    assert all(
        lang in TRAINING_TEXTS and 0.5 <= score <= 1
        for _, lang, score in rows
        if lang != "und"
    )
    assert identifier.identify(documents(spark, [])).isEmpty()


def test_prediction_uses_full_text_and_breaks_ties_alphabetically(spark):
    docs = documents(
        spark, [generate_prose(7, 300, "aeinst") + generate_prose(8, 3000, "öukzsé")]
    )
    assert collect_sorted_rows(fit_identifier(spark).identify(docs), "lang_pred") == [
        ("bb",)
    ]
    tied_identifier = fit_identifier(spark, {"zz": ["same"], "yy": ["same"]})
    assert collect_sorted_rows(
        tied_identifier.identify(docs), "lang_pred", "score"
    ) == [("yy", 0.5)]
    assert collect_sorted_rows(
        fit_identifier(spark, {}).identify(docs), "lang_pred", "score"
    ) == [("und", 0)]


def test_downsamples_only_languages_over_byte_limit(spark):
    texts_by_lang = {
        "aa": [generate_prose(i) for i in range(200)],
        "bb": TRAINING_TEXTS["bb"],
    }
    full = fit_identifier(spark, texts_by_lang)
    sampled = fit_identifier(spark, texts_by_lang, bytes_per_language=5000)
    assert (
        len(sampled.trees["aa"].depths[-1].grams)
        < len(full.trees["aa"].depths[-1].grams) / 2
    )
    assert np.array_equal(
        sampled.trees["bb"].depths[-1].gram_bits, full.trees["bb"].depths[-1].gram_bits
    )


def test_held_out_accuracy_meets_threshold(spark):
    folder = get_data_folder("sf0.01")
    held_out = plans.identify_languages(spark, folder).filter("held_out")
    labelled_predictions = held_out.join(
        spark.read.parquet(f"{folder}/documents.parquet"), "doc_id"
    )
    assert (
        labelled_predictions.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.98
    )
