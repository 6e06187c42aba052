import re
import textwrap

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from calltide.functions.chunking import TextSplitter
from calltide.functions.words import find_phrases, find_words

SPACES = [" ", " ", "  ", "\t", "\n", "\r\n", "\v", "\xa0", "\u2003", "\x1c"]
FRAGMENTS = [*"ab1_-.,é語𝒳😀@[`{", "--", "Word", "co-op", *SPACES]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)


@pytest.mark.parametrize(
    ("text", "width", "chunks"),
    [
        (None, 5, []),
        ("", 5, []),
        ("  \n", 5, []),
        ("aa bb cc", 5, ["aa bb", "cc"]),
        ("  aa bb", 5, ["  aa", "bb"]),
        ("a\nb  c", 10, ["a b  c"]),
        ("a\tb", 20, ["a       b"]),
        ("abcdefghijkl", 5, ["abcde", "fghij", "kl"]),
        ("ab cdefghijk", 5, ["ab cd", "efghi", "jk"]),
        ("an up-front fee", 9, ["an up-", "front fee"]),
        ("aa\xa0bb cc", 5, ["aa\xa0bb", "cc"]),
    ],
)
def test_splits_text_into_expected_chunks(text, width, chunks):
    assert TextSplitter(width)(text) == chunks


@settings(max_examples=3000, deadline=None)
@given(TEXTS, st.integers(1, 30))
def test_chunks_match_textwrap(text, width):
    assert TextSplitter(width)(text) == textwrap.wrap(text, width)


def test_width_must_be_positive():
    with pytest.raises(ValueError, match="width"):
        TextSplitter(0)


def unflatten_entries(encoded):
    entries = encoded.vocabulary.take(encoded.codes).to_pylist()
    return [
        entries[start:end] for start, end in zip(encoded.offsets, encoded.offsets[1:])
    ]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.none() | TEXTS | st.text(), max_size=8))
def test_words_and_phrases_match_regex_tokenization(texts):
    expected = [
        [word.lower() for word in re.findall("[A-Za-z]+", text or "")] for text in texts
    ]
    batch = pa.array(["cut off", *texts, "cut off"], pa.string())[1:-1]

    assert unflatten_entries(find_words(batch)) == expected
    assert [sorted(phrases) for phrases in unflatten_entries(find_phrases(batch))] == [
        sorted({f"{first} {second}" for first, second in zip(words, words[1:])})
        for words in expected
    ]
