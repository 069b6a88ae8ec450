"""Property-based tests that check the array helpers against pure-Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from duesight.llm.ngram_counts import (
    encode_varints,
    unique_with_inverse,
    decode_varints,
)
from duesight.llm.suffix_arrays import sort_suffixes
from duesight.llm.tokens import (
    PUNCTUATION_TRANSLATION,
    WHITESPACE_TRANSLATION,
    slices,
    tokenize,
)
from tests.llm.corpus import words

TEXTS = st.lists(
    st.none() | st.text("aZ9 \t\n\x0b\x00\x1c\x85\xa0_.É😀", max_size=12), max_size=6
)
PATTERNS = {
    WHITESPACE_TRANSLATION: r"[^\x20\x09-\x0D]+",
    PUNCTUATION_TRANSLATION: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}
hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(TEXTS, st.sampled_from(list(PATTERNS)))
def test_tokenize_matches_regex_reference(texts, translation):
    tokens = tokenize(pa.array(texts, pa.string()), translation)
    decoded = [word.decode() for word in tokens.vocabulary.take(tokens.ids).to_pylist()]
    actual = [
        decoded[start:end] for start, end in zip(tokens.offsets, tokens.offsets[1:])
    ]
    assert actual == [words(text, PATTERNS[translation]) for text in texts]


@hypothesis_settings
@given(TEXTS, st.integers(1, 300))
def test_slices_cover_every_text_once(texts, slice_bytes):
    assert [
        text
        for part in slices(pa.array(texts, pa.string()), slice_bytes)
        for text in texts[part]
    ] == texts


@hypothesis_settings
@given(st.lists(st.integers(0, 2**63 - 1)))
def test_varint_encoding_round_trips(numbers):
    encoded = encode_varints(
        np.array(numbers, np.int64), np.array([0, len(numbers) // 2, len(numbers)])
    )
    assert decode_varints(encoded).tolist() == numbers
    assert decode_varints(encoded[1:]).tolist() == numbers[len(numbers) // 2 :]


@hypothesis_settings
@given(
    st.lists(st.integers(0, 2), max_size=40),
    st.integers(1, 6),
    st.sampled_from([3, 2**30]),
)
def test_suffixes_are_sorted(pattern, repeats, sentinel):
    symbols = pattern * repeats + [sentinel]
    assert sort_suffixes(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@hypothesis_settings
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)))
def test_unique_with_inverse_distinguishes_hashes_differing_only_in_low_bits(hashes):
    unique, inverse = unique_with_inverse(np.array(hashes, np.uint64))
    assert unique.tolist() == sorted(set(hashes)) and unique[inverse].tolist() == hashes
