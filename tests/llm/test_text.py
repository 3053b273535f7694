"""Test vectorized tokenization and hashing against plain Python string functions."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from riskfold.llm.text import (
    TokenizedTexts,
    slice_by_bytes,
    window_hashes,
    window_argmin,
)
from tests.llm.corpus import lower, split_words

TEXT_FRAGMENTS = [
    "a",
    "B",
    "É",
    "漢",
    "🙂",
    " ",
    "\n",
    "\x00",
    " ",
    "longer-than-eight",
    "x" * 61,
]
TEXTS = st.lists(st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join))


@settings(deadline=None)
@given(TEXTS)
def test_tokens_and_spans_match_regex_tokenization(texts):
    tokens = TokenizedTexts(pa.array(["skipped", *texts], pa.string())[1:], lower=True)
    matches = [
        match for text in texts for match in re.finditer(r"[^ \n]+", lower(text))
    ]
    assert tokens.counts.tolist() == [len(split_words(text)) for text in texts]
    assert tokens.values().to_pylist() == [match[0].encode() for match in matches]
    indices = np.arange(len(tokens))
    assert list(zip(*tokens.character_spans(indices, indices + 1))) == [
        match.span() for match in matches
    ]


@settings(deadline=None)
@given(TEXTS)
def test_token_hashes_are_equal_iff_tokens_are_equal(texts):
    tokens = TokenizedTexts(pa.array(texts + texts, pa.string()))
    values = tokens.values().to_pylist()
    hashes = tokens.hashes().tolist()
    assert len(set(values)) == len(set(hashes)) == len(set(zip(values, hashes)))


@given(st.lists(st.integers(0, 3)), st.integers(1, 7))
def test_windows_are_hashed_by_content_and_argmin_returns_first_minimum(values, length):
    windows = [
        tuple(values[start : start + length])
        for start in range(len(values) - length + 1)
    ]
    array = np.array(values, np.uint64)
    hashes = window_hashes(array, length).tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )
    expected_argmin = [
        start + window.index(min(window)) for start, window in enumerate(windows)
    ]
    assert window_argmin(array << 32, length).tolist() == expected_argmin


def test_slices_cover_all_texts_and_exceed_byte_limit_only_by_last_text():
    texts = pa.array(["abc", None, "x" * 50, "", "de", "fgh", "ijk", "l"])
    batches = [
        texts[batch_slice].to_pylist() for batch_slice in slice_by_bytes(texts, 5)
    ]
    assert sum(batches, []) == texts.to_pylist()
    assert all(len("".join(filter(None, batch[:-1]))) <= 5 for batch in batches)
