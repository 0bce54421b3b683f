"""Tests for word splitting and hashing against regex-based reference tokenizers."""

from __future__ import annotations

import itertools
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewash.llm.arrays import slice_by_size
from tablewash.llm.words import WHITESPACE_DELIMITED, LOWER_ALPHANUMERIC, split_words

TEXT_FRAGMENTS = [
    " ",
    "\n",
    "\v",
    "\x1c",
    " ",
    "\0",
    "a",
    "A",
    "É",
    "é",
    "7",
    "_",
    "🎬",
    "x" * 23,
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=5
)
REFERENCE_TOKENIZERS = {
    WHITESPACE_DELIMITED: lambda text: re.findall(rb"[^\x20\x09-\x0D]+", text),
    LOWER_ALPHANUMERIC: lambda text: re.findall(rb"[0-9a-z\x80-\xFF]+", text.lower()),
}


@settings(database=None, deadline=None, derandomize=True)
@given(TEXTS, st.sampled_from(list(REFERENCE_TOKENIZERS)), st.integers(1, 5))
def test_ngram_hashes_are_equal_iff_words_are_equal(texts, rule, n):
    tokenized = [REFERENCE_TOKENIZERS[rule]((text or "").encode()) for text in texts]
    positions = [
        (row, i)
        for row, words in enumerate(tokenized)
        for i in range(len(words) - n + 1)
    ]
    expected = [tuple(tokenized[row][i : i + n]) for row, i in positions]

    ngrams = split_words(pa.array(["skipped", *texts], pa.string())[1:], rule).grams(n)
    assert list(zip(ngrams.rows, ngrams.positions)) == positions
    assert (
        len(set(zip(expected, ngrams.hashes)))
        == len(set(expected))
        == len(set(ngrams.hashes))
    )


def test_no_hash_collisions_with_two_word_vocabulary():
    texts = pa.array(map(" ".join, itertools.product("ab", repeat=16)))
    assert len(set(split_words(texts).grams(16).hashes)) == len(texts)


def test_slices_cover_input_and_isolate_oversized_items():
    slices = list(slice_by_size(np.array([2, 2, 9, 0, 1, 3, 1]), 4))
    assert slices == [slice(0, 2), slice(2, 3), slice(3, 6), slice(6, 7)]
