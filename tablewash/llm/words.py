"""Tokenize a batch of texts into words and word n-grams, represented as 64-bit hashes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tablewash.llm.arrays import (
    GOLDEN_RATIO_64,
    combine_hashes,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
)

SPACE = ord(" ")

# Byte translation tables for normalizing text. Bytes that map to a space act as word delimiters.
WHITESPACE_DELIMITED = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWER_ALPHANUMERIC = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()
LOWER_ALPHABETIC = LOWER_ALPHANUMERIC.translate(
    bytes.maketrans(b"0123456789", b" " * 10)
)

# Words up to this length use vectorized hashing, eight bytes at a time.
_SHORT_WORD_BYTES = 48
_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class NGrams(NamedTuple):
    """N-grams in order of occurrence, with each one's hash, row index and word position."""

    hashes: np.ndarray
    rows: np.ndarray
    positions: np.ndarray


class Words(NamedTuple):
    """Word hashes for a batch. Text ``i`` spans ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def grams(self, n: int, min_words: int = 0) -> NGrams:
        """Return all word n-grams from texts with at least ``min_words`` words."""
        counts = np.where(self.counts >= max(n, min_words), self.counts - n + 1, 0)
        starts = concat_ranges(self.offsets[:-1], counts)
        return NGrams(
            rolling_hashes(self.hashes, n)[starts],
            lengths_to_segment_ids(counts),
            concat_ranges(0, counts),
        )

    def locate(
        self, starts: np.ndarray, n: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of the n-grams contained in one text, plus their rows and positions."""
        rows = np.searchsorted(self.offsets, starts, "right") - 1
        in_bounds = starts + n <= self.offsets[rows + 1]
        return in_bounds, rows[in_bounds], (starts - self.offsets[rows])[in_bounds]


def text_bytes(texts: pa.Array, margin: bytes = b"") -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets.

    Each text is padded with ``margin`` on both sides. Nulls are treated as empty strings.
    """
    padding = pa.scalar(margin, pa.large_binary())
    separator = pa.scalar(b"", pa.large_binary())
    joined = pc.binary_join_element_wise(
        padding,
        texts.cast(pa.large_binary()),
        padding,
        separator,
        null_handling="replace",
    )
    if not len(joined):
        return b"", np.zeros(1, np.int64)
    _, offsets, data = joined.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(joined) + 1)
    return data[: offsets[-1]].to_pybytes(), offsets


def find_words(
    texts: pa.Array, translation_table: bytes = WHITESPACE_DELIMITED
) -> tuple[bytes, np.ndarray, np.ndarray, Words]:
    """Tokenize texts and return the normalized bytes, word starts, word lengths and ``Words``."""
    data, offsets = text_bytes(texts, margin=b" ")
    data = data.translate(translation_table)
    in_word = np.frombuffer(data, np.uint8) != SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[0::2] + 1
    lengths = boundaries[1::2] - boundaries[0::2]
    words = Words(_hash_words(data, starts, lengths), np.searchsorted(starts, offsets))
    return data, starts, lengths, words


def split_words(
    texts: pa.Array, translation_table: bytes = WHITESPACE_DELIMITED
) -> Words:
    """Tokenize texts into hashed words using a byte translation table."""
    return find_words(texts, translation_table)[-1]


def rolling_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each sliding window of ``n`` hashes by repeatedly doubling the window width."""
    width = 1
    while width < n:
        step = min(width, n - width)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        width += step
    return hashes


def _hash_words(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=1)
    hashes = mix64(uint64_view[starts] & _BYTE_MASKS[np.minimum(lengths, 8)])
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        chunks = (
            uint64_view[starts[pending] + offset]
            & _BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunks)
        pending = pending[remaining > 8]
    for idx in pending:
        hashes[idx] = xxhash.xxh3_64_intdigest(
            data[starts[idx] : starts[idx] + lengths[idx]]
        )
    hashes += lengths.view(np.uint64) * GOLDEN_RATIO_64
    return hashes
