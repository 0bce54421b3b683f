"""Tokenize text columns using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import itertools
import os
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from tablewash.llm.arrays import lengths_to_offsets, concat_ranges
from tablewash.llm.execution import segments_to_binary, apply_text_udf
from tablewash.llm.words import find_words

TOKEN_TYPE = np.dtype("<u4")

_WORDS_PER_CALL = 128

# Each worker caches the token ids of about two million words, using 64 MB.
_SLOT_BITS = 21
_REMEMBERED_IDS = 8 * 1024 * 1024

_SEPARATOR = "^"
_SPACING_PROBE = "One  more\ttest,\nof 'white space' 12 . "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_ids(spark: SparkSession, tokenizer_path: str, end_id: int) -> Column:
    """Encode ``text`` as little-endian 32-bit token ids, followed by ``end_id``.

    No other special tokens are added, and null text is treated as empty. The tokenizer file is read
    on the driver and broadcast, so executors don't need a local copy.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_bytes()}
    )

    def encode(texts: pa.Array) -> pa.Array:
        # Workers reuse broadcast values across tasks, so an encoder stored here keeps its cache.
        worker_state = broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = _Encoder(worker_state["definition"])
        ids, offsets = worker_state["encoder"].encode(texts)
        return segments_to_binary(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )

    return apply_text_udf(encode, "binary")


class _Encoder:
    """Tokenizer wrapper that caches ids per word if the tokenizer ignores inter-word whitespace."""

    def __init__(self, definition: bytes) -> None:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = self._each([_SEPARATOR])[0]
        self._by_word = np.array_equal(
            self._each([_SPACING_PROBE])[0], self._each(_SPACING_PROBE.split())[0]
        )
        # Direct-mapped cache: each slot holds its latest word's hash and a reference to its ids.
        self._slots = np.zeros((1 << _SLOT_BITS, 2), np.int64)
        self._ids = np.empty(_REMEMBERED_IDS, TOKEN_TYPE)
        self._used = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text."""
        if not self._by_word:
            ids, counts = self._each(texts.to_pylist())
            return ids, lengths_to_offsets(counts)
        if self._used >= _REMEMBERED_IDS:
            self._slots[:], self._used = 0, 0

        data, starts, lengths, words = find_words(texts)
        hashes = words.hashes.view(np.int64)
        slots = (words.hashes >> (64 - _SLOT_BITS)).view(np.int64)
        cached_hashes, refs = self._slots.take(slots, axis=0).T
        misses = np.flatnonzero(cached_hashes != hashes)
        if len(misses):
            _, first_idx, codes = np.unique(
                hashes[misses], return_index=True, return_inverse=True
            )
            new = misses[first_idx]
            word_bytes = np.frombuffer(data, np.uint8)[
                concat_ranges(starts[new], lengths[new] + 1)
            ]
            refs[misses] = self._learn(word_bytes.tobytes().decode().split(" ")[:-1])[
                codes
            ]
            self._slots[slots[new]] = np.column_stack([hashes[new], refs[new]])
        counts = refs & 0xFFFFFFFF
        return (
            self._ids[concat_ranges(refs >> 32, counts)],
            lengths_to_offsets(counts)[words.offsets],
        )

    def _learn(self, words: Sequence[str]) -> np.ndarray:
        """Tokenize and cache words, returning references packed as ``offset << 32 | count``."""
        batch_starts = range(0, len(words), _WORDS_PER_CALL)
        batches = [
            self._together(words[start : start + _WORDS_PER_CALL])
            for start in batch_starts
        ]
        ids, counts = map(np.concatenate, zip(*batches, strict=True))
        offset, self._used = self._used, self._used + len(ids)
        if self._used > len(self._ids):
            self._ids = np.pad(self._ids, (0, self._used - len(self._ids)))
        self._ids[offset : self._used] = ids
        return (offset + lengths_to_offsets(counts)[:-1]) << 32 | counts

    def _together(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words in one call, or fall back to ``_each`` if any has the separator token."""
        ids, _ = self._each([f" {_SEPARATOR} ".join([*words, ""])])
        ends = (
            np.flatnonzero(ids == self._separator[0])
            if len(self._separator) == 1
            else ()
        )
        if len(ends) != len(words):
            return self._each(words)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    def _each(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize texts individually and return the concatenated ids and per-text token counts."""
        encode = self._tokenizer.encode_batch_fast
        encoded = [encode([text], add_special_tokens=False)[0].ids for text in texts]
        ids = np.fromiter(itertools.chain.from_iterable(encoded), TOKEN_TYPE)
        return ids, np.fromiter(map(len, encoded), np.int64)
