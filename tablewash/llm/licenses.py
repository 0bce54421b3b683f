"""License detection using an exact containment join between text blocks and license notices.

Blocks and notices are sets of tokens, where each token is a word bigram. They match if the block
contains a given fraction of the notice's tokens. As in Xiao et al., "Efficient Similarity Joins
for Near Duplicate Detection" (2008), tokens are ordered by ascending corpus frequency, and
prefix, length and positional filters prune only pairs that cannot match. The notice index is
shipped to the tasks, so the corpus is read twice and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.llm.arrays import (
    HashLookup,
    lengths_to_segment_ids,
    slice_by_size,
    concat_ranges,
    run_offsets,
    to_struct_list_array,
    to_struct_array,
)
from tablewash.llm.execution import sanitize_text, apply_text_udf, iter_text_chunks
from tablewash.llm.license_notices import NOTICES, PHRASES
from tablewash.llm.words import LOWER_ALPHANUMERIC, Words, rolling_hashes, split_words

_TOKEN_WORDS = 2
_PAIRS_PER_STEP = 100_000
_LOW_32_BITS_MASK = 0xFFFFFFFF
_SCAN_TYPE = (
    "n_words long, phrases array<struct<label string, start long>>, "
    "notices array<struct<label string, start long, end long, containment double>>"
)


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[tuple[str, str]] = NOTICES,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the matched ``phrases`` and ``notices`` for every row.

    Words are runs of digits, case-insensitive ASCII letters and non-ASCII characters.
    ``phrases`` lists each exact phrase match with the position of its first word.
    ``notices`` lists each block, as a word range ``[start, end)``, with each notice whose
    containment in it is at least ``threshold``. Blocks are twice as long as the longest notice and
    overlap by half, so every occurrence of a notice fits in one block, regardless of line breaks.

    Null text is treated as empty. Rows are scanned independently, so null and duplicate ids pass
    through unchanged. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    notice_words = _tokenize_labelled_texts(notices)
    phrase_words = _tokenize_labelled_texts(phrases)
    if (notice_words.counts < _TOKEN_WORDS).any() or (phrase_words.counts < 1).any():
        raise ValueError("a notice needs two words and a phrase needs one")
    vocabulary = HashLookup(notice_words.grams(_TOKEN_WORDS).hashes)
    index = _NoticeIndex(
        notice_words, vocabulary, _count_tokens(docs, vocabulary), threshold
    )
    notice_labels = _extract_labels(notices)
    phrase_labels = _extract_labels(phrases)

    def scan_texts(texts: pa.Array) -> pa.Array:
        words = split_words(texts, LOWER_ALPHANUMERIC)
        return to_struct_array(
            n_words=words.counts,
            phrases=_find_phrases(words, phrase_words, phrase_labels),
            notices=index.matches(words, notice_labels),
        )

    scanned_df = docs.select(
        "doc_id", apply_text_udf(scan_texts, _SCAN_TYPE).alias("scan")
    )
    return scanned_df.select("doc_id", "scan.*")


class _NoticeIndex:
    """License notices stored as sets of token ranks, with an inverted index of their prefixes."""

    def __init__(
        self,
        words: Words,
        vocabulary: HashLookup,
        token_counts: np.ndarray,
        threshold: float,
    ) -> None:
        self._vocabulary = vocabulary
        self._stride = int(words.counts.max(initial=_TOKEN_WORDS))
        self._ranks = np.argsort(np.argsort(token_counts, kind="stable"))

        tokens = words.grams(_TOKEN_WORDS)
        keys = np.unique(
            tokens.rows << 32 | self._ranks[vocabulary.find(tokens.hashes)[1]]
        )
        notices = keys >> 32
        self._tokens = keys & _LOW_32_BITS_MASK
        self._offsets = run_offsets(notices)
        self._sizes = np.diff(self._offsets)
        self._needed = np.maximum(np.ceil(threshold * self._sizes - 1e-9), 1).astype(
            np.int64
        )

        # A matching block must contain at least one of the notice's first size - needed + 1 tokens.
        in_prefix = (
            concat_ranges(0, self._sizes) <= (self._sizes - self._needed)[notices]
        )
        postings = np.sort((self._tokens << 32 | notices)[in_prefix])
        self._postings = postings & _LOW_32_BITS_MASK
        self._posting_offsets = np.searchsorted(
            postings >> 32, np.arange(len(token_counts) + 1)
        )

    def matches(self, words: Words, labels: pa.Array) -> pa.Array:
        """Return the list of matching (block, notice) pairs for each text."""
        token_starts, tokens = self._vocabulary.find(
            rolling_hashes(words.hashes, _TOKEN_WORDS)
        )
        in_bounds, rows, positions = words.locate(token_starts, _TOKEN_WORDS)
        ranks = self._ranks[tokens[in_bounds]]

        # Blocks are keyed by their first word's offset. Because they overlap, a token belongs to
        # the last two blocks that start at or before it.
        blocks = words.offsets[rows] + positions - positions % self._stride
        prev_block_keys = ((blocks - self._stride) << 32 | ranks)[
            positions >= self._stride
        ]
        keys = np.unique(np.append(blocks << 32 | ranks, prev_block_keys))
        blocks, notices = self._candidates(keys)
        overlaps = self._overlaps(keys, blocks, notices)

        is_match = overlaps >= self._needed[notices]
        blocks = blocks[is_match]
        notices = notices[is_match]
        overlaps = overlaps[is_match]
        _, rows, starts = words.locate(blocks, 1)
        return to_struct_list_array(
            rows,
            len(words.counts),
            label=labels.take(notices),
            start=starts,
            end=np.minimum(
                starts + 2 * self._stride + _TOKEN_WORDS - 1, words.counts[rows]
            ),
            containment=overlaps / self._sizes[notices],
        )

    def _candidates(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (block, notice) pairs that pass all filters, given sorted (block, rank) keys."""
        blocks = keys >> 32
        ranks = keys & _LOW_32_BITS_MASK
        sizes = np.diff(run_offsets(blocks))
        positions = concat_ranges(0, sizes)
        sizes = np.repeat(sizes, sizes)

        # Prefix filter: only tokens in a notice's prefix make it a candidate.
        fan_out = np.diff(self._posting_offsets)[ranks]
        key_indices = lengths_to_segment_ids(fan_out)
        notices = self._postings[concat_ranges(self._posting_offsets[ranks], fan_out)]

        # Length filter: the block needs enough in-vocabulary tokens to reach the required overlap.
        long_enough = sizes[key_indices] >= self._needed[notices]
        key_indices = key_indices[long_enough]
        notices = notices[long_enough]

        # Positional filter: enough tokens must remain from the first shared token onwards.
        enough_remaining = (sizes - positions)[key_indices] >= self._needed[notices]
        pairs = np.unique((blocks[key_indices] << 32 | notices)[enough_remaining])
        return pairs >> 32, pairs & _LOW_32_BITS_MASK

    def _overlaps(
        self, keys: np.ndarray, blocks: np.ndarray, notices: np.ndarray
    ) -> np.ndarray:
        """Count the tokens shared by each (block, notice) pair."""
        overlaps = np.zeros(len(blocks))
        sizes = self._sizes[notices]
        for chunk in slice_by_size(sizes, _PAIRS_PER_STEP):
            pair_ids = lengths_to_segment_ids(sizes[chunk])
            tokens = self._tokens[
                concat_ranges(self._offsets[notices[chunk]], sizes[chunk])
            ]
            probe_keys = blocks[chunk][pair_ids] << 32 | tokens
            is_present = (
                keys.take(np.searchsorted(keys, probe_keys), mode="clip") == probe_keys
            )
            overlaps[chunk] = np.bincount(pair_ids, is_present)
        return overlaps


def _count_tokens(docs: DataFrame, vocabulary: HashLookup) -> np.ndarray:
    """Count the occurrences of each notice token in the corpus."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary.keys), np.int64)
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                words = split_words(batch["text"][chunk], LOWER_ALPHANUMERIC)
                token_starts, tokens = vocabulary.find(
                    rolling_hashes(words.hashes, _TOKEN_WORDS)
                )
                np.add.at(
                    counts, tokens[words.locate(token_starts, _TOKEN_WORDS)[0]], 1
                )
        yield pa.record_batch(
            {"token": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts_df = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_partition, "token long, n long"
    )
    totals = np.zeros(len(vocabulary.keys), np.int64)
    for token, total in partial_counts_df.groupBy("token").agg(F.sum("n")).collect():
        totals[token] = total
    return totals


def _find_phrases(words: Words, phrases: Words, labels: pa.Array) -> pa.Array:
    """Return the list of phrase matches for each text, ordered by position."""
    matches = [np.empty((3, 0), np.int64)]
    for phrase_id, (start, count) in enumerate(zip(phrases.offsets, phrases.counts)):
        candidate_starts = np.flatnonzero(words.hashes == phrases.hashes[start])
        in_bounds, rows, positions = words.locate(candidate_starts, count)
        windows = words.hashes[candidate_starts[in_bounds, None] + np.arange(count)]
        is_match = (windows == phrases.hashes[start : start + count]).all(axis=1)
        matches.append(
            np.stack(
                [
                    np.full(is_match.sum(), phrase_id),
                    positions[is_match],
                    rows[is_match],
                ]
            )
        )
    all_matches = np.concatenate(matches, axis=1)
    phrase_ids, starts, rows = all_matches[:, np.lexsort(all_matches)]
    return to_struct_list_array(
        rows, len(words.counts), label=labels.take(phrase_ids), start=starts
    )


def _tokenize_labelled_texts(entries: Sequence[tuple[str, str]]) -> Words:
    return split_words(
        pa.array([text for _, text in entries], pa.string()), LOWER_ALPHANUMERIC
    )


def _extract_labels(entries: Sequence[tuple[str, str]]) -> pa.Array:
    return pa.array([label for label, _ in entries], pa.string())
