"""Detect exact and edited copies of benchmark items in a corpus with seed-and-extend alignment.

The first pass computes the document frequency of each benchmark n-gram. The second joins the corpus
to the items on rare n-grams, groups nearby hits into candidate passages, and aligns each passage
with its item. The item index is sent to the tasks, so the corpus is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, pmod, xxhash64

from tablewash.llm.alignment import MATCH, align
from tablewash.llm.arrays import (
    HashLookup,
    lengths_to_offsets,
    lengths_to_segment_ids,
    slice_by_size,
    concat_ranges,
    run_offsets,
)
from tablewash.llm.execution import sanitize_text, store, iter_text_chunks
from tablewash.llm.words import LOWER_ALPHANUMERIC, Words, rolling_hashes, split_words

LEAK_SCHEMA = "doc_id long, item_id long, score double, start long, end long"

_CELLS_PER_ROW = 100_000
_HITS_PER_STEP = 1_000_000


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for classifying a passage as a copy of a benchmark item.

    The alignment score, measured in exact word matches, must reach ``min_share`` of the item's
    length. This threshold is capped at ``enough_words`` and is at least ``min_words``, or the full
    length of a shorter item. A passage is aligned if it shares two seeds of ``seed_words`` words
    with the item, or the item's only seed. An n-gram is too frequent to be a seed if it occurs in
    more than ``rare_documents`` documents and in more than ``rare_share`` of the corpus.

    Alignment takes quadratic time, so items longer than ``section_words`` words are split into
    sections of that length with 50% overlap. Each section is evaluated as a separate item.
    """

    seed_words: int = 3
    min_share: float = 0.5
    min_words: int = 8
    enough_words: int = 13
    rare_documents: int = 20
    rare_share: float = 1e-4
    section_words: int = 256

    def needed_words(self, item_lengths: np.ndarray) -> np.ndarray:
        """Return the minimum alignment score for each item, measured in exact word matches."""
        lower_bound = np.minimum(item_lengths, self.min_words)
        return np.maximum(
            lower_bound, np.minimum(self.min_share * item_lengths, self.enough_words)
        )


def find_leaks(
    docs_df: DataFrame,
    items_df: DataFrame,
    rule: LeakRule = LeakRule(),
    index_bytes: int = 4 * 1024 * 1024,
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) found in it.

    ``score`` is the best alignment's score, where 1 means an exact copy of the whole item, and
    ``[start, end)`` is its word span in the document. Ties resolve to the first passage. Case and
    ASCII punctuation are ignored. To support benchmarks of any size, items are indexed in groups
    of about ``index_bytes`` of text, and the corpus is scanned twice per group.

    Null texts and texts shorter than a seed never match. Duplicate rows in ``docs_df`` produce
    duplicate output rows, while items are deduplicated. Null IDs are preserved.
    """
    texts_df = docs_df.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    items_df = items_df.select(
        col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    num_groups = math.ceil(
        (items_df.agg(F.sum(octet_length("text") + 8)).first()[0] or 1) / index_bytes
    )
    max_doc_freq = max(rule.rare_documents, rule.rare_share * docs_df.count())

    leak_dfs = []
    for group_id in range(num_groups):
        group_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), num_groups) == group_id
        )
        index = _ItemIndex(group_df.toArrow(), rule)
        counts = texts_df.select("text").mapInArrow(
            index.count_documents, "gram long, documents long"
        )
        counts = (
            counts.groupBy("gram").agg(F.sum("documents").alias("documents")).toArrow()
        )
        search = partial(index.search, index.seeds(counts, max_doc_freq))
        leak_dfs.append(store(texts_df.mapInArrow(search, LEAK_SCHEMA)))
    return reduce(DataFrame.union, leak_dfs)


def drop_contaminated(
    docs_df: DataFrame, items_df: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop documents that contain a benchmark item, leaving the columns unchanged.

    Rows with the same ``doc_id``, including null, are kept or dropped together.
    """
    contaminated_df = store(
        find_leaks(docs_df, items_df, rule).select("doc_id").distinct()
    )
    return docs_df.join(
        contaminated_df,
        docs_df["doc_id"].eqNullSafe(contaminated_df["doc_id"]),
        "left_anti",
    )


@dataclass(frozen=True)
class _SeedIndex:
    """Inverted index that maps seed n-gram ``g`` to ``items[offsets[g]:offsets[g + 1]]``."""

    offsets: np.ndarray
    items: np.ndarray


class _ItemIndex:
    """N-gram index over a group of benchmark items, with long items split into sections."""

    def __init__(self, items: pa.Table, rule: LeakRule) -> None:
        self._rule = rule
        self._ids = items["item_id"].combine_chunks()
        item_words = _normalized_words(items["text"].combine_chunks())
        self._words, self._section_of = _split_into_sections(
            item_words, rule.section_words
        )
        self._lookup = HashLookup(self._words.grams(rule.seed_words).hashes)

    def count_documents(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compute the document frequency of each indexed n-gram within one partition."""
        counts = np.zeros(len(self._lookup.keys), np.int64)
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                rows, _, ngram_ids = self._occurrences(
                    _normalized_words(batch["text"][chunk])
                )
                np.add.at(counts, np.unique(rows << 32 | ngram_ids) & 0xFFFFFFFF, 1)
        yield pa.record_batch(
            {"gram": np.flatnonzero(counts), "documents": counts[counts > 0]}
        )

    def seeds(self, counts: pa.Table, max_doc_freq: float) -> _SeedIndex:
        """Build the seed index from each item's n-grams, pruning frequent ones.

        A widely leaked item has only frequent n-grams. Each item therefore drops only its most
        frequent ones, and never enough of them to add up to a match.
        """
        doc_freqs = np.zeros(len(self._lookup.keys), np.int64)
        doc_freqs[counts["gram"].to_numpy()] = counts["documents"].to_numpy()
        ngrams = self._words.grams(self._rule.seed_words)
        _, ngram_ids = self._lookup.find(ngrams.hashes)
        ngram_ids = ngram_ids[
            np.lexsort((ngram_ids, -doc_freqs[ngram_ids], ngrams.rows))
        ]
        max_pruned = (
            self._rule.needed_words(self._words.counts) - 1
        ) // self._rule.seed_words - 1
        is_seed = (doc_freqs[ngram_ids] <= max_doc_freq) | (
            ngrams.positions >= max_pruned[ngrams.rows]
        )
        postings = np.unique(ngram_ids[is_seed] << 32 | ngrams.rows[is_seed])
        offsets = np.searchsorted(postings >> 32, np.arange(len(doc_freqs) + 1))
        return _SeedIndex(offsets, postings & 0xFFFFFFFF)

    def search(
        self, seeds: _SeedIndex, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Find benchmark leaks in one partition of documents."""
        fan_out = np.diff(seeds.offsets)
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                words = _normalized_words(batch["text"][chunk])
                rows, positions, ngram_ids = self._occurrences(words)
                hits_per_row = np.bincount(rows, fan_out[ngram_ids]).astype(np.int64)
                for row_slice in slice_by_size(hits_per_row, _HITS_PER_STEP):
                    ngram_slice = slice(
                        *np.searchsorted(rows, [row_slice.start, row_slice.stop])
                    )
                    hits = lengths_to_segment_ids(fan_out[ngram_ids[ngram_slice]])
                    items = seeds.items[
                        concat_ranges(
                            seeds.offsets[ngram_ids[ngram_slice]],
                            fan_out[ngram_ids[ngram_slice]],
                        )
                    ]
                    passages = self._passages(
                        words,
                        items,
                        rows[ngram_slice][hits],
                        positions[ngram_slice][hits],
                    )
                    yield self._leaks(batch["doc_id"][chunk], words, *passages)

    def _occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, word position and n-gram ID of every occurrence of an indexed n-gram."""
        starts, ngram_ids = self._lookup.find(
            rolling_hashes(words.hashes, self._rule.seed_words)
        )
        in_bounds, rows, positions = words.locate(starts, self._rule.seed_words)
        return rows, positions, ngram_ids[in_bounds]

    def _passages(
        self, words: Words, items: np.ndarray, rows: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Group nearby seed hits into passages and return the item, row, start and end of each."""
        order = np.lexsort((positions, rows, items))
        items = items[order]
        rows = rows[order]
        positions = positions[order]
        item_lengths = self._words.counts[items]
        cluster_ids = np.cumsum(np.diff(positions, prepend=0) > item_lengths)
        bounds = run_offsets(items, rows, cluster_ids)
        first_hits = bounds[:-1]
        last_hits = bounds[1:] - 1
        has_enough_seeds = (last_hits > first_hits) | (
            item_lengths[first_hits] == self._rule.seed_words
        )
        first_hits = first_hits[has_enough_seeds]
        last_hits = last_hits[has_enough_seeds]
        starts = np.maximum(positions[first_hits] - item_lengths[first_hits], 0)
        ends = positions[last_hits] + self._rule.seed_words + item_lengths[last_hits]
        return (
            items[first_hits],
            rows[first_hits],
            starts,
            np.minimum(ends, words.counts[rows[last_hits]]),
        )

    def _leaks(
        self,
        doc_ids: pa.Array,
        words: Words,
        items: np.ndarray,
        rows: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> pa.RecordBatch:
        """Return the best alignment for each document-item pair, if it meets the threshold."""
        lengths = ends - starts
        passage_offsets = words.offsets[rows] + starts
        item_lengths = self._words.counts[items]
        item_offsets = self._words.offsets[items]
        alignments = np.zeros((3, len(items)), np.int64)
        # Batch pairs of similar lengths together to minimize padding.
        length_buckets = np.log2([lengths, item_lengths]).astype(np.int64)
        order = np.lexsort(length_buckets)
        for bucket in np.split(order, run_offsets(*length_buckets[:, order])[1:-1]):
            for indices in (
                bucket[chunk]
                for chunk in slice_by_size(lengths[bucket], _CELLS_PER_ROW)
            ):
                alignments[:, indices] = align(
                    _to_padded_matrix(
                        self._words.hashes,
                        item_offsets[indices],
                        item_lengths[indices],
                        0,
                    ),
                    _to_padded_matrix(
                        words.hashes, passage_offsets[indices], lengths[indices], 1
                    ),
                )

        scores = alignments[0]
        items = self._section_of[items]
        order = np.lexsort((starts, -scores, rows, items))
        best = order[run_offsets(items[order], rows[order])[:-1]]
        best = best[scores[best] >= MATCH * self._rule.needed_words(item_lengths[best])]
        return pa.record_batch(
            {
                "doc_id": doc_ids.take(rows[best]),
                "item_id": self._ids.take(items[best]),
                "score": scores[best] / (MATCH * item_lengths[best]),
                "start": (starts + alignments[1])[best],
                "end": (starts + alignments[2])[best],
            }
        )


def _normalized_words(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), LOWER_ALPHANUMERIC)


def _split_into_sections(items: Words, max_words: int) -> tuple[Words, np.ndarray]:
    """Return overlapping sections of at most ``max_words`` words and each section's item index."""
    stride = max(1, max_words // 2)
    last_starts = np.maximum(items.counts - max_words, 0)
    counts = -(-last_starts // stride) + 1
    item_indices = lengths_to_segment_ids(counts)
    starts = items.offsets[item_indices] + np.minimum(
        concat_ranges(0, counts) * stride, last_starts[item_indices]
    )
    lengths = np.minimum(items.counts[item_indices], max_words)
    return (
        Words(
            items.hashes[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        ),
        item_indices,
    )


def _to_padded_matrix(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, pad_value: int
) -> np.ndarray:
    """Copy ranges of word hashes into matrix rows, right-padded with ``pad_value``."""
    matrix = np.full((len(starts), lengths.max()), pad_value, np.uint64)
    matrix[lengths_to_segment_ids(lengths), concat_ranges(0, lengths)] = hashes[
        concat_ranges(starts, lengths)
    ]
    return matrix
