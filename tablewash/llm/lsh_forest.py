"""Executor-side LSH forest logic: candidate generation and verification within subtrees.

A trie is stored as sorted paths, so a subtree is a contiguous range of rows. Pairs are aggregated
within the task and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewash.llm.arrays import (
    lengths_to_segment_ids,
    slice_by_size,
    concat_ranges,
    matrix_to_list_array,
    run_offsets,
)
from tablewash.llm.minhash import LEVELS, jaccard, collision_probability, path_prefixes

SUBTREE = ("tree", "prefix")
LINK_SCHEMA = "doc_id long, label long, links long, partners long, missed array<double>"

_PAIRS_PER_STEP = 4096
_ROWS_PER_STEP = 1000


@dataclass(frozen=True)
class ForestConfig:
    """Similarity and search settings for finding links (near-duplicate pairs).

    ``recall`` is the target fraction of links to find. A low ``threshold`` needs more ``trees`` to
    keep subtrees small. A subtree with more than ``crowd_texts`` texts or ``block_shingles``
    shingles forms a dense group, which is compared exactly, two blocks of that size per task.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.99999
    trees: int = 40
    crowd_texts: int = 64
    block_shingles: int = 500_000
    seed: int = 0

    def shortest_prefix(self) -> int:
        """Return the greatest depth that meets the target recall for links at the threshold."""
        for depth in range(LEVELS, 0, -1):
            if collision_probability(self.threshold, depth, self.trees) >= self.recall:
                return depth
        raise ValueError(f"{self.trees} trees cannot reach a recall of {self.recall}")


@dataclass(frozen=True)
class ForestPass:
    """A search pass over pairs that collide at ``depth`` in some tree, but at ``searched`` in none."""

    forest: ForestConfig
    depth: int
    searched: int | None

    def screen(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield rows with a candidate in their subtree. Input must be sorted by subtree and path."""
        for rows in _rebatch_by_subtree(batches):
            has_candidate = np.zeros(len(rows), bool)
            for left, right in self._candidates(rows):
                has_candidate[left] = has_candidate[right] = True
            yield rows.select(["doc_id", "tree"]).filter(has_candidate)

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Verify candidate pairs and yield each row's link statistics within its subtree.

        Input rows must include shingles and be sorted by subtree and path. ``partners`` counts
        distinct linked texts and ``links`` counts their documents. ``label`` is the minimum id in
        the row's connected component within the subtree. ``missed`` estimates, for each depth
        from 1, how many links of the same similarity a search at that depth would miss.
        """
        for rows in _rebatch_by_subtree(batches):
            offsets = _subtree_offsets(rows)
            for chunk in slice_by_size(np.diff(offsets), _ROWS_PER_STEP):
                yield self._links(rows[offsets[chunk.start] : offsets[chunk.stop]])

    def _candidates(
        self, rows: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row pairs not in the same dense group, each only in its first colliding tree."""
        paths = rows["paths"].flatten().to_numpy().reshape(len(rows), -1)
        trees = rows["tree"].to_numpy()
        group_ids = pc.coalesce(rows["crowd"], rows["doc_id"]).to_numpy()

        # Pair each row with the rows after its already searched branch, to the end of its subtree.
        subtree_offsets = _subtree_offsets(rows)
        row_ids = np.arange(len(rows))
        branch_keys = (
            path_prefixes(paths[row_ids, trees], self.searched)
            if self.searched
            else row_ids
        )
        branch_offsets = run_offsets(
            lengths_to_segment_ids(np.diff(subtree_offsets)), branch_keys
        )
        starts = np.repeat(branch_offsets[1:], np.diff(branch_offsets))
        counts = np.repeat(subtree_offsets[1:], np.diff(subtree_offsets)) - starts

        for chunk in slice_by_size(counts, _PAIRS_PER_STEP):
            left = chunk.start + lengths_to_segment_ids(counts[chunk])
            right = concat_ranges(starts[chunk], counts[chunk])
            is_cross_group = group_ids[left] != group_ids[right]
            left = left[is_cross_group]
            right = right[is_cross_group]
            path_diffs = paths[left] ^ paths[right]
            first_tree = (path_prefixes(path_diffs, self.depth) == 0).argmax(axis=1)
            pair_indices = np.flatnonzero(first_tree == trees[left])
            pair_indices = pair_indices[
                self._is_new_and_plausible(path_diffs[pair_indices])
            ]
            yield left[pair_indices], right[pair_indices]

    def _is_new_and_plausible(self, path_diffs: np.ndarray) -> np.ndarray:
        """Return False for pairs that were already searched or share too few MinHash values.

        The cutoff is six standard deviations below the expected count at the threshold.
        """
        n_hashes = self.forest.trees * LEVELS
        threshold = self.forest.threshold
        min_matches = (
            n_hashes * threshold
            - 6 * math.sqrt(n_hashes * threshold * (1 - threshold))
            - 1
        )
        is_candidate = (path_diffs.view(np.uint8) == 0).sum(axis=1) >= min_matches
        if self.searched:
            is_candidate &= path_prefixes(path_diffs, self.searched).all(axis=1)
        return is_candidate

    def _links(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        left, right = map(np.concatenate, zip(*self._candidates(rows), strict=True))
        sets = [
            np.frombuffer(packed, np.uint64) for packed in rows["shingles"].to_pylist()
        ]
        similarity = np.array(
            [jaccard(sets[a], sets[b]) for a, b in zip(left, right, strict=True)]
        )
        is_match = similarity >= self.forest.threshold
        left, right, similarity = left[is_match], right[is_match], similarity[is_match]
        src = np.append(left, right)
        dst = np.append(right, left)

        # Each link found with probability p implies an estimated 1 / p - 1 missed links.
        missed = [
            np.bincount(
                left,
                1 / collision_probability(similarity, depth, self.forest.trees) - 1,
                len(rows),
            )
            for depth in range(1, LEVELS + 1)
        ]
        copies = rows["copies"].to_numpy()
        link_stats = {
            "doc_id": rows["doc_id"],
            "label": _min_component_ids(rows["doc_id"].to_numpy(), src, dst),
            "links": np.bincount(src, copies[dst], len(rows)).astype(np.int64),
            "partners": np.bincount(src, minlength=len(rows)),
            "missed": matrix_to_list_array(np.column_stack(missed).astype(np.float64)),
        }
        return pa.record_batch(link_stats).filter(link_stats["partners"] > 0)


def _subtree_offsets(rows: pa.RecordBatch) -> np.ndarray:
    return run_offsets(*(rows[key].to_numpy() for key in SUBTREE))


def _rebatch_by_subtree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no subtree is split across batches."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        last_start = _subtree_offsets(rows)[-2]
        pending = [rows[last_start:]]
        if last_start:
            yield rows[:last_start]
    yield from pending


def _min_component_ids(ids: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum id in each row's connected component. Intended for small graphs."""
    labels = ids.copy()
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
    return labels
