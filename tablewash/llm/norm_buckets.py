"""Per-task top-k search of a query block against vectors bucketed by L2 norm.

Based on Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix
Product" (2015). A vector with norm at most ``l`` can reach a score ``t`` only if its cosine
similarity to the query is at least ``t / (|q| l)``, the bucket's *local threshold*. Above 1, the
bucket is skipped. Near 1, the normalized vector must be close to the normalized query in every
coordinate, so coordinate pruning applies. Otherwise only length pruning is used. All bounds
include a floating-point tolerance, and scores are exact.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tablewash.llm.arrays import concat_ranges, run_offsets

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max
PRUNING_TOLERANCE = 1e-6

_BUCKET_VECTORS = 512
_QUERIES_PER_STEP = 256
_FOCUS_COORDINATES = 4
_EXACT_FLOAT_LIMIT = 2.0**52

# Minimum local threshold at which coordinate pruning removes enough vectors to justify its cost.
_COORDINATE_THRESHOLD = 0.95


class Vectors(NamedTuple):
    """Integer vectors stored as matrix rows, with their ids and L2 norms (``lengths``)."""

    ids: np.ndarray
    matrix: np.ndarray
    lengths: np.ndarray

    def take(self, indices: np.ndarray | slice) -> Vectors:
        """Select vectors by index array, boolean mask or slice."""
        return Vectors(*(field[indices] for field in self))

    def directions(self) -> np.ndarray:
        """Return the vectors normalized to unit length. Zero vectors stay zero."""
        return self.matrix / np.maximum(self.lengths, 1)[:, None]


class Matches(NamedTuple):
    """Parallel arrays of query row indices, vector ids and scores."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


def as_vectors(table: pa.Table, dim: int) -> Vectors:
    """Build ``Vectors`` from columns ``id``, ``vector`` and ``length``, zero-padding to ``dim``."""
    vector_array = table["vector"].combine_chunks()
    value_mask = np.arange(dim) < vector_array.value_lengths().to_numpy()[:, None]
    matrix = np.zeros(value_mask.shape, np.int64)
    matrix[value_mask] = vector_array.flatten().to_numpy()
    return Vectors(table["id"].to_numpy(), matrix, table["length"].to_numpy())


def find_top_k_matches(
    queries: Vectors, floors: np.ndarray, vectors: Vectors, k: int, skip_same_id: bool
) -> Matches:
    """Return each query's top ``k`` vectors that meet its minimum score in ``floors``."""
    vectors = vectors.take(np.argsort(-vectors.lengths))
    results = []
    for start in range(0, len(queries.ids), _QUERIES_PER_STEP):
        chunk = slice(start, start + _QUERIES_PER_STEP)
        top_k = _scan_buckets(
            queries.take(chunk), floors[chunk].copy(), vectors, k, skip_same_id
        )
        results.append(top_k._replace(queries=top_k.queries + start))
    return _concat_matches(*results)


def _scan_buckets(
    queries: Vectors, floors: np.ndarray, vectors: Vectors, k: int, skip_same_id: bool
) -> Matches:
    """Scan buckets by descending norm, raising ``floors`` in place to the k-th best scores."""
    top_k = Matches(*np.empty((3, 0), np.int64))
    for start in range(0, len(vectors.ids), _BUCKET_VECTORS):
        bucket = vectors.take(slice(start, start + _BUCKET_VECTORS))
        thresholds = (
            floors / np.maximum(queries.lengths * bucket.lengths[0], 1)
            - PRUNING_TOLERANCE
        )
        if (thresholds > 1).all():
            break
        by_length = np.flatnonzero(thresholds < _COORDINATE_THRESHOLD)
        by_coordinate = np.flatnonzero(
            (thresholds >= _COORDINATE_THRESHOLD) & (thresholds <= 1)
        )
        for rows, prune in (
            (by_length, _length_pruning_mask),
            (by_coordinate, _coordinate_pruning_mask),
        ):
            if len(rows):
                active_queries = queries.take(rows)
                candidates = prune(active_queries, thresholds[rows], bucket)
                if skip_same_id:
                    candidates &= active_queries.ids[:, None] != bucket.ids
                matches = _verify(active_queries, floors[rows], bucket, candidates, k)
                top_k = _concat_matches(
                    top_k, matches._replace(queries=rows[matches.queries])
                )

        order = np.lexsort((top_k.ids, ~top_k.scores, top_k.queries))
        ranks = concat_ranges(0, np.diff(run_offsets(top_k.queries[order])))
        kth_idx = order[ranks == k - 1]
        floors[top_k.queries[kth_idx]] = top_k.scores[kth_idx]
        top_k = Matches(*(field[order[ranks < k]] for field in top_k))
    return top_k


def _length_pruning_mask(
    _queries: Vectors, thresholds: np.ndarray, bucket: Vectors
) -> np.ndarray:
    """Return a mask of vectors whose norm is large enough to reach each query's minimum score."""
    return bucket.lengths >= thresholds[:, None] * bucket.lengths[0]


def _coordinate_pruning_mask(
    queries: Vectors, thresholds: np.ndarray, bucket: Vectors
) -> np.ndarray:
    """Narrow the length pruning mask to vectors close to each query in its largest coordinates.

    If a vector is within a given angle of the query, their angles to any axis differ by at most
    that angle (triangle inequality).
    """
    unit_queries = queries.directions()
    coordinates = np.ascontiguousarray(bucket.directions().T)
    max_angles = np.arccos(thresholds)
    feasible = _length_pruning_mask(queries, thresholds, bucket)
    for axes in np.argsort(-np.abs(unit_queries), axis=1).T[:_FOCUS_COORDINATES]:
        angles = np.arccos(unit_queries[np.arange(len(unit_queries)), axes].clip(-1, 1))
        low = np.cos(np.minimum(angles + max_angles, np.pi)) - PRUNING_TOLERANCE
        high = np.cos(np.maximum(angles - max_angles, 0)) + PRUNING_TOLERANCE
        feasible &= (coordinates[axes] >= low[:, None]) & (
            coordinates[axes] <= high[:, None]
        )
    return feasible


def _verify(
    queries: Vectors,
    floors: np.ndarray,
    bucket: Vectors,
    candidates: np.ndarray,
    k: int,
) -> Matches:
    """Score candidates exactly and keep the bucket's top ``k``, with ties, that meet ``floors``."""
    is_candidate = candidates.any(axis=0)
    bucket = bucket.take(is_candidate)
    candidates = candidates[:, is_candidate]
    if queries.lengths.max() * bucket.lengths.max(initial=0) < _EXACT_FLOAT_LIMIT:
        scores = queries.matrix.astype(np.float64) @ bucket.matrix.astype(np.float64).T
    else:
        scores = queries.matrix.astype(object) @ bucket.matrix.astype(object).T
        scores = scores.clip(LOWEST, HIGHEST)
    scores = scores.astype(np.int64)

    is_match = candidates & (scores >= floors[:, None])
    over_k = np.flatnonzero(is_match.sum(axis=1) > k)
    if len(over_k):
        partitioned = np.partition(
            np.where(is_match[over_k], scores[over_k], LOWEST), -k, axis=1
        )
        is_match[over_k] &= scores[over_k] >= partitioned[:, [-k]]
    rows, columns = np.nonzero(is_match)
    return Matches(rows, bucket.ids[columns], scores[rows, columns])


def _concat_matches(*parts: Matches) -> Matches:
    return Matches(*map(np.concatenate, zip(*parts, strict=True)))
