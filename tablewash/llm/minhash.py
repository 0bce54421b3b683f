"""Word shingling, MinHash paths for an LSH forest, and exact Jaccard similarity."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewash.llm.arrays import mix64, lengths_to_offsets, slice_by_size, concat_ranges
from tablewash.llm.words import rolling_hashes, split_words

# A path packs one byte of one MinHash value per level, root first, so eight levels fill a long.
LEVELS = 8

_TILE_SHINGLES = 65_536
_LABEL_MULTIPLIER = np.uint32(0x9E3779B1)


class Shingles(NamedTuple):
    """Hashed shingles. The hashes for text ``i`` are ``hashes[offsets[i] : offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray


def word_shingles(texts: pa.Array, n: int) -> Shingles:
    """Hash each lower-cased word n-gram. A text with 1 to ``n - 1`` words yields one shingle."""
    words = split_words(pc.utf8_lower(texts))
    # Zero-pad each text so that a short text still fills one shingle.
    starts = words.offsets + np.arange(len(words.offsets)) * (n - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = words.hashes
    counts = np.maximum(words.counts - n + 1, words.counts > 0)
    return Shingles(
        mix64(rolling_hashes(padded, n)[concat_ranges(starts[:-1], counts)]),
        lengths_to_offsets(counts),
    )


def compute_fingerprints(shingles: Shingles) -> np.ndarray:
    """Return two 64-bit sums per text, equal for identical shingles. Texts must be non-empty."""
    hash_variants = (shingles.hashes, mix64(shingles.hashes))
    return np.column_stack(
        [np.add.reduceat(hashes, shingles.offsets[:-1]) for hashes in hash_variants]
    )


def forest_paths(shingles: Shingles, trees: int, seed: int) -> np.ndarray:
    """Return each text's path in each tree as a matrix of longs. Texts must be non-empty."""
    multipliers = (
        np.random.default_rng(seed).integers(0, 1 << 32, trees * LEVELS, np.uint32) | 1
    )
    minhashes = np.empty((len(multipliers), len(shingles.offsets) - 1), np.uint32)
    for chunk in slice_by_size(np.diff(shingles.offsets), _TILE_SHINGLES):
        starts = shingles.offsets[chunk]
        values = (
            shingles.hashes[starts[0] : shingles.offsets[chunk.stop]].astype(np.uint32)
            | 1
        )
        permuted = np.empty_like(values)
        starts = starts - starts[0]
        for row, multiplier in zip(minhashes, multipliers, strict=True):
            np.multiply(values, multiplier, out=permuted)
            np.minimum.reduceat(permuted, starts, out=row[chunk])
    labels = ((minhashes * _LABEL_MULTIPLIER) >> 24).astype(np.uint8)
    return np.ascontiguousarray(labels.T).view(np.int64)


def path_prefixes(paths: np.ndarray, depth: int) -> np.ndarray:
    """Return the first ``depth`` levels of each path."""
    return paths.view(np.uint64) >> (8 * (LEVELS - depth))


def collision_probability(
    similarity: np.ndarray | float, depth: np.ndarray | int, trees: int
) -> np.ndarray | float:
    """Return the probability that two texts of this similarity collide at ``depth`` in any tree."""
    return 1 - (1 - similarity**depth) ** trees


def jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Return the exact Jaccard similarity of two sorted shingle sets."""
    overlap = np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )
    return overlap / (len(left) + len(right) - overlap)
