"""Batched Smith-Waterman local alignment of word sequences."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Per-word match score, mismatch penalty and gap (insertion or deletion) penalty.
MATCH, MISMATCH, GAP = 2, 1, 1

# Each DP cell packs its score in the high bits and the alignment's start column in the low bits.
_SCORE_UNIT = 1 << 32


class Alignments(NamedTuple):
    """The best alignment score for each passage and its word span ``[start, end)``."""

    scores: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def align(queries: np.ndarray, passages: np.ndarray) -> Alignments:
    """Align each row of word hashes in ``queries`` with the corresponding row of ``passages``.

    Shorter rows must be right-padded, each matrix using a pad value that is absent from the other.
    """
    batch_size, width = passages.shape
    zero_score_row = np.arange(width + 1)
    gap_penalties = zero_score_row * (GAP * _SCORE_UNIT)
    dp_row = np.tile(zero_score_row, (batch_size, 1))
    best_cells = dp_row.copy()
    for words in queries.T:
        match_scores = np.where(
            passages == words[:, None], MATCH * _SCORE_UNIT, -MISMATCH * _SCORE_UNIT
        )
        dp_row[:, 1:] = np.maximum(
            dp_row[:, :-1] + match_scores, dp_row[:, 1:] - GAP * _SCORE_UNIT
        )
        # The gap penalty is linear, so one cumulative maximum handles all horizontal gaps.
        dp_row = (
            np.maximum.accumulate(
                np.maximum(dp_row, zero_score_row) + gap_penalties, axis=1
            )
            - gap_penalties
        )
        np.maximum(best_cells, dp_row, out=best_cells)
    ends = (best_cells // _SCORE_UNIT).argmax(axis=1)
    scores, starts = np.divmod(best_cells[np.arange(batch_size), ends], _SCORE_UNIT)
    return Alignments(scores, starts, ends)
