"""Exact similarity links within dense groups (``crowd``): texts no forest subtree can separate.

The forest would generate each pair in a dense group in most of its trees. Instead, every text is
first compared with one consensus text. Jaccard distance satisfies the triangle inequality, so the
core texts, those within half the maximum distance of the consensus, are all linked without
pairwise comparison.

Non-core (fringe) texts are compared with each other and with the core in size-bounded blocks. Each
block pair (tile) is compared once, as a matrix product in one task. A task returns one row per
text, never pairs. The cost is the fringe size times the group size, distributed over as many tasks
as needed.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tablewash.llm.arrays import (
    lengths_to_segment_ids,
    slice_by_size,
    concat_ranges,
    run_offsets,
)
from tablewash.llm.execution import store
from tablewash.llm.minhash import jaccard
from tablewash.operators.joins import join_null_safe
from tablewash.operators.windows import top_per_group
from tablewash.workspace import release

_BLOCK_TEXTS = 1500
_MIN_BLOCKS = 5
_CELLS_PER_STEP = 1_000_000

# Number of texts sampled for a group's consensus. Affects performance only, never the links found.
_CONSENSUS_SAMPLE_SIZE = 9
_ROUNDING_TOLERANCE = 1e-9

# Shingles shared by more than this fraction of all pairs are counted with a dense matrix product.
_DENSE_SHARE = 0.001


def find_dense_group_links(
    texts_df: DataFrame, threshold: float, shingles_per_block: int
) -> DataFrame:
    """Find the similarity links within each dense group and materialize the result.

    The input needs ``doc_id``, ``crowd``, ``copies``, ``size`` and ``shingles``. A text gets one
    row for each part of its group (the core or a tile) in which it has matches: its ``doc_id``, the
    number of ``links`` to documents there, and ``label``, the smallest ID it connects to there.
    """
    flagged_df = flag_core_members(texts_df, threshold)
    in_core = col("in_core")
    weight = greatest("size", lit(shingles_per_block // _BLOCK_TEXTS))

    def count_blocks(is_member: Column, min_blocks: int) -> Column:
        required_blocks = ceil(F.sum(when(is_member, weight)) / shingles_per_block)
        return least(count_if(is_member), greatest(required_blocks, lit(min_blocks)))

    group_stats_df = store(
        flagged_df.groupBy("crowd").agg(
            count_blocks(~in_core, _MIN_BLOCKS).alias("fringe_blocks"),
            count_blocks(in_core, 1).alias("core_blocks"),
            F.min(when(in_core, col("doc_id"))).alias("label"),
            F.sum(when(in_core, col("copies"))).alias("core_copies"),
        )
    )
    members_df = join_null_safe(flagged_df, group_stats_df, ["crowd"])
    core_df = members_df.filter("in_core AND core_copies > copies")
    core_links_df = core_df.selectExpr(
        "doc_id", "label", "core_copies - copies AS links"
    )
    links_df = store(core_links_df.union(_find_non_core_links(members_df, threshold)))
    release(flagged_df, group_stats_df)
    return links_df


def flag_core_members(texts_df: DataFrame, threshold: float) -> DataFrame:
    """Add an ``in_core`` flag and materialize. Any two core texts in a group meet the threshold."""

    def build_consensus(sample: pa.Table) -> pa.Table:
        shingles = np.frombuffer(b"".join(sample["shingles"].to_pylist()), np.uint64)
        hashes, counts = np.unique(shingles, return_counts=True)
        majority_hashes = hashes[2 * counts > len(sample)]
        return pa.table(
            {"crowd": sample["crowd"][:1], "consensus": [majority_hashes.tobytes()]}
        )

    def compute_similarities(consensus: pa.Array, shingles: pa.Array) -> pa.Array:
        unpacked = (
            (np.frombuffer(b, np.uint64) for b in a.to_pylist())
            for a in (consensus, shingles)
        )
        return pa.array(map(jaccard, *unpacked), pa.float64())

    texts_df = texts_df.select("crowd", "doc_id", "copies", "size", "shingles")
    grouped_samples = top_per_group(
        texts_df, ["crowd"], [xxhash64("doc_id")], _CONSENSUS_SAMPLE_SIZE
    ).groupBy("crowd")
    consensus_df = store(
        grouped_samples.applyInArrow(build_consensus, "crowd long, consensus binary")
    )
    similarity = arrow_udf(compute_similarities, "double")("consensus", "shingles")
    in_core = (similarity >= (1 + threshold) / 2 + _ROUNDING_TOLERANCE).alias("in_core")
    flagged_df = store(
        join_null_safe(texts_df, consensus_df, ["crowd"]).select(
            *texts_df.columns, in_core
        )
    )
    release(consensus_df)
    return flagged_df


def _find_non_core_links(members_df: DataFrame, threshold: float) -> DataFrame:
    """Compare all block pairs except core-core pairs. Core blocks are numbered last."""
    in_core = col("in_core")
    fringe_blocks = col("fringe_blocks")
    core_blocks = col("core_blocks")
    doc_hash = xxhash64("doc_id")
    block_id = when(in_core, fringe_blocks + pmod(doc_hash, core_blocks)).otherwise(
        pmod(doc_hash, fringe_blocks)
    )
    num_paired_blocks = when(in_core, fringe_blocks).otherwise(
        fringe_blocks + core_blocks
    )
    tile_members_df = (
        members_df.filter(fringe_blocks > 0)
        .withColumn("block", block_id)
        .withColumn("other", explode(sequence(lit(0), num_paired_blocks - 1)))
        .selectExpr(
            "crowd",
            "least(block, other) AS low_block",
            "greatest(block, other) AS high_block",
            "block <= other AS is_left",
            "block >= other AS is_right",
            "doc_id",
            "copies",
            "size",
            "shingles",
        )
    )

    def compare_blocks(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, threshold)

    tiles = tile_members_df.groupBy("crowd", "low_block", "high_block")
    return tiles.applyInArrow(compare_blocks, "doc_id long, label long, links long")


def _find_tile_links(tile: pa.Table, threshold: float) -> pa.Table:
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    ids, copies, sizes = (
        tile[name].to_numpy() for name in ("doc_id", "copies", "size")
    )
    overlaps = _overlaps(tile.take(left), tile.take(right))
    adjacency = overlaps / (sizes[left, None] + sizes[right] - overlaps) >= threshold
    adjacency &= left[:, None] != right

    directions = ((left, right, adjacency), (right, left, adjacency.T))
    link_counts = np.zeros_like(ids)
    labels = ids.copy()
    previous_labels = None
    for src, dst, matrix in directions:
        link_counts[src] = matrix @ copies[dst]
    while not np.array_equal(labels, previous_labels):
        previous_labels = labels.copy()
        for src, dst, matrix in directions:
            min_neighbour_labels = np.where(matrix, labels[dst], ids.max()).min(
                axis=1, initial=ids.max()
            )
            labels[src] = np.minimum(labels[src], min_neighbour_labels)
    return pa.table({"doc_id": ids, "label": labels, "links": link_counts}).filter(
        link_counts > 0
    )


class _Postings(NamedTuple):
    """A block's posting lists. Shingle ``s`` is in ``rows[firsts[s]:firsts[s] + counts[s]]``."""

    rows: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray

    def take(self, shingle_ids: np.ndarray) -> _Postings:
        """Return the posting lists for the selected shingles."""
        return _Postings(self.rows, self.firsts[shingle_ids], self.counts[shingle_ids])

    def matrix(self, num_texts: int) -> np.ndarray:
        """Build a binary incidence matrix with one row per text and one column per shingle."""
        incidence = np.zeros((num_texts, len(self.counts)), np.float32)
        incidence[
            self.rows[concat_ranges(self.firsts, self.counts)],
            lengths_to_segment_ids(self.counts),
        ] = 1
        return incidence


def _build_inverted_index(block: pa.Table) -> tuple[np.ndarray, _Postings]:
    hashes = np.frombuffer(b"".join(block["shingles"].to_pylist()), np.uint64)
    order = np.argsort(hashes)
    offsets = run_offsets(hashes[order])
    rows = lengths_to_segment_ids(block["size"].to_numpy())[order]
    return hashes[order[offsets[:-1]]], _Postings(rows, offsets[:-1], np.diff(offsets))


def _overlaps(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Count the shared shingles for every pair of texts across two blocks."""
    (left_keys, left_postings), (right_keys, right_postings) = _build_inverted_index(
        left
    ), _build_inverted_index(right)
    _, *shared_indices = np.intersect1d(
        left_keys, right_keys, assume_unique=True, return_indices=True
    )
    left_postings = left_postings.take(shared_indices[0])
    right_postings = right_postings.take(shared_indices[1])
    overlaps = np.zeros((len(left), len(right)))
    pair_counts = left_postings.counts * right_postings.counts
    is_dense = pair_counts > _DENSE_SHARE * overlaps.size

    dense_ids = np.flatnonzero(is_dense)
    sparse_ids = np.flatnonzero(~is_dense)
    for chunk in slice_by_size(
        np.full(len(dense_ids), max(overlaps.shape)), _CELLS_PER_STEP
    ):
        shingle_ids = dense_ids[chunk]
        overlaps += (
            left_postings.take(shingle_ids).matrix(len(left))
            @ right_postings.take(shingle_ids).matrix(len(right)).T
        )
    for chunk in slice_by_size(pair_counts[sparse_ids], _CELLS_PER_STEP):
        shingle = np.repeat(sparse_ids[chunk], pair_counts[sparse_ids[chunk]])
        row, column = np.divmod(
            concat_ranges(0, pair_counts[sparse_ids[chunk]]),
            right_postings.counts[shingle],
        )
        cells = (
            left_postings.rows[left_postings.firsts[shingle] + row],
            right_postings.rows[right_postings.firsts[shingle] + column],
        )
        np.add.at(overlaps, cells, 1)
    return overlaps
