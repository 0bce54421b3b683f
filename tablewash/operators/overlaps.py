"""Exact top-N set similarity join.

Pairwise intersection sizes are the product of a sparse membership matrix and its transpose. Sets
are partitioned into blocks, and each pair of blocks forms a square tile of that product, so the
number of blocks, and hence input replication, grows only with the square root of the work. Each
member's sets are sent to a tile in compressed payloads. The task counts co-occurrences in chunks
and emits only each set's top matches, so the underlying pairs are never shuffled. A set too large
for one tile is split across several blocks, and its partial counts are then summed.

Until the tile stage, a set is identified by its rank by row count. The rank shows which of two sets
is larger, and the most frequent sets have the lowest ranks, which compress far better than ids.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import combinations_with_replacement, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, desc, expr

from tablewash.functions.basics import column
from tablewash.operators.joins import as_lookup, join_null_safe, left_enrich
from tablewash.operators.spreading import distinct_rows, task_count
from tablewash.operators.windows import number_rows, top_per_group
from tablewash.session import broadcast_threshold
from tablewash.workspace import materialize, release

# Average number of co-occurrences per tile, and maximum number of sets in one per-member array.
TILE_WORK = 12_000_000
LIST_LENGTH = 50_000

# Chunk size: the number of entries a task packs, or co-occurrences it counts, at a time.
_PORTION = 500_000

_PACKED_TILE_SCHEMA = (
    "tile int, left binary, left_lengths binary, right binary, right_lengths binary"
)
_COUNTS_SCHEMA = (
    "set_id long, other_id long, both_sizes long, n_shared long, is_partial boolean"
)


def top_overlaps(
    df: DataFrame,
    set_col: str,
    member_col: str,
    n: int,
    tile_work: int = TILE_WORK,
    list_length: int = LIST_LENGTH,
) -> DataFrame:
    """Return each set's top ``n`` matches by Jaccard similarity. Set ids must be integers.

    The columns are ``set_id``, ``place`` (1-based), ``other_id``, ``n_shared``, ``n_either`` and
    ``similarity``. Ties are broken by larger intersection, then by lower id. Duplicate rows count
    once, rows with a null set or member are ignored, and disjoint sets never match.
    """
    selected = df.select(column(set_col).cast("long"), column(member_col)).toDF(
        "set_id", "member"
    )
    pairs = selected.dropna()
    ranked = materialize(_rank_sets(pairs, tile_work))
    n_tasks = task_count(df.sparkSession, ranked.agg(F.sum("n_rows")).first()[0] or 0)
    members = materialize(_group_sets_by_member(pairs, ranked, n))
    sets = materialize(_with_similarity_lower_bounds(ranked, members))
    release(ranked)

    shared_members = members.filter("degree > 1")
    total_work, max_degree = shared_members.selectExpr(
        "sum(degree * degree)", "max(degree)"
    ).first()
    n_blocks = (
        max(
            math.isqrt((total_work or 0) // tile_work), (max_degree or 0) // list_length
        )
        + 1
    )
    counts = _count_overlaps_by_tile(shared_members, sets, n_blocks, n)

    # Co-locate a set's complete counts for top-N pruning; salt its partial counts by other_id.
    scored = (
        counts.withColumn("lane", expr("if(is_partial, other_id, NULL)"))
        .repartition(n_tasks, "set_id", "lane")
        .groupBy("set_id", "lane", "other_id", "both_sizes")
        .agg(F.sum("n_shared").alias("n_shared"))
        .selectExpr(
            "set_id", "other_id", "n_shared", "both_sizes - n_shared AS n_either"
        )
        .withColumn("similarity", expr("n_shared / n_either"))
    )
    order = [desc("similarity"), desc("n_shared"), "other_id"]
    top_matches = top_per_group(scored, ["set_id"], order, n)
    return top_matches.select(
        "set_id", "place", "other_id", "n_shared", "n_either", "similarity"
    )


def _rank_sets(pairs: DataFrame, tile_work: int) -> DataFrame:
    """Compute each set's ``n_rows``, ``rank`` by descending row count, and number of ``parts``."""
    row_counts = pairs.groupBy("set_id").agg(count("*").alias("n_rows"))
    ranked = number_rows(row_counts, [], [desc("n_rows"), "set_id"], "rank")
    return ranked.withColumn("parts", expr(f"4 * n_rows DIV {tile_work} + 1"))


def _with_ranks(pairs: DataFrame, ranked: DataFrame) -> DataFrame:
    """Replace each row's ``set_id`` with the set's ``rank`` and ``parts``.

    The largest sets, as many as fit under the broadcast threshold, use a broadcast join. Only
    the rows of the remaining sets are shuffled, so the shuffle join has no hot keys.
    """
    lookup = ranked.select("set_id", "rank", "parts")
    is_large = F.col("rank") <= broadcast_threshold(pairs.sparkSession) // (
        8 * len(lookup.columns)
    )
    large_sets = broadcast(lookup.filter(is_large))
    remaining_pairs = pairs.join(large_sets, "set_id", "left_anti")
    shuffled = join_null_safe(
        remaining_pairs, as_lookup(lookup.filter(~is_large)), ["set_id"]
    )
    return pairs.join(large_sets, "set_id").unionByName(shuffled).drop("set_id")


def _group_sets_by_member(pairs: DataFrame, ranked: DataFrame, n: int) -> DataFrame:
    """Build an inverted index: each member's distinct ``sets``, ``degree`` and ``reach_rank``."""

    def collect_sets(df: DataFrame) -> DataFrame:
        entry_expr = "struct(rank, pmod(xxhash64(member), parts) AS part)"
        return df.groupBy("member").agg(expr(f"collect_set({entry_expr}) AS sets"))

    members = distinct_rows(
        _with_ranks(pairs, ranked), ["member"], collect_sets, measured_on=pairs
    )
    return members.selectExpr(
        "sets",
        "bigint(size(sets)) AS degree",
        f"get(sort_array(sets.rank, false), {n}) AS reach_rank",
    )


def _with_similarity_lower_bounds(ranked: DataFrame, members: DataFrame) -> DataFrame:
    """Add each set's ``size`` and ``floor``, a lower bound on the similarity of its top matches.

    A member with a ``reach_rank`` is in enough sets of that rank or later to fill any top-N list.
    None of those sets has more members than the set at that rank has rows, and each shares at
    least this member with the member's other sets.
    """
    entries = members.selectExpr("explode(sets.rank) AS rank", "reach_rank")
    sizes = entries.groupBy("rank").agg(
        count("*").alias("size"), F.max("reach_rank").alias("reach_rank")
    )
    size_bounds = ranked.selectExpr("rank AS reach_rank", "n_rows AS reach")
    # Force sort-merge joins: Spark would broadcast based on file size, far below in-memory size.
    with_sizes = ranked.hint("merge").join(sizes, "rank")
    sets = left_enrich(with_sizes, size_bounds.hint("merge"), ["reach_rank"])
    lower_bound_expr = "coalesce(1 / (size + reach - 1), 0) AS floor"
    return sets.selectExpr("set_id", "rank", "size", "parts", lower_bound_expr)


def _count_overlaps_by_tile(
    members: DataFrame, sets: DataFrame, n_blocks: int, n: int
) -> DataFrame:
    """Compute, per tile, each set's top matches and the partial counts for split sets."""
    with_blocks = members.selectExpr(
        "sets.rank AS ids",
        f"transform(sets, s -> pmod(s.rank + s.part, {n_blocks})) AS at",
    )
    payloads = with_blocks.mapInArrow(_make_tile_packer(n_blocks), _PACKED_TILE_SCHEMA)

    block_ids = (
        f"transform(sequence(0, parts - 1), part -> pmod(rank + part, {n_blocks}))"
    )
    tile_id = "int(greatest(a, b) * (greatest(a, b) + 1) DIV 2 + least(a, b))"
    tile_ids = f"flatten(transform({block_ids}, a -> transform(sequence(0, {n_blocks - 1}), b -> {tile_id})))"
    tile_sets = sets.selectExpr("*", f"explode(array_distinct({tile_ids})) AS tile")

    # Tiles are small but compute-heavy, so Spark must not coalesce their partitions by size.
    n_tiles = n_blocks * (n_blocks + 1) // 2
    left, right = (
        df.repartitionById(n_tiles, "tile").groupBy("tile")
        for df in (payloads, tile_sets)
    )
    return left.cogroup(right).applyInArrow(_make_tile_counter(n), _COUNTS_SCHEMA)


def _make_tile_packer(
    n_blocks: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a function that packs, per pair of blocks, the set lists of members present in both.

    A diagonal tile (a block paired with itself) has only a left side.
    """

    def pack(values: np.ndarray) -> bytes:
        """Serialize as a count followed by compressed byte planes, most of which are constant."""
        byte_planes = values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()
        return len(values).to_bytes(8) + pa.compress(byte_planes, "zstd", asbytes=True)

    def build_payloads(members: pa.Table) -> Iterator[pa.RecordBatch]:
        ranks, block_ids = (
            pc.list_flatten(members[name]).to_numpy() for name in ("ids", "at")
        )
        member_idx = np.repeat(
            np.arange(len(members)), pc.list_value_length(members["ids"]).to_numpy()
        )
        block_ends = np.bincount(block_ids, minlength=n_blocks).cumsum()
        postings = []
        in_block = np.zeros((n_blocks, len(members)), bool)
        for block, entries in enumerate(
            np.split(np.argsort(block_ids, kind="stable"), block_ends[:-1])
        ):
            postings.append(
                (ranks[entries], *np.unique(member_idx[entries], return_counts=True))
            )
            in_block[block, member_idx[entries]] = True

        def build_side(block: int, other_block: int) -> tuple[np.ndarray, np.ndarray]:
            block_ranks, block_members, lengths = postings[block]
            mask = (
                lengths > 1
                if block == other_block
                else in_block[other_block, block_members]
            )
            return block_ranks[np.repeat(mask, lengths)], lengths[mask]

        col_names = ["tile", "left", "left_lengths", "right", "right_lengths"]
        for low, high in combinations_with_replacement(range(n_blocks), 2):
            left = build_side(low, high)
            if len(left[0]):
                right = (
                    (None, None) if low == high else map(pack, build_side(high, low))
                )
                packed = [
                    pa.array([blob], pa.binary()) for blob in (*map(pack, left), *right)
                ]
                tile_id = pa.array([high * (high + 1) // 2 + low], pa.int32())
                yield pa.record_batch([tile_id, *packed], col_names)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_entries = [], 0
        for batch in batches:
            buffer.append(batch)
            n_entries += len(batch["ids"].flatten())
            if n_entries >= _PORTION:
                yield from build_payloads(pa.Table.from_batches(buffer))
                buffer, n_entries = [], 0
        if n_entries:
            yield from build_payloads(pa.Table.from_batches(buffer))

    return pack_batches


def _make_tile_counter(n: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the per-tile overlap counter. Helpers are nested so they are pickled with the task."""

    def unpack(blobs: pa.ChunkedArray) -> np.ndarray:
        arrays = []
        for blob in blobs.to_pylist():
            byte_planes = pa.decompress(blob[8:], 8 * int.from_bytes(blob[:8]), "zstd")
            arrays.append(
                np.frombuffer(byte_planes, np.uint8)
                .reshape(8, -1)
                .T.flatten()
                .view("<i8")
            )
        return np.concatenate(arrays)

    def iter_overlap_counts(
        payloads: pa.Table, ranks: pa.Array
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield chunks of unique set pairs, as indices into ``ranks``, and intersection sizes."""
        if not len(payloads):
            return

        def unpack_side(name: str) -> tuple[np.ndarray, np.ndarray]:
            set_idx = pc.index_in(unpack(payloads[name]), ranks).to_numpy()
            return set_idx, unpack(payloads[f"{name}_lengths"])

        is_diagonal = payloads["right"].null_count > 0
        left, left_lengths = unpack_side("left")
        right, right_lengths = (
            (left, left_lengths) if is_diagonal else unpack_side("right")
        )
        order = np.argsort(left)
        member_idx = np.repeat(
            np.arange(len(right_lengths), dtype=np.int32), left_lengths
        )[order]
        left = left[order]
        fanout = right_lengths[member_idx]
        ends = right_lengths.cumsum()[member_idx]

        # Align chunks to set boundaries so that each chunk's counts are complete.
        splits = np.searchsorted(fanout.cumsum(), np.arange(0, fanout.sum(), _PORTION))
        for start, stop in pairwise(
            [*np.unique(np.searchsorted(left, left[splits])), len(left)]
        ):
            repeats = fanout[start:stop]
            right_idx = np.arange(repeats.sum()) + np.repeat(
                ends[start:stop] - repeats.cumsum(), repeats
            )
            pair_keys = (
                np.repeat(left[start:stop].astype(np.int64) << 32, repeats)
                | right[right_idx]
            )
            unique_keys, n_shared = np.unique(pair_keys, return_counts=True)
            row = unique_keys >> 32
            col = unique_keys & 0xFFFFFFFF
            pair_filter = row < col if is_diagonal else slice(None)
            yield row[pair_filter], col[pair_filter], n_shared[pair_filter]

    def count_overlaps(payloads: pa.Table, sets: pa.Table) -> pa.Table:
        sets = sets.sort_by("set_id")
        ids, sizes, lower_bounds = (
            sets[name].to_numpy().copy() for name in ("set_id", "size", "floor")
        )
        is_split = sets["parts"].to_numpy() > 1

        def prune_to_top_n(chunks: list[np.ndarray]) -> np.ndarray:
            """Keep each set's top ``n`` matches and raise its lower bound to the nth, if any."""
            row, col, n_shared = entries = np.hstack(chunks)
            similarity = n_shared / (sizes[row] + sizes[col] - n_shared)
            order = np.lexsort((col, -n_shared, -similarity, row))
            match_rank = np.arange(1, len(row) + 1) - np.searchsorted(
                row[order], row[order]
            )
            nth_idx = order[match_rank == n]
            lower_bounds[row[nth_idx]] = similarity[nth_idx]
            return entries[:, order[match_rank <= n]]

        candidates = [np.empty((3, 0), np.int64)]
        partial_counts = []
        n_new = 0
        for left, right, n_shared in iter_overlap_counts(
            payloads, sets["rank"].combine_chunks()
        ):
            # A partial count can still grow to the size of the smaller set.
            is_partial = is_split[left] | is_split[right]
            pair_sizes = (sizes[left], sizes[right])
            max_shared = np.where(is_partial, np.minimum(*pair_sizes), n_shared)
            upper_bounds = max_shared / (np.add(*pair_sizes) - max_shared)
            for row, col in ((left, right), (right, left)):
                candidate_idx = np.flatnonzero(upper_bounds >= lower_bounds[row])
                entries = np.stack(
                    [row[candidate_idx], col[candidate_idx], n_shared[candidate_idx]]
                )
                partial_counts.append(entries[:, is_partial[candidate_idx]])
                candidates.append(entries[:, ~is_partial[candidate_idx]])
                n_new += candidates[-1].shape[1]
            if n_new > max(_PORTION, candidates[0].shape[1]):
                candidates = [prune_to_top_n(candidates)]
                n_new = 0

        row, col, n_shared = np.hstack([prune_to_top_n(candidates), *partial_counts])
        return pa.table(
            {
                "set_id": ids[row],
                "other_id": ids[col],
                "both_sizes": sizes[row] + sizes[col],
                "n_shared": n_shared,
                "is_partial": is_split[row] | is_split[col],
            }
        )

    return count_overlaps
