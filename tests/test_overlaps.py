"""Tests for the tiled Jaccard similarity search against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tablewash.operators import overlaps
from tablewash.operators.overlaps import top_overlaps
from tablewash.operators.spreading import TASK_ROWS_SETTING
from tablewash.workspace import materialize
from tests.support import assert_same_rows


def brute_force_overlaps(rows: list[tuple[int, int]], n: int) -> list[tuple]:
    sets, top_matches = defaultdict(set), []
    for set_id, member in rows:
        sets[set_id].add(member)
    for set_id, members in sets.items():
        scored = [
            (
                other_id,
                len(members & other),
                len(members | other),
                len(members & other) / len(members | other),
            )
            for other_id, other in sets.items()
            if other_id != set_id and members & other
        ]
        scored.sort(key=lambda match: (-match[3], -match[1], match[0]))
        top_matches += [
            (set_id, rank, *match) for rank, match in enumerate(scored[:n], start=1)
        ]
    return top_matches


@pytest.mark.parametrize(
    ("tile_work", "list_length"), [(10**6, 10**6), (150, 10**6), (40, 15)]
)
def test_result_is_independent_of_tile_size(spark, tile_work, list_length):
    randrange = random.Random(1).randrange
    rows = [(randrange(-20, 20), randrange(60)) for _ in range(200)]
    rows += [(2**62, member) for member in range(100)]
    rows += [(set_id, -1) for set_id in range(-20, 30)]
    rows += [(99, 999), *rows[:20]]
    df = spark.createDataFrame(
        [*rows, (None, 1), (1, None), (2, None)], "film long, viewer long"
    )
    actual = top_overlaps(df, "film", "viewer", 3, tile_work, list_length)
    assert_same_rows(actual, brute_force_overlaps(rows, 3))


def test_shuffle_size_scales_with_rows_not_set_pairs(spark, shuffles_of):
    rng = random.Random(2)
    rows = [
        (set_id, member)
        for member in range(60)
        for set_id in rng.sample(range(600), 400)
    ]
    df = spark.createDataFrame(rows, "film long, viewer long")
    actual, shuffles = shuffles_of(
        lambda: top_overlaps(df, "film", "viewer", 3, 200_000).collect()
    )
    assert_same_rows(actual, brute_force_overlaps(rows, 3))
    assert shuffles.n_bytes < 100 * len(rows)


@pytest.mark.parametrize("tile_work", [10**6, 300])
def test_chunked_counting_preserves_ties_among_small_sets(
    spark, monkeypatch, tile_work
):
    monkeypatch.setattr(overlaps, "_PORTION", 40)
    rng = random.Random(3)
    rows = [(int(400 ** rng.random()), rng.randrange(150)) for _ in range(900)]
    df = spark.createDataFrame(rows, "film long, viewer long")
    assert_same_rows(
        top_overlaps(df, "film", "viewer", 4, tile_work), brute_force_overlaps(rows, 4)
    )


def test_deduplication_reuses_member_grouping_shuffle(spark, configure, shuffles_of):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(4)
    rows = [(rng.randrange(40), rng.randrange(3000)) for _ in range(20_000)]
    df = spark.createDataFrame(rows, "film long, viewer long")
    actual, shuffles = shuffles_of(
        lambda: top_overlaps(df, "film", "viewer", 3).collect()
    )
    assert_same_rows(actual, brute_force_overlaps(rows, 3))
    assert shuffles.n_rows < 2.2 * len(rows)


def test_largest_sets_are_shuffled_only_once(spark, configure, shuffles_of):
    configure({"spark.sql.autoBroadcastJoinThreshold": "100"})
    rng = random.Random(6)
    rows = [
        (rng.randrange(3 if i % 10 else 40), rng.randrange(3000)) for i in range(20_000)
    ]
    df = spark.createDataFrame(rows, "film long, viewer long")
    actual, shuffles = shuffles_of(
        lambda: top_overlaps(df, "film", "viewer", 3).collect()
    )
    assert_same_rows(actual, brute_force_overlaps(rows, 3))
    assert shuffles.n_rows < 1.3 * len(rows)


@pytest.mark.parametrize("broadcast", ["10m", "500"])
@pytest.mark.parametrize("tile_work", [10**6, 400])
def test_handles_duplicates_and_member_shared_by_all_sets(
    spark, configure, tile_work, broadcast
):
    configure(
        {TASK_ROWS_SETTING: "400", "spark.sql.autoBroadcastJoinThreshold": broadcast}
    )
    rng = random.Random(5)
    rows = [(int(60 ** rng.random()), f"v{rng.randrange(80)}") for _ in range(300)]
    rows += [(set_id, "everywhere") for set_id in range(60) for _ in range(set_id)]
    null_rows = [(None, "v1"), (1, None), (70, None), (None, None)]
    df = spark.createDataFrame([*rows, *null_rows], "film long, viewer string")
    assert_same_rows(
        top_overlaps(df, "film", "viewer", 4, tile_work), brute_force_overlaps(rows, 4)
    )


@pytest.mark.parametrize("rows", [[], [(None, 1), (1, None)], [(1, 1), (1, 1), (2, 2)]])
def test_disjoint_sets_return_no_rows(spark, rows):
    df = spark.createDataFrame(rows, "film long, viewer long")
    assert top_overlaps(df, "film", "viewer", 3).collect() == []


def test_similarity_lower_bounds_avoid_broadcast_join(spark, capsys):
    pairs = spark.range(100).selectExpr("id % 7 AS set_id", "id % 10 AS member")
    ranked = materialize(overlaps._rank_sets(pairs, overlaps.TILE_WORK))
    members = materialize(overlaps._group_sets_by_member(pairs, ranked, 3))
    overlaps._with_similarity_lower_bounds(ranked, members).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan
