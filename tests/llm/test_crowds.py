"""Tests that link counts in synthetic dense groups are exact although core pairs are not compared."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tablewash.llm.crowds import find_dense_group_links, flag_core_members

SCHEMA = "doc_id long, crowd long, copies long, size long, shingles binary"


def make_edited_shingle_sets(edit_counts: list[int]) -> list[set[int]]:
    """Copy a 100-shingle set once per edit count, replacing that many shingles with random ones."""
    rng = random.Random(0)
    return [
        set(rng.sample(range(100), 100 - count))
        | {rng.getrandbits(64) for _ in range(count)}
        for count in edit_counts
    ]


def make_members_df(spark, members: list[tuple[int, set[int]]]):
    rows = [
        (
            doc_id,
            group_id,
            doc_id % 3 + 1,
            len(shingles),
            np.array(sorted(shingles), np.uint64).tobytes(),
        )
        for doc_id, (group_id, shingles) in enumerate(members)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_flags_only_lightly_edited_members_as_core(spark):
    members_df = make_members_df(
        spark,
        [
            (0, shingles)
            for shingles in make_edited_shingle_sets([1, 3, 5] * 100 + [6, 30])
        ],
    )
    non_core_df = flag_core_members(members_df, 0.8).filter("NOT in_core")
    assert {row.doc_id for row in non_core_df.collect()} == {300, 301}


@pytest.mark.parametrize(
    ("threshold", "block_shingles"), [(0.8, 10**5), (0.8, 700), (0.95, 700)]
)
def test_links_match_brute_force_comparison(spark, threshold, block_shingles):
    groups = [
        make_edited_shingle_sets([*range(16)] * 4),
        make_edited_shingle_sets([1] * 20),
        make_edited_shingle_sets([100] * 3),
        make_edited_shingle_sets([0]),
    ]
    members = [
        (group_id, shingles)
        for group_id, group in enumerate(groups)
        for shingles in group
    ]
    expected = {
        doc_id: sum(
            other_id % 3 + 1
            for other_id, (other_group_id, other_shingles) in enumerate(members)
            if other_id != doc_id and other_group_id == group_id
            if len(shingles & other_shingles) / len(shingles | other_shingles)
            >= threshold
        )
        for doc_id, (group_id, shingles) in enumerate(members)
    }
    links = find_dense_group_links(
        make_members_df(spark, members), threshold, block_shingles
    )
    actual = dict(links.groupBy("doc_id").sum("links").collect())
    assert actual == {doc_id: count for doc_id, count in expected.items() if count}
    assert all(
        members[row.label][0] == members[row.doc_id][0] for row in links.collect()
    )
