"""Tests for LSH forest near-duplicate detection against a brute-force pairwise comparison."""

from __future__ import annotations

import itertools
import random

import pyarrow as pa
import pytest

from tablewash.llm import minhash, near_duplicates
from tablewash.llm.lsh_forest import ForestConfig
from tests.llm.corpora import random_text, table, random_words
from tests.support import assert_same_rows


def brute_force_clusters(texts):
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = (text or "").lower().split()
        shingle_sets[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    link_counts = dict.fromkeys(shingle_sets, 0)
    for (a, left), (b, right) in itertools.combinations(shingle_sets.items(), 2):
        if left and 5 * len(left & right) >= 4 * len(left | right):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, min(clusters[doc_id]), link_counts[doc_id]) for doc_id in shingle_sets
    ]


def make_edited_copy(rng, original, num_edits):
    copy = list(original)
    for i in rng.sample(range(len(copy)), num_edits):
        copy[i] = random_text(rng, 1)
    return copy


@pytest.mark.parametrize(
    "forest",
    [
        ForestConfig(crowd_texts=1000),
        ForestConfig(crowd_texts=40),
        ForestConfig(crowd_texts=4, block_shingles=2000),
    ],
    ids=["subtrees only", "one crowd", "many crowds"],
)
def test_clusters_and_link_counts_match_brute_force(spark, monkeypatch, forest):
    rng = random.Random(1)
    cluster_base, chain, borderline, long_doc = (
        random_words(rng, count) for count in (120, 100, 104, 30_000)
    )
    variants = [
        make_edited_copy(rng, cluster_base, rng.randrange(4)) for _ in range(150)
    ]
    for _ in range(20):
        variants.append(chain := make_edited_copy(rng, chain, 2))
    variants += [
        borderline,
        borderline[:84],
        borderline[:83][::-1],
        borderline[21:],
        long_doc,
        make_edited_copy(rng, long_doc, 300),
    ]
    variants += [random_words(rng, rng.randrange(1, 80)) for _ in range(50)]
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "a b",
        "A\tb ",
        "b a",
        "a",
        "ha " * 9,
        "ha " * 70,
    ]
    texts = [*map(" ".join, variants), *edge_cases]
    texts = dict(zip(rng.sample(range(-99, 999), len(texts)), texts))

    depths = []
    original_verified_links = near_duplicates._verified_links

    def record_depth(candidates, forest_pass):
        depths.append(forest_pass.depth)
        return original_verified_links(candidates, forest_pass)

    monkeypatch.setattr(near_duplicates, "_verified_links", record_depth)
    clusters_df = near_duplicates.near_duplicate_classes(
        table(spark, texts.items()), forest
    )
    assert_same_rows(clusters_df.drop("n_rows"), brute_force_clusters(texts))
    assert depths[0] == minhash.LEVELS > depths[-1] >= forest.shortest_prefix()


def test_handles_skew_from_one_large_cluster(spark):
    rng = random.Random(5)
    original = random_words(rng, 150)
    texts = [
        random_text(rng, 20) if n % 3 else " ".join(make_edited_copy(rng, original, 1))
        for n in range(12_000)
    ]
    clusters_df = near_duplicates.near_duplicate_classes(table(spark, enumerate(texts)))
    assert_same_rows(
        clusters_df, [(n, n, 0, 1) if n % 3 else (n, 0, 3999, 1) for n in range(12_000)]
    )


def test_keeps_one_row_per_cluster(spark):
    text, other_text = (random_text(random.Random(seed), 200) for seed in (2, 3))
    rows = [
        (1, text),
        (1, text),
        (2, f"{text} more"),
        (3, other_text),
        (4, None),
        (None, text),
    ]
    docs = table(spark, rows + rows[2:3])
    deduplicated_df = near_duplicates.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), [rows[0], *rows[3:]])


def test_handles_empty_input(spark):
    assert near_duplicates.near_duplicate_classes(table(spark, [])).isEmpty()


@pytest.mark.parametrize("shingles", [10, 500])
def test_prefix_collision_rate_matches_recall_model(shingles):
    rng = random.Random(4)
    originals = [random_words(rng, shingles + 4) for _ in range(600)]
    texts = [
        " ".join(words[start:]) for words in originals for start in (0, shingles // 5)
    ]
    paths = minhash.forest_paths(
        minhash.word_shingles(pa.array(texts), 5), trees=32, seed=0
    )
    for depth in (1, 6, 8):
        collisions = minhash.path_prefixes(paths[0::2] ^ paths[1::2], depth) == 0
        assert collisions.mean() == pytest.approx(0.8**depth, abs=0.015)


def test_rejects_unachievable_recall():
    with pytest.raises(ValueError, match="recall"):
        ForestConfig(threshold=0.3, trees=2).shortest_prefix()
