"""Tests for pruned top-k inner product search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tablewash.llm import jobs, jobs_sql, norm_buckets
from tablewash.llm.top_k import top_inner_products
from tests.llm.corpora import table
from tests.support import assert_matches_sql, assert_same_rows, write_tables

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(matrix, query_ids, k):
    for query_id in query_ids:
        scores = (matrix @ matrix[query_id]).tolist()
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        )


def random_matrix(num_rows, width, spread):
    rng = np.random.default_rng(width)
    matrix = rng.normal(size=(num_rows, width))
    matrix *= (
        300
        * rng.lognormal(0, spread, (num_rows, 1))
        / np.linalg.norm(matrix, axis=1)[:, None]
    )
    matrix[::7], matrix[::100] = matrix[1], 0
    return matrix.astype(np.int64)


@pytest.mark.parametrize(("width", "spread"), [(2, 0), (3, 0.01), (4, 0.1), (16, 1)])
def test_pruning_skips_most_candidates_and_returns_exact_results(
    monkeypatch, width, spread
):
    matrix = random_matrix(4000, width, spread)
    query_ids = list(range(0, 4000, 30))
    vectors = norm_buckets.Vectors(
        np.arange(4000), matrix, np.linalg.norm(matrix, axis=1)
    )
    candidate_counts = []
    original_verify = norm_buckets._verify

    def count_and_verify(queries, thresholds, bucket, candidates, k):
        candidate_counts.append(candidates.sum())
        return original_verify(queries, thresholds, bucket, candidates, k)

    monkeypatch.setattr(norm_buckets, "_verify", count_and_verify)
    thresholds = np.full(len(query_ids), norm_buckets.LOWEST)
    actual = norm_buckets.find_top_k_matches(
        vectors.take(query_ids), thresholds, vectors, 5, True
    )
    expected = [
        [query_id // 30, *match]
        for query_id, _, *match in brute_force_top_k(matrix, query_ids, 5)
    ]
    assert np.column_stack(actual).tolist() == expected
    assert sum(candidate_counts) < 0.3 * len(query_ids) * len(matrix)


def test_matches_brute_force_across_bands_and_blocks(spark):
    matrix = random_matrix(1500, 6, 0.3)
    matrix[:, 0], matrix[5] = abs(matrix[:, 0]) + 1, [-9, 0, 0, 0, 0, 0]
    vectors = table(spark, enumerate(matrix.tolist()), SCHEMA)
    neighbors_df = top_inner_products(
        vectors.filter("vec_id % 5 = 0"), vectors, 4, block_components=700
    )
    assert_same_rows(neighbors_df, brute_force_top_k(matrix, range(0, 1500, 5), 4))


def test_handles_edge_case_embeddings(spark, tmp_path):
    embeddings = [
        (0, [1.0, -0.001]),
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (2, []),
        (3, [0.0, 0.0, 7.0]),
        (4, [2.0**40, 1 / 256]),
        (None, [9.0, 9.0]),
        (50, None),
        (100, [1.0, None]),
        (150, [math.nan, 1.0]),
        (7, [math.inf, 1.0]),
    ]
    rows = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in embeddings]
    neighbors_df = jobs.nearest_embeddings(
        spark, write_tables(tmp_path, embeddings=rows)
    )
    assert_same_rows(
        neighbors_df,
        [(0, 1, 4, 2**56 - 1), (0, 2, 1, 2**15), (0, 3, 2, 0), (0, 4, 3, 0)],
    )


def test_handles_empty_input(spark):
    assert top_inner_products(
        table(spark, [], SCHEMA), table(spark, [], SCHEMA), 3
    ).isEmpty()


def test_job_matches_sql(spark, sample):
    assert_matches_sql(
        jobs.nearest_embeddings(spark, sample), jobs_sql.NEAREST_EMBEDDINGS, sample
    )
