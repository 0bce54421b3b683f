"""Tests that approximate profiles match exact results within their documented error bounds."""

from __future__ import annotations

from collections import Counter

import numpy as np

from tablewash.operators import sketches
from tablewash.operators.distributions import QUARTILES
from tablewash.plans import quality, ratings
from tablewash.plans.catalogue_sql import CLEAN_METADATA
from tablewash.plans.quality_sql import PROFILE_SOURCES
from tablewash.plans.ratings_sql import RATED_TIME
from tests.support import read_rows, run_duckdb_query


def assert_near(estimate, exact):
    assert abs(estimate - exact) <= max(2, 0.05 * exact)
    assert (estimate == 0) == (exact == 0)


def test_approx_cardinality_within_tolerance(spark, data_dir):
    sql = f"SELECT source, field, n_filled, n_distinct FROM ({PROFILE_SOURCES})"
    _, exact = run_duckdb_query(sql, data_dir)
    estimated = quality.approx_cardinality_profile(spark, data_dir).collect()
    for row, expected in zip(sorted(estimated), sorted(exact), strict=True):
        assert row[:3] == expected[:3]
        assert_near(row.approx_distinct, expected[3])


def test_approx_users_per_period_within_tolerance(spark, data_dir):
    sql = f"""
    SELECT period, count(*), count(DISTINCT user_id)
    FROM (SELECT user_id, ({RATED_TIME})::VARCHAR AS t FROM ratings),
         unnest([t[:7], t[:4], 'all']) periods(period)
    WHERE user_id IS NOT NULL AND t IS NOT NULL GROUP BY period
    """
    estimated = ratings.approx_monthly_raters(spark, data_dir).collect()
    for row, expected in zip(
        sorted(estimated), sorted(run_duckdb_query(sql, data_dir)[1]), strict=True
    ):
        assert row[:2] == expected[:2]
        assert_near(row.approx_users, expected[2])


def test_approx_quartiles_within_rank_error(spark, data_dir):
    profile = quality.approx_quartile_profile(spark, data_dir).collect()
    assert len(profile) == 6
    for row in profile:
        table = (
            "ratings" if row.field in ("rating", "rated_at") else f"({CLEAN_METADATA})"
        )
        sql = f"SELECT {row.field}::DOUBLE AS x FROM {table} WHERE isfinite(x)"
        values = np.array(run_duckdb_query(sql, data_dir)[1])
        assert row.n == len(values)
        if not row.n:
            assert row[2:] == (None,) * 5
            continue
        assert (row.min, row.max) == (values.min(), values.max())
        assert row.min <= row.q1 <= row.median <= row.q3 <= row.max
        for name, probability in QUARTILES.items():
            assert (values < row[name]).sum() <= (probability + 0.001) * row.n + 1
            assert (values <= row[name]).sum() >= (probability - 0.001) * row.n - 1


def test_approx_heavy_hitters_within_tolerance(spark, data_dir):
    heavy_hitters = ratings.approx_heavy_keys(spark, data_dir).collect()
    rows = read_rows(data_dir, "ratings")
    for field in ("movie_id", "user_id"):
        counts = Counter(row[field] for row in rows if row[field] is not None)
        total, reported = counts.total(), {
            r.key_value: r for r in heavy_hitters if r.field == field
        }
        assert {key for key, count in counts.items() if count >= 0.002 * total} <= set(
            reported
        )
        for key, row in reported.items():
            assert row.n_total == total and counts[key] >= 0.001 * total
            assert abs(row.approx_count - counts[key]) <= 0.001 * total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(1_000_000).selectExpr(
        "if(id % 500 = 0, -1, if(id % 1001 = 1, -2, id)) AS k"
    )
    (row,) = sketches.find_heavy_hitters(df, ["k"], share=0.002).collect()
    assert row.key_value == -1 and abs(row.approx_count - 2000) <= 200
