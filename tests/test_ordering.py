"""Tests for windows, quantiles, slicing, sampling and clustering against pure Python results."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, collect_list, desc, lit

from tablewash.errors import NotConvergedError
from tablewash.operators import clusters, distributions, picking, windows
from tests.support import assert_same_rows, values


@pytest.fixture(params=["whole groups", "sliced groups"])
def either_way(request, configure):
    if request.param == "sliced groups":
        configure({windows.GROUP_LIMIT_SETTING: "10"})


@pytest.fixture
def rows():
    rng = random.Random(1)
    groups = rng.choices(["hot", None, "a", "b"], [20, 8, 1, 1], k=300)
    return [
        (group, pos, rng.randint(0, 99) / 4)
        for pos, group in enumerate([*groups, "lone"])
    ]


@pytest.fixture
def df(spark, rows):
    return spark.createDataFrame(rows[::-1], "g string, pos long, x double")


def get_group_rows(rows, group):
    return [(pos, x) for g, pos, x in rows if g == group]


@pytest.mark.usefixtures("either_way")
def test_running_total(df, rows):
    result = windows.running_total(
        df, ["g"], [desc("pos")], col("x"), "sum", {"n": lit(1)}
    )
    expected = [
        (
            g,
            pos,
            x,
            sum(y for other_pos, y in get_group_rows(rows, g) if other_pos >= pos),
            len(get_group_rows(rows, g)),
        )
        for g, pos, x in rows
    ]
    assert_same_rows(result.select("g", "pos", "x", "sum", "n"), expected)


@pytest.mark.usefixtures("either_way")
def test_with_lag(df, rows):
    expected = [
        (
            g,
            pos,
            x,
            max(
                (row for row in get_group_rows(rows, g) if row[0] < pos),
                default=(None, None),
            )[1],
        )
        for g, pos, x in rows
    ]
    assert_same_rows(windows.with_lag(df, ["g"], ["pos"], "x", "before"), expected)


@pytest.mark.usefixtures("either_way")
def test_describe_numeric(df, rows):
    def compute_stats(numbers):
        stddev = float(np.std(numbers, ddof=1)) if len(numbers) > 1 else None
        quantiles = np.quantile(numbers, [0, 0.25, 0.5, 0.75, 1]).tolist()
        return len(numbers), float(np.mean(numbers)), stddev, *quantiles

    group_stats = [
        (g, *compute_stats([x for _, x in get_group_rows(rows, g)]))
        for g in {row[0] for row in rows}
    ]
    assert_same_rows(distributions.describe_numeric(df, "x", by=["g"]), group_stats)
    shifted_stats = distributions.describe_numeric(
        df.withColumn("x", col("x") + 1e9), "x"
    )
    assert_same_rows(shifted_stats, [compute_stats([x + 1e9 for _, _, x in rows])])


@pytest.mark.usefixtures("either_way")
@pytest.mark.parametrize(("start", "stop"), [(150, 155), (299, 400), (400, 405)])
def test_slice_rows(df, rows, start, stop):
    expected = [(index, *row) for index, row in enumerate(rows)][start:stop]
    assert_same_rows(picking.slice_rows(df, start, stop, "pos"), expected)


def test_slice_sizes_stay_near_group_limit_when_partitions_are_coalesced(
    spark, configure
):
    configure({windows.GROUP_LIMIT_SETTING: "1000"})
    sliced = windows._slice(
        spark.range(30_000).selectExpr("id", "1 AS g"), ["g"], ["id"]
    ).rows
    assert max(values(sliced.groupBy("_slice").count(), "count")) < 1500


@pytest.mark.parametrize("start", [0, 123_456, 299_998, 400_000])
def test_slicing_large_table_sorts_only_bounded_range(spark, start):
    df = spark.range(300_000).selectExpr("id * id AS pos")
    assert picking._find_rank_bounds(df, start, start + 5)[0].count() < 500
    expected = [(index, index**2) for index in range(300_000)[start : start + 5]]
    assert_same_rows(picking.slice_rows(df, start, start + 5, "pos"), expected)


def test_multi_pass_sample_matches_single_pass(spark, monkeypatch):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, 0, id) AS x")
    single_pass_rows = picking.sample_n(df, 40, seed=4).collect()
    monkeypatch.setattr(picking, "_FEW_ROWS", 1)
    assert_same_rows(picking.sample_n(df, 40, seed=4), single_pass_rows)


def test_histogram_bins_boundary_values_exactly(spark):
    numbers = [step / 10 for step in range(-10, 101)]
    df = spark.createDataFrame(
        [(x,) for x in [*numbers, None, float("inf")]], "x double"
    )
    expected = Counter(min(int(10 * (Fraction(x) + 1) / 11), 9) for x in numbers)
    assert (
        dict(distributions.histogram(df, "x").select("bin", "n_rows").collect())
        == expected
    )


def test_histogram_widens_range_for_constant_column(spark):
    result = distributions.histogram(spark.range(3).selectExpr("2 AS x"), "x", bins=2)
    assert_same_rows(result, [(0, 1.5, 2.0, 0), (1, 2.0, 2.5, 3)])


def test_sample_depends_on_seed_not_partitioning(df, rows):
    sampled_rows = picking.sample_n(df, 5, seed=1).collect()
    assert len(set(sampled_rows)) == 5 and set(sampled_rows) <= set(rows)
    assert_same_rows(picking.sample_n(df.repartition(7), 5, seed=1), sampled_rows)
    assert set(picking.sample_n(df, 5, seed=2).collect()) != set(sampled_rows)


def test_duplicate_rows_are_sampled_independently(spark):
    df = spark.range(4000).selectExpr("if(id < 3000, NULL, id) AS x")
    sample_counts = Counter(values(picking.sample_n(df, 1000, seed=3), "x"))
    assert sample_counts.total() == 1000
    assert 700 <= sample_counts.pop(None) <= 800
    assert set(sample_counts.values()) == {1}
    assert_same_rows(picking.sample_n(df, 5000, seed=3), df.collect())
    assert picking.sample_n(df.limit(0), 5, seed=3).isEmpty()


def test_clustering_by_shared_keys_is_transitive(spark):
    rng = random.Random(2)
    chain_keys = rng.sample(range(1000), 60)
    links = [
        (chain_keys[step // 2], chain_keys[(step + 1) // 2], None)
        for step in range(118)
    ]
    links += [
        [rng.choice([None, rng.randrange(1000, 1090)]) for _ in "abc"]
        for _ in range(120)
    ]
    indexed_rows = [(i, *keys) for i, keys in enumerate(links)]
    df = spark.createDataFrame(indexed_rows, "i int, a int, b int, c int")

    expected = {frozenset([i]) for i in range(len(links))}
    for key_idx, value in {
        item for keys in links for item in enumerate(keys) if item[1] is not None
    }:
        connected = {
            group
            for group in expected
            if any(links[i][key_idx] == value for i in group)
        }
        expected = expected - connected | {frozenset().union(*connected)}

    labelled_df = clusters.cluster_by_shared_keys(df, ["a", "b", "c"], ["i"])
    actual = labelled_df.groupBy("cluster").agg(collect_list("i").alias("rows"))
    assert set(map(frozenset, values(actual, "rows"))) == expected


def test_connected_components_raises_when_not_converged(spark):
    with pytest.raises(NotConvergedError):
        clusters.connected_components(
            spark.range(50).selectExpr("id", "id + 1"), max_steps=1
        )
