"""Tests for query plan and shared folder properties that only matter at scale or on a cluster."""

from __future__ import annotations

import re
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from tablewash import workspace
from tablewash.errors import TablewashError
from tablewash.models import offsets, recommender
from tablewash.models.viewer_graph import viewer_graph
from tablewash.operators.joins import join_with_suffixes, left_enrich
from tablewash.operators.spreading import TASK_ROWS_SETTING
from tablewash.plans import (
    incremental,
    incremental_sql,
    movies,
    summaries,
    summaries_sql,
)
from tablewash.plans.ratings import load_feed, load_ratings
from tablewash.sinks.loading import compare_rows, write_replace_rows
from tablewash.sinks.targets import open_table
from tests import odd_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    run_duckdb_query,
    write_tables,
)


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.debug.maxToStringFields": "1000"})

    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_physical_plan


def test_main_job_scans_each_source_once_without_python_udfs(spark, sample, plan_of):
    plan = plan_of(movies.movies_with_ratings(spark, sample))
    assert plan.count("FileScan") == 3
    assert plan.count("from_json") == 1
    assert not re.search("Python|Cartesian|NestedLoop|Window|SinglePartition", plan)
    assert "struct<user_id:bigint,movie_id:bigint,rating:double>" in plan
    assert "EqualTo(adult,False)" in plan
    assert "partial_sum" in plan and "partial_min_by" in plan


def test_top_n_applies_window_group_limit_before_shuffle(spark, sample, plan_of):
    plan = plan_of(summaries.top_movies_per_year(spark, sample))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "join",
    [
        lambda df, totals_df: left_enrich(df, totals_df, ["key"]),
        lambda df, totals_df: join_with_suffixes(df, totals_df, ["key"], ("_l", "_r")),
    ],
    ids=["left", "inner"],
)
@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_join_to_aggregate_splits_skewed_partition(
    spark, configure, plan_of, join, hot_key
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    key_expr = f"if(id % 3 = 0, {hot_key}, id) AS key"
    df = spark.range(90_000).selectExpr("xxhash64(id) AS x", key_expr)
    joined_df = join(df, df.groupBy("key").count())
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in plan_of(joined_df)


def test_small_merge_does_not_shuffle_target_table(spark, sample, plan_of, configure):
    table = incremental.CurrentRatings(spark, None)
    table.load(load_ratings(spark, sample))
    table.merge(load_feed(spark, sample))
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    plan = plan_of(table.rows.read())
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan


def test_large_merge_scans_target_table_once(spark, sample, plan_of, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    merged_df = incremental.merge_latest_ratings(spark, sample)
    assert plan_of(merged_df).count("FileScan") == 1
    assert_matches_sql(merged_df, incremental_sql.MERGE_LATEST_RATINGS, sample)


def test_model_step_does_not_shuffle_user_movie_pairs(spark, plan_of, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    skewed_movie_id = "if(id % 3 = 0, 0, id % 1000) AS movie_id"
    pairs_df = workspace.materialize(
        spark.range(120_000).selectExpr("id DIV 7 AS user_id", skewed_movie_id)
    )
    movies_df = spark.range(1000).selectExpr("id AS movie_id", "id AS worth")
    with viewer_graph(pairs_df) as graph:
        sums_df = graph.with_viewer_sums({"total": "worth"}, movies_df)
        totals = {row.user_id: row.total for row in sums_df.collect()}
        plan_above_scan = plan_of(sums_df).partition("InMemoryTableScan")[0]
    assert "Join" in plan_above_scan and "Exchange" not in plan_above_scan
    assert totals == dict(pairs_df.groupBy("user_id").agg(F.sum("movie_id")).collect())


def test_release_deletes_only_materialized_results(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    first_df = workspace.materialize(source_df)
    folder = Path(urlparse(first_df.inputFiles()[0]).path).parent
    second_df = workspace.materialize_and_release(first_df, first_df.filter("id > 0"))
    workspace.release(source_df, first_df, second_df.select("id"))
    assert not folder.exists() and (source_df.count(), second_df.count()) == (3, 2)


def test_task_retry_does_not_lose_or_duplicate_rows(spark):
    def fail_once(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

    df = spark.range(60_000, numPartitions=2).mapInArrow(fail_once, "id bigint")
    table = open_table(spark, None, "numbers")
    assert write_replace_rows(df, table)[2:] == (60_000, 60_000)
    assert table.read().agg(count_distinct("id")).first()[0] == 60_000


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = spark.conf.get(workspace.SHARED_FOLDER_SETTING)
    assert all(
        shared_dir in file
        for file in workspace.materialize(spark.range(3)).inputFiles()
    )


def test_shared_folder_is_required_outside_local_mode():
    def make_fake_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert workspace.shared_folder(make_fake_session("local[2]"))
    with pytest.raises(TablewashError, match="spark.checkpoint.dir"):
        workspace.shared_folder(make_fake_session("yarn"))


def test_prediction_spreads_skewed_movie_across_tasks(spark, configure, shuffles_of):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1", TASK_ROWS_SETTING: "2000"})
    skewed_movie_id = "if(id % 2 = 0, 0, id % 100) AS movie_id"
    ratings_df = spark.range(40_000).selectExpr(
        "id DIV 2 AS user_id", skewed_movie_id, "3D AS rating"
    )
    pairs_df = spark.range(5).selectExpr("id AS user_id", "id AS movie_id")
    predictions, metrics = shuffles_of(
        lambda: offsets.predict(
            offsets.fit_bias_model(ratings_df, 3.0, 0.1), pairs_df
        ).collect()
    )
    assert_same_rows(predictions, [(i, i, 3.0) for i in range(5)])
    assert metrics.largest_task < 10_000


def test_shuffle_size_does_not_grow_with_recommendation_count(
    spark, configure, shuffles_of, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    ratings = [{"user_id": i // 2, "movie_id": i % 101} for i in range(4000)]
    data_dir = write_tables(tmp_path, ratings=ratings)
    feed_df = spark.range(2000).selectExpr("id AS user_id", "id % 7 AS movie_id")
    feed_df.write.parquet(f"{data_dir}/rating_feed.parquet")

    def recommend(n):
        return recommender.recommend_movies(
            spark, data_dir, n, n_tastes=2, steps=1
        ).collect()

    (top1, top1_metrics), (top30, top30_metrics) = (
        shuffles_of(partial(recommend, n)) for n in (1, 30)
    )
    assert (len(top1), len(top30)) == (2000, 60_000)
    assert top30_metrics.n_rows < 1.1 * top1_metrics.n_rows


def test_model_step_shuffle_size_does_not_grow_with_partition_count(
    spark, configure, shuffles_of
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "20",
        }
    )
    pairs_df = spark.range(1_000_000).selectExpr(
        "id DIV 5 AS user_id", "id % 1000 AS movie_id"
    )
    movies_df = spark.range(1000).selectExpr("id AS movie_id", "1 AS worth")
    with viewer_graph(workspace.materialize(pairs_df)) as graph:
        sums_df = graph.with_viewer_sums({"total": "worth"}, movies_df)
        totals, metrics = shuffles_of(sums_df.groupBy("movie_id").sum("total").collect)
    assert_same_rows(totals, [(movie_id, 5000) for movie_id in range(1000)])
    assert metrics.n_rows <= 1000 * (2 * spark.sparkContext.defaultParallelism + 2)


def test_compare_rows_bounds_task_size(spark, configure, shuffles_of):
    configure({TASK_ROWS_SETTING: "4000"})
    source_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS `a.b`", "0.5D AS rating"
    )
    copies = {"cut": source_df.filter("`a.b` IS DISTINCT FROM 1")}
    report, metrics = shuffles_of(lambda: compare_rows(source_df, copies).collect())
    assert_same_rows(report, [("cut", 30_000, 29_999, 1, 0, False)])
    assert metrics.largest_task < 6000


def test_compare_rows_scans_similar_sized_copies_once(spark, configure, shuffles_of):
    configure({TASK_ROWS_SETTING: "4000"})
    df = spark.range(30_000).selectExpr(
        "if(id % 100 = 0, NULL, id) AS `a.b`", "0.5D AS rating"
    )
    source_df = workspace.materialize(df)
    mismatched = {"cut": df.dropna(subset="`a.b`"), "retried": df.union(df.limit(150))}
    copies = {
        name: workspace.materialize(copy_df) for name, copy_df in mismatched.items()
    }
    report, metrics = shuffles_of(lambda: compare_rows(source_df, copies).collect())
    assert_same_rows(
        report,
        [
            ("cut", 30_000, 29_700, 300, 0, False),
            ("retried", 30_000, 30_150, 0, 150, False),
        ],
    )
    assert metrics.rows_read == 2 * 30_000 + 29_700 + 30_150
    assert metrics.largest_task < 6000


def test_compare_rows_bounds_task_size_for_skewed_copy_with_wider_types(
    spark, configure, shuffles_of
):
    configure({TASK_ROWS_SETTING: "4000"})
    skewed_df = spark.range(30_000).selectExpr("if(id % 3 = 0, 0, id) AS x")
    source_df = workspace.materialize(skewed_df.selectExpr("x", "1 AS stars"))
    copy_df = workspace.materialize(skewed_df.selectExpr("1L AS stars", "x"))
    report, metrics = shuffles_of(
        lambda: compare_rows(source_df, {"wide": copy_df}).collect()
    )
    assert_same_rows(report, [("wide", 30_000, 30_000, 0, 0, True)])
    assert metrics.largest_task < 6000


@pytest.mark.parametrize("stored", [True, False])
@pytest.mark.parametrize("n_rows", [0, 100])
def test_compare_rows_bounds_task_size_when_copy_is_much_larger_than_source(
    spark, configure, shuffles_of, stored, n_rows
):
    configure({TASK_ROWS_SETTING: "4000"})
    copy_df = workspace.materialize(
        spark.range(40_000).selectExpr("if(id < 20000, id, NULL) AS x")
    )
    source_df = copy_df.filter(f"x < {n_rows}")
    source_df = workspace.materialize(source_df) if stored else source_df
    report, metrics = shuffles_of(
        lambda: compare_rows(source_df, {"wrong": copy_df}).collect()
    )
    assert_same_rows(report, [("wrong", n_rows, 40_000, 0, 40_000 - n_rows, False)])
    assert metrics.largest_task < 6000


def test_user_rating_profile_bounds_task_size(spark, configure, shuffles_of, tmp_path):
    configure({TASK_ROWS_SETTING: "2000"})
    ratings = [
        {"user_id": i // 8 if i % 3 else -1, "movie_id": i % 5, "rating": i % 7 / 2}
        for i in range(40_000)
    ]
    data_dir = write_tables(tmp_path, **{**odd_tables.TABLES, "ratings": ratings})
    rows, metrics = shuffles_of(
        lambda: summaries.user_rating_profile(spark, data_dir).collect()
    )
    assert_same_rows(
        rows, run_duckdb_query(summaries_sql.USER_RATING_PROFILE, data_dir)[1]
    )
    assert metrics.largest_task < 3000
