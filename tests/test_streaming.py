"""Test streaming jobs against plain Python, crashing between sink write and checkpoint commit."""

from __future__ import annotations

import dataclasses
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from statistics import fmean

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tablewash.plans import catalogue, wiki
from tablewash.plans.fields import PARSED_FIELDS, RATING_COLUMNS, RATING_SCALE
from tablewash.sinks.folder import FolderTable
from tablewash.streaming import feeds
from tablewash.streaming.runner import read_parquet_stream
from tests import odd_tables
from tests.support import assert_same_rows, write_tables

EPOCH = datetime(1970, 1, 1)


@pytest.fixture(scope="module")
def feed():
    rng = random.Random(5)
    duplicate_key_rows = [
        {
            "feed_id": 100 + index,
            "received_at": EPOCH + timedelta(days=2),
            "user_id": rng.choice([None, *range(8)]),
            "movie_id": rng.choice([1, 1, 1, 2, 999]),
            "rating": rng.choice([None, 0.5, 3.0, 3.25, 5.0]),
            "rated_at": rng.choice([None, -1, 86_399, 86_400]),
        }
        for index in range(300)
    ]
    rows = odd_tables.TABLES["rating_feed"] + duplicate_key_rows
    return rng.sample(rows, len(rows))


@pytest.fixture
def replay(spark, tmp_path):
    """Run a job in three micro-batches, crashing and restarting after the second is written."""

    def run(table_file, schema, make_job):
        table = pq.read_table(table_file)
        input_dir = tmp_path / "arrivals"
        input_dir.mkdir()
        for part in range(3):
            pq.write_table(table[part::3], input_dir / f"{part}.parquet")

        def build_job():
            stream = read_parquet_stream(
                spark, str(input_dir), schema, files_per_batch=1
            )
            return make_job(stream, str(tmp_path / "tables"))

        def write_and_crash(batch_df, batch):
            initial_job.store(batch_df, batch)
            if batch.number == 1:
                raise OSError("power cut")

        initial_job = build_job()
        checkpoint = str(tmp_path / "checkpoint")
        with pytest.raises(StreamingQueryException, match="power cut"):
            dataclasses.replace(initial_job, store=write_and_crash).catch_up(checkpoint)
        restarted_job = build_job()
        restarted_job.catch_up(checkpoint)
        return restarted_job.read()

    return run


@pytest.fixture
def replay_feed(replay, feed, tmp_path):
    table_file = f"{write_tables(tmp_path, rating_feed=feed)}/rating_feed.parquet"
    return lambda make_job: replay(table_file, feeds.FEED_SCHEMA, make_job)


def is_valid(row):
    return (
        None not in (row["user_id"], row["movie_id"]) and row["rating"] in RATING_SCALE
    )


def test_ratings_are_loaded_exactly_once(spark, feed, replay_feed, tmp_path):
    distinct = {tuple(row[name] for name in RATING_COLUMNS) for row in feed}
    assert_same_rows(replay_feed(feeds.rating_loader), distinct)
    assert FolderTable(spark, f"{tmp_path}/tables/ratings").rows_written() == len(
        distinct
    )


@pytest.mark.parametrize("before_the_counts", [False, True])
def test_live_counts_use_latest_rating_per_user_and_movie(
    spark, odd, feed, replay_feed, monkeypatch, before_the_counts
):
    append = FolderTable.append
    pending_errors = [OSError("power cut")] if before_the_counts else []

    def append_or_crash(table, batch_df, batch):
        if pending_errors and table.name == "viewer_counts" and batch.number == 1:
            raise pending_errors.pop()
        return append(table, batch_df, batch)

    monkeypatch.setattr(FolderTable, "append", append_or_crash)

    def recency_key(row):
        return row["rated_at"] is not None, row["rated_at"] or 0, row["rating"]

    oldest_first = sorted(filter(is_valid, feed), key=recency_key)
    latest_ratings = {
        (row["user_id"], row["movie_id"]): row["rating"] for row in oldest_first
    }
    counts = Counter((movie, rating) for (_, movie), rating in latest_ratings.items())
    titles = {1: "Film 1", 2: "Film 2", 20: "Film 2"}
    expected = [
        (movie, titles.get(movie), *(counts[movie, rating] for rating in RATING_SCALE))
        for movie in {movie for _, movie in latest_ratings}
    ]
    catalogue_df = catalogue.load_catalogue(spark, odd)
    result = replay_feed(
        lambda df, path: feeds.live_rating_counts(df, catalogue_df, path)
    )
    assert not pending_errors
    assert_same_rows(result, expected)


def test_late_rows_are_aggregated_by_event_date(feed, replay_feed):
    rows_by_day = defaultdict(list)
    for row in feed:
        try:
            event_time = EPOCH + timedelta(seconds=row["rated_at"])
            day, is_late = event_time.date(), row[
                "received_at"
            ] - event_time > timedelta(days=1)
        except (TypeError, OverflowError):
            day, is_late = None, False
        rows_by_day[day].append((is_late, row["rating"] if is_valid(row) else None))

    def aggregate_day(rows):
        ratings = [rating for _, rating in rows if rating]
        n_late = sum(is_late for is_late, _ in rows)
        return (
            len(rows),
            n_late,
            len(rows) - len(ratings),
            fmean(ratings) if ratings else None,
        )

    expected = [(day, *aggregate_day(rows)) for day, rows in rows_by_day.items()]
    assert_same_rows(replay_feed(feeds.daily_feed_monitor), expected)


def test_streamed_film_records_match_batch_output(spark, odd, replay):
    streamed_df = replay(
        f"{odd}/wiki_records.parquet", feeds.RECORD_SCHEMA, feeds.first_film_records
    )
    batch_df = wiki.build_film_table(
        wiki.load_records(spark, odd), ["title", *PARSED_FIELDS]
    )
    assert_same_rows(streamed_df, batch_df.collect())


def test_running_stream_processes_new_files(spark, odd, tmp_path):
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()
    stream = read_parquet_stream(spark, str(input_dir), feeds.FEED_SCHEMA)
    job = feeds.daily_feed_monitor(stream, str(tmp_path / "tables"))
    query = job.follow(str(tmp_path / "checkpoint"), interval="0 seconds")
    try:
        spark.read.parquet(f"{odd}/rating_feed.parquet").write.mode("append").parquet(
            str(input_dir)
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert sum(row.n_rows for row in job.read().collect()) == len(
        odd_tables.TABLES["rating_feed"]
    )


def test_recreated_checkpoint_at_same_path_does_not_skip_new_rows(spark, odd, tmp_path):
    checkpoint = tmp_path / "checkpoint"
    feed_df = spark.read.parquet(f"{odd}/rating_feed.parquet")
    for run in ("first", "second"):
        feed_df.write.parquet(str(tmp_path / run))
        stream = read_parquet_stream(spark, str(tmp_path / run), feeds.FEED_SCHEMA)
        job = feeds.daily_feed_monitor(stream, str(tmp_path / "tables"))
        job.catch_up(str(checkpoint))
        checkpoint.rename(tmp_path / f"{run} checkpoint")
    assert sum(row.n_rows for row in job.read().collect()) == 2 * feed_df.count()


def test_live_counts_process_multiple_user_movie_pairs_per_udf_call(
    spark, odd, tmp_path
):
    input_dir = str(tmp_path / "arrivals")
    ratings_df = spark.range(12_000).selectExpr(
        "id AS user_id", "1L AS movie_id", "5D AS rating"
    )
    ratings_df.write.parquet(input_dir)
    stream = read_parquet_stream(spark, input_dir, feeds.FEED_SCHEMA)
    job = feeds.live_rating_counts(
        stream, catalogue.load_catalogue(spark, odd), f"{tmp_path}/out"
    )
    query = job.follow(str(tmp_path / "checkpoint"), interval="0 seconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.read(), [(1, "Film 1", *[0] * 9, 12_000)])
    assert 0 < query.recentProgress[0].stateOperators[0].numRowsUpdated <= 4096


def test_pairs_in_same_state_bucket_keep_separate_ratings(
    spark, odd, feed, replay_feed, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    recency_keys = defaultdict(list)
    for row in filter(is_valid, feed):
        recency_key = row["rated_at"] is not None, row["rated_at"] or 0, row["rating"]
        recency_keys[row["user_id"], row["movie_id"]].append(recency_key)
    counts = Counter(
        (movie, max(keys)[-1]) for (_, movie), keys in recency_keys.items()
    )
    movies = {movie for movie, _ in counts}
    expected = [
        (movie, *(counts[movie, rating] for rating in RATING_SCALE)) for movie in movies
    ]
    catalogue_df = catalogue.load_catalogue(spark, odd)
    result = replay_feed(
        lambda df, path: feeds.live_rating_counts(df, catalogue_df, path, 2)
    )
    assert_same_rows(result.drop("title"), expected)
