"""Tests that incremental merges are idempotent and independent of batch order and size."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql.functions import col

from tablewash.plans import catalogue, incremental, incremental_sql, wiki
from tablewash.plans.ratings import load_feed, load_ratings
from tablewash.sinks.folder import Batch
from tests.odd_tables import listing, page
from tests.support import assert_matches_sql, assert_same_rows, write_tables


def test_catalogue_upsert_is_order_independent(spark, odd, tmp_path):
    incremental.CurrentCatalogue(spark, str(tmp_path)).load(
        catalogue.load_raw(spark, odd)
    )
    updates = catalogue.load_updates(spark, odd)
    for update_ids in ([2, 6], [0, 3, 4, 5], [2, 6], [1, 7, 8, 9]):
        table = incremental.CurrentCatalogue(spark, str(tmp_path))
        table.rows.compact()
        table.merge(updates.filter(col("update_id").isin(update_ids)))
    assert_matches_sql(table.read(), incremental_sql.UPSERT_CATALOGUE, odd)


def test_ratings_history_can_be_backfilled_after_feed(spark, odd, tmp_path):
    table = incremental.CurrentRatings(spark, str(tmp_path))
    for batch_df in (
        load_feed(spark, odd),
        load_ratings(spark, odd),
        load_feed(spark, odd),
    ):
        table.merge(batch_df)
    assert_matches_sql(table.rows.read(), incremental_sql.MERGE_LATEST_RATINGS, odd)


def test_replayed_monthly_batches_are_not_double_counted(spark, odd, tmp_path):
    incremental.update_rating_counts(spark, odd, str(tmp_path))
    table = incremental.RatingCounts(spark, str(tmp_path))
    for batch_df, batch in incremental.monthly_batches(load_feed(spark, odd)):
        table.merge(batch_df, batch)
    assert_matches_sql(table.rows.read(), incremental_sql.UPDATE_RATING_COUNTS, odd)


def test_out_of_order_batches_insert_update_and_delete_movies(spark, tmp_path):
    older = [listing(1, title="Outdated"), listing(2, title="Not brought back")]
    newer = [
        listing(1, imdb_id="tt0000004"),
        listing(2, release_date="1950-01-01"),
        listing(3),
    ]
    rating = {"user_id": 1, "movie_id": 3, "rating": 4.0}
    tables = write_tables(
        tmp_path,
        wiki_records=[
            {"src_pos": n, "rec": page(n, {"url": f"u{n}", "Release date": "2000"})}
            for n in range(1, 5)
        ],
        movie_metadata=[listing(n, src_pos=n) for n in (1, 2)],
        metadata_updates=[
            {**row, "update_id": n, "received_at": datetime(2021, 1, 1)}
            for n, row in enumerate(older + newer)
        ],
        ratings=[rating],
    )
    ratings = load_ratings(spark, tables)
    updates = catalogue.load_updates(spark, tables)
    table = incremental.CurrentMovies(spark, str(tmp_path))
    table.load(
        wiki.load_records(spark, tables), catalogue.load_raw(spark, tables), ratings
    )
    assert_same_rows(table.read().select("kaggle_id", "rating_4_0"), [(1, 0), (2, 0)])

    for batch_filter in ("update_id >= 2", "update_id < 2", "update_id >= 2"):
        table = incremental.CurrentMovies(spark, str(tmp_path))
        table.rows.compact()
        table.merge(updates.filter(batch_filter), ratings, Batch(batch_filter))
    current_df = table.read().select(
        "kaggle_id", "title", "wikipedia_url", "rating_4_0"
    )
    assert_same_rows(current_df, [(1, "Film 1", "u4", 0), (3, "Film 3", "u3", 3)])
