"""Streaming jobs over the rating feed and the scraper's output.

Late data is never dropped, so there are no watermarks, and no result depends on batch boundaries,
arrival order or restarts. Each job writes its tables under ``folder``.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.streaming.state import GroupState

from tablewash.functions.epochs import epoch_day, epoch_time
from tablewash.operators.columns import fill_nulls
from tablewash.operators.dedupe import dedupe_keep_first, sum_by_key
from tablewash.operators.joins import left_enrich
from tablewash.operators.pivots import pivot_sums
from tablewash.operators.records import parse_records
from tablewash.plans import wiki
from tablewash.plans.catalogue import deduplicate_by_id
from tablewash.plans.fields import (
    COUNT_COLUMNS,
    PARSED_FIELDS,
    RATING_COLUMNS,
    RATING_SCALE,
)
from tablewash.plans.ratings import is_countable
from tablewash.sinks.folder import Batch
from tablewash.sinks.merging import MergedTable
from tablewash.sinks.targets import folder_table
from tablewash.streaming.runner import StreamJob

log = logging.getLogger(__name__)

FEED_SCHEMA = (
    "feed_id bigint, received_at timestamp_ntz, "
    "user_id bigint, movie_id bigint, rating double, rated_at bigint"
)
RECORD_SCHEMA = "src_pos bigint, rec string"

STATE_BUCKETS = 4096

# State store layout of a user's rating of a movie. The fields after the IDs order it by recency.
_RATING_STATE_DTYPE = np.dtype(
    [
        ("user_id", "<i8"),
        ("movie_id", "<i8"),
        ("has_time", "?"),
        ("rated_at", "<i8"),
        ("half_stars", "i1"),
    ]
)


def rating_loader(feed: DataFrame, folder: str) -> StreamJob:
    """Deduplicate the feed and append it to ``ratings``, however late a duplicate arrives.

    Spark's state store retains every rating seen, partitioned by all four columns so that no movie
    or user causes a hot partition. The table tracks its running row count. Every batch adds a
    part, so ``compact`` the table periodically between runs.
    """
    table = folder_table(feed.sparkSession, folder, "ratings")

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        if table.holds(batch):
            _advance_state(batch_df)
        else:
            table.append(batch_df, batch)
        log.info("%d ratings stored after batch %d", table.rows_written(), batch.number)

    # The state store compares keys bitwise. Adding zero normalizes -0.0 to 0.0.
    ratings = feed.select(*RATING_COLUMNS).withColumn("rating", col("rating") + 0.0)
    return StreamJob(ratings.dropDuplicates(), write_batch, table.read)


def live_rating_counts(
    feed: DataFrame, catalogue: DataFrame, folder: str, num_buckets: int = STATE_BUCKETS
) -> StreamJob:
    """Count users per movie and rating value, using only each user's latest rating of the movie.

    Spark's state store holds the latest rating per (user, movie) pair, hash-bucketed by both IDs
    to avoid skew. A batch touches only the buckets of its own pairs and merges only its deltas
    into ``viewer_counts``. Allow one bucket per 10,000 expected pairs; ``num_buckets`` must not
    change while a checkpoint is in use. The result is enriched with titles from the typed
    ``catalogue``.
    """
    table = folder_table(feed.sparkSession, folder, "viewer_counts")
    counts = MergedTable(table, ["movie_id"], sum_by_key)

    def write_batch(deltas: DataFrame, batch: Batch) -> None:
        if table.holds(batch):
            _advance_state(deltas)
        else:
            count_deltas = pivot_sums(
                deltas, "movie_id", "rating", col("step"), RATING_SCALE
            )
            counts.merge(fill_nulls(count_deltas, COUNT_COLUMNS), batch)

    def read() -> DataFrame:
        titles = deduplicate_by_id(catalogue).select("id", "title")
        enriched = left_enrich(counts.read(), titles, ["movie_id"], ["id"])
        return enriched.select("movie_id", "title", *COUNT_COLUMNS)

    return StreamJob(
        _compute_rating_deltas(feed.filter(is_countable()), num_buckets),
        write_batch,
        read,
    )


def daily_feed_monitor(feed: DataFrame, folder: str) -> StreamJob:
    """Aggregate total, late (over 24 hours) and invalid row counts and mean rating per UTC day.

    Rows are grouped by event time, even if late. Rows without a valid timestamp get a null day.
    """
    daily_stats = MergedTable(
        folder_table(feed.sparkSession, folder, "feed_days"), ["day"], sum_by_key
    )
    rated_at = col("rated_at")
    is_late = col("received_at") > epoch_time(rated_at) + expr("INTERVAL 24 HOURS")
    row_metrics = feed.select(
        epoch_day(rated_at).alias("day"),
        lit(1).alias("n_rows"),
        when(is_late, 1).otherwise(0).alias("n_late"),
        when(is_countable(), 0).otherwise(1).alias("n_invalid"),
        when(is_countable(), col("rating")).alias("stars"),
    )

    def read() -> DataFrame:
        mean_expr = "try_divide(stars, n_rows - n_invalid) AS mean_rating"
        return daily_stats.read().selectExpr(
            "day", "n_rows", "n_late", "n_invalid", mean_expr
        )

    return StreamJob(row_metrics, daily_stats.merge, read)


def first_film_records(scraped: DataFrame, folder: str) -> StreamJob:
    """Clean raw records and upsert them into ``films``, keeping the lowest ``src_pos`` per film.

    An out-of-order record replaces the stored one if it has a lower ``src_pos``.
    """
    keep_first = partial(dedupe_keep_first, order=["src_pos"])
    table = folder_table(scraped.sparkSession, folder, "films")
    films = MergedTable(table, ["imdb_id"], keep_first)
    typed = wiki.with_typed_fields(
        wiki.filter_film_records(parse_records(scraped)), ["title", *PARSED_FIELDS]
    )
    return StreamJob(typed, films.merge, films.read)


def _compute_rating_deltas(feed: DataFrame, num_buckets: int) -> DataFrame:
    """Emit a ``step`` of 1 for each new latest rating and -1 for the rating it replaces."""

    def update_state(
        key: tuple[int], pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        fields = _RATING_STATE_DTYPE.names
        stored = np.frombuffer(
            state.get[0] if state.exists else b"", _RATING_STATE_DTYPE
        )
        for pdf in pdf_iter:
            rows = np.empty(len(stored) + len(pdf), _RATING_STATE_DTYPE)
            for name in fields:
                rows[name] = np.concatenate([pdf[name].to_numpy(), stored[name]])
            # The sort is stable, so a stored rating follows its duplicates and remains the latest.
            order = np.lexsort([rows[name] for name in reversed(fields)])
            rows = rows[order]
            users, movies = rows["user_id"], rows["movie_id"]
            is_latest = np.append(
                (users[1:] != users[:-1]) | (movies[1:] != movies[:-1]), True
            )
            delta = is_latest.astype(np.int64) - (order >= len(pdf))
            stored, is_changed = rows[is_latest], delta != 0
            if is_changed.any():
                state.update((stored.tobytes(),))
                columns = {
                    "movie_id": movies,
                    "rating": rows["half_stars"] / 2,
                    "step": delta,
                }
                yield pd.DataFrame(
                    {name: values[is_changed] for name, values in columns.items()}
                )

    # A null would make pandas cast the timestamps to floats, which cannot represent every long.
    bucketed = feed.selectExpr(
        f"pmod(xxhash64(user_id, movie_id), {num_buckets}) AS bucket",
        "user_id",
        "movie_id",
        "rated_at IS NOT NULL AS has_time",
        "coalesce(rated_at, 0) AS rated_at",
        "tinyint(2 * rating) AS half_stars",
    )
    return bucketed.groupBy("bucket").applyInPandasWithState(
        update_state,
        outputStructType="movie_id long, rating double, step long",
        stateStructType="ratings binary",
        outputMode="append",
        timeoutConf="NoTimeout",
    )


def _advance_state(batch_df: DataFrame) -> None:
    """Evaluate an already committed batch, since the state store only updates on execution."""
    batch_df.write.format("noop").mode("append").save()
