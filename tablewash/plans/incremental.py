"""Update tables incrementally from new deliveries, avoiding a full reload.

The four table classes are meant for a daily scheduler: call ``load`` once, then ``merge`` for each
delivery. The jobs below run that whole life cycle and replay the last delivery to simulate a
scheduler retry after an interruption.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    expr,
    lit,
    percentile_approx,
    struct,
    trunc,
)

from tablewash.errors import SchemaMismatchError
from tablewash.operators.columns import fill_nulls
from tablewash.operators.dedupe import dedupe_keep_last, sum_by_key
from tablewash.operators.filters import filter_nulls
from tablewash.operators.unions import union_all
from tablewash.operators.windows import with_lag
from tablewash.plans import catalogue, wiki
from tablewash.plans.fields import (
    CATALOGUE_COLUMNS,
    COUNT_COLUMNS,
    MOVIE_COLUMNS,
    RATING_COLUMNS,
)
from tablewash.plans.movies import build_movie_table
from tablewash.plans.ratings import is_countable, load_feed, load_ratings, rating_counts
from tablewash.sinks.folder import Batch
from tablewash.sinks.loading import write_append
from tablewash.sinks.merging import MergedTable
from tablewash.sinks.table import Table
from tablewash.sinks.targets import Target, folder_table, open_table
from tablewash.workspace import materialize, release, create_small_dataframe

# The catalogue fields tracked in the change log.
TRACKED_FIELDS = (
    "imdb_id",
    "title",
    "tagline",
    "release_date",
    "runtime",
    "budget",
    "revenue",
)

# Rows from the initial export get null delivery columns, so any update takes precedence.
_NULL_DELIVERY_COLUMNS = (
    "CAST(NULL AS timestamp_ntz) AS received_at",
    "bigint(NULL) AS update_id",
)


class CurrentCatalogue:
    """The ``catalogue`` table, holding the latest valid record for each catalogue ID.

    Adult, invalid and null-ID records are ignored. Merges are idempotent and order-independent,
    because every row stores its ``received_at`` and ``update_id``.
    """

    def __init__(self, spark: SparkSession, folder: str | None) -> None:
        self.rows = MergedTable(
            folder_table(spark, folder, "catalogue"), ["id"], self._keep_latest
        )

    def load(self, raw: DataFrame) -> None:
        """Run a full load from a raw catalogue export."""
        initial = catalogue.deduplicate_by_id(catalogue.cast_catalogue(raw)).drop(
            "src_pos"
        )
        self.rows.load(
            initial.selectExpr("*", *_NULL_DELIVERY_COLUMNS, "true AS was_loaded")
        )

    def merge(self, raw_updates: DataFrame) -> None:
        """Upsert complete raw records, each with its ``received_at`` and ``update_id``."""
        self.rows.merge(
            catalogue.cast_updates(raw_updates).withColumn("was_loaded", lit(False))
        )

    def read(self) -> DataFrame:
        """Return typed rows with ``origin`` ('initial', 'updated', 'inserted') and ``update_id``."""
        origin = "if(update_id IS NULL, 'initial', if(was_loaded, 'updated', 'inserted')) AS origin"
        columns = [name for name in CATALOGUE_COLUMNS if name != "adult"]
        return self.rows.read().selectExpr(*columns, origin, "update_id")

    @staticmethod
    def _keep_latest(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
        agg_exprs = [
            expr(f"max_by({name}, struct(received_at, update_id)) AS {name}")
            for name in versions.columns
            if name not in (*keys, "was_loaded")
        ]
        return versions.groupBy(*keys).agg(
            *agg_exprs, F.max("was_loaded").alias("was_loaded")
        )


class CurrentRatings:
    """The ``current_ratings`` table, holding the latest rating for each user and film.

    Ratings are ordered by event time, not arrival time, so late data cannot overwrite a newer
    rating and merges are idempotent. Ties within the same second keep the higher rating.
    """

    def __init__(self, spark: SparkSession, folder: str | None) -> None:
        keep_latest = partial(dedupe_keep_last, order=["rated_at", "rating"])
        table = folder_table(spark, folder, "current_ratings")
        self.rows = MergedTable(table, ["user_id", "movie_id"], keep_latest)

    def load(self, ratings: DataFrame) -> None:
        """Run a full load from the rating history."""
        self.rows.load(self._usable(ratings))

    def merge(self, ratings: DataFrame) -> None:
        """Upsert a batch of ratings."""
        self.rows.merge(self._usable(ratings))

    @staticmethod
    def _usable(ratings: DataFrame) -> DataFrame:
        return ratings.select(*RATING_COLUMNS).dropna(
            subset=["user_id", "movie_id", "rating"]
        )


class RatingCounts:
    """The ``rating_counts`` table, holding the number of ratings per film and rating value."""

    def __init__(self, spark: SparkSession, folder: str | None) -> None:
        table = folder_table(spark, folder, "rating_counts")
        self.rows = MergedTable(table, ["movie_id"], sum_by_key)

    def load(self, ratings: DataFrame) -> None:
        """Run a full load by aggregating the rating history."""
        self.rows.load(self._counts(ratings))

    def merge(self, ratings: DataFrame, batch: Batch) -> None:
        """Add ratings to the counts. ``batch`` is required to prevent double counting on replay."""
        self.rows.merge(self._counts(ratings), batch)

    @staticmethod
    def _counts(ratings: DataFrame) -> DataFrame:
        return fill_nulls(rating_counts(ratings.filter(is_countable())), COUNT_COLUMNS)


class CurrentMovies:
    """The ``current_movies`` table, holding up-to-date reconciled movies and their rating counts.

    It has a row for every catalogue ID that was ever a movie, updated or rated, and ``is_movie``
    flags the active rows. As a result, a late-arriving older update cannot restore a deleted film,
    and a newly added film includes its earlier ratings. The scraped films are cleaned once and
    stored in ``current_movies_films``. Batches may arrive in any order.
    """

    _DELIVERY = ("received_at", "update_id")

    def __init__(self, spark: SparkSession, folder: str | None) -> None:
        self.films = folder_table(spark, folder, "current_movies_films")
        table = folder_table(spark, folder, "current_movies")
        self.rows = MergedTable(table, ["kaggle_id"], self._combine)

    def load(
        self, wiki_records: DataFrame, raw_catalogue: DataFrame, ratings: DataFrame
    ) -> None:
        """Run a full load from scraped records, a raw catalogue export and the rating history."""
        self.films.replace(wiki.build_film_table(wiki_records))
        initial = catalogue.deduplicate_by_id(catalogue.cast_catalogue(raw_catalogue))
        self.rows.load(
            self._changes(initial.selectExpr("*", *_NULL_DELIVERY_COLUMNS), ratings)
        )

    def merge(self, raw_updates: DataFrame, ratings: DataFrame, batch: Batch) -> None:
        """Merge catalogue updates and ratings in one write, unless the batch is already stored."""
        if self.rows.table.holds(batch):
            return
        updates = catalogue.cast_updates(raw_updates)
        latest = materialize(dedupe_keep_last(updates, ["id"], self._DELIVERY))
        # Emit a tombstone for every update. A movie row from the same update takes precedence.
        tombstones = latest.selectExpr(
            "id AS kaggle_id", *self._DELIVERY, "false AS is_movie"
        )
        changes = self._changes(latest, ratings).unionByName(
            tombstones, allowMissingColumns=True
        )
        self.rows.merge(changes, batch)
        release(latest)

    def read(self) -> DataFrame:
        """Return the active movies with the same columns as ``movies.movies_with_ratings``."""
        return (
            self.rows.read().filter("is_movie").select(*MOVIE_COLUMNS, *COUNT_COLUMNS)
        )

    def _changes(self, catalogue_df: DataFrame, ratings: DataFrame) -> DataFrame:
        movies = build_movie_table(self.films.read(), catalogue_df, also=self._DELIVERY)
        counts = rating_counts(ratings.filter(is_countable()))
        return movies.withColumn("is_movie", lit(True)).unionByName(
            counts.selectExpr(
                "movie_id AS kaggle_id", "false AS is_movie", *COUNT_COLUMNS
            ),
            allowMissingColumns=True,
        )

    @staticmethod
    def _combine(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        latest_sql = "max_by({0}, struct(received_at, update_id, is_movie)) AS {0}"
        sum_sql = "coalesce(sum({0}), 0) AS {0}"
        value_columns = [c for c in df.columns if c not in keys]
        agg_exprs = (
            (sum_sql if c in COUNT_COLUMNS else latest_sql).format(c)
            for c in value_columns
        )
        return df.groupBy(*keys).agg(*map(expr, agg_exprs))


def monthly_batches(deliveries: DataFrame) -> list[tuple[DataFrame, Batch]]:
    """Split deliveries by the calendar month of ``received_at``, oldest first.

    The month is used as the batch ID, so merge a month only once its data is complete.
    """
    received_at = col("received_at")
    months = (
        deliveries.select(trunc(received_at, "month").cast("string"))
        .distinct()
        .collect()
    )

    def filter_by_month(month: str) -> DataFrame:
        start = lit(month).cast("date")
        return deliveries.filter(
            (received_at >= start) & (received_at < add_months(start, 1))
        )

    return [(filter_by_month(month), Batch(month)) for (month,) in sorted(months)]


def append_deliveries(table: Table, deliveries: Sequence[DataFrame]) -> DataFrame:
    """Append rating deliveries in order, and report the outcome and counts after each attempt.

    A delivery with a schema mismatch is reported as 'refused' and leaves the table unchanged.
    """
    report_rows = []
    for attempt, delivery in enumerate(deliveries, start=1):
        try:
            _, outcome, input_count, _ = write_append(delivery, table)
        except SchemaMismatchError:
            outcome, input_count = "refused", delivery.count()
        table_counts = table.count(), table.count_distinct("movie_id")
        report_rows.append((attempt, outcome, input_count, *table_counts))
    schema = "attempt int, outcome string, offered_rows long, stored_rows long, stored_movies long"
    return create_small_dataframe(table.spark, report_rows, schema)


def append_ratings(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Append the history and then the feed to ``ratings``, rejecting schema mismatches.

    The third attempt includes the feed's two delivery columns, which the table does not have.
    """
    feed = load_feed(spark, data_dir)
    deliveries = [load_ratings(spark, data_dir), feed.select(*RATING_COLUMNS), feed]
    return append_deliveries(open_table(spark, target, "ratings"), deliveries)


def upsert_catalogue(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load ``catalogue``, upsert the updates in two batches by arrival time, and return it."""
    table = CurrentCatalogue(spark, folder)
    updates = catalogue.load_updates(spark, data_dir)
    table.load(catalogue.load_raw(spark, data_dir))
    is_later = col("received_at") > _approx_median_received_at(updates)
    for batch_filter in (~is_later, is_later, is_later):
        table.merge(updates.filter(batch_filter))
    return table.read()


def merge_latest_ratings(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load ``current_ratings`` from the history, merge the feed into it, and return it."""
    table = CurrentRatings(spark, folder)
    feed = load_feed(spark, data_dir)
    table.load(load_ratings(spark, data_dir))
    for delivery in (feed, feed):
        table.merge(delivery)
    return table.rows.read()


def update_rating_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load ``rating_counts`` from the history, merge the feed in monthly batches, and return it."""
    table = RatingCounts(spark, folder)
    table.load(load_ratings(spark, data_dir))
    batches = monthly_batches(load_feed(spark, data_dir))
    for batch_df, batch in batches + batches[-1:]:
        table.merge(batch_df, batch)
    return table.rows.read()


def update_movies_with_ratings(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load ``current_movies``, merge catalogue updates and the feed in two batches, and return it.

    The result matches a full rebuild from the latest valid record for each catalogue ID.
    """
    table = CurrentMovies(spark, folder)
    history = load_ratings(spark, data_dir)
    table.load(
        wiki.load_records(spark, data_dir), catalogue.load_raw(spark, data_dir), history
    )
    updates = catalogue.load_updates(spark, data_dir)
    feed = load_feed(spark, data_dir)
    is_later = col("received_at") > _approx_median_received_at(updates, feed)
    batches = [(~is_later, Batch("earlier")), (is_later, Batch("later"))]
    for batch_filter, batch in batches + batches[-1:]:
        table.merge(updates.filter(batch_filter), feed.filter(batch_filter), batch)
    return table.read()


def catalogue_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change log with one row for each tracked field changed by an update.

    Each field is compared with the previous version by typed value, so '103' to '103.0' is not a
    change. The log shows the raw values.
    """
    tracked = struct(*TRACKED_FIELDS)
    raw = catalogue.load_raw(spark, data_dir).withColumn("raw", tracked)
    updates = catalogue.load_updates(spark, data_dir).withColumn("raw", tracked)
    updates = catalogue.cast_updates(updates)
    initial = catalogue.deduplicate_by_id(catalogue.cast_catalogue(raw))
    versions = initial.unionByName(updates, allowMissingColumns=True).select(
        "id",
        "received_at",
        "update_id",
        struct("raw", tracked.alias("typed")).alias("new"),
    )
    lagged = with_lag(versions, ["id"], ["received_at", "update_id"], "new", out="old")
    stack_args = ", ".join(
        f"'{name}', old.raw.{name}, new.raw.{name}, old.typed.{name} <=> new.typed.{name}"
        for name in TRACKED_FIELDS
    )
    unpivot_expr = f"stack({len(TRACKED_FIELDS)}, {stack_args}) AS (field, old_text, new_text, same)"
    changed = (
        filter_nulls(lagged, "old").selectExpr("*", unpivot_expr).filter("NOT same")
    )
    return changed.select(
        "update_id", "field", "id", "received_at", "old_text", "new_text"
    )


def _approx_median_received_at(*deliveries: DataFrame) -> str | None:
    """Return the approximate median of ``received_at`` across the deliveries."""
    timestamps = union_all(df.select("received_at") for df in deliveries)
    return timestamps.agg(percentile_approx("received_at", 0.5).cast("string")).first()[
        0
    ]


JOBS = (
    append_ratings,
    upsert_catalogue,
    merge_latest_ratings,
    update_rating_counts,
    update_movies_with_ratings,
    catalogue_field_changes,
)
