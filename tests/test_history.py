"""Tests for catalogue versioning and the ratings as-of join, with hand-computed expectations."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest

from tablewash.operators.windows import GROUP_LIMIT_SETTING
from tablewash.plans import history
from tests.odd_tables import listing
from tests.support import assert_same_rows, write_tables

MONDAY, TUESDAY, WEDNESDAY = (datetime(2021, 1, day) for day in (4, 5, 6))
MIDNIGHT_EPOCH_SECONDS = int(TUESDAY.replace(tzinfo=UTC).timestamp())

METADATA_UPDATES = [
    (MONDAY, listing(1, runtime="0.0")),
    (TUESDAY, listing(1, title="Overtaken at the same instant")),
    (TUESDAY, listing(1, title=None)),
    (WEDNESDAY, listing(1)),
    (WEDNESDAY, listing(1, budget="broken")),
    (TUESDAY, listing(2)),
    (TUESDAY, listing(None)),
]


@pytest.fixture(params=["1000", "2"], ids=["whole groups", "sliced groups"])
def tables(request, configure, tmp_path):
    configure({GROUP_LIMIT_SETTING: request.param})
    rating_events = [
        (1, MIDNIGHT_EPOCH_SECONDS - 1),
        *[(1, MIDNIGHT_EPOCH_SECONDS)] * 3,
        (1, MIDNIGHT_EPOCH_SECONDS * 2),
        (1, MIDNIGHT_EPOCH_SECONDS * 1000),
    ]
    rating_events += [
        (2, MIDNIGHT_EPOCH_SECONDS - 1),
        (2, None),
        (3, None),
        (None, MIDNIGHT_EPOCH_SECONDS),
    ]
    return write_tables(
        tmp_path,
        movie_metadata=[
            listing(1, src_pos=0),
            listing(1, src_pos=1, title="Listed again"),
        ],
        metadata_updates=[
            {**row, "update_id": n, "received_at": time}
            for n, (time, row) in enumerate(METADATA_UPDATES)
        ],
        rating_feed=[
            {
                "feed_id": n,
                "received_at": WEDNESDAY,
                "movie_id": movie_id,
                "rated_at": rated_at,
            }
            for n, (movie_id, rated_at) in enumerate(rating_events)
        ],
    )


def test_history_creates_contiguous_versions_only_on_change(spark, tables):
    versions = history.catalogue_history(spark, tables)
    assert_same_rows(
        versions.select(*versions.columns[:6], "title"),
        [
            (1, 1, None, TUESDAY, False, None, "Film 1"),
            (1, 2, TUESDAY, WEDNESDAY, False, 2, None),
            (1, 3, WEDNESDAY, None, True, 3, "Film 1"),
            (2, 1, TUESDAY, None, True, 5, "Film 2"),
        ],
    )


def test_as_of_join_matches_version_valid_at_rating_time(spark, tables):
    assert_same_rows(
        history.ratings_as_of_catalogue(spark, tables).select(
            "feed_id", "status", "version"
        ),
        [
            (0, "matched", 1),
            *((feed_id, "matched", 2) for feed_id in (1, 2, 3)),
            (4, "matched", 3),
            (5, "no_time", None),
            (6, "not_yet_listed", None),
            (7, "no_time", None),
            (8, "unknown_movie", None),
            (9, "unknown_movie", None),
        ],
    )
