"""Test jobs on a small synthetic film dataset against hand-computed expected rows."""

from __future__ import annotations

import json
import math
import time
from datetime import date, datetime

import pytest

from tablewash.plans import (
    catalogue,
    incremental,
    movies,
    quality,
    ratings,
    reconciliation,
    summaries,
    wiki,
    wiki_profile,
)
from tablewash.plans.fields import CATALOGUE_COLUMNS, RATING_COLUMNS
from tests.odd_tables import listing, page
from tests.support import assert_same_rows, write_tables

FIRST, SECOND, THIRD, FOURTH, FIFTH = (f"tt{number:07d}" for number in range(1, 6))
MONDAY = datetime(2021, 1, 4)
TUESDAY = datetime(2021, 1, 5)

# Film 1 is duplicated in both sources, film 2 is a false match, film 3 has no wiki release date,
# film 4 is only in the wiki data and film 5 is only in the catalogue, under two IDs.
WIKI_RECORDS = [
    page(
        1,
        {
            "Directed by": [" Bo ", "", "Ann Alder", "Bo"],
            "Budget": "$5[1] million",
            "Running time": "90 min",
            "Release date": "May 17, 2000",
            "Language": ["Qaa", "Qab"],
        },
    ),
    page(
        1,
        {
            "Running time": "95 min",
            "Release date": "May 17, 2000",
            "Box office": "$2,000",
        },
    ),
    page(2, {"Release date": "1997", "Budget": 7}),
    page(
        3,
        {"Box office": ["$1", "billion"], "Running time": "unknown", "Language": " Q "},
    ),
    page(4, {"title": "Café! (2001 film)", "Release date": "2001", "Budget": None}),
    page(6, {"No. of episodes": 3}),
    "not JSON",
]
METADATA_ROWS = [
    listing(
        1,
        genres="[{'name': 'Drama'}, {'name': 'Drama'}, {'name': 'Noir'}]",
        budget="10",
    ),
    listing(
        1, runtime="100", revenue=None, title="Another title", original_language="qa"
    ),
    listing(2, release_date="1964-12-31"),
    listing(3, genres="[{'name': 'Drama'}]", budget="30", original_language="qa"),
    listing(5, id="50", title="CAFÉ", release_date="2002-01-01"),
    listing(5, title="café"),
    listing(7, adult="True"),
    listing(8, budget="much", runtime="80"),
]
RATINGS = [
    *[(1, 1, 4.0, 10)] * 2,
    (1, 2, 2.0, 10),
    (1, 2, 2.0, None),
    (2, 1, 10.0, 10),
    (2, 5, 3.0, 10),
    (2, 9, math.nan, 10),
    (None, 3, 1.0, 10),
    (3, None, 5.0, 10),
]
METADATA_UPDATES = [
    {"update_id": 1, "received_at": TUESDAY, **listing(1, budget="10", title=None)},
    {"update_id": 2, "received_at": MONDAY, **listing(1, budget=" 10", runtime="0.0")},
    {"update_id": 3, "received_at": MONDAY, **listing(1, budget="11")},
    {"update_id": 4, "received_at": MONDAY, **listing(99)},
]


def write_sources(
    data_dir, records=WIKI_RECORDS, listings=METADATA_ROWS, rating_rows=RATINGS
):
    bodies = ['[{"Budget": null, "New": 1}, {"New": 2}]', '[{"Cut off": 1}']
    return write_tables(
        data_dir,
        wiki_records=({"src_pos": pos, "rec": rec} for pos, rec in enumerate(records)),
        movie_metadata=[{"src_pos": pos, **row} for pos, row in enumerate(listings)][
            ::-1
        ],
        ratings=(dict(zip(RATING_COLUMNS, row)) for row in rating_rows),
        metadata_updates=METADATA_UPDATES,
        wiki_files=(
            {"file_id": n, "file_name": "a.json", "body": body}
            for n, body in enumerate(bodies)
        ),
    )


@pytest.fixture(scope="module")
def films(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("films"))


EXPECTED_FULL_RESULTS = {
    reconciliation.fill_provenance: [
        (0, "runtime", FIRST, 0.0, 90.0, 90.0, "wiki"),
        (0, "budget", FIRST, 10.0, None, 10.0, "catalogue"),
        (0, "revenue", FIRST, 0.0, None, None, "unknown"),
        (1, "runtime", FIRST, 100.0, 90.0, 100.0, "catalogue"),
        (1, "budget", FIRST, 0.0, None, None, "unknown"),
        (1, "revenue", FIRST, None, None, None, "catalogue_null"),
        (3, "runtime", THIRD, 0.0, 0.0, 0.0, "wiki"),
        (3, "budget", THIRD, 30.0, None, 30.0, "catalogue"),
        (3, "revenue", THIRD, 0.0, 1e9, 1e9, "wiki"),
    ],
    reconciliation.source_coverage: [
        (FIRST, True, 2, 2, 3),
        (SECOND, True, 1, 0, 2),
        (THIRD, True, 1, 1, 1),
        (FOURTH, True, 0, 0, 0),
        (FIFTH, False, 2, 0, 1),
    ],
    reconciliation.orphan_ratings: [
        (None, "no_id", 1, 1),
        (2, "bad_match", 2, 1),
        (5, "no_wiki_match", 1, 1),
        (9, "not_in_catalogue", 1, 1),
    ],
    reconciliation.link_by_title_year: [(4, 2, 5, 1)],
    reconciliation.release_date_suspects: [
        (
            2,
            2,
            SECOND,
            None,
            "Film 2",
            date(1997, 1, 1),
            date(1964, 12, 31),
            "bad_match",
        ),
        (3, 3, THIRD, None, "Film 3", None, date(2000, 5, 17), "no_wiki_date"),
    ],
    reconciliation.language_code_map: [("qa", "Q", 2, 1)],
    reconciliation.duplicate_page_differences: [
        (1, 0, FIRST, ["running_time", "director"], ["box_office"])
    ],
    quality.stage_counts: [
        (1, "wiki_raw", 7, None),
        (2, "wiki_linked", 6, 1),
        (3, "wiki_films", 5, 1),
        (4, "wiki_unique", 4, 1),
        (5, "metadata_raw", 8, None),
        (6, "metadata_not_adult", 7, 1),
        (7, "metadata_typed", 6, 1),
        (8, "matched", 4, None),
        (9, "movies", 3, 1),
    ],
    quality.repeated_keys: [
        ("wiki_imdb_id", 5, 0, 4, 1, 1, 2),
        ("metadata_imdb_id", 8, 0, 6, 2, 2, 2),
        ("metadata_id", 8, 0, 7, 1, 1, 2),
        ("ratings_user_movie", 9, 2, 5, 2, 2, 2),
    ],
    wiki_profile.pattern_coverage: [
        ("Box office", "words", 2, 1),
        ("Box office", "digits", 2, 1),
        ("Budget", "words", 1, 0),
        ("Budget", "digits", 1, 0),
        ("Running time", "plain", 3, 0),
        ("Running time", "starts", 3, 2),
        ("Running time", "contains", 3, 2),
    ],
    ratings.rating_group_counts: [
        (1, 4.0, 2, 2),
        (1, 10.0, 1, 1),
        (2, 2.0, 2, 1),
        (3, 1.0, 0, 1),
        (5, 3.0, 1, 1),
    ],
    incremental.catalogue_field_changes: [
        (3, "budget", 1, MONDAY, " 10", "11"),
        (1, "budget", 1, TUESDAY, "11", "10"),
        (1, "title", 1, TUESDAY, "Film 1", None),
    ],
    summaries.user_rating_profile: [(1, 4, 2, 3.0, 4.0, 2), (2, 1, 1, 3.0, 3.0, 0)],
    summaries.movie_credits: [
        (FIRST, "director", "Bo", 1),
        (FIRST, "director", "Ann Alder", 3),
        *((imdb_id, "director", "Ann Alder", 1) for imdb_id in (SECOND, THIRD, FOURTH)),
    ],
    summaries.director_summary: [
        ("Bo", 1, 10.0, None, 2, 4.0),
        ("Ann Alder", 2, 40.0, 1e9, 3, 3.0),
    ],
    summaries.genre_year_summary: [
        ("Drama", 2000, 2, 20.0, 3, 3.0),
        ("Noir", 2000, 1, 10.0, 2, 4.0),
        ("(none)", 1964, 1, None, 2, 2.0),
        ("(none)", 2000, 1, None, 1, 3.0),
        ("(none)", 2002, 1, None, 0, None),
    ],
}

# For wide or long results, check a subset: (filter condition, selected columns, expected rows).
EXPECTED_PARTIAL_RESULTS = {
    reconciliation.compare_sources: (
        "comparison <> 'budget'",
        ["comparison", "x_bin", "y_bin", "n_pairs", "x_max"],
        [
            ("runtime", 0, 0, 2, 90.0),
            ("runtime", 9, 0, 1, 90.0),
            ("runtime", 9, 9, 1, 90.0),
            ("revenue", 0, 0, 3, 1e9),
            ("revenue", 9, 0, 1, 1e9),
            ("release_date", 0, 0, 1, 11_094.0),
            ("release_date", 9, 9, 2, 11_094.0),
        ],
    ),
    movies.exploration_dataset: (
        "true",
        ["kaggle_id", "budget", "rating_1_0", "rating_4_0"],
        [(1, 10.0, None, 2), (1, 5e6, None, 2), (3, 30.0, 0, None)],
    ),
    wiki_profile.key_census: (
        "field IN ('Budget', 'Directed by')",
        ["*"],
        [
            ("Budget", "string", 1, 0),
            ("Budget", "number", 1, 2),
            ("Budget", "null", 1, 4),
            ("Directed by", "list", 1, 0),
            ("Directed by", "string", 5, 1),
        ],
    ),
    wiki_profile.key_drift: (
        "field IN ('Budget', 'New', 'title', 'Cut off')",
        ["*"],
        [
            ("Budget", 3, 1, 3 / 7, 0.5, "both"),
            ("New", 0, 2, 0.0, 1.0, "added"),
            ("title", 1, 0, 1 / 7, 0.0, "gone"),
        ],
    ),
    catalogue.catalogue_head_tail: (
        "src_pos IN (0, 4, 7)",
        ["side", "place", "src_pos", "budget"],
        [
            ("head", 1, 0, "10"),
            ("head", 5, 4, "0"),
            ("tail", 2, 4, "0"),
            ("tail", 5, 7, "much"),
        ],
    ),
    catalogue.salvage_catalogue_rows: (
        "true",
        ["id", "budget", "runtime", "failed_columns"],
        [(8, None, 80.0, ["budget"])],
    ),
    catalogue.infer_catalogue_types: (
        "field IN ('budget', 'revenue', 'release_date', 'tagline')",
        ["field", "n_filled", "n_bigint", "likely_type"],
        [
            ("budget", 8, 7, "string"),
            ("revenue", 7, 7, "bigint"),
            ("release_date", 8, 0, "date"),
            ("tagline", 0, 0, "string"),
        ],
    ),
    quality.matched_null_profile: (
        "field IN ('box_office', 'revenue')",
        ["field", "n_rows", "n_null"],
        [("box_office", 4, 3), ("revenue", 4, 1)],
    ),
}


@pytest.mark.parametrize("job", EXPECTED_FULL_RESULTS)
def test_full_result_matches_expected(spark, films, job):
    assert_same_rows(job(spark, films), EXPECTED_FULL_RESULTS[job])


@pytest.mark.parametrize("job", EXPECTED_PARTIAL_RESULTS)
def test_partial_result_matches_expected(spark, films, job):
    condition, columns, expected = EXPECTED_PARTIAL_RESULTS[job]
    assert_same_rows(job(spark, films).filter(condition).select(*columns), expected)


def test_top_movies_require_fifty_ratings_and_break_ties_by_count_then_id(
    spark, tmp_path
):
    votes = {1: (50, 4.0), 2: (51, 4.0), 3: (50, 4.0), 4: (49, 5.0)}
    rows = [
        (None, movie, rating, 0)
        for movie, (n, rating) in votes.items()
        for _ in range(n)
    ]
    metadata_rows = [
        listing(1, title=None),
        listing(1, title="b"),
        *map(listing, votes),
    ]
    data_dir = write_sources(
        tmp_path, map(page, votes), metadata_rows, [*rows, (1, 4, 10.0, 0)]
    )
    assert_same_rows(
        summaries.top_movies_per_year(spark, data_dir).drop(
            "release_year", "mean_rating"
        ),
        [(1, 2, "Film 2", 51), (2, 1, "Film 1", 50), (3, 3, "Film 3", 50)],
    )


def test_split_records_are_merged_only_when_adjacent(spark, tmp_path):
    first = {"adult": "False", "id": "1", "overview": "It begins"}
    second = dict(
        zip(CATALOGUE_COLUMNS, [" and ends.", "1.5", "[]", "[]", "2000-05-17"])
    )
    data_dir = write_sources(
        tmp_path, listings=[first, second, first, listing(2), second]
    )
    repaired_df = catalogue.repair_split_records(spark, data_dir)
    assert_same_rows(
        repaired_df.select(
            "src_pos", "second_pos", "overview", "popularity", "release_date"
        ),
        [(0, 1, "It begins\n and ends.", "1.5", "2000-05-17")],
    )


def test_distinct_count_ignores_notation_of_nested_numbers(spark, tmp_path):
    json_arrays = ['[1000, "2.0"]', '[1e3, "2.0"]', '[1000.0, "2.0"]', '[1000, "2"]']
    data_dir = write_sources(
        tmp_path, [f'{{"n": {json_array}}}' for json_array in json_arrays]
    )
    profile_df = quality.profile_sources(spark, data_dir).filter("field = 'n'")
    assert_same_rows(profile_df.select("n_distinct"), [(2,)])


def test_long_digit_or_space_runs_are_parsed_in_linear_time(spark, tmp_path):
    keys = ("Budget", "Box office", "Running time")
    inputs = [prefix + char * 500_000 for prefix in ("", "$", "$1") for char in "7 "]
    data_dir = write_sources(
        tmp_path, [json.dumps(dict.fromkeys(keys, text)) for text in inputs]
    )
    start_time = time.monotonic()
    assert_same_rows(
        wiki.parse_money(spark, data_dir).drop("src_pos"), [(None, None)] * 6
    )
    assert {
        row.n_matched
        for row in wiki_profile.pattern_coverage(spark, data_dir).collect()
    } == {0}
    assert wiki_profile.unmatched_values(spark, data_dir).count() == 18
    assert time.monotonic() - start_time < 120
