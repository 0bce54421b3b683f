"""Tests for parsing list columns into bridge tables, with synthetic edge cases and bad literals."""

from __future__ import annotations

import ast

from tablewash.plans import bridges, catalogue_sql
from tablewash.sinks.targets import Target, open_table
from tests.odd_tables import listing
from tests.support import assert_same_rows, run_duckdb_query, write_tables

VALID_LITERALS = {
    """[{'name': "Bo's, [Ltd.]", 'id': 7}]""": [(7, None, "Bo's, [Ltd.]")],
    r"""[{'name': 'a \'b\' "c" \"d\" \xe9é\n'}]""": [
        (None, None, 'a \'b\' "c" "d" éé\n')
    ],
    r"[{'code': '\\x41\\', 'name': ' None '}]": [(None, "\\x41\\", " None ")],
    " [ {'id': 1, 'id': -2, 'name': None} ,\n{} ] ": [
        (-2, None, None),
        (None, None, None),
    ],
    "[{'id': 7.0}, {'id': 1e3}, {'id': '7'}, {'id': true}, {'ID': 7}]": [
        (None, None, None)
    ]
    * 5,
    f"[{{'id': {2**63}}}, {{'id': {-(2**63)}}}]": [
        (None, None, None),
        (-(2**63), None, None),
    ],
    "[{'code': 5, 'name': ['x'], 'more': {'id': 1}}]": [(None, None, None)],
    "[{'name': '" + "\\\\ " * 100_000 + "'}]": [(None, None, "\\ " * 100_000)],
    "[]": [],
    None: [],
}
INVALID_LITERALS = [
    "",
    "None",
    "{'id': 1}",
    "[{'id': 1}, None]",
    "[{'id': 1}, 2]",
    "[[{'id': 1}]]",
    "['{}']",
    "[{'id': 1},]",
    "[{'id': 1}] x",
    "[{'id': 1}], []",
    "[{'id': 1}",
    "[{'name': 'open}]",
    "[{id: 1}]",
    "[{'id': 01}]",
    "[{'id': True}]",
    "[{'id': NaN}]",
    r"[{'name': '\q'}]",
    r"[{'name': '\x4'}]",
    "[{'name': 'two\nlines'}]",
]


def test_literals_are_fully_parsed_or_reported_as_malformed(spark, tmp_path):
    texts = dict(enumerate([*VALID_LITERALS, *INVALID_LITERALS], start=1))
    films = [
        listing(n, src_pos=n, genres=text, spoken_languages="[{'code': 'qa'}]")
        for n, text in texts.items()
    ]
    duplicate = listing(1, src_pos=999, genres="[{'id': 9}]")
    data_dir = write_tables(tmp_path, movie_metadata=[*films, duplicate])
    target = Target(str(tmp_path))
    genres = [
        (n, "genres", position, *entry)
        for n, text in texts.items()
        for position, entry in enumerate(VALID_LITERALS.get(text, []), start=1)
    ]
    languages = [(n, "spoken_languages", 1, None, "qa", None) for n in texts]
    assert_same_rows(
        bridges.catalogue_list_entries(spark, data_dir, target), genres + languages
    )
    assert_same_rows(
        open_table(spark, target, "film_unreadable_lists").read(),
        [(n, "genres", text) for n, text in texts.items() if text in INVALID_LITERALS],
    )


def test_sample_entries_match_literal_eval(spark, sample):
    def parse_entries(text: str | None) -> list[dict]:
        try:
            return ast.literal_eval(text)
        except (SyntaxError, ValueError):
            return []

    query = f"SELECT id, {', '.join(bridges.LIST_COLUMNS)} FROM ({catalogue_sql.FIRST_PER_ID})"
    expected = [
        (
            film_id,
            field,
            position,
            entry.get("id"),
            entry.get("code"),
            entry.get("name"),
        )
        for film_id, *texts in run_duckdb_query(query, sample)[1]
        for field, text in zip(bridges.LIST_COLUMNS, texts, strict=True)
        for position, entry in enumerate(parse_entries(text), start=1)
    ]
    assert_same_rows(bridges.catalogue_list_entries(spark, sample), expected)


def test_empty_catalogue_produces_no_entries(spark, empty):
    assert bridges.catalogue_list_entries(spark, empty).isEmpty()
