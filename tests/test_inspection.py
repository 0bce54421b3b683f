"""Tests for raw file previews, value counts and extra fields, using synthetic film records."""

from __future__ import annotations

import json

import pytest

from tablewash import cli
from tablewash.errors import TablewashError
from tablewash.plans import deliveries, wiki, wiki_profile
from tablewash.plans.fields import CATALOGUE_COLUMNS
from tablewash.sinks.targets import Target, open_table
from tablewash.sources.files import files_in_table
from tablewash.sources.tables import load_table
from tests.odd_tables import METADATA_HEADER, RATING_HEADER, page
from tests.support import assert_same_rows, write_tables


def write_wiki_records(directory, records: list[str]) -> str:
    rows = [{"src_pos": pos, "rec": record} for pos, record in enumerate(records)]
    return write_tables(directory, wiki_records=rows)


def make_film_record(film_id: int, extra_fields_json: str) -> str:
    return f"{page(film_id)[:-1]}, {extra_fields_json}}}"


@pytest.fixture
def archives(tmp_path):
    def make_file_rows(name: str, *bodies: str) -> list[dict]:
        return [
            {"file_id": 2 * n, "file_name": name, "body": b}
            for n, b in enumerate(bodies)
        ]

    def make_csv(user_ids: range) -> str:
        return "\n\n".join(
            [RATING_HEADER, *(f"{user_id},,4.5,0" for user_id in user_ids)]
        )

    return write_tables(
        tmp_path,
        wiki_files=make_file_rows("w.json", "[{}", '[{"a": null, "b": [1, "é"]}, {}]'),
        metadata_files=make_file_rows("m.csv", f'{METADATA_HEADER}\nFalse,"x\ny"'),
        rating_files=make_file_rows(
            "r.csv", make_csv(range(4)), "no header\n", make_csv(range(4, 12))
        ),
    )


def test_preview_numbers_records_across_valid_files(spark, archives):
    preview = deliveries.preview_sources(
        spark, archives, Target(archives), n=3
    ).collect()
    metadata = dict.fromkeys(CATALOGUE_COLUMNS) | {
        "adult": "False",
        "belongs_to_collection": "x\ny",
    }
    rating = {"movie_id": None, "rating": 4.5, "rated_at": 0}
    expected = {}
    for side in ("head", "tail"):
        expected["wiki", side, 1] = (0, 2, 2, 0, {"a": None, "b": [1, "é"]})
        expected["wiki", side, 2] = (1, 2, 2, 1, {})
        expected["metadata", side, 1] = (0, 1, 0, 0, metadata)
    for n in range(3):
        expected["ratings", "head", n + 1] = (n, 12, 0, n, {"user_id": n, **rating})
        expected["ratings", "tail", n + 1] = (
            n + 9,
            12,
            4,
            n + 5,
            {"user_id": n + 9, **rating},
        )
    assert {row[:3]: (*row[3:7], json.loads(row.record)) for row in preview} == expected

    samples_df = open_table(spark, Target(archives), "source_samples").read().distinct()
    sample_sizes = dict(samples_df.groupBy("source").count().collect())
    assert sample_sizes == {"wiki": 2, "metadata": 1, "ratings": 3}
    with pytest.raises(TablewashError, match="choose sources"):
        deliveries.preview_sources(spark, archives, sources=["reviews"])


def test_preview_sample_depends_on_seed_not_block_size(spark, archives):
    def collect_sample(seed: int, block_lines: int) -> list:
        files = files_in_table(load_table(spark, archives, "rating_files"), block_lines)
        preview_df = deliveries.preview_files(files, "ratings", 5, seed)
        return sorted(preview_df.filter("side = 'sample'").collect())

    assert collect_sample(1, 100) == collect_sample(1, 3) != collect_sample(2, 3)


def test_value_counts_group_equivalent_json_values(spark, tmp_path):
    equivalent_groups = [
        ["1000", "1e3", "1000.00"],
        ['{"b": [1e10, -0e0], "a": "1.0E3"}', '{"a": "1.0E3", "b": [10000000000, 0]}'],
        ["[-1.25e-5, 1.5e30, 25e-1]", f"[-0.0000125, {15 * 10**29}, 2.50]"],
        ['"é"', '"\\u00e9"'],
        ['"1000"'],
        ['["é"]'],
        ['["a", "b"]'],
        ['["b", "a"]'],
        ['""'],
        ["[]"],
        ["true"],
        ["1"],
    ]
    values = [text for texts in equivalent_groups for text in texts]
    records = [
        make_film_record(1, f'"k": 5, "k": {text}') for text in [*values, "null"]
    ]
    tables = write_wiki_records(tmp_path, [*records, '{"k": "not a film"}'])
    rows = sorted(wiki_profile.wiki_value_counts(spark, tables, ["k"]).collect())
    assert [(row.place, json.loads(row.value_json), *row[-2:]) for row in rows] == [
        (rank, json.loads(texts[-1]), len(texts), values.index(texts[0]))
        for rank, texts in enumerate(equivalent_groups, start=1)
    ]
    assert [row[2:4] for row in rows[1:4]] == [
        ("object", None),
        ("list", []),
        ("string", ["é"]),
    ]


def test_repeated_cli_setting_is_parsed_as_list(spark, odd, capsys):
    key_args = ["--set", "keys", "Language", "--set", "keys", "Country"]
    assert cli.main(["run", "wiki_value_counts", odd, *key_args], spark) == 0
    stdout = capsys.readouterr().out
    assert "Language" in stdout and "Country" in stdout and "imdb_link" not in stdout


def test_dense_fields_get_separate_columns_and_preserve_types(spark, tmp_path):
    first = '"budget": 1.5, "BUDGET": "1.5", "Released": ["2001", 7], "French": "x", "rare": 1'
    second = '"budget": true, "BUDGET": [], "Release date": "2002", "Polish": "y", "rare": null'
    records = [
        make_film_record(1, first),
        make_film_record(2, second),
        *map(page, range(3, 11)),
    ]
    tables = write_wiki_records(tmp_path, records)
    target = Target(str(tmp_path))
    films = sorted(wiki.store_full_wiki_table(spark, tables, target).collect())
    assert films[0].extras == [
        ("BUDGET", "string", ["1.5"], None),
        ("Release date", "list", ["2001"], None),
        ("alt_titles", "object", None, None),
        ("budget", "number", None, 1.5),
    ]
    assert [extra.kind for extra in films[1].extras] == [
        "list",
        "string",
        "object",
        "boolean",
    ]
    assert [extra[1:] for extra in films[2].extras] == [("null", None, None)] * 4

    column_names = dict(
        open_table(spark, target, "wiki_films_columns").read().collect()
    )
    stored = (
        open_table(spark, target, "wiki_films").read().filter("src_pos = 0").first()
    )
    assert (stored[column_names["budget"]], stored[column_names["BUDGET"]]) == (
        "1.5",
        '"1.5"',
    )


def test_jobs_handle_no_extra_fields_and_empty_tables(spark, tmp_path, empty):
    minimal_tables = write_wiki_records(tmp_path, [page(1)])
    assert wiki.store_full_wiki_table(spark, minimal_tables).first().extras == []
    jobs = (
        wiki.store_full_wiki_table,
        wiki_profile.wiki_value_counts,
        deliveries.preview_sources,
    )
    assert all(job(spark, empty).isEmpty() for job in jobs)
