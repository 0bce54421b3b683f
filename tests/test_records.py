"""Tests for operators on semi-structured JSON records."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import to_json

from tablewash.errors import TooManyColumnsError
from tablewash.operators import filters, normalize, profiling, records
from tablewash.plans import wiki
from tablewash.plans.fields import SYNONYMS
from tablewash.sinks.targets import Target, open_table
from tests.support import assert_same_rows, read_rows, values


def create_parsed_df(spark, *payloads):
    texts = [text if isinstance(text, str) else json.dumps(text) for text in payloads]
    return records.parse_records(
        spark.createDataFrame(enumerate(texts), "pos long, rec string")
    )


def collect_json_column(df, col="rec"):
    return [text and json.loads(text) for (text,) in df.select(to_json(col)).collect()]


def parse_json_object(text):
    try:
        value = json.loads(text)
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def test_invalid_or_non_object_json_parses_to_empty_record(spark):
    # Malformed inputs: every truncation of a valid object, plus a few other invalid cases.
    valid = '{"a": [1, {"b": null}], "c": "d\\"", "e": true}'
    invalid = [valid[:length] for length in range(len(valid))]
    invalid += [
        valid + suffix for suffix in (" x", valid, f",{valid}", "]", ',{"0":1}]')
    ]
    invalid += [
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": [1,,2], "b": 1}',
        '"{}"',
        f"[{valid}]",
    ]
    assert collect_json_column(create_parsed_df(spark, f" {valid}\n")) == [
        json.loads(valid)
    ]
    assert collect_json_column(create_parsed_df(spark, *invalid)) == [{}] * len(invalid)


def test_duplicate_key_keeps_last_value(spark):
    df = create_parsed_df(
        spark, '{"a": 1, "A": 2, "\\u0061": null, "o": {"x": 1, "x": 2}}'
    )
    assert collect_json_column(df) == [{"a": None, "A": 2, "o": {"x": 2}}]
    assert records.explode_records(df).count() == 3


def test_numbers_are_exact_up_to_38_digits_and_doubles_beyond(spark):
    df = create_parsed_df(spark, {"exact": 10**38 - 1, "beyond": 10**40})
    assert collect_json_column(df) == [{"exact": 10**38 - 1, "beyond": 1e40}]


def test_filter_by_keys_treats_null_valued_key_as_present(spark):
    df = create_parsed_df(
        spark,
        {"a": None, "c": 1},
        {"b": 1, "c": 1, "d": None},
        {"A": 1, "c": 1},
        {"b": 1},
    )
    assert values(records.filter_by_keys(df, ["a", "b"], ["c"], ["d"]), "pos") == [0]
    assert records.filter_by_keys(df).count() == 4


def test_merge_synonym_keys_keeps_highest_priority_value(spark):
    df = create_parsed_df(
        spark,
        {"Writer(s)": "A", "Screenplay by": "B", "Story by": "C", "other": 1},
        {"Release date": "A", "Release Date": "B", "Released": None},
        {
            "Productioncompany": "A",
            "Productioncompanies ": "B",
            "Productioncompany ": "C",
        },
    )
    assert collect_json_column(records.merge_synonym_keys(df, SYNONYMS)) == [
        {"Writer(s)": "C", "other": 1},
        {"Release date": None},
        {"Productioncompany": "A", "Production company(s)": "C"},
    ]


def test_keys_can_be_moved_to_map_and_nested_in_record(spark):
    df = create_parsed_df(spark, {"a": 1, "b": None, "c": 3}, {"c": 3})
    moved_df = records.move_keys_to_map(df, ["a", "b"], "ab")
    assert collect_json_column(moved_df, "ab") == [{"a": 1, "b": None}, None]
    assert collect_json_column(moved_df) == [{"c": 3}, {"c": 3}]
    nested_df = records.nest_column(moved_df, "ab")
    assert collect_json_column(nested_df) == [
        {"c": 3, "ab": {"a": 1, "b": None}},
        {"c": 3},
    ]


def test_colliding_keys_get_unique_column_names(spark):
    df = create_parsed_df(
        spark, {"Budget": "x", "budget": ["x"], "POS": None}, {"": 1, "a.b`": '["x"]'}
    )
    wide_df = records.records_to_columns(df)
    assert wide_df.columns == ["pos", "field", "budget", "pos_2", "a_b", "budget_2"]
    assert_same_rows(
        wide_df,
        [
            (0, None, '"x"', None, None, '["x"]'),
            (1, "1", None, None, r'"[\"x\"]"', None),
        ],
    )
    with pytest.raises(TooManyColumnsError):
        records.discover_keys(df, max_keys=4)


def test_values_are_flattened_and_filtered_by_type(spark):
    json_values = ["a", ["a", 1, None, "b"], [], 5, {"a": "b"}, None]
    df = create_parsed_df(spark, *({"k": value} for value in json_values), {})
    df = df.select("pos", F.col("rec")["k"].alias("cell"))
    flattened_df = normalize.flatten_lists(df, ["cell"])
    assert values(flattened_df, "cell") == ["a", "a b", "", "", "", None, None]
    assert values(filters.find_type_mismatches(df, "cell"), "pos") == [1, 2, 3, 4]
    assert values(filters.filter_nulls(df, "cell", keep_nulls=True), "pos") == [5, 6]


def test_distinct_count_compares_decoded_values(spark):
    equivalent = [
        ("1", "1.0", "1e0"),
        ('"é"', '"\\u00e9"'),
        ('{"a":1,"b":2}', '{"b": 2, "a": 1}'),
    ]
    distinct = [
        '"1"',
        "true",
        '["é"]',
        '"[\\"é\\"]"',
        "[1,2]",
        "[2,1]",
        "1e-30",
        "2e-30",
        '""',
    ]
    texts = [*(text for group in equivalent for text in group), *distinct, "null"]
    df = create_parsed_df(spark, *(f'{{"k": {text}}}' for text in texts))
    profile = profiling.record_cardinality_profile(df, len(texts)).first()
    assert (profile.n_distinct, profile.n_null, profile.top_count) == (
        len(equivalent + distinct),
        1,
        3,
    )


def test_records_round_trip_through_wide_table(spark, data_dir, tmp_path):
    target = Target(str(tmp_path))
    source = {
        row["src_pos"]: parse_json_object(row["rec"])
        for row in read_rows(data_dir, "wiki_records")
    }
    report = wiki.records_to_columns(spark, data_dir, target).collect()

    column_names = {row.field: row.column_name for row in report}
    assert set(column_names) == {key for record in source.values() for key in record}
    stored_rows = open_table(spark, target, "wiki_wide").read().collect()
    assert len(stored_rows) == len(source)
    for row in stored_rows:
        decoded = {
            key: json.loads(row[name])
            for key, name in column_names.items()
            if row[name]
        }
        assert decoded == {
            key: value
            for key, value in source[row.src_pos].items()
            if value is not None
        }
    for row in report:
        column = {pos: record.get(row.field) for pos, record in source.items()}
        non_null = {pos: value for pos, value in column.items() if value is not None}
        n_lists = sum(isinstance(value, list) for value in non_null.values())
        assert row[2:] == (
            len(source),
            len(non_null),
            n_lists,
            min(non_null, default=None),
        )


def test_film_tables_keep_only_dense_columns(spark, sample, tmp_path):
    target = Target(str(tmp_path))
    dense_fields = values(
        wiki.drop_sparse_columns(spark, sample, target).filter("kept"), "field"
    )
    stored_df = open_table(spark, target, "wiki_dense").read()
    assert set(stored_df.columns) == {
        "src_pos",
        *records.build_column_names(dense_fields).values(),
    }

    full_df, _ = wiki.build_full_film_table(wiki.load_records(spark, sample))
    extra_cols = set(full_df.columns) - set(
        wiki.build_film_table(wiki.load_records(spark, sample)).columns
    )
    assert {"year", "release_date_2"} <= extra_cols
    assert not extra_cols & {
        "arabic",
        "alt_titles",
        "budget_2",
        "box_office_2",
        "running_time_2",
    }
