"""Tests for column, filter, cast, join and pivot operators, with a focus on null handling."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import length

from tablewash.errors import ConversionError, TooManyColumnsError
from tablewash.operators import (
    casting,
    columns,
    dedupe,
    filters,
    joins,
    normalize,
    pivots,
    profiling,
)
from tests.support import assert_same_rows, values


def create_text_df(spark, *texts):
    return spark.createDataFrame([(text,) for text in texts], "text string")


def test_column_names_match_exactly(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["Budget", "budget", "rating_0.5"])
    assert columns.drop_columns(df, ["Budget"]).first().asDict() == {
        "budget": 2,
        "rating_0.5": 3,
    }
    assert columns.select_columns(df, ["rating_0.5", "Budget"]).first() == (3, 1)
    swapped = columns.rename_columns(df, {"Budget": "budget", "budget": "Budget"})
    assert swapped.columns == ["budget", "Budget", "rating_0.5"]
    with pytest.raises(KeyError):
        columns.drop_columns(df, ["BUDGET"])


def test_fill_nulls(spark):
    df = spark.createDataFrame([(None, None, None)], "`a.b` long, c double, d string")
    assert columns.fill_nulls(df).first() == (0, 0.0, None)
    assert columns.fill_nulls(df, ["a.b"], 7).first() == (7, None, None)


def test_fill_zero_from_replaces_only_zeros(spark):
    df = spark.createDataFrame(
        [(0, 7.5), (5, 7.5), (None, 7.5), (0, None)], "a long, b double"
    )
    assert columns.fill_zero_from(df, {"a": "b"}).collect() == [
        (7.5,),
        (5,),
        (None,),
        (None,),
    ]


def test_column_with_90_percent_nulls_is_sparse(spark):
    df = spark.range(10).selectExpr(
        "if(id < 2, '', NULL) AS eight",
        "if(id < 1, 1D, double('NaN')) AS nine",
        "int(NULL) AS ten",
    )
    assert profiling.drop_sparse_columns(df).columns == ["eight"]
    assert profiling.drop_sparse_columns(df, exempt=["ten"]).columns == ["eight", "ten"]
    assert profiling.null_profile(df).collect() == [
        ("eight", 10, 8, 2, False),
        ("nine", 10, 9, 1, False),
        ("ten", 10, 10, 0, True),
    ]


def test_single_column_filters(spark):
    df = create_text_df(spark, "True", "true", "", " ", None)
    assert values(filters.filter_nulls(df, "text", keep_nulls=True), "text") == [None]
    assert values(filters.drop_where(df, length("text") > 0), "text") == ["", None]
    assert values(filters.find_blank_rows(df, "text"), "text") == ["", None]
    assert values(
        filters.find_pattern_mismatches(df, "text", ["^TRUE", r"\s"]), "text"
    ) == [""]
    out_of_domain_df = filters.find_out_of_domain_rows(df, "text", ["True", "False"])
    assert values(out_of_domain_df, "text") == ["true", "", " ", None]


def test_null_always_counts_as_column_mismatch(spark):
    pairs = [("a", "a"), ("a", "b"), ("a", None), (None, None)]
    assert (
        filters.find_column_mismatches(
            spark.createDataFrame(pairs), "_1", "_2"
        ).collect()
        == pairs[1:]
    )


def test_key_extraction_and_flag_conversion(spark):
    links = create_text_df(spark, "/tt12345678", "tt123", None)
    links = normalize.extract_key(links, "text", r"tt\d{7}", "id")
    assert values(links, "id") == ["tt1234567", None, None]
    flags = normalize.to_flag(
        create_text_df(spark, "True", "true", "False", None), "text"
    )
    assert values(flags, "text") == [True, False, False, False]


def test_epoch_to_timestamp_uses_utc_and_returns_null_out_of_range(spark):
    cases = {
        -1: datetime(1969, 12, 31, 23, 59, 59),
        -62_135_596_800: datetime(1, 1, 1),
        253_402_300_799: datetime(9999, 12, 31, 23, 59, 59),
        253_402_300_800: None,
        -(2**63): None,
        None: None,
    }
    df = spark.createDataFrame([(seconds,) for seconds in cases], "seconds long")
    assert dict(normalize.epoch_to_timestamp(df, "seconds", "time").collect()) == cases


@pytest.mark.parametrize(
    ("data_type", "sound", "faulty"),
    [
        (
            "bigint",
            {" +07 ": 7, str(-(2**63)): -(2**63)},
            ["", "1.0", "1e3", str(2**63), "٣", "1\n"],
        ),
        (
            "double",
            {"5.": 5.0, "-.5E1": -5.0},
            ["", ".", "NaN", "Infinity", "1e999", "1d", "0x1p3"],
        ),
        (
            "date",
            {" 2000-02-29": date(2000, 2, 29)},
            ["2001-02-29", "0000-01-01", "2001", "2001-1-1"],
        ),
    ],
)
def test_casts_accept_only_standard_formats(spark, data_type, sound, faulty):
    types = {"text": data_type}
    df = create_text_df(spark, None, *sound, *faulty)
    expected = [None, *sound.values()]
    assert values(casting.cast_lenient(df, types), "text") == expected + [None] * len(
        faulty
    )
    assert values(casting.cast_convertible(df, types), "text") == expected
    assert (
        values(casting.cast_strict(create_text_df(spark, None, *sound), types), "text")
        == expected
    )
    assert values(casting.cast_failures(df, types, required=["text"]), "value") == [
        None,
        *faulty,
    ]
    assert casting.find_uncastable_rows(df, types).collect() == [
        (text, ["text"]) for text in faulty
    ]
    with pytest.raises(ConversionError, match="column text"):
        casting.cast_strict(df, types)


def test_cast_dates_rejects_unsupported_formats(spark):
    assert values(casting.cast_dates(create_text_df(spark, None), "text"), "text") == [
        None
    ]
    with pytest.raises(ConversionError):
        casting.cast_dates(create_text_df(spark, "11/07/1990"), "text")


def test_dedupe_keeps_whole_rows_and_groups_null_keys(spark):
    rows = [("a", 1, None), ("a", 2, "x"), (None, None, "y"), (None, 4, None)]
    df = spark.createDataFrame(rows, "key string, pos long, `a.b` string").repartition(
        3
    )
    assert_same_rows(dedupe.dedupe_keep_first(df, ["key"], ["pos"]), rows[::2])
    assert_same_rows(dedupe.dedupe_keep_last(df, ["key"], ["pos"]), rows[1::2])


def test_join_with_suffixes_is_null_safe_but_left_enrich_is_not(spark):
    left = spark.createDataFrame(
        [(None, "a"), (None, "b"), (0, "c"), (2, "d")], "k long, t string"
    )
    right = spark.createDataFrame([(None, "x"), (0, "y"), (3, "z")], "k long, t string")
    joined = joins.join_with_suffixes(left, right, ["k"], ("_l", "_r"))
    assert joined.columns == ["k", "t_l", "t_r"]
    assert_same_rows(joined, [(None, "a", "x"), (None, "b", "x"), (0, "c", "y")])
    assert_same_rows(
        joins.left_enrich(left, right.toDF("id", "u"), ["k"], ["id"]),
        [(None, "a", None), (None, "b", None), (0, "c", "y"), (2, "d", None)],
    )


@pytest.mark.parametrize("n_other_values", [0, 40])
def test_pivot_distinguishes_missing_groups_from_zero_counts(spark, n_other_values):
    rows = [(1, 4.0, 7), (1, 4.0, 7), (1, 1e-7, None)]
    rows += [(1, None, 7), (1, math.nan, 7), (None, 3.0, 7)]
    rows += [(2, 1e21, 7), *((2, 5.0 + step, 7) for step in range(n_other_values))]
    df = spark.createDataFrame(rows, "film long, stars double, viewer long")
    pivoted_df = pivots.pivot_counts(df, "film", "stars", "viewer")
    assert pivoted_df.columns[:3] == ["film", "stars_0.0000001", "stars_4.0"]
    assert pivoted_df.columns[-1] == f"stars_1{'0' * 21}.0"
    n_remaining = n_other_values + 1
    assert_same_rows(
        pivoted_df,
        [(1, 0, 2, *[None] * n_remaining), (2, None, None, *[1] * n_remaining)],
    )
    with pytest.raises(TooManyColumnsError):
        pivots.collect_distinct_values(df, "stars", max_values=2)


def test_value_counts_break_ties_by_value_with_nulls_last(spark):
    df = create_text_df(spark, "b", "a", None, "c", "c")
    ranked = [
        ("text", 1, "c", 2),
        ("text", 2, "a", 1),
        ("text", 3, "b", 1),
        ("text", 4, None, 1),
    ]
    assert_same_rows(profiling.value_counts(df, ["text"], dropna=False), ranked)
    assert_same_rows(profiling.value_counts(df, ["text"]), ranked[:3])
