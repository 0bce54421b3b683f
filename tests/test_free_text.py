"""Tests for amount, date and duration parsing: known cases and fuzzing against Python's `re`."""

from __future__ import annotations

import calendar
import random
import re
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from tablewash.functions import free_text
from tablewash.functions.basics import column
from tablewash.functions.patterns import shape, trim_space
from tablewash.functions.titles import title_key
from tablewash.operators import normalize
from tests.support import values

# (text, expected value with hyphen-only ranges, expected value with any dash as range separator)
MONEY_CASES = [
    ("$21.4 million", 21.4e6, 21.4e6),
    ("$1.234 billion", 1.234e9, 1.234e9),
    ("$4.5 millon", 4.5e6, 4.5e6),
    ("$ 7 Million", 7e6, 7e6),
    ("$5 million", 5e6, 5e6),
    ("$1,234,567", 1234567, 1234567),
    ("HK$5 million", 5e6, 5e6),
    ("$2 million (US) $9 million (total)", 2e6, 2e6),
    ("$10-12 million", 12e6, 12e6),
    ("$10–12 million", None, 12e6),
    ("$10 million–$12 million", 10e6, 12e6),
    ("$5 million (re-release)", 5e6, 5e6),
    ("$5 million (1990-1991)", None, None),
    ("$5 million\n(1990-1991)", 5e6, 5e6),
    ("$1,234 million", None, None),
    ("$1,234,567 million", 1234, 1234),
    ("$1.234", 1.234, 1.234),
    ("$1.234.567", None, None),
    ("$5[1] million", None, None),
    ("$500", None, None),
    ("£3 million", None, None),
    (None, None, None),
]

DATE_CASES = {
    "July 11, 1990": date(1990, 7, 11),
    "July 11, 1990": date(1990, 7, 11),
    "1990-07-11": date(1990, 7, 11),
    "1990/07/11": date(1990, 7, 11),
    "July 1990": date(1990, 7, 1),
    "1990": date(1990, 1, 1),
    "July 4, 1990": date(1990, 1, 1),
    "1990-07-04": date(1990, 1, 1),
    "11 July 1990": date(1990, 7, 1),
    "july 11, 1990": date(1990, 1, 1),
    "1989 (festival) July 11, 1990": date(1989, 1, 1),
    "October 10, 1582": date(1582, 10, 10),
    "February 30, 1990 or 1991": None,
    "1990-00-10": None,
    "May 0000": None,
    "TBA": None,
    None: None,
}

DURATION_CASES = {
    "102 minutes": 102,
    "95 min": 95,
    "1 hour 42 minutes": 102,
    "1h 42m": 102,
    "2 hours": 120,
    "90–100 minutes": 100,
    "88 minutes 120 minutes (extended)": 88,
    "1 hour, 42 minutes": 60,
    "1.5 hours": 300,
    "102 Minutes": 0,
    "٩٠ minutes": 0,
    "unknown": 0,
    None: None,
}


def create_text_df(spark, texts):
    return spark.createDataFrame([(text,) for text in texts], "text string")


def parse_amounts(spark, texts, dashes):
    collapsed_df = normalize.collapse_ranges(
        create_text_df(spark, texts), "text", dashes
    )
    return values(normalize.normalize_money(collapsed_df, "text"), "text")


def random_texts(*fragments: str) -> list[str]:
    rng = random.Random(7)
    noise = [" ", " ", " ", " ", "\n", "\r", "x", "٣", "🎬"]
    return [
        "".join(rng.choices([*fragments, *noise], k=rng.randint(0, 14)))
        for _ in range(5000)
    ]


def test_parses_known_amounts(spark):
    texts, expected_hyphen, expected_any_dash = zip(*MONEY_CASES)
    assert parse_amounts(spark, texts, free_text.HYPHEN) == pytest.approx(
        expected_hyphen
    )
    assert parse_amounts(spark, texts, free_text.ANY_DASH) == pytest.approx(
        expected_any_dash
    )


def test_parses_known_dates(spark):
    parsed_df = normalize.normalize_dates(
        create_text_df(spark, DATE_CASES), "text", "date"
    )
    assert dict(parsed_df.collect()) == DATE_CASES


def test_parses_known_durations(spark):
    parsed_df = normalize.normalize_duration(
        create_text_df(spark, DURATION_CASES), "text", "minutes"
    )
    assert dict(parsed_df.collect()) == DURATION_CASES


def test_random_amounts_match_reference(spark):
    amount_pattern = re.compile(
        r"\$\s*(?:([0-9]+\.?[0-9]*)\s*([mb])illi?on|([0-9]{1,3}(?:[,.][0-9]{3})+)(?!\s[mb]illion))"
    )

    def parse_expected(text):
        match = amount_pattern.search(re.sub(r"\$.*[-—–](?![a-z])", "$", text).lower())
        if not match or (number := match[1] or match[3]).count(".") > 1:
            return None
        return float(number.replace(",", "")) * {"m": 1e6, "b": 1e9, None: 1}[match[2]]

    texts = random_texts(
        "$", "$1", "$25", ".", ",000", ".500", " million", "Billon", "-", "–"
    )
    assert parse_amounts(spark, texts, free_text.ANY_DASH) == [
        parse_expected(text) for text in texts
    ]


def test_random_dates_match_reference(spark):
    months = list(calendar.month_name)
    named_month_pattern = rf"({'|'.join(months[1:])})\s(?:([1-3][0-9]),\s)?([0-9]{{4}})"

    def parse_expected(text):
        match = re.search(
            named_month_pattern + r"|([0-9]{4})(?:.([01][0-9]).([1-3][0-9]))?", text
        )
        if not match:
            return None
        month = months.index(match[1]) if match[1] else int(match[5] or 1)
        try:
            return date(
                int(match[3] or match[4]), month, int(match[2] or match[6] or 1)
            )
        except ValueError:
            return None

    texts = random_texts(
        "February ", "May", "29, ", "4, ", "1996", "1997", "00", "-02", "/29", "1"
    )
    parsed_df = normalize.normalize_dates(create_text_df(spark, texts), "text")
    assert values(parsed_df, "text") == [parse_expected(text) for text in texts]


def test_random_durations_match_reference(spark):
    def parse_expected(text):
        match = re.search(r"([0-9]+)\s*(?:m|ho?u?r?s?\s*([0-9]*))", text)
        if not match:
            return 0
        return (
            int(match[1])
            if match[2] is None
            else 60 * int(match[1]) + int(match[2] or 0)
        )

    texts = random_texts(
        "1", "42", "0", "h", "hr", " hours", "m", " minutes", "M", ",", "."
    )
    parsed_df = normalize.normalize_duration(create_text_df(spark, texts), "text")
    assert values(parsed_df, "text") == [parse_expected(text) for text in texts]


def test_parses_value_at_end_of_very_long_text(spark):
    assert parse_amounts(
        spark, ["$1 " * 200_000 + "$2 million"], free_text.ANY_DASH
    ) == [2e6]
    durations_df = normalize.normalize_duration(
        create_text_df(spark, ["7" * 500_000 + ", 90 min"]), "text"
    )
    assert values(durations_df, "text") == [90]


@pytest.mark.parametrize(
    ("parse", "text"),
    [
        (normalize.normalize_money, "$1.234.567"),
        (normalize.normalize_dates, "February 30, 1990"),
    ],
)
def test_strict_mode_raises_only_on_unparseable_matches(spark, parse, text):
    assert values(
        parse(create_text_df(spark, ["none", None]), "text", strict=True), "text"
    ) == [None, None]
    with pytest.raises(SparkRuntimeException, match="cannot interpret"):
        parse(create_text_df(spark, [text]), "text", strict=True).collect()


def test_strips_citations_in_two_passes(spark):
    texts = ["$5[1] million", "a[1[2]]b", "[1[2[3]]]", "[note]"]
    stripped_df = normalize.strip_citations(create_text_df(spark, texts), "text")
    assert values(stripped_df, "text") == ["$5million", "ab", "[1]", "[note]"]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (shape, {"$21.4 Million[3]": "$9.9 a[9]", " é \n日本 ": " a a ", "": ""}),
        (trim_space, {"  a  b\n　": "a  b", " ": "", None: None}),
        (title_key, {"Café 2 (film) ": "café2", "A (b) (c)": "ab", "(x)": None}),
        (title_key, {None: None}),
    ],
)
def test_text_keys(spark, function, cases):
    assert (
        dict(
            create_text_df(spark, cases)
            .withColumn("out", function(column("text")))
            .collect()
        )
        == cases
    )
