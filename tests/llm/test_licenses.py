"""Tests for the filtered containment join against a brute-force comparison of blocks and notices."""

from __future__ import annotations

import random
from itertools import pairwise

import pytest

from tablewash.llm import jobs
from tablewash.llm.license_notices import NOTICES
from tablewash.llm.licenses import scan_licenses
from tests.llm.corpora import random_text, table, random_words
from tests.support import assert_same_rows, write_tables


@pytest.mark.parametrize("threshold", [0.4, 0.7, 1.0])
def test_filtered_join_matches_brute_force_comparison(spark, threshold):
    rng = random.Random(1)
    notices = [random_words(rng, rng.randint(2, 12), vocabulary=7) for _ in range(25)]
    texts = [
        random_words(rng, rng.randrange(90), vocabulary=rng.choice([7, 12, 30]))
        for _ in range(60)
    ]
    stride, expected = max(map(len, notices)), []
    for doc_id, text in enumerate(texts):
        for start in range(0, len(text), stride):
            block = text[start : start + 2 * stride + 1]
            for notice_id, notice in enumerate(notices):
                bigrams = set(pairwise(notice))
                containment = len(bigrams & set(pairwise(block))) / len(bigrams)
                if containment >= threshold:
                    expected.append(
                        (doc_id, str(notice_id), start, start + len(block), containment)
                    )

    docs = table(spark, enumerate(map(" ".join, texts)))
    labelled_notices = [
        (str(notice_id), " ".join(notice)) for notice_id, notice in enumerate(notices)
    ]
    actual = scan_licenses(docs, labelled_notices, (), threshold).selectExpr(
        "doc_id", "inline(notices)"
    )
    assert len(expected) > 20
    assert_same_rows(actual, expected)


def test_report_handles_phrases_notices_and_edge_cases(spark, tmp_path):
    filler = random_text(random.Random(2), 100_000)
    edited_notice = (
        dict(NOTICES)["bsd"].replace("permitted", "allowed").replace(" ", "\n * ")
    )
    cases = [
        (None, 0, 0, None, None, "", "", 0.0),
        ("", 0, 0, None, None, "", "", 0.0),
        ("submit license; mit", 3, 0, None, None, "", "", 0.0),
        ("license mit license", 2, 0, None, None, "", "", 0.0),
        (
            "x MIT_License, Apache\nlicense mit license",
            7,
            3,
            1,
            5,
            "apache,mit",
            "apache,mit",
            1.0,
        ),
        ("GNU Lesser General Public License", 5, 1, 2, 2, "gpl", "gpl,lgpl", 1.0),
        ("Licensed under CC BY-NC 4.0.", 7, 0, None, None, "", "cc-by-nc", 1.0),
        (f"{filler} {edited_notice}", 100_021, 0, None, None, "", "bsd", 0.9),
    ]
    cases_with_ids = [*enumerate(cases), (4, cases[4]), (None, cases[5])]
    rows = [{"doc_id": doc_id, "text": case[0]} for doc_id, case in cases_with_ids]
    report = jobs.license_report(spark, write_tables(tmp_path, documents=rows))
    assert_same_rows(report, [(doc_id, *case[1:]) for doc_id, case in cases_with_ids])


def test_scan_handles_empty_input_and_empty_notice_list(spark):
    assert scan_licenses(table(spark, [])).isEmpty()
    actual = scan_licenses(table(spark, [(1, "the MIT license")]), notices=())
    assert_same_rows(actual, [(1, 3, [("mit", 1)], [])])
