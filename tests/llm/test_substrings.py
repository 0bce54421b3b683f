"""Tests for substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import random

import pytest

from tablewash.llm import jobs, jobs_sql
from tablewash.llm.substrings import remove_spans, find_repeated_spans
from tests.llm.corpora import random_text, table, random_words
from tests.support import assert_matches_sql, assert_same_rows, sample_dir


def brute_force_deduplicate(rows, width):
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(
        (row for row in tokenized if row[0] is not None), reverse=True
    ):
        first_doc_by_ngram.update(
            (tuple(words[i : i + width]), doc_id) for i in range(len(words) - width + 1)
        )
    for doc_id, words in tokenized:
        removed = set()
        for i in range(len(words) - width + 1):
            if (
                doc_id is not None
                and first_doc_by_ngram[tuple(words[i : i + width])] < doc_id
            ):
                removed.update(range(i, i + width))
        yield doc_id, len(removed), [
            word for i, word in enumerate(words) if i not in removed
        ]


def assert_matches_brute_force(spark, rows, width, **options):
    docs = table(spark, rows)
    deduplicated_df = remove_spans(
        docs, find_repeated_spans(docs, width, **options), "n_removed"
    )
    assert deduplicated_df.columns == [*docs.columns, "n_removed"]
    actual = deduplicated_df.select("doc_id", "n_removed", "text").collect()
    actual = [
        (doc_id, n_removed, (text or "").encode().split())
        for doc_id, n_removed, text in actual
    ]
    assert_same_rows(actual, brute_force_deduplicate(rows, width))


@pytest.mark.parametrize(
    ("width", "rows_per_batch"), [(8, "1"), (9, "1"), (8, "1000"), (1, "3")]
)
def test_removes_spans_repeated_in_many_contexts(
    spark, configure, width, rows_per_batch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": rows_per_batch})
    rng = random.Random(width)
    doc_ids = rng.sample(range(-50, 500), 80)
    rows = [
        (doc_id, " ".join(random_words(rng, rng.randrange(60), vocabulary=3)))
        for doc_id in doc_ids
    ]
    assert_matches_brute_force(spark, rows, width, bucket_bytes=4000)


def test_detects_only_passages_of_at_least_fifty_words_at_any_offset(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    rng, rows = random.Random(1), []
    for offset in range(26):
        for length in (49, 50):
            passage = random_text(rng, length)
            for prefix_length in (offset, rng.randrange(30)):
                rows.append(
                    (
                        len(rows),
                        f"{random_text(rng, prefix_length)} {passage} {random_text(rng, offset % 3)}",
                    )
                )
    assert_matches_brute_force(spark, rows, 50)


def test_handles_edge_case_rows(spark):
    rng = random.Random(2)
    passage = random_text(rng, 60)
    long_text = random_text(rng, 60_000)
    rows = [
        (None, passage),
        (1, None),
        (2, ""),
        (3, f"{passage} {passage}"),
        (3, f"{passage} again"),
        (4, passage.replace(" ", " \t\r\n")),
        (5, passage.upper()),
        (6, passage.replace(" ", " ")),
        *[(7, f"{long_text} {passage}")] * 2,
        (7, f"before {passage} after"),
        (8, "echo " * 500),
        (2**63 - 1, "echo " * 50),
        *(
            (doc_id, f"{random_text(rng, doc_id % 30)} {passage}")
            for doc_id in range(10, 300)
        ),
    ]
    assert_matches_brute_force(spark, rows, 50)


def test_preserves_whitespace_of_remaining_words(spark):
    docs = table(spark, [(1, "b c"), (2, " a\n\nb c\td  e\n"), (3, None)])
    deduplicated_df = remove_spans(docs, find_repeated_spans(docs, 2)).select(
        "doc_id", "text"
    )
    assert_same_rows(deduplicated_df, [(1, "b c"), (2, " a\n\nd  e\n"), (3, None)])


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [], 50)


def test_report_matches_sql(spark):
    data_dir = sample_dir("sf0.001")
    report = jobs.repeated_passage_report(spark, data_dir)
    assert_matches_sql(report, jobs_sql.REPEATED_PASSAGE_REPORT, data_dir)
