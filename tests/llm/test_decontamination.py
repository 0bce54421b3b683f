"""Tests for detecting synthetic benchmark leaks, and for alignment against plain Smith-Waterman."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tablewash.llm import decontamination, jobs
from tablewash.llm.alignment import GAP, MATCH, MISMATCH, align
from tests.llm.corpora import random_text, table, random_words
from tests.support import assert_same_rows, read_rows, values, write_tables

ITEM_SCHEMA = "item_id long, text string"


def reference_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_word in enumerate(item, 1):
        for j, passage_word in enumerate(passage, 1):
            diagonal = scores[i - 1, j - 1] + (
                MATCH if item_word == passage_word else -MISMATCH
            )
            scores[i, j] = max(
                0, diagonal, scores[i - 1, j] - GAP, scores[i, j - 1] - GAP
            )
    return scores.max()


def test_alignment_scores_and_spans_match_reference():
    rng = np.random.default_rng(1)
    items = rng.integers(4, size=(60, 9))
    passages = rng.integers(4, size=(60, 20))
    for item, passage, score, start, end in zip(
        items, passages, *align(items, passages)
    ):
        assert (
            score
            == reference_score(item, passage)
            == reference_score(item, passage[start:end])
        )


@pytest.mark.parametrize("index_bytes", [10**6, 500], ids=["one index", "several"])
def test_detects_edited_copies_and_ignores_incidental_overlaps(spark, index_bytes):
    rng = random.Random(2)
    item = random_words(rng, 40)
    short_item = random_text(rng, 5)
    filler = random_text(rng, 80_000)
    item_text = " ".join(item)
    texts = [
        f"{filler} {', '.join(item).upper()}!",
        " ".join("changed" if pos % 4 == 3 else word for pos, word in enumerate(item)),
        " ".join([*item[:10], "two", "more", *item[10:30], *item[33:]]),
        f"x {' '.join(item[5:18])} x {short_item}",
        " ".join(item[:12]),
        " ".join(rng.sample(item, len(item))),
        short_item.rpartition(" ")[0],
        "yes",
        "",
        None,
    ]
    docs = table(
        spark, [*enumerate(texts), (None, f"{item_text} {item_text}"), (2, texts[2])]
    )
    items = table(
        spark,
        [(1, item_text), (1, item_text), (None, short_item), (3, None), (4, "yes")],
        ITEM_SCHEMA,
    )
    assert_same_rows(
        decontamination.find_leaks(docs, items, index_bytes=index_bytes),
        [
            (0, 1, 1.0, 80_000, 80_040),
            (1, 1, 51 / 80, 0, 39),
            *[(2, 1, 69 / 80, 0, 39)] * 2,
            (3, 1, 26 / 80, 1, 14),
            (3, None, 1.0, 15, 20),
            (None, 1, 1.0, 0, 40),
        ],
    )


def test_retains_seeds_of_frequently_leaked_edited_item(spark):
    rng = random.Random(3)
    item = random_words(rng, 24)
    leaked = " ".join(
        "changed" if pos % 4 == 3 else word for pos, word in enumerate(item)
    )
    texts = [
        f"{random_text(rng, 9)} {' '.join(item[:4]) if n % 3 else leaked}"
        for n in range(150)
    ]
    docs = table(spark, enumerate(texts))
    items = table(spark, [(1, " ".join(item))], ITEM_SCHEMA)
    clean_docs = decontamination.drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns
    assert sorted(values(clean_docs, "doc_id")) == [n for n in range(150) if n % 3]


def test_detects_full_and_partial_copies_of_long_item(spark):
    item = random_words(random.Random(4), 20_000)
    docs = table(
        spark, enumerate(map(" ".join, [item, item[250:263], item[-64:], item[::-1]]))
    )
    leaks = decontamination.find_leaks(
        docs, table(spark, [(7, " ".join(item))], ITEM_SCHEMA)
    )
    assert_same_rows(
        leaks.drop("start", "end"), [(0, 7, 1.0), (1, 7, 13 / 256), (2, 7, 0.25)]
    )


def test_empty_inputs_return_no_leaks(spark):
    rows = [(1, "one two three four")]
    assert decontamination.find_leaks(
        table(spark, []), table(spark, rows, ITEM_SCHEMA)
    ).isEmpty()
    assert decontamination.find_leaks(
        table(spark, rows), table(spark, [], ITEM_SCHEMA)
    ).isEmpty()


def test_report_flags_every_verbatim_copy_in_sample(spark, sample):
    items = [" ".join(row["text"].split()) for row in read_rows(sample, "benchmark")]
    texts = {
        row["doc_id"]: " ".join(row["text"].split())
        for row in read_rows(sample, "documents")
    }
    verbatim_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    report = jobs.contamination_report(spark, sample).collect()
    flagged_ids = {row.doc_id for row in report if row.contaminated}
    assert len(report) == len(texts)
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )


def test_report_counts_distinct_items_for_duplicate_rows_and_flags_null_ids(
    spark, tmp_path
):
    item, other_item, clean_text = (
        random_text(random.Random(seed), 30) for seed in range(3)
    )
    rows = [
        (1, item),
        (1, item),
        (2, f"{other_item} {item}"),
        (3, clean_text),
        (None, other_item),
    ]
    data_dir = write_tables(
        tmp_path,
        documents=[{"doc_id": doc_id, "text": text} for doc_id, text in rows],
        benchmark=[{"item_id": 7, "text": item}, {"item_id": 8, "text": other_item}],
    )
    assert_same_rows(
        jobs.contamination_report(spark, data_dir),
        [
            (1, True, 1, 7, 1.0),
            (1, True, 1, 7, 1.0),
            (2, True, 2, 7, 1.0),
            (3, False, 0, None, 0.0),
            (None, True, 1, 8, 1.0),
        ],
    )
