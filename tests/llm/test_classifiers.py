"""Tests for language identification and quality scoring, evaluated on held-out rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tablewash.llm import byte_network, jobs, language, quality
from tablewash.llm.sampling import balanced_sample
from tablewash.sources.tables import load_table
from tests.llm.corpora import table
from tests.support import assert_same_rows, read_rows, values

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def documents(sample):
    return {row["doc_id"]: row for row in read_rows(sample, "documents")}


@pytest.fixture(scope="module")
def marks(sample):
    return {row["doc_id"]: row["quality"] for row in read_rows(sample, "labels")}


def test_language_accuracy_on_held_out_documents(spark, sample, documents):
    rows = jobs.document_languages(spark, sample).collect()
    assert sorted(row.doc_id for row in rows) == sorted(documents)
    held_out = [row for row in rows if row.held_out]
    accuracy = np.mean(
        [row.lang_pred == documents[row.doc_id]["lang"] for row in held_out]
    )
    assert accuracy >= 0.98
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.02)
    assert np.mean([row.rejected for row in held_out]) <= 0.01


def test_language_model_uses_full_text_and_rejects_unidentified_text(
    spark, sample, documents
):
    def concat_texts(lang):
        return " ".join(
            row["text"] for row in documents.values() if row["lang"] == lang
        )

    model = language.train_language_model(load_table(spark, sample, "documents"))
    mostly_german = concat_texts("en")[:20_000] + concat_texts("de")
    texts = [
        None,
        "",
        "12 + 3 € 🎬",
        "Это текст на незнакомом языке " * 9,
        *[mostly_german] * 2,
    ]
    docs = table(spark, zip([0, 1, 2, 3, None, None], texts))
    *blank_rows, unknown_lang_row, long_row, duplicate_row = (
        language.identify_languages(docs, model).collect()
    )
    assert_same_rows(blank_rows, [(doc_id, "und", 0.0, True) for doc_id in range(3)])
    assert unknown_lang_row.rejected and unknown_lang_row.lang_pred in model.languages
    assert long_row.lang_pred == duplicate_row.lang_pred == "de"
    identified_docs = language.drop_unidentified(docs, model)
    assert identified_docs.columns == docs.columns and values(
        identified_docs, "doc_id"
    ) == [None, None]


@pytest.mark.parametrize(
    ("rows", "answer"),
    [
        ([], ("und", 0.0, True)),
        ([(1, "some words", None), (2, None, "en")], ("und", 0.0, True)),
        ([(1, "some words", "en")], ("en", 1.0, False)),
    ],
)
def test_language_model_handles_minimal_training_data(spark, rows, answer):
    model = language.train_language_model(table(spark, rows, LABELLED_SCHEMA), steps=5)
    predictions = language.identify_languages(table(spark, [(7, "some words")]), model)
    assert_same_rows(predictions, [(7, *answer)])


def test_quality_recall_on_held_out_documents(spark, sample, documents, marks):
    rows = jobs.quality_scores(spark, sample).collect()
    assert sorted(row.doc_id for row in rows) == sorted(documents)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in (0, 1):
        held_out = [
            row for row in rows if row.held_out and marks.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) >= 0.9


def test_quality_model_uses_full_text_and_handles_edge_cases(spark):
    good, spam = "A plain sentence, made up for the test. ", "$$$ BUY!! | ### "
    examples = [(n, (spam, good)[n % 2] * (n + 3)) for n in range(20)] + [
        (20, None),
        (None, "x"),
    ]
    labels = [(n, n % 2) for n in range(21)] * 2 + [
        (1, None),
        (2, 5),
        (None, 1),
        (99, 0),
    ]
    model = quality.train_quality_model(
        table(spark, examples * 2),
        table(spark, labels, "doc_id long, quality int"),
        steps=60,
    )
    texts = [None, "", good * 500, good * 500 + spam * 20_000]
    scores = values(
        quality.score_quality(table(spark, enumerate(texts)), model), "score"
    )
    assert 0 <= scores[0] == scores[1] <= 1
    assert scores[3] < 0.3 < scores[2]


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_quality_score_is_constant_without_both_classes(spark, labels, score):
    docs = table(spark, [(1, "one"), (2, "two")])
    model = quality.train_quality_model(
        docs, table(spark, labels, "doc_id long, quality int")
    )
    assert_same_rows(quality.score_quality(docs, model), [(1, score), (2, score)])
    assert quality.score_quality(table(spark, []), model).isEmpty()


def test_chunks_cover_every_filter_window():
    width = byte_network.FILTER_BYTES
    data = bytes(np.random.default_rng(1).integers(32, 127, 1000, np.uint8))
    chunks = (
        byte_network.Chunks(pa.array([data.decode()]))
        .symbols(slice(None))
        .T.astype(np.uint8)
    )
    windows = {
        bytes(chunk[pos : pos + width]) for chunk in chunks for pos in range(len(chunk))
    }
    assert windows >= {data[pos : pos + width] for pos in range(len(data) - width + 1)}


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    shapes = [weights.shape for weights in byte_network.init_network(rng)]
    network = byte_network.ByteNetwork(*(rng.normal(0, 0.2, shape) for shape in shapes))
    texts = pa.array(["one short text", "and another, é"])
    labels = np.array([0.0, 1.0])

    def compute_loss(model):
        logits = model.logits(texts)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    gradient = network.gradient(byte_network.Chunks(texts).symbols(slice(None)), labels)
    for name, weights in network._asdict().items():
        perturbation = rng.normal(0, 1e-7, weights.shape)
        loss_delta = compute_loss(
            network._replace(**{name: weights + perturbation})
        ) - compute_loss(network)
        assert loss_delta == pytest.approx(
            (getattr(gradient, name) * perturbation).sum(), rel=1e-3
        )


def test_balanced_sample_is_bounded_and_keeps_rare_labels(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "if(id < 9, 'rare', 'common') AS lang"
    )
    sampled, rates = balanced_sample(docs, "lang", 200, seed=0)
    labels = values(sampled, "lang")
    assert len(labels) <= 200 and labels.count("rare") == 9 and rates["rare"] == 1
    assert_same_rows(
        balanced_sample(docs.repartition(5), "lang", 200, seed=0)[0], sampled.collect()
    )
