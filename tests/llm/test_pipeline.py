"""End-to-end tests for the corpus pipeline on sample documents with injected defects."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tablewash.llm import jobs
from tablewash.llm.tokenizing import resolve_tokenizer_path
from tests.support import read_rows, write_tables


def test_pipeline_applies_all_stages_and_preserves_clean_documents(
    spark, sample, tmp_path
):
    def build_vocabulary(lang):
        texts = (
            row["text"] for row in read_rows(sample, "documents") if row["lang"] == lang
        )
        words = sorted({word for text in texts for word in text.split()})
        # Shuffle the words so that benchmark passages in the sample do not carry over.
        return random.Random(1).sample(words, len(words))

    vocabulary = {lang: build_vocabulary(lang) for lang in ("en", "de")}
    langs = dict(enumerate(["en", "de"] * 20))
    clean_texts = {
        n: " ".join(vocabulary[lang][100 * n :][:200]) for n, lang in langs.items()
    }
    benchmark_rows = read_rows(sample, "benchmark")
    texts = clean_texts | {
        30: clean_texts[0],
        31: f"{clean_texts[1]} und",
        32: f"{' '.join(clean_texts[2].split()[:60])} {clean_texts[32]}",
        33: f"{clean_texts[33]} {benchmark_rows[0]['text']}",
        34: "1234 5678",
        35: None,
    }
    docs = [{"doc_id": n, "text": text, "lang": langs[n]} for n, text in texts.items()]
    data_dir = write_tables(
        tmp_path, documents=docs + docs[:4], benchmark=benchmark_rows
    )

    ids_by_doc = {}
    for piece in corpus_pipeline.run(spark, data_dir).orderBy("start").collect():
        ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.TOKENIZER))
    assert ids_by_doc == {
        n: [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            jobs.END_OF_DOCUMENT_ID,
        ]
        for n, text in clean_texts.items()
        if n not in (30, 31, 33, 34, 35)
    }


@pytest.mark.parametrize(
    "rows", [[], [{}, {"doc_id": 1, "text": ""}]], ids=["empty", "nulls"]
)
def test_each_stage_handles_empty_and_null_input(spark, tmp_path, rows):
    data_dir = write_tables(tmp_path, documents=rows, benchmark=[{}])
    docs = jobs.load_documents(spark, data_dir).selectExpr(
        "*", "1 AS row", "2 AS score"
    )
    *filters, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filters:
        filtered_df = stage(spark, docs, data_dir)
        assert filtered_df.dtypes == docs.dtypes and len(filtered_df.collect()) <= len(
            rows
        )
    assert pack(spark, docs, data_dir).count() == len(rows)
