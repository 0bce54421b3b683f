"""Tests for sequence packing against the tokenizer and a reference deficit round-robin."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tablewash.llm import jobs, packing, tokenizing
from tablewash.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import random_text, table, random_words
from tests.support import assert_same_rows, read_rows, sample_dir

SCHEMA = "doc_id long, text string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's ^ a^b ^^ ΟΔΟΣ Σ e ́ İ x\x1cy 12,5 🎬",
    "a<|endoftext|>b <|startoftext|>",
    "x" * 3000,
]


def pack(docs, **options):
    return packing.pack_documents(
        docs, resolve_tokenizer_path(jobs.TOKENIZER), 1, **options
    )


def make_encoder(name=jobs.TOKENIZER):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


def assert_gapless_and_full(pieces, sequence_tokens):
    total_tokens = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(
            total_tokens, sequence_tokens
        )
        assert 0 < piece.length <= sequence_tokens - piece.offset
        total_tokens += piece.length


@pytest.mark.parametrize("name", [jobs.TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_full_text_encoding(spark, name):
    texts = [*EDGE_CASE_TEXTS, random_text(random.Random(1), 20_000)]
    encode = make_encoder(name)
    ids_col = tokenizing.token_ids(spark, resolve_tokenizer_path(name), 1)
    tokenized_df = table(spark, enumerate(texts)).select("doc_id", ids_col)
    assert dict(tokenized_df.collect()) == {
        n: encode(text).tobytes() for n, text in enumerate(texts)
    }


def test_word_cache_overflow_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_SLOT_BITS", 5)
    monkeypatch.setattr(tokenizing, "_REMEMBERED_IDS", 600)
    caching_encoder = tokenizing._Encoder(
        Path(resolve_tokenizer_path(jobs.TOKENIZER)).read_bytes()
    )
    rng, encode = random.Random(4), make_encoder()
    for text in (
        " ".join(random_words(rng, count, vocabulary=90)) for count in range(60)
    ):
        assert (
            caching_encoder.encode(pa.array([text]))[0].tolist()
            == encode(text)[:-1].tolist()
        )


def test_schedule_matches_deficit_round_robin():
    token_cost = packing.CREDIT_PER_TOKEN
    token_counts = [100, 7, 0, 55, 30]
    quanta = [int(q * token_cost) for q in (3.7, 0.3, 1, 1.0, 2.45)]
    served, deficits, order = [0] * 5, [0] * 5, []
    while served != token_counts:
        for queue, quantum in enumerate(quanta):
            deficits[queue] += quantum
            while deficits[queue] >= token_cost and served[queue] < token_counts[queue]:
                order.append((queue, served[queue]))
                deficits[queue] -= token_cost
                served[queue] += 1

    schedule = packing.Schedule(np.array(token_counts), np.array(quanta))
    queues, token_indices = np.array(order).T
    positions = schedule.position(
        queues, schedule.cycle_of(queues, token_indices), token_indices
    )
    assert positions.tolist() == list(range(sum(token_counts)))


def test_sequences_match_target_mixture_until_a_source_is_exhausted(spark):
    rng = random.Random(2)
    mixture = {"a": 0.5, "b": 0.3, "c": 0.2}
    docs = table(
        spark, [(n, random_text(rng, 40), "aabc"[n % 4]) for n in range(120)], SCHEMA
    )
    pieces = pack(docs, sequence_tokens=101, mixture=mixture).collect()
    assert_gapless_and_full(pieces, 101)
    assert_same_rows(
        pack(docs.repartition(5), sequence_tokens=101, mixture=mixture), pieces
    )

    token_counts = Counter()
    for piece in pieces:
        token_counts[piece.sequence_id, piece.source] += piece.length
    num_mixed = min(
        max(seq_id for seq_id, name in token_counts if name == source)
        for source in mixture
    )
    assert num_mixed > 100
    for source, share in mixture.items():
        errors = (
            np.array([token_counts[seq_id, source] for seq_id in range(num_mixed)])
            - 101 * share
        )
        assert abs(errors).max() <= 3 and abs(errors.cumsum()).max() <= 3


def test_edge_case_rows_round_trip_through_assembled_sequences(spark):
    texts = [*EDGE_CASE_TEXTS, random_text(random.Random(3), 3000)]
    rows = [(n, text, (None, "a", "b", "c")[n % 4]) for n, text in enumerate(texts)]
    rows += [(None, "no id", "a"), rows[3]]
    packed_df = pack(
        table(spark, rows, SCHEMA), sequence_tokens=64, mixture={"a": 0.001}
    )
    encode = make_encoder()
    pieces = sorted(
        packed_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    assert_gapless_and_full(pieces, 64)

    expected = Counter(
        (n, *token) for n, text, _ in rows for token in enumerate(encode(text))
    )
    assert expected == Counter(
        (piece.doc_id, *token)
        for piece in pieces
        for token in enumerate(np.frombuffer(piece.ids, "<u4"), piece.start)
    )
    sequences = sorted(packing.assemble_sequences(packed_df, 64).collect())
    stream = b"".join(piece.ids for piece in pieces)
    assert b"".join(row.ids for row in sequences) == stream.ljust(
        len(sequences) * 256, b"\0"
    )


def test_handles_empty_input(spark):
    assert pack(table(spark, [], SCHEMA)).isEmpty()


def test_job_packs_every_sample_token_exactly_once(spark):
    data_dir = sample_dir("sf0.001")
    encode = make_encoder()
    ids_by_doc = {
        row["doc_id"]: encode(row["text"]) for row in read_rows(data_dir, "documents")
    }
    pieces = jobs.packed_pieces(spark, data_dir).collect()
    packed_counts = defaultdict(int)
    assert_gapless_and_full(pieces, 2048)
    for doc_id, start, length, checksum, doc_tokens, *_ in sorted(pieces):
        assert (start, doc_tokens) == (packed_counts[doc_id], len(ids_by_doc[doc_id]))
        assert checksum == zlib.crc32(ids_by_doc[doc_id][start : start + length])
        packed_counts[doc_id] += length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
