"""Tests for shard sizes, source mixtures and output files."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tablewash.llm import jobs
from tablewash.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import table
from tests.support import assert_same_rows, write_tables

SCHEMA = "doc_id long, source string"


@pytest.fixture
def rows():
    sources = random.Random(1).choices(["hot", None, "a", "b"], [20, 8, 3, 1], k=3000)
    singleton_rows = [(5000 + n, f"lone {n}") for n in range(3)]
    return [
        *enumerate(sources),
        *singleton_rows,
        (None, "a"),
        (None, "a"),
        (0, sources[0]),
    ]


def test_shards_are_balanced_and_stratified_by_source(spark, rows):
    docs = table(spark, rows, SCHEMA)
    sharded_df = assign_shards(docs.selectExpr("*", "'old' AS Shard"), 7)
    assert sharded_df.columns == [*docs.columns, "shard", "slot"]
    assignments = sharded_df.select("doc_id", "source", "shard", "slot").collect()
    assert_same_rows([row[:2] for row in assignments], rows)

    sizes = Counter(row.shard for row in assignments)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted(row[2:] for row in assignments) == [
        (s, n) for s in range(7) for n in range(sizes[s])
    ]
    counts = Counter((row.source, row.shard) for row in assignments)
    for source, total in Counter(source for _, source in rows).items():
        assert all(abs(counts[source, shard] - total / 7) < 3 for shard in range(7))


def test_assignment_depends_on_seed_not_partitioning(spark, rows):
    docs = table(spark, rows, SCHEMA).select("doc_id", "source")
    assignments = assign_shards(docs, 4).collect()
    assert_same_rows(assign_shards(docs.repartition(5), 4), assignments)
    assert len(set(assign_shards(docs, 4, seed=1).collect()) & set(assignments)) < 30


def test_shard_files_are_sorted_by_slot(spark, rows, tmp_path):
    write_shards(assign_shards(table(spark, rows, SCHEMA), 2), str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(len(rows) // 2))


@pytest.mark.parametrize(
    "texts", [[], [None, "", "é" * 500_000]], ids=["empty", "few rows"]
)
def test_manifest_with_fewer_documents_than_shards(spark, tmp_path, texts):
    docs = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    manifest = jobs.shard_manifest(spark, write_tables(tmp_path, documents=docs))
    payloads = [(text or "").encode() for text in texts]
    assert_same_rows(
        manifest.drop("shard", "source"),
        [
            (n, len(payload) + 1, zlib.crc32(payload), "rows", 0, None)
            for n, payload in enumerate(payloads)
        ],
    )
