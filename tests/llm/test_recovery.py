"""Tests that operators tolerate row reordering, task retries and executors without the package."""

from __future__ import annotations

import random
import subprocess
import sys

import numpy as np
import pytest
from pyspark import TaskContext, cloudpickle

from tablewash.llm import substrings
from tablewash.llm.execution import shuffle_records
from tablewash.llm.lsh_forest import ForestConfig, ForestPass
from tests.llm.corpora import random_text, table
from tests.support import assert_same_rows


@pytest.fixture
def docs(spark):
    rng = random.Random(1)
    passage = random_text(rng, 60)
    rows = [(n, f"{random_text(rng, n % 40)} {passage * (n % 2)}") for n in range(200)]
    return table(spark, rows).select("doc_id", "text")


def test_task_retries_do_not_change_spans(docs):
    def fail_once(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

    spans_df = substrings.find_repeated_spans(docs.mapInArrow(fail_once, docs.schema))
    assert spans_df.count() == 99
    assert_same_rows(spans_df, substrings.find_repeated_spans(docs).collect())


def test_batching_is_independent_of_row_order(docs, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})

    def emit_first_id(batch):
        yield np.zeros(1, np.uint64), {"id": batch["doc_id"].to_numpy()[:1]}

    def get_first_ids(df):
        return shuffle_records(df, emit_first_id, dict, {"id": np.int64}, 2, "id long")

    coalesced_df = docs.coalesce(1)
    assert_same_rows(
        get_first_ids(coalesced_df.orderBy("text").limit(200)),
        get_first_ids(coalesced_df).collect(),
    )


def test_task_code_unpickles_without_package_installed(tmp_path):
    serialized = cloudpickle.dumps(
        [ForestPass(ForestConfig(), 8, None).verify, substrings._expand_anchors]
    )
    script = "import sys, pickle; sys.modules['tablewash'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=serialized, cwd=tmp_path, check=True
    )
