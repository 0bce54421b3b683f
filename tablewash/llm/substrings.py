"""Cross-document substring deduplication using fixed-size blocks as anchors.

If documents are split into non-overlapping blocks of half of ``min_words``, any duplicate span of
``min_words`` words contains a complete block of the earlier copy. The algorithm has two stages:

1. *Anchor.* Index only those blocks, and probe the index with every sliding window of the same
   length. A probe is a four-byte hash and a document id, which keeps this shuffle small.
2. *Extend.* In both documents, expand each hit to the windows of ``min_words`` words around it.
   Matching windows merge into the maximal exact duplicate span. Windows are grouped by hash rather
   than compared pairwise, so the cost is linear in the number of documents sharing a block, and
   every earlier copy is still considered.

Duplicate windows within a task's batch are resolved map-side, so no window becomes a hot key.
Words are compared by hash, with a false positive probability of about 1e-13 per window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    crc32,
    get,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from tablewash.functions.basics import column
from tablewash.llm.arrays import combine_hashes, mix64, lengths_to_offsets
from tablewash.llm.execution import Records, shuffle_records, store
from tablewash.llm.words import WHITESPACE_DELIMITED, SPACE, split_words
from tablewash.workspace import release

_PROBE, _BLOCK, _SHARED = range(3)
_ANCHOR_FIELDS = {"kind": np.uint8, "tag": np.int32, "doc_id": np.int64}
_WINDOW_FIELDS = {
    "settled": np.bool_,
    "window": np.uint64,
    "doc_id": np.int64,
    "text_crc32": np.uint32,
    "start": np.int32,
}


def find_repeated_spans(
    docs: DataFrame, min_words: int = 50, bucket_bytes: int = 16 * 1024 * 1024
) -> DataFrame:
    """Find each document's maximal spans that duplicate text from a smaller ``doc_id``.

    A word is a duplicate if it is part of ``min_words`` consecutive words that also occur in a
    document with a smaller id. Words are split on ASCII whitespace and compared without
    normalization. Each document with duplicates produces a row of ``doc_id``, ``text_crc32`` and
    ``spans``, a list of word ranges ``[start, end)``. Each task matches the windows for about
    ``bucket_bytes`` of text.

    Duplicates within a document, or between rows with the same ``doc_id``, are ignored; the
    checksum distinguishes such rows. Rows with a null id or text are skipped.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string")).dropna()
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_buckets = math.ceil(total_bytes / bucket_bytes)

    map_fn = partial(_emit_blocks_and_probes, min_words=min_words)
    hits = shuffle_records(
        texts, map_fn, _match_probes, _ANCHOR_FIELDS, n_buckets, "doc_id long, tag int"
    )
    anchors = store(hits.groupBy("doc_id").agg(collect_set("tag").alias("tags")))

    # Anchors and spans grow with the corpus. A shuffle hash join avoids sorting the texts.
    anchored = texts.join(anchors.hint("shuffle_hash"), "doc_id")
    starts = shuffle_records(
        anchored.withColumn("text_crc32", crc32("text")),
        partial(_expand_anchors, min_words=min_words),
        _find_duplicate_windows,
        _WINDOW_FIELDS,
        n_buckets,
        "doc_id long, text_crc32 long, start int",
    )
    starts = starts.groupBy("doc_id", "text_crc32").agg(
        sort_array(collect_list("start")).alias("starts")
    )
    spans = store(
        starts.select("doc_id", "text_crc32", _merge_windows(col("starts"), min_words))
    )
    release(anchors)
    return spans


def remove_spans(
    docs: DataFrame, spans: DataFrame, count_col: str | None = None
) -> DataFrame:
    """Remove the words covered by ``spans`` from ``text``, keeping every row of ``docs``.

    Each word is removed with its trailing whitespace. Everything else, including null text, is
    unchanged. If given, ``count_col`` is set to the number of words removed.
    """
    keyed = docs.select(
        struct(*map(column, docs.columns)).alias("row"),
        col("doc_id").cast("long"),
        crc32("text").alias("text_crc32"),
    )
    text = col("row.text")
    doc_spans = col("spans")
    # Mark the UDF nondeterministic so the optimizer doesn't duplicate it in a filter on its result.
    strip_udf = arrow_udf(_strip_spans, "binary").asNondeterministic()
    stripped = strip_udf(when(doc_spans.isNotNull(), text), doc_spans)
    row = col("row").withField("text", coalesce(stripped.cast("string"), text))
    if count_col:
        n_removed = aggregate(
            doc_spans, lit(0), lambda acc, span: acc + span.end - span.start
        )
        row = row.withField(count_col, coalesce(n_removed, lit(0)).cast("long"))
    joined = keyed.join(spans.hint("shuffle_hash"), ["doc_id", "text_crc32"], "left")
    return joined.select(row.alias("row")).select("row.*")


def _anchor_block_size(min_words: int) -> int:
    """Return the largest block size such that every ``min_words`` window contains a full block."""
    return (min_words + 1) // 2


def _emit_blocks_and_probes(
    batch: pa.RecordBatch, min_words: int
) -> Iterator[tuple[np.ndarray, Records]]:
    """Emit distinct blocks with their minimum ``doc_id`` and distinct probes with their maximum."""
    block_size = _anchor_block_size(min_words)
    ngrams = split_words(batch["text"]).grams(block_size, min_words)
    ids = batch["doc_id"].to_numpy()[ngrams.rows]

    def make_records(kind: int, hashes: np.ndarray, doc_ids: np.ndarray) -> Records:
        return {
            "kind": np.full(len(hashes), kind, np.uint8),
            "tag": hashes,
            "doc_id": doc_ids,
        }

    aligned = np.flatnonzero(ngrams.positions % block_size == 0)
    codes, blocks = pd.factorize(ngrams.hashes[aligned])
    yield blocks, make_records(
        _BLOCK,
        blocks,
        _min_or_max_by_group(np.minimum, codes, len(blocks), ids[aligned]),
    )

    codes, probes = pd.factorize(ngrams.hashes)
    max_ids = _min_or_max_by_group(np.maximum, codes, len(probes), ids)
    yield probes, make_records(_PROBE, probes, max_ids)

    # Other documents with the same probe are already known matches, so they skip the index lookup.
    shared = np.flatnonzero(ids < max_ids[codes])
    yield mix64(ids[shared].view(np.uint64)), make_records(
        _SHARED, ngrams.hashes[shared], ids[shared]
    )


def _match_probes(records: Records) -> Records:
    """Match probes to blocks from earlier documents and return both sides of each match."""
    kinds = records["kind"]
    tags = records["tag"]
    ids = records["doc_id"]
    codes, block_tags = pd.factorize(tags[kinds == _BLOCK])
    min_ids = _min_or_max_by_group(
        np.minimum, codes, len(block_tags), ids[kinds == _BLOCK]
    )
    block_idx = pd.Index(block_tags).get_indexer(tags)
    hits = np.flatnonzero((block_idx >= 0) & (kinds == _PROBE))
    hits = hits[ids[hits] > min_ids[block_idx[hits]]]
    probes = np.append(hits, np.flatnonzero(kinds == _SHARED))
    blocks = np.unique(block_idx[hits])
    return {
        "doc_id": np.append(ids[probes], min_ids[blocks]),
        "tag": np.append(tags[probes], block_tags[blocks]),
    }


def _expand_anchors(
    batch: pa.RecordBatch, min_words: int
) -> Iterator[tuple[np.ndarray, Records]]:
    """Emit the candidate windows of ``min_words`` words around each anchor."""
    block_size = _anchor_block_size(min_words)
    words = split_words(batch["text"])
    ngrams = words.grams(block_size, min_words)
    tags = batch["tags"].flatten().to_numpy().view(np.uint32)
    anchor_keys = batch["tags"].value_parent_indices().to_numpy() << 32 | tags
    is_anchor = pd.Index(ngrams.rows << 32 | ngrams.hashes.astype(np.uint32)).isin(
        anchor_keys
    )

    anchors_before = lengths_to_offsets(is_anchor)
    starts = np.flatnonzero(ngrams.positions + min_words <= words.counts[ngrams.rows])
    starts = starts[anchors_before[starts + block_size] > anchors_before[starts]]
    left = ngrams.hashes[starts]
    right = ngrams.hashes[starts + min_words - block_size]
    window_hashes = combine_hashes(left, right)
    rows = ngrams.rows[starts]
    ids = batch["doc_id"].to_numpy()[rows]

    records = {
        "settled": _is_later_occurrence(window_hashes, ids),
        "window": window_hashes,
        "doc_id": ids,
        "text_crc32": batch["text_crc32"].to_numpy()[rows],
        "start": ngrams.positions[starts],
    }
    yield mix64(
        np.where(records["settled"], ids.view(np.uint64), combine_hashes(right, left))
    ), records


def _find_duplicate_windows(records: Records) -> Records:
    """Return the windows that also occur in an earlier document."""
    is_duplicate = records["settled"] | _is_later_occurrence(
        records["window"], records["doc_id"]
    )
    return {
        "doc_id": records["doc_id"][is_duplicate],
        "text_crc32": records["text_crc32"][is_duplicate].astype(np.int64),
        "start": records["start"][is_duplicate],
    }


def _is_later_occurrence(window_hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    codes, uniques = pd.factorize(window_hashes)
    return ids > _min_or_max_by_group(np.minimum, codes, len(uniques), ids)[codes]


def _min_or_max_by_group(
    ufunc: np.ufunc, codes: np.ndarray, n_groups: int, values: np.ndarray
) -> np.ndarray:
    """Return each group's minimum or maximum value, depending on ``ufunc``."""
    result = np.empty(n_groups, values.dtype)
    result[codes] = values
    ufunc.at(result, codes, values)
    return result


def _merge_windows(starts: Column, width: int) -> Column:
    """Merge overlapping or adjacent windows into spans. ``starts`` must be sorted."""
    first_starts = F.filter(
        starts, lambda pos, i: (i == 0) | (pos > get(starts, i - 1) + width)
    )
    last_starts = F.filter(
        starts,
        lambda pos, i: (i == size(starts) - 1) | (get(starts, i + 1) > pos + width),
    )
    return zip_with(
        first_starts,
        last_starts,
        lambda a, b: struct(a.alias("start"), (b + width).alias("end")),
    ).alias("spans")


def _strip_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_ranges(text: bytes, ranges: list[dict]) -> bytes:
        in_word = (
            np.frombuffer(b" " + text.translate(WHITESPACE_DELIMITED), np.uint8)
            != SPACE
        )
        word_starts = np.append(np.flatnonzero(in_word[1:] > in_word[:-1]), len(text))
        bounds = [
            0,
            *(word_starts[idx] for span in ranges for idx in span.values()),
            len(text),
        ]
        return b"".join(
            text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
        )

    rows = zip(texts.cast(pa.binary()), spans.to_pylist(), strict=True)
    return pa.array(
        [ranges and remove_ranges(text.as_py(), ranges) for text, ranges in rows],
        pa.binary(),
    )
