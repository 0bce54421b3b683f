"""Corpus operator helpers for batching texts, shuffling arrays and materializing results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from tablewash.llm.arrays import slice_by_size, run_offsets
from tablewash.session import setting
from tablewash.workspace import materialize

# Bytes of text that a task processes at a time, sized so that its arrays fit in the CPU cache.
CHUNK_TARGET_BYTES = 256 * 1024

# Bytes of text whose records are packed together for a shuffle. Larger values produce fewer rows.
_PACKED_BATCH_BYTES = 2 * 1024 * 1024

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Records = Mapping[str, np.ndarray]


def sanitize_text(col_name: str = "text") -> Column:
    """Cast a column to string, convert nulls to empty strings and replace invalid UTF-8."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def store(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``df`` in the shared directory and clean up its shuffle files.

    Arrow batches are kept small during the write because the JVM and the Python worker both hold
    several copies of each batch.
    """
    spark = df.sparkSession
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"), setting(
        spark, _ARROW_BATCH_BYTES_CONF, "4m"
    ):
        return materialize(df, compression)


def iter_text_chunks(
    texts: pa.Array, target_bytes: int = CHUNK_TARGET_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``target_bytes`` each, including a small per-row overhead."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + 16, target_bytes
    )


def apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, in chunks of whole texts.

    All other columns stay in the JVM.
    """

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_text_chunks(texts)]
        )

    # Mark the UDF nondeterministic so the optimizer won't duplicate it in a filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()(sanitize_text())


def shuffle_records(
    df: DataFrame,
    map_func: Callable[[pa.RecordBatch], Iterable[tuple[np.ndarray, Records]]],
    reduce_func: Callable[[Records], Records],
    field_types: Mapping[str, type],
    num_buckets: int,
    schema: str,
) -> DataFrame:
    """Shuffle small records into buckets without the overhead of one Spark row per record.

    ``df`` must have ``doc_id`` and ``text``. ``map_func`` converts each chunk of it into records
    matching ``field_types``, each with a 64-bit partitioning hash. A chunk's records are shuffled
    as one row of packed arrays per bucket. ``reduce_func`` receives all records in a bucket.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"], _PACKED_BATCH_BYTES):
                for partition_hashes, records in map_func(batch[chunk]):
                    yield _pack_records(
                        partition_hashes, records, field_types, num_buckets
                    )

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = {name: bytearray() for name in field_types}
        for batch in batches:
            for name in field_types:
                buffers[name] += b"".join(batch[name].to_pylist())
        records = {
            name: np.frombuffer(buffers[name], dtype)
            for name, dtype in field_types.items()
        }
        yield pa.record_batch(dict(reduce_func(records)))

    # Sort so that a retried task produces the same chunks. Otherwise a record could move to a
    # different bucket after some buckets have already been read.
    df = df.sortWithinPartitions("doc_id", "text")
    packed_df = df.mapInArrow(
        map_partition, "bucket int, " + ", ".join(f"{n} binary" for n in field_types)
    )
    return packed_df.repartitionById(num_buckets, "bucket").mapInArrow(
        reduce_partition, schema
    )


def _pack_records(
    partition_hashes: np.ndarray,
    records: Records,
    field_types: Mapping[str, type],
    num_buckets: int,
) -> pa.RecordBatch:
    # Downcast to the narrowest dtype so that NumPy can use radix sort.
    bucket_ids = (((partition_hashes >> 32) * num_buckets) >> 32).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order]
    offsets = run_offsets(bucket_ids)
    columns = {"bucket": bucket_ids[offsets[:-1]].astype(np.int32)}
    for name, dtype in field_types.items():
        columns[name] = segments_to_binary(
            records[name].astype(dtype, copy=False)[order], offsets
        )
    return pa.record_batch(columns)


def segments_to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert array segments to an Arrow binary array without copying the values."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
