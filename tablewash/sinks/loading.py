"""Table loads with post-write verification."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    concat,
    count_if,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tablewash.errors import LoadError, MissingInputError, RejectedFileError
from tablewash.functions.basics import quoted
from tablewash.operators.columns import rename_columns
from tablewash.operators.spreading import summarise_by_key
from tablewash.operators.windows import running_total
from tablewash.session import setting
from tablewash.sinks.folder import Batch, FolderTable
from tablewash.sinks.table import Table
from tablewash.sources.files import HIDDEN_FILE_MESSAGE, list_files
from tablewash.sources.numeric_csv import scan_csv_typed
from tablewash.workspace import materialize, release, shared_folder

# A restarted bulk load reprocesses at most this much input, or one file if that is larger.
CHUNK_BYTES = 1024**4

# The on-disk size of the same rows can vary by about this factor across writers and codecs.
_SIZE_SPREAD = 2


class LoadReport(NamedTuple):
    """The result of a load. ``outcome`` is 'created', 'appended' or 'replaced'."""

    table_name: str
    outcome: str
    written_rows: int
    stored_rows: int


class _Chunk(NamedTuple):
    """An inclusive range of files, with a digest of their paths, sizes and modification times."""

    first: str
    last: str
    digest: int


def write_append(df: DataFrame, table: Table) -> LoadReport:
    """Append rows to a table, creating it if needed. Raise if the schemas are incompatible."""
    existed = table.exists()
    initial_rows = table.count() if existed else 0
    written_rows = table.append(df)
    stored_rows = verify_load(table, initial_rows + written_rows)
    return LoadReport(
        table.name, "appended" if existed else "created", written_rows, stored_rows
    )


def write_replace_rows(df: DataFrame, table: Table) -> LoadReport:
    """Overwrite a table's rows, preserving its definition. Create the table if needed."""
    outcome = "replaced" if table.exists() else "created"
    written_rows = table.replace(df)
    return LoadReport(
        table.name, outcome, written_rows, verify_load(table, written_rows)
    )


def refresh_existing_tables(df: DataFrame, tables: Sequence[Table]) -> list[LoadReport]:
    """Overwrite externally defined tables, preserving each one's column order and types.

    Columns missing from ``df`` are filled with null. No table is modified until ``df`` has been
    validated against every schema and fully materialized.
    """
    for table in tables:
        table.fitted(df)
    materialized_df = materialize(df)
    reports = [
        write_replace_rows(table.fitted(materialized_df), table) for table in tables
    ]
    release(materialized_df)
    return reports


def bulk_load(
    path: str,
    schema: StructType,
    table: Table,
    renames: Mapping[str, str] | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    on_progress: Callable[[int], None] | None = None,
) -> LoadReport:
    """Overwrite a table from large CSV files, resuming an interrupted run if there is one.

    Files are staged in chunks, one parallel job each, and ``on_progress`` is called with the
    cumulative row count after each chunk. The table is modified only once all chunks are staged,
    so missing input, a hidden or empty file, a header that does not exactly match the schema or
    an invalid value leaves it intact. Completed chunks are reused only if no input file changed.
    """
    spark = table.spark
    outcome = "replaced" if table.exists() else "created"
    chunks = _plan_chunks(
        list_files(spark, path), len(",".join(schema.names)), chunk_bytes
    )
    if not chunks:
        raise MissingInputError(f"there are no files at {path}")
    load_id = hashlib.sha256(repr((chunks, schema, renames)).encode()).hexdigest()[:32]

    in_place = isinstance(table, FolderTable)
    if in_place:
        staging = table.staging(load_id)
    else:
        staging = FolderTable(spark, f"{shared_folder(spark)}/load-{load_id}")
    for batch_number, chunk in enumerate(chunks):
        chunk_df = scan_csv_typed(spark, path, schema, (chunk.first, chunk.last))
        with setting(spark, "spark.sql.caseSensitive", "true"):
            staging.append(
                rename_columns(chunk_df, renames or {}), Batch(load_id, batch_number)
            )
        if on_progress:
            on_progress(staging.rows_written())

    if in_place:
        table.adopt(staging)
    else:
        table.replace(staging.read())
    rows_read = staging.rows_written()
    return LoadReport(table.name, outcome, rows_read, verify_load(table, rows_read))


def verify_load(table: Table, expected_rows: int) -> int:
    """Return the target's row count. Raise ``LoadError`` if it differs from ``expected_rows``."""
    stored_rows = table.count()
    if stored_rows != expected_rows:
        raise LoadError(
            f"{table.name} holds {stored_rows} rows instead of {expected_rows}"
        )
    return stored_rows


def compare_rows(source: DataFrame, targets: Mapping[str, DataFrame]) -> DataFrame:
    """Reconcile each target with the source row by row, taking duplicates into account.

    Return one row per ``target`` with ``expected_rows``, ``stored_rows``, ``missing_rows``,
    ``surplus_rows`` and ``ok``. The source and all targets share a single shuffle, with the
    partition count sized to the data. If all are stored tables of similar size, that count is
    estimated from the source alone, so each target is read only once.
    """
    union_df = source.withColumn("_side", lit(0))
    for side, target in enumerate(targets.values(), start=1):
        union_df = union_df.unionByName(target.withColumn("_side", lit(side)))
    counts = [count_if(col("_side") == side) for side in range(len(targets) + 1)]

    def count_occurrences(df: DataFrame) -> DataFrame:
        return df.groupBy(*map(quoted, source.columns)).agg(
            array(*counts).alias("_counts")
        )

    def sum_positive(expr: str, alias: str) -> Column:
        return F.expr(f"coalesce(sum(greatest({expr}, 0)), 0) AS {alias}")

    target_metrics = [
        struct(
            lit(name).alias("target"),
            sum_positive("_counts[0]", "expected_rows"),
            sum_positive(f"_counts[{side}]", "stored_rows"),
            sum_positive(f"_counts[0] - _counts[{side}]", "missing_rows"),
            sum_positive(f"_counts[{side}] - _counts[0]", "surplus_rows"),
        )
        for side, name in enumerate(targets, start=1)
    ]
    sizes = [_stored_bytes(df) for df in (source, *targets.values())]
    sizing_df, scale = union_df, 1.0
    if all(sizes) and max(sizes) <= _SIZE_SPREAD * min(sizes):
        # A larger target may have more rows, but a smaller one may just be better compressed.
        sizing_df = union_df.filter("_side = 0")
        scale = sum(max(n / sizes[0], 1) for n in sizes)
    counts_df = summarise_by_key(
        union_df, source.columns, count_occurrences, sizing_df, scale
    )
    report_df = counts_df.agg(array(*target_metrics).alias("lines")).select(
        inline("lines")
    )
    return report_df.withColumn("ok", F.expr("missing_rows = 0 AND surplus_rows = 0"))


def _stored_bytes(df: DataFrame) -> int | None:
    """Return the size from plan statistics if ``df`` is a plain scan of known size, else None."""
    plan = df._jdf.queryExecution().optimizedPlan()
    size = plan.stats().sizeInBytes()
    return (
        size
        if plan.children().isEmpty() and size < plan.conf().defaultSizeInBytes()
        else None
    )


def _plan_chunks(
    listing: DataFrame, header_bytes: int, chunk_bytes: int
) -> list[_Chunk]:
    """Group consecutive files into chunks of about ``chunk_bytes``. Raise on unloadable files."""
    size = col("n_bytes")
    error = when(size.isNull(), HIDDEN_FILE_MESSAGE).when(
        size < header_bytes, "the header is missing"
    )
    offsets_df = running_total(listing, [], ["file_id"], size, "through")
    chunks_df = offsets_df.groupBy(
        F.expr(f"(through - n_bytes) DIV {max(chunk_bytes, 1)}")
    ).agg(
        F.min(concat("file_name", lit(": "), error)).alias("fault"),
        F.min("file_id").alias("first"),
        F.max("file_id").alias("last"),
        bit_xor(xxhash64("file_id", size, "modified")).alias("digest"),
    )
    chunks = chunks_df.collect()
    if errors := [chunk.fault for chunk in chunks if chunk.fault]:
        raise RejectedFileError(min(errors))
    return sorted(_Chunk(chunk.first, chunk.last, chunk.digest) for chunk in chunks)
