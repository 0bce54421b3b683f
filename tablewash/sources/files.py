"""Raw text file ingestion, where each file is accepted or rejected as a whole.

Every read method strips a leading byte order mark (BOM).
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    unix_millis,
    url_decode,
    when,
)

from tablewash.errors import MissingInputError, RejectedFileError
from tablewash.file_system import FileSystem, input_files
from tablewash.workspace import materialize

log = logging.getLogger(__name__)

# A file up to this size is parsed by one task. Larger ones are split where their format allows.
WHOLE_FILE_BYTES = 32 * 1024 * 1024

HIDDEN_FILE_MESSAGE = "Spark passes over names that start with '_' or '.'; rename it"

# Paths that Spark's readers ignore, and the subset known to be metadata rather than data.
_HIDDEN_PATH_PATTERN = r"(?:\A|/)(?:\.|_[^/=]*(?:/|\z))|\._COPYING_\z"
_METADATA_FILE_PATTERN = (
    r"/(?:_SUCCESS|_(?:started|committed)_\d+|\.DS_Store|\.[^/]*\.crc)\z"
)


@dataclass(frozen=True)
class RawFiles:
    """Three views of the same files, each with ``file_id``, ``file_name`` and ``n_bytes``.

    ``file_id`` is unique and defines the file order. ``listing`` has one row per file, including
    empty files; ``n_bytes`` is null if Spark cannot read the file. ``bodies()`` adds the full text
    as ``body``. ``lines()`` has one row per LF-delimited ``line``, grouped into ordered
    ``block``s whose rows are in file order.
    """

    listing: DataFrame
    bodies: Callable[[], DataFrame]
    lines: Callable[[], DataFrame]

    def has_any(self, condition: Column) -> bool:
        """Return whether any file in the listing matches a condition on its name and size."""
        return not self.listing.filter(condition).isEmpty()


def recursive_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader with recursive file lookup enabled."""
    return spark.read.option("recursiveFileLookup", True)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return a recursive ``listing`` of the files at ``path``, with their ``modified`` times.

    The path may be a folder, a file or a glob. Raise if it does not exist.
    """
    scan_df = recursive_reader(spark).format("binaryFile").load(path)
    sizes_df = scan_df.select(
        col("_metadata.file_path").alias("file_id"),
        "length",
        unix_millis("modificationTime").alias("modified"),
    )
    # Scans skip empty files, so take the paths from Spark's file index instead.
    file_id = regexp_replace("path", r"^(\w+):///", "$1:/").alias("file_id")
    visible_df = (
        input_files(scan_df)
        .select(file_id)
        .join(sizes_df, "file_id", "left")
        .select(
            "file_id",
            _decode_file_name(substring_index("file_id", "/", -1)),
            coalesce("length", lit(0)).alias("n_bytes"),
            "modified",
        )
    )
    leaves_df = FileSystem(spark, path).leaves(path)
    hidden_df = leaves_df.filter(
        col("tail").rlike(_HIDDEN_PATH_PATTERN)
        & ~col("path").rlike(_METADATA_FILE_PATTERN)
    )
    hidden_df = hidden_df.selectExpr("path AS file_id", "tail AS file_name")
    return visible_df.unionByName(hidden_df, allowMissingColumns=True)


def files_in_folder(spark: SparkSession, path: str) -> RawFiles:
    """Return the files from ``list_files``, with the path as ``file_id``. Raise if none exist."""
    listing = materialize(list_files(spark, path))
    if listing.isEmpty():
        raise MissingInputError(f"there are no files at {path}")
    file_cols = [
        col("_metadata.file_path").alias("file_id"),
        _decode_file_name(col("_metadata.file_name")),
        col("_metadata.file_size").alias("n_bytes"),
    ]

    def read_bodies() -> DataFrame:
        text_df = recursive_reader(spark).text(path, wholetext=True)
        return text_df.select(*file_cols, _strip_bom(col("value")).alias("body"))

    def read_lines() -> DataFrame:
        # The line reader already strips the BOM.
        lines_df = recursive_reader(spark).text(path, lineSep="\n")
        block = col("_metadata.file_block_start").alias("block")
        return lines_df.select(*file_cols, block, col("value").alias("line"))

    return RawFiles(listing, read_bodies, read_lines)


def files_in_table(df: DataFrame, block_lines: int = 100_000) -> RawFiles:
    """Return the files archived as table rows with ``file_id``, ``file_name`` and ``body``."""
    file_cols = ["file_id", "file_name", "n_bytes"]
    bodies = df.withColumns(
        {
            "n_bytes": octet_length("body").cast("bigint"),
            "body": _strip_bom(col("body")),
        }
    ).select(*file_cols, "body")
    lines = bodies.select(
        *file_cols, posexplode(split("body", "\n")).alias("block", "line")
    )
    lines = lines.withColumn("block", floor(col("block") / block_lines))
    return RawFiles(bodies.select(*file_cols), lambda: bodies, lambda: lines)


class Delivery:
    """The parsed records and validation results for a batch of files.

    ``parsed_df`` holds the parsed rows of all files, valid or not, each with its ``file_id``.
    ``validate_files`` aggregates them into one row per file: ``file_id``, ``header_ok``, ``fault``
    and ``n_records``. ``to_records`` converts the parsed rows into the reader's output.
    """

    def __init__(
        self,
        files: RawFiles,
        parsed_df: DataFrame,
        validate_files: Callable[[DataFrame], DataFrame],
        to_records: Callable[[DataFrame], DataFrame],
        needs_header: bool,
    ) -> None:
        self._listing = files.listing
        self._scanned, self._is_stored = parsed_df, False
        self._findings = validate_files
        self._as_records = to_records
        self._needs_header = needs_header

    @property
    def report(self) -> DataFrame:
        """One row per file with its ``status``, ``n_records``, ``n_bytes`` and error ``detail``.

        The statuses, in order of precedence, are 'hidden', 'empty', 'bad_header', 'malformed', 'ok'.
        """
        is_hidden = col("n_bytes").isNull()
        is_empty = col("n_bytes") == 0
        bad_header = ~coalesce("header_ok", lit(not self._needs_header))
        error = col("fault")
        status = (
            when(is_hidden, "hidden")
            .when(is_empty, "empty")
            .when(bad_header, "bad_header")
        )
        status = status.when(error.isNotNull(), "malformed").otherwise("ok")
        detail = when(is_hidden, HIDDEN_FILE_MESSAGE).when(
            is_empty, "the file is empty"
        )
        return self._listing.join(
            self._findings(self._scanned), "file_id", "left"
        ).select(
            "file_id",
            "file_name",
            status.alias("status"),
            coalesce(when(status == "ok", col("n_records")), lit(0)).alias("n_records"),
            "n_bytes",
            detail.when(bad_header, "missing or wrong header")
            .otherwise(error)
            .alias("detail"),
        )

    @cached_property
    def rejected(self) -> DataFrame:
        """The rows of ``report`` whose status is not 'ok'. The first access validates all files."""
        return materialize(self.report.filter(col("status") != "ok"))

    def records(self, strict: bool = False) -> DataFrame:
        """Return the records from accepted files. Log any rejections, or raise if ``strict``.

        Files are parsed once, and the materialized result is used for both validation and output.
        """
        if not self._is_stored:
            self._scanned, self._is_stored = materialize(self._scanned), True
        n_rejected, first_error = self.rejected.selectExpr(
            "count(*)", "min_by(concat(file_name, ': ', detail), file_id)"
        ).first()
        records = self._as_records(self._scanned)
        if not n_rejected:
            return records
        message = f"{first_error} ({n_rejected} file(s) rejected in all)"
        if strict:
            raise RejectedFileError(message)
        log.warning(message)
        return records.join(self.rejected.select("file_id"), "file_id", "left_anti")


def with_positions(materialized_df: DataFrame) -> DataFrame:
    """Add ``pos``, each record's zero-based position in its file, without sorting the records.

    The ``serial`` values must be consecutive within each ``block`` of a file.
    """
    blocks = materialized_df.groupBy("file_id", "block").agg(
        count("*").alias("n_records"), F.max("serial").alias("last_serial")
    )
    last_pos = (
        F.sum("n_records").over(Window.partitionBy("file_id").orderBy("block")) - 1
    )
    offsets_df = blocks.select(
        "file_id", "block", (last_pos - col("last_serial")).alias("shift")
    )
    joined_df = materialized_df.join(materialize(offsets_df), ["file_id", "block"])
    return joined_df.withColumn("pos", expr("serial + shift")).drop("shift")


def _decode_file_name(encoded_name: Column) -> Column:
    return url_decode(replace(encoded_name, lit("+"), lit("%2B"))).alias("file_name")


def _strip_bom(body: Column) -> Column:
    return when(body.startswith("\N{BYTE ORDER MARK}"), substr(body, lit(2))).otherwise(
        body
    )
