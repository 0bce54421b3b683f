"""Reader for JSON files whose records have no fixed schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    every,
    lit,
    monotonically_increasing_id,
    posexplode,
    split,
    transform,
    when,
)

from tablewash.functions import cells
from tablewash.operators.records import allow_duplicate_json_keys
from tablewash.sources.files import WHOLE_FILE_BYTES, Delivery, RawFiles, with_positions

_PARSE_ERROR_MESSAGE = "invalid JSON, something other than an object, or a number or nesting beyond the limits"


def scan_json_records(
    files: RawFiles, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> Delivery:
    """Read records as ``file_id``, zero-based ``pos`` and ``rec``, the object as a map of cells.

    A ``.jsonl`` file has one object per non-blank line and may be of any size. Any other file must
    be a single array of objects that fits in one task's memory. A file is rejected if it contains
    invalid JSON or a non-object record, or exceeds the limits of Spark's parser: 1,000 digits per
    number and about 1,000 levels of nesting.
    """
    allow_duplicate_json_keys(files.listing.sparkSession)
    is_jsonl = col("file_name").endswith(".jsonl")
    should_split = is_jsonl & (col("n_bytes") > whole_file_bytes)
    parsed_df = _records_from_bodies(files.bodies().filter(~should_split), is_jsonl)
    if has_split_files := files.has_any(should_split):
        parsed_df = parsed_df.union(
            _records_from_lines(files.lines().filter(should_split))
        )

    def validate_files(df: DataFrame) -> DataFrame:
        return df.groupBy("file_id").agg(
            lit(True).alias("header_ok"),
            when(~every("is_object"), _PARSE_ERROR_MESSAGE).alias("fault"),
            count("*").alias("n_records"),
        )

    def to_records(df: DataFrame) -> DataFrame:
        indexed_df = (
            with_positions(df)
            if has_split_files
            else df.withColumnRenamed("serial", "pos")
        )
        return indexed_df.select("file_id", "pos", "rec")

    parsed_df = parsed_df.withColumn("is_object", col("rec").isNotNull())
    return Delivery(files, parsed_df, validate_files, to_records, needs_header=False)


def _has_content(line: Column) -> Column:
    return line.rlike(r"[^ \t\r]")


def _records_from_bodies(bodies: DataFrame, is_jsonl: Column) -> DataFrame:
    body = col("body")
    # A non-array file yields a single null record, which later fails the is_object check.
    elements = coalesce(cells.parse_objects(body), array(lit(None)))
    lines = transform(F.filter(split(body, "\n"), _has_content), cells.parse_object)
    records = posexplode(when(is_jsonl, lines).otherwise(elements)).alias(
        "serial", "rec"
    )
    return bodies.select("file_id", records).selectExpr(
        "file_id", "0L AS block", "bigint(serial) AS serial", "rec"
    )


def _records_from_lines(lines: DataFrame) -> DataFrame:
    line = col("line")
    return lines.filter(_has_content(line)).select(
        "file_id", "block", monotonically_increasing_id(), cells.parse_object(line)
    )
