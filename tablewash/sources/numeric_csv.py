"""Readers for large, unquoted numeric CSV files. Both split files of any size across tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    format_string,
    get,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    raise_error,
    size,
    split,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tablewash.functions.basics import all_true, column
from tablewash.functions.casts import is_castable
from tablewash.sources.files import Delivery, RawFiles, recursive_reader, with_positions

# Fast path for numbers too short to overflow their type. This covers nearly every line.
_SIMPLE_NUMBER_PATTERNS = {"bigint": r"-?\d{1,18}", "double": r"-?\d{1,18}(?:\.\d+)?"}

# NaN and infinity literals emitted by CSV writers.
_NON_FINITE = r"(?i)\A(?:nan|[+-]?inf(?:inity)?)\z"


def scan_csv_typed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_range: tuple[str, str] | None = None,
) -> DataFrame:
    """Read the files under ``path`` in one pass, failing on a header mismatch or invalid value.

    Values are validated as in ``scan_csv_numeric``, except that NaN and infinities are accepted so
    that data is copied unchanged. Header matching follows the session's case sensitivity.
    ``file_range`` holds the IDs of the first and last files to read.
    """

    def cast_field(field: StructField) -> Column:
        raw = column(field.name)
        dtype = field.dataType.simpleString()
        value = raw.try_cast(dtype)
        # Skip the regex check for numbers that round-trip to the same string, as nearly all do.
        round_trips = (
            value.cast("string").eqNullSafe(raw)
            if dtype in _SIMPLE_NUMBER_PATTERNS
            else raw.isNull()
        )
        is_valid = (
            round_trips
            | is_castable(raw, dtype)
            | (raw.rlike(_NON_FINITE) & (dtype == "double"))
        )
        message = format_string(f"%s: '%s' is no {dtype}", "_metadata.file_name", raw)
        return when(is_valid, value).otherwise(raise_error(message)).alias(field.name)

    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    raw_df = recursive_reader(spark).csv(
        path, string_schema, header=True, enforceSchema=False, mode="FAILFAST", quote=""
    )
    if file_range:
        raw_df = raw_df.filter(col("_metadata.file_path").between(*file_range))
    return raw_df.select(*map(cast_field, schema))


def scan_csv_numeric(
    files: RawFiles, schema: StructType, numbered: bool = False
) -> Delivery:
    """Read ``file_id`` and the schema's bigint and double columns, rejecting malformed files.

    Lines end in LF or CRLF, and empty lines are skipped. The first line must match the header
    exactly. In the remaining lines, each field must be empty (read as null) or a valid number.
    Otherwise the file is rejected, so invalid values are never coerced to null. If ``numbered``,
    each record also has ``pos``, its zero-based position after the header.
    """
    header = ",".join(schema.names)
    dtypes = [field.dataType.simpleString() for field in schema]
    line = col("line")
    without_cr = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    lines = files.lines().filter(~line.isin("", "\r")).withColumn("line", without_cr)

    fields = col("fields")
    is_simple = line.rlike(
        r"\A"
        + ",".join(f"(?:{_SIMPLE_NUMBER_PATTERNS[dtype]})?" for dtype in dtypes)
        + r"\z"
    )
    matches_schema = when(
        size(fields) == len(dtypes),
        all_true(
            (fields[i] == "") | is_castable(fields[i], dtype)
            for i, dtype in enumerate(dtypes)
        ),
    ).otherwise(False)
    values = [
        nullif(get(fields, index), lit("")).try_cast(field.dataType).alias(field.name)
        for index, field in enumerate(schema)
    ]
    parsed_df = lines.withColumn("fields", split(line, ",")).select(
        "file_id",
        "block",
        monotonically_increasing_id().alias("serial"),
        (line == header).alias("is_header"),
        (is_simple | matches_schema).alias("is_record"),
        struct(*values).alias("record"),
    )

    def to_records(df: DataFrame) -> DataFrame:
        records = df.filter("is_record")
        if numbered:
            return with_positions(records).select("file_id", "pos", "record.*")
        return records.select("file_id", "record.*")

    return Delivery(files, parsed_df, _findings, to_records, needs_header=True)


def _findings(lines: DataFrame) -> DataFrame:
    blocks = lines.groupBy("file_id", "block").agg(
        min_by("is_header", "serial").alias("opens_with_header"),
        count("*").alias("n_lines"),
        count_if("is_record").alias("n_records"),
    )
    n_bad = F.sum("n_lines") - F.sum("n_records") - 1
    return blocks.groupBy("file_id").agg(
        min_by("opens_with_header", "block").alias("header_ok"),
        when(n_bad > 0, format_string("%d line(s) break the schema", n_bad)).alias(
            "fault"
        ),
        F.sum("n_records").alias("n_records"),
    )
