"""Reader for CSV files with quoted multi-line fields. All fields are read as strings.

Spark's CSV source cannot split such files, and does not distinguish a record with too few fields
from one with too many or from an unclosed quote. This module uses regular expressions instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    format_string,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tablewash.functions.basics import quoted
from tablewash.operators.columns import with_pushdown_barrier
from tablewash.sources.files import WHOLE_FILE_BYTES, Delivery, RawFiles
from tablewash.workspace import materialize

# Strings that represent a missing value in exports from spreadsheets and DataFrame libraries.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)

# A quote opens a field only at its start; elsewhere it is a literal, as is a backslash. All
# quantifiers are possessive, which keeps matching linear and avoids stack overflow on long fields.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"\G(?:\r?\n)*+(?!\z)({_FIELD}(?:,{_FIELD})*+)"
_UNCLOSED_QUOTE = rf'\A(?:{_FIELD},)*+"{_INSIDE_QUOTES}\z'


def scan_csv_raw(
    files: RawFiles,
    header: Sequence[str],
    null_tokens: Sequence[str] = NULL_TOKENS,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> Delivery:
    """Read records as ``file_id``, ``pos`` (0-based, after the header) and one column per field.

    Lines end in LF or CRLF; the last may end in CR or have no terminator. Empty lines are skipped
    and short records are padded with nulls. A file is rejected if it lacks the header, has an
    unclosed quote or has a record with too many fields.
    """
    is_large_file = col("n_bytes") > whole_file_bytes
    raw_records = regexp_extract_all(concat("body", lit("\n")), lit(_RECORD), 1)
    small_files = files.bodies().filter(~is_large_file)
    records = small_files.select(
        "file_id", posexplode(raw_records).alias("number", "record")
    )
    if files.has_any(is_large_file):
        records = records.unionByName(
            _records_from_lines(files.lines().filter(is_large_file))
        )

    number = col("number")
    record = col("record")
    fields = col("fields")
    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    parse_error = when(record.rlike(_UNCLOSED_QUOTE), "a quote is left open").when(
        size(fields) > len(header),
        format_string("record %d has too many fields", number),
    )
    parsed = with_pushdown_barrier(
        records, "fields", transform(raw_fields, _unquote)
    ).select(
        "file_id",
        number,
        when(number == 0, fields == lit(list(header))).alias("header_ok"),
        parse_error.alias("fault"),
        transform(fields, lambda text: when(~text.isin(*null_tokens), text)).alias(
            "values"
        ),
    )

    def summarize_files(df: DataFrame) -> DataFrame:
        return df.groupBy("file_id").agg(
            F.max("header_ok").alias("header_ok"),
            F.min("fault").alias("fault"),
            (count("*") - 1).alias("n_records"),
        )

    def extract_records(df: DataFrame) -> DataFrame:
        return df.filter(number > 0).selectExpr(
            "file_id",
            "number - 1L AS pos",
            *(
                f"get(values, {index}) AS {quoted(name)}"
                for index, name in enumerate(header)
            ),
        )

    return Delivery(files, parsed, summarize_files, extract_records, needs_header=True)


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_INSIDE_QUOTES})"?(.*)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    unquoted = concat(unescaped, regexp_extract(field, pattern, 2))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _records_from_lines(lines: DataFrame) -> DataFrame:
    """Assemble the lines of large files into numbered records, processing blocks in parallel.

    Whether a block starts inside a quoted field depends on all preceding blocks. Each block is
    evaluated for both initial states, and one summary row per block then determines which applies.
    """
    line = col("line")
    # File splits can differ between scans, so materialize the blocks before aggregating them.
    lines = materialize(
        lines.select(
            "file_id",
            "block",
            monotonically_increasing_id().alias("serial"),
            line,
            line.rlike(_UNCLOSED_QUOTE).alias("open_if_out"),
            concat(lit('"'), line).rlike(_UNCLOSED_QUOTE).alias("open_if_in"),
        )
    )
    block_window = Window.partitionBy("file_id", "block").orderBy("serial")
    has_text = ~line.isin("", "\r")
    lines = _compose_quote_transitions(lines, block_window)
    blocks = materialize(_resolve_block_states(lines, has_text))

    is_quote_open = expr("if(starts_in, open_if_in, open_if_out)")
    ends_record = (~is_quote_open).cast("int")
    record_number = (
        col("ends_before") + F.sum(ends_record).over(block_window) - ends_record
    )
    text = when(is_quote_open, line).otherwise(regexp_replace(line, r"\r\z", ""))
    fragments = (
        lines.join(blocks, ["file_id", "block"])
        .filter(is_quote_open | has_text)
        .withColumns({"number": record_number, "text": text})
    )
    # An unterminated record may span most of its file, so replace its text with one quote character.
    fragment = when(
        col("number") < col("ends_in_file"), struct("block", "serial", "text")
    )
    record_text = array_join(sort_array(collect_list(fragment))["text"], "\n")
    record = when(count(fragment) > 0, record_text).otherwise('"').alias("record")
    return fragments.groupBy("file_id", "number").agg(record)


def _resolve_block_states(lines: DataFrame, has_text: Column) -> DataFrame:
    """Compute each block's initial quote state (``starts_in``) and record offset in its file."""
    file_window = Window.partitionBy("file_id").orderBy("block")
    blocks = lines.groupBy("file_id", "block").agg(
        max_by("open_if_out", "serial").alias("open_if_out"),
        max_by("open_if_in", "serial").alias("open_if_in"),
        count_if(has_text & ~col("open_if_out")).alias("ends_if_out"),
        count_if(has_text & ~col("open_if_in")).alias("ends_if_in"),
    )
    blocks = _compose_quote_transitions(blocks, file_window)
    blocks = blocks.withColumn(
        "starts_in", lag("open_if_out", default=False).over(file_window)
    )
    record_count = expr("if(starts_in, ends_if_in, ends_if_out)")
    record_offset = (F.sum(record_count).over(file_window) - record_count).alias(
        "ends_before"
    )
    total_records = (
        F.sum(record_count).over(Window.partitionBy("file_id")).alias("ends_in_file")
    )
    return blocks.select("file_id", "block", "starts_in", record_offset, total_records)


def _compose_quote_transitions(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose per-row quote state transitions cumulatively from the start of the window.

    A transition either resets the state to a constant, toggles it or leaves it unchanged. The
    result is the last reset value (or the initial state) with all subsequent toggles applied.
    """
    if_out = col("open_if_out")
    if_in = col("open_if_in")
    transitions = transitions.withColumn(
        "flipped", count_if(if_out & ~if_in).over(window) % 2 == 1
    )
    flipped = col("flipped")
    last_reset = last(when(if_out == if_in, if_out != flipped), ignorenulls=True).over(
        window
    )
    return transitions.withColumns(
        {
            "open_if_out": coalesce(last_reset, lit(False)) != flipped,
            "open_if_in": coalesce(last_reset, lit(True)) != flipped,
        }
    ).drop("flipped")
