"""Read, validate and preview the raw files of the three film sources."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, map_keys, sort_array, struct, to_json

from tablewash.errors import TablewashError
from tablewash.functions import cells
from tablewash.operators.columns import rename_columns
from tablewash.operators.picking import preview
from tablewash.operators.records import RECORD
from tablewash.operators.unions import labelled_union
from tablewash.plans.fields import CATALOGUE_COLUMNS, RATING_FILE_SCHEMA, RATING_RENAMES
from tablewash.session import run_concurrently
from tablewash.sinks.loading import write_replace_rows
from tablewash.sinks.targets import Target, open_table
from tablewash.sources.files import Delivery, RawFiles, files_in_folder, files_in_table
from tablewash.sources.json_files import scan_json_records
from tablewash.sources.numeric_csv import scan_csv_numeric
from tablewash.sources.quoted_csv import scan_csv_raw
from tablewash.sources.tables import load_for_parsing

READERS = {
    "wiki": scan_json_records,
    "metadata": partial(scan_csv_raw, header=CATALOGUE_COLUMNS),
    "ratings": partial(scan_csv_numeric, schema=RATING_FILE_SCHEMA),
}

# The archive table for each source, with one row per file.
ARCHIVE_TABLES = {
    "wiki": "wiki_files",
    "metadata": "metadata_files",
    "ratings": "rating_files",
}


def folder_delivery(spark: SparkSession, path: str, source: str) -> Delivery:
    """Scan the files of a source ('wiki', 'metadata' or 'ratings') at ``path``."""
    return READERS[source](files_in_folder(spark, path))


def load_archived_delivery(spark: SparkSession, data_dir: str, source: str) -> Delivery:
    """Scan the files stored in a source's archive table."""
    return READERS[source](_load_archived_files(spark, data_dir, source))


def preview_files(files: RawFiles, source: str, n: int, seed: int) -> DataFrame:
    """Return a ``preview`` of a source's valid files, with each ``record`` serialized as JSON."""
    if source == "ratings":
        records = rename_columns(
            READERS[source](files, numbered=True).records(), RATING_RENAMES
        )
    else:
        records = READERS[source](files).records()
    data_columns = [name for name in records.columns if name not in ("file_id", "pos")]
    record = col(RECORD) if source == "wiki" else struct(*data_columns)
    preview_df = preview(records, ["file_id", "pos"], n, seed)
    record_json = to_json(record, {"ignoreNullFields": "false"})
    return preview_df.withColumn("record", record_json).drop(*data_columns)


def read_wiki_files(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Return the file ID, position, sorted keys and title of each JSON record at ``path``."""
    return (
        folder_delivery(spark, path, "wiki")
        .records(strict)
        .select(
            "file_id",
            "pos",
            sort_array(map_keys(RECORD)).alias("field_names"),
            cells.string(col(RECORD)["title"]).alias("title"),
        )
    )


def read_metadata_files(
    spark: SparkSession, path: str, strict: bool = False
) -> DataFrame:
    """Read the catalogue files at ``path`` as 21 string columns plus file ID and position."""
    return folder_delivery(spark, path, "metadata").records(strict)


def read_rating_files(
    spark: SparkSession, path: str, strict: bool = False
) -> DataFrame:
    """Read the ratings files at ``path`` as typed rows, each with its file ID."""
    return rename_columns(
        folder_delivery(spark, path, "ratings").records(strict), RATING_RENAMES
    )


def validate_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every archived file before a load and report its status and record count."""
    reports = {
        source: load_archived_delivery(spark, data_dir, source).report
        for source in READERS
    }
    return labelled_union(reports, "source")


def preview_sources(
    spark: SparkSession,
    data_dir: str,
    target: Target | None = None,
    sources: Sequence[str] = tuple(READERS),
    n: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Return the size and the first and last ``n`` records of each archived source, in file order.

    Also writes a random sample of ``n`` records per source to ``source_samples``. The sample is
    deterministic for a given seed. Rejected files are skipped.
    """
    if not sources or not set(sources) <= set(READERS):
        raise TablewashError(f"choose sources among {', '.join(READERS)}")

    def preview_source(source: str) -> DataFrame:
        return preview_files(
            _load_archived_files(spark, data_dir, source), source, n, seed
        )

    previews = run_concurrently(
        spark, [partial(preview_source, source) for source in sources]
    )
    preview_df = labelled_union(dict(zip(sources, previews, strict=True)), "source")
    sample_df = preview_df.filter("side = 'sample'").select(
        "source", "file_id", "pos", "record"
    )
    write_replace_rows(sample_df, open_table(spark, target, "source_samples"))
    return preview_df.filter("side != 'sample'")


def _load_archived_files(spark: SparkSession, data_dir: str, source: str) -> RawFiles:
    return files_in_table(
        load_for_parsing(spark, data_dir, ARCHIVE_TABLES[source], "file_id")
    )


JOBS = (validate_source_files, preview_sources)
