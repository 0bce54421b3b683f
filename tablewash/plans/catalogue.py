"""Jobs for the film catalogue, a CSV export with all-string columns and some malformed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewash.operators import casting
from tablewash.operators.dedupe import dedupe_keep_first
from tablewash.operators.filters import filter_nulls, find_out_of_domain_rows
from tablewash.operators.normalize import to_flag
from tablewash.operators.picking import head_tail
from tablewash.operators.profiling import value_counts
from tablewash.operators.repair import rejoin_split_rows
from tablewash.plans.fields import (
    CATALOGUE_COLUMNS,
    CATALOGUE_REQUIRED,
    CATALOGUE_TYPES,
)
from tablewash.sinks.loading import write_replace_rows
from tablewash.sinks.targets import Target, open_table
from tablewash.sources.tables import load_in_order, load_table

ADULT_FLAGS = ("True", "False")


def load_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw catalogue: ``src_pos`` and 21 string columns."""
    return load_table(spark, data_dir, "movie_metadata")


def load_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load full-record updates: ``update_id``, ``received_at`` and the 21 catalogue columns."""
    return load_table(spark, data_dir, "metadata_updates")


def load_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalogue and cast it to its declared types."""
    return cast_catalogue(load_raw(spark, data_dir))


def filter_non_adult(raw_df: DataFrame) -> DataFrame:
    """Keep rows where ``adult`` is exactly 'False'. This also drops records with shifted fields."""
    return raw_df.filter(col("adult") == "False")


def cast_catalogue(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Cast non-adult rows to the declared types, keeping duplicates and zeros (meaning unknown).

    Rows that fail to cast are excluded (see ``quarantined_rows``), or raise an error if ``strict``.
    """
    cast = casting.cast_strict if strict else casting.cast_convertible
    return to_flag(
        cast(filter_non_adult(raw_df), CATALOGUE_TYPES, CATALOGUE_REQUIRED), "video"
    ).drop("adult")


def cast_updates(raw_updates: DataFrame) -> DataFrame:
    """Cast update records, keeping only valid, non-adult rows with a non-null ``id``."""
    return filter_nulls(cast_catalogue(raw_updates), "id")


def quarantined_rows(raw_df: DataFrame) -> DataFrame:
    """Return the raw non-adult rows that fail to cast, with their ``failed_columns``."""
    return casting.find_uncastable_rows(
        filter_non_adult(raw_df), CATALOGUE_TYPES, CATALOGUE_REQUIRED
    )


def deduplicate_by_id(catalogue: DataFrame) -> DataFrame:
    """Keep the first row per ``id`` in source order, dropping rows with a null ``id``."""
    return dedupe_keep_first(filter_nulls(catalogue, "id"), ["id"], ["src_pos"])


def clean_metadata(
    spark: SparkSession,
    data_dir: str,
    target: Target | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return the typed catalogue and write rows that fail to cast to ``catalogue_quarantine``."""
    raw_df = load_raw(spark, data_dir)
    typed_df = cast_catalogue(raw_df, strict)
    write_replace_rows(
        quarantined_rows(raw_df), open_table(spark, target, "catalogue_quarantine")
    )
    return typed_df


def catalogue_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every cell that fails to cast in non-adult rows, so all can be fixed at once."""
    df = filter_non_adult(load_raw(spark, data_dir))
    return casting.cast_failures(
        df, CATALOGUE_TYPES, CATALOGUE_REQUIRED, keys=["src_pos"]
    )


def corrupt_catalogue_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed rows, identified by an ``adult`` flag that is neither 'True' nor 'False'."""
    return find_out_of_domain_rows(load_raw(spark, data_dir), "adult", ADULT_FLAGS)


def repair_split_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair records split across two rows by a line break in ``overview``.

    Without repair, the first half loads with no title, date or revenue, and the second is dropped.
    """
    is_record_start = col("adult").isin(*ADULT_FLAGS)
    raw_df = load_raw(spark, data_dir)
    return rejoin_split_rows(
        raw_df, CATALOGUE_COLUMNS, "overview", "src_pos", is_record_start
    )


def salvage_catalogue_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast quarantined rows leniently, setting the columns listed in ``failed_columns`` to null."""
    salvaged = casting.cast_lenient(
        quarantined_rows(load_raw(spark, data_dir)), CATALOGUE_TYPES
    )
    return to_flag(salvaged, "video").drop("adult")


def infer_catalogue_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw column's type from its values, for comparison with the declared schema."""
    return casting.infer_types(load_raw(spark, data_dir).drop("src_pos"))


def catalogue_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count value frequencies in the raw flag and language columns, including nulls."""
    columns = ["adult", "video", "original_language"]
    return value_counts(load_raw(spark, data_dir), columns, dropna=False)


def catalogue_head_tail(
    spark: SparkSession, data_dir: str, n: int = 5, table: str = "movie_metadata"
) -> DataFrame:
    """Return the first and last ``n`` raw records of ``table`` in file order."""
    return head_tail(load_in_order(spark, data_dir, table), n, order="src_pos")


JOBS = (
    clean_metadata,
    catalogue_cast_failures,
    corrupt_catalogue_rows,
    repair_split_records,
    salvage_catalogue_rows,
    infer_catalogue_types,
    catalogue_value_counts,
    catalogue_head_tail,
)
