"""Readers for inputs that are already parsed into Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewash.file_system import FileSystem

# Minimum compressed input size that justifies a separate task.
_MIN_TASK_BYTES = 256 * 1024

# At this many bytes per core, a table is assumed to have enough row groups to use every core.
_ROW_GROUP_BYTES = 16 * 1024 * 1024


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet``, raising if it does not exist."""
    return spark.read.parquet(_path(data_dir, name))


def load_for_parsing(
    spark: SparkSession, data_dir: str, name: str, key: str
) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning by a unique ``key`` if it is small.

    Each row group is read by one task, so a table with few row groups would leave most cores idle.
    Large tables, and tables with at least one file per core, are never shuffled here.
    """
    df = load_table(spark, data_dir, name)
    path = _path(data_dir, name)
    size_bytes = FileSystem(spark, path).size_of(path)
    cores = spark.sparkContext.defaultParallelism
    num_partitions = min(cores, size_bytes // _MIN_TASK_BYTES)
    if size_bytes >= cores * _ROW_GROUP_BYTES or len(df.inputFiles()) >= num_partitions:
        return df
    return df.repartition(num_partitions, key)


def load_in_order(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, deriving ``src_pos`` from the file path and row index if it is missing."""
    df = load_table(spark, data_dir, name)
    if "src_pos" in df.columns:
        return df
    src_pos_expr = (
        "format_string('%s:%019d', _metadata.file_path, _metadata.row_index) AS src_pos"
    )
    return df.selectExpr(src_pos_expr, "*")


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
