"""Manage intermediate results in storage shared by all executors."""

from __future__ import annotations

import atexit
import functools
import tempfile
import uuid
from collections.abc import Iterable, Sequence
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewash.errors import TablewashError
from tablewash.file_system import FileSystem, literal_glob

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Maps each DataFrame returned by materialize() to the folder this process wrote for it.
_stage_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    A session on one machine may leave it unset and gets a temporary folder. On a cluster that
    would scatter files over the executors' disks, so there it is an error.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise TablewashError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _local_temp_folder()


@functools.cache
def _local_temp_folder() -> str:
    """Create a temporary folder that is deleted when the process exits."""
    folder = tempfile.TemporaryDirectory(
        prefix="tablewash-", ignore_cleanup_errors=True
    )
    atexit.register(folder.cleanup)
    return folder.name


def new_unique_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute ``df`` once by writing it to Parquet in the shared folder and reading it back.

    The result has no lineage and survives executor loss. Its size is also known, so Spark
    broadcasts it in a join only if it is under the session's broadcast threshold.
    """
    spark = df.sparkSession
    path = new_unique_path(spark, "stage")
    df.write.parquet(path, compression=compression)
    materialized_df = spark.read.schema(df.schema).parquet(literal_glob(path))
    _stage_folders[materialized_df] = path
    return materialized_df


def release(*stages: DataFrame) -> None:
    """Delete the files backing ``materialize`` results that will not be read again.

    Other DataFrames are ignored, so only folders created by this process are ever deleted.
    """
    for stage in stages:
        if path := _stage_folders.pop(stage, None):
            FileSystem(stage.sparkSession, path).remove_folder(path)


def materialize_and_release(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialize the next state of an iteration and release the previous one."""
    materialized_df = materialize(next_df)
    release(previous_df)
    return materialized_df


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few parameter or report rows without needing a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
