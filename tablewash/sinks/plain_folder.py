"""Plain Parquet folders that other tools can read and write."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tablewash.errors import LoadError
from tablewash.file_system import FileSystem, literal_glob
from tablewash.sinks.table import Table, write_and_count

# Parquet readers ignore names that start with '_' or '.'.
_VISIBLE_FILES_GLOB = "[!_.]*"


class PlainFolder(Table):
    """An unpartitioned Parquet table with no version metadata.

    New files are written to a hidden staging folder and moved into place once all are complete.
    Replaced files are never deleted: they are moved to a ``_replaced-...`` subfolder so they can
    be restored. Files are moved one at a time, so readers see both old and new rows during an
    overwrite or after an interrupted one. Rerunning the refresh restores a consistent state.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        super().__init__(spark, self.path.rpartition("/")[2])
        self._files = FileSystem(spark, self.path)
        self._data_files = f"{literal_glob(self.path)}/{_VISIBLE_FILES_GLOB}"

    def has_parquet_files(self) -> bool:
        """Return whether the folder has ``.parquet`` files at its top level."""
        return self._files.last_match(f"{self._data_files}.parquet") is not None

    def exists(self) -> bool:
        if self._files.last_match(f"{self._data_files}/*"):
            raise LoadError(
                f"{self.path} has subfolders; register it and use a catalog: target"
            )
        return self._files.last_match(self._data_files) is not None

    def check_reachable(self) -> None:
        if not self._files.can_hold_folder(self.path):
            raise LoadError(f"{self.path} is a file or lies below one")
        self.exists()

    def read(self) -> DataFrame:
        return self.spark.read.parquet(literal_glob(self.path))

    def append(self, df: DataFrame) -> int:
        staging_path = f"{self.path}/_incoming-{uuid.uuid4().hex}"
        written_rows = write_and_count(
            self._conform(df), lambda w: w.parquet(staging_path)
        )
        names = self._files.iterate_names(
            f"{literal_glob(staging_path)}/{_VISIBLE_FILES_GLOB}"
        )
        self._files.move(names, staging_path, self.path)
        self._files.remove_folder(staging_path)
        self.spark.catalog.refreshByPath(self.path)
        return written_rows

    def replace(self, df: DataFrame) -> int:
        old_names = self._files.iterate_names(self._data_files)
        written_rows = self.append(df)
        self._files.move(
            old_names, self.path, f"{self.path}/_replaced-{uuid.uuid4().hex}"
        )
        self.spark.catalog.refreshByPath(self.path)
        return written_rows
