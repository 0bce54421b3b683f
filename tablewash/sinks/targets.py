"""Output targets for a job's tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from tablewash.sinks.databases import CatalogTable, JdbcTable
from tablewash.sinks.folder import FolderTable
from tablewash.sinks.plain_folder import PlainFolder
from tablewash.sinks.table import Table
from tablewash.workspace import new_unique_path


@dataclass(frozen=True)
class Target:
    """A ``jdbc:`` URL with its connection ``options``, ``catalog:<database>``, or a folder.

    New tables in a folder are versioned unless the location is ``parquet:<folder>``. Existing
    plain Parquet tables remain unversioned.
    """

    location: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)


def open_table(spark: SparkSession, target: Target | None, name: str) -> Table:
    """Return the named table in ``target``, or a new one in the shared folder if it is None."""
    if target is None:
        return folder_table(spark, None, name)
    if target.location.startswith("jdbc:"):
        return JdbcTable(spark, target.location, name, target.options)
    if target.location.startswith("catalog:"):
        return CatalogTable(spark, f"{target.location.removeprefix('catalog:')}.{name}")
    plain_table = PlainFolder(
        spark, f"{target.location.removeprefix('parquet:')}/{name}"
    )
    if target.location.startswith("parquet:") or plain_table.has_parquet_files():
        return plain_table
    return folder_table(spark, target.location, name)


def folder_table(spark: SparkSession, folder: str | None, name: str) -> FolderTable:
    """Return the named table in ``folder``, or a new one in the shared folder if it is None."""
    return FolderTable(spark, f"{folder or new_unique_path(spark, 'target')}/{name}")
