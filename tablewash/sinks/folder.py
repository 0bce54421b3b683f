"""Versioned Parquet tables with atomic commits.

Each write goes to a new subfolder and is committed by publishing a JSON manifest of the current
subfolders under the next version number. A job that fails midway therefore leaves the table
unchanged, and readers never see a partial load. Nothing is ever deleted: ``unused_paths`` lists
the paths that a retention policy may remove. Concurrent writers are not supported.

To read the table without this library, use the ``CURRENT`` file, whose single line is a glob
matching the current subfolders::

    spark.read.parquet(f"{path}/" + spark.read.text(f"{path}/CURRENT").first().value)
"""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewash.errors import LoadError
from tablewash.file_system import FileSystem, literal_glob
from tablewash.sinks.table import Table, write_and_count

# Subfolder names created by the table's own writes, whether committed or not.
_MANAGED_NAME_PATTERN = re.compile(r"(?:part|load)-\d+-[0-9a-f]{32}|_versions")


class Batch(NamedTuple):
    """A batch identifier for idempotent writes. Numbers must increase within each source."""

    source: str
    number: int = 0


@dataclass
class _Version:
    """A table manifest: the subfolders with their row counts, and the last batch per source.

    ``gaps`` holds the ranges of batch numbers that each source has skipped.
    """

    number: int = 0
    schema: dict | None = None
    parts: dict[str, int] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    gaps: dict[str, list[list[int]]] = field(default_factory=dict)


class FolderTable(Table):
    """A versioned Parquet table on any file system that Spark can write to.

    A folder that already contains other data, such as a plain Parquet table, is rejected because
    its readers would keep seeing stale rows. Use ``PlainFolder`` to write to such a table.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        super().__init__(spark, self.path.rpartition("/")[2])
        self._files = FileSystem(spark, self.path)

    def exists(self) -> bool:
        return self._current().number > 0

    def check_reachable(self) -> None:
        if not self._files.can_hold_folder(self.path):
            raise LoadError(f"{self.path} is a file or lies below one")
        self._current()

    def read(self) -> DataFrame:
        return self.read_parts(self.parts())

    def append(self, df: DataFrame, batch: Batch | None = None) -> int:
        """Append rows. An already committed ``batch`` is skipped without evaluating ``df``."""
        if batch and self.holds(batch):
            return 0
        version = self._current()
        if batch:
            next_number = version.batches.get(batch.source, -1) + 1
            if batch.number > next_number:
                version.gaps.setdefault(batch.source, []).append(
                    [next_number, batch.number]
                )
            version.batches[batch.source] = batch.number
        return self._write(df, version)

    def replace(self, df: DataFrame) -> int:
        current = self._current()
        return self._write(df, _Version(current.number, current.schema))

    def compact(self, df: DataFrame | None = None, keep: int = 0) -> None:
        """Compact the parts after the first ``keep`` into one, using ``df`` for its rows if given.

        The record of committed batches is preserved.
        """
        version = self._current()
        version.parts = dict(list(version.parts.items())[:keep])
        self._write(self.read_parts(self.parts()[keep:]) if df is None else df, version)

    def holds(self, batch: Batch) -> bool:
        """Return whether the batch is committed. Raise ``LoadError`` if it arrives out of order."""
        version = self._current()
        if any(
            start <= batch.number < end
            for start, end in version.gaps.get(batch.source, ())
        ):
            raise LoadError(
                f"batch {batch.number} of {batch.source} comes after a later one"
            )
        return version.batches.get(batch.source, -1) >= batch.number

    def rows_written(self) -> int:
        """Return the total row count from the manifest, without scanning the data."""
        return sum(self.part_rows())

    def part_rows(self) -> list[int]:
        """Return the row count of each part, in the order of ``parts``."""
        return list(self._current().parts.values())

    def parts(self) -> list[str]:
        """Return the paths of the table's Parquet folders, oldest first."""
        return [f"{self.path}/{name}" for name in self._current().parts]

    def read_parts(self, parts: list[str]) -> DataFrame:
        """Read the given ``parts`` using the table's schema."""
        schema = self._current().schema
        if schema is None:
            raise FileNotFoundError(f"no table at {self.path}")
        reader = self.spark.read.schema(StructType.fromJson(schema))
        return reader.parquet(*map(literal_glob, parts))

    def unused_paths(self) -> list[str]:
        """Return unreferenced paths: replaced parts, uncommitted writes and old manifests."""
        root = literal_glob(self.path)
        referenced = {name.partition("/")[0] for name in self._current().parts}
        data_folders = self._files.matching_names(
            f"{root}/{{part,load}}-*-{'[0-9a-f]' * 32}"
        )
        old_versions = self._files.matching_names(f"{root}/_versions/*.json")[:-1]
        return [
            *(f"{self.path}/{name}" for name in data_folders if name not in referenced),
            *(f"{self.path}/_versions/{name}" for name in old_versions),
        ]

    def staging(self, load_id: str) -> FolderTable:
        """Return a staging table for a long-running load, to be committed with ``adopt``."""
        return FolderTable(
            self.spark, f"{self.path}/load-{self._current().number}-{load_id}"
        )

    def adopt(self, staging: FolderTable) -> None:
        """Replace all rows with those of ``staging``, copying them only if types need widening."""
        staged_df = staging.read()
        if sorted(self._conform(staged_df).dtypes) != sorted(staged_df.dtypes):
            self.replace(staged_df)
            return
        version = self._current()
        staged_version = staging._current()
        parts = {
            f"{staging.name}/{name}": n_rows
            for name, n_rows in staged_version.parts.items()
        }
        self._publish(
            _Version(version.number, version.schema or staged_version.schema, parts)
        )

    def _write(self, df: DataFrame, version: _Version) -> int:
        out_df = self._conform(df)
        name = f"part-{version.number + 1}-{uuid.uuid4().hex}"
        version.parts[name] = write_and_count(
            out_df, lambda w: w.parquet(f"{self.path}/{name}")
        )
        version.schema = version.schema or out_df.schema.jsonValue()
        self._publish(version)
        return version.parts[name]

    def _current(self) -> _Version:
        latest_manifest = self._files.last_match(
            f"{literal_glob(self.path)}/_versions/*.json"
        )
        if latest_manifest:
            return _Version(**json.loads(self._files.read_text(latest_manifest)))
        for name in self._files.iterate_names(f"{literal_glob(self.path)}/*"):
            if not _MANAGED_NAME_PATTERN.fullmatch(name):
                raise LoadError(
                    f"{self.path} already holds other data, such as {name}; choose a new folder, "
                    "or register this one as a table and use a catalog: target"
                )
        return _Version()

    def _publish(self, version: _Version) -> None:
        version.number += 1
        path = f"{self.path}/_versions/{version.number:012d}.json"
        self._files.publish_text(path, json.dumps(asdict(version)))
        self._files.write_text(
            f"{self.path}/CURRENT", "{" + ",".join(version.parts) + "}\n"
        )
