"""File listing and small metadata file I/O on a table's file system."""

from __future__ import annotations

import itertools
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing
from functools import reduce

from py4j.java_collections import JavaArray
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace, substring_index

from tablewash.errors import LoadError


def literal_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark treats every input path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def input_files(df: DataFrame) -> DataFrame:
    """Return ``df.inputFiles()`` as a ``path`` column without transferring the paths to Python."""
    return _paths_to_df(df.sparkSession, df._jdf.inputFiles())


def _paths_to_df(spark: SparkSession, paths: JavaArray) -> DataFrame:
    collections = spark._jvm.org.apache.commons.collections4
    path_strings = collections.CollectionUtils.collect(
        collections.IteratorUtils.getIterator(paths),
        collections.TransformerUtils.stringValueTransformer(),
    )
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    dataset = spark._jsparkSession.createDataset(path_strings, string_encoder)
    return DataFrame(dataset.toDF(), spark).toDF("path")


class FileSystem:
    """Wrapper around Spark's Hadoop client, so paths and credentials resolve as in Spark."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._client = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def size_of(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._client.getContentSummary(self._path(path)).getLength()

    def leaves(self, glob: str) -> DataFrame:
        """List the ``path`` of every file and empty directory at or under the glob's matches.

        ``tail`` is the path relative to the match, or the match's own name. Unlike Spark's readers,
        this does not skip hidden files.
        """
        level_dfs = []
        to_paths = self._spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths
        for depth in itertools.count():
            statuses = self._client.globStatus(self._path(glob + "/*" * depth))
            relative_path = substring_index("path", "/", -max(depth, 1))
            level_dfs.append(
                _paths_to_df(self._spark, to_paths(statuses)).withColumn(
                    "tail", relative_path
                )
            )
            if not len(statuses):
                break
        paths_df = reduce(DataFrame.union, level_dfs)
        parents_df = paths_df.select(
            regexp_replace("path", r"/[^/]*\z", "").alias("path")
        )
        return paths_df.join(parents_df, "path", "left_anti")

    def can_hold_folder(self, path: str) -> bool:
        """Return whether the path (or, if missing, its nearest existing ancestor) is a directory."""
        current = self._client.makeQualified(self._path(path))
        while current is not None and not self._client.exists(current):
            current = current.getParent()
        return current is not None and self._client.getFileStatus(current).isDirectory()

    def matching_names(self, glob: str) -> list[str]:
        """Return the sorted names of the files and directories that match the glob."""
        return list(self.iterate_names(glob))

    def iterate_names(self, glob: str) -> Iterator[str]:
        """Evaluate the glob immediately and fetch the matching names lazily from the JVM."""
        return (
            status.getPath().getName()
            for status in self._client.globStatus(self._path(glob))
        )

    def last_match(self, glob: str) -> str | None:
        """Return the last matching path in sort order, or None if nothing matches."""
        statuses = self._client.globStatus(self._path(glob))
        return statuses[-1].getPath().toString() if len(statuses) else None

    def move(self, names: Iterable[str], source: str, destination: str) -> None:
        """Move the named files between directories without overwriting existing files."""
        for name in names:
            src_path = self._path(f"{source}/{name}")
            dst_path = self._path(f"{destination}/{name}")
            self._client.mkdirs(dst_path.getParent())
            if self._client.exists(dst_path) or not self._client.rename(
                src_path, dst_path
            ):
                raise LoadError(f"{source}/{name} cannot be moved to {destination}")

    def remove_folder(self, path: str) -> None:
        """Delete a directory recursively. Use only on directories created by this process."""
        self._client.delete(self._path(path), True)

    def read_text(self, path: str) -> str:
        """Read a file as UTF-8 text."""
        with closing(self._client.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Write text to a file, overwriting any existing content."""
        with closing(self._client.create(self._path(path), True)) as stream:
            stream.write(text.encode())

    def publish_text(self, path: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file; fail if it already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}")
        final_path = self._path(path)
        with closing(self._client.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self._client.exists(final_path) or not self._client.rename(
            temp_path, final_path
        ):
            raise LoadError(f"another job has written {path}")
