"""Merge-on-read tables with one row per key."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tablewash.file_system import FileSystem
from tablewash.operators.joins import join_null_safe
from tablewash.session import fits_broadcast
from tablewash.sinks.folder import Batch, FolderTable


@dataclass(frozen=True)
class MergedTable:
    """A keyed merge-on-read table whose merge cost scales with batch size, not table size.

    ``combine(df, keys)`` reduces the input to one row per key, such as the latest record or a sum,
    and must be commutative and associative. Each batch is stored as a delta and combined with the
    base data at read time. Once ``max_pending`` deltas accumulate, they are compacted into one.
    The base is rewritten only when the deltas reach ``max_pending_share`` of its row count.
    """

    table: FolderTable
    keys: Sequence[str]
    combine: Callable[[DataFrame, Sequence[str]], DataFrame]
    max_pending: int = 32
    max_pending_share: float = 0.25

    def load(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, reduced to one row per key."""
        self.table.replace(self.combine(df, self.keys))

    def merge(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Merge ``df`` into the table. Passing a ``batch`` makes the merge idempotent."""
        self.table.append(self.combine(df, self.keys), batch)
        base_count, *delta_counts = self.table.part_rows()
        if len(delta_counts) < self.max_pending:
            return
        if sum(delta_counts) >= self.max_pending_share * base_count:
            self.compact()
        else:
            delta_df = self.table.read_parts(self.table.parts()[1:])
            self.table.compact(self.combine(delta_df, self.keys), keep=1)

    def compact(self) -> None:
        """Merge the pending deltas into the base so that reads become a plain scan."""
        if len(self.table.parts()) > 1:
            self.table.compact(self.read())

    def read(self) -> DataFrame:
        """Return the current row for each key.

        If the pending deltas are under Spark's broadcast threshold, base rows with no matching
        delta avoid a shuffle. Otherwise, all rows are combined in a single pass.
        """
        parts = self.table.parts()
        base_df = self.table.read_parts(parts[:1])
        if len(parts) == 1:
            return base_df
        delta_df = self.table.read_parts(parts[1:])
        fs = FileSystem(self.table.spark, self.table.path)
        if not fits_broadcast(self.table.spark, sum(map(fs.size_of, parts[1:]))):
            return self.combine(self.table.read(), self.keys)
        delta_keys_df = broadcast(delta_df.select(*self.keys))
        matched_df = join_null_safe(base_df, delta_keys_df, self.keys, "left_semi")
        unmatched_df = join_null_safe(base_df, delta_keys_df, self.keys, "left_anti")
        return unmatched_df.unionByName(
            self.combine(matched_df.unionByName(delta_df), self.keys)
        )

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``."""
        distinct_keys_df = keys_df.select(*self.keys).distinct()
        matched_df = join_null_safe(
            self.table.read(), distinct_keys_df, self.keys, "left_semi"
        )
        return self.combine(matched_df, self.keys)
