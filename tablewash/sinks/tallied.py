"""Row counts, distinct key counts and per-key aggregates from a single table scan."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from tablewash.functions.basics import column
from tablewash.session import fits_broadcast
from tablewash.sinks.table import Table
from tablewash.workspace import materialize, release


class _SummaryCounts(NamedTuple):
    per_key: DataFrame
    n_rows: int
    n_keys: int


class SummarisedTable(Table):
    """A table wrapper that derives its counts from a per-key summary the caller already needs.

    ``summarise`` must return one row per value of ``key``, including null, with an ``n_rows``
    column. The summary is computed on first use and cached until the next write.
    """

    def __init__(
        self, table: Table, key: str, summarise: Callable[[DataFrame], DataFrame]
    ) -> None:
        super().__init__(table.spark, table.name)
        self._table = table
        self._key = key
        self._summarise = summarise
        self._tally: _SummaryCounts | None = None

    def exists(self) -> bool:
        return self._table.exists()

    def check_reachable(self) -> None:
        self._table.check_reachable()

    def read(self) -> DataFrame:
        return self._table.read()

    def fitted(self, df: DataFrame) -> DataFrame:
        return self._table.fitted(df)

    def append(self, df: DataFrame) -> int:
        self.release()
        return self._table.append(df)

    def replace(self, df: DataFrame) -> int:
        self.release()
        return self._table.replace(df)

    def count(self) -> int:
        return self._tallied().n_rows

    def count_distinct(self, col: str) -> int:
        return (
            self._tallied().n_keys
            if col == self._key
            else self._table.count_distinct(col)
        )

    def summary(self) -> DataFrame:
        """Return the join-hinted summary without ``n_rows``, valid until a write or release."""
        counts = self._tallied()
        summary_df = counts.per_key.drop("n_rows")
        # Spark would estimate from file size, but counts are far smaller on disk than in memory.
        can_broadcast = fits_broadcast(
            self.spark, 8 * len(summary_df.columns) * counts.n_keys
        )
        return broadcast(summary_df) if can_broadcast else summary_df.hint("merge")

    def release(self) -> None:
        """Delete the materialized summary. The underlying table is unaffected."""
        if self._tally:
            release(self._tally.per_key)
        self._tally = None

    def _tallied(self) -> _SummaryCounts:
        if self._tally is None:
            observation = Observation()
            summary_df = self._summarise(self.read()).observe(
                observation,
                expr("coalesce(sum(n_rows), 0) AS n_rows"),
                F.count(column(self._key)).alias("n_keys"),
            )
            materialized_df = materialize(summary_df)
            self._tally = _SummaryCounts(materialized_df, **observation.get)
        return self._tally
