"""Write a stream to folder tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablewash.sinks.folder import Batch

# Keep state on disk rather than on the heap, unless the session is configured otherwise.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Read the Parquet files arriving in a folder as a streaming DataFrame."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with callbacks to ``store`` each micro-batch and ``read`` the result.

    On restart, Spark replays the in-flight batch. ``store`` passes the ``Batch`` to its tables,
    which skip batches they have already committed. A checkpoint is tied to its tables: keep or
    delete them together.
    """

    stream: DataFrame
    store: Callable[[DataFrame, Batch], object]
    read: Callable[[], DataFrame]

    def follow(self, checkpoint: str, interval: str = "1 minute") -> StreamingQuery:
        """Start a query that processes new data every ``interval`` until it is stopped."""
        return self._start(checkpoint, processingTime=interval)

    def catch_up(self, checkpoint: str) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self._start(checkpoint, availableNow=True).awaitTermination()

    def _start(self, checkpoint: str, **trigger: str | bool) -> StreamingQuery:
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is checkpointed, so it survives restarts and changes with a new checkpoint.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            self.store(batch_df, Batch(query_id or checkpoint, batch_id))

        writer = self.stream.writeStream.foreachBatch(write_batch).trigger(**trigger)
        with _temporary_defaults(self.stream.sparkSession, _STATE_DEFAULTS):
            return writer.option("checkpointLocation", checkpoint).start()


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query retains its startup config."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
