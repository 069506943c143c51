"""Base classes for jobs that incrementally maintain a result table."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from stayreel.session import temporary_settings
from stayreel.sources import files
from stayreel.sources.batch_tables import BatchTable

_PROGRESS_DIR = "progress"
_BATCHES_STARTED_MARKER = "deliveries_begun"

# State keyed by photo, owner or movie outgrows executor memory, so store it on local disk in RocksDB
# with changelog checkpointing.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def list_batch_ids(df: DataFrame, batch_col: str) -> list:
    """Return the distinct batch IDs (numbers or names) in ascending order. Collects only one row per batch."""
    return sorted(row[batch_col] for row in df.select(batch_col).distinct().collect())


class StreamJob(ABC):
    """Maintains the tables in ``folder`` from a stream, applying each micro-batch exactly once.

    On restart, Spark retries the incomplete micro-batch with the same ID, and tables that already committed it
    skip it. ``table`` is written last, so its commit marks the micro-batch as complete.
    """

    def __init__(self, folder: str, table: BatchTable):
        self.folder = folder
        self.table = table

    def result(self) -> DataFrame:
        """Return the result as of the last committed batch. Safe to call while the stream is running."""
        return self.table.read()

    def follow(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the streaming query.

        ``trigger`` takes Spark's trigger options, such as ``availableNow=True`` or ``processingTime="1 minute"``.
        """
        if self.table.latest_batch() is not None and not self._has_followed():
            raise ValueError(
                f"{self.folder} has batches but no stream's progress, so a new stream's would be skipped"
            )
        writer = (
            self._changes(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/{_PROGRESS_DIR}")
        with temporary_settings(stream.sparkSession, _ROCKSDB_STATE_CONF):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def _has_followed(self) -> bool:
        return bool(files.matching(self.table.spark, self.folder, _PROGRESS_DIR))

    def _changes(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, possibly stateful, that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one batch of changes to the tables."""

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            # Spark commits the state store only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._update(batch_df, batch_id)


class IncrementalJob(StreamJob, ABC):
    """A job that stores all its state in tables, so it can process numbered batches instead of a stream.

    The two modes assign batch IDs independently, so they cannot share a directory.
    """

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one batch. Reapplying a committed batch is a no-op, and an out-of-order batch is rejected."""
        if self._has_followed():
            raise ValueError(
                f"{self.folder} is kept by a stream, which numbers its batches in its own way"
            )
        spark = self.table.spark
        latest_id = self.table.latest_batch()
        started_ids = {
            int(path.rpartition("/")[2])
            for path in files.matching(
                spark, self.folder, f"{_BATCHES_STARTED_MARKER}/[0-9]*"
            )
        }
        if self.table.has_batch(batch_id):
            if batch_id not in started_ids:
                raise ValueError(
                    f"delivery {batch_id} is new, but delivery {latest_id} is already in; renumber it"
                )
            return
        if incomplete_ids := {
            i for i in started_ids - {batch_id} if latest_id is None or i > latest_id
        }:
            raise ValueError(
                f"delivery {min(incomplete_ids)} was interrupted and has to be finished first"
            )
        if batch_id not in started_ids:
            files.touch(spark, f"{self.folder}/{_BATCHES_STARTED_MARKER}/{batch_id}")
        self._update(batch_df, batch_id)

    def catch_up(self, df: DataFrame) -> DataFrame:
        """Apply all unprocessed batches in ascending ``batch_no`` order and return the result."""
        for batch_id in list_batch_ids(df, "batch_no"):
            self.apply(df.filter(col("batch_no") == batch_id), batch_id)
        return self.result()
