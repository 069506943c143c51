"""Parquet tables updated incrementally in numbered batches.

Each batch is written to its own folder and committed by adding a marker file. This makes writes atomic and
idempotent: readers never see a partial batch, an interrupted batch is overwritten on retry, and a committed batch
is never applied twice. A table supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from stayreel.operators.joins import filter_by_keys
from stayreel.sources import files

_COMMIT_MARKER = "_FINISHED"
_BATCH_COLUMN = "_batch"
_PARTITION_COLUMN = "part"


class PartitionSpec(NamedTuple):
    """Partitioning scheme for a batch, where ``number`` maps a value of ``column`` to a partition number.

    Reads that filter on that column scan only the matching partitions. Partition numbers must have low cardinality.
    Unless ``is_even`` is set, partitions may be skewed: the current season, for example, may get most of a batch.
    """

    column: str
    number: Callable[[Column], Column]
    is_even: bool = False

    @classmethod
    def hashed(cls, column: str, num_partitions: int = 16) -> PartitionSpec:
        """Create a hash partitioning spec for unordered keys. A table's partition count must never change."""
        return cls(
            column, lambda value: pmod(xxhash64(value), num_partitions), is_even=True
        )


class _BatchFolder(NamedTuple):
    """A batch's output folder. ``merges`` is its compaction level: how many times its oldest rows were compacted."""

    batch: int
    merges: int
    path: str


class BatchTable:
    """Base class that manages batch folders and commit markers for the three table types.

    To keep reads fast, once ``merge_after`` small folders accumulate, the next batch compacts them into its own.
    Compacted folders are compacted in the same way (tiered compaction), so each row is rewritten only a few times
    over the table's lifetime.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: str,
        merge_after: int = 16,
        parts: PartitionSpec | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(columns)
        self.merge_after = merge_after
        self.parts = parts

    def latest_batch(self) -> int | None:
        """Return the ID of the latest committed batch, or None if there is none."""
        return max((folder.batch for folder in self._finished()), default=None)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this batch or a later one is committed. Batches must arrive in increasing ID order."""
        latest_batch_id = self.latest_batch()
        return latest_batch_id is not None and batch_id <= latest_batch_id

    def read(
        self, *, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table state, or the state just prior to batch ``before``.

        ``only`` is a DataFrame of column values to filter by, applied before any shuffle. For a keyed table its
        columns must be key columns, and for a partitioned table they must include the partition source column.
        """
        live_folders = self._live(before)
        df = (
            self._scan(live_folders)
            if only is None
            else filter_by_keys(self._scan(live_folders, only), only)
        )
        return (self._current(df) if len(live_folders) > 1 else df).drop(_BATCH_COLUMN)

    def written_by(self, batch_id: int) -> DataFrame:
        """Return the rows written by a batch, excluding older rows compacted into its folder."""
        df = self._scan(
            [folder for folder in self._finished() if folder.batch == batch_id]
        )
        return df.filter(col(_BATCH_COLUMN) == batch_id).drop(_BATCH_COLUMN)

    def superseded_folders(self) -> list[str]:
        """List folders that a retention job may delete because no read or retry of the latest batch needs them."""
        latest_batch_id = self.latest_batch()
        if latest_batch_id is None:
            return []
        required_folders = self._live(before=latest_batch_id)
        return [
            folder.path
            for folder in self._finished(before=latest_batch_id)
            if folder not in required_folders
        ]

    def _current(self, df: DataFrame) -> DataFrame:
        """Return the rows that have not been superseded by a later batch."""
        return df

    def _finished(self, before: int | None = None) -> list[_BatchFolder]:
        folders = []
        for marker in files.matching(
            self.spark, self.folder, f"batch_*/{_COMMIT_MARKER}"
        ):
            path = marker.rpartition("/")[0]
            batch_id, _, compaction_level = path.rpartition("/batch_")[2].partition(
                "_merged_"
            )
            folders.append(
                _BatchFolder(int(batch_id), int(compaction_level or 0), path)
            )
        return sorted(
            folder for folder in folders if before is None or folder.batch < before
        )

    def _live(self, before: int | None = None) -> list[_BatchFolder]:
        live_folders: list[_BatchFolder] = []
        for folder in self._finished(before):
            live_folders = [
                *(
                    earlier
                    for earlier in live_folders
                    if earlier.merges >= folder.merges
                ),
                folder,
            ]
        return live_folders

    def _part(self) -> Column:
        return self.parts.number(
            col(self.parts.column).cast(self.schema[self.parts.column].dataType)
        )

    def _narrowed(self, path: str, partition_names: set[str]) -> list[str]:
        """Prune a batch folder to the paths of the requested partitions.

        If all partitions match, return the folder itself, since a long path list triggers a Spark file listing job.
        """
        partition_paths = files.matching(self.spark, path, f"{_PARTITION_COLUMN}=*")
        selected_paths = [
            partition
            for partition in partition_paths
            if partition.rpartition("/")[2] in partition_names
        ]
        return (
            [path]
            if selected_paths and selected_paths == partition_paths
            else selected_paths
        )

    def _scan(
        self, folders: list[_BatchFolder], only: DataFrame | None = None
    ) -> DataFrame:
        paths = [folder.path for folder in folders]
        if paths and self.parts and only is not None:
            partition_names = {
                f"{_PARTITION_COLUMN}={number}"
                for (number,) in only.select(self._part()).distinct().collect()
            }
            paths = [
                partition
                for path in paths
                for partition in self._narrowed(path, partition_names)
            ]
        storage_schema = StructType(
            [*self.schema, StructField(_BATCH_COLUMN, LongType())]
        )
        if not paths:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in storage_schema
            ]
            return self.spark.range(0).select(*null_columns).limit(0)
        return self.spark.read.schema(storage_schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _dealt(self, df: DataFrame) -> DataFrame:
        """Add the partition column and repartition into similarly sized tasks that each write few files."""
        with_partition = df.withColumn(_PARTITION_COLUMN, self._part())
        if self.parts.is_even:
            return with_partition.hint("rebalance", _PARTITION_COLUMN)
        return with_partition.repartitionByRange(
            _PARTITION_COLUMN, self.parts.column, xxhash64(*df.columns)
        )

    def _write(self, df: DataFrame, batch_id: int) -> None:
        if self.has_batch(batch_id):
            return
        typed_columns = [col(field.name).cast(field.dataType) for field in self.schema]
        df = df.select(*typed_columns, lit(batch_id).cast("long").alias(_BATCH_COLUMN))
        path = f"{self.folder}/batch_{batch_id}"

        live_folders, compaction_level = self._live(), 0
        while (
            sum(folder.merges == compaction_level for folder in live_folders)
            >= self.merge_after
        ):
            compaction_level += 1
        if compaction_level:
            rows_to_compact = self._scan(
                [folder for folder in live_folders if folder.merges < compaction_level]
            )
            df = self._current(df.unionByName(rows_to_compact))
            path = f"{path}_merged_{compaction_level}"
        if self.parts:
            repartitioned = self._dealt(df)
            repartitioned.sortWithinPartitions(
                _PARTITION_COLUMN, self.parts.column
            ).write.parquet(path, "overwrite", partitionBy=_PARTITION_COLUMN)
        else:
            df.write.parquet(path, "overwrite")
        files.touch(self.spark, f"{path}/{_COMMIT_MARKER}")


class AppendTable(BatchTable):
    """An append-only table."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append rows, unless the batch is already committed."""
        self._write(df, batch_id)


class SnapshotTable(BatchTable):
    """A table where each batch writes a full snapshot."""

    def __init__(self, spark: SparkSession, folder: str, columns: str):
        super().__init__(spark, folder, columns)

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Replace the table's contents, unless the batch is already committed."""
        self._write(df, batch_id)

    def _live(self, before: int | None = None) -> list[_BatchFolder]:
        return self._finished(before)[-1:]


class KeyedTable(BatchTable):
    """A merge-on-read table where each batch replaces all rows for the keys it contains.

    A batch writes only its own rows, so write cost scales with batch size rather than table size. Reads select
    the rows from the latest batch for each key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: str,
        key: list[str],
        **layout_options,
    ):
        super().__init__(spark, folder, columns, **layout_options)
        self.key = key

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert rows for new keys and replace rows for existing keys, unless the batch is already committed."""
        self._write(df, batch_id)

    def _current(self, df: DataFrame) -> DataFrame:
        latest_batch_id = F.max(_BATCH_COLUMN).over(Window.partitionBy(*self.key))
        return (
            df.withColumn("_newest", latest_batch_id)
            .filter(col(_BATCH_COLUMN) == col("_newest"))
            .drop("_newest")
        )
