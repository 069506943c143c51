"""Maintain the current version of every photo."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from stayreel.sources.batch_tables import KeyedTable
from stayreel.sources.dataset import PHOTO_BATCH_SCHEMA
from stayreel.streaming.jobs import IncrementalJob


class CurrentPhotos(IncrementalJob):
    """Upsert photos by ``photo_id``. A later batch overwrites the entire row, even with null values."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            folder,
            KeyedTable(spark, f"{folder}/photos", PHOTO_BATCH_SCHEMA, key=["photo_id"]),
        )

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        # Versions within a batch have no ordering, so deduplicate by the maximum struct to keep reruns deterministic.
        version = struct(
            "batch_no", "date_taken", "place_id", "tags", "owner", "accuracy"
        )
        deduplicated_df = batch_df.groupBy("photo_id").agg(
            F.max(version).alias("winner")
        )
        self.table.upsert(deduplicated_df.select("photo_id", "winner.*"), batch_id)
