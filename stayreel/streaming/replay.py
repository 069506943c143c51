"""Replays stored batches as a file stream to backfill a streaming job or rebuild its result."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stayreel.session import choose_num_partitions, temporary_settings
from stayreel.sources.workspace import new_scratch_path
from stayreel.streaming.jobs import StreamJob, list_batch_ids

# Every micro-batch runs one task per partition in each stage, even though it contains only a fraction of the rows.
_BYTES_PER_PARTITION = 2**24


def iter_batches(df: DataFrame, batch_col: str) -> Iterator[DataFrame]:
    """Split ``df`` into one DataFrame per batch, in ascending ``batch_col`` order."""
    return (
        df.filter(col(batch_col) == batch_id)
        for batch_id in list_batch_ids(df, batch_col)
    )


def replay(job: StreamJob, df: DataFrame) -> DataFrame:
    """Write the batches to an input directory one at a time, resume the job after each, and return its result."""
    spark = df.sparkSession
    input_dir = new_scratch_path(spark, "inbox")
    # The number of state store partitions is fixed when a query first starts, and Spark never coalesces them.
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(
            choose_num_partitions(df, _BYTES_PER_PARTITION)
        )
    }
    for batch_df in iter_batches(df, "batch_no"):
        batch_df.write.mode("append").parquet(input_dir)
        with temporary_settings(spark, shuffle_conf):
            query = job.follow(
                spark.readStream.schema(df.schema).parquet(input_dir), availableNow=True
            )
        query.awaitTermination()
    return job.result()
