"""Shared storage for intermediate data that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stayreel.session import temporary_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the shared directory configured in ``spark.checkpoint.dir``.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="stayreel-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def unique_name(purpose: str) -> str:
    """Generate a directory, database or view name that is unique across runs."""
    return f"{purpose}_{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory. Paths are grouped by application so they can expire together."""
    return f"{shared_folder(spark)}/{spark.sparkContext.applicationId}/{unique_name(purpose)}"


def materialize(
    rows: DataFrame, target_session: SparkSession | None = None
) -> DataFrame:
    """Write a DataFrame to Parquet in the shared directory and read it back, so it survives executor loss.

    This also gives Spark accurate size statistics for choosing broadcast joins and allows column pruning.
    The result is read with ``target_session``, if given.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return (target_session or rows.sparkSession).read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame, *, eager: bool = True) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory to truncate its lineage.

    Unlike :func:`materialize`, this preserves partitioning and ordering.
    """
    shared_folder(rows.sparkSession)
    return rows.checkpoint(eager)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed.

    Nothing is written to the shared directory, so this is safe to repeat in a long-running stream.
    """
    with temporary_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
