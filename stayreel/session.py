"""Spark session setup and partition sizing."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Optimize skewed joins even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # By default a task opens one file per partition (up to 200), so a few tasks can exceed a 1,024 open file limit.
    "spark.shuffle.sort.bypassMergeThreshold": "16",
    # Recording the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loops and micro-batches rerun the same stages, so cache the generated code to avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}

_MIN_BYTES_PER_TASK = 2**20


def build_session(
    app_name: str = "stayreel",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. The recommended settings affect only performance, never results."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_optimized_plan(df: DataFrame):
    """Return the optimized logical plan from the JVM, since PySpark can only print plan size statistics."""
    return df._jdf.queryExecution().optimizedPlan()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, which is based on file sizes and tends to be high after a join or aggregation."""
    return _get_optimized_plan(df).stats().sizeInBytes()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if nothing is to be broadcast."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def choose_num_partitions(
    df: DataFrame, bytes_per_task: int = _MIN_BYTES_PER_TASK
) -> int:
    """Choose a partition count for a shuffle that Spark must not coalesce.

    The count starts at one per core, grows with input size and is capped at the session's shuffle partitions.
    Input size is summed over the plan's leaf scans, because Spark estimates a join as the product of its input sizes.
    """
    spark = df.sparkSession
    scans = _get_optimized_plan(df).collectLeaves()
    input_bytes = sum(
        scans.apply(index).stats().sizeInBytes() for index in range(scans.size())
    )
    target_partitions = max(
        spark.sparkContext.defaultParallelism, input_bytes // bytes_per_task
    )
    return min(get_shuffle_partitions(spark), target_partitions)


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session that inherits this one's config and applies ``settings`` without affecting the original."""
    isolated_session = spark.newSession()
    inherited = {
        key: value
        for key, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(key)
    }
    for key, value in {**inherited, **settings}.items():
        isolated_session.conf.set(key, value)
    return isolated_session


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
