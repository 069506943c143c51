"""Writers for job outputs. Each overwrites the previous output and returns a lazy DataFrame over the written data.

Output directories carry a marker file. Non-empty, unmarked directories are rejected, so a mistyped path loses no data.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set

from stayreel.sources import files
from stayreel.sources.text_files import get_decoded_basename

_OUTPUT_MARKER = "_STAYREEL_OUTPUT"

# Temporary directories that Spark leaves behind when a write is interrupted.
_TEMP_DIRS_GLOB = "{_temporary,.spark-staging-*}"


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[None]:
    """Guard a block that overwrites a directory, which must be missing, empty or a previous output.

    The marker file is kept in the parent directory during the write, so a run interrupted at any point can be retried.
    """
    parent, _, name = files.qualify_path(spark, folder).rpartition("/")
    marker_path = f"{folder}/{_OUTPUT_MARKER}"
    temp_marker_path = f"{parent}/.{name}{_OUTPUT_MARKER}"
    if files.exists(spark, marker_path):
        files.move(spark, marker_path, temp_marker_path)
    elif not files.exists(spark, temp_marker_path):
        if files.matching(spark, folder, "*") != files.matching(
            spark, folder, _TEMP_DIRS_GLOB
        ):
            raise FileExistsError(f"{folder} holds files that aren't an earlier output")
        files.touch(spark, temp_marker_path)
    try:
        yield
    finally:
        files.move(spark, temp_marker_path, marker_path)


def write_table(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame as a Parquet table."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    with replacing(df.sparkSession, folder):
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)


def write_json_records(
    df: DataFrame, folder: str, *, one_file: bool = False
) -> DataFrame:
    """Write a DataFrame as JSON Lines, which preserves nesting and distinguishes nulls from empty strings.

    ``one_file`` writes the result to a single sorted file and is intended for small reports.
    """
    output_df = df.repartition(1).sortWithinPartitions(*df.columns) if one_file else df
    with replacing(df.sparkSession, folder):
        output_df.write.mode("overwrite").json(folder)
    return df.sparkSession.read.schema(df.schema).json(folder, mode="FAILFAST")


def overwrite_json_partitions(
    df: DataFrame, root: str, column: str, partition_values: Sequence[str]
) -> DataFrame:
    """Write JSON Lines partitioned by ``column``, overwriting only the partitions in ``partition_values``.

    A listed partition with no new rows is emptied, so it keeps no stale data from a previous run.
    """
    spark = df.sparkSession
    observation = Observation()
    observed = df.observe(observation, collect_set(column).alias("names"))
    with replacing(spark, root):
        observed.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy(column).json(root)
        empty_partitions = set(partition_values).difference(
            observation.get.get("names", ())
        )
        for partition_dir in files.matching(spark, root, f"{column}=*"):
            if get_decoded_basename(partition_dir) in empty_partitions:
                df.drop(column).limit(0).write.mode("overwrite").json(partition_dir)
    stored = spark.read.schema(df.schema).json(root, mode="FAILFAST")
    return stored.filter(col(column).isin(*partition_values)).select(*df.columns)


def write_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Write a single string column as unquoted lines of text."""
    with replacing(lines.sparkSession, folder):
        lines.write.mode("overwrite").text(folder)
    return lines.sparkSession.read.text(folder).toDF(*lines.columns)
