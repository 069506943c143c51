"""File system operations that Spark's readers and writers don't provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the qualified path (see :func:`qualify_path`) as a URI, escaping spaces and other special characters."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths in a folder that match a glob pattern, or an empty list if the folder does not exist."""
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    file_system, hadoop_path = _get_filesystem_and_path(
        spark, f"{escaped_folder}/{pattern}"
    )
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. Fails if the file exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.create(hadoop_path, False).close()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file within its file system, creating the target's parent folder if needed."""
    (file_system, source_path), (_, target_path) = _get_filesystem_and_path(
        spark, source
    ), _get_filesystem_and_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path) and not file_system.exists(
        target_path
    ):
        raise OSError(f"{source} could not be moved to {target}")


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file within or across file systems."""
    hadoop = spark._jvm.org.apache.hadoop
    hadoop.fs.FileUtil.copy(
        *_get_filesystem_and_path(spark, source),
        *_get_filesystem_and_path(spark, target),
        False,
        spark._jsc.hadoopConfiguration(),
    )


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a streaming reader that picks up incoming files regardless of their age.

    By default, Spark skips files that are more than a week older than the newest file.
    """
    return spark.readStream.option("maxFileAge", "36500d")
