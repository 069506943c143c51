"""Readers that load text files as DataFrames with one row per line."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    instr,
    lit,
    replace,
    substr,
    substring_index,
    try_url_decode,
    when,
)

from stayreel.sources.files import create_file_stream_reader

Paths = str | Sequence[str]


def _select_line_and_path(df: DataFrame) -> DataFrame:
    return df.select(
        col("value").alias("line"), col("_metadata.file_path").alias("path")
    )


def read_lines(spark: SparkSession, paths: Paths, header: bool = False) -> DataFrame:
    """Read any mix of files, directories and glob patterns in one scan, as ``line`` and its source ``path``.

    Directories are not read recursively. A file listed twice, directly or through its directory, is read twice.
    With ``header``, all files must start with the same header line, and every occurrence of that line is dropped.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    if not paths:
        return spark.createDataFrame([], "line string, path string")
    lines = _select_line_and_path(spark.read.text(paths))
    header_row = (
        lines.filter(col("_metadata.file_block_start") == 0).first() if header else None
    )
    return lines.filter(col("line") != header_row.line) if header_row else lines


def read_lines_recursive(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read each file under ``root`` once, as ``line`` and ``path``."""
    return _select_line_and_path(spark.read.text(root, recursiveFileLookup=True))


def stream_lines_recursive(spark: SparkSession, root: str) -> DataFrame:
    """Stream files arriving in ``root`` or any of its subdirectories, as ``line`` and ``path``."""
    return _select_line_and_path(
        create_file_stream_reader(spark).text(root, recursiveFileLookup=True)
    )


def _percent_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def get_path_segment(path: Column | str, levels_up: int) -> Column:
    """Return a path segment without decoding it: the file name (``levels_up`` 0), its directory (1), and so on."""
    return substring_index(substring_index(path, "/", -levels_up - 1), "/", 1)


def decode_path_segment(segment: Column) -> Column:
    """Percent-decode a :func:`get_path_segment` result. For a partition such as ``folder=d01``, return its value."""
    name = _percent_decode(segment)
    partition_value = substr(name, instr(name, "=") + 1)
    return when(name.contains("="), _percent_decode(partition_value)).otherwise(name)


def get_decoded_basename(path: str) -> str:
    """Return the last segment of a path in the form that :func:`decode_path_segment` produces."""
    name = path.rstrip("/").rpartition("/")[2]
    return unquote(name.partition("=")[2]) if "=" in name else name
