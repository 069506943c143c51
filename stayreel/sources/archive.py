"""Restore a dataset's line tables to their source text format as input for file-based jobs.

Lines are copied unchanged. Each source file is restored as a folder of part files, one per task, because a single
file may be too large for one task to write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stayreel.sources.dataset import load_table
from stayreel.sources.workspace import new_scratch_path


def add_text_files(lines: DataFrame, root: str, by: Sequence[str] = ()) -> None:
    """Append the ``line`` column as text files under ``root``, partitioned by the columns in ``by``."""
    writer = lines.select(*by, "line").write.mode("append")
    (writer.partitionBy(*by) if by else writer).text(root)


def restore_text_files(
    spark: SparkSession, data_dir: str, table: str, by: Sequence[str] = ()
) -> str:
    """Write a line table as text files to a new shared scratch folder and return its path."""
    root = new_scratch_path(spark, table)
    add_text_files(load_table(spark, data_dir, table), root, by)
    return root
