"""Export each stage of the timeline job as tab-separated text for manual inspection."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
)

from stayreel.operators.joins import spread_join
from stayreel.operators.ordering import SortedRows, running_sum, sort_balanced
from stayreel.plans.travel.locating import place_lookup
from stayreel.sources.formats import PHOTO_FORMAT, PLACE_FORMAT, LineFormat
from stayreel.sources.sinks import write_lines
from stayreel.sources.text_files import Paths, read_lines
from stayreel.sources.workspace import materialize

UNSORTED_STAGES = ("raw", "lookup", "parsed")
SORTED_STAGES = ("by_date", "by_owner", "timelines")


def write_timeline_text(
    spark: SparkSession, photo_paths: Paths, place_path: str, output: str
) -> None:
    """Write the owner timelines and the five upstream stages as folders of unquoted text.

    Dates remain unvalidated strings. Reading a sorted stage's files in filename order yields its lines in sort order.
    """

    def write_stage(stage: str, df: DataFrame) -> DataFrame:
        lines = write_lines(
            df.select(concat_ws("\t", *df.columns).alias("line")), f"{output}/{stage}"
        )
        return LineFormat("\t", tuple(df.columns)).by_position(lines)

    raw = read_lines(spark, photo_paths).select("line")
    write_stage("raw", raw)
    lookup = write_stage(
        "lookup", place_lookup(PLACE_FORMAT.split(read_lines(spark, place_path)))
    )
    parsed = write_stage(
        "parsed", PHOTO_FORMAT.split(raw).select("place_id", "owner", "date_taken")
    )

    joined = spread_join(parsed, lookup, "place_id").select(
        "date_taken", "owner", "country"
    )
    by_date = write_stage("by_date", sort_balanced(joined, joined.columns))
    by_owner = SortedRows(
        by_date.select("owner", "date_taken", "country"),
        ["date_taken", "country"],
        keys=["owner"],
    )
    write_stage("by_owner", by_owner.rows())
    write_stage("timelines", by_owner.numbered("seq"))


def count_timeline_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count ``n`` of each distinct ``line`` per ``stage``, plus ``first_line_no`` for sorted stages."""
    stages = {
        stage: read_lines(spark, f"{folder}/{stage}").select("line")
        for stage in UNSORTED_STAGES
    }
    stages |= {
        stage: _read_numbered_lines(spark, f"{folder}/{stage}")
        for stage in SORTED_STAGES
    }
    labeled_dfs = (
        lines.withColumn("stage", lit(stage)) for stage, lines in stages.items()
    )
    lines = functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled_dfs
    )
    return lines.groupBy("stage", "line").agg(
        count("*").alias("n"), F.min("line_no").alias("first_line_no")
    )


def _read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``line`` with a global ``line_no`` across all files, sorting only the per-split line counts."""
    split_keys = ["file_name", "file_block_start"]
    position_columns = [
        *[f"_metadata.{name}" for name in split_keys],
        monotonically_increasing_id().alias("id"),
    ]
    lines = materialize(
        spark.read.text(folder).select(col("value").alias("line"), *position_columns)
    )
    split_counts = materialize(
        lines.groupBy(*split_keys).agg(
            count("*").alias("lines"), F.max("id").alias("last_id")
        )
    )
    cumulative_counts = materialize(
        running_sum(split_counts, [], split_keys, col("lines"), "last_no")
    )
    return spread_join(lines, cumulative_counts, split_keys).selectExpr(
        "line", "last_no - (last_id - id) AS line_no"
    )
