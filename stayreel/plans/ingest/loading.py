"""Load text files into typed tables and narrow extracts. Each job returns a lazy DataFrame over its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    count,
    count_distinct,
    length,
    lit,
    nullif,
    year,
)

from stayreel.sources.formats import (
    parse_movies,
    parse_photos,
    parse_places,
    parse_ratings,
)
from stayreel.sources.sinks import write_lines, write_table
from stayreel.sources.text_files import Paths, read_lines, read_lines_recursive

PARSERS = {
    "photos": parse_photos,
    "places": parse_places,
    "movies": parse_movies,
    "ratings": parse_ratings,
}


def load_table(
    spark: SparkSession, kind: str, paths: Paths, output: str, header: bool = False
) -> DataFrame:
    """Load photo, place, movie or rating files into a Parquet table.

    Lines with the wrong number of fields are dropped. Invalid values become null and their rows are kept.
    """
    return write_table(
        PARSERS[kind](read_lines(spark, paths, header).select("line")), output
    )


def write_photo_extract(
    spark: SparkSession, photo_paths: Paths, output: str
) -> DataFrame:
    """Write one ``owner, date_taken, place_id`` line per photo, using the raw field values."""
    photos = parse_photos(read_lines(spark, photo_paths))
    return write_lines(
        photos.select(
            concat_ws(", ", "owner", "date_taken", "place_id").alias("value")
        ),
        output,
    )


def compact_photos(spark: SparkSession, photo_root: str, output: str) -> DataFrame:
    """Compact all photo files under a directory into a table partitioned by ``taken_year`` (0 for invalid dates).

    The rebalance merges small partitions and splits large ones by ``spark.sql.adaptive.advisoryPartitionSizeInBytes``,
    so the output file count depends on the data size rather than the number of input files.
    """
    photos = parse_photos(read_lines_recursive(spark, photo_root).select("line"))
    photos_with_year = photos.withColumn(
        "taken_year", coalesce(year("taken_at"), lit(0))
    ).drop("taken_at")
    return write_table(
        photos_with_year.hint("rebalance", "taken_year"),
        output,
        partition_by=["taken_year"],
    )


def summarize_yearly_partitions(compacted: DataFrame) -> DataFrame:
    """Count the photos, distinct owners and tag characters in each partition of a compacted table."""
    return compacted.groupBy("taken_year").agg(
        count("*").alias("photos"),
        count_distinct(nullif("owner", lit(""))).alias("owners"),
        F.sum(length("tags")).alias("tag_chars"),
    )
