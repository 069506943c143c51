"""Quarantine the malformed lines that the file jobs silently drop, so they can be inspected."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, get, lit, when

from stayreel.functions.text import parse_decimal, split_literal, strip_blanks
from stayreel.sources.formats import (
    MOVIE_FORMAT,
    PHOTO_FORMAT,
    PLACE_FORMAT,
    RATING_FORMAT,
    LineFormat,
)
from stayreel.sources.sinks import write_table
from stayreel.sources.text_files import Paths, read_lines

SOURCE_FORMATS = {
    "photo_lines": PHOTO_FORMAT,
    "place_lines": PLACE_FORMAT,
    "movie_lines": MOVIE_FORMAT,
    "rating_lines": RATING_FORMAT,
}


def find_malformed_lines(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Return the lines that don't match the format, with a ``reason`` and the field count in ``fields``.

    The reason is ``field_count``, or ``bad_rating`` for a complete rating line with a non-numeric rating.
    """
    reason = when(~line_format.is_complete(), "field_count")
    if "rating" in line_format.fields:
        rating = get(
            split_literal("line", line_format.separator),
            line_format.fields.index("rating"),
        )
        reason = reason.when(parse_decimal(strip_blanks(rating)).isNull(), "bad_rating")
    return lines.withColumns(
        {"reason": reason, "fields": line_format.field_count()}
    ).dropna(subset="reason")


def quarantine_malformed(
    spark: SparkSession, paths: Mapping[str, Paths], output: str
) -> DataFrame:
    """Write each distinct malformed line unchanged, with its source, rejection reason and occurrence count.

    ``paths`` maps source names from ``SOURCE_FORMATS`` to their files.
    """
    malformed_dfs = [
        find_malformed_lines(
            read_lines(spark, source_paths), SOURCE_FORMATS[source]
        ).withColumn("source", lit(source))
        for source, source_paths in paths.items()
    ]
    grouped = reduce(DataFrame.unionByName, malformed_dfs).groupBy(
        "source", "line", "reason", "fields"
    )
    return write_table(grouped.agg(count("*").alias("n")), output)
