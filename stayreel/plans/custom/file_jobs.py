"""The visit report from text files, with a caller's own rule for what a visit is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor

from stayreel.functions.text import is_non_empty
from stayreel.functions.times import epoch_seconds
from stayreel.operators.scripts import transform_with_script
from stayreel.plans.travel.locating import located_photos, expand_by_gazetteer_entries
from stayreel.plans.travel.visits import DAY_COLUMNS, format_report_lines
from stayreel.sources.formats import PHOTO_FORMAT, PLACE_FORMAT
from stayreel.sources.sinks import write_lines
from stayreel.sources.text_files import Paths, read_lines
from stayreel.sources.workspace import materialize


def compute_durations_with_script(
    photos: DataFrame, places: DataFrame, script: str, cut_by: Column | None = None
) -> DataFrame:
    """The ``owner``, ``country`` and ``duration`` in days that a script prints. Countries come from the places' URLs.

    The script reads the owner, country and epoch ``second`` of every located photo, each owner's together and sorted
    by time and country. ``cut_by`` is as for :func:`transform_with_script`.
    """
    located = expand_by_gazetteer_entries(located_photos(photos, places, source="url"))
    rows = located.select("owner", "country", epoch_seconds("taken_at").alias("second"))
    columns = "owner string, country string, duration double"
    return transform_with_script(
        rows, ["owner"], ["second", "country"], script, columns, cut_by=cut_by
    )


def write_scripted_visits(
    spark: SparkSession,
    photo_paths: Paths,
    place_path: str,
    script: str,
    output: str,
    cut_seconds: int | None = None,
) -> DataFrame:
    """Write one line of visit statistics per owner, from the durations that your own script prints.

    Returns the unrounded statistics. Fields are taken by position, so a line may have too few or too many. A script
    that fails leaves the earlier output as it was. If its result doesn't change when histories are cut at every
    multiple of ``cut_seconds``, giving that spreads a busy owner over many tasks.
    """
    photos = PHOTO_FORMAT.by_position(read_lines(spark, photo_paths)).filter(
        is_non_empty("place_id")
    )
    places = PLACE_FORMAT.by_position(read_lines(spark, place_path))
    cut_by = floor(col("second") / cut_seconds) if cut_seconds else None
    durations = compute_durations_with_script(photos, places, script, cut_by)

    figures = [
        figure("duration").alias(name)
        for figure, name in zip((F.max, F.min, avg, F.sum), DAY_COLUMNS)
    ]
    stats = materialize(
        durations.groupBy("owner", "country").agg(count("*").alias("visits"), *figures)
    )
    write_lines(format_report_lines(stats, order=["country"]), output)
    return stats
