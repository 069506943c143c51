"""Sessionize photos into country visits and compute visit statistics.

A visit is a run of consecutive photos in one country, with each owner's photos ordered by (time, country). It
starts at its first photo and ends when the next visit starts; the final visit ends at the owner's last photo.
There is no inactivity timeout and zero-length visits are allowed, so an owner's visit durations sum to the time
between their first and last photo.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    struct,
    when,
)

from stayreel.functions.lists import collect_ordered_list
from stayreel.functions.text import is_non_empty
from stayreel.functions.times import (
    SECONDS_PER_HOUR,
    epoch_seconds,
    parse_time,
    time_bucket,
    rounded_days,
    seconds_between,
)
from stayreel.operators.joins import spread_join
from stayreel.operators.stays import compute_stays
from stayreel.plans.travel.locating import (
    get_known_countries,
    place_lookup,
    select_with_taken_at,
)

DAY_COLUMNS = ("max_days", "min_days", "avg_days", "total_days")
STAT_COLUMNS = ("country", "visits", *DAY_COLUMNS)
_FIRST_VISIT_ORDER = ("first_visit_at", "country")

# Timestamps have second precision, so a time bucket has at most 10,800 distinct timestamps per country,
# regardless of how many photos an owner has.
SLICE_SECONDS = 3 * SECONDS_PER_HOUR

_VISIT_COLUMN_MAPPING = {
    "stay_no": "visit_no",
    "state": "country",
    "weight": "photos",
    "previous_state": "previous_country",
    "next_state": "next_country",
}


def time_slice() -> Column:
    """Return the time bucket of a photo, used to partition its owner's history."""
    return time_bucket("taken_at", SLICE_SECONDS)


def find_visits(
    located_photos: DataFrame,
    keys: Sequence[str] = ("owner",),
    *,
    count_photos: bool = False,
) -> DataFrame:
    """Sessionize the located photos of each key and return one row per visit.

    Each row has ``visit_no``, ``country``, the timestamps ``started_at``, ``last_seen_at`` and ``ended_at``, the
    duration in ``seconds``, ``previous_country`` and ``next_country``. Setting ``count_photos`` adds ``photos``,
    which counts each photo once per matching gazetteer entry.
    """
    weight = col("entries") if count_photos else None
    visits = compute_stays(
        located_photos, keys, "taken_at", "country", time_slice(), weight
    ).withColumnsRenamed(_VISIT_COLUMN_MAPPING)
    return visits.withColumn("seconds", seconds_between("started_at", "ended_at"))


def remove_blips(visits: DataFrame, min_seconds: int = SECONDS_PER_HOUR) -> DataFrame:
    """Drop short visits that are likely geotagging errors and recompute the remaining visits.

    A blip is a visit shorter than ``min_seconds`` between two visits to the same country. A single mistagged photo
    creates one and splits the real visit in two; removing it merges the two parts again.
    """
    is_blip = (col("previous_country") == col("next_country")) & (
        col("seconds") < min_seconds
    )
    boundary_times = explode(array("started_at", "last_seen_at")).alias("taken_at")
    return find_visits(
        visits.filter(~is_blip.eqNullSafe(True)).select(
            "owner", "country", boundary_times
        )
    )


def compute_visit_totals(visits: DataFrame) -> DataFrame:
    """Return the number of ``visits`` and their ``total_seconds`` per owner and country."""
    return visits.groupBy("owner", "country").agg(
        count("*").alias("visits"), F.sum("seconds").alias("total_seconds")
    )


def visit_stats(
    visits: DataFrame, keys: Sequence[str] = ("owner",), more: Sequence[Column] = ()
) -> DataFrame:
    """Return the first visit time, visit count, and max, min, mean and total duration per key and country.

    Durations are aggregated in whole seconds before being converted to days and rounded to one decimal place.
    ``more`` supplies additional aggregate expressions.
    """
    return visits.groupBy(*keys, "country").agg(
        F.min("started_at").alias("first_visit_at"),
        count("*").alias("visits"),
        rounded_days(F.max("seconds")).alias("max_days"),
        rounded_days(F.min("seconds")).alias("min_days"),
        rounded_days(F.sum("seconds"), count("*")).alias("avg_days"),
        rounded_days(F.sum("seconds")).alias("total_days"),
        *more,
    )


def _collect_in_first_visit_order(entry: Column) -> Column:
    return collect_ordered_list(entry, _FIRST_VISIT_ORDER)


def nest_stats(stats: DataFrame, keys: Sequence[str] = ("owner",)) -> DataFrame:
    """Return one row per key with its statistics nested in a ``countries`` array, ordered by first visit."""
    return stats.groupBy(*keys).agg(
        _collect_in_first_visit_order(struct(*STAT_COLUMNS)).alias("countries")
    )


def format_report_lines(
    stats: DataFrame, order: Sequence[str] = _FIRST_VISIT_ORDER
) -> DataFrame:
    """One ``answer`` per owner, such as ``ann Peru(2,4.0,1.0,2.5,5.0), Chile(1,2.0,2.0,2.0,2.0)``."""
    metrics = concat_ws(
        ",", "visits", *[col(name).cast("decimal(12, 1)") for name in DAY_COLUMNS]
    )
    entries = collect_ordered_list(
        concat("country", lit("("), metrics, lit(")")), order
    )
    line = concat_ws(" ", "owner", array_join(entries, ", "))
    return stats.groupBy("owner").agg(line.alias("answer")).select("answer")


def build_owner_summaries(photos: DataFrame, places: DataFrame) -> DataFrame:
    """Build nested visit statistics for every owner with a photo in a known country.

    ``countries`` is empty if none of those photos has a valid date.
    """
    photos_with_owner = select_with_taken_at(
        photos.filter(is_non_empty("owner")), "owner", "place_id"
    )
    located_photos = spread_join(
        photos_with_owner, get_known_countries(places), "place_id"
    )
    # Process undated photos as a separate group that produces no entry, to avoid a second scan for them.
    placeholder_time = expr("TIMESTAMP_NTZ '1970-01-01'")
    flagged_photos = located_photos.withColumns(
        {
            "dated": col("taken_at").isNotNull(),
            "taken_at": coalesce("taken_at", placeholder_time),
        }
    )
    stats = visit_stats(
        find_visits(flagged_photos, ["owner", "dated"]), ["owner", "dated"]
    )
    entry = when(col("dated"), struct(*STAT_COLUMNS))
    return stats.groupBy("owner").agg(
        _collect_in_first_visit_order(entry).alias("countries")
    )


def get_first_photo_per_country(photos: DataFrame, places: DataFrame) -> DataFrame:
    """Return the earliest valid timestamp and the photo count per owner and country.

    The country is taken verbatim from the place URL. Rows with a missing owner, country or date are retained.
    """
    photo_times = photos.select(
        "owner", "place_id", epoch_seconds(parse_time("date_taken")).alias("epoch")
    )
    joined = spread_join(photo_times, place_lookup(places, "raw-url"), "place_id")
    return joined.groupBy("owner", "country").agg(
        F.min("epoch").alias("first_epoch"), count("*").alias("photos")
    )
