"""Idempotent travel jobs that publish catalog tables and views for SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from stayreel.functions.times import parse_time_sql
from stayreel.operators.joins import should_broadcast
from stayreel.operators.ordering import sort_balanced
from stayreel.plans.travel.locating import place_lookup
from stayreel.plans.travel.visits import SLICE_SECONDS, format_report_lines, visit_stats
from stayreel.sources.catalog import (
    RAW_TSV_OPTIONS,
    LOSSLESS_TSV_OPTIONS,
    NULL_MARKER,
    Database,
)

_PHOTO_SCHEMA = "photo_id string, owner string, tags string, date_taken string, place_id string, accuracy int"

_PHOTO_COUNTRIES_VIEW = """
    SELECT {hint} photo.owner, unix_timestamp({taken_at}) AS taken_epoch, place.country
    FROM {photos} AS photo JOIN {lookup} AS place USING (place_id)
"""

_FIRST_VISITS_VIEW = "SELECT owner, country, min(taken_epoch) AS first_epoch FROM {photos} GROUP BY owner, country"

# Deduplicate the lookup to avoid join fan-out; entries holds the original row count per place and country.
_LOCATED_PHOTOS_VIEW = """
    SELECT {hint} photo.owner, place.country, taken_at, place.entries
    FROM {photos} AS photo JOIN (SELECT *, count(*) AS entries FROM {lookup} GROUP BY ALL) AS place USING (place_id)
    LATERAL VIEW explode(array({taken_at})) AS taken_at
    WHERE place_id != '' AND photo.owner != '' AND place.country != '' AND taken_at IS NOT NULL
"""

# A persistent view must be defined in SQL, so this reimplements the stays operator: runs are detected per time slice,
# and only each slice's first and last run (null lane) are merged across the owner's slices.
_VISIT_DURATIONS_VIEW = """
    WITH slices AS (
        SELECT owner, floor(unix_timestamp(taken_at) / {width}) AS slice_no,
            sort_array(collect_set(struct(taken_at, country))) AS seen
        FROM {located} GROUP BY owner, slice_no
    ), runs AS (
        SELECT owner, slice_no, element_at(seen, -1).taken_at AS last_at,
            filter(seen, (photo, i) -> NOT photo.country <=> get(seen, i - 1).country) AS starts
        FROM slices
    ), pieces AS (
        SELECT owner, last_at, inline(transform(starts, (photo, i) -> struct(
            photo.country, photo.taken_at AS started_at, get(starts, i + 1).taken_at AS next_at, i = 0 AS is_first,
            if(i BETWEEN 1 AND size(starts) - 2, slice_no, NULL) AS lane
        )))
        FROM runs
    ), linked AS (
        SELECT owner, lane, country, started_at, coalesce(next_at, lead(started_at) OVER in_lane, last_at) AS until,
            NOT (is_first AND country <=> lag(country) OVER in_lane) AS opens,
            NOT (next_at IS NULL AND country <=> lead(country) OVER in_lane) AS closes
        FROM pieces WINDOW in_lane AS (PARTITION BY owner, lane ORDER BY started_at, country)
    ), joined AS (
        SELECT *, if(closes, until, lead(until) OVER in_lane) AS ended_at
        FROM linked WHERE opens OR closes WINDOW in_lane AS (PARTITION BY owner, lane ORDER BY started_at, country)
    )
    SELECT owner, country, started_at, ended_at, unix_timestamp(ended_at) - unix_timestamp(started_at) AS seconds
    FROM joined WHERE opens
"""


def publish_place_lookup(
    database: Database,
    places: DataFrame,
    *,
    name: str = "place_lookup",
    location: str | None = None,
    country_source: str = "url",
) -> DataFrame:
    """Overwrite the tab-delimited place-to-country lookup table, creating it at ``location`` if it does not exist."""
    lookup = place_lookup(places, country_source)
    if not lookup.filter(
        lit(NULL_MARKER).isin(col("place_id"), col("country"))
    ).isEmpty():
        raise ValueError(
            f"the gazetteer holds {NULL_MARKER!r}, which the table would return as null"
        )
    database.declare_table(
        name,
        "place_id string, country string",
        location=location,
        delimited=LOSSLESS_TSV_OPTIONS,
    )
    return database.overwrite(name, sort_balanced(lookup, ["place_id"]))


def publish_visit_report(
    database: Database, photo_folder: str, places: DataFrame
) -> DataFrame:
    """Write one line of visit statistics per owner to the ``results`` table and return it.

    Also publishes ``place_lookup``, the external table ``photo_files`` over the photo folder, the view
    ``located_photos`` and its dependent view ``visit_durations``. Countries are parsed from place URLs.
    """
    database.drop(
        views=["visit_durations", "located_photos"],
        tables=["place_lookup", "photo_files", "results"],
    )
    publish_place_lookup(database, places)
    photo_table = database.declare_table(
        "photo_files", _PHOTO_SCHEMA, location=photo_folder, delimited=RAW_TSV_OPTIONS
    )
    located_view = database.define_view(
        "located_photos",
        _render_join_view(_LOCATED_PHOTOS_VIEW, database, photo_table, "place_lookup"),
    )
    visits_view = database.define_view(
        "visit_durations",
        _VISIT_DURATIONS_VIEW.format(located=located_view, width=SLICE_SECONDS),
    )

    database.declare_table("results", "answer string")
    return database.overwrite(
        "results", format_report_lines(visit_stats(database.spark.table(visits_view)))
    )


def publish_first_visits(
    database: Database, photo_table: str, place_table: str
) -> DataFrame:
    """Publish and return the ``first_visits`` view over two catalog tables: the earliest time per owner and country.

    It depends on the view ``photo_countries`` and the table ``raw_place_lookup``. Countries keep their raw URL
    spelling, and photos are not filtered by owner, country or date.
    """
    database.drop(
        views=["first_visits", "photo_countries"], tables=["raw_place_lookup"]
    )
    publish_place_lookup(
        database,
        database.spark.table(place_table),
        name="raw_place_lookup",
        country_source="raw-url",
    )
    join_sql = _render_join_view(
        _PHOTO_COUNTRIES_VIEW, database, photo_table, "raw_place_lookup"
    )
    photos_view = database.define_view("photo_countries", join_sql)
    return database.spark.table(
        database.define_view(
            "first_visits", _FIRST_VISITS_VIEW.format(photos=photos_view)
        )
    )


def preview_first_visits(first_visits: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` (owner, country) pairs with their row count ``n``, to spot-check uniqueness."""
    counts = first_visits.groupBy("owner", "country").agg(count("*").alias("n"))
    return counts.orderBy("owner", "country").limit(limit)


def _render_join_view(
    template: str, database: Database, photo_table: str, lookup_name: str
) -> str:
    """Render the SQL of a view joining photos to a lookup table, with a broadcast hint if its current size allows."""
    lookup_table = database.full_name(lookup_name)
    read_table = database.spark.table
    hint = (
        "/*+ BROADCAST(place) */"
        if should_broadcast(read_table(lookup_table), read_table(photo_table))
        else ""
    )
    return template.format(
        hint=hint,
        photos=photo_table,
        lookup=lookup_table,
        taken_at=parse_time_sql("photo.date_taken"),
    )
