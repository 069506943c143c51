"""From photos and the gazetteer to who was in which country when."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, lit, sequence

from stayreel.functions.geography import country_from_name, country_from_url
from stayreel.functions.text import prevent_pushdown, is_non_empty
from stayreel.functions.times import SECONDS_PER_WEEK, parse_time, time_bucket
from stayreel.operators.as_of import as_of_join
from stayreel.operators.joins import spread_join
from stayreel.sources.workspace import materialize

COUNTRY_SOURCES = {
    "name": lambda: country_from_name("place_name"),
    "raw-name": lambda: country_from_name("place_name", raw=True),
    "url": lambda: country_from_url("place_url"),
    "raw-url": lambda: country_from_url("place_url", raw=True),
}


def place_lookup(places: DataFrame, source: str = "name") -> DataFrame:
    """``place_id`` and ``country`` of every gazetteer row, repeats and missing countries included."""
    return places.select("place_id", COUNTRY_SOURCES[source]().alias("country"))


def get_known_countries(places: DataFrame, source: str = "name") -> DataFrame:
    """Each ``place_id`` once for each ``country`` that it lies in, with the gazetteer ``entries`` that say so."""
    named = place_lookup(places, source).filter(is_non_empty("country"))
    return named.groupBy("place_id", "country").agg(count("*").alias("entries"))


def select_with_taken_at(photos: DataFrame, *columns: str) -> DataFrame:
    """The given columns and ``taken_at``, which is null unless ``date_taken`` is a real time."""
    return photos.select(
        *columns, prevent_pushdown(parse_time("date_taken")).alias("taken_at")
    )


def filter_dated_photos(photos: DataFrame, *more_columns: str) -> DataFrame:
    """``owner``, ``place_id`` and ``taken_at`` of the photos that have an owner and a real time."""
    owned = photos.filter(is_non_empty("owner"))
    return select_with_taken_at(owned, *more_columns, "owner", "place_id").filter(
        col("taken_at").isNotNull()
    )


def located_photos(
    photos: DataFrame, places: DataFrame, *more_columns: str, source: str = "name"
) -> DataFrame:
    """``owner``, ``taken_at`` and ``country`` of the photos that have all three.

    A photo comes once for each country of its place. Repeats in the gazetteer don't multiply it; they are counted
    in ``entries``. Photos that are left out never split a visit.
    """
    located = spread_join(
        filter_dated_photos(photos, *more_columns),
        get_known_countries(places, source),
        "place_id",
    )
    return located.select(*more_columns, "owner", "taken_at", "country", "entries")


def expand_by_gazetteer_entries(located: DataFrame) -> DataFrame:
    """Located photos as a plain join gives them: once for each gazetteer row of their place."""
    return located.withColumn("entries", explode(sequence(lit(1), "entries"))).drop(
        "entries"
    )


def forward_fill_countries(photos: DataFrame, places: DataFrame) -> DataFrame:
    """Give each dated photo without a usable place the country of its owner's latest located photo so far."""
    unplaced = spread_join(
        filter_dated_photos(photos, "photo_id"),
        get_known_countries(places),
        "place_id",
        "left_anti",
    )
    history = located_photos(photos, places)
    week = time_bucket("taken_at", SECONDS_PER_WEEK)
    answered = as_of_join(
        materialize(unplaced.drop("place_id")),
        history,
        ["owner"],
        "taken_at",
        "country",
        week,
    )
    return answered.select("photo_id", "owner", "taken_at", "country")
