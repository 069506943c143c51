"""Country extraction from gazetteer entries and great-circle distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    col,
    cos,
    get,
    lit,
    radians,
    regexp_extract,
    sin,
    sqrt,
    substring_index,
    translate,
    trim,
    when,
)

from stayreel.functions.text import split_literal

EARTH_RADIUS_KM = 6371.0


def country_from_name(place_name: Column | str, *, raw: bool = False) -> Column:
    """Extract the last component of ``Town, Region, Country``. With ``raw``, surrounding spaces are preserved."""
    country = substring_index(place_name, ",", -1)
    return country if raw else trim(country)


def country_from_url(place_url: Column | str, *, raw: bool = False) -> Column:
    """Extract ``A`` from ``/A/B``, or null if there is no slash. With ``raw``, ``+`` is not converted to a space.

    Percent-encoding is never decoded.
    """
    country = get(split_literal(place_url, "/"), 1)
    return country if raw else translate(country, "+", " ")


def url_path_prefixes(place_url: Column | str, depth: int) -> Column:
    """Return the path prefixes up to ``depth`` or the first empty segment: ``["/", "/A", "/A/B"]`` for ``/A/B``."""
    prefixes = [
        regexp_extract(place_url, rf"\A[^/]*((?:/[^/]+){{{n}}})", 1)
        for n in range(1, depth + 1)
    ]
    return F.filter(array(lit("/"), *prefixes), lambda path: path != "")


def is_valid_coordinate(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Check that the latitude and longitude columns, in degrees, are within their valid ranges."""
    return col(latitude).between(-90, 90) & col(longitude).between(-180, 180)


def great_circle_km(start: Column, end: Column) -> Column:
    """Compute the haversine distance in km between two structs with ``latitude`` and ``longitude`` in degrees."""
    sin_half_dlat = sin(radians(end["latitude"] - start["latitude"]) / 2)
    sin_half_dlon = sin(radians(end["longitude"] - start["longitude"]) / 2)
    cos_lat_product = cos(radians(start["latitude"])) * cos(radians(end["latitude"]))
    half_chord = sqrt(
        sin_half_dlat * sin_half_dlat + cos_lat_product * sin_half_dlon * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_KM * asin(when(half_chord > 1, 1.0).otherwise(half_chord))
