"""Detect owners who travel together from co-occurrence by place and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, struct

from stayreel.functions.text import is_non_empty
from stayreel.operators.graphs import connected_components
from stayreel.operators.joins import spread_join
from stayreel.operators.recurring_crowds import recurring_pairs
from stayreel.operators.similar_sets import compute_set_signatures
from stayreel.plans.travel.locating import filter_dated_photos
from stayreel.sources.workspace import materialize


def _get_daily_presence(photos: DataFrame) -> DataFrame:
    dated_photos = filter_dated_photos(photos.filter(is_non_empty("place_id")))
    return dated_photos.select(
        "owner", col("taken_at").cast("date").alias("day"), "place_id"
    )


def find_companion_pairs(photos: DataFrame, min_days: int = 3) -> DataFrame:
    """Find pairs of owners who took photos at the same place on at least ``min_days`` distinct days."""
    return recurring_pairs(
        _get_daily_presence(photos), "owner", "day", min_days, ["place_id"]
    ).withColumnsRenamed(
        {
            "a": "owner_a",
            "b": "owner_b",
            "occasions": "shared_days",
            "first": "first_day",
            "last": "last_day",
        }
    )


def build_companion_edges(photos: DataFrame, min_days: int = 3) -> DataFrame:
    """Build edges (``a``, ``b``) with the same connected components as :func:`find_companion_pairs`.

    Owners with identical (day, place) sets are linked to one representative, which avoids enumerating all their pairs.
    """
    presence = materialize(_get_daily_presence(photos).distinct())
    eligible_owners = (
        presence.groupBy("owner")
        .agg(count_distinct("day").alias("days"))
        .filter(col("days") >= min_days)
    )
    presence = spread_join(presence, materialize(eligible_owners), "owner", "left_semi")
    signatures = compute_set_signatures(
        presence.select("owner", struct("day", "place_id")).toDF("set", "element"),
        min_days,
    )

    duplicate_owners = signatures.filter("set != original").select(
        "original", col("set").alias("owner")
    )
    representatives = spread_join(presence, duplicate_owners, "owner", "left_anti")
    return (
        recurring_pairs(representatives, "owner", "day", min_days, ["place_id"])
        .select("a", "b")
        .union(duplicate_owners)
    )


def group_companions(photos: DataFrame, min_days: int = 3) -> DataFrame:
    """Return each owner's connected component of companions, identified by its minimum owner ID, and its size."""
    components = connected_components(build_companion_edges(photos, min_days)).toDF(
        "owner", "group_id"
    )
    group_sizes = components.groupBy("group_id").agg(count("*").alias("group_size"))
    return spread_join(components, group_sizes, "group_id").select(
        "owner", "group_id", "group_size"
    )
