"""Owner-level travel profiles, trips and location anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    lit,
    struct,
    try_divide,
)

from stayreel.functions.geography import great_circle_km, is_valid_coordinate
from stayreel.functions.lists import collect_ordered_list
from stayreel.functions.times import (
    SECONDS_PER_HOUR,
    SECONDS_PER_WEEK,
    time_bucket,
    seconds_between,
)
from stayreel.operators.joins import spread_join
from stayreel.operators.ordering import running_sum
from stayreel.operators.stays import compute_stays
from stayreel.plans.travel.locating import filter_dated_photos
from stayreel.plans.travel.visits import compute_visit_totals
from stayreel.sources.workspace import materialize


def build_travel_profiles(visits: DataFrame) -> DataFrame:
    """Infer each owner's home country from their longest total stay and compute their time spent abroad."""
    home_country = F.min(struct(-col("total_seconds"), "country"))["country"]
    abroad_seconds = F.sum("total_seconds") - F.max("total_seconds")
    return (
        compute_visit_totals(visits)
        .groupBy("owner")
        .agg(
            home_country.alias("home_country"),
            count("*").alias("countries"),
            F.sum("visits").alias("visits"),
            abroad_seconds.alias("abroad_seconds"),
            try_divide(abroad_seconds, F.sum("total_seconds")).alias("abroad_share"),
        )
    )


def find_trips(visits: DataFrame) -> DataFrame:
    """Sessionize consecutive visits abroad into trips, with each trip's route and whether the owner returned home."""
    visits = materialize(
        visits.select(
            "owner",
            "country",
            "started_at",
            "seconds",
            "previous_country",
            "next_country",
        )
    )
    home_country = col("home_country")
    visits_abroad = spread_join(
        visits, build_travel_profiles(visits).select("owner", home_country), "owner"
    ).filter(col("country") != home_country)

    is_trip_start = coalesce("previous_country", home_country) == home_country
    week_bucket = time_bucket("started_at", SECONDS_PER_WEEK)
    legs = running_sum(
        visits_abroad,
        ["owner"],
        ["started_at", "country"],
        is_trip_start.cast("long"),
        "trip_no",
        week_bucket,
    )
    legs = legs.withColumns(
        {
            "route": col("country"),
            "returned": col("next_country").eqNullSafe(home_country),
        }
    )

    # Pre-aggregate by week so the final aggregation concatenates only one route string per week, even for long trips.
    agg_exprs = [
        F.min("started_at").alias("started_at"),
        F.sum("seconds").alias("seconds"),
        array_join(collect_ordered_list(col("route"), ["started_at"]), " > ").alias(
            "route"
        ),
        bool_or("returned").alias("returned"),
    ]
    return (
        legs.groupBy("owner", "trip_no", week_bucket)
        .agg(*agg_exprs)
        .groupBy("owner", "trip_no")
        .agg(*agg_exprs)
    )


def find_impossible_moves(
    photos: DataFrame, places: DataFrame, min_km: float = 100, max_kmh: float = 1_000
) -> DataFrame:
    """Find an owner's consecutive photos that are more than ``min_km`` apart and imply a speed above ``max_kmh``."""
    position = struct("place_id", "latitude", "longitude").alias("position")
    geocoded_photos = spread_join(
        filter_dated_photos(photos),
        places.filter(is_valid_coordinate()).select("place_id", position),
        "place_id",
    )
    # A move can only occur between the last photo at one position and the first photo at the next.
    stays = compute_stays(geocoded_photos, ["owner"], "taken_at", "position")
    moves = stays.select(
        "owner",
        col("last_seen_at").alias("from_at"),
        col("ended_at").alias("to_at"),
        col("state.place_id").alias("from_place_id"),
        col("next_state.place_id").alias("to_place_id"),
        great_circle_km(col("state"), col("next_state")).alias("km"),
    )
    reachable_km = seconds_between("from_at", "to_at") / SECONDS_PER_HOUR * max_kmh
    return moves.filter(col("km") > greatest(lit(min_km), reachable_km))
