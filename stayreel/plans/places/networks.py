"""Graph analysis of places, with edges defined by owner movements or geographic proximity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct

from stayreel.functions.geography import is_valid_coordinate
from stayreel.functions.text import is_non_empty
from stayreel.operators.graphs import page_rank
from stayreel.operators.joins import spread_join
from stayreel.operators.proximity import cluster_by_proximity
from stayreel.operators.stays import compute_stays
from stayreel.plans.travel.locating import filter_dated_photos
from stayreel.sources.workspace import materialize


def compute_place_pagerank(photos: DataFrame) -> DataFrame:
    """Compute a PageRank ``score`` from owner movements for every photographed place, in the gazetteer or not."""
    valid_photos = filter_dated_photos(photos.filter(is_non_empty("place_id")))
    stays = compute_stays(valid_photos, ["owner"], "taken_at", "place_id")
    # An owner's last stay has a null target. Keep it here so places with no outgoing edges still become nodes.
    transitions = materialize(
        stays.groupBy("state", "next_state").count().toDF("source", "target", "weight")
    )
    nodes = transitions.select(col("source").alias("node")).distinct()
    return page_rank(nodes, transitions.dropna()).withColumnRenamed("node", "place_id")


def cluster_destinations(
    photos: DataFrame,
    places: DataFrame,
    max_distance_km: float = 50,
    min_visitors: int = 3,
) -> DataFrame:
    """Group popular places into destinations by single-linkage clustering on distance, ignoring borders.

    Returns each clustered place with its cluster's minimum ``place_id`` as ``destination_id``, plus the cluster's
    place count and distinct visitor count. A place with multiple gazetteer positions uses the minimum
    (latitude, longitude) pair.
    """
    visitors = materialize(
        photos.filter(is_non_empty("owner")).select("place_id", "owner").distinct()
    )
    popular_places = (
        visitors.groupBy("place_id").count().filter(col("count") >= min_visitors)
    )
    position = F.min(struct("latitude", "longitude")).alias("position")
    positions = (
        places.filter(is_valid_coordinate())
        .groupBy("place_id")
        .agg(position)
        .select("place_id", "position.*")
    )
    points = positions.join(popular_places, "place_id", "left_semi")
    members = materialize(
        cluster_by_proximity(points, max_distance_km).select("place_id", "cluster")
    )

    sizes = members.groupBy("cluster").agg(
        F.min("place_id").alias("destination_id"), count("*").alias("places")
    )
    visitors_by_cluster = spread_join(visitors, members, "place_id").groupBy("cluster")
    cluster_stats = sizes.join(
        visitors_by_cluster.agg(count_distinct("owner").alias("visitors")), "cluster"
    )
    return spread_join(members, cluster_stats, "cluster").select(
        "place_id", "destination_id", "places", "visitors"
    )
