"""Entry points for running the place jobs on a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayreel.operators.joins import spread_join
from stayreel.plans.places import networks, popularity, repairs
from stayreel.plans.travel.locating import filter_dated_photos
from stayreel.plans.travel.visits import find_visits, visit_stats
from stayreel.sources.dataset import load_table, load_photos_and_places


def top_places_with_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five places per country by distinct owner count, each with its top five tags."""
    return popularity.rank_top_places(*load_photos_and_places(spark, data_dir))


def place_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up photo and owner counts to the town, region, country and world levels."""
    return popularity.rollup_place_hierarchy(*load_photos_and_places(spark, data_dir))


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tags that account for at least 0.1% of all tag occurrences, with estimated counts."""
    return popularity.find_frequent_tags(load_table(spark, data_dir, "photos"))


def place_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each place's PageRank centrality in the graph of owner movements."""
    return networks.compute_place_pagerank(load_table(spark, data_dir, "photos"))


def destination_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster nearby popular places into destinations and count their distinct visitors."""
    return networks.cluster_destinations(*load_photos_and_places(spark, data_dir))


def canonical_country_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute visit statistics using canonical country names, so spelling variants do not split a visit."""
    photos, places = load_photos_and_places(spark, data_dir)
    located_photos = spread_join(
        filter_dated_photos(photos), repairs.canonicalize_countries(places), "place_id"
    )
    return visit_stats(find_visits(located_photos)).drop("first_visit_at")
