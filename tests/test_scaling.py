"""Tests for behavior at scale: query plans, partition skew and correctness of the large-input code paths."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, spark_partition_id

from stayreel.operators.ordering import SortedRows, running_sum, sort_balanced
from stayreel.operators.stays import compute_stays
from stayreel.plans.incremental import queries as incremental
from stayreel.plans.movies import queries as movies
from stayreel.plans.movies.catalogue import explode_genres
from stayreel.plans.movies.genres import rank_most_rated
from stayreel.plans.places import queries as places
from stayreel.plans.travel import queries as travel
from stayreel.plans.travel.locating import located_photos
from stayreel.plans.travel.visits import find_visits, visit_stats
from stayreel.sources.dataset import load_movies_and_ratings, load_photos_and_places
from stayreel.streaming import queries as streaming
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_query_plan,
    collect_sorted_rows,
)
from tests.test_queries_against_sql import EXPECTED_SQL


def largest_partition_fraction(df) -> float:
    sizes = [
        size
        for _, size in collect_sorted_rows(
            df.groupBy(spark_partition_id()).agg(count(F.hash(*df.columns)))
        )
    ]
    return max(sizes) / sum(sizes)


def test_visit_stats_avoid_python_udfs_and_preaggregate_before_first_shuffle(
    spark, sample
):
    plan = get_query_plan(
        visit_stats(find_visits(located_photos(*load_photos_and_places(spark, sample))))
    )
    assert "Python" not in plan and "Arrow" not in plan
    assert "ReadSchema: struct<owner:string,date_taken:string,place_id:string>" in plan
    assert plan.count("Exchange hashpartitioning(owner") == 3
    assert (
        plan.rindex("Exchange hashpartitioning(owner")
        < plan.index("partial_collect_set")
        < plan.index("Broadcast")
    )


def test_rank_most_rated_aggregates_before_join_and_limits_before_shuffle(
    spark, sample
):
    movies_df, ratings_df = load_movies_and_ratings(spark, sample)
    plan = get_query_plan(rank_most_rated(explode_genres(movies_df), ratings_df))
    assert "ReadSchema: struct<movie_id:bigint>" in plan
    assert (
        plan.index("Exchange hashpartitioning(genre")
        < plan.index("5, Partial")
        < plan.index("partial_count")
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: compute_stays(df, ["key"], "time", "state"),
        lambda df: compute_stays(
            df, ["key"], "time", "state", floor(col("time") / 100)
        ),
        lambda df: running_sum(df, ["key"], ["time"], col("state"), "total"),
        lambda df: running_sum(
            df, ["key"], ["time"], col("state"), "total", floor(col("time") / 100)
        ),
        lambda df: sort_balanced(df.select("key"), ["key"]),
        lambda df: SortedRows(df, ["time"], keys=["key"]).numbered("n"),
    ],
    ids=[
        "stays",
        "stays_by_period",
        "running_sum",
        "running_sum_by_period",
        "sorted_copies",
        "row_numbers",
    ],
)
def test_skewed_key_is_distributed_across_partitions(spark, operator, as_if_large):
    skewed_df = spark.range(1, 640_000, numPartitions=32).selectExpr(
        "sign(id) AS key", "id AS time", "id % 2 AS state"
    )
    assert largest_partition_fraction(operator(skewed_df)) < 0.25


def test_duplicate_gazetteer_entries_are_aggregated_before_join(spark):
    """A naive join on these duplicate keys would produce 40 billion rows."""
    base_df = spark.range(200_000)
    photos = base_df.selectExpr(
        "'ann' AS owner", "'2020-01-01 00:00:00' AS date_taken", "'p' AS place_id"
    )
    gazetteer = base_df.selectExpr("'p' AS place_id", "'Peru' AS place_name")
    visits = find_visits(located_photos(photos, gazetteer), count_photos=True)
    assert_rows_equal(visits.select("country", "photos"), [("Peru", 200_000**2)])


@pytest.mark.parametrize(
    "query",
    [
        travel.country_visits,
        travel.user_timelines,
        travel.trips_abroad,
        travel.locate_unplaced_photos,
        travel.companion_groups,
        places.top_places_with_tags,
        places.destination_clusters,
        movies.genre_top_movies,
        movies.similar_movies,
        incremental.genre_avg_with_revisions,
        streaming.stream_country_visits,
        streaming.stream_rating_sessions,
    ],
    ids=lambda query: query.__name__,
)
def test_results_match_sql_when_lookups_are_too_large_to_broadcast(
    spark, awkward, query, as_if_large
):
    assert_matches_sql(query(spark, awkward), EXPECTED_SQL[query], awkward)
