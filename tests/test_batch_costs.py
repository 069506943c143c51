"""Per-batch work is not bottlenecked on the driver or a single task."""

import pytest

from stayreel.plans.incremental.ratings import IncrementalGenreMeans
from stayreel.plans.incremental.visits import VisitStateStore
from stayreel.sources.dataset import RATING_BATCH_SCHEMA
from stayreel.sources.workspace import materialize
from stayreel.streaming.ratings import GenreLeaderboard
from stayreel.streaming.replay import replay
from tests.support import assert_rows_equal, capture_write_plans
from tests.test_scaling import largest_partition_fraction


@pytest.fixture
def movies(spark):
    return materialize(
        spark.createDataFrame(
            [(1, "One", "a|b")], "movie_id bigint, title string, genres string"
        )
    )


@pytest.fixture
def ratings(spark):
    return spark.createDataFrame(
        [(7, 1, 2.0, 10, 1), (7, 1, 4.0, 20, 2)], RATING_BATCH_SCHEMA
    ).coalesce(1)


def test_incremental_genre_means_do_not_broadcast_movies(
    movies, ratings, tmp_path, monkeypatch
):
    plans = capture_write_plans(monkeypatch)
    assert_rows_equal(
        IncrementalGenreMeans(movies, str(tmp_path)).catch_up(ratings),
        [("a", 1, 4.0), ("b", 1, 4.0)],
    )
    assert "Broadcast" not in plans[f"{tmp_path}/counts/batch_2"]


def test_genre_leaderboard_does_not_broadcast_movies(
    movies, ratings, tmp_path, monkeypatch
):
    plans = capture_write_plans(monkeypatch)
    assert_rows_equal(
        replay(GenreLeaderboard(movies, str(tmp_path)), ratings),
        [("a", 1, 1, "One", 2), ("b", 1, 1, "One", 2)],
    )
    assert "Broadcast" not in plans[f"{tmp_path}/ranking/batch_1"]


def test_current_season_is_spread_across_tasks_despite_many_late_photos(
    spark, tmp_path, as_if_large
):
    epoch_seconds_expr = "1600000000 + IF(id < 40, -id * 12000000, id)"
    date_taken_expr = f"string(timestamp_seconds({epoch_seconds_expr})) AS date_taken"
    photos_df = spark.range(200_000).selectExpr(
        "md5(string(id % 50000)) AS owner", date_taken_expr, "'p' AS place_id"
    )
    state_store = VisitStateStore(
        spark.range(1).selectExpr("'p' AS place_id", "'Peru' AS place_name"),
        str(tmp_path),
    )
    state_store.add(photos_df, 1)
    state_store.sightings.spark.conf.set("spark.sql.files.minPartitionNum", "8")
    assert state_store.sightings.read().count() == 200_000
    assert largest_partition_fraction(state_store.sightings.read()) < 0.4
